"""Column expressions and named user functions."""
