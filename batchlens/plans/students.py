"""Jobs over the student master (``student_master``) and final-year results (``fy_results``).

Each job takes ``(spark, root)`` and returns its result; ``*_SQL`` constants
state the same result in plain SQL over the raw tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from batchlens.datasets import read_table
from batchlens.operators import students as ops


def student_results(spark: SparkSession, root: str) -> DataFrame:
    """Students joined to their results in Spark, over tables already copied from the database."""
    return ops.student_results(read_table(spark, root, "student_master"), read_table(spark, root, "fy_results"))


STUDENT_RESULTS_SQL = """
SELECT s.student_id, s.name, s.address, r.fy_id, r.result
FROM fy_results r JOIN student_master s ON r.student_id = s.student_id
"""
