"""Operators that prepare text corpora for language-model training.

Each module holds one operator as functions from DataFrames to DataFrames,
plus the named jobs that apply it to the tables of a folder.
"""
