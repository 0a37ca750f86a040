"""Jobs over several feeds at once. Each takes ``(spark, root)`` and returns its result."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from batchlens.datasets import read_table
from batchlens.operators.frequent import frequent_values
from batchlens.operators.relational import union_all

#: The key by which each feed is joined and reported.
KEYS = {"txnrecords": "custno", "retail_lines": "cust_id", "speed_readings": "vehicle", "tweets": "user_screen_name"}


def frequent_keys(spark: SparkSession, root: str) -> DataFrame:
    """Keys that hold at least a thousandth of their feed, before they slow down joins or distort reports."""
    found = []
    for feed, key in KEYS.items():
        column = F.trim(key) if feed == "retail_lines" else F.col(key)
        found.append(frequent_values(read_table(spark, root, feed), column).select(F.lit(feed).alias("feed"), "key_value", "row_count"))
    return union_all(*found)
