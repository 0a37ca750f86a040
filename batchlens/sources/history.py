"""History of a source table from its daily full copies.

A version is one content of a row. It starts with the copy that brought it
and ends with the first later copy that lacks it.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def record_copy(history: DataFrame, copy: DataFrame, day: dt.date) -> DataFrame:
    """The history after the full copy of ``day``: copy's columns, valid_from, valid_to (null while current).

    Contents are compared exactly, null equal to null, by grouping on all
    columns: one shuffle, no join. Taking the same copy again changes nothing.
    """
    columns = copy.columns
    today = F.lit(day)
    current = history.where("valid_to is null").select(*columns, "valid_from", F.lit(False).alias("in_copy"))
    merged = (current.unionByName(copy.select(*columns, today.alias("valid_from"), F.lit(True).alias("in_copy")))
              .groupBy(*columns).agg(F.min("valid_from").alias("valid_from"), F.max("in_copy").alias("in_copy")))
    ended = history.where("valid_to is not null").select(*columns, "valid_from", "valid_to")
    return merged.select(*columns, "valid_from", F.when(~F.col("in_copy"), today).alias("valid_to")).unionByName(ended)


def take_copy(spark: SparkSession, copy: DataFrame, day: dt.date, before: str | None, after: str) -> DataFrame:
    """Apply a copy to the history stored in ``before`` (None: an empty one) and store it in the new folder ``after``."""
    if before is None:
        history = copy.where("false").withColumns({c: F.lit(None).cast("date") for c in ("valid_from", "valid_to")})
    else:
        history = spark.read.parquet(before)
    record_copy(history, copy, day).write.mode("errorifexists").parquet(after)
    return spark.read.parquet(after)
