"""Key values that hold an outsized part of a feed, found in one pass and in bounded memory."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Values each summary follows. Counts are off by at most 3.5 / TRACKED of the rows summarised, 0.0054 %.
TRACKED = 1 << 16
# Summaries are merged in two steps, so that no task merges those of all others.
_GROUPS = 64


def frequent_values(feed: DataFrame, key: Column, least: float = 0.001, tracked: int = TRACKED) -> DataFrame:
    """(key_value, row_count) of the values that hold at least ``least`` of all rows, nulls included in these.

    No such value is missed. Counts are never too small, and too large by at
    most 3.5 / ``tracked`` of all rows, so that rarer values within this
    margin may appear. Every task keeps a summary of the values it has seen;
    only summaries are shuffled.
    """
    rows = feed.select(key.cast("string").alias("key_value"))
    parts = rows.groupBy((F.spark_partition_id() % _GROUPS).alias("part")).agg(
        F.count("*").alias("n"), F.call_function("approx_top_k_accumulate", "key_value", F.lit(tracked)).alias("summary"))
    most = int(1 / least) + 1
    # Grouped, because an empty feed has no summaries to merge.
    merged = parts.groupBy(F.lit(0).alias("feed")).agg(F.sum("n").alias("n"), F.call_function(
        "approx_top_k_estimate", F.call_function("approx_top_k_combine", "summary", F.lit(tracked)), F.lit(2 * most)).alias("found"))
    return (merged.select("n", F.inline("found")).where(F.col("item").isNotNull() & (F.col("count") >= least * F.col("n")))
            .select(F.col("item").alias("key_value"), F.col("count").alias("row_count")))
