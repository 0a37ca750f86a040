"""Tables stored so that joining them moves no rows.

Both tables are cut into the same buckets by the join key when they are
written. Each task of a later join reads one bucket of both. A key with so
many rows that its bucket would hold up the join is spread over all buckets,
with a copy of its master row in each.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Tells the parts of a spread key apart; 0 for all other keys.
PART = "key_part"


def save_colocated(facts: DataFrame, master: DataFrame, key: str, facts_table: str, master_table: str, buckets: int = 200) -> None:
    """Save both as tables bucketed by ``key``, which is unique in ``master``; one file per bucket.

    A key is spread if it holds more than half a bucket's fair share of
    ``facts``: fewer than twice ``buckets`` keys, so their list is small.
    """
    keys = facts.groupBy(key).agg(F.count("*").alias("n"))
    total = keys.agg(F.sum("n")).first()[0] or 0
    hot = F.broadcast(keys.where(F.col(key).isNotNull() & (F.col("n") * 2 * buckets > total)).select(key, F.lit(True).alias("hot")))
    spread = facts.join(hot, key, "left").withColumn(PART, F.when(F.col("hot"), F.pmod(F.xxhash64(*facts.columns), F.lit(buckets))).otherwise(0).cast("int"))
    copies = master.join(hot, key, "left").withColumn(PART, F.explode(F.when(F.col("hot"), F.sequence(F.lit(0), F.lit(buckets - 1))).otherwise(F.array(F.lit(0)))))
    for rows, columns, table in ((spread, facts.columns, facts_table), (copies, master.columns, master_table)):
        rows.select(*columns, PART).repartition(buckets, key, PART).write.bucketBy(buckets, key, PART).sortBy(key, PART).saveAsTable(table)


def join_colocated(spark: SparkSession, facts_table: str, master_table: str, key: str, how: str = "inner") -> DataFrame:
    """The tables of :func:`save_colocated` joined (``inner`` or ``left``) where they lie, without a shuffle or broadcast."""
    if how not in ("inner", "left"):
        raise ValueError(f"unsupported join type: {how}")
    return spark.table(facts_table).hint("merge").join(spark.table(master_table), [key, PART], how).drop(PART)
