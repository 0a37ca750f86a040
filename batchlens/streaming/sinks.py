"""Sources and sinks shared by the streaming reports.

Streaming aggregates run in ``update`` mode: each micro-batch carries only the
groups whose values changed. The sink writes a batch to its own folder
``kind=delta/epoch=<batch id>``, replacing that folder if the batch is
replayed after a failure, so a restart never doubles anything. Readers take,
per key, the row of the highest epoch.

Every ``snapshot_every``-th batch instead writes the full current result
(``kind=full/epoch=<batch id>``): the previous snapshot and the batches since,
merged with the batch itself. Readers start from the latest snapshot, and the
partition filter on ``epoch`` skips every older folder, so reading the result
costs one snapshot plus at most ``snapshot_every`` batches however long the
stream has run. Progress (source offsets and operator state) lives in the
checkpoint folder, which must be on shared storage.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import DataStreamWriter

# A full snapshot of the result is written every this many micro-batches.
SNAPSHOT_EVERY = 50


def file_stream(spark: SparkSession, src: str, schema: str, files_per_batch: int = 1000) -> DataFrame:
    """Parquet files arriving under ``src`` as a stream, oldest first.

    ``files_per_batch`` bounds how much one micro-batch reads, so a backlog is
    worked off in batches of a known size rather than all at once.
    """
    return (spark.readStream.schema(schema)
            .option("maxFilesPerTrigger", files_per_batch)
            .option("recursiveFileLookup", "true")
            .parquet(src))


def _layout(schema: T.StructType) -> T.StructType:
    """A result schema plus the sink's folder columns (kind, epoch)."""
    return T.StructType([*schema.fields, T.StructField("kind", T.StringType()),
                         T.StructField("epoch", T.LongType())])


def current_rows(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Per key, the row of the highest epoch (kind and epoch dropped)."""
    values = [c for c in rows.columns if c not in keys and c not in ("kind", "epoch")]
    latest = rows.groupBy(*keys).agg(F.max_by(F.struct(*values), F.col("epoch")).alias("v"))
    return latest.select(*keys, *[F.col(f"v.{c}").alias(c) for c in values])


def since_last_snapshot(rows: DataFrame) -> DataFrame:
    """The latest full snapshot and the batches after it; older folders are pruned.

    Finding the snapshot reads only folder names and file footers (``kind``
    and ``epoch`` are folder columns), never row data.
    """
    last = rows.where(F.col("kind") == "full").agg(F.max("epoch").alias("e")).first()["e"]
    return rows if last is None else rows.where(F.col("epoch") >= F.lit(last))


def epoch_writer(sink: str, keys: Sequence[str], snapshot_every: int = SNAPSHOT_EVERY):
    """foreachBatch function writing each batch under ``sink`` (idempotent on replay)."""
    def write(batch: DataFrame, epoch_id: int) -> None:
        if snapshot_every and (epoch_id + 1) % snapshot_every == 0:
            prior = read_parquet_or_empty(batch.sparkSession, sink, _layout(batch.schema))
            prior = since_last_snapshot(prior.where(F.col("epoch") < F.lit(epoch_id)))
            tagged = batch.withColumns({"kind": F.lit("delta"), "epoch": F.lit(epoch_id).cast("bigint")})
            full = current_rows(prior.unionByName(tagged), keys)
            full.write.mode("overwrite").parquet(f"{sink}/kind=full/epoch={epoch_id}")
        else:
            batch.write.mode("overwrite").parquet(f"{sink}/kind=delta/epoch={epoch_id}")
    return write


def run_available(writer: DataStreamWriter, checkpoint: str) -> None:
    """Process everything available now, then stop; progress is saved in ``checkpoint``."""
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise RuntimeError(f"streaming query failed: {error}")


def upsert_stream(updates: DataFrame, sink: str, checkpoint: str, keys: Sequence[str],
                  snapshot_every: int = SNAPSHOT_EVERY) -> None:
    """Run an update-mode aggregate (one row per ``keys``) into an epoch sink until the input is drained."""
    writer = updates.writeStream.outputMode("update").foreachBatch(epoch_writer(sink, keys, snapshot_every))
    run_available(writer, checkpoint)


def read_parquet_or_empty(spark: SparkSession, path: str, schema: str | T.StructType) -> DataFrame:
    """Parquet rows under ``path``; no rows if nothing has been written there yet."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if "PATH_NOT_FOUND" not in str(error):
            raise
        return spark.createDataFrame([], schema)


def latest_rows(spark: SparkSession, sink: str, keys: Sequence[str], schema: str) -> DataFrame:
    """Current value per key of an epoch sink: the latest snapshot updated by the batches after it."""
    rows = read_parquet_or_empty(spark, sink, f"{schema}, kind STRING, epoch BIGINT")
    return current_rows(since_last_snapshot(rows), keys)
