"""Structured Streaming versions of the running reports.

Each job reads Parquet files arriving in a source folder, keeps its running
result in a sink folder and its progress in a checkpoint folder; calling it
again after a stop resumes from the checkpoint without losing or double
counting rows. Re-delivered rows are dropped by streaming de-duplication,
whose keys are spread over the shuffle partitions of the state store.

Exactness needs the de-duplication state to remember every key seen. Where a
bound on how late a copy can arrive is known, ``dedupe_horizon`` keeps only
keys younger than that (``dropDuplicatesWithinWatermark``), which bounds the
state at the cost of counting a copy that arrives later than the horizon.
The horizon is measured in arrival time (the camera's receipt time, or the
modification time of the file that delivered a row), which only moves
forward, so no row is ever discarded as late; only the memory of old keys is.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from batchlens.datasets import SPEED_SCHEMA, TWEET_SCHEMA, TXN_SCHEMA
from batchlens.functions.scalar import us_date
from batchlens.functions.text import hashtags
from batchlens.streaming.sinks import file_stream, latest_rows, read_parquet_or_empty, run_available, upsert_stream

# Posts carry their time as 'Fri Sep 01 04:55:41 +0000 2017'; the weekday
# prefix is dropped before parsing.
POST_TIME_PATTERN = "MMM dd HH:mm:ss Z yyyy"


def _reading_time() -> F.Column:
    """Event time of a reading: its epoch-millisecond text as an instant."""
    return F.timestamp_millis(F.expr("try_cast(unixtime AS BIGINT)"))


def _arrival_time() -> F.Column:
    """Arrival instant of a reading: its zone-free receipt time read as UTC."""
    micros = F.expr("timestampdiff(MICROSECOND, TIMESTAMP_NTZ'1970-01-01 00:00:00', received_at)")
    return F.timestamp_micros(micros)


def _dedupe_deliveries(stream: DataFrame, keys: list[str], horizon: str | None) -> DataFrame:
    """Drop re-delivered rows of a file stream; with a horizon, measured in file arrival time.

    A row's arrival time is the modification time of the file that delivered it.
    """
    if not horizon:
        return stream.dropDuplicates(keys)
    arrived = stream.withColumn("_arrived", F.col("_metadata.file_modification_time"))
    return _dedupe(arrived, keys, "_arrived", horizon).drop("_arrived")


def _post_time(col: str = "created_at") -> F.Column:
    return F.try_to_timestamp(F.substring(F.col(col), 5, 64), F.lit(POST_TIME_PATTERN))


def _dedupe(stream: DataFrame, keys: list[str], event_time: str | None, horizon: str | None) -> DataFrame:
    if horizon and event_time:
        return stream.withWatermark(event_time, horizon).dropDuplicatesWithinWatermark(keys)
    return stream.dropDuplicates(keys)


def speed_offence_stream(spark: SparkSession, src: str, sink: str, checkpoint: str,
                         limit: float = 65.0, dedupe_horizon: str | None = None) -> DataFrame:
    """Keep per-vehicle reading and offence counts up to date; returns the current rates."""
    readings = (file_stream(spark, src, SPEED_SCHEMA).where(F.col("speed").isNotNull())
                .withColumn("arrived", _arrival_time()))
    # The horizon is measured in arrival time, so a late reading is never
    # discarded; only the memory of keys older than the horizon is.
    unique = _dedupe(readings, ["vehicle", "speed", "unixtime"], "arrived", dedupe_horizon)
    counts = unique.groupBy("vehicle").agg(
        F.count("*").alias("readings"), F.count_if(F.col("speed") > limit).alias("offences"))
    upsert_stream(counts, sink, checkpoint, ["vehicle"])
    return offence_rates(spark, sink)


def offence_rates(spark: SparkSession, sink: str) -> DataFrame:
    current = latest_rows(spark, sink, ["vehicle"], "vehicle STRING, readings BIGINT, offences BIGINT")
    return current.select("vehicle", (F.col("offences") * F.lit(100.0) / F.col("readings")).alias("pct"))


def speed_offences_per_window(spark: SparkSession, src: str, sink: str, checkpoint: str,
                              limit: float = 65.0, window: str = "10 minutes",
                              lateness: str = "1 hour") -> DataFrame:
    """Offences per vehicle per event-time window, accepting readings up to ``lateness`` late.

    The watermark bounds both the window state and the de-duplication state;
    readings later than that are dropped, as are readings without a valid
    epoch time. Returns the current count of every window seen.
    """
    readings = (file_stream(spark, src, SPEED_SCHEMA)
                .where(F.col("speed").isNotNull())
                .withColumn("event_time", _reading_time())
                .where(F.col("event_time").isNotNull())
                .withWatermark("event_time", lateness)
                .dropDuplicatesWithinWatermark(["vehicle", "speed", "unixtime"]))
    counts = (readings.groupBy(F.window("event_time", window).alias("w"), "vehicle")
              .agg(F.count("*").alias("readings"), F.count_if(F.col("speed") > limit).alias("offences"))
              .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                      "vehicle", "readings", "offences"))
    upsert_stream(counts, sink, checkpoint, ["window_start", "window_end", "vehicle"])
    return latest_rows(spark, sink, ["window_start", "window_end", "vehicle"],
                       "window_start TIMESTAMP, window_end TIMESTAMP, vehicle STRING, "
                       "readings BIGINT, offences BIGINT")


def txn_stream_daily_sales(spark: SparkSession, src: str, sink: str, checkpoint: str,
                           dedupe_horizon: str | None = None) -> DataFrame:
    """Sales and distinct transactions per (sale date, category); late rows still count.

    ``dedupe_horizon`` bounds the de-duplication state by the arrival time of
    the delivering file (see the module notes).
    """
    txns = _dedupe_deliveries(file_stream(spark, src, TXN_SCHEMA), ["txnno"], dedupe_horizon)
    daily = txns.groupBy(us_date("txndate").alias("sale_date"), "category").agg(
        F.sum("amount").alias("sales"), F.count("*").alias("n"))
    upsert_stream(daily, sink, checkpoint, ["sale_date", "category"])
    return latest_rows(spark, sink, ["sale_date", "category"],
                       "sale_date DATE, category STRING, sales DOUBLE, n BIGINT")


def hashtag_counts_stream(spark: SparkSession, src: str, sink: str, checkpoint: str,
                          dedupe_horizon: str | None = None) -> DataFrame:
    """Posts per (hour of posting, hashtag); a post counts once per tag."""
    posts = _dedupe_deliveries(file_stream(spark, src, TWEET_SCHEMA), ["id"], dedupe_horizon)
    tags = posts.select(
        F.timestamp_seconds(F.floor(F.unix_seconds(_post_time()) / 3600) * 3600).alias("hour"),
        F.explode(hashtags("text")).alias("hashtag"))
    counts = tags.groupBy("hour", "hashtag").agg(F.count("*").alias("n"))
    upsert_stream(counts, sink, checkpoint, ["hour", "hashtag"])
    return latest_rows(spark, sink, ["hour", "hashtag"], "hour TIMESTAMP, hashtag STRING, n BIGINT")


def tweets_stream_ingest(spark: SparkSession, src: str, table_path: str, checkpoint: str,
                         dedupe_horizon: str | None = None) -> DataFrame:
    """Append each post id once to a Parquet table (the file sink commits exactly once)."""
    posts = _dedupe_deliveries(file_stream(spark, src, TWEET_SCHEMA), ["id"], dedupe_horizon)
    run_available(posts.writeStream.outputMode("append").format("parquet").option("path", table_path),
                  checkpoint)
    return read_parquet_or_empty(spark, table_path, TWEET_SCHEMA)
