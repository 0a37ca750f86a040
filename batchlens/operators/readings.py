"""Reports over daily stock prices, speed-camera readings and staff records.

Stock rows loaded twice are identical copies of (stock_id, stock_date);
sums de-duplicate first, maxima need not (a maximum ignores copies, which
saves a shuffle). A re-sent camera reading repeats vehicle, speed and epoch
text and counts once; de-duplication shuffles on all three columns, which
spreads evenly even when one bus holds a large share of the readings, and
the per-vehicle aggregate that follows is combined map-side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from batchlens.functions.scalar import epoch_millis_to_ts, staff_band
from batchlens.operators.relational import (first_copy, identical_copies_removed, top_n, top_n_per_group,
                                             with_validity)

STOCK_REQUIRED = ("stock_id", "stock_date", "high", "low", "volume")


def stock_validity(stocks: DataFrame, required=STOCK_REQUIRED) -> DataFrame:
    """Every row with ``valid`` = all required fields present."""
    return with_validity(stocks, required)


def stock_volume_rows(stocks: DataFrame) -> DataFrame:
    """(stock_id, stock_date, volume) of every row that has a symbol and a volume.

    A map-only projection: no shuffle, one output row per input row, copies kept.
    """
    return stocks.where(F.col("stock_id").isNotNull() & F.col("volume").isNotNull()) \
        .select("stock_id", "stock_date", "volume")


def stock_total_volume(stocks: DataFrame) -> DataFrame:
    """Total volume per symbol (one copy per symbol and day), largest first."""
    days = identical_copies_removed(stocks.select("stock_id", "stock_date", "volume"))
    return (days.groupBy("stock_id").agg(F.sum("volume").alias("volume"))
            .orderBy(F.desc("volume")))


def _daily_range(stocks: DataFrame) -> DataFrame:
    counted = stocks.where(F.col("high").isNotNull() & F.col("low").isNotNull() & (F.col("low") > 0))
    return counted.select("stock_id", ((F.col("high") - F.col("low")) * F.lit(100.0) / F.col("low")).alias("r"))


def stock_max_range(stocks: DataFrame) -> DataFrame:
    """Largest daily (high - low) x 100 / low per symbol, never below 0."""
    return (_daily_range(stocks).groupBy("stock_id").agg(F.max("r").alias("m"))
            .select("stock_id", F.greatest(F.col("m"), F.lit(0.0)).alias("range_pct")))


def top_volatile_stocks(stocks: DataFrame, n: int = 5) -> DataFrame:
    """The n symbols with the largest single-day range (no floor)."""
    per = _daily_range(stocks).groupBy("stock_id").agg(F.max("r").alias("range_pct"))
    return top_n(per, [F.desc("range_pct"), F.asc("stock_id")], n)


def deepest_fall(stocks: DataFrame) -> DataFrame:
    """Per symbol, the deepest fall of the close from an earlier high, in percent, with the dates of both.

    The earliest day wins among equal highs and among equal falls. Days
    without a positive close are ignored; rows loaded twice change nothing.
    A symbol's running high is one window over its days, and the deepest fall
    is picked on the same partitioning.
    """
    days = stocks.where("close > 0").select("stock_id", "close", "stock_date", (-F.unix_date("stock_date")).alias("earlier"))
    so_far = Window.partitionBy("stock_id").orderBy("stock_date").rowsBetween(Window.unboundedPreceding, 0)
    high = days.withColumn("high", F.max(F.struct("close", "earlier", "stock_date")).over(so_far))
    fall = (F.col("high.close") - F.col("close")) * F.lit(100.0) / F.col("high.close")
    deepest = F.max(F.struct(fall.alias("fall_pct"), "earlier", F.col("high.stock_date").alias("high_date"), F.col("stock_date").alias("low_date")))
    return high.groupBy("stock_id").agg(deepest.alias("d")).select("stock_id", "d.fall_pct", "d.high_date", "d.low_date")


def unique_readings(speeds: DataFrame, *cols: str) -> DataFrame:
    """Readings with a speed, one per (vehicle, speed, unixtime)."""
    keys = ["vehicle", "speed", "unixtime"]
    picked = speeds.where(F.col("speed").isNotNull()).select(*keys, *[c for c in cols if c not in keys])
    return first_copy(picked, keys)


def speed_offence_rate(speeds: DataFrame, limit: float = 65.0) -> DataFrame:
    """Per vehicle, 100 x readings strictly above ``limit`` / all readings."""
    r = unique_readings(speeds)
    return (r.groupBy("vehicle")
            .agg((F.count_if(F.col("speed") > limit) * F.lit(100.0) / F.count("*")).alias("pct")))


def vehicle_daily_offences(speeds: DataFrame, limit: float = 65.0) -> DataFrame:
    """Readings and offences per vehicle per UTC day of the epoch text."""
    r = unique_readings(speeds).withColumn("ts", epoch_millis_to_ts("unixtime")).where(F.col("ts").isNotNull())
    return (r.groupBy("vehicle", F.to_date("ts").alias("day"))
            .agg(F.count("*").alias("readings"), F.count_if(F.col("speed") > limit).alias("offences")))


def reading_times(speeds: DataFrame, fn: str = "userdate") -> DataFrame:
    """vehicle, unixtime and the readable time, through a named SQL function."""
    return speeds.select("vehicle", "unixtime", F.call_function(fn, F.col("unixtime")).alias("reading_time"))


def top_salary_by_band_gender(staff: DataFrame) -> DataFrame:
    """The best-paid employee per (age band, upper-cased gender); ties by id."""
    known = staff.where(F.col("age").isNotNull() & F.col("gender").isNotNull() & F.col("salary").isNotNull())
    rows = known.select(staff_band("age").alias("band"), F.upper("gender").alias("gender"),
                        "id", "name", "age", "salary")
    return top_n_per_group(rows, ["band", "gender"], [F.desc("salary"), F.asc("id")], 1)


def staff_shards(staff: DataFrame) -> DataFrame:
    """Every employee labelled with its age band, 'unknown' when age is missing."""
    return staff.select(F.coalesce(staff_band("age"), F.lit("unknown")).alias("shard"),
                        "id", "name", "age", "gender", "salary")
