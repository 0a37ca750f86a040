"""Jobs over stock prices (``stock_days``), camera readings (``speed_readings``) and ``staff``.

Each job takes ``(spark, root)`` and returns its result; ``*_SQL`` constants
state the same result in plain SQL over the raw tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from batchlens.datasets import STOCK_SCHEMA, read_table
from batchlens.functions.udf import register_userdate
from batchlens.operators import readings as ops
from batchlens.session import fresh_dir


def split_stock_rows(spark: SparkSession, stocks: DataFrame, out: str) -> tuple[DataFrame, DataFrame]:
    """Write valid rows and quarantined rows to ``out`` in one pass; return both read back.

    The two outputs are folders ``status=valid`` and ``status=quarantine``.
    """
    labelled = ops.stock_validity(stocks).select(
        *stocks.columns, F.when(F.col("valid"), "valid").otherwise("quarantine").alias("status"))
    labelled.write.mode("errorifexists").partitionBy("status").parquet(out)
    back = spark.read.schema(f"{STOCK_SCHEMA}, status STRING").parquet(out)
    return (back.where(F.col("status") == "valid").drop("status"),
            back.where(F.col("status") == "quarantine").drop("status"))


def load_stocks_drop_malformed(spark: SparkSession, root: str) -> DataFrame:
    valid, _ = split_stock_rows(spark, read_table(spark, root, "stock_days"),
                                fresh_dir(spark, "stocks_checked"))
    return valid


LOAD_STOCKS_DROP_MALFORMED_SQL = """
SELECT * FROM stock_days
WHERE stock_id IS NOT NULL AND stock_date IS NOT NULL AND high IS NOT NULL
  AND low IS NOT NULL AND volume IS NOT NULL
"""


def stock_volume_rows(spark: SparkSession, root: str) -> DataFrame:
    return ops.stock_volume_rows(read_table(spark, root, "stock_days"))


STOCK_VOLUME_ROWS_SQL = """
SELECT stock_id, stock_date, volume FROM stock_days WHERE stock_id IS NOT NULL AND volume IS NOT NULL
"""


def stock_total_volume(spark: SparkSession, root: str) -> DataFrame:
    return ops.stock_total_volume(read_table(spark, root, "stock_days"))


STOCK_TOTAL_VOLUME_SQL = """
WITH d AS (SELECT DISTINCT stock_id, stock_date, volume FROM stock_days)
SELECT stock_id, CAST(sum(volume) AS BIGINT) AS volume FROM d GROUP BY stock_id
"""


def stock_max_range(spark: SparkSession, root: str) -> DataFrame:
    return ops.stock_max_range(read_table(spark, root, "stock_days"))


STOCK_MAX_RANGE_SQL = """
SELECT stock_id, greatest(max((high - low) * 100.0 / low), 0.0) AS range_pct
FROM stock_days WHERE high IS NOT NULL AND low IS NOT NULL AND low > 0
GROUP BY stock_id
"""


def top_volatile_stocks(spark: SparkSession, root: str) -> DataFrame:
    return ops.top_volatile_stocks(read_table(spark, root, "stock_days"))


TOP_VOLATILE_STOCKS_SQL = """
SELECT stock_id, max((high - low) * 100.0 / low) AS range_pct
FROM stock_days WHERE high IS NOT NULL AND low IS NOT NULL AND low > 0
GROUP BY stock_id ORDER BY range_pct DESC, stock_id LIMIT 5
"""


def stock_deepest_fall(spark: SparkSession, root: str) -> DataFrame:
    """Each symbol's deepest fall of the closing price from an earlier high."""
    return ops.deepest_fall(read_table(spark, root, "stock_days"))


STOCK_DEEPEST_FALL_SQL = """
WITH d AS (SELECT DISTINCT stock_id, stock_date, close FROM stock_days WHERE close > 0),
h AS (SELECT *, max(close) OVER (PARTITION BY stock_id ORDER BY stock_date) AS high FROM d),
f AS (SELECT *, row_number() OVER (PARTITION BY stock_id ORDER BY (high - close) * 100 / high DESC, stock_date) AS nth FROM h)
SELECT stock_id, (high - close) * 100 / high AS fall_pct,
       (SELECT min(d.stock_date) FROM d WHERE d.stock_id = f.stock_id AND d.close = f.high) AS high_date, stock_date AS low_date
FROM f WHERE nth = 1
"""


def speed_offence_rate(spark: SparkSession, root: str) -> DataFrame:
    return ops.speed_offence_rate(read_table(spark, root, "speed_readings"))


SPEED_OFFENCE_RATE_SQL = """
WITH r AS (SELECT DISTINCT vehicle, speed, unixtime FROM speed_readings WHERE speed IS NOT NULL)
SELECT vehicle, 100.0 * count(*) FILTER (WHERE speed > 65) / count(*) AS pct
FROM r GROUP BY vehicle
"""


def reading_time_text(spark: SparkSession, root: str) -> DataFrame:
    fn = register_userdate(spark)
    return ops.reading_times(read_table(spark, root, "speed_readings"), fn)


READING_TIME_TEXT_SQL = """
SELECT vehicle, unixtime,
       strftime(make_timestamp(CAST(try_cast(unixtime AS BIGINT) AS BIGINT) * 1000), '%Y-%m-%d %H:%M:%S') AS reading_time
FROM speed_readings
"""


def vehicle_daily_offences(spark: SparkSession, root: str) -> DataFrame:
    return ops.vehicle_daily_offences(read_table(spark, root, "speed_readings"))


VEHICLE_DAILY_OFFENCES_SQL = """
WITH r AS (SELECT DISTINCT vehicle, speed, unixtime FROM speed_readings WHERE speed IS NOT NULL),
t AS (SELECT vehicle, speed, CAST(make_timestamp(try_cast(unixtime AS BIGINT) * 1000) AS DATE) AS day
      FROM r WHERE try_cast(unixtime AS BIGINT) IS NOT NULL)
SELECT vehicle, day, count(*) AS readings, count(*) FILTER (WHERE speed > 65) AS offences
FROM t GROUP BY vehicle, day
"""


def top_salary_by_band_gender(spark: SparkSession, root: str) -> DataFrame:
    return ops.top_salary_by_band_gender(read_table(spark, root, "staff"))


TOP_SALARY_BY_BAND_GENDER_SQL = """
WITH s AS (SELECT CASE WHEN age <= 20 THEN '<=20' WHEN age <= 30 THEN '21-30' ELSE '>30' END AS band,
                  upper(gender) AS gender, id, name, age, salary
           FROM staff WHERE age IS NOT NULL AND gender IS NOT NULL AND salary IS NOT NULL),
r AS (SELECT *, row_number() OVER (PARTITION BY band, gender ORDER BY salary DESC, id) AS rn FROM s)
SELECT band, gender, id, name, age, salary FROM r WHERE rn = 1
"""


def staff_shards_by_age_band(spark: SparkSession, root: str) -> DataFrame:
    """Write one output folder per age band and return the shards read back."""
    out = fresh_dir(spark, "staff_shards")
    ops.staff_shards(read_table(spark, root, "staff")).hint("rebalance", "shard") \
        .write.mode("errorifexists").partitionBy("shard").parquet(out)
    back = spark.read.schema("id STRING, name STRING, age INT, gender STRING, salary INT, shard STRING") \
        .parquet(out)
    return back.select("shard", "id", "name", "age", "gender", "salary")


STAFF_SHARDS_BY_AGE_BAND_SQL = """
SELECT CASE WHEN age IS NULL THEN 'unknown' WHEN age <= 20 THEN '<=20'
            WHEN age <= 30 THEN '21-30' ELSE '>30' END AS shard, id, name, age, gender, salary
FROM staff
"""
