"""Managed tables, loads, partitions, buckets, views and the value lookup table.

All tables are data-source tables in the session catalog, stored as Parquet
unless noted. ``insertInto`` is positional, so every insert first selects
the target's columns by name; a source with columns in another order lands in
the right columns.
"""

from __future__ import annotations

import contextlib
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def qualified(db: str, name: str) -> str:
    return f"`{db}`.`{name}`"


def create_database(spark: SparkSession, db: str, location: str | None = None) -> str:
    where = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{db}`{where}")
    return db


def create_table(spark: SparkSession, table: str, schema: str | T.StructType,
                 partition_by: Sequence[str] = (), fmt: str = "parquet",
                 options: dict[str, str] | None = None) -> str:
    """Create an empty managed table with a declared schema."""
    ddl = schema if isinstance(schema, str) else ", ".join(
        f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
    sql = f"CREATE TABLE {table} ({ddl}) USING {fmt}"
    options = dict(options or {})
    location = options.pop("path", None)
    if options:
        sql += " OPTIONS (" + ", ".join(f"{_sql_literal(k)} {_sql_literal(v)}" for k, v in options.items()) + ")"
    if partition_by:
        sql += " PARTITIONED BY (" + ", ".join(f"`{c}`" for c in partition_by) + ")"
    if location:
        sql += f" LOCATION {_sql_literal(location)}"
    spark.sql(sql)
    return table


def aligned(df: DataFrame, table_columns: Sequence[str]) -> DataFrame:
    """``df`` with exactly the target's columns, in the target's order (by name)."""
    return df.select(*[F.col(f"`{c}`") for c in table_columns])


@contextlib.contextmanager
def partition_overwrite_mode(spark: SparkSession, mode: str):
    """Temporarily set how an overwriting insert treats partitions.

    ``dynamic`` replaces only the partitions present in the new rows;
    ``insertInto`` ignores the per-write option, so the session setting is
    switched around the write and restored afterwards.
    """
    key = "spark.sql.sources.partitionOverwriteMode"
    previous = spark.conf.get(key)
    spark.conf.set(key, mode)
    try:
        yield
    finally:
        spark.conf.set(key, previous)


@contextlib.contextmanager
def bucketed_scans(spark: SparkSession):
    """Plan and run queries inside the block with bucketed scans always on.

    A filter on the bucket column then reads only the matching buckets. Left
    on everywhere it would cap a scan's parallelism at the bucket count, so it
    is scoped to the queries that benefit.
    """
    key = "spark.sql.sources.bucketing.autoBucketedScan.enabled"
    previous = spark.conf.get(key)
    spark.conf.set(key, "false")
    try:
        yield
    finally:
        spark.conf.set(key, previous)


def load_overwrite(spark: SparkSession, df: DataFrame, table: str) -> None:
    """Replace a table's rows with ``df`` (columns matched by name)."""
    cols = spark.table(table).columns
    aligned(df, cols).write.insertInto(table, overwrite=True)


def load_append(spark: SparkSession, df: DataFrame, table: str) -> None:
    """Add ``df``'s rows to a table (columns matched by name)."""
    cols = spark.table(table).columns
    aligned(df, cols).write.insertInto(table)


def truncate(spark: SparkSession, table: str) -> None:
    """Remove all rows, keeping the table and its schema."""
    spark.sql(f"TRUNCATE TABLE {table}")


def insert_dynamic_partitions(spark: SparkSession, df: DataFrame, table: str) -> None:
    """Overwrite only the partitions that occur in ``df``."""
    cols = spark.table(table).columns
    with partition_overwrite_mode(spark, "dynamic"):
        aligned(df, cols).write.insertInto(table, overwrite=True)


def overwrite_static_partition(spark: SparkSession, df: DataFrame, table: str,
                               spec: dict[str, object]) -> None:
    """Overwrite one named partition with ``df``'s rows; other partitions stay."""
    cols = [c for c in spark.table(table).columns if c not in spec]
    view = f"_batchlens_static_{abs(hash((table, tuple(spec.items()))))}"
    aligned(df, cols).createOrReplaceTempView(view)
    part = ", ".join(f"`{k}` = {_sql_literal(v)}" for k, v in spec.items())
    select = ", ".join(f"`{c}`" for c in cols)
    try:
        spark.sql(f"INSERT OVERWRITE TABLE {table} PARTITION ({part}) SELECT {select} FROM `{view}`")
    finally:
        spark.catalog.dropTempView(view)


def _sql_literal(v: object) -> str:
    if v is None:
        return "NULL"
    if isinstance(v, (int, float)):
        return repr(v)
    return "'" + str(v).replace("\\", "\\\\").replace("'", "\\'") + "'"


def save_partitioned(df: DataFrame, table: str, partition_by: Sequence[str],
                     buckets: tuple[int, str] | None = None, mode: str = "errorifexists") -> str:
    """Save a managed table partitioned by ``partition_by`` (partition columns last).

    Rows are clustered by the partition columns first so each task writes few
    files; the ``rebalance`` hint lets adaptive execution split a partition
    value that holds a large share of the rows across several tasks. With
    ``buckets=(n, col)`` each partition is also hashed into n buckets on
    ``col``.
    """
    others = [c for c in df.columns if c not in partition_by]
    ordered = df.select(*others, *partition_by)
    writer = ordered.hint("rebalance", *partition_by).write.mode(mode).format("parquet").partitionBy(*partition_by)
    if buckets:
        writer = writer.bucketBy(buckets[0], buckets[1])
    writer.saveAsTable(table)
    return table


def create_view(spark: SparkSession, view: str, select_sql: str) -> str:
    """A stored view, re-evaluated on every read."""
    spark.sql(f"CREATE OR REPLACE VIEW {view} AS {select_sql}")
    return view


def build_value_index(df: DataFrame, value_col: str, key_col: str, table: str,
                      block_span: int = 1 << 16) -> str:
    """Save a lookup table from each non-null value to the row keys holding it.

    Keys are stored in blocks of ``block_span`` consecutive key values, so no
    stored list grows beyond ``block_span`` entries however many rows share a
    value. Rebuilding replaces the table.
    """
    rows = df.where(F.col(value_col).isNotNull()).select(value_col, key_col).distinct()
    blocks = rows.groupBy(value_col, F.floor(F.col(key_col) / block_span).alias("key_block")) \
        .agg(F.sort_array(F.collect_list(key_col)).alias("row_keys"))
    blocks.write.mode("overwrite").format("parquet").saveAsTable(table)
    return table


def read_value_index(spark: SparkSession, table: str, value_col: str) -> DataFrame:
    """One row per value with all its row keys ascending (blocks concatenated in order)."""
    blocks = spark.table(table)
    merged = blocks.groupBy(value_col).agg(
        F.sort_array(F.collect_list(F.struct("key_block", "row_keys"))).alias("b"))
    return merged.select(value_col, F.flatten(F.col("b.row_keys")).alias("row_keys"))


def lookup_value(spark: SparkSession, table: str, value_col: str, value: object) -> DataFrame:
    """The index row of one value (none if absent); only that value's blocks are read."""
    blocks = spark.table(table).where(F.col(value_col) == F.lit(value))
    merged = blocks.groupBy(value_col).agg(
        F.sort_array(F.collect_list(F.struct("key_block", "row_keys"))).alias("b"))
    return merged.select(value_col, F.flatten(F.col("b.row_keys")).alias("row_keys"))


def counts_from_index(spark: SparkSession, table: str, value_col: str) -> DataFrame:
    """Row count per value answered from the lookup table alone (no list is assembled)."""
    return spark.table(table).groupBy(value_col).agg(
        F.sum(F.size("row_keys")).cast("bigint").alias("headcount"))


def list_tables(spark: SparkSession, db: str) -> list[str]:
    """Names of the tables and views in a database (catalog metadata only)."""
    return sorted(t.name for t in spark.catalog.listTables(db))


def describe_table(spark: SparkSession, table: str) -> DataFrame:
    """Column names and types plus storage details (location, provider, type)."""
    return spark.sql(f"DESCRIBE TABLE EXTENDED {table}")


def table_location(spark: SparkSession, table: str) -> str:
    rows = describe_table(spark, table).where(F.col("col_name") == "Location").select("data_type").first()
    return rows[0] if rows else ""


def table_kind(spark: SparkSession, table: str) -> str:
    """'MANAGED', 'EXTERNAL' or 'VIEW'."""
    row = describe_table(spark, table).where(F.col("col_name") == "Type").select("data_type").first()
    return row[0] if row else ""


def drop_table(spark: SparkSession, table: str) -> None:
    """Drop a table; a managed table's files go with it, an external table's stay."""
    spark.sql(f"DROP TABLE IF EXISTS {table}")


def create_external_table(spark: SparkSession, table: str, schema: str, location: str,
                          fmt: str = "csv", options: dict[str, str] | None = None) -> str:
    """Metadata over existing files (for example another job's output), queried in place.

    Several external tables may share one location; dropping one keeps the files.
    """
    create_table(spark, table, schema, fmt=fmt, options={**(options or {}), "path": location})
    return table
