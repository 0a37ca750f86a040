"""Database import: copy tables of a source database into files and tables.

A *source* is either a :class:`JdbcTable` (connection URL, table and the
connection properties - user, password, driver - supplied by the caller; no
credential is stored here) or the name of a catalog table. Through Spark's
JDBC table catalog (``spark.sql.catalog.<name>`` set to its class, with the
URL and credentials) a database table is a catalog table too, and the same
functions then also work on any table of Spark's own catalog. Either way,
filters and column lists are pushed to the source, which evaluates them
before any row is transferred.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from batchlens.sources.files import write_avro, write_delimited, write_sequencefile
from batchlens.sources.incremental import append_new_rows


@dataclass(frozen=True)
class JdbcTable:
    """A table of a source database reached over JDBC."""

    url: str
    table: str
    props: dict = field(default_factory=dict)


def read_source(spark: SparkSession, source: JdbcTable | str) -> DataFrame:
    """All rows of a source, read lazily (nothing is transferred until an action)."""
    if isinstance(source, JdbcTable):
        return spark.read.jdbc(source.url, source.table, properties=source.props)
    return spark.table(source)


def key_bounds(spark: SparkSession, source: JdbcTable, key: str) -> tuple[int | None, int | None]:
    """Minimum and maximum of the key, computed by the database."""
    q = f"(SELECT MIN({key}) AS lo, MAX({key}) AS hi FROM {source.table}) bounds"
    row = spark.read.jdbc(source.url, q, properties=source.props).first()
    return (row["lo"], row["hi"]) if row else (None, None)


def key_range_predicates(key: str, lo: int, hi: int, n: int) -> list[str]:
    """n WHERE clauses that split a key into consecutive ranges over [lo, hi].

    The first range is open below (and takes NULL keys) and the last is open
    above, so every row matches exactly one clause even if keys outside
    [lo, hi] appear while the import runs.
    """
    n = max(1, min(n, hi - lo + 1))
    cuts = [lo + (hi - lo + 1) * i // n for i in range(1, n)]
    if not cuts:
        return [f"{key} IS NULL OR {key} IS NOT NULL"]
    clauses = [f"{key} < {cuts[0]} OR {key} IS NULL"]
    clauses += [f"{key} >= {a} AND {key} < {b}" for a, b in zip(cuts, cuts[1:])]
    clauses.append(f"{key} >= {cuts[-1]}")
    return clauses


def import_parallel(spark: SparkSession, source: JdbcTable | str, key: str, n: int) -> DataFrame:
    """A keyed table as n partitions holding consecutive ranges of its key.

    Over JDBC each range is its own query, run in parallel by the database.
    A catalog table is already read in parallel file splits; its rows are
    range-partitioned on the key (one shuffle), so written out each part
    again holds one key range.
    """
    if not isinstance(source, JdbcTable):
        return read_source(spark, source).repartitionByRange(n, F.col(key))
    lo, hi = key_bounds(spark, source, key)
    if lo is None:
        return read_source(spark, source)
    return spark.read.jdbc(source.url, source.table, predicates=key_range_predicates(key, int(lo), int(hi), n),
                           properties=source.props)


def import_keyless(spark: SparkSession, source: JdbcTable | str) -> DataFrame:
    """A table with no key to split on: over JDBC it is read by a single query."""
    return read_source(spark, source)


def import_where(spark: SparkSession, source: JdbcTable | str, predicate) -> DataFrame:
    """Only matching rows; the predicate is pushed down to the source."""
    return read_source(spark, source).where(predicate)


def import_columns(spark: SparkSession, source: JdbcTable | str, columns: Sequence[str]) -> DataFrame:
    """Only the named columns; the projection is pushed down to the source."""
    return read_source(spark, source).select(*columns)


def import_query(spark: SparkSession, sql: str, url: str | None = None, props: dict | None = None) -> DataFrame:
    """The result of a free-form query (e.g. a join).

    With ``url`` the query is sent to that database, which runs it; without,
    it is Spark SQL over catalog tables and Spark runs it.
    """
    if url is None:
        return spark.sql(sql)
    return spark.read.format("jdbc").option("url", url).option("query", sql).options(**(props or {})).load()


def import_incremental(spark: SparkSession, source: JdbcTable | str, check_col: str, last_value,
                       target: str) -> tuple[DataFrame | None, object]:
    """Append rows with ``last_value < check_col <= H`` to ``target``; return them and the next last value.

    H is read once before the import (computed by the database for a JDBC
    source), so rows arriving during the import wait for the next run; the
    range filter is pushed to the source. The next last value is H, or
    ``last_value`` when nothing is new, and it is returned only after the
    write has succeeded.
    """
    if isinstance(source, JdbcTable):
        _, hi = key_bounds(spark, source, check_col)
        if hi is None:
            return None, last_value
        return append_new_rows(read_source(spark, source), check_col, last_value, target, hi=hi)
    return append_new_rows(read_source(spark, source), check_col, last_value, target)


def import_compressed(spark: SparkSession, source: JdbcTable | str, target: str) -> str:
    """The table as gzip-compressed delimited text."""
    return write_delimited(import_keyless(spark, source), target, compression="gzip")


def import_as_format(spark: SparkSession, source: JdbcTable | str, target: str, fmt: str) -> str:
    """The table straight into Avro or SequenceFile."""
    df = import_keyless(spark, source)
    if fmt == "avro":
        return write_avro(df, target)
    if fmt == "sequencefile":
        return write_sequencefile(df, target)
    raise ValueError(f"unsupported format: {fmt}")


def list_tables(spark: SparkSession, catalog: str, namespace: str) -> list[str]:
    """Table names of one namespace of a catalog (a JDBC catalog or Spark's own)."""
    return [r["tableName"] for r in spark.sql(f"SHOW TABLES IN `{catalog}`.`{namespace}`").collect()]


def import_to_table(spark: SparkSession, df: DataFrame, table: str, create_only: bool) -> str:
    """Import rows into a managed table; ``create_only`` refuses an existing table."""
    df.write.mode("errorifexists" if create_only else "append").saveAsTable(table)
    return table


def import_all_tables(spark: SparkSession, catalog: str, namespace: str, root: str) -> DataFrame:
    """Copy every table of ``catalog.namespace`` into its own folder under ``root``.

    Tables are discovered and read through the catalog, so the source may be
    a database registered as a JDBC catalog (``spark.sql.catalog.<name>`` set
    to Spark's JDBC table catalog, with its URL and credentials) or a
    database of Spark's own catalog. Each copy is a distributed write; only
    table names pass through the driver. Returns one row per table: its
    lower-case name and the rows written, counted from the copy.
    """
    counts = []
    for name in list_tables(spark, catalog, namespace):
        path = f"{root.rstrip('/')}/{name.lower()}"
        spark.table(f"`{catalog}`.`{namespace}`.`{name}`").write.mode("errorifexists").parquet(path)
        counts.append(spark.read.parquet(path).agg(F.count("*").alias("rows"))
                      .select(F.lit(name.lower()).alias("table_name"), "rows"))
    if not counts:
        return spark.createDataFrame([], "table_name STRING, rows BIGINT")
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out
