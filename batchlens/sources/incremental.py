"""Incremental copy of a growing source by a check column.

A run copies the rows whose check column lies in ``(last value, H]``, where H
is the column's maximum read once when the run starts; rows that arrive while
the run is copying wait for the next run. The next last value is H (or the
old value when nothing is new) and is handed back only after the append has
been committed, so a failed write never advances it. Re-running with the
reported value appends nothing, and two runs never append the same row.

:func:`append_new_rows` leaves it to the caller to keep the value;
:func:`copy_new_rows` stores it with the copy.

The source is any DataFrame: a JDBC table (filters are pushed to the
database), a catalog table or a folder of files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from batchlens.sources.commits import commit, log_entries, new_folder


def incremental_window(last_value, hi):
    """(exclusive lower, inclusive upper) bound of the rows still to copy, or None.

    ``hi`` is the check column's maximum read once before the copy; nothing
    is new when it is missing or not above ``last_value``.
    """
    if hi is None or (last_value is not None and hi <= last_value):
        return None
    return last_value, hi


def check_column_max(source: DataFrame, check_col: str):
    """The check column's current maximum (None for an empty source), one aggregate."""
    return source.agg(F.max(check_col).alias("hi")).first()["hi"]


def in_window(check_col: str, low, high) -> F.Column:
    """``low < check_col <= high``; an absent ``low`` means no lower bound."""
    cond = F.col(check_col) <= F.lit(high)
    if low is not None:
        cond = cond & (F.col(check_col) > F.lit(low))
    return cond


def append_new_rows(source: DataFrame, check_col: str, last_value, target: str,
                    hi=None, fmt: str = "parquet") -> tuple[DataFrame | None, object]:
    """Append the rows of ``source`` newer than ``last_value`` to ``target``.

    Returns the rows appended in this run (read back from ``target``) and the
    next last value; ``(None, last_value)`` when nothing is new. ``hi`` may be
    given when the caller has read the maximum already (for example with a
    query run by a source database).
    """
    if hi is None:
        hi = check_column_max(source, check_col)
    window = incremental_window(last_value, hi)
    if window is None:
        return None, last_value
    low, high = window
    source.where(in_window(check_col, low, high)).write.mode("append").format(fmt).save(target)
    appended = source.sparkSession.read.format(fmt).load(target).where(in_window(check_col, low, high))
    return appended, high


def write_new_rows(source: DataFrame, check_col: str, path: str, run_col: str = "run") -> tuple[int, str | None, str | None]:
    """The first half of :func:`copy_new_rows`: copy the new rows; nobody sees them until the run is committed."""
    spark = source.sparkSession
    entries = log_entries(spark, path)
    last = entries[-1]["last_value"] if entries else None
    kind = source.schema[check_col].dataType
    known = None if last is None else F.lit(last).cast(kind)
    new = source if known is None else source.where(F.col(check_col) > known)
    high = new.agg(F.max(check_col).cast("string").alias("high")).first()["high"]
    run = entries[-1]["run"] + 1 if entries else 1
    if high is None:
        return run, None, last
    folder = new_folder(path, run)
    rows = new.where(F.col(check_col) <= F.lit(high).cast(kind))  # later arrivals wait for the next run
    rows.withColumn(run_col, F.lit(run)).write.parquet(folder)
    return run, folder, high


def copy_new_rows(source: DataFrame, check_col: str, path: str, run_col: str = "run") -> str | None:
    """Append the rows above the last value that earlier runs stored in ``path``; returns the value stored now.

    Rows and value are committed together by one log entry. A run that breaks
    off before it has copied nothing as far as readers and later runs can
    tell, so it is simply repeated. A run that finds nothing keeps the value.
    Rows without a check value are never copied. ``run_col`` holds the number
    of the run that brought a row.
    """
    written = write_new_rows(source, check_col, path, run_col)
    commit(source.sparkSession, path, *written)
    return written[2]


def read_copy(spark: SparkSession, path: str) -> DataFrame:
    """All rows that committed runs have copied to ``path``."""
    folders = [e["folder"] for e in log_entries(spark, path) if e["folder"]]
    if not folders:
        raise LookupError(f"nothing was copied to {path}")
    return spark.read.parquet(*folders)
