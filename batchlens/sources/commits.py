"""Folders whose content appears all at once, or not at all.

Data goes to a new folder first. Only when it is complete does a log beside it
get an entry that names the folder, in one small file that appears by a single
rename. Readers follow the log, so they see the last complete result whatever
happens to a run: one that breaks off leaves a folder that no entry names.
Nothing is ever replaced or removed, so a reader that has begun on an older
result can finish; :func:`superseded` lists what a clean-up may delete.

One job at a time may write to a path; any number may read.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

LOG_SCHEMA = "run BIGINT, folder STRING, last_value STRING"


def log_entries(spark: SparkSession, path: str) -> list[Row]:
    """What was committed to ``path``, one small entry per run, oldest first."""
    try:
        return spark.read.schema(LOG_SCHEMA).json(f"{path}/_log/*").orderBy("run").collect()
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        return []


def new_folder(path: str, run: int) -> str:
    """A folder for the data of a run; a repeated run takes another one."""
    return f"{path}/run-{run:06d}-{uuid.uuid4().hex[:8]}"


def commit(spark: SparkSession, path: str, run: int, folder: str | None, last_value: str | None = None) -> None:
    """Let readers see a complete folder from now on."""
    entry = {"run": F.lit(run), "folder": F.lit(folder), "last_value": F.lit(last_value)}
    row = spark.range(0, 1, 1, 1).select(*[v.cast("bigint" if k == "run" else "string").alias(k) for k, v in entry.items()])
    row.write.json(f"{path}/_log/{run:06d}-{uuid.uuid4().hex[:8]}")


def publish(df: DataFrame, path: str) -> str:
    """Make ``df`` the published result of ``path``, in place of the last one; returns its folder.

    ``df`` may read the result that it replaces.
    """
    spark = df.sparkSession
    run = max((e["run"] for e in log_entries(spark, path)), default=0) + 1
    folder = new_folder(path, run)
    df.write.parquet(folder)
    commit(spark, path, run, folder)
    return folder


def read_published(spark: SparkSession, path: str) -> DataFrame:
    """The last complete result of a path."""
    entries = log_entries(spark, path)
    if not entries:
        raise LookupError(f"nothing was published in {path}")
    return spark.read.parquet(entries[-1]["folder"])


def publish_table(df: DataFrame, table: str, path: str) -> None:
    """Replace the rows that a catalog name shows: the data is complete before the name is pointed at it."""
    folder = publish(df, path).replace("`", "``")
    df.sparkSession.sql(f"CREATE OR REPLACE VIEW {table} AS SELECT * FROM parquet.`{folder}`")


def superseded(spark: SparkSession, path: str, keep: int = 1) -> list[str]:
    """Folders of published results older than the last ``keep``."""
    return [e["folder"] for e in log_entries(spark, path)[:-keep]]
