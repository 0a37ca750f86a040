"""Duplicate detection over binary files (compared by exact bytes, never decoded)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def dedupe_binary_files(blobs: DataFrame) -> DataFrame:
    """One row per distinct content: its lower-case hex MD5 and the smallest path.

    The digest is computed where the bytes are read; only (digest, path)
    pairs are shuffled, combined map-side by ``min``.
    """
    digests = blobs.select(F.md5("content").alias("md5"), "path")
    return digests.groupBy("md5").agg(F.min("path").alias("path"))
