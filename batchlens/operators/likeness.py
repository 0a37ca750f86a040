"""Files that share most of their bytes, found without comparing every two of them.

A piece is any run of 64 bytes. Each file is reduced, where it is read, to the
smallest digests of its distinct pieces. Two files with nearly the same pieces
have nearly the same smallest digests, so files that agree in one of several
small groups of them are compared, and their likeness is the share of common
digests. Files with up to ``KEPT`` distinct pieces are compared exactly.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

PIECE = 64
#: Digests kept of a file. A likeness of 0.85 is then off by 0.3 % on average.
KEPT = 1 << 14
# Pairs of groups of digests. Files of likeness 0.9 agree in none of them once in 10^8.
_BANDS = 12
# Bytes digested at once, so that memory doesn't grow with a file.
_AT_ONCE = 1 << 20
SUMMARY = "path string, content_sha256 string, pieces double, digests array<bigint>, bands array<bigint>"
_VALUES = np.random.default_rng(64).integers(0, 1 << 63, 256, np.uint64)


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def piece_digests(content: bytes) -> np.ndarray:
    """The smallest digests of the distinct pieces, ascending; a shorter file is one piece."""
    if len(content) < PIECE:
        whole = hashlib.blake2b(content, digest_size=8).digest()
        return np.frombuffer(whole, np.uint64) >> np.uint64(1)
    smallest = np.empty(0, np.uint64)
    for start in range(0, len(content) - PIECE + 1, _AT_ONCE):
        runs, length, factor = _VALUES[np.frombuffer(content[start:start + _AT_ONCE + PIECE - 1], np.uint8)], 1, 0x9E3779B97F4A7C15
        while length < PIECE:  # from runs of some length to runs twice as long
            runs = runs[:-length] * np.uint64(factor) + runs[length:]
            length, factor = 2 * length, factor * factor % (1 << 64)
        smallest = np.unique(np.concatenate([smallest, _mixed(runs) >> np.uint64(1)]))[:KEPT]
    return smallest


def _bands(digests: np.ndarray) -> np.ndarray:
    """One number for every two of the groups that the digests fall into, made of the smallest of each."""
    groups, first = np.unique(digests % np.uint64(2 * _BANDS), return_index=True)
    smallest = np.zeros(2 * _BANDS, np.uint64)
    smallest[groups.astype(int)] = digests[first] + np.uint64(1)
    pairs = smallest.reshape(_BANDS, 2)
    number = np.arange(1, _BANDS + 1, dtype=np.uint64)
    keys = _mixed(_mixed(pairs[:, 0] + number) * np.uint64(3) + pairs[:, 1])
    return keys[pairs.any(axis=1)].view(np.int64)


def summarize_files(blobs: DataFrame) -> DataFrame:
    """One row per file that isn't empty: digest of its content, about how many distinct pieces, their smallest digests and what to match."""
    def summarize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, content in zip(*batch.columns):
                data = content.as_py()
                found = piece_digests(data)
                n = float(len(found)) if len(found) < KEPT else (KEPT - 1) * 2.0 ** 63 / float(found[-1])
                row = {"path": path.as_py(), "content_sha256": hashlib.sha256(data).hexdigest(), "pieces": n,
                       "digests": found.view(np.int64), "bands": _bands(found)}
                yield pa.RecordBatch.from_arrays([pa.array([v]) for v in row.values()], names=list(row))

    return blobs.where(F.length("content") > 0).select("path", "content").mapInArrow(summarize, SUMMARY)


@F.arrow_udf(T.DoubleType())
def _likeness(a: pa.Array, b: pa.Array) -> pa.Array:
    shares = []
    for x, y in zip(a, b):
        x, y = (v.values.to_numpy() for v in (x, y))
        upto = min((v[-1] for v in (x, y) if len(v) == KEPT), default=None)  # beyond it, digests of a file are missing
        if upto is not None:
            x, y = x[x <= upto], y[y <= upto]
        common = len(np.intersect1d(x, y, assume_unique=True))
        shares.append(common / (len(x) + len(y) - common))
    return pa.array(shares, pa.float64())


def similar_files(summaries: DataFrame, least: float = 0.85) -> DataFrame:
    """(path_a, path_b, likeness) of different contents that share at least ``least`` of their distinct pieces.

    Equal contents are one, named by their smallest path. ``summaries`` are
    read several times; pass a stored table.
    """
    named = summaries.groupBy("content_sha256").agg(F.min("path").alias("path"))
    files = summaries.join(named, ["path", "content_sha256"], "left_semi")
    matched = files.select("path", "pieces", F.explode("bands").alias("band"))
    other = matched.toDF("path_b", "pieces_b", "band")
    # Sets of very different sizes can't be alike; sizes are estimates, hence the margin.
    near = F.least("pieces", "pieces_b") >= (least - 0.05) * F.greatest("pieces", "pieces_b")
    pairs = matched.join(other, "band").where((F.col("path") < F.col("path_b")) & near).select(F.col("path").alias("path_a"), "path_b").distinct()
    digests = files.select("path", "digests")
    both = pairs.join(digests.toDF("path_a", "of_a"), "path_a").join(digests.toDF("path_b", "of_b"), "path_b")
    return both.select("path_a", "path_b", _likeness("of_a", "of_b").alias("likeness")).where(F.col("likeness") >= least)
