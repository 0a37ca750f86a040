"""Near-duplicate documents by SimHash fingerprints.

A fingerprint is embedded as the number of set bits in each two-bit segment,
a point with 32 coordinates. The Manhattan distance of two points is a lower
bound on the number of differing bits, so fingerprints within ``max_bits``
bits lie within that distance on the grid. The coordinates are cut into
``max_bits + 3`` blocks; a distance of ``max_bits`` leaves at least three
blocks equal, so every close pair shares a grid cell for some three blocks.
Inside a cell the exact bit distance decides.

Equal fingerprints are collapsed first, so a text copied any number of times
is one point. Inside a cell each fingerprint is linked to its group once
(never to all partners), so links grow with fingerprints, not with pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from batchlens.datasets import read_table
from batchlens.llm.components import connected_components
from batchlens.session import shared_dir

SHINGLE_WORDS = 3
MAX_BITS = 3
HASH_SEED = 42
SEGMENTS = 32
# Shingle hashes whose bits are counted at once: bounds memory for very long texts.
_COUNT_AT_ONCE = 1 << 17


def fingerprint(text: str | None, words_per_shingle: int = SHINGLE_WORDS) -> int:
    """The 64-bit SimHash of a text's word shingles, repeats included; 0 without words."""
    words = (text or "").encode().lower().split()  # on bytes both touch ASCII only
    if not words:
        return 0
    if len(words) <= words_per_shingle:
        shingles = [b" ".join(words)]
    else:
        shingles = map(b" ".join, zip(*(words[k:] for k in range(words_per_shingle))))
    digest, seed = xxhash.xxh64_intdigest, HASH_SEED
    hashes = np.array([digest(s, seed) for s in shingles], dtype=">u8")
    ones = np.zeros(64, dtype=np.int64)
    for start in range(0, len(hashes), _COUNT_AT_ONCE):
        part = hashes[start:start + _COUNT_AT_ONCE]
        ones += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int32)
    return int.from_bytes(np.packbits(2 * ones > len(hashes)).tobytes(), "big")


def add_fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                     words_per_shingle: int = SHINGLE_WORDS) -> DataFrame:
    """Rows (doc_id, bits): the fingerprint of every text as a BIGINT holding its 64 bits."""
    @F.arrow_udf("long")
    def simhash(texts: pa.Array) -> pa.Array:
        values = (fingerprint(t.as_py(), words_per_shingle) for t in texts)
        return pa.array(np.fromiter(values, dtype=np.uint64, count=len(texts)).view(np.int64))

    return docs.select(F.col(id_col).alias("doc_id"), simhash(F.col(text_col)).alias("bits"))


def _cell_masks(max_bits: int) -> list[int]:
    """For every choice of three blocks of coordinates, the fingerprint bits that hold them."""
    blocks = np.array_split(np.arange(SEGMENTS), max_bits + 3)
    masks = [sum(3 << (2 * int(s)) for s in block) for block in blocks]
    return [sum(chosen) - (1 << 64 if sum(chosen) >> 63 else 0) for chosen in combinations(masks, 3)]


def _spanning_links(points: np.ndarray, max_bits: int) -> Iterator[tuple[int, int]]:
    """Links that join everything within reach; each point but the first of a group is linked once."""
    rest = points
    while len(rest) > 1:
        frontier, rest = [rest[0]], rest[1:]
        while frontier and len(rest):
            here = frontier.pop()
            close = np.bitwise_count(rest ^ here) <= max_bits
            if close.any():
                found = rest[close]
                yield from ((int(here), int(x)) for x in found)
                frontier.extend(found)
                rest = rest[~close]


def close_fingerprints(fingerprints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links (a, b) whose components are those of all pairs of distinct ``bits`` within ``max_bits``.

    A cell is held as eight bytes per distinct fingerprint, the only state of a task.
    """
    low = F.lit(0x5555555555555555)
    upper = F.shiftrightunsigned("bits", 1)
    both, one = (F.col("bits").bitwiseAND(upper).bitwiseAND(low), F.col("bits").bitwiseXOR(upper).bitwiseAND(low))
    counts = F.shiftleft(both, 1).bitwiseOR(one)  # 0, 1 or 2 set bits in each two-bit segment
    cells = F.array(*[F.struct(F.lit(k).alias("k"), counts.bitwiseAND(F.lit(m)).alias("cell"))
                      for k, m in enumerate(_cell_masks(max_bits))])
    placed = fingerprints.select("bits", F.explode(cells).alias("at")).select(F.xxhash64("at.k", "at.cell").alias("cell"), "bits")

    def within_cells(cell: np.ndarray, bits: np.ndarray) -> pa.RecordBatch:
        starts = np.flatnonzero(np.r_[True, cell[1:] != cell[:-1]])
        ends = np.r_[starts[1:], len(cell)]
        found = [x for i in np.flatnonzero(ends - starts > 1) for x in _spanning_links(bits[starts[i]:ends[i]], max_bits)]
        pairs = np.array(found, dtype=np.uint64).reshape(-1, 2).view(np.int64)
        return pa.RecordBatch.from_arrays([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], names=["a", "b"])

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cell, bits = np.empty(0, np.int64), np.empty(0, np.uint64)
        for batch in batches:
            cell = np.r_[cell, batch.column(0).to_numpy()]
            bits = np.r_[bits, batch.column(1).to_numpy().view(np.uint64)]
            if len(cell) and cell[0] != cell[-1]:  # the last cell may go on in the next batch
                last = np.searchsorted(cell, cell[-1])
                yield within_cells(cell[:last], bits[:last])
                cell, bits = cell[last:], bits[last:]
        if len(cell):
            yield within_cells(cell, bits)

    return placed.repartition("cell").sortWithinPartitions("cell").mapInArrow(link, "a long, b long")


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    words_per_shingle: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """One row per document: doc_id, bits (its fingerprint), component_id.

    Documents are linked when their fingerprints differ in at most
    ``max_bits`` bits; component_id is the smallest id reachable, the
    document's own included. Texts without words (null, empty, white space)
    have fingerprint zero and are linked like any other. Rows without an id
    take part but never name a component. Other columns are not read.
    """
    shared_dir(docs.sparkSession)
    marked = add_fingerprints(docs, id_col, text_col, words_per_shingle).checkpoint()
    points = marked.groupBy("bits").agg(F.min("doc_id").alias("lowest"))
    roots = connected_components(close_fingerprints(points, max_bits))
    grouped = points.join(roots, points["bits"] == roots["node"], "left").select("bits", "lowest", F.coalesce("root", "bits").alias("root"))
    names = grouped.groupBy("root").agg(F.min("lowest").alias("component_id"))
    labels = grouped.join(names, "root").select("bits", "component_id")
    return marked.join(labels, "bits").select("doc_id", "bits", "component_id")


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                         words_per_shingle: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """The documents with one of each near-duplicate group, the one with the smallest id.

    Rows without an id stay; rows that share an id stay or go together.
    """
    groups = near_duplicates(docs, id_col, text_col, words_per_shingle, max_bits)
    later = groups.where("doc_id <> component_id").select(F.col("doc_id").alias("later_id")).distinct()
    return docs.join(later, docs[id_col] == later["later_id"], "left_anti")


def document_fingerprints(spark: SparkSession, root: str) -> DataFrame:
    """Every document's fingerprint in hexadecimal and the near-duplicate group it belongs to."""
    groups = near_duplicates(read_table(spark, root, "documents"))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id")
