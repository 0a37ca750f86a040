"""Shards of near-equal size by a k-d tree over document metadata.

The tree splits the documents at weighted medians, each time along the
dimension in which a part is widest, until every leaf is one shard. Medians
are found by histograms: one aggregation gives the bytes in a few thousand
bins for every part of a level, the bin that holds the cut is divided again,
and the search ends when it holds next to nothing or a single key. The driver
sees only histograms, whose size depends on the number of shards.

Both dimensions, a text's size and its checksum, depend on the text alone, so
equal texts fall into one shard; only a group of copies too large for that is
cut, by document id.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from batchlens.datasets import read_table
from batchlens.session import shared_dir

BINS = 8192
#: A cut may be off by this share of a shard.
TOLERANCE = 0.002
#: Copies of one text stay together up to this share of a shard.
WHOLE_GROUP = 0.01
# Sort keys of the two dimensions: the other dimension breaks ties.
_KEYS = {"size": "shiftleft(least(size, 2147483647L), 32) | text_crc32", "text_crc32": "shiftleft(text_crc32, 31) | least(size, 2147483647L)"}


@dataclass
class Part:
    """Documents for ``shards`` shards from ``first`` on; ``cut`` splits them once it is known."""

    first: int
    shards: int
    key: str = "size"
    cut: tuple[int, int | None] | None = None
    low: "Part | None" = None
    high: "Part | None" = None

    def shard(self) -> Column:
        """The first shard of the leaf that a row belongs to."""
        if self.cut is None:
            return F.lit(self.first)
        at, by_id = self.cut
        key = F.expr(_KEYS[self.key])
        below = key < at if by_id is None else (key < at) | ((key == at) & (F.col("place") < by_id))
        return F.when(below, self.low.shard()).otherwise(self.high.shard())


@dataclass
class _Search:
    """The range that holds a part's cut, and the bytes still to go below the cut."""

    low: int
    high: int
    missing: float
    leaf: float
    group: int | None = None  # set while a single key is being divided by document id
    done: bool = False


def _narrow(part: Part, search: _Search, bins: list[tuple[int, int]], width: int) -> None:
    """Choose the bin in which the cut lies; stop where its border is near enough."""
    bytes_in = 0
    for k, size in bins:
        if search.missing < size or (k, size) == bins[-1]:
            bytes_in = size
            break
        search.missing -= size
    low = search.low + k * width
    single = width == 1
    if bytes_in <= TOLERANCE * search.leaf or (single and (search.group is not None or bytes_in <= WHOLE_GROUP * search.leaf)):
        border = low if search.missing < bytes_in / 2 else low + width
        part.cut = (border, None) if search.group is None else (search.group, border)
        search.done = True
    elif single:
        search.group, search.low, search.high = low, None, None
    else:
        search.low, search.high = low, min(low + width, search.high)


def _cut_level(rows: DataFrame, parts: list[Part], root: Part, leaf: float, ranges: dict[str, float]) -> None:
    """Find the cuts of all parts of one level together."""
    placed = rows.withColumn("part", root.shard())
    keys = {k: F.expr(v) for k, v in _KEYS.items()}
    wide = {r["part"]: r for r in placed.groupBy("part").agg(
        F.sum("size").alias("bytes"), *[f(c).alias(f"{n}_{c}") for c in _KEYS for n, f in (("min", F.min), ("max", F.max))],
        *[f(keys[c]).alias(f"{n}_key_{c}") for c in _KEYS for n, f in (("min", F.min), ("max", F.max))]).collect()}
    searches = {}
    for part in parts:
        own = wide.get(part.first)
        if own is None:  # no documents: any cut will do
            part.cut = (0, None)
            continue
        part.key = max(_KEYS, key=lambda c: (own[f"max_{c}"] - own[f"min_{c}"]) / ranges[c])
        searches[part.first] = _Search(own[f"min_key_{part.key}"], own[f"max_key_{part.key}"] + 1, own["bytes"] * (part.shards // 2) / part.shards, leaf)
    by_first = {p.first: p for p in parts}
    while open_ones := {k: s for k, s in searches.items() if not s.done}:
        if fresh := [k for k, s in open_ones.items() if s.low is None]:  # a group of copies to be cut by id
            inside = F.lit(False)
            for k in fresh:
                inside = inside | ((F.col("part") == k) & (keys[by_first[k].key] == open_ones[k].group))
            for r in placed.where(inside).groupBy("part").agg(F.min("place").alias("low"), F.max("place").alias("high")).collect():
                open_ones[r["part"]].low, open_ones[r["part"]].high = r["low"], r["high"] + 1
        bin_of, widths = F.lit(None).cast("long"), {}
        for k, s in open_ones.items():
            widths[k] = -(-(s.high - s.low) // BINS)
            value = keys[by_first[k].key] if s.group is None else F.col("place")
            here = (F.col("part") == k) & (value >= s.low) & (value < s.high)
            if s.group is not None:
                here = here & (keys[by_first[k].key] == s.group)
            bin_of = F.when(here, F.floor((value - s.low) / widths[k]) if widths[k] == 1 else F.expr("0L") + ((value - s.low) - F.pmod(value - s.low, F.lit(widths[k]))) / widths[k]).otherwise(bin_of)
        found = placed.withColumn("bin", bin_of.cast("long")).where("bin is not null").groupBy("part", "bin").agg(F.sum("size").alias("bytes")).collect()
        for k, s in open_ones.items():
            _narrow(by_first[k], s, sorted((r["bin"], r["bytes"]) for r in found if r["part"] == k), widths[k])


def grow_tree(rows: DataFrame, shards: int) -> Part:
    """The k-d tree for rows (size, text_crc32, place)."""
    root = Part(0, shards)
    whole = rows.agg(F.sum("size").alias("bytes"), *[(F.max(c) - F.min(c)).alias(c) for c in _KEYS]).first()
    level = [root] if shards > 1 else []
    while level:
        _cut_level(rows, level, root, (whole["bytes"] or 0) / shards, {c: max(whole[c] or 0, 1) for c in _KEYS})
        for part in level:
            part.low = Part(part.first, part.shards // 2)
            part.high = Part(part.first + part.shards // 2, part.shards - part.shards // 2)
        level = [p for part in level for p in (part.low, part.high) if p.shards > 1]
    return root


def assign_shards(docs: DataFrame, shards: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: doc_id, size, text_crc32, shard (from 0) and slot, its place in the shard.

    A document weighs its UTF-8 bytes and eight more; a null text has none.
    Slots are gapless from 0. Rows that repeat an id each get a slot; a null
    id is placed before all others. Other columns are not read.
    """
    spark = docs.sparkSession
    shared_dir(spark)
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.select(F.col(id_col).alias("doc_id"), (F.octet_length(text) + F.lit(8)).cast("long").alias("size"), F.crc32(text).alias("text_crc32"),
                       F.coalesce(F.col(id_col), F.lit(-1)).cast("long").alias("place")).checkpoint()
    placed = rows.withColumn("shard", grow_tree(rows, shards).shard())
    # Slots are counted within chunks of a shard and moved up by the chunks before, so no task numbers a whole shard.
    chunks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    placed = placed.withColumn("chunk", F.pmod(F.xxhash64("place"), F.lit(chunks)))
    before = Window.partitionBy("shard").orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    offsets = placed.groupBy("shard", "chunk").agg(F.count("*").alias("n")).select("shard", "chunk", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("offset"))
    within = F.row_number().over(Window.partitionBy("shard", "chunk").orderBy("place"))
    return (placed.withColumn("nth", within).join(F.broadcast(offsets), ["shard", "chunk"])
            .select("doc_id", "size", "text_crc32", "shard", (F.col("offset") + F.col("nth") - 1).cast("long").alias("slot")))


def document_shards(spark: SparkSession, root: str) -> DataFrame:
    """Every document's shard of 24 with near-equal bytes. ``grown_shard`` is for layouts by key and stays null."""
    placed = assign_shards(read_table(spark, root, "documents"), 24)
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
