"""Removing lines and passages that earlier documents already contain.

A line goes if any earlier line has the same words, however few they are.
Inside lines and across them, a passage goes if its words, ``MIN_WORDS`` or
more, stand in the same order earlier; every run of so many words is compared,
so a passage is found from its first word to its last wherever it begins.
Scripts without spaces are compared letter by letter.

So that not every run is shuffled, neighbouring runs are first compared
together. Each run of ``MIN_WORDS`` words names the smallest digest of the
shorter runs in it, its anchor. Neighbours mostly share it; they are a stretch.
Inside a repeated passage, stretches are equal as a whole, and one row each is
enough. Single runs are compared only where stretches with the same anchor
differ, as they do at the ends of a passage, or where a stretch repeats itself,
and only in the earliest document of each different stretch.

The earliest document of a run or stretch is a minimum, combined before the shuffle, and
is joined back to the occurrences, so a line that a third of all documents
share can be split over many tasks.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from batchlens.datasets import read_table
from batchlens.session import fresh_dir

#: Shorter repeats inside lines (common phrases) stay.
MIN_WORDS = 24
#: Letters of scripts without spaces that count as one word.
LETTERS_A_WORD = 3
# Words in the shorter runs.
_SHORT = 8
# Thai to Lao, Myanmar, Khmer, kana, Han.
_UNSPACED = [(0x0E00, 0x0EFF), (0x1000, 0x109F), (0x1780, 0x17FF), (0x3040, 0x30FF), (0x31F0, 0x31FF), (0x3400, 0x4DBF), (0x4E00, 0x9FFF), (0xF900, 0xFAFF), (0x20000, 0x3FFFF)]
_SPACE, _LETTER = 1, 2
# Of each character: white space, a letter of a script without spaces, or neither.
_KINDS = np.zeros(0x110000, np.uint8)
_KINDS[[c for c in range(0x3001) if chr(c).isspace()]] = _SPACE
for _first, _last in _UNSPACED:
    _KINDS[_first:_last + 1] = _LETTER
_FACTOR = 0x9E3779B97F4A7C15
_INVERSE = pow(_FACTOR, -1, 1 << 64)


def _mixed(values: np.ndarray) -> np.ndarray:
    return (values ^ (values >> np.uint64(32))) * np.uint64(_FACTOR)


def _new_powers(base: int, n: int) -> np.ndarray:
    powers = np.full(n + 1, base, np.uint64)
    powers[0] = 1
    return np.cumprod(powers)


# Enough for most texts.
_FIRST_POWERS = {base: _new_powers(base, 1 << 15) for base in (_FACTOR, _INVERSE)}


def _powers(base: int, n: int) -> np.ndarray:
    first = _FIRST_POWERS[base]
    return first[:n + 1] if n < len(first) else _new_powers(base, n)


class _Runs:
    """Digests of any runs of a text's words, or of its characters, each from two sums over those before."""

    def __init__(self, words: np.ndarray):
        self.sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(words * _powers(_FACTOR, len(words))[:-1], dtype=np.uint64)])
        self.inverse = _powers(_INVERSE, len(words))

    def digests(self, begin: np.ndarray, end: np.ndarray) -> np.ndarray:
        return _mixed((self.sums[end] - self.sums[begin]) * self.inverse[begin] + (end - begin).astype(np.uint64))


def _smallest(values: np.ndarray, width: int) -> np.ndarray:
    """The minimum of every ``width`` values that follow one another."""
    low, reach = values, 1
    while reach * 2 <= width:
        low, reach = np.minimum(low[:-reach], low[reach:]), reach * 2
    count = len(values) - width + 1
    return np.minimum(low[:count], low[width - reach:width - reach + count])


def _stretches(runs: _Runs, n_words: int, min_words: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Anchors of the stretches, their first runs, and the first run after each."""
    if n_words < min_words:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)
    size = min(_SHORT, min_words)
    at = np.arange(n_words - size + 1)
    anchors = _smallest(runs.digests(at, at + size), min_words - size + 1)
    begin = np.flatnonzero(np.concatenate([[True], anchors[1:] != anchors[:-1]]))
    return anchors[begin], begin, np.append(begin[1:], len(anchors))


def _characters(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)


def _borders(kinds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where words begin, and the places after their ends."""
    letter, other = kinds == _LETTER, np.concatenate([[False], kinds == 0, [False]])
    return np.flatnonzero(letter | (other[1:-1] & ~other[:-2])), np.flatnonzero(letter | (other[1:-1] & ~other[2:])) + 1


def _lines(text: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Digests of the text's words, two of each line that has any, and the number of words up to each line's end."""
    characters = _characters(text.lower())
    starts, stops = _borders(_KINDS[characters])
    words = _Runs(_mixed(characters * np.uint64(_FACTOR))).digests(starts, stops)
    ends = np.unique(np.concatenate([[0], np.searchsorted(starts, np.flatnonzero(characters == ord("\n"))), [len(words)]]))
    lines = b"".join(xxhash.xxh3_128_digest(words[a:b].tobytes()) for a, b in zip(ends, ends[1:]))
    return words, np.frombuffer(lines, np.uint64).reshape(-1, 2), ends


def _pairs(anchors: np.ndarray, digests: np.ndarray) -> np.ndarray:
    """One number for each pair; only for use inside a text."""
    return anchors * np.uint64(_FACTOR) ^ digests


def _again(values: np.ndarray) -> np.ndarray:
    """Whether the same value stands further ahead."""
    again = np.ones(len(values), bool)
    again[np.unique(values, return_index=True)[1]] = False
    return again


def _repeating(runs: _Runs, begin: np.ndarray, end: np.ndarray, min_words: int) -> np.ndarray:
    """Whether a stretch has a run that stands further ahead, as in one word said again and again."""
    if not len(begin):
        return np.zeros(0, bool)
    at = np.arange(end[-1])
    own = runs.digests(at, at + min_words)
    ordered = np.sort(own)
    if not (ordered[1:] == ordered[:-1]).any():
        return np.zeros(len(begin), bool)
    return np.logical_or.reduceat(_again(own), begin)


def units_to_compare(text: str, min_words: int = MIN_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """Anchors and digests of the text's lines and stretches.

    One that stands at several places, or repeats itself, is listed twice.
    """
    words, lines, _ = _lines(text)
    runs = _Runs(words)
    anchors, begin, after = _stretches(runs, len(words), min_words)
    anchors = np.concatenate([lines[:, 0], anchors])
    digests = np.concatenate([lines[:, 1], runs.digests(begin, after + min_words - 1)])
    _, first, n = np.unique(_pairs(anchors, digests), return_index=True, return_counts=True)
    repeating = np.concatenate([np.zeros(len(lines), bool), _repeating(runs, begin, after, min_words)])
    listed = np.concatenate([first, first[(n > 1) | repeating[first]]])
    return anchors[listed].view(np.int64), digests[listed].view(np.int64)


def possible_repeats(text: str, shared: pa.StructArray, min_words: int = MIN_WORDS) -> list:
    """Repeats, and single runs that may be some, as columns.

    ``shared`` lists the text's lines and stretches whose anchors occur
    elsewhere: anchor, digest, the earliest document with it, whether that is
    this one (``here``), and whether the anchor has other stretches
    (``varied``). The columns are: anchor and digest of the first run (or of
    the line), offsets of the first character and after the last one, the same
    in words (each ``LETTERS_A_WORD`` long, a letter of a script without spaces
    1), whether it is known to be a repeat, whether it is a whole line, and the
    earliest document.
    """
    words, lines, ends = _lines(text)
    kinds = _KINDS[_characters(text)]
    starts, stops = _borders(kinds)
    place = np.concatenate([[0], np.cumsum(np.where(kinds[starts] == _LETTER, 1, LETTERS_A_WORD))])

    anchor, digest, here, varied = (shared.field(k).to_numpy(zero_copy_only=False) for k in ("anchor", "digest", "here", "varied"))
    known_pairs = _pairs(anchor.view(np.uint64), digest.view(np.uint64))
    order = np.argsort(known_pairs)

    def listed(pairs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        entry = order[np.searchsorted(known_pairs, pairs, sorter=order).clip(max=len(order) - 1)]
        return entry, known_pairs[entry] == pairs

    pairs = _pairs(lines[:, 0], lines[:, 1])
    entry, found = listed(pairs)
    whole = np.flatnonzero(found & (~here[entry] | _again(pairs)))
    line_entry = entry[whole]

    runs = _Runs(words)
    anchors, begin, end = _stretches(runs, len(words), min_words)
    pairs = _pairs(anchors, runs.digests(begin, end + min_words - 1))
    entry, found = listed(pairs)
    repeated = found & (~here[entry] | _again(pairs))
    single = found & ~repeated & (varied[entry] | _repeating(runs, begin, end, min_words))
    # Repeated stretches as they are, the others run by run.
    n = np.where(single, end - begin, repeated.astype(np.int64))
    of = np.repeat(np.arange(len(begin)), n)
    first = begin[of] + np.arange(len(of)) - np.repeat(np.cumsum(n) - n, n)
    last = np.where(single[of], first + 1, end[of])
    run = runs.digests(first, first + min_words)
    known = repeated[of]
    singles = np.flatnonzero(~known)
    known[singles] = _again(_pairs(anchors[of[singles]], run[singles]))
    # Repeats that follow one another are one.
    opens = np.flatnonzero(~(known & np.append(False, known[:-1]) & (first == np.append(-1, last[:-1]))))
    last = last[np.append(opens[1:], len(last))[:len(opens)] - 1] + min_words - 1
    of, first, run, known = of[opens], first[opens], run[opens], known[opens]

    first, last = np.concatenate([ends[whole], first]), np.concatenate([ends[whole + 1], last])
    return [np.concatenate([lines[whole, 0], anchors[of]]).view(np.int64), np.concatenate([lines[whole, 1], run]).view(np.int64),
            starts[first], stops[last - 1], place[first], place[last], np.concatenate([np.ones(len(whole), bool), known]),
            np.arange(len(first)) < len(whole), shared.field("first").take(pa.array(np.concatenate([line_entry, entry[of]])))]


def _list_array(own: list, values: pa.Array) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(np.cumsum([0, *own]), pa.int32()), values)


def repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_words: int = MIN_WORDS) -> DataFrame:
    """Rows (doc_id, start, end, n_words, first_doc_id): the passages to remove.

    Offsets count characters, end exclusive. Repeats that touch are one
    passage. ``first_doc_id`` is the earliest document with the passage's
    beginning; it may be the same document. Null and empty texts have no
    passages. Rows that repeat an id are one document: they don't count as
    repeats of each other. Rows without an id are one document too, later than
    all others. Intermediate tables are written to the shared folder.
    """
    spark = docs.sparkSession
    id_type = docs.schema[id_col].dataType.simpleString()

    @F.arrow_udf("array<struct<anchor: long, digest: long>>")
    def compare(texts: pa.Array) -> pa.Array:
        own = [units_to_compare(t.as_py() or "", min_words) for t in texts]
        columns = [pa.array(np.concatenate([np.zeros(0, np.int64), *c])) for c in (zip(*own) if own else ([], []))]
        return _list_array([len(x[0]) for x in own], pa.StructArray.from_arrays(columns, names=["anchor", "digest"]))

    @F.arrow_udf(f"array<struct<anchor: long, digest: long, start: int, end: int, from: int, to: int, known: boolean, whole: boolean, first: {id_type}>>")
    def locate(texts: pa.Array, shared: pa.Array) -> pa.Array:
        own = [possible_repeats(t.as_py() or "", s.values, min_words) for t, s in zip(texts, shared)]
        kinds = {"anchor": pa.int64(), "digest": pa.int64(), "start": pa.int32(), "end": pa.int32(), "from": pa.int32(), "to": pa.int32(),
                 "known": pa.bool_(), "whole": pa.bool_(), "first": shared.type.value_type.field("first").type}
        columns = [pa.concat_arrays([pa.array(x).cast(k) for x in c]) for c, k in zip(zip(*own), kinds.values())] or [pa.array([], k) for k in kinds.values()]
        return _list_array([len(x[0]) for x in own], pa.StructArray.from_arrays(columns, names=list(kinds)))

    def stored(rows: DataFrame, label: str) -> DataFrame:
        path = fresh_dir(spark, label)
        rows.write.parquet(path)
        return spark.read.parquet(path)

    texts = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    # Read twice, worked out once.
    units = stored(texts.select("doc_id", compare("text").alias("units")), "stretches").select("doc_id", F.inline("units"))
    several = units.groupBy("anchor").agg(F.count("*").alias("n")).where("n > 1").select("anchor")
    shared = stored(units.join(several, "anchor"), "shared-stretches")
    different = shared.groupBy("anchor", "digest").agg(F.min("doc_id").alias("first"))
    varied = different.groupBy("anchor").agg((F.count("*") > 1).alias("varied"))
    entry = F.struct("anchor", "digest", "first", F.col("doc_id").eqNullSafe(F.col("first")).alias("here"), "varied")
    by_text = (shared.join(different.join(varied, "anchor"), ["anchor", "digest"])
               .groupBy(F.col("doc_id").alias("shared_in")).agg(F.collect_set(entry).alias("shared")))
    placed = stored(texts.join(by_text, F.col("doc_id").eqNullSafe(F.col("shared_in"))).select("doc_id", F.inline(locate("text", "shared"))), "possible-repeats")

    earliest = (placed.groupBy("anchor", "digest").agg(F.min("first").alias("first_doc_id"), F.count("*").alias("n"), F.max("known").alias("any_known"))
                .where("n > 1 or any_known").drop("n", "any_known"))
    later = F.col("known") | ~F.col("doc_id").eqNullSafe(F.col("first_doc_id"))
    repeats = placed.join(earliest, ["anchor", "digest"]).where(later).select("doc_id", "start", "end", "from", "to", "whole", "first_doc_id")
    in_order = Window.partitionBy("doc_id").orderBy("from", "to")
    reach = F.max("to").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    runs = repeats.withColumn("begins", (F.col("from") > F.coalesce(reach, F.lit(-1))).cast("int")).withColumn("run", F.sum("begins").over(in_order))
    size = F.max("to") - F.min("from")
    return (runs.groupBy("doc_id", "run")
            .agg(F.min("start").alias("start"), F.max("end").alias("end"), F.ceil(size / LETTERS_A_WORD).alias("n_words"),
                 F.min_by("first_doc_id", F.struct("from", "first_doc_id")).alias("first_doc_id"), (F.max("whole") | (size >= LETTERS_A_WORD * min_words)).alias("goes"))
            .where("goes").drop("run", "goes"))


def remove_passages(docs: DataFrame, passages: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents without the passages, in ``text_col``; ``removed_spans`` keeps their original offsets.

    Documents without passages stay as they are, with a null ``removed_spans``.
    A column that already has this name is replaced.
    """
    docs = docs.drop("removed_spans")
    spans = passages.groupBy("doc_id").agg(F.sort_array(F.collect_list(F.struct("start", "end"))).alias("removed_spans")).withColumnRenamed("doc_id", "spans_of")
    joined = docs.join(spans, docs[id_col] == spans["spans_of"], "left").drop("spans_of")
    text = F.col(text_col)
    begin = F.struct(F.lit("").alias("kept"), F.lit(0).alias("at"))
    rest = F.aggregate("removed_spans", begin,
                       lambda a, s: F.struct(F.concat(a["kept"], F.substring(text, a["at"] + 1, F.greatest(s["start"] - a["at"], F.lit(0)))).alias("kept"),
                                             F.greatest(s["end"], a["at"]).alias("at")),
                       lambda a: F.concat(a["kept"], F.substring(text, a["at"] + 1, F.length(text))))
    return joined.withColumn(text_col, F.when(F.col("removed_spans").isNull(), text).otherwise(rest))


def document_repeats(spark: SparkSession, root: str) -> DataFrame:
    """Every passage that repeats one of an earlier document, with its offsets and where it stood first."""
    return repeated_passages(read_table(spark, root, "documents"))
