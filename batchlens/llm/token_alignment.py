"""Which tokens of one tokenizer stand for which tokens of another.

Both tokenizers report spans of the text: the byte-level one in characters,
the SentencePiece one in bytes. Where a character is written by several
tokens these spans say only where it begins or ends; the bytes of the tokens
themselves then tell where each one ends. Places where tokens of both end cut
the text into groups, and the two tokens that end there are linked.

Both tokenizers begin a new token at a space before a letter or digit, so a
text is aligned word by word and frequent words only once in each task. Words
not met before are encoded together, many in one call of each tokenizer. How
often two ids are linked is counted over all documents. The most frequent
pairs, a bounded number, are joined to the links where they are; the rest
meet by a shuffle.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import sentencepiece
import tokenizers
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from batchlens.datasets import read_table
from batchlens.llm.remembered import Remembered
from batchlens.session import fresh_dir

BYTE_LEVEL_FILE = "byte_bpe_50k.json"
PIECE_FILE = "piece_bpe_32k.model"
#: So many pairs of ids at most are broadcast with their counts.
FREQUENT_PAIRS = 1_000_000
# A pair is one number: the first id above, the second one below these bits.
_BITS = 32
# Groups take several times the room of their text, so few texts are handed on together.
_ROWS_AT_ONCE = 128
# So many new words at most are encoded together.
_WORDS_AT_ONCE = 1000
# Spaces at which both tokenizers begin a new token, whatever stands around.
_BORDER = re.compile(r"(?<=[^ ▁]) (?=[^\W_])")
# Texts without these have such a border at every space.
_OTHER_SPACE = re.compile(r"\A | [\W_]| \Z|▁")


def _shown_bytes() -> dict[str, int]:
    """The character that stands for each byte in a byte-level vocabulary: printable ones for themselves, others from U+0100 on."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = sorted(set(range(256)) - set(plain))
    return {chr(b): b for b in plain} | {chr(0x100 + k): b for k, b in enumerate(others)}


class Aligner:
    """Aligns texts word by word."""

    def __init__(self, byte_level: bytes, pieces: bytes):
        self.new: dict[str, tuple[str, bytes, int]] = {}
        self.words = Remembered(self._align_word)
        self.first = tokenizers.Tokenizer.from_buffer(byte_level)
        self.first.encode_special_tokens = True  # their strings in a text are plain text
        shown = _shown_bytes()
        vocabulary = self.first.get_vocab()
        self.first_bytes = [b""] * (max(vocabulary.values()) + 1)
        for token, i in vocabulary.items():
            self.first_bytes[i] = bytes(map(shown.__getitem__, token)) if set(token) <= shown.keys() else token.encode()
        self.second = own = sentencepiece.SentencePieceProcessor(model_proto=pieces)
        self.second_bytes = [own.id_to_piece(i).replace("▁", " ").encode() for i in range(own.get_piece_size())]
        self.single = np.array([own.is_byte(i) for i in range(own.get_piece_size())])
        for i in np.flatnonzero(self.single).tolist():
            self.second_bytes[i] = bytes([int(own.id_to_piece(i)[3:5], 16)])
        self.first_sizes, self.second_sizes = (np.array([len(x) for x in tokens]) for tokens in (self.first_bytes, self.second_bytes))

    def _first_ends(self, text: str, ids: np.ndarray, spans: list[tuple[int, int]]) -> np.ndarray:
        """Where tokens end, in bytes, from their spans in characters."""
        begin, end = np.array(spans).T
        if text.isascii():
            return end
        code = np.frombuffer(text.encode("utf-32-le"), np.uint32)
        place = np.cumsum(np.concatenate([[0], 1 + (code > 0x7F) + (code > 0x7FF) + (code > 0xFFFF)]))
        # A character that goes on in the next token: the tokens' own bytes tell.
        return np.where(np.append(begin[1:] < end[:-1], False), np.cumsum(self.first_sizes[ids]), place[end])

    def _second_ends(self, ids: np.ndarray, spans: list[tuple[int, int]]) -> np.ndarray:
        """Where tokens end, in bytes, from their spans in the text behind the first space."""
        end = np.array([end for _, end in spans]) + 1
        # The spans of single bytes show only their character.
        return np.where(self.single[ids], np.cumsum(self.second_sizes[ids]), end)

    def align_words(self, words: list[str]) -> list[tuple[str, bytes, int]] | None:
        """Groups, links and token counts of each word with a space before it; None if a tokenizer changes any word's bytes.

        Both tokenizers must begin a new token at each word, as where ``align`` cuts a text.
        """
        text = " ".join(words)
        plain, first = text.encode(), self.first.encode(" " + text, add_special_tokens=False)
        second = self.second.encode(plain, return_type="offset_mapping")
        a, b = first.ids, second["ids"]
        if not b"".join([self.first_bytes[i] for i in a]) == b"".join([self.second_bytes[i] for i in b]) == b" " + plain:
            return None
        a_ids, b_ids = np.array(a), np.array(b)
        ends, k, n = np.intersect1d(self._first_ends(" " + text, a_ids, first.offsets), self._second_ends(b_ids, second["offsets"]),
                                    assume_unique=True, return_indices=True)
        links = a_ids[k] << _BITS | b_ids[n]
        groups, i, j = [], 0, 0
        for k_end, n_end in zip((k + 1).tolist(), (n + 1).tolist()):
            groups.append(f"{a[i]}|{b[j]}" if k_end - i == n_end - j == 1 else ",".join(map(str, a[i:k_end])) + "|" + ",".join(map(str, b[j:n_end])))
            i, j = k_end, n_end
        upto = np.searchsorted(ends, np.cumsum([len(w.encode()) + 1 for w in words]), "right")
        counts = np.diff((k + 1 << _BITS | n + 1)[upto - 1], prepend=0).tolist()
        upto = upto.tolist()
        return [(";".join(groups[x:y]), links[x:y].tobytes(), count) for x, y, count in zip([0, *upto], upto, counts)]

    def _align_word(self, word: str) -> tuple[str, bytes, int]:
        return self.new[word] if word in self.new else self.align_words([word])[0]

    def align(self, text: str | None) -> tuple[int, int, str, np.ndarray]:
        """Token counts of both, groups and links of a text; nothing if it is empty or a tokenizer changes its bytes."""
        nothing = 0, 0, "", np.empty(0, np.int64)
        if not text:
            return nothing
        words = _BORDER.split(text) if _OTHER_SPACE.search(text) else text.split(" ")
        missing = [w for w in dict.fromkeys(words) if w not in self.words and w not in self.words.before]
        self.new = {}
        for start in range(0, len(missing), _WORDS_AT_ONCE):
            part = missing[start:start + _WORDS_AT_ONCE]
            aligned = self.align_words(part)
            if aligned is None:
                return nothing
            self.new.update(zip(part, aligned))
        groups, links, counts = zip(*map(self.words.__getitem__, words))
        total = sum(counts)
        return total >> _BITS, total & (1 << _BITS) - 1, ";".join(groups), np.frombuffer(b"".join(links), np.int64)


@lru_cache(maxsize=1)
def aligner(byte_level: bytes, pieces: bytes) -> Aligner:
    """The aligner of this process for the contents of two tokenizer files."""
    return Aligner(byte_level, pieces)


def _content(path: str | None, name: str) -> bytes:
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def align_texts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                byte_level_path: str | None = None, piece_path: str | None = None) -> DataFrame:
    """One row per document: (doc_id, n_a, n_b, groups, links).

    ``groups`` lists the ids of both tokenizers between common ends, as in
    ``a1,a2|b1;a3|b2,b3``; ``links`` holds one number per common end, the
    first tokenizer's id times 2^32 plus the second's. A null or empty text,
    or one whose bytes a tokenizer changes, has no tokens. Repeated rows stay;
    other columns are not read.
    """
    context = docs.sparkSession.sparkContext
    files = context.broadcast((_content(byte_level_path, BYTE_LEVEL_FILE), _content(piece_path, PIECE_FILE)))

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = aligner(*files.value)
        for batch in batches:
            ids, texts = batch.columns
            for start in range(0, len(texts), _ROWS_AT_ONCE):
                a, b, groups, links = zip(*[own.align(t.as_py()) for t in texts[start:start + _ROWS_AT_ONCE]])
                ends = np.cumsum([0, *map(len, links)], dtype=np.int32)
                yield pa.RecordBatch.from_arrays([ids[start:start + _ROWS_AT_ONCE], pa.array(a, pa.int64()), pa.array(b, pa.int64()),
                                                  pa.array(groups, pa.string()), pa.ListArray.from_arrays(ends, np.concatenate(links))],
                                                 names=["doc_id", "n_a", "n_b", "groups", "links"])

    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(align, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, n_a long, n_b long, groups string, links array<long>")


def count_links(aligned: DataFrame) -> DataFrame:
    """(link, n, best): how often each pair of ids is linked, and whether its second id has no more frequent partner."""
    counts = aligned.select(F.explode("links").alias("link")).groupBy("link").agg(F.count("*").alias("n"))
    counts = counts.withColumn("b", F.col("link").bitwiseAND((1 << _BITS) - 1))
    most = counts.groupBy("b").agg(F.max("n").alias("most"))
    return counts.join(most, "b").select("link", "n", (F.col("n") == F.col("most")).alias("best"))


def score_links(aligned: DataFrame, counts: DataFrame, frequent_pairs: int = FREQUENT_PAIRS) -> DataFrame:
    """(row, n_best, count_sum) per row of ``aligned`` with links: those that are best, and the sum of their counts.

    Both tables are read more than once; pass stored ones. ``row`` tells the rows apart.
    """
    links = aligned.select("row", F.explode("links").alias("link"))
    # The smallest power of two such that few enough pairs occur at least so often.
    sizes = counts.groupBy(F.floor(F.log2("n")).cast("int").alias("power")).count().orderBy(F.desc("power")).collect()
    total, least = 0, 1 << 62
    for power, pairs in sizes:  # at most 63 rows
        total += pairs
        if total > frequent_pairs:
            break
        least = 1 << power
    frequent = F.broadcast(counts.where(F.col("n") >= least))
    found = links.join(frequent, "link")
    if total > frequent_pairs:
        rest = links.join(frequent.select("link"), "link", "left_anti").join(counts.where(F.col("n") < least), "link")
        found = found.unionByName(rest)
    return found.groupBy("row").agg(F.count_if("best").alias("n_best"), F.sum("n").alias("count_sum"))


def document_alignment(spark: SparkSession, root: str) -> DataFrame:
    """Every document's token counts, groups and links, and how its links stand in the whole corpus."""
    stored, counted = fresh_dir(spark, "aligned"), fresh_dir(spark, "link_counts")
    aligned = align_texts(read_table(spark, root, "documents"))
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    aligned.select(F.monotonically_increasing_id().alias("row"), "doc_id", "n_a", "n_b", F.size("links").cast("long").alias("n_groups"),
                   digest.alias("groups_sha256"), "links").write.parquet(stored)
    aligned = spark.read.parquet(stored)
    count_links(aligned).write.parquet(counted)
    scores = score_links(aligned, spark.read.parquet(counted))
    none = F.lit(0).cast("long")
    return aligned.join(scores, "row", "left").select(
        "doc_id", "n_a", "n_b", "n_groups", F.col("n_groups").alias("n_links"), F.coalesce("n_best", none).alias("n_best"),
        F.coalesce("count_sum", none).alias("count_sum"), "groups_sha256")
