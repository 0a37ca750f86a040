"""Encoding and decoding whole texts with a SentencePiece model of the merging kind.

Merging joins the best-scored pair of neighbours until none is left. The same
tokens are found without merging a whole text: they are the only sequence in
which every two neighbours, joined and merged again, come out unchanged. An
Aho-Corasick automaton lists the tokens that start at each place; the longest
that fits its left neighbour is taken. Where none fits, the place is marked
in a bit field as failed and the token before it gives way to a shorter one.
Each place fails at most once, so long texts take time in proportion.

Each task holds one encoder with the ids of frequent words. Nothing is shuffled.
"""

from __future__ import annotations

import codecs
import os
import re
from array import array
from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from batchlens.datasets import read_table
from batchlens.llm.remembered import Remembered

MODEL_FILE = "piece_bpe_32k.model"
SPACE = "▁"
MAX_PAIRS = 1_000_000
# Characters of a long word that are searched at once.
_AT_ONCE = 256
# Every byte that belongs to no character is shown as one replacement character.
codecs.register_error("replace_each", lambda e: ("�" * (e.end - e.start), e.end))


class _Fits(dict):
    """Whether two tokens may be neighbours, worked out once for each pair."""

    def __init__(self, merge):
        super().__init__()
        self.merge = merge

    def __missing__(self, pair: tuple[str, str]) -> bool:
        if len(self) >= MAX_PAIRS:
            self.clear()
        self[pair] = fits = self.merge(pair[0] + pair[1]) == list(pair)
        return fits


class PieceCodec:
    """Encodes and decodes texts.

    For models that merge by score, with byte fallback and without symbols
    defined by their users.
    """

    def __init__(self, model: bytes):
        self.ids_of_words = Remembered(self.encode_word)
        own = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.normalize = own.normalize
        ids = range(own.get_piece_size())
        self.byte_ids = [own.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        merged = [i for i in ids if not (own.is_byte(i) or own.is_control(i) or own.is_unknown(i) or own.is_unused(i))]
        self.scores = {own.id_to_piece(i): own.get_score(i) for i in merged}
        self.ids_of = {own.id_to_piece(i): array("i", [i]).tobytes() for i in merged}
        self.fits = _Fits(self.merge)
        self.tokens = ahocorasick.Automaton()
        for token in self.scores:
            if self.merge(token) == [token]:  # others are never written
                self.tokens.add_word(token, token)
        self.tokens.make_automaton()
        self.longest = max(map(len, self.scores))
        #: The next shorter token with which a token begins, or else its first character.
        self.shorter = {t: next((t[:n] for n in range(len(t) - 1, 1, -1) if t[:n] in self.tokens), t[0]) for t in self.tokens if len(t) > 1}
        #: What each id stands for; unknown ids are shown as the library does.
        self.bytes_of = [own.id_to_piece(i).replace(SPACE, " ").encode() for i in ids]
        for i in ids:
            if own.is_byte(i):
                self.bytes_of[i] = bytes([int(own.id_to_piece(i)[3:5], 16)])
            elif own.is_control(i) or own.is_unknown(i):
                self.bytes_of[i] = own.decode([i]).encode()
        self.spaced = {i for i in merged if own.id_to_piece(i).startswith(SPACE)}
        # Where no token holds a space after another character, nothing is merged across that border.
        inner = any(re.search(f"[^{SPACE}]{SPACE}", token) for token in self.scores)
        self.words = re.compile("(?s).+" if inner else f"{SPACE}+[^{SPACE}]*|[^{SPACE}]+").findall

    def merge(self, text: str) -> list[str]:
        """The definition of the encoding: join the best-scored neighbours, the first of equal ones, until none is left."""
        parts, score = list(text), self.scores.get
        joined = [score(a + b, -np.inf) for a, b in zip(parts, parts[1:])]
        while joined and (best := max(joined)) > -np.inf:
            at = joined.index(best)
            parts[at:at + 2] = [parts[at] + parts[at + 1]]
            del joined[at]
            if at:
                joined[at - 1] = score(parts[at - 1] + parts[at], -np.inf)
            if at < len(joined):
                joined[at] = score(parts[at] + parts[at + 1], -np.inf)
        return parts

    def _longest(self, word: str, at: int) -> Iterator[str]:
        """The longest tokens from a place on, one behind the other; a character without a token stands for itself."""
        while at < len(word):
            part, seen = word[at:at + _AT_ONCE], 0
            sure = len(part) if at + len(part) == len(word) else len(part) - self.longest  # later ones may be cut off
            for end, token in self.tokens.iter_long(part):
                start = end + 1 - len(token)
                if start >= sure:
                    break
                yield from part[seen:start]
                yield token
                seen = end + 1
            yield from part[seen:sure]
            at += max(seen, sure)

    def split(self, word: str) -> list[str]:
        """The tokens of a word, by backtracking."""
        failed = bytearray((len(word) >> 3) + 1)
        path, at, longest = [], 0, self._longest(word, 0)
        while at < len(word):
            token, follows = next(longest), True
            while True:
                end = at + len(token)
                if not failed[end >> 3] >> (end & 7) & 1 and (not path or self.fits[path[-1], token]):
                    break
                token, follows = self.shorter.get(token), False
                if token is None:
                    failed[at >> 3] |= 1 << (at & 7)
                    token = path.pop()
                    at -= len(token)
            path.append(token)
            at = end
            if not follows:
                longest = self._longest(word, at)
        return path

    def encode_word(self, word: str) -> bytes:
        """The token ids of a word, four bytes each."""
        known = self.ids_of
        return b"".join([known.get(t) or array("i", [self.byte_ids[b] for b in t.encode()]).tobytes() for t in self.split(word)])

    def encode(self, text: str | None) -> np.ndarray:
        return np.frombuffer(b"".join(map(self.ids_of_words.__getitem__, self.words(self.normalize(text or "")))), dtype=np.int32)

    def decode(self, ids: np.ndarray) -> str:
        """The text that ids spell, without the space that encoding puts before the first word."""
        ids = ids.tolist()
        spelled = b"".join(map(self.bytes_of.__getitem__, ids)).decode("utf-8", "replace_each")
        return spelled[1:] if next((i for i in ids if self.bytes_of[i]), None) in self.spaced else spelled


@lru_cache(maxsize=2)
def codec(model: bytes) -> PieceCodec:
    """The codec of this process for the content of a model file."""
    return PieceCodec(model)


def read_model(path: str | None = None) -> bytes:
    """The content of a model file; by default the 32k one in the folder TOKENIZER_DIR names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE), "rb") as file:
        return file.read()


def encode_texts(docs: DataFrame, text_col: str = "text", ids_col: str = "piece_ids",
                 model_path: str | None = None, decoded_col: str | None = None) -> DataFrame:
    """The documents with their token ids, an array of INT, in ``ids_col``.

    ``decoded_col`` names a column for the text that the ids decode to, made
    in the same pass. Null and empty texts have no tokens and decode to an
    empty text. Rows are kept as they are, repeated ones too; a column already
    named like a result is replaced, all others stay.
    """
    model = docs.sparkSession.sparkContext.broadcast(read_model(model_path))

    @F.arrow_udf("struct<ids: array<int>, decoded: string>")
    def encode(texts: pa.Array) -> pa.Array:
        own = codec(model.value)
        parts = [own.encode(t.as_py()) for t in texts]
        ends = np.cumsum([0, *map(len, parts)], dtype=np.int32)
        decoded = pa.array((own.decode(ids) if decoded_col else None for ids in parts), pa.string())
        ids = pa.ListArray.from_arrays(ends, np.concatenate([np.empty(0, np.int32), *parts]))
        return pa.StructArray.from_arrays([ids, decoded], names=["ids", "decoded"])

    # Called nondeterministic so that the planner never repeats it for a result that is used twice.
    made = encode.asNondeterministic()(F.col(text_col))
    kept = [F.col(f"`{c}`") for c in docs.columns if c not in (ids_col, decoded_col)]
    return docs.select(*kept, F.struct(made.alias("made")).alias(ids_col)).select(
        *kept, F.col(f"`{ids_col}`.made.ids").alias(ids_col), *([F.col(f"`{ids_col}`.made.decoded").alias(decoded_col)] if decoded_col else []))


def decode_pieces(pieces: DataFrame, ids_col: str = "piece_ids", text_col: str = "decoded", model_path: str | None = None) -> DataFrame:
    """The rows with the text that their token ids spell in ``text_col``; null ids spell an empty text."""
    model = pieces.sparkSession.sparkContext.broadcast(read_model(model_path))

    @F.arrow_udf("string")
    def decode(ids: pa.Array) -> pa.Array:
        own = codec(model.value)
        return pa.array([own.decode(x.values.to_numpy()) if x.is_valid else "" for x in ids], pa.string())

    return pieces.withColumn(text_col, decode(F.col(ids_col)))


def document_pieces(spark: SparkSession, root: str) -> DataFrame:
    """Every document's token count and digests of its token ids and of the text decoded from them."""
    both = encode_texts(read_table(spark, root, "documents").select("doc_id", "text"), decoded_col="decoded")
    return both.select("doc_id", F.size("piece_ids").cast("long").alias("n_tokens"),
                       F.sha2(F.array_join(F.col("piece_ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
                       F.sha2("decoded", 256).alias("decoded_sha256"))
