"""Byte-level BPE encoding and decoding of whole texts.

The merge ranks are compiled into a finite-state transducer that reads bytes
and writes token ids. A text prefix has exactly one encoding, and two tokens
may stand side by side only if their joined bytes encode to those two tokens.
The transducer follows every encoding that the next bytes may still complete,
writes a token as soon as all of them agree on it, and so needs to look ahead
no further than the longest token. Its states are made deterministic on
demand: a transition is worked out the first time a text takes it and looked
up from then on.

Each task holds one transducer and the encodings of frequent words; both have
fixed limits and start anew when full. Nothing is shuffled.
"""

from __future__ import annotations

import base64
import codecs
import gc
import marshal
import os
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from batchlens.datasets import read_table

#: Splits a text into the pieces that are encoded separately.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
VOCABULARY_FILE = "byte_bpe_50k.tiktoken"
MAX_STATES = 250_000
MAX_PIECES = 300_000
# Tokens decoded at once: bounds memory for very long texts.
_DECODE_AT_ONCE = 1 << 16


def _packed(ids: tuple[int, ...]) -> bytes:
    return array("i", ids).tobytes()


class Transducer:
    """Encodes byte strings by merge ranks; ``ranks`` maps a token's bytes to its id."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.children: list[dict[int, int]] = [{}]
        self.token_at = [-1]
        self.bytes_of = {rank: token for token, rank in ranks.items()}
        #: The two tokens whose merge made a token; none for single bytes.
        self.halves: dict[int, tuple[int, int]] = {}
        for token, rank in ranks.items():
            made = self.merge(token, down_to=2)
            if len(made) == 2 and len(token) > 1:
                self.halves[rank] = (made[0], made[1])
            if len(made) == 2 or len(token) == 1:  # a token that merging never yields can't be written
                self._add(token, rank)
        self._start()
        gc.freeze()

    def _add(self, token: bytes, rank: int) -> None:
        node = 0
        for byte in token:
            after = self.children[node].get(byte)
            if after is None:
                after = self.children[node][byte] = len(self.children)
                self.children.append({})
                self.token_at.append(-1)
            node = after
        self.token_at[node] = rank

    def _start(self) -> None:
        start = marshal.dumps((((-1,), 0),), 2)
        #: Each state as bytes, a fifth of the size of its tuples: see ``_move``.
        self.states = [start]
        self.number = {start: 0}
        self.moves: list[dict[int, tuple[int, bytes]]] = [{}]
        self.endings = [b""]

    def merge(self, data: bytes, down_to: int = 1) -> list[int]:
        """The definition of the encoding: merge the pair of lowest rank until none (or ``down_to`` parts) is left."""
        parts = [data[i:i + 1] for i in range(len(data))]
        while len(parts) > down_to:
            rank, at = min((self.ranks.get(parts[i] + parts[i + 1], 1 << 60), i) for i in range(len(parts) - 1))
            if rank == 1 << 60:
                break
            parts[at:at + 2] = [parts[at] + parts[at + 1]]
        return [self.ranks[p] for p in parts]

    def _may_follow(self, left: int, right: int) -> bool:
        """Whether merging the joined bytes never merges across the border.

        Undoes the merges beside the border, latest first. The parts that
        touch there must not have a merge that came before the one undone.
        """
        if left < 0:
            return True
        spell, halves, a, b, before = self.bytes_of, self.halves, left, right, 1 << 60
        while True:
            if self.ranks.get(spell[a] + spell[b], 1 << 60) < before:
                return False
            a_made, b_made = (a if a in halves else -1), (b if b in halves else -1)
            if a_made < 0 and b_made < 0:
                return True
            if a_made > b_made:
                a, before = halves[a][1], a_made
            else:  # of equal ranks the left one merges first, so a merge across the border does too
                b, before = halves[b][0], b_made + 1

    def _move(self, state: int, byte: int) -> tuple[int, bytes]:
        """Work out one transition. A state is a set of (tokens not written yet, place inside the next token)."""
        children, ended, open_paths = self.children, None, []
        for tokens, node in marshal.loads(self.states[state]):  # the longest open token first: it is the likeliest to end here
            node = children[node].get(byte)
            if node is None:
                continue
            if children[node]:
                open_paths.append((tokens, node))
            token = self.token_at[node]
            if ended is None and token >= 0 and self._may_follow(tokens[-1], token):
                ended = tokens + (token,)
        open_paths.append((ended, 0))
        # The first token of a path is already written; it stays while a next token must fit it.
        shortest = min([len(tokens) for tokens, _ in open_paths])
        written = 1
        while written < shortest and len({tokens[written] for tokens, _ in open_paths}) == 1:
            written += 1
        if written < shortest:
            paths = tuple([((-1, *tokens[written:]), node) for tokens, node in open_paths])
        else:
            paths = tuple([(tokens[written - 1:], node) for tokens, node in open_paths])
        out = _packed(ended[1:written]) if written > 1 else b""
        packed = marshal.dumps(paths, 2)  # this version writes equal values as equal bytes
        after = self.number.get(packed)
        if after is None:
            after = self.number[packed] = len(self.states)
            self.states.append(packed)
            self.moves.append({})
            self.endings.append(_packed(paths[-1][0][1:]))
            if after % 16384 == 0:
                gc.freeze()  # states stay until all go: the garbage collector need not visit them again and again
        self.moves[state][byte] = (after, out)
        return after, out

    def encode(self, piece: bytes) -> bytes:
        """The token ids of one piece, four bytes each."""
        whole = self.ranks.get(piece)
        if whole is not None:
            return _packed((whole,))
        if len(self.states) > MAX_STATES:
            self._start()
        state, ids, moves = 0, [], self.moves
        for byte in piece:
            state, out = moves[state].get(byte) or self._move(state, byte)
            if out:
                ids.append(out)
        ids.append(self.endings[state])
        return b"".join(ids)


class Codec(dict):
    """Encodes and decodes texts; as a mapping it remembers the ids of pieces."""

    def __init__(self, vocabulary: bytes, pattern: str = SPLIT_PATTERN):
        super().__init__()
        self.transducer = Transducer(read_ranks(vocabulary))
        self.split = regex.compile(pattern).findall

    def __missing__(self, piece: str) -> bytes:
        ids = self.transducer.encode(piece.encode())
        if len(piece) < 64:
            if len(self) >= MAX_PIECES:
                self.clear()
            self[piece] = ids
        return ids

    def encode(self, text: str | None) -> np.ndarray:
        return np.frombuffer(b"".join(map(self.__getitem__, self.split(text or ""))), dtype=np.int32)

    def decode(self, ids: np.ndarray) -> Iterator[str]:
        return spelled(ids, self.transducer.bytes_of)


def spelled(ids: np.ndarray, bytes_of: dict[int, bytes]) -> Iterator[str]:
    """The text of token ids in parts; characters whose bytes lie in several tokens are held back until complete."""
    decoder = codecs.getincrementaldecoder("utf-8")(errors="replace")
    for start in range(0, len(ids), _DECODE_AT_ONCE):
        yield decoder.decode(b"".join(map(bytes_of.__getitem__, ids[start:start + _DECODE_AT_ONCE].tolist())))
    yield decoder.decode(b"", final=True)


def read_ranks(vocabulary: bytes) -> dict[bytes, int]:
    """The ranks by token that the content of a vocabulary file lists."""
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, vocabulary.splitlines())}


@lru_cache(maxsize=2)
def token_bytes(vocabulary: bytes) -> dict[int, bytes]:
    """Each token's bytes: all that decoding needs."""
    return {rank: token for token, rank in read_ranks(vocabulary).items()}


@lru_cache(maxsize=2)
def codec(vocabulary: bytes) -> Codec:
    """The codec of this process for the content of a vocabulary file."""
    return Codec(vocabulary)


def read_vocabulary(path: str | None = None) -> bytes:
    """The content of a rank file; by default the 50k byte-level one in the folder TOKENIZER_DIR names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE), "rb") as file:
        return file.read()


def encode_texts(docs: DataFrame, text_col: str = "text", ids_col: str = "token_ids",
                 vocabulary_path: str | None = None, decoded_col: str | None = None) -> DataFrame:
    """The documents with their token ids, an array of INT, in ``ids_col``.

    ``decoded_col`` names a column for the text that the ids decode to; this
    proves the round trip in one pass, without a second Python worker.

    Null and empty texts have no tokens. Strings of special tokens are plain
    text. A column already named ``ids_col`` is replaced; all others stay.
    """
    vocabulary = docs.sparkSession.sparkContext.broadcast(read_vocabulary(vocabulary_path))

    @F.arrow_udf("struct<ids: array<int>, decoded: string>")
    def encode(texts: pa.Array) -> pa.Array:
        own = codec(vocabulary.value)
        parts = [own.encode(t.as_py()) for t in texts]
        ends = np.cumsum([0, *map(len, parts)], dtype=np.int32)
        decoded = pa.array(("".join(own.decode(ids)) if decoded_col else None for ids in parts), pa.string())
        ids = pa.ListArray.from_arrays(ends, np.concatenate([np.empty(0, np.int32), *parts]))
        return pa.StructArray.from_arrays([ids, decoded], names=["ids", "decoded"])

    # Called nondeterministic so that the planner never repeats it for a result that is used twice.
    encoded = docs.withColumn("encoded__", encode.asNondeterministic()(F.col(text_col)))
    columns = {ids_col: F.col("encoded__.ids")} | ({decoded_col: F.col("encoded__.decoded")} if decoded_col else {})
    return encoded.withColumns(columns).drop("encoded__")


def decode_tokens(tokens: DataFrame, ids_col: str = "token_ids", text_col: str = "decoded",
                  vocabulary_path: str | None = None) -> DataFrame:
    """The rows with the text that their token ids spell in ``text_col``; null ids spell an empty text.

    Bytes that are no valid UTF-8 (a sequence cut in the middle of a character) become U+FFFD.
    """
    vocabulary = tokens.sparkSession.sparkContext.broadcast(read_vocabulary(vocabulary_path))

    @F.arrow_udf("string")
    def decode(ids: pa.Array) -> pa.Array:
        own = token_bytes(vocabulary.value)
        return pa.array(["".join(spelled(x.values.to_numpy(), own)) if x.is_valid else "" for x in ids], pa.string())

    return tokens.withColumn(text_col, decode(F.col(ids_col)))


def document_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Every document's token count and digests of its token ids and of the text decoded from them."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    both = encode_texts(docs, decoded_col="decoded")
    return both.select("doc_id", F.size("token_ids").cast("long").alias("n_tokens"),
                       F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
                       F.sha2("decoded", 256).alias("decoded_sha256"))
