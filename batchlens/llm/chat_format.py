"""Chat conversations as token ids with a loss mask.

Each turn is assembled from separately encoded segments: the ids of its text
between reserved ids that mark who speaks. Reserved ids never come from text,
because every text is encoded as plain text; control strings that occur in a
text are escaped besides, so the written form is unambiguous too. Positions
and the loss mask are prefix sums of the segments' lengths.

    user       [INST]text[/INST]
    system     [SYSTEM_PROMPT]text[/SYSTEM_PROMPT]
    assistant  text</s>
    any other  [ROLE]role[/ROLE]text</s>

Turns are encoded where they are read. A conversation is one row per turn, in
order, so that one with a very large number of turns is never held whole.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from batchlens.llm.byte_bpe import Codec, codec, read_vocabulary

#: Reserved ids follow the vocabulary and its end-of-text id.
FIRST_RESERVED = 50257
CONTROLS = ("</s>", "[INST]", "[/INST]", "[SYSTEM_PROMPT]", "[/SYSTEM_PROMPT]", "[ROLE]", "[/ROLE]")
IDS = {control: FIRST_RESERVED + k for k, control in enumerate(CONTROLS)}
MARKS = {"user": ("[INST]", "[/INST]"), "system": ("[SYSTEM_PROMPT]", "[/SYSTEM_PROMPT]")}
_SPOKEN_BY = {IDS[start]: role for role, (start, _) in MARKS.items()}
_TAIL = r"(/?s>|/?INST\]|/?SYSTEM_PROMPT\]|/?ROLE\])"
_CONTROL, _ESCAPED = re.compile(r"([<\[])(\\*)" + _TAIL), re.compile(r"([<\[])\\(\\*)" + _TAIL)


def escape(text: str) -> str:
    """The text with one backslash more inside everything that reads like a control string."""
    return _CONTROL.sub(r"\1\2\\\3", text)


def unescape(text: str) -> str:
    return _ESCAPED.sub(r"\1\2\3", text)


def turn_ids(role: str, text: str, own: Codec) -> tuple[np.ndarray, int, int]:
    """The ids of one turn, and where its text starts and ends among them."""
    words = own.encode(escape(text))
    if role in MARKS:
        head, tail = [IDS[MARKS[role][0]]], IDS[MARKS[role][1]]
    elif role == "assistant":
        head, tail = [], IDS["</s>"]
    else:
        head, tail = [IDS["[ROLE]"], *own.encode(escape(role)).tolist(), IDS["[/ROLE]"]], IDS["</s>"]
    return np.r_[np.array(head, np.int32), words, np.int32(tail)].astype(np.int32), len(head), len(head) + len(words)


def read_turn(ids: np.ndarray, own: Codec) -> tuple[str, str, int]:
    """Role and text of a turn's ids, and the number of characters of its written form."""
    written = lambda part: "".join(own.decode(part))
    reserved = np.flatnonzero(ids >= FIRST_RESERVED)
    marks = sum(len(CONTROLS[i - FIRST_RESERVED]) for i in ids[reserved])
    if ids[0] == IDS["[ROLE]"]:
        name, text = written(ids[1:reserved[1]]), written(ids[reserved[1] + 1:-1])
        return unescape(name), unescape(text), marks + len(name) + len(text)
    role = _SPOKEN_BY.get(int(ids[0]), "assistant")
    text = written(ids[role != "assistant":-1])
    return role, unescape(text), marks + len(text)


def format_conversations(turns: DataFrame, vocabulary_path: str | None = None) -> DataFrame:
    """One row per turn: conv_id, turn, token_ids, token_start, loss_start, loss_end.

    ``token_start`` is the turn's place in its conversation's token sequence;
    the loss mask covers [loss_start, loss_end), the text of assistant turns
    (an empty range for others). Reads conv_id, turn, role and text; a null
    role or text counts as empty, a null turn comes first, null conv_ids are
    one conversation. Repeated rows are turns like any other; turns of equal
    number are ordered by role and content.
    """
    vocabulary = turns.sparkSession.sparkContext.broadcast(read_vocabulary(vocabulary_path))

    @F.arrow_udf("struct<token_ids: array<int>, text_start: int, text_end: int>")
    def assemble(roles: pa.Array, texts: pa.Array) -> pa.Array:
        own = codec(vocabulary.value)
        parts = [turn_ids(r.as_py() or "", t.as_py() or "", own) for r, t in zip(roles, texts)]
        ends = np.cumsum([0, *(len(ids) for ids, _, _ in parts)], dtype=np.int32)
        ids = pa.ListArray.from_arrays(ends, np.concatenate([np.empty(0, np.int32), *(ids for ids, _, _ in parts)]))
        places = [pa.array([p[k] for p in parts], pa.int32()) for k in (1, 2)]
        return pa.StructArray.from_arrays([ids, *places], names=["token_ids", "text_start", "text_end"])

    encoded = turns.select("conv_id", "turn", "role", assemble("role", "text").alias("own")).select("conv_id", "turn", "role", "own.*")
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "token_ids")
    start = F.sum(F.size("token_ids").cast("long")).over(order.rowsBetween(Window.unboundedPreceding, 0)) - F.size("token_ids")
    placed = encoded.withColumn("token_start", start)
    spoken = F.col("role").eqNullSafe("assistant")
    return placed.select("conv_id", "turn", "token_ids", "token_start", (F.col("token_start") + F.col("text_start")).alias("loss_start"),
                         (F.col("token_start") + F.when(spoken, F.col("text_end")).otherwise(F.col("text_start"))).alias("loss_end"))


def conversation_digests(turns: DataFrame, vocabulary_path: str | None = None) -> DataFrame:
    """Each conversation as read back from its token ids: turns, text under the loss mask and written length.

    Rows (conv_id, n_turns, turns_sha256, loss_chars, loss_sha256,
    formatted_chars, n_tokens). Conversations are read turn by turn.
    """
    vocabulary = turns.sparkSession.sparkContext.broadcast(read_vocabulary(vocabulary_path))
    schema = "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long, n_tokens long"
    names = [part.split()[0] for part in schema.split(", ")]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, current, rows = codec(vocabulary.value), None, []
        for batch in batches:
            ids = batch.column("token_ids")
            columns = (batch.column(c).to_pylist() for c in ("conv_id", "token_start", "loss_start", "loss_end"))
            for k, (conv, start, loss_start, loss_end) in enumerate(zip(*columns)):
                if start == 0:  # only the first turn of a conversation starts there
                    if current:
                        rows.append(finish(current))
                    current = [conv, 0, hashlib.sha256(), 0, hashlib.sha256(), 0, 0]
                tokens = ids[k].values.to_numpy()
                role, text, written = read_turn(tokens, own)
                learned = unescape("".join(own.decode(tokens[loss_start - start:loss_end - start])))
                current[1] += 1
                current[2].update(f"{role}\n{text}\n".encode())
                current[3] += len(learned)
                current[4].update(learned.encode())
                current[5] += written
                current[6] += len(tokens)
            if rows:
                yield pa.RecordBatch.from_pylist([dict(zip(names, r)) for r in rows])
                rows = []
        if current:
            yield pa.RecordBatch.from_pylist([dict(zip(names, finish(current)))])

    def finish(x: list) -> list:
        return [v.hexdigest() if hasattr(v, "hexdigest") else v for v in x]

    ordered = format_conversations(turns, vocabulary_path).sortWithinPartitions("conv_id", "token_start")
    return ordered.select("conv_id", "token_ids", "token_start", "loss_start", "loss_end").mapInArrow(read, schema)
