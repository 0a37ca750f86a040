"""Repairing the structure of conversations with the fewest, cheapest edits.

A sound conversation has an optional system turn and then user and assistant
turns in alternation. Each turn is kept (K), given another role (R) or deleted
(D); empty turns are inserted (I) where one is missing. Blank and repeated
turns must go, and a turn that breaks off costs extra unless it goes.

What matters of the turns read so far is only who spoke last, one of four
states. The cheapest edits are found by divide and conquer: costs from the
start and costs from the end meet in the middle of the conversation, the
cheapest state to cross in is fixed there, and both halves are solved in the
same way. Of equally cheap repairs the one whose letters come first is taken;
for that the way from the start also ranks its states by their letters. One
byte a turn is all that is held of a conversation, never its texts.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BLANKS = " \t\n\x0b\f\r"
DELETE, INSERT, CHANGE_ROLE, BROKEN_OFF = 4, 3, 3, 3
#: Who may speak after whom: by the initial of the last speaker.
NEXT = {"": "su", "s": "u", "u": "a", "a": "u"}
ROLES = {"u": "user", "a": "assistant"}
#: What a conversation that ends in a state still needs.
_ENDINGS = {"": (0, ""), "s": (2 * INSERT, "II"), "u": (INSERT, "I"), "a": (0, "")}
_NEVER = float("inf")

FOUND = "conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string"
EDITS = "conv_id long, edit string, role string, text string"


@lru_cache(maxsize=None)
def _steps(turn: str) -> dict[str, dict[str, tuple[int, str]]]:
    """The best edits of one turn, insertions before it included, by the states before and after.

    ``turn`` is '-' for one that must go, else the role's initial, in upper case if the turn breaks off.
    """
    best: dict[str, dict[str, tuple[int, str]]] = {}
    for before in NEXT:
        ways, state = {}, before
        for inserted in range(3):
            spent, letters = INSERT * inserted, "I" * inserted
            found = [(state, spent + DELETE, letters + "D")]
            if turn != "-":
                extra = spent + BROKEN_OFF * turn.isupper()
                found += [(role, extra, letters + "K") for role in NEXT[state] if role == turn.lower()]
                found += [(role, extra + CHANGE_ROLE, letters + "R") for role in NEXT[state] if role in ROLES]
            for after, *way in found:
                ways[after] = min(ways.get(after, (_NEVER, "")), tuple(way))
            state = NEXT[state][-1]
        best[before] = ways
    return best


def _from_start(turns: str, state: str) -> dict[str, tuple[float, int]]:
    """Least cost of each state after the turns, and its rank by the letters of its best edits."""
    reached = {state: (0, 0)}
    for turn in turns:
        steps, found = _steps(turn), {}
        for before, (cost, rank) in reached.items():
            for after, (more, letters) in steps[before].items():
                way = (cost + more, rank, letters)
                if after not in found or way < found[after]:
                    found[after] = way
        ranked = sorted(found, key=lambda s: found[s][1:])
        reached = {s: (found[s][0], ranked.index(s)) for s in found}
    return reached


def _to_end(turns: str, after: dict[str, float]) -> dict[str, float]:
    """Least cost from each state before the turns to the end, given the costs from the states behind them."""
    for turn in reversed(turns):
        after = {before: min(cost + after.get(s, _NEVER) for s, (cost, _) in ways.items()) for before, ways in _steps(turn).items()}
    return after


def _letters(turns: str, start: str, after: dict[str, float]) -> tuple[str, str]:
    """The best edits of the turns from a state on, and the state they lead to."""
    if len(turns) == 1:
        (_, letters), state = min(((cost + after.get(s, _NEVER), letters), s) for s, (cost, letters) in _steps(turns)[start].items())
        return letters, state
    middle = len(turns) // 2
    reached, left = _from_start(turns[:middle], start), _to_end(turns[middle:], after)
    crossing = min(reached, key=lambda s: (reached[s][0] + left[s], reached[s][1]))
    first, _ = _letters(turns[:middle], start, {crossing: 0})
    second, state = _letters(turns[middle:], crossing, after)
    return first + second, state


@lru_cache(maxsize=1 << 14)
def cheapest_edits(turns: str) -> tuple[int, str]:
    """Cost and letters of the best repair; see ``_steps`` for how turns are written."""
    ends = {state: cost for state, (cost, _) in _ENDINGS.items()}
    if not turns:
        return 0, ""
    letters, state = _letters(turns, "", ends)
    return int(_to_end(turns, ends)[""]), letters + _ENDINGS[state][1]


def _judged(turns: DataFrame) -> DataFrame:
    """The turns in order, each with its first fault and how the search sees it. One shuffle, by conversation."""
    rows = turns.select(F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").cast("long").alias("turn"),
                        F.coalesce("role", F.lit(" ")).alias("role"), F.coalesce("text", F.lit(" ")).alias("text")).repartition("conv_id")
    said = F.btrim("text", F.lit(BLANKS))
    repeated = F.row_number().over(Window.partitionBy("conv_id", "role", "text").orderBy("turn")) > 1
    fault = F.when(said == "", "blank").when(repeated, "duplicate").when(~F.right(said, F.lit(1)).isin(".", "!", "?"), "truncated")
    initial = F.substring("role", 1, 1)
    known = F.when(initial.isin("s", "u", "a"), initial).otherwise("x")
    seen = F.when(F.col("fault").isin("blank", "duplicate"), "-").when(F.col("fault") == "truncated", F.upper(known)).otherwise(known)
    return rows.withColumn("fault", fault).withColumn("seen", seen)


def _in_order(rows: DataFrame) -> DataFrame:
    """Rows numbered in each conversation from 1, in the order of their turns; a row without a role comes first."""
    order = Window.partitionBy("conv_id").orderBy(F.col("role").isNotNull(), "turn", "role", "text")
    return rows.withColumn("place", F.row_number().over(order)).sortWithinPartitions("conv_id", "place")


def _solve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Faults and best edits of each conversation, from its turns in order."""
    names = [part.split()[0] for part in FOUND.split(", ")]

    def finish() -> dict:
        cost, audit = cheapest_edits(seen.decode())
        gaps = max(turns[-1] - turns[0] + 1 - distinct, 0) if distinct else 0
        return dict(zip(names, (conv, gaps, counts["blank"], counts["duplicate"], counts["truncated"], illegal, cost, audit)))

    seen = None
    for batch in batches:
        done = []
        for conv_id, place, turn, role, fault, code in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "place", "turn", "role", "fault", "seen"))):
            if place == 1:
                if seen is not None:
                    done.append(finish())
                conv, seen, turns, distinct, illegal, last = conv_id, bytearray(), [], 0, 0, None
                counts = dict.fromkeys(("blank", "duplicate", "truncated", None), 0)
            elif last + role[:1] not in ("su", "ua", "au"):
                illegal += 1
            if turn is not None and turns[-1:] != [turn]:
                distinct += 1
                turns = [turns[0] if turns else turn, turn]
            last = role[:1]
            counts[fault] += 1
            seen += code.encode()
        if done:
            yield pa.RecordBatch.from_pylist(done)
    if seen is not None:
        yield pa.RecordBatch.from_pylist([finish()])


def _apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per edit, from each conversation's letters (its first row) and its turns in order."""
    columns = [part.split()[0] for part in EDITS.split(", ")]
    letters, conv, state = iter(""), None, ""
    made: list[tuple] = []

    def written() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([r[k] for r in made], pa.int64() if k == 0 else pa.string()) for k in range(4)], names=columns)

    for batch in batches:
        made = []
        for conv_id, role, text, audit in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "role", "text", "audit"))):
            if role is None:
                for _ in letters:  # what is inserted behind the last turn
                    state = NEXT[state][-1]
                    made.append((conv, "I", ROLES[state], ""))
                letters, conv, state = iter(audit), conv_id, ""
                continue
            for letter in letters:
                if letter == "D":
                    made.append((conv, "D", None, None))
                    break
                state = role[:1] if letter == "K" else NEXT[state][-1]
                made.append((conv, letter, role if letter == "K" else ROLES[state], "" if letter == "I" else text))
                if letter != "I":
                    break
        if made:
            yield written()
    made = []
    for _ in letters:
        state = NEXT[state][-1]
        made.append((conv, "I", ROLES[state], ""))
    if made:
        yield written()


def _digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of each conversation's repaired turns, read one by one."""
    conv, running, empty = None, None, True
    digests = lambda found: pa.RecordBatch.from_arrays([pa.array([c for c, _ in found], pa.int64()), pa.array([d for _, d in found], pa.string())], names=["conv_id", "repaired_sha256"])
    for batch in batches:
        found = []
        for conv_id, role, text in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "role", "text"))):
            if running is None or conv_id != conv:
                if running is not None:
                    found.append((conv, running.hexdigest()))
                conv, running, empty = conv_id, hashlib.sha256(), True
            if role is not None:
                running.update(("" if empty else "\n").encode() + f"{role}:{text}".encode())
                empty = False
        if found:
            yield digests(found)
    if running is not None:
        yield digests([(conv, running.hexdigest())])


def find_repairs(turns: DataFrame) -> DataFrame:
    """One row per conversation: counts of its faults, and cost and letters of the best repair.

    Rows (conv_id, gaps, blank, duplicate, truncated, illegal, cost, audit).
    Reads conv_id, turn, role and text. Null turns come first; turns of equal
    number are ordered by role and text; a null role or text counts as a
    space, so the turn has no known role or is blank. Null conv_ids are one
    conversation. Repeated rows are duplicates. ``gaps`` counts missing turn
    numbers, ``illegal`` neighbours that may not follow each other.
    """
    return _in_order(_judged(turns)).select("conv_id", "place", "turn", "role", "fault", "seen").mapInArrow(_solve, FOUND)


def apply_repairs(turns: DataFrame, repairs: DataFrame) -> DataFrame:
    """One row per edit, in order within each conversation: (conv_id, edit, role, text); both null where a turn was deleted.

    ``repairs`` are those of :func:`find_repairs` for the same turns.
    """
    rows = _judged(turns).select("conv_id", "turn", "role", "text", F.lit(None).cast("string").alias("audit"))
    none = F.lit(None)
    heads = repairs.select("conv_id", none.cast("long").alias("turn"), none.cast("string").alias("role"), none.cast("string").alias("text"), "audit")
    return _in_order(rows.unionByName(heads)).select("conv_id", "role", "text", "audit").mapInArrow(_apply, EDITS)


def conversation_repairs(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """:func:`find_repairs` with a digest of each repaired conversation, ``repaired_sha256``.

    ``conversations`` names (column conv_id) those to report even if no turn
    of theirs is left: without faults, edits or text.
    """
    found = find_repairs(turns)
    digests = apply_repairs(turns, found).mapInArrow(_digest, "conv_id long, repaired_sha256 string").withColumnRenamed("conv_id", "digest_of")
    both = found.join(digests, F.col("conv_id").eqNullSafe(F.col("digest_of"))).drop("digest_of")
    if conversations is None:
        return both
    ids = conversations.select(F.col("conv_id").cast("long").alias("wanted")).distinct()
    rows = ids.join(both, F.col("wanted").eqNullSafe(F.col("conv_id")), "left")
    default = {"audit": F.lit(""), "repaired_sha256": F.sha2(F.lit(""), 256)}
    return rows.select(F.col("wanted").alias("conv_id"), *[F.coalesce(c, default.get(c, F.lit(0))).alias(c) for c in both.columns if c != "conv_id"])
