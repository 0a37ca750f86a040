"""Generic relational building blocks used by the reports.

Everything here is a composition of built-in DataFrame operators so that
Catalyst keeps predicate pushdown, column pruning and whole-stage code
generation. The helpers exist for the few shapes that need care at scale:

* per-group top-n (planned with a partial ``WindowGroupLimit`` before the
  shuffle, so only n rows per group and map task cross the network);
* outer joins against a master table whose key is unique, written so that
  a hot key on the fact side can be split by adaptive skew handling;
* broadcasting only a side whose row count and byte size have been checked.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

# A side is broadcast only when it has at most this many rows and its values
# take at most this many bytes.
BROADCAST_ROW_LIMIT = 1_000_000
BROADCAST_BYTE_LIMIT = 256 << 20


def first_copy(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """One row per key (the first seen) when rows sharing a key may differ."""
    return df.dropDuplicates(list(keys))


def identical_copies_removed(df: DataFrame) -> DataFrame:
    """One row per distinct row, for feeds whose repeated keys are identical copies.

    Equivalent to keeping one row per key there, but planned as a hash
    aggregate on the selected columns; keeping the first value of a string
    column per key would need a sort of every row instead.
    """
    return df.distinct()


def count_rows(df: DataFrame) -> DataFrame:
    """One row with the row count ``n``."""
    return df.agg(F.count("*").alias("n"))


def with_validity(df: DataFrame, required: Sequence[str], flag: str = "valid") -> DataFrame:
    """Every row with ``flag`` = all ``required`` fields present (not NULL)."""
    ok = F.lit(True)
    for c in required:
        ok = ok & F.col(c).isNotNull()
    return df.withColumn(flag, ok)


def top_n(df: DataFrame, order: Sequence[Column], n: int) -> DataFrame:
    """The first n rows in the given total order (a bounded top-k, no global sort)."""
    return df.orderBy(*order).limit(n)


def top_n_per_group(df: DataFrame, group: Sequence[str], order: Sequence[Column], n: int,
                    method: str = "row_number", rank_col: str | None = None) -> DataFrame:
    """Rows ranked within ``n`` per group.

    ``row_number`` keeps exactly n rows (ties broken by ``order``), ``rank``
    keeps every row tied within the first n places and ``dense_rank`` keeps
    all rows at the n highest distinct values.
    """
    rankers = {"row_number": F.row_number, "rank": F.rank, "dense_rank": F.dense_rank}
    window = Window.partitionBy(*group).orderBy(*order)
    name = rank_col or "_rank"
    ranked = df.withColumn(name, rankers[method]().over(window)).where(F.col(name) <= n)
    return ranked if rank_col else ranked.drop(name)


def split_rows(df: DataFrame, rules: Mapping[str, Column], otherwise: str = "otherwise",
               label: str = "branch") -> DataFrame:
    """Route rows to named branches; a row lands in every branch it matches.

    A NULL predicate is no match. Rows matching no branch go to ``otherwise``.
    The result has one row per (branch, input row), labelled in ``label``, and
    is produced in a single pass over the input.
    """
    hits = F.filter(
        F.array(*[F.when(F.coalesce(pred, F.lit(False)), F.lit(name)) for name, pred in rules.items()]),
        lambda b: b.isNotNull(),
    )
    branches = F.when(F.size(hits) > 0, hits).otherwise(F.array(F.lit(otherwise)))
    return df.withColumn(label, F.explode(branches))


def branch_frames(labelled: DataFrame, names: Sequence[str], label: str = "branch") -> dict[str, DataFrame]:
    """One DataFrame per branch of a :func:`split_rows` result."""
    return {name: labelled.where(F.col(label) == name).drop(label) for name in names}


# Bytes a value of each fixed-width type takes.
_FIXED_BYTES = {
    T.BooleanType: 1, T.ByteType: 1, T.ShortType: 2, T.IntegerType: 4, T.FloatType: 4, T.DateType: 4,
    T.LongType: 8, T.DoubleType: 8, T.TimestampType: 8, T.TimestampNTZType: 8, T.DecimalType: 16,
}


def _value_bytes(df: DataFrame) -> Column:
    """Bytes a row's values take: fixed-width types by size, text and binary by length,
    nested values by the length of their JSON text."""
    sizes = []
    for field in df.schema.fields:
        c = F.col(f"`{field.name}`")
        fixed = _FIXED_BYTES.get(type(field.dataType))
        if fixed is not None:
            sizes.append(F.lit(fixed))
        elif isinstance(field.dataType, (T.StringType, T.BinaryType)):
            sizes.append(F.coalesce(F.octet_length(c), F.lit(0)))
        else:
            sizes.append(F.coalesce(F.octet_length(F.to_json(c)), F.lit(0)))
    return sum(sizes[1:], sizes[0]) if sizes else F.lit(0)


def checked_broadcast(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT,
                      max_bytes: int = BROADCAST_BYTE_LIMIT) -> tuple[DataFrame, bool, int]:
    """Broadcast ``df`` only if it has at most ``max_rows`` rows and ``max_bytes`` of values.

    Returns the (possibly hinted) frame, whether it was hinted, and the number
    of rows seen, capped at ``max_rows + 1``. The check reads at most
    ``max_rows + 1`` rows in one aggregate. Beyond either limit the frame is
    returned unhinted and the planner falls back to a shuffled join.
    """
    probe = df.limit(max_rows + 1).agg(F.count("*").alias("n"),
                                       F.coalesce(F.sum(_value_bytes(df)), F.lit(0)).alias("b")).first()
    seen, size = int(probe["n"]), int(probe["b"])
    small = seen <= max_rows and size <= max_bytes
    return (F.broadcast(df) if small else df), small, seen


def join_master(facts: DataFrame, master: DataFrame, key: str, how: str) -> DataFrame:
    """Join a fact table to a master whose ``key`` is unique, skew-safely.

    ``inner`` and ``left`` are plain joins (adaptive execution can split a hot
    fact key, or broadcast a small master). ``right`` and ``full`` are
    assembled as the inner (or left) join plus the master rows whose key never
    occurs among the facts; those are found with an anti join against the
    distinct fact keys, which are pre-aggregated before the shuffle. The fact
    columns of unmatched master rows are NULL. In ``full`` the fact key is kept
    as ``key`` and the master key as ``master_<key>``.
    """
    if how in ("inner", "left"):
        return facts.join(master, key, how)
    fact_keys = facts.select(key).where(F.col(key).isNotNull()).distinct()
    idle = master.join(fact_keys, key, "left_anti")
    fact_cols = [c for c in facts.columns if c != key]
    if how == "right":
        matched = facts.join(master, key, "inner")
        pad = [F.lit(None).cast(facts.schema[c].dataType).alias(c) for c in fact_cols]
        return matched.unionByName(idle.select(F.col(key), *pad, *[c for c in master.columns if c != key]))
    if how == "full":
        m = master.withColumn(f"master_{key}", F.col(key))
        matched = facts.join(m, key, "left")
        pad = [F.lit(None).cast(facts.schema[c].dataType).alias(c) for c in fact_cols]
        idle_rows = idle.select(
            F.lit(None).cast(facts.schema[key].dataType).alias(key), *pad,
            *[c for c in master.columns if c != key], F.col(key).alias(f"master_{key}"))
        return matched.unionByName(idle_rows)
    raise ValueError(f"unsupported join type: {how}")


def union_all(*frames: DataFrame) -> DataFrame:
    """Concatenate frames by column name; duplicates stay."""
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out
