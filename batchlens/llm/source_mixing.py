"""Mixing a corpus to target weights by source, language and topic.

Tokens are counted per cell (source, language, topic), and iterative
proportional fitting rakes a sampling probability for each cell until the
expected tokens meet the target share of every source, every language and
every topic at once. Documents are then sampled by the probability of their
cell and a hash of their id, so a rerun takes the same documents.

Every value has a target of its own, however small it is. A table of up to
``LOCAL_CELLS`` cells is fitted in memory and comes back as a broadcast; a
larger one is fitted where it is, by grouped sums joined back by value.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from batchlens.datasets import read_table

LOCAL_CELLS = 100_000
#: Natural shares are raised to this power: below one it lifts small sources over large ones.
SMOOTHING = 0.8
#: The share of all tokens that the sample takes.
KEEP = 0.75
SEED = 17


def text_form(text: Column) -> Column:
    """A topic for texts that carry none: the form of the text by its symbols and line lengths."""
    size = F.greatest(F.length(text), F.lit(1))
    symbols = F.length(text) - F.length(F.translate(text, "|#*$%&!<>{}[]=;_\\/@0123456789", ""))
    lines = 1 + F.length(text) - F.length(F.translate(text, "\n", ""))
    return (F.when(F.coalesce(F.length(text), F.lit(0)) == 0, "empty").when(symbols / size > 0.08, "symbols")
            .when(size / lines < 60, "short lines").otherwise("prose"))


def token_estimate(text: Column) -> Column:
    """Tokens of a text, estimated as one for every four bytes and one more."""
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("long") / 4 + 1


def smoothed(shares: dict[str, float], power: float = SMOOTHING) -> dict[str, float]:
    """Target shares between the natural ones (power 1) and equal ones (power 0)."""
    raised = {k: v ** power for k, v in shares.items()}
    return {k: v / sum(raised.values()) for k, v in raised.items()}


def attainable(held: np.ndarray, target: np.ndarray, size: float) -> np.ndarray:
    """Tokens to take of each class: a class short of its target share gives all it has, the others share the rest."""
    whole = target <= 0
    take = np.zeros(len(held))
    while not whole.all():
        rest = size - take[whole].sum()
        take = np.where(whole, take, rest * target / target[~whole].sum())
        short = ~whole & (take >= held)
        if not short.any():
            break
        take, whole = np.where(short, held, take), whole | short
    return take


def rake(tokens: np.ndarray, classes: list[np.ndarray], targets: list[np.ndarray], keep: float = KEEP, rounds: int = 500) -> np.ndarray:
    """Probabilities (at most 1) of cells whose expected tokens meet the targets of every class.

    ``classes[d]`` gives each cell's class in column d, ``targets[d]`` the
    shares by class, ``keep`` the share of all tokens to take.
    """
    size = keep * tokens.sum()
    wanted = [attainable(np.bincount(c, tokens, minlength=len(t)), t, size) for c, t in zip(classes, targets)]
    p = np.full(len(tokens), keep)
    for _ in range(rounds):
        before = p
        for c, w in zip(classes, wanted):
            now = np.bincount(c, p * tokens, minlength=len(w))
            p = np.minimum(1.0, p * (w / np.maximum(now, 1e-300))[c])
        if np.abs(p - before).max(initial=0) < 1e-9:
            break
    return p


def rake_table(cells: DataFrame, targets: dict[str, dict[str, float] | None], keep: float = KEEP, rounds: int = 500) -> DataFrame:
    """``rake`` for cells that stay a table: the columns named in ``targets`` with mix_probability."""
    spark = cells.sparkSession
    total = cells.agg(F.sum("tokens")).first()[0]
    wanted = {}
    for name, given in targets.items():
        held = cells.groupBy(name).agg(F.sum("tokens").alias("held"))
        if given:
            shares = spark.createDataFrame([(k, float(v)) for k, v in given.items()], f"`{name}` string, target double")
            held = held.join(shares, name, "left").fillna(0.0, ["target"])
        else:
            held = held.withColumn("target", F.pow(F.col("held") / total, F.lit(SMOOTHING)))
        held = held.checkpoint()
        # Classes short of their target give all they have; the others share the rest by one scale.
        scale, before = 0.0, -1
        while True:
            short = (F.col("target") > 0) & (F.col("target") * scale >= F.col("held"))
            n, whole, rest = held.agg(F.count_if(short), F.sum(F.when(short, F.col("held")).otherwise(0.0)), F.sum(F.when(short, 0.0).otherwise(F.col("target")))).first()
            if n == before or not rest:
                break
            scale, before = (keep * total - whole) / rest, n
        wanted[name] = held.select(name, F.when(short, F.col("held")).otherwise(F.col("target") * scale).alias("wanted")).checkpoint()
    fitted = cells.withColumn("mix_probability", F.lit(keep))
    for _ in range(rounds):
        fitted = fitted.withColumn("before", F.col("mix_probability"))
        for name, table in wanted.items():
            now = fitted.groupBy(name).agg(F.sum(F.col("mix_probability") * F.col("tokens")).alias("now"))
            factor = now.join(table, name).select(name, (F.col("wanted") / F.greatest("now", F.lit(1e-300))).alias("factor"))
            fitted = fitted.join(factor, name).withColumn("mix_probability", F.least(F.lit(1.0), F.col("mix_probability") * F.col("factor"))).drop("factor")
        fitted = fitted.checkpoint()
        if fitted.agg(F.max(F.abs(F.col("mix_probability") - F.col("before")))).first()[0] < 1e-9:
            break
        fitted = fitted.drop("before")
    return fitted.select(*targets, "mix_probability")


def add_probabilities(docs: DataFrame, columns: dict[str, Column], tokens: Column,
                      targets: dict[str, dict[str, float]] | None = None, local_cells: int = LOCAL_CELLS) -> DataFrame:
    """The documents with mix_<name> for each entry of ``columns``, mix_tokens and mix_probability.

    ``targets`` may give shares by value for a column; values without one get
    none. Other columns aim at their smoothed natural shares. A null value is
    a class of its own, written ``(none)``.
    """
    names = [f"mix_{name}" for name in columns]
    marked = docs.withColumns({f"mix_{k}": F.coalesce(v.cast("string"), F.lit("(none)")) for k, v in columns.items()} | {"mix_tokens": tokens})
    by_values = marked.groupBy(*names).agg(F.sum("mix_tokens").alias("tokens")).checkpoint()
    given = {name: (targets or {}).get(name.removeprefix("mix_")) for name in names}
    if by_values.count() > local_cells:
        return marked.join(rake_table(by_values, given), names)
    cells = by_values.toPandas().sort_values(names)
    total = max(cells["tokens"].sum(), 1.0)
    classes, shares = [], []
    for name in names:
        code, values = pd.factorize(cells[name], sort=True)
        natural = np.bincount(code, cells["tokens"], minlength=len(values)) / total
        wanted = given[name] or smoothed(dict(zip(values, natural)))
        classes.append(code)
        shares.append(np.array([wanted.get(v, 0.0) for v in values], dtype=float))
    cells["mix_probability"] = rake(cells["tokens"].to_numpy(float), classes, shares)
    schema = ", ".join(f"`{n}` string" for n in names) + ", mix_probability double"
    table = docs.sparkSession.createDataFrame([tuple(r) for r in cells[[*names, "mix_probability"]].itertuples(index=False)], schema)
    return marked.join(F.broadcast(table), names)


def document_probabilities(docs: DataFrame, targets: dict[str, dict[str, float]] | None = None) -> DataFrame:
    """``add_probabilities`` by source, language and topic, with ``mix_kept`` for the sampled documents.

    The topic is the column of that name; without one, the form of the text
    stands for it. Null and empty texts are documents of one token. Rows that repeat an id
    and a text share their fate. An empty table gives no rows.
    """
    topic = F.col("topic") if "topic" in docs.columns else text_form(F.col("text"))
    marked = add_probabilities(docs, {"source": F.col("source"), "lang": F.col("lang"), "topic": topic},
                               token_estimate(F.col("text")), targets)
    draw = F.pmod(F.xxhash64("doc_id", F.octet_length("text"), F.lit(SEED)), F.lit(1 << 52)) / F.lit(float(1 << 52))
    return marked.withColumn("mix_kept", draw < F.col("mix_probability"))


def sample_mix(docs: DataFrame, targets: dict[str, dict[str, float]] | None = None) -> DataFrame:
    """The sampled documents, their columns unchanged whatever their names."""
    read = [c for c in ("doc_id", "text", "source", "lang", "topic") if c in docs.columns]
    whole = docs.select(F.struct(*[f"`{c}`" for c in docs.columns]).alias("document"), *read)
    return document_probabilities(whole, targets).where("mix_kept").select("document.*")


def document_mix(spark: SparkSession, root: str) -> DataFrame:
    """Every document's cell, tokens and sampling probability, and whether the mix takes it."""
    marked = document_probabilities(read_table(spark, root, "documents"))
    return marked.select("doc_id", F.col("mix_source").alias("source"), F.col("mix_lang").alias("lang"), F.col("mix_topic").alias("topic"),
                         F.col("mix_tokens").alias("tokens"), F.col("mix_probability").alias("probability"), F.col("mix_kept").alias("kept"))
