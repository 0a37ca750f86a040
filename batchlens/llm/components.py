"""Connected components of a link table, wholly on Spark.

Alternates large-star and small-star steps: every node's neighbours are hung
on the smallest node known near it, until each node points at the smallest
node of its component. Minima are aggregated before the shuffle, so a hub
with very many links is no hot spot, and each step's links are checkpointed,
so lineage stays short and a lost executor costs one step at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from batchlens.session import shared_dir


def _hang(links: DataFrame, keep: str) -> DataFrame:
    """Hang neighbours (``large``) or the node itself and its smaller neighbours (``small``) on the local minimum."""
    if keep == "large":
        links = links.unionByName(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
    lowest = links.groupBy("u").agg(F.min("v").alias("low")).select("u", F.least("u", "low").alias("low"))
    near = links.join(lowest, "u")
    if keep == "large":
        return near.where("v > u").select(F.col("v").alias("u"), F.col("low").alias("v"))
    moved = near.where("v <> low").select(F.col("v").alias("u"), F.col("low").alias("v"))
    return moved.unionByName(lowest.select("u", F.col("low").alias("v"))).distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """Rows (node, root) for every node with a link; root is the smallest node reachable.

    ``links`` has two BIGINT columns, one row per link in either direction.
    Links from a node to itself and rows with a null end are ignored; an empty
    table gives an empty result. Roots are listed too, with themselves as root.
    """
    shared_dir(links.sparkSession)
    a, b = links.columns
    stars = (links.where(f"`{a}` <> `{b}`")
             .select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).distinct().checkpoint())
    before = None
    while True:
        state = stars.agg(F.count("*"), F.bit_xor(F.xxhash64("u", "v")), F.sum(F.hash("u", "v").cast("long"))).first()
        if state == before or not state[0]:
            break
        before = state
        stars = _hang(_hang(stars, "large"), "small").checkpoint()
    return (stars.select(F.col("u").alias("node"), F.col("v").alias("root"))
            .unionByName(stars.select(F.col("v").alias("node"), F.col("v").alias("root")).distinct()))
