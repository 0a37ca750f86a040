"""Influence of accounts by who mentions them (PageRank over mentions).

Accounts without links would hand their score to everyone alike. That scales
all scores by one factor, so it is left out of the iteration and made good by
dividing by the sum at the end. What remains is a sum over paths: each step
passes on only what arrived in the step before, and the work ends when no
account gains more than a small share of its score.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from batchlens.session import shared_dir

# '@' and a name, unless a name character stands right before the '@'.
_MENTION = r"(?<![A-Za-z0-9_])@([A-Za-z0-9_]+)"
DAMPING = 0.85


def mention_links(posts: DataFrame) -> tuple[DataFrame, DataFrame]:
    """All accounts (account), and distinct links (source, target) from authors to those they mention.

    Names are lower-cased; posts without an author are ignored, and so are
    mentions of oneself. Posts delivered again change nothing.
    """
    said = (posts.where(F.col("user_screen_name").isNotNull())
            .select(F.lower("user_screen_name").alias("source"),
                    F.transform(F.regexp_extract_all("text", F.lit(_MENTION), F.lit(1)), F.lower).alias("names")))
    mentions = said.select("source", F.explode("names").alias("target")).distinct()
    accounts = said.select(F.col("source").alias("account")).union(mentions.select("target")).distinct()
    return accounts, mentions.where("source <> target")


def page_rank(accounts: DataFrame, links: DataFrame, damping: float = DAMPING, tolerance: float = 5e-4) -> DataFrame:
    """(account, score) with scores that sum to 1, each within about ``tolerance`` of its exact value.

    Sums start at one per account and only grow. If no account gains more than
    ``tolerance`` in a step, no sum can still grow by more than that share.
    Every step is one join and one sum per account, combined before the
    shuffle, and is checkpointed, so a lost executor costs one step at most.
    """
    shared_dir(accounts.sparkSession)
    shares = links.groupBy("source").agg((F.lit(damping) / F.count("*")).alias("share"))
    weighted = links.join(shares, "source").select("source", "target", "share").checkpoint()
    scores = accounts.select("account", F.lit(1.0).alias("total"), F.lit(1.0).alias("gain")).checkpoint()
    while (scores.agg(F.max("gain")).first()[0] or 0.0) > tolerance:
        passed = (weighted.join(scores.where("gain > 0"), weighted["source"] == scores["account"])
                  .select(F.col("target").alias("account"), F.lit(0.0).alias("total"), (F.col("gain") * F.col("share")).alias("gain")))
        scores = (scores.withColumn("gain", F.lit(0.0)).union(passed).groupBy("account")
                  .agg((F.sum("total") + F.sum("gain")).alias("total"), F.sum("gain").alias("gain")).checkpoint())
    whole = scores.agg(F.sum("total")).first()[0] or 1.0
    return scores.select("account", (F.col("total") / F.lit(whole)).alias("score"))
