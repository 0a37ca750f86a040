"""Word counts, text measures and lexicon sentiment over lines of text.

Tokenising is a JVM-side ``split`` + ``explode``; counting is a
partial-then-final aggregate, so frequent words are combined map-side. The
sentiment lexicon is a small fixed word list: its size is checked and it is
broadcast, so scoring the corpus needs no shuffle of the text at all. A
lexicon too large to broadcast falls back to joining pre-aggregated word
counts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from batchlens.functions.text import (code_points, non_word_tokens, only_spaces, single_space_tokens,
                                      white_space_words)
from batchlens.operators.relational import checked_broadcast


def _count_tokens(tokens: DataFrame) -> DataFrame:
    return tokens.groupBy("word").agg(F.count("*").alias("n"))


def word_count_lower(lines: DataFrame) -> DataFrame:
    """Lower-cased words split on white space; punctuation stays attached."""
    return _count_tokens(lines.select(F.explode(white_space_words("line")).alias("word")))


def word_count_by_frequency(lines: DataFrame) -> DataFrame:
    """Words split on non-word characters, case kept, most frequent first."""
    counts = _count_tokens(lines.select(F.explode(non_word_tokens("line")).alias("word")))
    return counts.orderBy(F.desc("n"), F.asc("word"))


def word_count_space(lines: DataFrame) -> DataFrame:
    """Tokens split on single spaces; empty tokens from doubled spaces are kept."""
    kept = lines.where(~only_spaces("line"))
    return _count_tokens(kept.select(F.explode(single_space_tokens("line")).alias("word")))


def total_characters(lines: DataFrame) -> DataFrame:
    return lines.agg(F.coalesce(F.sum(code_points("line")), F.lit(0)).cast("bigint").alias("n"))


def line_lengths(lines: DataFrame) -> DataFrame:
    return lines.select("path", "line_no", code_points("line").alias("length"))


def text_case(lines: DataFrame) -> DataFrame:
    return lines.select("path", "line_no", F.lower("line").alias("lower"), F.upper("line").alias("upper"))


def upper_by_name(lines: DataFrame, fn: str = "to_upper") -> DataFrame:
    """Apply a function registered under ``fn`` to each line."""
    return lines.select("path", "line_no", F.call_function(fn, F.col("line")).alias("upper"))


def _lexicon(lexicon: DataFrame) -> tuple[DataFrame, bool]:
    """The lexicon checked non-empty, broadcast when its size allows."""
    lex, small, seen = checked_broadcast(lexicon.select("word", "score"))
    if seen == 0:
        raise ValueError("the sentiment lexicon is empty")
    return lex, small


def _net_pct(p: Column, n: Column) -> Column:
    return F.try_divide((p - n) * F.lit(100.0), p + n)


def _score_sums(scores: Column) -> list[Column]:
    pos = F.coalesce(F.sum(F.when(scores > 0, scores)), F.lit(0)).cast("bigint")
    neg = F.coalesce(F.sum(F.when(scores < 0, -scores)), F.lit(0)).cast("bigint")
    return [pos.alias("positive"), neg.alias("negative")]


def sentiment_percent(lines: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Corpus-wide positive score P, negative score N and (P - N) / (P + N) x 100."""
    lex, small = _lexicon(lexicon)
    tokens = lines.select(F.explode(white_space_words("line")).alias("word"))
    if small:
        scored = tokens.join(lex, "word").select(F.col("score").cast("bigint").alias("s"))
    else:
        # Too large to broadcast: aggregate word counts first, then join the counts.
        scored = _count_tokens(tokens).join(lex, "word").select((F.col("score") * F.col("n")).alias("s"))
    sums = scored.agg(*_score_sums(F.col("s")))
    return sums.select("positive", "negative", _net_pct(F.col("positive"), F.col("negative")).alias("pct"))


def tweet_sentiment(posts: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Per post id (one copy each): positive, negative and net percentage.

    Each delivered row is scored under a row tag: its tokens are collapsed
    map-side into one (row, id, positive, negative) row, so post text never
    crosses the network. Re-delivered copies are identical and score alike,
    so a distinct over (id, positive, negative) keeps one per id.
    """
    lex, _ = _lexicon(lexicon)
    tagged = posts.select("id", "text", F.monotonically_increasing_id().alias("row"))
    tokens = tagged.select("row", "id", F.explode_outer(white_space_words("text")).alias("word"))
    scored = tokens.join(lex, "word", "left")
    per_row = scored.groupBy("row", "id").agg(*_score_sums(F.col("score")))
    per_post = per_row.select("id", "positive", "negative").distinct()
    return per_post.select("id", "positive", "negative",
                           _net_pct(F.col("positive"), F.col("negative")).alias("pct"))


def hash_shards(counts: DataFrame, n: int = 2, key: str = "word") -> DataFrame:
    """Label each row with a hash shard of its key (a key is wholly in one shard)."""
    return counts.withColumn("shard", F.pmod(F.hash(F.col(key)), F.lit(n)).cast("int"))


def range_shards(counts: DataFrame, n: int = 3, key: str = "word") -> DataFrame:
    """Range-partition into n shards numbered in ascending key order, sorted within each."""
    ranged = counts.repartitionByRange(n, F.col(key))
    return ranged.withColumn("shard", F.spark_partition_id().cast("int")).sortWithinPartitions("shard", key)
