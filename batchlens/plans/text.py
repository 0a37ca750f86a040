"""Jobs over text lines (``text_lines``), posts (``tweets``), the ``lexicon`` and ``file_blobs``.

Each job takes ``(spark, root)`` and returns its result; ``*_SQL`` constants
state the same result in plain SQL over the raw tables where SQL can.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from batchlens.datasets import read_table
from batchlens.functions.udf import register_to_upper
from batchlens.operators import text as ops
from batchlens.operators.binary import dedupe_binary_files as dedupe_blobs
from batchlens.operators.influence import mention_links, page_rank
from batchlens.operators.likeness import similar_files, summarize_files
from batchlens.operators.phrases import word_positions
from batchlens.session import fresh_database, fresh_dir
from batchlens.sources.tables import qualified


def _lines(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "text_lines")


def word_count_lower(spark: SparkSession, root: str) -> DataFrame:
    return ops.word_count_lower(_lines(spark, root))


WORD_COUNT_LOWER_SQL = r"""
WITH t AS (SELECT unnest(regexp_split_to_array(lower(line), '[ \t\n\r\f]+')) AS word FROM text_lines)
SELECT word, count(*) AS n FROM t WHERE word <> '' GROUP BY word
"""


def word_count_by_frequency(spark: SparkSession, root: str) -> DataFrame:
    return ops.word_count_by_frequency(_lines(spark, root))


WORD_COUNT_BY_FREQUENCY_SQL = r"""
WITH t AS (SELECT unnest(regexp_split_to_array(line, '[^A-Za-z0-9_]+')) AS word FROM text_lines)
SELECT word, count(*) AS n FROM t WHERE word <> '' GROUP BY word
"""


def word_count_space(spark: SparkSession, root: str) -> DataFrame:
    return ops.word_count_space(_lines(spark, root))


WORD_COUNT_SPACE_SQL = r"""
WITH t AS (SELECT unnest(string_split(rtrim(line, ' '), ' ')) AS word FROM text_lines
           WHERE NOT regexp_matches(line, '^ +$'))
SELECT word, count(*) AS n FROM t GROUP BY word
"""


def total_characters(spark: SparkSession, root: str) -> DataFrame:
    return ops.total_characters(_lines(spark, root))


TOTAL_CHARACTERS_SQL = "SELECT CAST(coalesce(sum(length(line)), 0) AS BIGINT) AS n FROM text_lines"


def line_lengths(spark: SparkSession, root: str) -> DataFrame:
    return ops.line_lengths(_lines(spark, root))


LINE_LENGTHS_SQL = "SELECT path, line_no, CAST(length(line) AS INTEGER) AS length FROM text_lines"


def text_case(spark: SparkSession, root: str) -> DataFrame:
    return ops.text_case(_lines(spark, root))


def udf_upper_lines(spark: SparkSession, root: str) -> DataFrame:
    fn = register_to_upper(spark)
    return ops.upper_by_name(_lines(spark, root), fn)


def sentiment_percent(spark: SparkSession, root: str) -> DataFrame:
    return ops.sentiment_percent(_lines(spark, root), read_table(spark, root, "lexicon"))


SENTIMENT_PERCENT_SQL = r"""
WITH t AS (SELECT unnest(regexp_split_to_array(lower(line), '[ \t\n\r\f]+')) AS word FROM text_lines),
s AS (SELECT
        CAST(coalesce(sum(l.score) FILTER (WHERE l.score > 0), 0) AS BIGINT) AS positive,
        CAST(coalesce(-sum(l.score) FILTER (WHERE l.score < 0), 0) AS BIGINT) AS negative
      FROM t JOIN lexicon l ON t.word = l.word WHERE t.word <> '')
SELECT positive, negative,
       CASE WHEN positive + negative = 0 THEN NULL
            ELSE (positive - negative) * 100.0 / (positive + negative) END AS pct
FROM s
"""


def tweet_sentiment(spark: SparkSession, root: str) -> DataFrame:
    return ops.tweet_sentiment(read_table(spark, root, "tweets"), read_table(spark, root, "lexicon"))


TWEET_SENTIMENT_SQL = r"""
WITH p AS (SELECT DISTINCT id, text FROM tweets),
t AS (SELECT id, unnest(regexp_split_to_array(lower(text), '[ \t\n\r\f]+')) AS word FROM p),
s AS (SELECT p.id,
        CAST(coalesce(sum(l.score) FILTER (WHERE l.score > 0), 0) AS BIGINT) AS positive,
        CAST(coalesce(-sum(l.score) FILTER (WHERE l.score < 0), 0) AS BIGINT) AS negative
      FROM p LEFT JOIN t ON p.id = t.id LEFT JOIN lexicon l ON t.word = l.word
      GROUP BY p.id)
SELECT id, positive, negative,
       CASE WHEN positive + negative = 0 THEN NULL
            ELSE (positive - negative) * 100.0 / (positive + negative) END AS pct
FROM s
"""


def _write_shards(spark: SparkSession, sharded: DataFrame, label: str) -> DataFrame:
    out = fresh_dir(spark, label)
    sharded.write.mode("errorifexists").partitionBy("shard").parquet(out)
    return spark.read.schema("word STRING, n BIGINT, shard INT").parquet(out)


def word_count_hash_shards(spark: SparkSession, root: str, shards: int = 2) -> DataFrame:
    """Word counts written as ``shards`` hash shards (one folder per shard)."""
    counts = ops.word_count_by_frequency(_lines(spark, root))
    sharded = ops.hash_shards(counts, shards)
    return _write_shards(spark, sharded.repartition(shards, "shard"), "word_hash_shards")


def word_count_range_shards(spark: SparkSession, root: str, shards: int = 3) -> DataFrame:
    """Word counts written as ``shards`` sorted shards with disjoint word ranges."""
    counts = ops.word_count_by_frequency(_lines(spark, root))
    return _write_shards(spark, ops.range_shards(counts, shards), "word_range_shards")


def dedupe_binary_files(spark: SparkSession, root: str) -> DataFrame:
    return dedupe_blobs(read_table(spark, root, "file_blobs"))


DEDUPE_BINARY_FILES_SQL = "SELECT md5(content) AS md5, min(path) AS path FROM file_blobs GROUP BY 1"


def influential_accounts(spark: SparkSession, root: str) -> DataFrame:
    """Accounts of the post feed scored by how much those who mention them are mentioned."""
    return page_rank(*mention_links(read_table(spark, root, "tweets")))


def text_position_index(spark: SparkSession, root: str) -> DataFrame:
    """Store every word of the text files with its positions, for phrase look-ups that don't scan the text."""
    table = qualified(fresh_database(spark, "phrases"), "word_positions")
    word_positions(_lines(spark, root)).write.saveAsTable(table)
    return spark.table(table)


TEXT_POSITION_INDEX_SQL = r"""
WITH t AS (SELECT path, line_no, list_filter(regexp_split_to_array(lower(line), '[ \t\n\r\f]+'), lambda x: x <> '') AS words FROM text_lines),
w AS (SELECT path, line_no, unnest(words) AS word, generate_subscripts(words, 1) AS k FROM t)
SELECT word, path, line_no, list(k::INTEGER ORDER BY k) AS positions FROM w GROUP BY ALL
"""


def similar_image_files(spark: SparkSession, root: str) -> DataFrame:
    """Pairs of image files that share most of their bytes, such as copies with another header."""
    stored = fresh_dir(spark, "file_summaries")
    summarize_files(read_table(spark, root, "file_blobs")).write.parquet(stored)
    return similar_files(spark.read.parquet(stored))
