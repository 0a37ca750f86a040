"""An index of every word with its positions, and phrases found from it alone."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from batchlens.functions.text import white_space_words

PLACE = ["word", "path", "line_no"]


def word_positions(lines: DataFrame) -> DataFrame:
    """(word, path, line_no, positions) for every distinct word of a line, positions counted from 1.

    Rows are dealt out by ranges of all three columns, so a word that is
    everywhere is spread over many tasks, and stored files hold few words each.
    """
    words = lines.select("path", "line_no", F.posexplode(white_space_words("line")).alias("at", "word"))
    dealt = words.repartitionByRange(*PLACE)
    return (dealt.groupBy(*PLACE).agg(F.sort_array(F.collect_list((F.col("at") + 1).cast("int"))).alias("positions"))
            .sortWithinPartitions(*PLACE))


def find_phrase(index: DataFrame, phrase: str) -> DataFrame:
    """(path, line_no) of the lines in which the words of a phrase stand next to each other.

    The phrase is split like the lines; one without words is in no line. Only
    the rows of its words are read.
    """
    words = index.sparkSession.range(1).select(white_space_words(F.lit(phrase)).alias("words")).first()["words"]
    if not words:
        return index.select("path", "line_no").where("false")
    places = {w: [k for k, x in enumerate(words) if x == w] for w in words}  # a word may come twice
    offsets = F.create_map(*[F.lit(v) for w, at in places.items() for v in (w, at)])
    found = index.where(F.col("word").isin(*places)).select("path", "line_no", "positions", F.explode(offsets[F.col("word")]).alias("offset"))
    starts = found.select("path", "line_no", F.explode(F.transform("positions", lambda p: p - F.col("offset"))).alias("start"))
    return (starts.groupBy("path", "line_no", "start").agg(F.count("*").alias("n")).where(F.col("n") == len(words))
            .select("path", "line_no").distinct())
