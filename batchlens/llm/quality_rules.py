"""Cleaning documents line by line, then rejecting those that lost too much.

Every line is judged on its own: navigation bars, license and cookie notices,
lines full of symbols, shouted lines and fragments without a closing mark are
removed. A document whose remaining lines hold less than half of its
characters is rejected, as are very short documents and those that mostly
repeat themselves. Everything is a column expression over one document, so
nothing is shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from batchlens.datasets import read_table

SPACES = " \t\n\x0b\f\r"
SYMBOLS = "#*$%&|<>"
WINDOW = 8
MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30
#: A document must keep this share of its characters.
MIN_KEPT = 0.5
#: Longer lines are paragraphs: one phrase or a few symbols don't condemn them.
SHORT_LINE = 200
#: A longer line goes if such runs cover this share of it.
MAX_COVERED = 0.5
# Possessive repeats: the matcher needs no stack for them, so a line may have any length.
RUNS = "|".join([
    r"(?:[|»•][^|»•]{0,40}+){3,}+",
    r"(?:[#*$%&<>{}=][^#*$%&<>{}=]{0,30}+){4,}+",
    r"(?:![^!]{0,20}+){4,}+",
    r"(?:^|\s)(\S++)(?:\s\1(?=\s|$)){3,}+",
])
#: What no short line of running text holds. One pattern, so that a line is read once.
FAILING_LINE = "|".join([
    r"(?:[|»•][^|»•]{0,40}){3}",  # navigation bars and tables
    r"(?:[#*$%&<>{}=]{1,3}[^#*$%&<>{}=]{0,30}){4}",  # markup and symbols
    r"(?:!+[^!]{0,20}){4}",  # shouting
    r"(?:^|\s)(\S++)(?:\s\1){3}(?:\s|$)",  # the same word four times running
    r"^\s*(?:\S++\s++){0,2}\S*[\p{L}\p{N}]\s*$",  # up to three words without a closing mark
    r"(?i:all rights reserved|licensed under|released under the|terms of (?:use|service)|privacy policy|cookies"
    r"|enable javascript|sign up for|click here|subscribe to)",  # notices that stand beside a text, not in it
])


def _fails(line: Column) -> Column:
    left = F.length(F.regexp_replace(line, RUNS, ""))
    return F.when(F.length(line) <= SHORT_LINE, line.rlike(FAILING_LINE)).otherwise(left <= (1 - MAX_COVERED) * F.length(line))


def _count(text: Column, characters: str) -> Column:
    return F.length(text) - F.length(F.translate(text, characters, ""))


def _joined(hashes: str, step: int) -> Column:
    """From the hashes of runs of ``step`` words, those of runs twice as long."""
    return F.transform(hashes, lambda x, i: F.xxhash64(x, F.get(F.col(hashes), i + step)))


def _repeated_words(hashes: str) -> Column:
    """Words inside windows that occur twice or more, from the windows' hashes sorted with their places."""
    same = lambda i, j: F.col(hashes)[i]["hash"] == F.col(hashes)[j]["hash"]
    last = F.size(hashes) - 1
    places = F.transform(F.filter(F.sequence(F.lit(0), last), lambda i: ((i > 0) & same(F.greatest(i - 1, F.lit(0)), i))
                                  | ((i < last) & same(i, F.least(i + 1, last)))), lambda i: F.col(hashes)[i]["place"])
    start = F.struct(F.lit(0).alias("n"), F.lit(0).alias("reach"))
    return F.aggregate(F.sort_array(places), start, lambda a, p: F.struct(
        (a["n"] + p + WINDOW - F.greatest(p, a["reach"])).alias("n"), (p + WINDOW).alias("reach")), lambda a: a["n"])


def judge_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: its counts, whether it is kept, and the cleaned text.

    Rows (doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
    base_failed, kept, clean_text). Words are separated by ASCII white space.
    ``n_repeat_words`` counts the words inside 8-word windows that occur twice
    or more. A null text has no words and fails. Other columns are not read.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.select(F.col(id_col).alias("doc_id"), text.alias("text"))
    rows = rows.select("doc_id", "text", F.array_remove(F.split("text", r"[\x20\x09-\x0D]+"), "").alias("words"), F.split("text", "\n").alias("lines"))
    rows = rows.select("*", F.transform("words", lambda x: F.xxhash64(x)).alias("of_1"))
    rows = rows.select("*", _joined("of_1", 1).alias("of_2"))
    rows = rows.select("*", _joined("of_2", 2).alias("of_4"))
    rows = rows.select("*", F.slice(_joined("of_4", 4), F.lit(1), F.greatest(F.size("words") - WINDOW + 1, F.lit(0))).alias("hashes"),
                       F.filter("lines", lambda x: F.btrim(x, F.lit(SPACES)) != "").alias("filled"))
    repeats = F.size(F.array_distinct("hashes")) < F.size("hashes")
    placed = F.sort_array(F.transform("hashes", lambda x, i: F.struct(x.alias("hash"), i.alias("place"))))
    rows = rows.select("doc_id", "text", F.size("words").cast("long").alias("n_words"), "filled", F.when(repeats, placed).alias("placed"),
                       F.array_join(F.filter("filled", lambda x: ~_fails(x)), "\n").alias("clean_text"))
    rows = rows.select(
        "doc_id", "n_words", F.length(F.translate("text", SPACES, "")).cast("long").alias("word_chars"),
        _count(F.col("text"), SYMBOLS).cast("long").alias("n_symbols"),
        (F.size("filled") - F.size(F.array_distinct("filled"))).cast("long").alias("n_dup_lines"),
        F.when(F.col("placed").isNotNull(), _repeated_words("placed")).otherwise(0).cast("long").alias("n_repeat_words"), "clean_text")
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    enough = F.length(F.translate("clean_text", SPACES, "")) >= MIN_KEPT * F.col("word_chars")
    return rows.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                       failed.alias("base_failed"), (~failed & enough).alias("kept"), "clean_text")


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Every document's counts and verdict, with the characters left after cleaning."""
    judged = judge_documents(read_table(spark, root, "documents"))
    return judged.select("*", F.length("clean_text").cast("long").alias("clean_chars")).drop("clean_text")
