"""Exact de-duplication of documents.

Texts are grouped by a 128-bit content hash together with the text itself, so
the aggregation compares bytes inside each hash group and a hash collision
cannot merge different texts. Copies collapse map-side: a text that makes up a
third of the corpus reaches the shuffle as one row per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from batchlens.datasets import read_table

_KEEP = {"smallest": (F.min, F.min_by), "largest": (F.max, F.max_by)}


def _content(text: str):
    return F.coalesce(F.col(text), F.lit(""))


def mark_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", keep: str = "smallest") -> DataFrame:
    """One row per input row: id, keep_id, group_size, kept and the text's SHA-256.

    ``keep`` says whether the smallest or the largest id of equal texts stays.
    A null text counts as empty. Rows that repeat an id and its text are one
    document delivered several times: they count in group_size and share the
    same ``kept``. A null id never stays while the group has another id.
    Other columns of ``docs`` are not read; an empty table gives no rows.
    """
    pick, _ = _KEEP[keep]
    rows = docs.select(F.col(id_col).alias("doc_id"), _content(text_col).alias("text"))
    rows = rows.withColumn("hash", F.unhex(F.md5("text")))
    groups = (rows.groupBy("hash", "text").agg(pick("doc_id").alias("first_id"), F.count("*").alias("n"))
              .where("n > 1").select("hash", F.sha2("text", 256).alias("text_sha256"), "first_id", "n"))
    marked = rows.select("doc_id", "hash", F.sha2("text", 256).alias("text_sha256")).join(groups, ["hash", "text_sha256"], "left")
    keep_id = F.when(F.col("n").isNull(), F.col("doc_id")).otherwise(F.col("first_id"))
    return marked.select("doc_id", keep_id.alias("keep_id"), F.coalesce("n", F.lit(1)).cast("long").alias("group_size"),
                         keep_id.eqNullSafe(F.col("doc_id")).alias("kept"), "text_sha256")


def drop_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", keep: str = "smallest") -> DataFrame:
    """The documents with one row for each distinct text, all columns unchanged.

    Of equal texts the row with the smallest (or largest) id stays; of rows
    that repeat that id too, any one. Null and empty texts are equal.
    """
    _, pick_by = _KEEP[keep]
    text = _content(text_col)
    order = F.struct(F.col(id_col).isNull() if keep == "smallest" else F.col(id_col).isNotNull(), F.col(id_col))
    others = docs.select(F.unhex(F.md5(text)).alias("hash"), text.alias("content"), order.alias("place"),
                         F.struct(F.struct(*[F.col(f"`{c}`") for c in docs.columns if c != text_col]).alias("others"),
                                  F.col(text_col).isNull().alias("no_text")).alias("row"))
    best = others.groupBy("hash", "content").agg(pick_by("row", "place").alias("row"))
    return best.select(*[F.when(~F.col("row.no_text"), F.col("content")).alias(c) if c == text_col
                         else F.col(f"row.others.`{c}`").alias(c) for c in docs.columns])


def document_copies(spark: SparkSession, root: str) -> DataFrame:
    """Every document with the id that stays for its text (the largest) and the size of its group."""
    return mark_copies(read_table(spark, root, "documents"), keep="largest")
