"""Prepares a document table for training, one written stage after another.

Toxic documents go, then exact copies, then near copies; the rest is mixed to
balanced sources, languages and topics and encoded as token ids. Every stage
reads all that the one before it kept, and its output is a Parquet table in
the cluster's shared folder, so a lost executor or a stopped run costs one
stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from batchlens.datasets import read_table
from batchlens.llm import byte_bpe, exact_dedup, simhash_dedup, source_mixing, toxicity
from batchlens.session import fresh_dir

#: Documents that score higher are rejected.
TOXIC_FROM = 0.3


def drop_toxic(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The documents that the tagger, fitted on the labelled ones, doesn't find toxic."""
    labels = read_table(spark, root, "labels").where(~toxicity.held_out())
    scored = toxicity.score_texts(docs, toxicity.learn_tagger(docs, labels), to="toxicity__")
    return scored.where(F.col("toxicity__.score") < TOXIC_FROM).drop("toxicity__")


def drop_exact_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each distinct text."""
    return exact_dedup.drop_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each group with close fingerprints."""
    return simhash_dedup.drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """A sample in which no source, language or topic outweighs its target."""
    return source_mixing.sample_mix(docs)


def encode_tokens(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Each document's id, origin and token ids."""
    encoded = byte_bpe.encode_texts(docs)
    return encoded.select("doc_id", "lang", "source", "token_ids", F.size("token_ids").alias("n_tokens"))


STAGES = [
    ("toxicity", drop_toxic),
    ("exact dedup", drop_exact_copies),
    ("near dedup", drop_near_copies),
    ("source mixing", mix_sources),
    ("tokens", encode_tokens),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply the stages to the documents of a table folder."""
    docs = read_table(spark, root, "documents")
    for name, stage in STAGES:
        path = fresh_dir(spark, f"corpus-{name}")
        stage(spark, docs, root).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
