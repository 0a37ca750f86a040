"""The staged corpus pipeline on small tables, and operators that must keep their callers' columns."""

import os

from pyspark.sql import functions as F

import corpus_pipeline
from batchlens.llm import exact_dedup, source_mixing, substring_dedup


def test_columns_stay_whatever_their_names(spark):
    # Made-up documents whose columns are called like the operators' own.
    names = ["no_text", "hash", "row", "others", "mix_probability", "mix_source", "mix_kept", "document", "tokens", "removed_spans"]
    docs = spark.range(40).select(F.col("id").alias("doc_id"), F.concat(F.lit("text "), F.col("id") % 30).alias("text"), F.lit("en").alias("lang"),
                                  F.lit("web").alias("source"), *[(F.col("id") + k).alias(n) for k, n in enumerate(names)])
    for kept in (exact_dedup.drop_copies(docs), source_mixing.sample_mix(docs)):
        assert kept.columns == docs.columns and kept.exceptAll(docs).count() == 0 and kept.count() > 0
    passages = spark.createDataFrame([(3, 0, 5)], "doc_id long, start int, end int")
    assert {r.doc_id: r.text for r in substring_dedup.remove_passages(docs, passages).collect()}[3] == "3"


def test_every_stage_takes_what_the_last_one_kept(spark, data_root, scratch):
    root = os.path.join(data_root, "sf0.001")
    docs = spark.read.parquet(f"{root}/documents.parquet")
    tokens = corpus_pipeline.run(spark, root).collect()
    ids = [r.doc_id for r in tokens]
    known = {r.doc_id for r in docs.collect()}
    assert 0 < len(ids) == len(set(ids)) < len(known) and set(ids) <= known
    # The same stages on tables without rows.
    for name in ("documents", "labels"):
        spark.read.parquet(f"{root}/{name}.parquet").where("false").write.parquet(f"{scratch}/{name}.parquet")
    assert corpus_pipeline.run(spark, scratch).count() == 0
