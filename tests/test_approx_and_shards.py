"""Estimates against exact answers, and the laws of sharded writes, on the sf0.01 tables."""

import glob
import math
import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from batchlens.datasets import read_table
from batchlens.plans import customers, retail, text


@pytest.fixture(scope="module")
def root(data_root):
    return os.path.join(data_root, "sf0.01")


def _within(estimate, exact, rel):
    return abs(estimate - exact) <= rel * exact


def test_distinct_buyers_by_month(spark, root):
    est = dict(retail.approx_distinct_buyers_by_month(spark, root).collect())
    exact = dict(retail.exact_distinct_buyers_by_month(read_table(spark, root, "retail_lines")).collect())
    assert est.keys() == exact.keys()
    assert all(_within(est[k], exact[k], 0.05) for k in exact)


def test_distinct_customers_by_category(spark, root):
    est = dict(customers.approx_distinct_customers_by_category(spark, root).collect())
    exact = dict(customers.exact_distinct_customers_by_category(read_table(spark, root, "txnrecords")).collect())
    assert est.keys() == exact.keys()
    assert all(_within(est[k], exact[k], 0.05) for k in exact)


def test_median_rank_error(spark, root):
    medians = dict(retail.approx_median_sales_by_subclass(spark, root).collect())
    lines = read_table(spark, root, "retail_lines").where(F.col("total_sales").isNotNull())
    joined = lines.join(spark.createDataFrame(list(medians.items()), "prod_subclass STRING, m DOUBLE"),
                        "prod_subclass")
    ranks = joined.groupBy("prod_subclass").agg(
        F.count("*").alias("n"),
        F.count_if(F.col("total_sales") < F.col("m")).alias("below"),
        F.count_if(F.col("total_sales") <= F.col("m")).alias("upto"))
    checked = 0
    for r in ranks.collect():
        target, tol = math.ceil(r["n"] / 2), max(1, 0.01 * r["n"])
        assert r["below"] + 1 - tol <= target <= r["upto"] + tol, r
        checked += 1
    assert checked == len(medians)


def test_hash_shards_hold_each_word_once(spark, root):
    sharded = text.word_count_hash_shards(spark, root)
    counts = text.word_count_by_frequency(spark, root)
    assert sharded.count() == counts.count() == sharded.select("word").distinct().count()
    assert sharded.select("word", "n").exceptAll(counts).count() == 0
    assert {r["shard"] for r in sharded.select("shard").distinct().collect()} <= {0, 1}


def test_range_shards_are_ordered_and_sorted(spark, root):
    sharded = text.word_count_range_shards(spark, root)
    bounds = sharded.groupBy("shard").agg(F.min("word").alias("lo"), F.max("word").alias("hi")) \
        .orderBy("shard").collect()
    assert [b["shard"] for b in bounds] == [0, 1, 2]
    for a, b in zip(bounds, bounds[1:]):
        assert a["hi"].encode() < b["lo"].encode()
    assert sharded.select("word", "n").exceptAll(text.word_count_by_frequency(spark, root)).count() == 0
    folder = sharded.inputFiles()[0].rsplit("/", 2)[0].removeprefix("file:")
    for path in glob.glob(f"{folder}/shard=*/*.parquet"):
        words = pq.read_table(path).column("word").to_pylist()
        assert words == sorted(words, key=lambda w: w.encode())
