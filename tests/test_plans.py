"""Physical plans: pruning, pushdown, bounded top-k, partial per-group limits, joins, no Python.

The checks run on the sf0.01 tables; only plans are inspected, so the data
size does not matter.
"""

import os
import re

import pytest

from batchlens.datasets import read_table
from batchlens.operators import customers, readings, retail, text
from batchlens.plans import tables as table_jobs
from batchlens.session import fresh_database
from batchlens.sources import tables
from helpers import plan_text

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "PythonUDF")


@pytest.fixture(scope="module")
def root(data_root):
    return os.path.join(data_root, "sf0.01")


def formatted(df):
    return df._jdf.queryExecution().explainString(
        df.sparkSession._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted"))


def test_top_customers_prunes_and_uses_bounded_top_k(spark, root):
    df = customers.top_customers(read_table(spark, root, "txnrecords"), read_table(spark, root, "custs"))
    plan = formatted(df)
    assert "TakeOrderedAndProject" in plan
    assert "ReadSchema: struct<txnno:bigint,custno:bigint,amount:double>" in plan
    assert not any(node in plan for node in PYTHON_NODES)


def test_per_group_top_n_limits_before_the_shuffle(spark, root):
    lines = read_table(spark, root, "retail_lines")
    for df in (retail.monthly_top_products(lines), retail.viable_products_by_age_dense(lines),
               retail.monthly_largest_sale(lines)):
        plan = plan_text(df)
        assert "WindowGroupLimit" in plan and "Partial" in plan


def test_partition_pruning_and_pushdown(spark, root):
    db = fresh_database(spark, "plan_pruning")
    table = table_jobs.partitioned_txn_table(spark, read_table(spark, root, "txnrecords"), db, "t",
                                             table_jobs.TXN_BY_CATEGORY, ["category"])
    df = table_jobs.category_amount_in_states(spark, table, "Golf", ["S1", "S2"])
    plan = formatted(df)
    assert "PartitionFilters: [isnotnull(category" in plan and "(category#" in plan
    assert "PushedFilters: [In(state, [S1,S2])]" in plan


def test_lexicon_is_broadcast_and_text_is_not_shuffled(spark, root):
    df = text.sentiment_percent(read_table(spark, root, "text_lines"), read_table(spark, root, "lexicon"))
    plan = plan_text(df)
    assert "BroadcastHashJoin" in plan
    assert plan.count("Exchange") == 2  # the broadcast and the final one-row aggregate
    assert not any(node in plan for node in PYTHON_NODES)


def test_outer_joins_against_the_master_avoid_full_outer_shuffle_joins(spark, root):
    txns, custs = read_table(spark, root, "txnrecords"), read_table(spark, root, "custs")
    for how in ("right", "full"):
        plan = plan_text(customers.txn_customer_join(txns, custs, how))
        assert "FullOuter" not in plan and "RightOuter" not in plan
        assert "LeftAnti" in plan


def test_money_reports_aggregate_before_joining(spark, root):
    txns, custs = read_table(spark, root, "txnrecords"), read_table(spark, root, "custs")
    plan = formatted(customers.spend_by_profession(txns, custs))
    assert "partial_sum" in plan
    assert plan.index("partial_sum") > plan.index("FullOuter")  # formatted plans list parents first


def test_stock_maxima_skip_de_duplication(spark, root):
    stocks = read_table(spark, root, "stock_days")
    assert plan_text(readings.stock_max_range(stocks)).count("Exchange hashpartitioning") == 1
    assert plan_text(readings.stock_total_volume(stocks)).count("Exchange hashpartitioning") == 2


def test_bucket_pruning_reads_only_matching_buckets(spark, root):
    db = fresh_database(spark, "plan_buckets")
    table = tables.qualified(db, "b")
    tables.save_partitioned(read_table(spark, root, "txnrecords"), table, ["category"], buckets=(10, "state"))
    states = [r["state"] for r in spark.table(table).where("category = 'Golf'").select("state").distinct()
              .orderBy("state").limit(2).collect()]
    expected = table_jobs.category_amount_in_states(spark, table, "Golf", states).first()["amount"]
    with tables.bucketed_scans(spark):
        df = table_jobs.category_amount_in_states(spark, table, "Golf", states)
        plan = plan_text(df)
        got = df.first()["amount"]
    assert re.search(r"SelectedBucketsCount: [12] out of 10", plan)
    assert got == pytest.approx(expected)


def test_broadcast_only_behind_a_row_and_byte_check(spark):
    from batchlens.operators.relational import checked_broadcast

    # Made-up rows: 100 words of 1,000 bytes each.
    words = spark.createDataFrame([("w" * 1000, i) for i in range(100)], "word STRING, score INT")
    hinted, small, seen = checked_broadcast(words)
    assert small and seen == 100 and "ResolvedHint (strategy=broadcast)" in hinted._jdf.queryExecution().analyzed().toString()
    _, small, seen = checked_broadcast(words, max_rows=99)
    assert not small and seen == 100
    _, small, _ = checked_broadcast(words, max_bytes=100 * 1004 - 1)
    assert not small
    _, small, _ = checked_broadcast(words, max_bytes=100 * 1004)
    assert small
    _, small, seen = checked_broadcast(words.limit(0))
    assert small and seen == 0
    # Nested values are sized by their JSON text: [1,2,3] is 7 bytes, plus 8 for the key.
    nested = spark.createDataFrame([(1, [1, 2, 3]), (2, None)], "k BIGINT, v ARRAY<INT>")
    assert checked_broadcast(nested, max_bytes=8 + 7 + 8)[1] and not checked_broadcast(nested, max_bytes=8 + 7 + 7)[1]


def test_record_counts_read_no_columns(spark, root):
    from batchlens.plans import customers as customer_jobs

    plan = formatted(customer_jobs.record_counts(spark, root))
    assert plan.count("ReadSchema: struct<>") == 2


def test_student_results_prune_and_push_the_key_filter(spark, root):
    from batchlens.plans import students

    plan = formatted(students.student_results(spark, root))
    assert "PushedFilters: [IsNotNull(student_id)]" in plan
    assert "ReadSchema: struct<fy_id:bigint,student_id:bigint,result:double>" in plan
