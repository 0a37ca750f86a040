"""A customer holding a third of all transactions.

The rows are made up for the test. Broadcast joins are switched off and the
skew thresholds lowered, so this small input is planned the way a large one
would be: the row-level joins must split the hot customer's partition, and
the aggregates must pre-aggregate it map-side.
"""

import pytest
from pyspark.sql import functions as F

from batchlens.datasets import CUST_SCHEMA, TXN_SCHEMA
from batchlens.operators import customers
from helpers import plan_text

SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1024",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4096",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


@pytest.fixture()
def skewed(spark):
    before = {k: spark.conf.get(k) for k in SETTINGS}
    for k, v in SETTINGS.items():
        spark.conf.set(k, v)
    rows = [(i, "01-01-2011", 1 if i % 3 == 0 else 2 + i % 997, float(i % 50), "Golf", "p", "c", "S",
             "cash") for i in range(30000)]
    txns = spark.createDataFrame(rows, TXN_SCHEMA)
    custs = spark.createDataFrame([(k, f"f{k}", f"l{k}", 30, "Pilot") for k in range(1, 1001)], CUST_SCHEMA)
    yield txns, custs
    for k, v in before.items():
        spark.conf.set(k, v)


@pytest.mark.parametrize("how", ["inner", "left", "right", "full"])
def test_hot_customer_is_split_in_row_joins(skewed, how):
    txns, custs = skewed
    df = customers.txn_customer_join(txns, custs, how)
    n = df.count()
    assert n == {"inner": 30000, "left": 30000, "right": 30000 + 2, "full": 30000 + 2}[how]
    df.collect()
    final = plan_text(df)
    assert "isSkew=true" in final or "skew=true" in final, final


def test_hot_customer_is_pre_aggregated(skewed):
    txns, custs = skewed
    spend = customers.spend_per_customer(txns)
    plan = plan_text(spend)
    assert "partial_count" in plan or "partial_sum" in plan
    hot = spend.where(F.col("custno") == 1).first()
    assert hot["n"] == 10000 and hot["spend"] == sum(float(i % 50) for i in range(0, 30000, 3))


def test_a_transaction_delivered_ten_thousand_times_is_collapsed_map_side(spark):
    # Made-up feed: one transaction delivered 10,000 times among 20,000 ordinary rows.
    rows = [(7, "01-01-2011", 1, 9.5, "Golf", "p", "c", "S", "cash")] * 10000 + \
        [(i, "01-01-2011", 2 + i % 50, 1.0, "Golf", "p", "c", "S", "cash") for i in range(100, 20100)]
    txns = spark.createDataFrame(rows, TXN_SCHEMA).repartition(8)
    spend = customers.spend_per_customer(txns)
    plan = plan_text(spend)
    # The de-duplication aggregates before its shuffle, so each task sends the copy once.
    first_agg = plan.rindex("HashAggregate(keys=[txnno")
    assert "Exchange hashpartitioning(txnno" in plan[:first_agg]
    hot = spend.where(F.col("custno") == 1).first()
    assert (hot["n"], hot["spend"]) == (1, 9.5)
    assert spend.agg(F.sum("n")).first()[0] == 20001
