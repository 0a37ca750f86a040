"""Jobs that lay transactions and customers out as managed tables.

Every job creates its own uniquely named database under the shared work
folder, so runs never collide and nothing another run made is touched. Each
takes ``(spark, root)`` and returns the table's rows as read back from the
catalog.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from batchlens.datasets import CUST_SCHEMA, TXN_SCHEMA, read_table
from batchlens.functions.scalar import text_month
from batchlens.session import fresh_database, fresh_dir
from batchlens.sources import tables
from batchlens.sources.files import read_delimited, write_delimited

# Transaction table partitioned by category: category is the last column.
TXN_BY_CATEGORY = ("txnno BIGINT, txndate STRING, custno BIGINT, amount DOUBLE, product STRING, "
                   "city STRING, state STRING, spendby STRING, category STRING")
TXN_BY_CATEGORY_SPENDBY = ("txnno BIGINT, txndate STRING, custno BIGINT, amount DOUBLE, product STRING, "
                           "city STRING, state STRING, category STRING, spendby STRING")
TXN_BY_MONTH = ("txnno BIGINT, txndate STRING, custno BIGINT, amount DOUBLE, category STRING, "
                "product STRING, city STRING, state STRING, spendby STRING, month STRING")


def txn_delimited_export(spark: SparkSession, root: str) -> DataFrame:
    """Replace a folder (set aside by this run) with the transactions as
    comma-separated text and read it back.

    Spaces around values are kept and NULL is written as ``\\N``.
    """
    out = fresh_dir(spark, "txn_export")
    write_delimited(read_table(spark, root, "txnrecords"), out, mode="overwrite")
    return read_delimited(spark, out, TXN_SCHEMA)


TXN_DELIMITED_EXPORT_SQL = "SELECT * FROM txnrecords"


def partitioned_txn_table(spark: SparkSession, txns: DataFrame, db: str, name: str,
                          schema: str, partition_by: Sequence[str]) -> str:
    """Create a partitioned table and fill it with dynamic partition overwrite."""
    table = tables.qualified(db, name)
    tables.create_table(spark, table, schema, partition_by=partition_by)
    clustered = txns.hint("rebalance", *partition_by)
    tables.insert_dynamic_partitions(spark, clustered, table)
    return table


def partition_txns_by_category(spark: SparkSession, root: str) -> DataFrame:
    db = fresh_database(spark, "txn_by_category")
    table = partitioned_txn_table(spark, read_table(spark, root, "txnrecords"), db, "txn_by_category",
                                  TXN_BY_CATEGORY, ["category"])
    return spark.table(table)


PARTITION_TXNS_BY_CATEGORY_SQL = """
SELECT txnno, txndate, custno, amount, product, city, state, spendby, category FROM txnrecords
"""


def partition_txns_by_category_spendby(spark: SparkSession, root: str) -> DataFrame:
    db = fresh_database(spark, "txn_by_category_spendby")
    table = partitioned_txn_table(spark, read_table(spark, root, "txnrecords"), db, "txn_by_cat_pay",
                                  TXN_BY_CATEGORY_SPENDBY, ["category", "spendby"])
    return spark.table(table)


PARTITION_TXNS_BY_CATEGORY_SPENDBY_SQL = """
SELECT txnno, txndate, custno, amount, product, city, state, category, spendby FROM txnrecords
"""


def partition_txns_by_month(spark: SparkSession, root: str) -> DataFrame:
    db = fresh_database(spark, "txn_by_month")
    txns = read_table(spark, root, "txnrecords")
    # The month is derived from the text date and placed by name, not position.
    with_month = txns.select(text_month("txndate", 1).alias("month"), *txns.columns)
    table = partitioned_txn_table(spark, with_month, db, "txn_by_month", TXN_BY_MONTH, ["month"])
    return spark.table(table)


PARTITION_TXNS_BY_MONTH_SQL = "SELECT *, substr(txndate, 1, 2) AS month FROM txnrecords"


def overwrite_category_partition(spark: SparkSession, root: str, category: str = "Golf") -> DataFrame:
    """Write all rows by category, then replace one category with its de-duplicated rows."""
    db = fresh_database(spark, "txn_partition_overwrite")
    txns = read_table(spark, root, "txnrecords")
    table = partitioned_txn_table(spark, txns, db, "txn_by_category", TXN_BY_CATEGORY, ["category"])
    # Rows sharing a txnno are identical copies: a distinct keeps one of each.
    fresh = txns.where(F.col("category") == category).distinct()
    tables.overwrite_static_partition(spark, fresh, table, {"category": category})
    return spark.table(table)


OVERWRITE_CATEGORY_PARTITION_SQL = """
SELECT txnno, txndate, custno, amount, product, city, state, spendby, category
FROM txnrecords WHERE category <> 'Golf'
UNION ALL
SELECT DISTINCT txnno, txndate, custno, amount, product, city, state, spendby, category
FROM txnrecords WHERE category = 'Golf'
"""


def bucket_txns_by_state(spark: SparkSession, root: str, buckets: int = 10) -> DataFrame:
    """Partition by category with ``buckets`` buckets on state in each partition."""
    db = fresh_database(spark, "txn_bucketed")
    table = tables.qualified(db, "txn_bucketed")
    txns = read_table(spark, root, "txnrecords")
    tables.save_partitioned(txns, table, ["category"], buckets=(buckets, "state"))
    return spark.table(table)


BUCKET_TXNS_BY_STATE_SQL = PARTITION_TXNS_BY_CATEGORY_SQL


def category_amount_in_states(spark: SparkSession, table: str, category: str,
                              states: Sequence[str]) -> DataFrame:
    """Sum of amount for one category and a set of states.

    The category predicate is on the partition column, so only that
    partition's files are listed and read.
    """
    rows = spark.table(table).where((F.col("category") == category) & F.col("state").isin(*states))
    return rows.agg(F.sum("amount").alias("amount")).select(F.lit(category).alias("category"), "amount")


def category_state_amount(spark: SparkSession, root: str, category: str = "Outdoor Play",
                          states: Sequence[str] | None = None) -> DataFrame:
    """Amount of one category over a set of states, read from the category-partitioned table.

    Without an explicit state list, the two alphabetically first states
    occurring in the category are used (read from that partition alone).
    """
    db = fresh_database(spark, "txn_by_category")
    table = partitioned_txn_table(spark, read_table(spark, root, "txnrecords"), db, "txn_by_category",
                                  TXN_BY_CATEGORY, ["category"])
    if states is None:
        first = (spark.table(table).where(F.col("category") == category)
                 .select("state").where(F.col("state").isNotNull()).distinct().orderBy("state").limit(2))
        states = [r["state"] for r in first.collect()]
    return category_amount_in_states(spark, table, category, states)


CATEGORY_STATE_AMOUNT_SQL = """
WITH s AS (SELECT DISTINCT state FROM txnrecords WHERE category = 'Outdoor Play' AND state IS NOT NULL
           ORDER BY state LIMIT 2)
SELECT 'Outdoor Play' AS category, sum(amount) AS amount
FROM txnrecords WHERE category = 'Outdoor Play' AND state IN (SELECT state FROM s)
"""


def customer_table(spark: SparkSession, custs: DataFrame, label: str) -> str:
    """A managed customer table in a fresh database, loaded with ``custs``."""
    db = fresh_database(spark, label)
    table = tables.qualified(db, "custs")
    tables.create_table(spark, table, CUST_SCHEMA)
    tables.load_overwrite(spark, custs, table)
    return table


def live_view_older_customers(spark: SparkSession, root: str) -> DataFrame:
    """A stored view of customers older than 45 over a managed customer table."""
    table = customer_table(spark, read_table(spark, root, "custs"), "older_customers")
    view = table.rsplit(".", 1)[0] + ".`older_customers`"
    tables.create_view(spark, view, f"SELECT * FROM {table} WHERE age > 45")
    return spark.table(view)


LIVE_VIEW_OLDER_CUSTOMERS_SQL = "SELECT * FROM custs WHERE age > 45"


def profession_index_table(spark: SparkSession, custs: DataFrame) -> str:
    db = fresh_database(spark, "profession_index")
    table = tables.qualified(db, "profession_index")
    return tables.build_value_index(custs, "profession", "custno", table)


def profession_value_index(spark: SparkSession, root: str) -> DataFrame:
    """The profession lookup table, one row per profession with its customer numbers."""
    table = profession_index_table(spark, read_table(spark, root, "custs"))
    return tables.read_value_index(spark, table, "profession")


PROFESSION_VALUE_INDEX_SQL = """
SELECT profession, list_sort(list(DISTINCT custno)) AS row_keys
FROM custs WHERE profession IS NOT NULL GROUP BY profession
"""


def profession_counts_from_index(spark: SparkSession, root: str) -> DataFrame:
    """Customers per profession answered from the lookup table alone."""
    table = profession_index_table(spark, read_table(spark, root, "custs"))
    return tables.counts_from_index(spark, table, "profession")


PROFESSION_COUNTS_FROM_INDEX_SQL = """
SELECT profession, count(*) AS headcount FROM custs WHERE profession IS NOT NULL GROUP BY profession
"""

# Headcount per profession at or above a minimum age; the age and the table
# name are bound as parameters.
PROFESSION_COUNT_TEMPLATE = (
    "SELECT profession, count(*) AS headcount FROM IDENTIFIER(:customers) "
    "WHERE age >= :min_age GROUP BY profession"
)


def profession_count_at_least(spark: SparkSession, table: str, min_age: int = 25) -> DataFrame:
    return spark.sql(PROFESSION_COUNT_TEMPLATE, args={"customers": table, "min_age": min_age})


def parameterized_profession_count(spark: SparkSession, root: str, min_age: int = 25) -> DataFrame:
    table = customer_table(spark, read_table(spark, root, "custs"), "profession_count")
    return profession_count_at_least(spark, table.replace("`", ""), min_age)


PARAMETERIZED_PROFESSION_COUNT_SQL = """
SELECT profession, count(*) AS headcount FROM custs WHERE age >= 25 GROUP BY profession
"""
