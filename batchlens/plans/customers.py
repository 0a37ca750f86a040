"""Jobs over the transaction feed (``txnrecords``) and customer master (``custs``).

Each job takes ``(spark, root)``, where ``root`` is a folder holding the
tables as ``<name>.parquet``, and returns its result as a DataFrame. Jobs
that deliver files write them under the session's shared work folder and
return what they wrote, read back under the declared schema.

The ``*_SQL`` constants state the same results in plain SQL over the raw
tables; the test suite runs them in DuckDB and compares.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from batchlens.datasets import read_table
from batchlens.operators import customers as ops
from batchlens.operators.relational import count_rows, union_all
from batchlens.session import fresh_database, fresh_dir
from batchlens.sources.files import read_delimited, read_text_lines, write_delimited, write_text_lines
from batchlens.sources import colocated, tables

TOP_CUSTOMERS_SCHEMA = ("custno BIGINT, firstname STRING, lastname STRING, age INT, "
                        "profession STRING, amt DOUBLE")
PROFESSION_COUNT_SCHEMA = "profession STRING, headcount BIGINT"


def _tc(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, root, "txnrecords"), read_table(spark, root, "custs")


def top_customers_report(spark: SparkSession, root: str, out: str, n: int = 10,
                         mode: str = "errorifexists") -> DataFrame:
    """Write the top-n customer report as comma-separated files to ``out``.

    An existing ``out`` is refused unless ``mode='overwrite'`` asks to replace it.
    """
    txns, custs = _tc(spark, root)
    write_delimited(ops.top_customers(txns, custs, n), out, mode=mode)
    # At most n rows: one partition sorted in report order.
    return read_delimited(spark, out, TOP_CUSTOMERS_SCHEMA).coalesce(1) \
        .sortWithinPartitions(F.desc("amt"), "custno")


def top_customers(spark: SparkSession, root: str) -> DataFrame:
    """The top-10 report, replacing the folder this run set aside for it."""
    return top_customers_report(spark, root, fresh_dir(spark, "top_customers"), mode="overwrite")


TOP_CUSTOMERS_SQL = """
WITH t AS (SELECT DISTINCT txnno, custno, amount FROM txnrecords),
s AS (SELECT custno, round(sum(amount), 2) AS amt FROM t WHERE custno IS NOT NULL GROUP BY custno)
SELECT c.custno, c.firstname, c.lastname, c.age, c.profession, s.amt
FROM s JOIN custs c ON c.custno = s.custno
ORDER BY s.amt DESC NULLS LAST, c.custno
LIMIT 10
"""


def top_professions(spark: SparkSession, root: str) -> DataFrame:
    out = fresh_dir(spark, "top_professions")
    write_delimited(ops.top_professions(read_table(spark, root, "custs")), out)
    return read_delimited(spark, out, PROFESSION_COUNT_SCHEMA).coalesce(1) \
        .sortWithinPartitions(F.desc("headcount"), "profession")


TOP_PROFESSIONS_SQL = """
SELECT profession, count(*) AS headcount FROM custs WHERE profession IS NOT NULL
GROUP BY profession ORDER BY headcount DESC, profession LIMIT 10
"""


def record_counts(spark: SparkSession, root: str) -> DataFrame:
    """Records per delivered feed (customer master and transactions), copies included.

    A row count of a Parquet table is answered from file footers, so no
    column data is read.
    """
    counts = [count_rows(read_table(spark, root, name)).select(F.lit(name).alias("table_name"),
                                                              F.col("n").alias("records"))
              for name in ("custs", "txnrecords")]
    return union_all(*counts)


RECORD_COUNTS_SQL = """
SELECT 'custs' AS table_name, count(*) AS records FROM custs
UNION ALL
SELECT 'txnrecords', count(*) FROM txnrecords
"""


def count_by_profession(spark: SparkSession, root: str) -> DataFrame:
    return ops.count_by_profession(read_table(spark, root, "custs"))


COUNT_BY_PROFESSION_SQL = "SELECT profession, count(*) AS headcount FROM custs GROUP BY profession"


def spend_by_profession(spark: SparkSession, root: str) -> DataFrame:
    return ops.spend_by_profession(*_tc(spark, root))


SPEND_BY_PROFESSION_SQL = """
WITH t AS (SELECT DISTINCT txnno, custno, amount FROM txnrecords),
s AS (SELECT custno, sum(amount) AS spend FROM t GROUP BY custno)
SELECT CASE WHEN c.custno IS NULL THEN 'unknown' ELSE c.profession END AS profession,
       coalesce(sum(s.spend), 0.0) AS total
FROM s FULL JOIN custs c ON s.custno = c.custno
GROUP BY 1
"""


def customer_txn_summary(spark: SparkSession, root: str) -> DataFrame:
    return ops.customer_txn_summary(*_tc(spark, root))


CUSTOMER_TXN_SUMMARY_SQL = """
WITH t AS (SELECT DISTINCT txnno, custno, amount FROM txnrecords),
s AS (SELECT custno, count(*) AS n, sum(amount) AS spend FROM t WHERE custno IS NOT NULL GROUP BY custno)
SELECT coalesce(s.custno, c.custno) AS custno,
       CASE WHEN c.custno IS NULL THEN '' ELSE c.firstname END AS firstname,
       coalesce(s.n, 0) AS n, coalesce(s.spend, 0.0) AS total
FROM s FULL JOIN custs c ON s.custno = c.custno
"""


def customer_txn_summary_lines(spark: SparkSession, root: str) -> DataFrame:
    """The per-customer summary delivered as tab-separated text records.

    Rendered in the JVM with a printf-style format (the total with six
    decimals), written as text lines to a fresh folder and read back.
    """
    lines = ops.summary_records(ops.customer_txn_summary(*_tc(spark, root)))
    return read_text_lines(spark, write_text_lines(lines, fresh_dir(spark, "customer_summary_lines")))


CUSTOMER_TXN_SUMMARY_LINES_SQL = f"""
SELECT printf('%d\t%s\t%d\t%f', custno, coalesce(firstname, '\\N'), n, total) AS line
FROM ({CUSTOMER_TXN_SUMMARY_SQL})
"""


def sales_share_by_payment(spark: SparkSession, root: str) -> DataFrame:
    return ops.sales_share_by_payment(read_table(spark, root, "txnrecords"))


SALES_SHARE_BY_PAYMENT_SQL = """
WITH t AS (SELECT DISTINCT txnno, spendby, amount FROM txnrecords)
SELECT spendby, round(sum(amount), 2) AS sales,
       round(100.0 * sum(amount) / (SELECT sum(amount) FROM t), 2) AS pct
FROM t GROUP BY spendby
"""


def sales_share_by_age_band(spark: SparkSession, root: str) -> DataFrame:
    return ops.sales_share_by_age_band(*_tc(spark, root))


SALES_SHARE_BY_AGE_BAND_SQL = """
WITH t AS (SELECT DISTINCT txnno, custno, amount FROM txnrecords)
SELECT CASE WHEN c.age < 30 THEN 'low' WHEN c.age < 50 THEN 'middle'
            WHEN c.age >= 50 THEN 'old' ELSE 'others' END AS level,
       round(sum(t.amount), 2) AS sales,
       round(100.0 * sum(t.amount) / (SELECT sum(amount) FROM t), 2) AS pct
FROM t JOIN custs c ON t.custno = c.custno
GROUP BY 1
"""


def customer_age_levels(spark: SparkSession, root: str) -> DataFrame:
    """Overwrite an existing managed table (columns in another order) with the levels."""
    db = fresh_database(spark, "customer_age_levels")
    table = tables.qualified(db, "customer_levels")
    # The target exists with its own column order; the insert aligns by name.
    tables.create_table(spark, table, "level STRING, age INT, custno BIGINT, firstname STRING")
    tables.load_overwrite(spark, ops.customer_age_levels(read_table(spark, root, "custs")), table)
    return spark.table(table).select("custno", "firstname", "age", "level")


CUSTOMER_AGE_LEVELS_SQL = """
SELECT custno, firstname, age,
       CASE WHEN age < 30 THEN 'low' WHEN age < 50 THEN 'middle'
            WHEN age >= 50 THEN 'old' ELSE 'others' END AS level
FROM custs
"""


def txn_customer_inner_join(spark: SparkSession, root: str) -> DataFrame:
    return ops.txn_customer_join(*_tc(spark, root), "inner")


def txn_customer_left_join(spark: SparkSession, root: str) -> DataFrame:
    return ops.txn_customer_join(*_tc(spark, root), "left")


def txn_customer_right_join(spark: SparkSession, root: str) -> DataFrame:
    return ops.txn_customer_join(*_tc(spark, root), "right")


def txn_customer_full_join(spark: SparkSession, root: str) -> DataFrame:
    return ops.txn_customer_join(*_tc(spark, root), "full")


TXN_CUSTOMER_INNER_JOIN_SQL = """
SELECT t.txnno, t.custno, t.amount, c.firstname, c.lastname
FROM txnrecords t JOIN custs c ON t.custno = c.custno
"""
TXN_CUSTOMER_LEFT_JOIN_SQL = """
SELECT t.txnno, t.custno, t.amount, c.firstname, c.lastname
FROM txnrecords t LEFT JOIN custs c ON t.custno = c.custno
"""
TXN_CUSTOMER_RIGHT_JOIN_SQL = """
SELECT t.txnno, c.custno, t.amount, c.firstname, c.lastname
FROM txnrecords t RIGHT JOIN custs c ON t.custno = c.custno
"""
TXN_CUSTOMER_FULL_JOIN_SQL = """
SELECT t.txnno, t.custno AS txn_custno, c.custno AS cust_custno, t.amount, c.firstname
FROM txnrecords t FULL JOIN custs c ON t.custno = c.custno
"""


def top_buyers_named(spark: SparkSession, root: str) -> DataFrame:
    return ops.top_buyers_named(*_tc(spark, root))


TOP_BUYERS_NAMED_SQL = """
WITH t AS (SELECT DISTINCT txnno, custno, amount FROM txnrecords),
s AS (SELECT custno, sum(amount) AS total FROM t WHERE custno IS NOT NULL GROUP BY custno
      ORDER BY total DESC NULLS LAST, custno LIMIT 10)
SELECT s.custno, s.total, c.firstname FROM s LEFT JOIN custs c ON s.custno = c.custno
"""


def cogroup_cash_credit_bags(spark: SparkSession, root: str) -> DataFrame:
    return ops.cash_credit_bags(read_table(spark, root, "txnrecords"))


COGROUP_CASH_CREDIT_BAGS_SQL = """
WITH t AS (SELECT DISTINCT txnno, product, spendby, amount FROM txnrecords
           WHERE spendby IN ('cash', 'credit'))
SELECT product,
       list_sort(coalesce(list(amount) FILTER (WHERE spendby = 'cash' AND amount IS NOT NULL), [])) AS cash_amounts,
       list_sort(coalesce(list(amount) FILTER (WHERE spendby = 'credit' AND amount IS NOT NULL), [])) AS credit_amounts
FROM t GROUP BY product
"""


def cogroup_cash_credit_totals(spark: SparkSession, root: str) -> DataFrame:
    return ops.cash_credit_totals(read_table(spark, root, "txnrecords"))


COGROUP_CASH_CREDIT_TOTALS_SQL = """
WITH t AS (SELECT DISTINCT txnno, product, spendby, amount FROM txnrecords
           WHERE spendby IN ('cash', 'credit'))
SELECT product,
       sum(amount) FILTER (WHERE spendby = 'cash') AS cash_sum,
       count(*) FILTER (WHERE spendby = 'cash') AS cash_n,
       sum(amount) FILTER (WHERE spendby = 'credit') AS credit_sum,
       count(*) FILTER (WHERE spendby = 'credit') AS credit_n
FROM t GROUP BY product
"""


def union_people(spark: SparkSession, root: str) -> DataFrame:
    return ops.union_people(read_table(spark, root, "custs"), read_table(spark, root, "staff"))


UNION_PEOPLE_SQL = """
SELECT firstname AS name, age, 'custs' AS origin FROM custs
UNION ALL
SELECT name, age, 'staff' AS origin FROM staff
"""


def split_customers(spark: SparkSession, root: str) -> DataFrame:
    """Route customers to branches and write one output folder per branch."""
    out = fresh_dir(spark, "split_customers")
    routed = ops.split_customers(read_table(spark, root, "custs"))
    routed.write.mode("errorifexists").partitionBy("branch").parquet(out)
    return spark.read.schema("custno BIGINT, branch STRING").parquet(out).select("branch", "custno")


SPLIT_CUSTOMERS_SQL = """
SELECT 'pilots' AS branch, custno FROM custs WHERE profession = 'Pilot'
UNION ALL
SELECT 'young' AS branch, custno FROM custs WHERE age < 25
UNION ALL
SELECT 'otherwise' AS branch, custno FROM custs
WHERE NOT coalesce(profession = 'Pilot', false) AND NOT coalesce(age < 25, false)
"""


def top_customers_per_state(spark: SparkSession, root: str) -> DataFrame:
    return ops.top_customers_per_state(*_tc(spark, root))


TOP_CUSTOMERS_PER_STATE_SQL = """
WITH t AS (SELECT DISTINCT txnno, state, custno, amount FROM txnrecords),
s AS (SELECT state, custno, sum(amount) AS total FROM t WHERE custno IS NOT NULL GROUP BY state, custno),
r AS (SELECT *, row_number() OVER (PARTITION BY state ORDER BY total DESC NULLS LAST, custno) AS rn FROM s)
SELECT r.state, r.custno, r.total, c.firstname FROM r LEFT JOIN custs c ON r.custno = c.custno
WHERE rn <= 3
"""


def category_month_sales(spark: SparkSession, root: str) -> DataFrame:
    return ops.category_month_sales(read_table(spark, root, "txnrecords"))


CATEGORY_MONTH_SALES_SQL = """
WITH t AS (SELECT DISTINCT txnno, category, txndate, amount FROM txnrecords)
SELECT category, substr(txndate, 1, 2) AS month, round(sum(amount), 2) AS sales, count(*) AS n
FROM t GROUP BY 1, 2
"""


def approx_distinct_customers_by_category(spark: SparkSession, root: str) -> DataFrame:
    return ops.approx_distinct_customers_by_category(read_table(spark, root, "txnrecords"))


def exact_distinct_customers_by_category(txns: DataFrame) -> DataFrame:
    """Exact counterpart of the estimate, for checking its error."""
    return txns.groupBy("category").agg(F.count_distinct("custno").alias("buyers"))


def buyer_retention_by_cohort(spark: SparkSession, root: str) -> DataFrame:
    """Of the buyers who first bought in a month, how many bought again in each later month."""
    return ops.buyer_retention(read_table(spark, root, "txnrecords"))


BUYER_RETENTION_BY_COHORT_SQL = """
WITH a AS (SELECT DISTINCT custno, date_trunc('month', try_strptime(txndate, '%m-%d-%Y')) AS month
           FROM txnrecords WHERE custno IS NOT NULL AND try_strptime(txndate, '%m-%d-%Y') IS NOT NULL),
f AS (SELECT custno, min(month) AS first FROM a GROUP BY custno),
n AS (SELECT first, count(*) AS n FROM f GROUP BY first)
SELECT strftime(first, '%Y-%m') AS cohort, CAST(date_diff('month', first, month) AS INT) AS months_after,
       count(*) AS buyers, 100.0 * count(*) / any_value(n) AS pct
FROM a JOIN f USING (custno) JOIN n USING (first) GROUP BY first, month
"""


def txn_customer_colocated_join(spark: SparkSession, root: str) -> DataFrame:
    """Transactions joined to their customers from tables stored for it: written once, then joined without a shuffle."""
    db = fresh_database(spark, "colocated")
    txns, custs = tables.qualified(db, "txnrecords"), tables.qualified(db, "custs")
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    colocated.save_colocated(*_tc(spark, root), "custno", txns, custs, buckets)
    return colocated.join_colocated(spark, txns, custs, "custno").select("txnno", "custno", "amount", "firstname", "lastname")


TXN_CUSTOMER_COLOCATED_JOIN_SQL = TXN_CUSTOMER_INNER_JOIN_SQL


def buyers_last_30_days(spark: SparkSession, root: str) -> DataFrame:
    """Store one summary of the buyers per day, then count each day's last 30 days from the summaries alone."""
    table = tables.qualified(fresh_database(spark, "buyers"), "daily_buyers")
    ops.daily_buyer_summaries(read_table(spark, root, "txnrecords")).write.saveAsTable(table)
    return ops.buyers_up_to_each_day(spark.table(table))
