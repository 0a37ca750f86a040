"""Jobs over retail basket lines (``retail_lines``).

Each job takes ``(spark, root)`` and returns its result; ``*_SQL`` constants
state the same result in plain SQL over the raw table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from batchlens.datasets import RETAIL_SCHEMA, read_table
from batchlens.operators import retail as ops
from batchlens.session import fresh_database, fresh_dir
from batchlens.sources import tables
from batchlens.sources.files import NULL_MARKER, write_delimited


def _lines(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "retail_lines")


def load_retail_lines(spark: SparkSession, root: str) -> DataFrame:
    return ops.load_retail_lines(_lines(spark, root))


LOAD_RETAIL_LINES_SQL = """
SELECT try_strptime(txn_date, '%Y-%m-%d %H:%M:%S') AS txn_ts,
       nullif(trim(cust_id, ' '), '') AS cust_id, nullif(trim(age, ' '), '') AS age,
       nullif(trim(area, ' '), '') AS area, nullif(trim(prod_subclass, ' '), '') AS prod_subclass,
       nullif(trim(prod_id, ' '), '') AS prod_id, qty, total_cost, total_sales
FROM retail_lines
"""


def profit_by_product(spark: SparkSession, root: str) -> DataFrame:
    return ops.profit_by(_lines(spark, root), "prod_id")


PROFIT_BY_PRODUCT_SQL = """
SELECT trim(prod_id, ' ') AS prod_id,
       sum(coalesce(total_sales, 0)) - sum(coalesce(total_cost, 0)) AS profit
FROM retail_lines GROUP BY 1
"""


def profit_by_subclass(spark: SparkSession, root: str) -> DataFrame:
    return ops.profit_by(_lines(spark, root), "prod_subclass")


PROFIT_BY_SUBCLASS_SQL = """
SELECT prod_subclass, sum(coalesce(total_sales, 0)) - sum(coalesce(total_cost, 0)) AS profit
FROM retail_lines GROUP BY 1
"""


def net_profit_by_product(spark: SparkSession, root: str) -> DataFrame:
    """Net profit per product from separate sales and cost feeds.

    The retail lines are read as two feeds (product sales, product costs),
    each aggregated on its own and then fully joined, so a product seen in
    only one feed still appears with the other side counted as 0.
    """
    lines = _lines(spark, root)
    sales = lines.select(F.trim("prod_id").alias("prod_id"), F.col("total_sales").alias("sales"))
    costs = lines.select(F.trim("prod_id").alias("prod_id"), F.col("total_cost").alias("cost"))
    return ops.net_by_key(sales, costs, "prod_id")


NET_PROFIT_BY_PRODUCT_SQL = """
WITH s AS (SELECT trim(prod_id, ' ') AS prod_id, sum(total_sales) AS s FROM retail_lines GROUP BY 1),
c AS (SELECT trim(prod_id, ' ') AS prod_id, sum(total_cost) AS c FROM retail_lines GROUP BY 1)
SELECT coalesce(s.prod_id, c.prod_id) AS prod_id, coalesce(s.s, 0) - coalesce(c.c, 0) AS net
FROM s FULL JOIN c ON s.prod_id = c.prod_id
"""


def margin_by_product(spark: SparkSession, root: str) -> DataFrame:
    return ops.margin_by(_lines(spark, root), "prod_id")


MARGIN_BY_PRODUCT_SQL = """
WITH g AS (SELECT trim(prod_id, ' ') AS prod_id, sum(coalesce(total_sales, 0)) AS s,
                  sum(coalesce(total_cost, 0)) AS c FROM retail_lines GROUP BY 1)
SELECT prod_id, round((s - c) * 100.0 / nullif(s, 0), 2) AS margin_pct FROM g
"""


MARGIN_TABLE_SCHEMA = "prod_id STRING, qty DOUBLE, profit DOUBLE, margin_pct DOUBLE"


def product_margin_table(spark: SparkSession, root: str) -> DataFrame:
    """Per-product quantity, profit and margin, analysed in place as an external table.

    The margin job writes its result as comma-separated files to a fresh
    folder; an external table with a declared schema is then laid over that
    folder, so the output is queried where it lies, without a copy into the
    warehouse (dropping the table would leave the files).
    """
    out = write_delimited(ops.margin_summary(_lines(spark, root)), fresh_dir(spark, "product_margin"))
    db = fresh_database(spark, "margin_analysis")
    table = tables.create_external_table(spark, tables.qualified(db, "margin"), MARGIN_TABLE_SCHEMA, out,
                                         options={"nullValue": NULL_MARKER})
    return spark.table(table)


PRODUCT_MARGIN_TABLE_SQL = """
WITH g AS (SELECT trim(prod_id, ' ') AS prod_id, sum(qty) AS qty, sum(coalesce(total_sales, 0)) AS s,
                  sum(coalesce(total_cost, 0)) AS c FROM retail_lines GROUP BY 1)
SELECT prod_id, qty, s - c AS profit, round((s - c) * 100.0 / nullif(s, 0), 2) AS margin_pct FROM g
"""


def margin_by_subclass(spark: SparkSession, root: str) -> DataFrame:
    return ops.margin_by(_lines(spark, root), "prod_subclass")


MARGIN_BY_SUBCLASS_SQL = """
WITH g AS (SELECT prod_subclass, sum(coalesce(total_sales, 0)) AS s,
                  sum(coalesce(total_cost, 0)) AS c FROM retail_lines GROUP BY 1)
SELECT prod_subclass, round((s - c) * 100.0 / nullif(s, 0), 2) AS margin_pct FROM g
"""


def summed_line_margin(spark: SparkSession, root: str) -> DataFrame:
    return ops.summed_line_margin(_lines(spark, root))


SUMMED_LINE_MARGIN_SQL = """
SELECT trim(prod_id, ' ') AS prod_id,
       CAST(greatest(sum(CAST(trunc((total_sales - total_cost) * 100.0 / total_sales) AS BIGINT)), 0) AS BIGINT) AS score
FROM retail_lines
WHERE total_sales IS NOT NULL AND total_sales <> 0 AND total_cost IS NOT NULL
GROUP BY 1
"""


def top_products_by_sales(spark: SparkSession, root: str) -> DataFrame:
    return ops.top_products_by_sales(_lines(spark, root))


TOP_PRODUCTS_BY_SALES_SQL = """
SELECT trim(prod_id, ' ') AS prod_id, sum(coalesce(total_sales, 0)) AS sales
FROM retail_lines GROUP BY 1 ORDER BY sales DESC, prod_id LIMIT 10
"""


def top_products_by_profit(spark: SparkSession, root: str) -> DataFrame:
    return ops.top_products_by_profit(_lines(spark, root))


TOP_PRODUCTS_BY_PROFIT_SQL = """
SELECT trim(prod_id, ' ') AS prod_id,
       sum(coalesce(total_sales, 0)) - sum(coalesce(total_cost, 0)) AS profit
FROM retail_lines GROUP BY 1 ORDER BY profit DESC, prod_id LIMIT 10
"""


def largest_sale(spark: SparkSession, root: str) -> DataFrame:
    return ops.largest_sale(_lines(spark, root))


LARGEST_SALE_SQL = """
SELECT trim(cust_id, ' ') AS cust_id, txn_date, trim(prod_id, ' ') AS prod_id, total_sales AS sales
FROM retail_lines WHERE total_sales IS NOT NULL
ORDER BY sales DESC, cust_id, txn_date, prod_id LIMIT 1
"""


def top_spender(spark: SparkSession, root: str) -> DataFrame:
    return ops.top_spender(_lines(spark, root))


TOP_SPENDER_SQL = """
WITH t AS (SELECT trim(cust_id, ' ') AS cust_id, sum(coalesce(total_sales, 0)) AS total
           FROM retail_lines GROUP BY 1)
SELECT cust_id, total FROM t WHERE total = (SELECT max(total) FROM t)
"""


def monthly_largest_sale(spark: SparkSession, root: str) -> DataFrame:
    return ops.monthly_largest_sale(_lines(spark, root))


MONTHLY_LARGEST_SALE_SQL = """
WITH l AS (SELECT substr(txn_date, 6, 2) AS month, trim(cust_id, ' ') AS cust_id, txn_date,
                  total_sales AS sales FROM retail_lines WHERE total_sales IS NOT NULL)
SELECT month, cust_id, txn_date, sales FROM l
WHERE sales = (SELECT max(sales) FROM l l2 WHERE l2.month = l.month)
"""


def monthly_top_products(spark: SparkSession, root: str) -> DataFrame:
    return ops.monthly_top_products(_lines(spark, root))


MONTHLY_TOP_PRODUCTS_SQL = """
WITH g AS (SELECT substr(txn_date, 6, 2) AS month, trim(prod_id, ' ') AS prod_id,
                  sum(coalesce(total_sales, 0)) AS sales FROM retail_lines GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY month ORDER BY sales DESC, prod_id) AS rn FROM g)
SELECT month, prod_id, sales FROM r WHERE rn <= 4
"""


def viable_products_by_age(spark: SparkSession, root: str) -> DataFrame:
    return ops.viable_by_age(_lines(spark, root), "prod_id")


VIABLE_PRODUCTS_BY_AGE_SQL = """
WITH g AS (SELECT trim(age, ' ') AS age_group, trim(prod_id, ' ') AS prod_id,
                  sum(coalesce(total_sales, 0)) - sum(coalesce(total_cost, 0)) AS profit
           FROM retail_lines WHERE age IS NOT NULL GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY age_group ORDER BY profit DESC, prod_id) AS rn
      FROM g WHERE profit >= 0)
SELECT age_group, prod_id, profit FROM r WHERE rn <= 3
"""


def viable_subclasses_by_age(spark: SparkSession, root: str) -> DataFrame:
    return ops.viable_by_age(_lines(spark, root), "prod_subclass")


VIABLE_SUBCLASSES_BY_AGE_SQL = """
WITH g AS (SELECT trim(age, ' ') AS age_group, prod_subclass,
                  sum(coalesce(total_sales, 0)) - sum(coalesce(total_cost, 0)) AS profit
           FROM retail_lines WHERE age IS NOT NULL GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY age_group ORDER BY profit DESC, prod_subclass) AS rn
      FROM g WHERE profit >= 0)
SELECT age_group, prod_subclass, profit FROM r WHERE rn <= 3
"""


def viable_products_by_age_dense(spark: SparkSession, root: str) -> DataFrame:
    return ops.viable_products_by_age_dense(_lines(spark, root))


VIABLE_PRODUCTS_BY_AGE_DENSE_SQL = """
WITH g AS (SELECT CASE WHEN trim(age, ' ') IN ('A','B','C','D','E','F','G','H','I','J')
                       THEN trim(age, ' ') ELSE 'others' END AS age_group,
                  trim(prod_id, ' ') AS prod_id,
                  sum(coalesce(total_sales, 0)) - sum(coalesce(total_cost, 0)) AS profit
           FROM retail_lines GROUP BY 1, 2),
r AS (SELECT *, CAST(dense_rank() OVER (PARTITION BY age_group ORDER BY profit DESC) AS INTEGER) AS rank
      FROM g WHERE profit > 0)
SELECT age_group, prod_id, profit, rank FROM r WHERE rank <= 5
"""


def retail_shards_by_age_code(spark: SparkSession, root: str) -> DataFrame:
    """Write one output folder per age-code shard and return the shards read back."""
    out = fresh_dir(spark, "retail_shards")
    labelled = ops.age_code_shards(_lines(spark, root))
    labelled.hint("rebalance", "shard").write.mode("errorifexists").partitionBy("shard").parquet(out)
    back = spark.read.schema(f"{RETAIL_SCHEMA}, shard STRING").parquet(out)
    return back.select("shard", *[c for c in back.columns if c != "shard"])


RETAIL_SHARDS_BY_AGE_CODE_SQL = """
SELECT CASE WHEN trim(age, ' ') IN ('A','B','C','D','E','F','G','H','I','J')
            THEN trim(age, ' ') ELSE 'other' END AS shard, *
FROM retail_lines
"""


def approx_distinct_buyers_by_month(spark: SparkSession, root: str) -> DataFrame:
    return ops.approx_distinct_buyers_by_month(_lines(spark, root))


def exact_distinct_buyers_by_month(retail: DataFrame) -> DataFrame:
    """Exact counterpart of the estimate, for checking its error."""
    return retail.groupBy(F.substring("txn_date", 6, 2).alias("month")).agg(
        F.count_distinct(F.trim("cust_id")).alias("buyers"))


def approx_median_sales_by_subclass(spark: SparkSession, root: str) -> DataFrame:
    return ops.approx_median_sales_by_subclass(_lines(spark, root))
