"""Jobs over the tills' raw export files (``retail_text``: path, line_no, line).

Each job takes ``(spark, root)`` and returns its result; ``*_SQL`` constants
state the same result in plain SQL over the raw table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from batchlens.datasets import read_table
from batchlens.operators import till as ops
from batchlens.session import fresh_database
from batchlens.sources import tables


def load_till_lines(spark: SparkSession, raw: DataFrame) -> str:
    """Write the lines to a new typed table in one pass; returns its name.

    The table is partitioned by ``status``: ``valid`` lines are typed,
    ``rejected`` ones are set aside with path, line number and text.
    """
    table = tables.qualified(fresh_database(spark, "till"), "till_lines")
    tables.create_table(spark, table, ops.TILL_SCHEMA, partition_by=["status"])
    tables.load_append(spark, ops.classify_lines(raw), table)
    return table


def till_daily_close(spark: SparkSession, root: str) -> DataFrame:
    """Load each till day's lines, set bad ones aside and report the day from the loaded table."""
    return ops.daily_close(spark.table(load_till_lines(spark, read_table(spark, root, "retail_text"))))


_VALID_LINES_SQL = r"""
WITH f AS (SELECT path, line, list_transform(string_split(line, ';'), lambda x: trim(x, E' \t\r')) AS p FROM retail_text),
l AS (SELECT path, trim(line, E' \t\r') = '' AS blank, p[1] AS sale_time, p[2] AS card, p[6] AS product,
             try_cast(p[8] AS DOUBLE) AS cost, try_cast(p[9] AS DOUBLE) AS sales,
             coalesce(len(p) = 9 AND regexp_full_match(p[1], '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
                      AND try_strptime(p[1], '%Y-%m-%d %H:%M:%S') IS NOT NULL AND p[2] <> '' AND p[6] <> ''
                      AND regexp_full_match(p[7], '-?[0-9]+([.][0-9]+)?') AND regexp_full_match(p[8], '-?[0-9]+([.][0-9]+)?')
                      AND regexp_full_match(p[9], '-?[0-9]+([.][0-9]+)?'), false) AS valid
      FROM f)"""

TILL_DAILY_CLOSE_SQL = _VALID_LINES_SQL + """
SELECT path, count(*) AS line_count, count(*) FILTER (WHERE blank) AS blank_count,
       count(*) FILTER (WHERE NOT blank AND NOT valid) AS rejected_count,
       count(DISTINCT (sale_time, card)) FILTER (WHERE valid) AS baskets,
       coalesce(sum(sales) FILTER (WHERE valid), 0) AS sales, coalesce(sum(sales - cost) FILTER (WHERE valid), 0) AS profit
FROM l GROUP BY path
"""


def products_bought_together(spark: SparkSession, root: str) -> DataFrame:
    """Which products the tills sell in one basket, as rules with their strength."""
    return ops.products_bought_together(spark.table(load_till_lines(spark, read_table(spark, root, "retail_text"))))


PRODUCTS_BOUGHT_TOGETHER_SQL = _VALID_LINES_SQL + """,
i AS (SELECT DISTINCT path, sale_time, card, product FROM l WHERE valid),
t AS (SELECT count(DISTINCT (path, sale_time, card)) AS n FROM i),
h AS (SELECT product, count(*) AS n FROM i GROUP BY product),
r AS (SELECT a.product, b.product AS also_bought, count(*) AS baskets
      FROM i a JOIN i b USING (path, sale_time, card) WHERE a.product <> b.product GROUP BY ALL)
SELECT r.product, also_bought, baskets, baskets / a.n AS confidence, (baskets / a.n) / (b.n / t.n) AS lift
FROM r JOIN h a ON a.product = r.product JOIN h b ON b.product = also_bought, t
WHERE baskets * 2000 >= t.n AND baskets * 10 >= a.n
"""


def card_receipt_index(spark: SparkSession, root: str) -> DataFrame:
    """Store which export files hold each loyalty card's lines, so that its receipts are found without reading all files."""
    table = tables.qualified(fresh_database(spark, "receipts"), "receipt_index")
    ops.receipt_index(read_table(spark, root, "retail_text")).write.saveAsTable(table)
    return spark.table(table)


CARD_RECEIPT_INDEX_SQL = _VALID_LINES_SQL.replace("path, line,", "path, line_no, line,").replace("SELECT path, trim(line", "SELECT path, line_no, trim(line") + """
SELECT card, path, min(line_no) AS first_line, max(line_no) AS last_line, count(*) AS line_count
FROM l WHERE valid GROUP BY card, path
"""
