"""Reports over retail basket lines (four months of product lines).

Keys arrive padded (loyalty cards and product ids carry trailing spaces and
leading zeros); they are trimmed, never cast, so leading zeros survive. The
month is the text month of the date, so the same month of two years is one
group. Every line counts, repeats included, and a NULL sales or cost counts
as 0 in sums.

All aggregates are partial-then-final hash aggregates, so a loyalty card
holding a large share of the lines costs one pre-aggregated row per map task.
Per-group rankings are planned with a partial ``WindowGroupLimit``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from batchlens.functions.scalar import age_code_group, parse_local_timestamp, text_month, trimmed_or_null
from batchlens.operators.relational import top_n, top_n_per_group

_KEYS = ("cust_id", "age", "area", "prod_subclass", "prod_id")


def load_retail_lines(raw: DataFrame) -> DataFrame:
    """Typed lines: keys trimmed (empty -> NULL) and the date parsed (no time zone)."""
    return raw.select(
        parse_local_timestamp("txn_date").alias("txn_ts"),
        *[trimmed_or_null(k).alias(k) for k in _KEYS],
        "qty", "total_cost", "total_sales",
    )


def _sales() -> Column:
    return F.coalesce(F.col("total_sales"), F.lit(0.0))


def _cost() -> Column:
    return F.coalesce(F.col("total_cost"), F.lit(0.0))


def _exact(total: Column) -> Column:
    """Amounts as decimals: their sum doesn't depend on the order of the rows, so equal sums compare equal."""
    return F.sum(total.cast("decimal(28,6)"))


def _key(name: str) -> Column:
    """The grouping key as reported: ids trimmed, other keys as stored."""
    return F.trim(F.col(name)).alias(name) if name in ("cust_id", "prod_id") else F.col(name)


def sales_and_cost(retail: DataFrame, key: str) -> DataFrame:
    return retail.groupBy(_key(key)).agg(F.sum(_sales()).alias("s"), F.sum(_cost()).alias("c"))


def profit_by(retail: DataFrame, key: str) -> DataFrame:
    """Summed sales minus summed cost per key (prod_id or prod_subclass)."""
    return sales_and_cost(retail, key).select(key, (F.col("s") - F.col("c")).alias("profit"))


def net_by_key(sales: DataFrame, costs: DataFrame, key: str, sales_col: str = "sales",
               cost_col: str = "cost") -> DataFrame:
    """Summed sales minus summed cost per key, from two separate feeds.

    Each side is aggregated first (one row per key), then the two aggregates
    are fully joined; a key missing on one side counts that side as 0.
    """
    s = sales.groupBy(key).agg(F.sum(sales_col).alias("_s"))
    c = costs.groupBy(key).agg(F.sum(cost_col).alias("_c"))
    joined = s.join(c, key, "full")
    return joined.select(key, (F.coalesce("_s", F.lit(0.0)) - F.coalesce("_c", F.lit(0.0))).alias("net"))


def margin_by(retail: DataFrame, key: str, half_even: bool = False) -> DataFrame:
    """(sales - cost) x 100 / sales per key to 2 places; NULL when sales are 0.

    Rounding is half-up; ``half_even`` switches to banker's rounding.
    """
    pct = F.try_divide((F.col("s") - F.col("c")) * F.lit(100.0), F.col("s"))
    rounded = F.bround(pct, 2) if half_even else F.round(pct, 2)
    return sales_and_cost(retail, key).select(key, rounded.alias("margin_pct"))


def margin_summary(retail: DataFrame, key: str = "prod_id") -> DataFrame:
    """Per key: summed quantity, profit and margin percentage (2 places, NULL when sales are 0)."""
    g = retail.groupBy(_key(key)).agg(F.sum("qty").alias("qty"), F.sum(_sales()).alias("s"),
                                      F.sum(_cost()).alias("c"))
    pct = F.try_divide((F.col("s") - F.col("c")) * F.lit(100.0), F.col("s"))
    return g.select(key, "qty", (F.col("s") - F.col("c")).alias("profit"), F.round(pct, 2).alias("margin_pct"))


def summed_line_margin(retail: DataFrame) -> DataFrame:
    """Per product, the sum of each line's truncated whole-number margin, floored at 0.

    Lines with NULL or zero sales or NULL cost are skipped.
    """
    lines = retail.where(F.col("total_sales").isNotNull() & (F.col("total_sales") != 0)
                         & F.col("total_cost").isNotNull())
    line_margin = ((F.col("total_sales") - F.col("total_cost")) * F.lit(100.0)
                   / F.col("total_sales")).cast("bigint")
    return (lines.groupBy(_key("prod_id")).agg(F.sum(line_margin).alias("raw"))
            .select("prod_id", F.greatest(F.col("raw"), F.lit(0)).cast("bigint").alias("score")))


def top_products_by_sales(retail: DataFrame, n: int = 10) -> DataFrame:
    sales = retail.groupBy(_key("prod_id")).agg(F.sum(_sales()).alias("sales"))
    return top_n(sales, [F.desc("sales"), F.asc("prod_id")], n)


def top_products_by_profit(retail: DataFrame, n: int = 10) -> DataFrame:
    return top_n(profit_by(retail, "prod_id"), [F.desc("profit"), F.asc("prod_id")], n)


def largest_sale(retail: DataFrame) -> DataFrame:
    """The single largest line; ties by cust_id, txn_date, prod_id."""
    lines = retail.where(F.col("total_sales").isNotNull()).select(
        _key("cust_id"), "txn_date", _key("prod_id"), F.col("total_sales").alias("sales"))
    return top_n(lines, [F.desc("sales"), F.asc("cust_id"), F.asc("txn_date"), F.asc("prod_id")], 1)


def top_spender(retail: DataFrame) -> DataFrame:
    """Every customer whose summed sales equal the maximum (ties kept)."""
    totals = retail.groupBy(_key("cust_id")).agg(_exact(_sales()).alias("total"))
    best = totals.agg(F.max("total")).scalar()
    return totals.where(F.col("total") == best).withColumn("total", F.col("total").cast("double"))


def monthly_largest_sale(retail: DataFrame) -> DataFrame:
    """Per text month, every line whose sales equal the month's maximum."""
    lines = retail.where(F.col("total_sales").isNotNull()).select(
        text_month("txn_date", 6).alias("month"), _key("cust_id"), "txn_date",
        F.col("total_sales").alias("sales"))
    return top_n_per_group(lines, ["month"], [F.desc("sales")], 1, method="rank")


def monthly_top_products(retail: DataFrame, n: int = 4) -> DataFrame:
    """Per text month, the n products with the largest summed sales."""
    per = (retail.groupBy(text_month("txn_date", 6).alias("month"), _key("prod_id"))
           .agg(F.sum(_sales()).alias("sales")))
    return top_n_per_group(per, ["month"], [F.desc("sales"), F.asc("prod_id")], n)


def viable_by_age(retail: DataFrame, key: str, n: int = 3) -> DataFrame:
    """Per age group, the n most profitable keys among those with profit >= 0."""
    aged = retail.where(F.col("age").isNotNull()).withColumn("age_group", F.trim("age"))
    per = (aged.groupBy("age_group", _key(key))
           .agg((F.sum(_sales()) - F.sum(_cost())).alias("profit"))
           .where(F.col("profit") >= 0))
    return top_n_per_group(per, ["age_group"], [F.desc("profit"), F.asc(key)], n)


def viable_products_by_age_dense(retail: DataFrame, n: int = 5) -> DataFrame:
    """Per age group (A-J, else 'others'), profitable products at the n highest distinct profits."""
    per = (retail.groupBy(age_code_group("age", "others").alias("age_group"), _key("prod_id"))
           .agg(_exact(_sales() - _cost()).alias("profit"))
           .where(F.col("profit") > 0))
    ranked = top_n_per_group(per, ["age_group"], [F.desc("profit")], n,
                             method="dense_rank", rank_col="rank")
    return ranked.withColumns({"rank": F.col("rank").cast("int"), "profit": F.col("profit").cast("double")})


def age_code_shards(retail: DataFrame) -> DataFrame:
    """Every line labelled with its shard: the trimmed age code A-J, else 'other'."""
    return retail.select(age_code_group("age", "other").alias("shard"), *retail.columns)


def approx_distinct_buyers_by_month(retail: DataFrame, rsd: float = 0.01) -> DataFrame:
    return (retail.groupBy(text_month("txn_date", 6).alias("month"))
            .agg(F.approx_count_distinct(F.trim("cust_id"), rsd).alias("buyers")))


def approx_median_sales_by_subclass(retail: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate (rank error about 1/accuracy) median line sales per subclass."""
    return (retail.where(F.col("total_sales").isNotNull())
            .groupBy("prod_subclass")
            .agg(F.percentile_approx("total_sales", 0.5, accuracy).alias("median_sales")))
