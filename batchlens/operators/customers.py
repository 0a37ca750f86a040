"""Reports over the store transaction feed and the customer master.

The feed can deliver a batch twice; repeated ``txnno`` rows are identical
copies and each transaction counts once. Every report that sums money first
removes the copies with a distinct over the columns it needs (a hash
aggregate whose shuffle is keyed by the transaction number among others, so
it spreads evenly even when one account holds a large share of the rows) and
aggregates per customer *before* joining to the master, so the join sees one
row per key and a hot account never lands whole in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from batchlens.functions.records import printf_record
from batchlens.functions.scalar import age_level, share_pct, text_month, us_date
from batchlens.operators.relational import (identical_copies_removed, join_master, split_rows, top_n,
                                             top_n_per_group)


def unique_txns(txns: DataFrame, *cols: str) -> DataFrame:
    """One row per transaction number, with the requested columns.

    Rows sharing a txnno are identical copies, so a distinct over the needed
    columns removes them.
    """
    wanted = ["txnno", *[c for c in cols if c != "txnno"]]
    return identical_copies_removed(txns.select(*wanted))


def spend_per_customer(txns: DataFrame) -> DataFrame:
    """custno, n (distinct transactions), spend (sum of amounts) for non-null custno."""
    return (unique_txns(txns, "custno", "amount")
            .where(F.col("custno").isNotNull())
            .groupBy("custno")
            .agg(F.count("*").alias("n"), F.sum("amount").alias("spend")))


def top_customers(txns: DataFrame, custs: DataFrame, n: int = 10) -> DataFrame:
    """The n customers with the largest total spend, with their details."""
    spend = spend_per_customer(txns).select("custno", F.round("spend", 2).alias("amt"))
    joined = spend.join(
        custs.select("custno", "firstname", "lastname", "age", "profession"), "custno")
    report = joined.select("custno", "firstname", "lastname", "age", "profession", "amt")
    return top_n(report, [F.desc("amt"), F.asc("custno")], n)


def count_by_profession(custs: DataFrame) -> DataFrame:
    """Customers per profession; customers without one form the NULL group."""
    return custs.groupBy("profession").agg(F.count("*").alias("headcount"))


def top_professions(custs: DataFrame, n: int = 10) -> DataFrame:
    """The n most common (non-null) professions, ties by profession."""
    counts = count_by_profession(custs.where(F.col("profession").isNotNull()))
    return top_n(counts, [F.desc("headcount"), F.asc("profession")], n)


def spend_by_profession(txns: DataFrame, custs: DataFrame) -> DataFrame:
    """Total spend per profession, largest first.

    Transactions of unknown buyers (NULL custno or not in the master) go to
    'unknown'; a known customer without a profession goes to the NULL group;
    professions whose customers bought nothing show 0.
    """
    per_cust = (unique_txns(txns, "custno", "amount")
                .groupBy("custno").agg(F.sum("amount").alias("spend")))
    master = custs.select(F.col("custno").alias("m_custno"), "profession")
    joined = per_cust.join(master, per_cust["custno"] == master["m_custno"], "full")
    group = F.when(F.col("m_custno").isNull(), F.lit("unknown")).otherwise(F.col("profession"))
    return (joined.groupBy(group.alias("profession"))
            .agg(F.coalesce(F.sum("spend"), F.lit(0.0)).alias("total"))
            .orderBy(F.desc("total")))


def customer_txn_summary(txns: DataFrame, custs: DataFrame) -> DataFrame:
    """Per customer: first name, transaction count and total spend (full outer).

    Idle customers show 0 and 0; buyers missing from the master show ''.
    """
    per_cust = spend_per_customer(txns)
    master = custs.select(F.col("custno").alias("m_custno"), "firstname")
    joined = per_cust.join(master, per_cust["custno"] == master["m_custno"], "full")
    return joined.select(
        F.coalesce("custno", "m_custno").alias("custno"),
        F.when(F.col("m_custno").isNull(), F.lit("")).otherwise(F.col("firstname")).alias("firstname"),
        F.coalesce("n", F.lit(0)).cast("bigint").alias("n"),
        F.coalesce("spend", F.lit(0.0)).alias("total"),
    )


# One text record per customer: number, first name (NULL as \N), transactions, total.
SUMMARY_RECORD = "%d\t%s\t%d\t%f"


def summary_records(summary: DataFrame) -> DataFrame:
    """``line``: each row of :func:`customer_txn_summary` as a tab-separated text record."""
    record = printf_record(SUMMARY_RECORD, "custno", F.coalesce("firstname", F.lit("\\N")), "n", "total")
    return summary.select(record.alias("line"))


def sales_share_by_payment(txns: DataFrame) -> DataFrame:
    """Sales per payment mode and its share of all sales, both to 2 places.

    The grand total is summed from the per-mode sums in a scalar subquery
    over the same plan, so the feed is read and shuffled once (the subquery
    reuses the exchange).
    """
    grouped = unique_txns(txns, "spendby", "amount").groupBy("spendby").agg(F.sum("amount").alias("s"))
    total = grouped.agg(F.sum("s")).scalar()
    return grouped.select("spendby", F.round("s", 2).alias("sales"), share_pct(F.col("s"), total).alias("pct"))


def sales_share_by_age_band(txns: DataFrame, custs: DataFrame) -> DataFrame:
    """Sales per customer age level; the share's base is all transactions.

    Per-customer sums are left-joined to the master and grouped by level,
    with buyers missing from the master as one extra group; the base is the
    sum over those few grouped rows (a window over at most five rows), so the
    feed is read and shuffled once.
    """
    per_cust = unique_txns(txns, "custno", "amount").groupBy("custno").agg(F.sum("amount").alias("spend"))
    master = custs.select("custno", "age", F.lit(True).alias("known"))
    joined = per_cust.join(master, "custno", "left")
    grouped = joined.groupBy(F.col("known").isNotNull().alias("matched"),
                             F.when(F.col("known").isNotNull(), age_level("age")).alias("level")) \
        .agg(F.sum("spend").alias("s"))
    with_total = grouped.withColumn("total", F.sum("s").over(Window.partitionBy(F.lit(0))))
    return (with_total.where(F.col("matched"))
            .select("level", F.round("s", 2).alias("sales"), share_pct(F.col("s"), F.col("total")).alias("pct")))


def customer_age_levels(custs: DataFrame) -> DataFrame:
    """custno, firstname, age and the age level of every customer."""
    return custs.select("custno", "firstname", "age", age_level("age").alias("level"))


_TXN_SIDE = ["txnno", "custno", "amount"]
_CUST_SIDE = ["custno", "firstname", "lastname"]


def txn_customer_join(txns: DataFrame, custs: DataFrame, how: str) -> DataFrame:
    """Transaction rows joined to customers on equal non-null custno.

    Every transaction row counts as delivered. ``inner``, ``left`` and
    ``right`` return txnno, custno, amount, firstname, lastname; ``full``
    returns txnno, txn_custno, cust_custno, amount, firstname.
    """
    facts = txns.select(*_TXN_SIDE)
    master = custs.select(*_CUST_SIDE)
    if how == "full":
        joined = join_master(facts, master.select("custno", "firstname"), "custno", "full")
        return joined.select("txnno", F.col("custno").alias("txn_custno"),
                             F.col("master_custno").alias("cust_custno"), "amount", "firstname")
    joined = join_master(facts, master, "custno", how)
    return joined.select("txnno", "custno", "amount", "firstname", "lastname")


def top_buyers_named(txns: DataFrame, custs: DataFrame, n: int = 10) -> DataFrame:
    """The n biggest buyers chosen first, then named (unknown buyers stay)."""
    spend = spend_per_customer(txns).select("custno", F.col("spend").alias("total"))
    chosen = top_n(spend, [F.desc("total"), F.asc("custno")], n)
    return chosen.join(custs.select("custno", "firstname"), "custno", "left") \
        .select("custno", "total", "firstname")


def cash_credit_bags(txns: DataFrame) -> DataFrame:
    """Per product, the sorted cash amounts and the sorted credit amounts.

    Equal amounts of a product and side are counted first (combined
    map-side), so the shuffle and the per-product sort see each distinct
    amount once; the lists are then expanded back to one entry per
    transaction. Products seen only with other payment modes are left out,
    and a side with no amounts is an empty list.
    """
    u = unique_txns(txns, "product", "spendby", "amount").where(F.col("spendby").isin("cash", "credit"))
    counted = u.groupBy("product", "spendby", "amount").agg(F.count("*").cast("int").alias("times"))

    def side(name: str):
        runs = F.sort_array(F.collect_list(
            F.when((F.col("spendby") == name) & F.col("amount").isNotNull(), F.struct("amount", "times"))))
        return F.flatten(F.transform(runs, lambda r: F.array_repeat(r["amount"], r["times"])))

    return counted.groupBy("product").agg(side("cash").alias("cash_amounts"),
                                          side("credit").alias("credit_amounts"))


def cash_credit_totals(txns: DataFrame) -> DataFrame:
    """Per product, sum and count of cash and of credit transactions (no bags)."""
    u = unique_txns(txns, "product", "spendby", "amount").where(F.col("spendby").isin("cash", "credit"))
    cash = F.col("spendby") == "cash"
    credit = F.col("spendby") == "credit"
    return u.groupBy("product").agg(
        F.sum(F.when(cash, F.col("amount"))).alias("cash_sum"),
        F.count_if(cash).alias("cash_n"),
        F.sum(F.when(credit, F.col("amount"))).alias("credit_sum"),
        F.count_if(credit).alias("credit_n"),
    )


def union_people(custs: DataFrame, staff: DataFrame) -> DataFrame:
    """Customers and staff in one list of (name, age, origin); duplicates kept."""
    a = custs.select(F.col("firstname").alias("name"), "age", F.lit("custs").alias("origin"))
    b = staff.select("name", "age", F.lit("staff").alias("origin"))
    return a.unionByName(b)


def split_customers(custs: DataFrame) -> DataFrame:
    """(branch, custno): 'pilots' (profession Pilot), 'young' (age < 25), else 'otherwise'."""
    rules = {"pilots": F.col("profession") == "Pilot", "young": F.col("age") < 25}
    return split_rows(custs.select("custno", "profession", "age"), rules).select("branch", "custno")


def top_customers_per_state(txns: DataFrame, custs: DataFrame, n: int = 3) -> DataFrame:
    """The n biggest spenders per state, named when known."""
    per = (unique_txns(txns, "state", "custno", "amount")
           .where(F.col("custno").isNotNull())
           .groupBy("state", "custno").agg(F.sum("amount").alias("total")))
    best = top_n_per_group(per, ["state"], [F.desc("total"), F.asc("custno")], n)
    return best.join(custs.select("custno", "firstname"), "custno", "left") \
        .select("state", "custno", "total", "firstname")


def category_month_sales(txns: DataFrame) -> DataFrame:
    """Sales (2 places) and distinct transactions per category and text month."""
    u = unique_txns(txns, "category", "txndate", "amount")
    return (u.groupBy("category", text_month("txndate", 1).alias("month"))
            .agg(F.round(F.sum("amount"), 2).alias("sales"), F.count("*").alias("n")))


def approx_distinct_customers_by_category(txns: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct non-null buyers per category."""
    return txns.groupBy("category").agg(F.approx_count_distinct("custno", rsd).alias("buyers"))


def buyer_retention(txns: DataFrame) -> DataFrame:
    """Buyers by the month of their first purchase (``cohort``) and the months after it in which they bought.

    ``pct`` is their share of the cohort. Rows without a buyer or a real date
    are left out. Purchases are reduced to distinct buyers and months before
    the shuffle, so copies change nothing and a buyer has one row a month.
    """
    month = F.trunc(us_date("txndate"), "month")
    active = txns.where(F.col("custno").isNotNull()).select("custno", month.alias("month")).where("month is not null").distinct()
    first = active.withColumn("first", F.min("month").over(Window.partitionBy("custno")))
    after = F.months_between("month", "first").cast("int")
    counts = (first.groupBy(F.date_format("first", "yyyy-MM").alias("cohort"), after.alias("months_after"))
              .agg(F.count("*").alias("buyers")))
    whole = F.max("buyers").over(Window.partitionBy("cohort"))  # all of a cohort buy in its first month
    return counts.withColumn("pct", F.col("buyers") * F.lit(100.0) / whole)


def category_sales(txns: DataFrame) -> DataFrame:
    """Sales per category as stored, over transactions with a real date; null where no amount is known."""
    dated = unique_txns(txns, "category", "txndate", "amount").where(us_date("txndate").isNotNull())
    return dated.groupBy("category").agg(F.sum("amount").alias("sales"))


def daily_buyer_summaries(txns: DataFrame, precision: int = 16) -> DataFrame:
    """(day, buyers): a mergeable summary of the buyers of each day, of at most 2^``precision`` bytes.

    Counts from merged summaries are off by 1.04 / sqrt(2^precision) on
    average, 0.4 % by default. Copies of a transaction change nothing.
    """
    dated = txns.where(F.col("custno").isNotNull()).select(us_date("txndate").alias("day"), "custno").where("day is not null")
    return dated.groupBy("day").agg(F.hll_sketch_agg("custno", precision).alias("buyers"))


def buyers_in_days(summaries: DataFrame, first: str, last: str) -> DataFrame:
    """About how many different buyers bought from ``first`` to ``last``, both included, from the stored summaries."""
    days = summaries.where(F.col("day").between(F.lit(first).cast("date"), F.lit(last).cast("date")))
    return days.agg(F.coalesce(F.hll_sketch_estimate(F.hll_union_agg("buyers")), F.lit(0)).alias("buyers"))


def buyers_up_to_each_day(summaries: DataFrame, days: int = 30) -> DataFrame:
    """(day, buyers) for each stored day: about how many bought on it or the ``days`` - 1 calendar days before it."""
    counted = summaries.select(F.explode(F.sequence("day", F.date_add("day", days - 1))).alias("day"), "buyers")
    return (counted.join(summaries.select("day"), "day", "left_semi").groupBy("day")
            .agg(F.hll_sketch_estimate(F.hll_union_agg("buyers")).alias("buyers")))
