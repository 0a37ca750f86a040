"""Raw till export lines: checking, typing, daily totals and products bought together.

Lines are checked and typed by built-in column functions in the task that
reads them. A basket is what one card paid for at one time at one till; its
lines are combined map-side, so a card with very many baskets is no hot spot.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from batchlens.functions.scalar import parse_local_timestamp

#: What :func:`classify_lines` returns; ``line`` is kept for rejected lines only.
TILL_SCHEMA = (
    "path STRING, line_no BIGINT, sale_time TIMESTAMP_NTZ, cust_id STRING, age STRING, area STRING, "
    "prod_subclass STRING, prod_id STRING, qty DOUBLE, total_cost DOUBLE, total_sales DOUBLE, line STRING, status STRING"
)
_PADDING = " \t\r"
_TEXT = {"cust_id": 1, "age": 2, "area": 3, "prod_subclass": 4, "prod_id": 5}
_NUMBERS = {"qty": 6, "total_cost": 7, "total_sales": 8}
_DECIMAL = r"^-?[0-9]+(\.[0-9]+)?\z"
BASKET = ["path", "sale_time", "cust_id"]


def classify_lines(raw: DataFrame) -> DataFrame:
    """Every line (path, line_no, line) typed, with ``status`` valid, blank or rejected.

    Valid lines have exactly nine fields: a real date and time, a card, age
    code, area, subclass, a product and three plain decimal numbers. Typed
    columns are NULL on all other lines.
    """
    padding = F.lit(_PADDING)
    split = raw.withColumn("parts", F.transform(F.split("line", ";", -1), lambda x: F.btrim(x, padding)))
    field = lambda k: F.get("parts", F.lit(k))
    timed = split.withColumn("time", parse_local_timestamp(field(0)))
    good = (F.size("parts") == 9) & F.col("time").isNotNull() & (field(1) != "") & (field(5) != "")
    for k in _NUMBERS.values():
        good = good & field(k).rlike(_DECIMAL)
    status = F.when(good, "valid").when(F.btrim("line", padding) == "", "blank").otherwise("rejected")
    rows = timed.withColumn("status", status)
    valid = F.col("status") == "valid"
    return rows.select(
        "path", "line_no", F.when(valid, F.col("time")).alias("sale_time"),
        *[F.when(valid, field(k)).alias(name) for name, k in _TEXT.items()],
        *[F.when(valid, field(k).try_cast("double")).alias(name) for name, k in _NUMBERS.items()],
        F.when(F.col("status") == "rejected", F.col("line")).alias("line"), "status")


def daily_close(lines: DataFrame) -> DataFrame:
    """Per export file: lines, blank and rejected lines, baskets, sales and profit (0 without valid lines)."""
    per_basket = lines.groupBy(*BASKET, "status").agg(
        F.count("*").alias("n"), F.sum("total_sales").alias("sales"), F.sum("total_cost").alias("cost"))
    lines_of = lambda status: F.coalesce(F.sum(F.when(F.col("status") == status, F.col("n"))), F.lit(0))
    return per_basket.groupBy("path").agg(
        F.sum("n").alias("line_count"), lines_of("blank").alias("blank_count"), lines_of("rejected").alias("rejected_count"),
        F.count_if(F.col("status") == "valid").alias("baskets"), F.coalesce(F.sum("sales"), F.lit(0.0)).alias("sales"),
        F.coalesce(F.sum("sales") - F.sum("cost"), F.lit(0.0)).alias("profit"))


def products_bought_together(lines: DataFrame, one_in_baskets: int = 2000, one_in_holders: int = 10) -> DataFrame:
    """Rules 'who buys ``product`` also buys ``also_bought``' with baskets, confidence and lift.

    A rule needs one in ``one_in_baskets`` of all baskets to hold both products
    and one in ``one_in_holders`` of those holding the first. A product rarer
    than that can be in no rule, so it goes before pairs are made. At most
    ``one_in_baskets`` times the mean basket size are left, which bounds what
    any one basket can hold, however large it is.

    ``lines`` are read three times; pass a stored table.
    """
    items = lines.where(F.col("status") == "valid").select(*BASKET, "prod_id").distinct()
    total = items.select(*BASKET).distinct().count()
    holders = (items.groupBy("prod_id").agg(F.count("*").alias("holding"))
               .where(F.col("holding") * one_in_baskets >= total))
    baskets = (items.join(holders.select("prod_id"), "prod_id").groupBy(*BASKET)
               .agg(F.sort_array(F.collect_list("prod_id")).alias("products")).where(F.size("products") > 1))
    firsts = baskets.select("products", F.posexplode("products").alias("at", "a"))
    pairs = (firsts.select("a", F.explode(F.slice("products", F.col("at") + 2, F.size("products"))).alias("b"))
             .groupBy("a", "b").agg(F.count("*").alias("baskets")).where(F.col("baskets") * one_in_baskets >= total))
    ways = F.array(F.struct(F.col("a").alias("product"), F.col("b").alias("also_bought")),
                   F.struct(F.col("b").alias("product"), F.col("a").alias("also_bought")))
    rules = (pairs.select("baskets", F.explode(ways).alias("way")).select("way.*", "baskets")
             .join(holders.toDF("product", "holding"), "product")
             .join(holders.toDF("also_bought", "holding_other"), "also_bought")
             .where(F.col("baskets") * one_in_holders >= F.col("holding")))
    return rules.select("product", "also_bought", "baskets", (F.col("baskets") / F.col("holding")).alias("confidence"),
                        (F.col("baskets") * F.lit(float(total)) / F.col("holding") / F.col("holding_other")).alias("lift"))


def receipt_index(raw: DataFrame) -> DataFrame:
    """(card, path, first_line, last_line, line_count): where the valid lines of each loyalty card stand.

    Sorted by card in ranges, so that looking up one card skips most of a stored index.
    """
    valid = classify_lines(raw).where(F.col("status") == "valid")
    index = valid.groupBy(F.col("cust_id").alias("card"), "path").agg(
        F.min("line_no").alias("first_line"), F.max("line_no").alias("last_line"), F.count("*").alias("line_count"))
    return index.repartitionByRange("card", "path").sortWithinPartitions("card", "path")


def receipts_of(index: DataFrame, folder: str, card: str) -> DataFrame:
    """The valid lines (text column ``line``) of one card, read from the export files that the index lists for it.

    Files lie under ``folder`` by their path in the index. Only the names of
    the card's own files pass through the driver.
    """
    spark = index.sparkSession
    files = [r.path for r in index.where(F.col("card") == card).select("path").collect()]
    if not files:
        return spark.createDataFrame([], "line string")
    value = F.col("value")
    lines = spark.read.text([f"{folder}/{path}" for path in files]).select(value.alias("path"), F.lit(0).cast("long").alias("line_no"), value.alias("line"))
    typed = classify_lines(lines)  # it keeps the text of bad lines only, hence the second copy
    return typed.where((F.col("status") == "valid") & (F.col("cust_id") == card)).select(F.col("path").alias("line"))
