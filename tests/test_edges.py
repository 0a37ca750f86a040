"""Edge cases: ties, band limits, NULLs, padding, odd text, empty inputs, table layout.

All rows here are made up for the tests.
"""

import datetime as dt
import os
import re

import pytest
from pyspark.sql import functions as F

from batchlens.datasets import CUST_SCHEMA, RETAIL_SCHEMA, SPEED_SCHEMA, STOCK_SCHEMA, TXN_SCHEMA
from batchlens.operators import customers, readings, retail, text
from batchlens.plans import conversions
from batchlens.plans import tables as table_jobs
from batchlens.session import fresh_database
from batchlens.sources import files, tables
from helpers import bag


def retail_rows(spark, rows):
    """Retail lines from (txn_date, cust_id, age, prod_id, cost, sales) tuples."""
    full = [(d, c, a, "A", "100001", p, 1.0, cost, sales) for d, c, a, p, cost, sales in rows]
    return spark.createDataFrame(full, RETAIL_SCHEMA)


def txn_rows(spark, rows):
    """Transactions from (txnno, custno, amount, spendby) tuples."""
    full = [(t, "12-01-2010", c, a, "Golf", "Ball", "Town", "S1", s) for t, c, a, s in rows]
    return spark.createDataFrame(full, TXN_SCHEMA)


def test_ties_at_first_and_nth_place(spark):
    lines = retail_rows(spark, [
        ("2000-11-05 10:00:00", "001  ", "A", "0007 ", 5.0, 90.0),
        ("2001-11-06 10:00:00", "002  ", "A", "0008 ", 5.0, 90.0),
        ("2000-12-01 10:00:00", "003  ", "K", "0009 ", 5.0, 10.0),
        ("2000-12-02 10:00:00", "004  ", "K", "0010 ", 5.0, 10.0),
        ("2000-12-03 10:00:00", "005  ", "K", "0011 ", 5.0, 8.0),
    ])
    largest = bag(retail.monthly_largest_sale(lines).collect())
    assert [(r[0], r[1]) for r in largest] == [("11", "001"), ("11", "002"), ("12", "003"), ("12", "004")]
    top1 = retail.monthly_top_products(lines, n=1).collect()
    assert sorted((r["month"], r["prod_id"]) for r in top1) == [("11", "0007"), ("12", "0009")]
    dense = bag(retail.viable_products_by_age_dense(lines, n=1).collect())
    assert dense == [("A", "0007", 85.0, 1), ("A", "0008", 85.0, 1), ("others", "0009", 5.0, 1),
                     ("others", "0010", 5.0, 1)]
    spender = bag(retail.top_spender(lines).collect())
    assert spender == [("001", 90.0), ("002", 90.0)]


def test_line_margins_and_rounding(spark):
    lines = retail_rows(spark, [
        ("2000-11-01 00:00:00", "1", "A", "p1", 207.0, 200.0),     # -3.5 % truncates to -3
        ("2000-11-01 00:00:00", "1", "A", "p1", 50.0, 100.0),      # +50
        ("2000-11-01 00:00:00", "1", "A", "p2", 5.0, 0.0),         # zero sales: skipped
        ("2000-11-01 00:00:00", "1", "A", "p3", 300.0, 100.0),     # -200, floored to 0
        ("2000-11-01 00:00:00", "1", "A", "p4", 99875.0, 100000.0),  # margin 0.125 %
    ])
    scores = dict(retail.summed_line_margin(lines).collect())
    assert scores == {"p1": 47, "p3": 0, "p4": 0}
    half_up = dict(retail.margin_by(lines, "prod_id").collect())
    half_even = dict(retail.margin_by(lines, "prod_id", half_even=True).collect())
    assert half_up["p4"] == 0.13 and half_even["p4"] == 0.12
    assert half_up["p2"] is None


def test_age_levels_and_bands(spark):
    ages = [20, 21, 29, 30, 31, 49, 50, None]
    custs = spark.createDataFrame([(i, f"n{i}", "x", a, "Pilot") for i, a in enumerate(ages)], CUST_SCHEMA)
    levels = [r["level"] for r in customers.customer_age_levels(custs).orderBy("custno").collect()]
    assert levels == ["low", "low", "low", "middle", "middle", "middle", "old", "others"]
    staff = spark.createDataFrame([(f"E{i}", f"n{i}", a, "m", 10) for i, a in enumerate(ages)],
                                  "id STRING, name STRING, age INT, gender STRING, salary INT")
    shards = [r["shard"] for r in readings.staff_shards(staff).orderBy("id").collect()]
    assert shards == ["<=20", "21-30", "21-30", "21-30", ">30", ">30", ">30", "unknown"]


def test_top_salary_ties_and_case(spark):
    staff = spark.createDataFrame([
        ("E2", "b", 25, "f", 500), ("E1", "a", 26, "F", 500), ("E3", "c", 27, "F", 100),
        ("E4", "d", 40, "M", 0), ("E5", "e", 40, None, 900), ("E6", "f", None, "M", 900),
    ], "id STRING, name STRING, age INT, gender STRING, salary INT")
    best = bag(readings.top_salary_by_band_gender(staff).collect())
    assert best == bag([(">30", "M", "E4", "d", 40, 0), ("21-30", "F", "E1", "a", 26, 500)])


def test_unknown_buyer_idle_customer_and_null_profession(spark):
    custs = spark.createDataFrame([(1, "Ann", "A", 40, "Pilot"), (2, "Bob", "B", 20, None),
                                   (3, "Cid", "C", 70, "Chef")], CUST_SCHEMA)
    txns = txn_rows(spark, [(10, 1, 5.0, "cash"), (10, 1, 5.0, "cash"), (11, 2, 7.0, "credit"),
                            (12, 9, 100.0, "cash"), (13, None, 1.0, "cash"), (14, 1, None, "cash")])
    spend = dict(customers.spend_by_profession(txns, custs).collect())
    assert spend == {"Pilot": 5.0, None: 7.0, "Chef": 0.0, "unknown": 101.0}
    summary = bag(customers.customer_txn_summary(txns, custs).collect())
    assert summary == [(1, "Ann", 2, 5.0), (2, "Bob", 1, 7.0), (3, "Cid", 0, 0.0), (9, "", 1, 100.0)]
    nameless = custs.unionByName(spark.createDataFrame([(4, None, "D", 30, "Chef")], CUST_SCHEMA))
    records = sorted(r["line"] for r in customers.summary_records(
        customers.customer_txn_summary(txns, nameless)).collect())
    assert records == ["1\tAnn\t2\t5.000000", "2\tBob\t1\t7.000000", "3\tCid\t0\t0.000000",
                       "4\t\\N\t0\t0.000000", "9\t\t1\t100.000000"]
    named = bag(customers.top_buyers_named(txns, custs, n=2).collect())
    assert named == [(2, 7.0, "Bob"), (9, 100.0, None)]
    top = customers.top_customers(txns, custs, n=10).collect()
    assert [(r["custno"], r["amt"]) for r in top] == [(2, 7.0), (1, 5.0)]


def test_speed_limit_and_resent_readings(spark):
    speeds = spark.createDataFrame([
        ("V1", 65.0, "1709251583554", None), ("V1", 66.0, "1709251583555", None),
        ("V1", 66.0, "1709251583555", None), ("V1", None, "1709251583556", None),
        ("V2", -5.0, "N/A", None),
    ], SPEED_SCHEMA)
    rates = dict(readings.speed_offence_rate(speeds).collect())
    assert rates == {"V1": 50.0, "V2": 0.0}
    daily = bag(readings.vehicle_daily_offences(speeds).collect())
    assert [(r[0], r[2], r[3]) for r in daily] == [("V1", 2, 1)]


def test_stock_ranges(spark):
    d = dt.date(2005, 1, 3)
    stocks = spark.createDataFrame([
        ("X", "A", d, 1.0, 12.0, 10.0, 1.0, 5, 1.0), ("X", "A", d, 1.0, 12.0, 10.0, 1.0, 5, 1.0),
        ("X", "B", d, 1.0, 9.0, 10.0, 1.0, 7, 1.0), ("X", "C", d, 1.0, 9.0, 0.0, 1.0, None, 1.0),
    ], STOCK_SCHEMA)
    assert dict(readings.stock_max_range(stocks).collect()) == {"A": 20.0, "B": 0.0}
    assert dict(readings.top_volatile_stocks(stocks, 5).collect()) == {"A": 20.0, "B": -10.0}
    assert dict(readings.stock_total_volume(stocks).collect()) == {"A": 5, "B": 7, "C": None}


def test_odd_text(spark):
    lines = spark.createDataFrame(
        [("/f", 1, ""), ("/f", 2, "   "), ("/f", 3, "a  b "), ("/f", 4, "\tcafé Straße ﬁne"),
         ("/f", 5, " Good good, GOOD")], "path STRING, line_no BIGINT, line STRING")
    space = dict(text.word_count_space(lines).collect())
    assert space == {"": 3, "a": 1, "b": 1, "\tcafé": 1, "Straße": 1, "ﬁne": 1, "Good": 1, "good,": 1, "GOOD": 1}
    lower = dict(text.word_count_lower(lines).collect())
    assert lower["good"] == 2 and lower["good,"] == 1 and lower["café"] == 1 and "" not in lower
    nonword = dict(text.word_count_by_frequency(lines).collect())
    assert nonword["caf"] == 1 and nonword["Stra"] == 1 and nonword["e"] == 1
    upper = {r["line_no"]: r["upper"] for r in text.text_case(lines).collect()}
    assert upper[4] == "\tCAFÉ STRASSE FINE"
    lengths = {r["line_no"]: r["length"] for r in text.line_lengths(lines).collect()}
    assert lengths[4] == len("\tcafé Straße ﬁne")


def test_sentiment_cases(spark):
    lines = spark.createDataFrame([("/f", 1, "Bad awful bad"), ("/f", 2, "unknown words only")],
                                  "path STRING, line_no BIGINT, line STRING")
    lex = spark.createDataFrame([("bad", -2), ("awful", -3), ("Good", 3), ("very good", 4), ("fine", 0)],
                                "word STRING, score INT")
    only_negative = text.sentiment_percent(lines, lex).first()
    assert (only_negative["positive"], only_negative["negative"], only_negative["pct"]) == (0, 7, -100.0)
    none_known = text.sentiment_percent(lines.where("line_no = 2"), lex).first()
    assert (none_known["positive"], none_known["negative"], none_known["pct"]) == (0, 0, None)
    with pytest.raises(ValueError):
        text.sentiment_percent(lines, lex.limit(0))
    posts = spark.createDataFrame([("1", "good bad"), ("1", "good bad"), ("2", "")], "id STRING, text STRING")
    lex2 = spark.createDataFrame([("good", 3), ("bad", -1)], "word STRING, score INT")
    per_post = bag(text.tweet_sentiment(posts, lex2).collect())
    assert per_post == [("1", 3, 1, 50.0), ("2", 0, 0, None)]


def test_delimited_round_trip_keeps_spaces_nulls_and_delimiters(spark, scratch):
    rows = [(1, "01-01-2011", 5, 1.5, " Golf ", 'Ball, "big"', "", None, "cash"),
            (2, "01-02-2011", None, None, "Golf", "multi\nline\ttext", "  ", "S", None)]
    df = spark.createDataFrame(rows, TXN_SCHEMA)
    path = files.write_delimited(df, f"{scratch}/csv")
    back = files.read_delimited(spark, path, TXN_SCHEMA, multiline=True)
    assert bag(back.collect()) == bag(rows)
    tsv = conversions.TAB_TABLE_OPTIONS
    assert tsv["sep"] == "\t" and tsv["multiLine"] == "true"


def test_export_tree_with_headers(spark, scratch):
    rows = [(1, "01-01-2011", 5, 1.5, "Golf", "Ball", "T", "S", "cash"),
            (2, "01-02-2011", None, None, "Golf", "Bat", "T", "S", None)]
    df = spark.createDataFrame(rows, TXN_SCHEMA)
    df.where("txnno = 1").write.option("header", True).csv(f"{scratch}/tree/a/b")
    df.where("txnno = 2").write.option("header", True).csv(f"{scratch}/tree/c")
    back = conversions.read_export_tree(spark, f"{scratch}/tree", TXN_SCHEMA)
    assert bag(back.collect()) == bag(rows)


def test_partitions_overwrite_and_alignment(spark):
    db = fresh_database(spark, "edge_partitions")
    txns = spark.createDataFrame(
        [(1, "11-01-2011", 1, 1.0, "Golf", "p", "c", "S1", "cash"),
         (1, "11-01-2011", 1, 1.0, "Golf", "p", "c", "S1", "cash"),
         (2, "12-01-2010", 2, 2.0, "Golf ", "p", "c", "S2", "credit"),
         (3, "12-05-2011", 3, 3.0, "Yoga", "p", "c", "S1", None)], TXN_SCHEMA)
    table = table_jobs.partitioned_txn_table(spark, txns, db, "t", table_jobs.TXN_BY_CATEGORY, ["category"])
    assert spark.table(table).count() == 4
    assert spark.table(table).columns[-1] == "category"
    tables.overwrite_static_partition(spark, txns.where("category = 'Golf'").dropDuplicates(["txnno"]),
                                      table, {"category": "Golf"})
    assert dict(spark.table(table).groupBy("category").count().collect()) == {"Golf": 1, "Golf ": 1, "Yoga": 1}
    # Only the partitions present in the new rows are replaced; the columns
    # arrive in another order and are matched by name.
    newer = txns.where("category = 'Yoga'").withColumn("amount", F.lit(9.0)).select(*reversed(txns.columns))
    tables.insert_dynamic_partitions(spark, newer, table)
    after = {r["category"]: r["amount"] for r in spark.table(table).collect()}
    assert after == {"Golf": 1.0, "Golf ": 2.0, "Yoga": 9.0}
    assert spark.conf.get("spark.sql.sources.partitionOverwriteMode").lower() == "static"
    month = txns.select(F.substring("txndate", 1, 2).alias("month"), *txns.columns)
    t2 = table_jobs.partitioned_txn_table(spark, month, db, "m", table_jobs.TXN_BY_MONTH, ["month"])
    assert dict(spark.table(t2).groupBy("month").count().collect()) == {"11": 2, "12": 2}


def test_loads_truncate_and_view(spark, scratch):
    custs = spark.createDataFrame([(1, "Ann", "A", 50, "Pilot"), (2, "Bob", "B", 30, None)], CUST_SCHEMA)
    custs.write.parquet(f"{scratch}/d1")
    table = conversions.load_feed(spark, [f"{scratch}/d1"], CUST_SCHEMA, "edge_load", "custs")
    assert spark.table(table).count() == 2
    tables.load_overwrite(spark, custs, table)
    assert spark.table(table).count() == 2
    tables.load_append(spark, custs, table)
    assert spark.table(table).count() == 4
    assert os.path.isdir(f"{scratch}/d1")
    tables.truncate(spark, table)
    assert spark.table(table).count() == 0 and spark.table(table).schema == custs.schema
    conversions.truncate_and_reload(spark, table, [f"{scratch}/d1"], CUST_SCHEMA)
    assert bag(spark.table(table).collect()) == bag(custs.collect())
    view = table.rsplit(".", 1)[0] + ".`older`"
    tables.create_view(spark, view, f"SELECT * FROM {table} WHERE age > 45")
    assert spark.table(view).count() == 1
    tables.load_append(spark, spark.createDataFrame([(3, "Cy", "C", 60, "Chef"), (4, "Di", "D", None, "X")],
                                                    CUST_SCHEMA), table)
    assert sorted(r["custno"] for r in spark.table(view).collect()) == [1, 3]


def test_value_index_blocks(spark):
    custs = spark.createDataFrame([(k, "n", "l", 30, p) for k, p in
                                   [(5, "Pilot"), (1, "Pilot"), (70000, "Pilot"), (2, "Chef"), (3, None)]],
                                  CUST_SCHEMA)
    db = fresh_database(spark, "edge_index")
    table = tables.build_value_index(custs, "profession", "custno", f"`{db}`.`idx`", block_span=1000)
    assert spark.table(table).where("profession = 'Pilot'").count() == 2
    merged = {r["profession"]: r["row_keys"] for r in tables.read_value_index(spark, table, "profession").collect()}
    assert merged == {"Pilot": [1, 5, 70000], "Chef": [2]}
    assert tables.lookup_value(spark, table, "profession", "Chef").first()["row_keys"] == [2]
    assert tables.lookup_value(spark, table, "profession", "Nobody").count() == 0
    assert dict(tables.counts_from_index(spark, table, "profession").collect()) == {"Pilot": 3, "Chef": 1}
    tables.build_value_index(custs.where("custno < 3"), "profession", "custno", table, block_span=1000)
    assert dict(tables.counts_from_index(spark, table, "profession").collect()) == {"Pilot": 1, "Chef": 1}


def test_parameter_binding(spark):
    custs = spark.createDataFrame([(1, "a", "b", 25, "Pilot"), (2, "a", "b", 24, "Pilot"),
                                   (3, "a", "b", 40, None), (4, "a", "b", None, "Chef")], CUST_SCHEMA)
    db = fresh_database(spark, "edge_params")
    custs.write.saveAsTable(f"{db}.custs")
    got = dict(table_jobs.profession_count_at_least(spark, f"{db}.custs", 25).collect())
    assert got == {"Pilot": 1, None: 1}
    assert dict(table_jobs.profession_count_at_least(spark, f"{db}.custs", 41).collect()) == {}


def test_catalog_managed_and_external_tables(spark, scratch):
    db = fresh_database(spark, "edge_catalog")
    managed = f"`{db}`.`managed`"
    spark.createDataFrame([(1, "a")], "id INT, v STRING").write.saveAsTable(managed)
    files.write_delimited(spark.createDataFrame([(2, "b"), (3, None)], "id INT, v STRING"), f"{scratch}/ext")
    external = tables.create_external_table(spark, f"`{db}`.`ext`", "id INT, v STRING", f"{scratch}/ext",
                                            options={"nullValue": files.NULL_MARKER})
    twin = tables.create_external_table(spark, f"`{db}`.`ext_twin`", "id INT, v STRING", f"{scratch}/ext",
                                        options={"nullValue": files.NULL_MARKER})
    assert tables.list_tables(spark, db) == ["ext", "ext_twin", "managed"]
    assert tables.table_kind(spark, managed) == "MANAGED" and tables.table_kind(spark, external) == "EXTERNAL"
    assert bag(spark.table(external).collect()) == [(2, "b"), (3, None)]
    managed_files = tables.table_location(spark, managed).removeprefix("file:")
    tables.drop_table(spark, external)
    assert os.path.isdir(f"{scratch}/ext") and spark.table(twin).count() == 2
    tables.drop_table(spark, managed)
    assert not os.path.exists(managed_files)


def test_net_by_key_keeps_one_sided_keys(spark):
    sales = spark.createDataFrame([("p1", 10.0), ("p1", 5.0), ("p2", 7.0)], "prod STRING, sales DOUBLE")
    costs = spark.createDataFrame([("p1", 4.0), ("p3", 2.0)], "prod STRING, cost DOUBLE")
    assert dict(retail.net_by_key(sales, costs, "prod").collect()) == {"p1": 11.0, "p2": 7.0, "p3": -2.0}


def test_extract_and_format_fields(spark):
    from batchlens.functions.records import extract_fields, format_record, printf_record
    from batchlens.operators.relational import count_rows, with_validity

    raw = spark.createDataFrame([("2000-11-01;  00012  ;A;7;bad",), ("short;1",)], "line STRING")
    typed = extract_fields(raw, {"cust_id": (1, "string"), "age": (2, "string"), "qty": (3, "int"),
                                 "sales": (4, "double")}, sep=";")
    assert bag(typed.collect()) == bag([("00012", "A", 7, None), ("1", None, None, None)])
    checked = with_validity(typed, ["age", "qty"])
    assert sorted(r["valid"] for r in checked.collect()) == [False, True]
    assert count_rows(typed).first()["n"] == 2
    out = typed.select(format_record(["cust_id", "qty", "sales"]).alias("r"),
                       printf_record("%s|%d", "cust_id", F.coalesce("qty", F.lit(0))).alias("p"))
    assert bag(out.collect()) == bag([("00012\t7\t\\N", "00012|7"), ("1\t\\N\t\\N", "1|0")])


def test_time_parsing_ignores_the_session_time_zone(spark):
    from batchlens.functions.scalar import parse_local_timestamp, us_date

    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Sao_Paulo")
    try:
        df = spark.createDataFrame([("2000-10-08 00:30:00", "10-08-2000"), ("2001-02-30 10:00:00", "13-01-2000"),
                                    ("2000-11-01T00:20:22", "bad")], "t STRING, d STRING")
        got = df.select(parse_local_timestamp("t").alias("ts"), us_date("d").alias("day")).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert [(r["ts"], r["day"]) for r in got] == [
        (dt.datetime(2000, 10, 8, 0, 30), dt.date(2000, 10, 8)), (None, None), (None, None)]


def test_epoch_text_ignores_the_session_time_zone(spark):
    from batchlens.functions.udf import register_userdate

    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        fn = register_userdate(spark)
        # 02:31:57 UTC on 2024-03-10 falls in the hour that clock skips locally.
        got = spark.sql(f"SELECT {fn}('1710037917608') a, {fn}('-1000') b").first()
        speeds = spark.createDataFrame([("V", 70.0, "1710037917608", None)], SPEED_SCHEMA)
        day = readings.vehicle_daily_offences(speeds).first()["day"]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert (got["a"], got["b"]) == ("2024-03-10 02:31:57", "1969-12-31 23:59:59")
    assert day == dt.date(2024, 3, 10)


def test_scale_settings():
    from batchlens.session import scale_settings

    big = scale_settings(100 * 10**12, 8000)
    assert big["spark.sql.shuffle.partitions"] == "50000"  # capped: maps x reducers stays bounded
    mid = scale_settings(10 * 10**12, 1000)
    assert int(mid["spark.sql.shuffle.partitions"]) == -(-25 * 10**11 // (256 << 20))
    small = scale_settings(10**6, 8)
    assert small["spark.sql.shuffle.partitions"] == "24"
    assert int(big["spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes"]) == 4 * (256 << 20)


def test_command_line_lists_jobs(capsys):
    from batchlens.__main__ import jobs, main

    registry = jobs()
    assert {"top_customers", "word_count_lower", "partition_txns_by_category"} <= set(registry)
    main(["--list"])
    assert "top_customers" in capsys.readouterr().out.split()


def test_command_line_runs_a_job_sized_for_its_input(spark, data_root, scratch):
    from batchlens.__main__ import main
    from batchlens.session import scale_settings

    before = {k: spark.conf.get(k, None) for k in scale_settings(1, 1)}
    try:
        main(["count_by_profession", os.path.join(data_root, "sf0.001"), "--out", f"{scratch}/out",
              "--input-bytes", str(10 * 10**12), "--cores", "100"])
        assert spark.conf.get("spark.sql.shuffle.partitions") == str(-(-25 * 10**11 // (256 << 20)))
    finally:
        for k, v in before.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)
    assert spark.read.parquet(f"{scratch}/out").count() > 0
