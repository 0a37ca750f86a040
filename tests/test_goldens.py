"""Small worked examples with known answers.

All rows here are made up for the tests: tiny product, people, text, employee
and student samples in the spirit of classic teaching examples.
"""

import os

from pyspark.sql import functions as F

from batchlens.datasets import TXN_SCHEMA
from batchlens.functions.udf import register_to_upper, register_userdate
from batchlens.operators import customers, relational, text
from batchlens.plans import conversions
from batchlens.sources import files
from helpers import bag, plan_text

LINES = ["learning Hadoop", "welcome to hadoop", "bigdata with hadoop"]


def _txns(spark, rows):
    """Transactions from (txnno, custno, amount, product, spendby) tuples."""
    full = [(t, "01-01-2011", c, a, "Golf", p, "Town", "State", s) for t, c, a, p, s in rows]
    return spark.createDataFrame(full, TXN_SCHEMA)


def _lines(spark, lines):
    return spark.createDataFrame([("/f.txt", i + 1, line) for i, line in enumerate(lines)],
                                 "path STRING, line_no BIGINT, line STRING")


def test_cogroup_totals_and_bags(spark):
    txns = _txns(spark, [
        (1, 1, 20.0, "101", "cash"), (2, 1, 25.0, "102", "cash"), (3, 1, 30.0, "101", "cash"),
        (4, 1, 40.0, "102", "cash"), (5, 1, 30.0, "101", "credit"), (6, 1, 30.0, "102", "credit"),
        (7, 1, 40.0, "101", "credit"), (8, 1, 50.0, "102", "credit"),
    ])
    assert bag(customers.cash_credit_totals(txns).collect()) == [
        ("101", 50.0, 2, 70.0, 2), ("102", 65.0, 2, 80.0, 2)]
    bags = {r["product"]: (r["cash_amounts"], r["credit_amounts"])
            for r in customers.cash_credit_bags(txns).collect()}
    assert bags == {"101": ([20.0, 30.0], [30.0, 40.0]), "102": ([25.0, 40.0], [30.0, 50.0])}


def test_union_and_split(spark):
    a = spark.createDataFrame([("p1", "mumbai", 22), ("p2", "goa", 18)], "name STRING, city STRING, age BIGINT")
    b = spark.createDataFrame([("p3", "goa", 25), ("p4", "delhi", 50), ("p5", "mumbai", 21), ("p6", "vvb", 22)],
                              "name STRING, city STRING, age BIGINT")
    people = relational.union_all(a, b)
    assert people.count() == 6
    routed = relational.split_rows(people, {
        "mumbai": F.col("city") == "mumbai", "goa": F.col("city") == "goa", "age22": F.col("age") == 22})
    counts = dict(routed.groupBy("branch").count().collect())
    assert counts == {"mumbai": 2, "goa": 2, "age22": 2, "otherwise": 1}
    assert [r["city"] for r in relational.branch_frames(routed, ["otherwise"])["otherwise"].collect()] == ["delhi"]
    both = routed.where(F.col("name") == "p1").select("branch").collect()
    assert sorted(r["branch"] for r in both) == ["age22", "mumbai"]


def test_word_counts(spark):
    lines = _lines(spark, LINES)
    lower = dict(text.word_count_lower(lines).collect())
    assert lower["hadoop"] == 3 and len(lower) == 6
    for counts in (dict(text.word_count_by_frequency(lines).collect()), dict(text.word_count_space(lines).collect())):
        assert counts["hadoop"] == 2 and counts["Hadoop"] == 1 and len(counts) == 7


def test_lengths_and_total(spark):
    lines = _lines(spark, LINES)
    assert [r["length"] for r in text.line_lengths(lines).orderBy("line_no").collect()] == [15, 17, 19]
    assert text.total_characters(lines).first()["n"] == 51


def test_upper_case(spark):
    lines = _lines(spark, ["jui,goa,18"])
    assert text.text_case(lines).first()["upper"] == "JUI,GOA,18"
    fn = register_to_upper(spark)
    assert text.upper_by_name(lines, fn).first()["upper"] == "JUI,GOA,18"
    assert spark.sql(f"SELECT {fn}('jui,goa,18') AS u").first()["u"] == "JUI,GOA,18"


def test_four_join_kinds(spark):
    emp = spark.createDataFrame([(1, 10, 100.0), (2, 20, 200.0), (3, 30, 300.0), (4, 40, 400.0)],
                                "txnno BIGINT, custno BIGINT, amount DOUBLE")
    mail = spark.createDataFrame([(10, "a", "x"), (20, "b", "y"), (50, "c", "z"), (60, "d", "w")],
                                 "custno BIGINT, firstname STRING, lastname STRING")
    counts = {how: customers.txn_customer_join(emp, mail, how).count()
              for how in ("inner", "left", "right", "full")}
    assert counts == {"inner": 2, "left": 4, "right": 4, "full": 6}


def test_userdate(spark):
    fn = register_userdate(spark)
    got = spark.sql(f"SELECT {fn}('1386023259550') a, {fn}('1389523259550') b, {fn}('N/A') c").first()
    assert (got["a"], got["b"], got["c"]) == ("2013-12-02 22:27:39", "2014-01-12 10:40:59", None)


def test_format_round_trips(spark, scratch):
    marks = [("s1", "maths", 91), ("s1", "physics", 48), ("s1", "chemistry", 66),
             ("s2", "maths", 96), ("s2", "physics", 64), ("s2", "chemistry", 73)]
    schema = "student_name STRING, subject STRING, marks INT"
    src = files.write_delimited(spark.createDataFrame(marks, schema), f"{scratch}/csv")
    avro_schema = files.avro_record_schema(spark.createDataFrame(marks, schema).schema, "marks")
    for fmt in ("avro", "orc", "sequencefile"):
        back = conversions.delimited_to_format(spark, src, schema, f"{scratch}/{fmt}", fmt, avro_schema)
        assert bag(back.collect()) == bag(marks), fmt
        assert back.agg(F.sum("marks")).first()[0] == 438


def test_copy_keeps_lines(spark, scratch):
    src = f"{scratch}/in"
    os.makedirs(f"{src}/shelf", exist_ok=True)
    with open(f"{src}/shelf/a.txt", "w", encoding="utf-8") as fh:
        fh.write("\n".join(LINES) + "\n")
    with open(f"{src}/b.txt", "w", encoding="utf-8") as fh:
        fh.write("  two  spaces\n\n   \ncafé ß\n")
    dst = conversions.copy_text_files(spark, src, f"{scratch}/out")
    back = bag(conversions.read_copied_lines(spark, dst).collect())
    expected = [("/shelf/a.txt", i + 1, line) for i, line in enumerate(LINES)] + \
        [("/b.txt", 1, "  two  spaces"), ("/b.txt", 2, ""), ("/b.txt", 3, "   "), ("/b.txt", 4, "café ß")]
    assert back == bag(expected)


def test_copy_of_a_file_read_in_many_splits(spark, scratch):
    src = f"{scratch}/in"
    os.makedirs(src, exist_ok=True)
    lines = [("x" * (i % 37)) + f" line {i}" + ("  " if i % 5 == 0 else "") for i in range(4000)]
    lines[10] = ""
    with open(f"{src}/big.txt", "w", encoding="utf-8") as fh:
        fh.write("\n".join(lines) + "\n")
    # Small splits and no partition coalescing make this small file behave
    # like a large one: many read splits and several writers.
    settings = {"spark.sql.files.maxPartitionBytes": "8192", "spark.sql.files.openCostInBytes": "0",
                "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    before = {k: spark.conf.get(k) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    try:
        tagged = conversions.source_lines(spark, src)
        assert spark.read.text(src).rdd.getNumPartitions() > 10
        dst = conversions.copy_text_files(spark, src, f"{scratch}/out")
        back = conversions.read_copied_lines(spark, dst)
        # Line numbers come from a broadcast per-split table: the lines are not shuffled.
        assert "BroadcastHashJoin" in plan_text(back) and "SortMergeJoin" not in plan_text(back)
        assert bag(back.collect()) == bag([("/big.txt", i + 1, line) for i, line in enumerate(lines)])
        assert bag(tagged.collect()) == bag(back.collect())
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    # One folder per read split, each written by the task that read it.
    splits = sorted(os.listdir(f"{scratch}/out/path=%2Fbig.txt"))
    assert len(splits) > 10 and splits[0] == "split=" + "0" * 20
    assert all(len([p for p in os.listdir(f"{scratch}/out/path=%2Fbig.txt/{s}") if p.startswith("part-")]) == 1
               for s in splits)


# The nine sample students and two final-year results of a classic import exercise.
STUDENTS = [(1, "Sanjay", "Bangalore"), (2, "Rajiv", "Delhi"), (3, "Rajesh", "Chennai"), (4, "Sandeep", "Delhi"),
            (5, "New", "New Place"), (6, "great", "New Place"), (7, "dfgfd", "fgh"), (8, "gft", "New Place"),
            (9, "jai", "New ground")]
RESULTS = [(1, 1, 81.9), (2, 2, 78.9)]


def test_student_imports(spark, scratch):
    from batchlens.datasets import RESULT_SCHEMA, STUDENT_SCHEMA
    from batchlens.operators.students import student_results
    from batchlens.session import fresh_database
    from batchlens.sources.jdbc import import_incremental, import_query, import_where

    db = fresh_database(spark, "college")
    spark.createDataFrame(STUDENTS, STUDENT_SCHEMA).write.saveAsTable(f"`{db}`.`student_master`")
    table = f"`{db}`.`student_master`"
    picked = import_where(spark, table, "student_id = 1 OR student_id = 3")
    assert bag(picked.collect()) == [(1, "Sanjay", "Bangalore"), (3, "Rajesh", "Chennai")]
    spark.createDataFrame(RESULTS, RESULT_SCHEMA).write.saveAsTable(f"`{db}`.`fy`")
    joined = student_results(spark.table(table), spark.table(f"`{db}`.`fy`"))
    expected = [(1, "Sanjay", "Bangalore", 81.9), (2, "Rajiv", "Delhi", 78.9)]
    assert bag(joined.select("student_id", "name", "address", "result").collect()) == expected
    queried = import_query(spark, f"SELECT s.student_id, s.name, s.address, r.result FROM {table} s "
                                  f"JOIN `{db}`.`fy` r ON s.student_id = r.student_id")
    assert bag(queried.collect()) == expected
    appended, last = import_incremental(spark, table, "student_id", 8, f"{scratch}/student_master_data")
    assert appended.collect() == [(9, "jai", "New ground")] and last == 9
