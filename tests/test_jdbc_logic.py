"""Import logic that needs no database: key ranges, incremental copies of a growing table, and
imports whose source is a table of Spark's own catalog (where a JDBC catalog would put a database table)."""

import os

import duckdb
import pytest
from pyspark.sql import functions as F

from batchlens.datasets import read_table
from batchlens.sources.incremental import append_new_rows, incremental_window
from batchlens.session import fresh_database
from batchlens.sources.jdbc import import_all_tables, key_range_predicates


@pytest.mark.parametrize("lo,hi,n", [(1, 9, 4), (1, 9, 1), (5, 5, 3), (-10, 1000, 7), (1, 3, 10)])
def test_ranges_cover_every_key_once(lo, hi, n):
    con = duckdb.connect()
    # Keys inside, below and above the bounds, and a NULL key.
    con.execute("CREATE TABLE t AS SELECT * FROM range(?, ?) r(k) UNION ALL SELECT NULL",
                [lo - 5, hi + 6])
    total = con.execute("SELECT count(*) FROM t").fetchone()[0]
    clauses = key_range_predicates("k", lo, hi, n)
    assert 1 <= len(clauses) <= max(1, min(n, hi - lo + 1))
    hits = con.execute("SELECT " + " + ".join(f"CAST(coalesce({c}, false) AS INT)" for c in clauses)
                       + " AS h FROM t").fetchall()
    assert len(hits) == total and all(h == 1 for (h,) in hits)


def test_incremental_window():
    assert incremental_window(8, 9) == (8, 9)
    assert incremental_window(9, 9) is None
    assert incremental_window(None, 9) == (None, 9)
    assert incremental_window(3, None) is None


def test_incremental_copies_of_a_growing_table(spark, data_root, scratch):
    students = read_table(spark, os.path.join(data_root, "sf0.01"), "student_master")
    ids = sorted(r["student_id"] for r in students.select("student_id").collect())
    cut = ids[len(ids) // 2]
    first_source, target = f"{scratch}/source-1", f"{scratch}/copy"
    students.where(F.col("student_id") <= cut).write.parquet(first_source)

    appended, last = append_new_rows(spark.read.parquet(first_source), "student_id", None, target)
    assert last == cut and appended.count() == len(ids) // 2 + 1

    again, same = append_new_rows(spark.read.parquet(first_source), "student_id", last, target)
    assert again is None and same == last

    # The source grows: the next run copies exactly the rows above the last value.
    appended, last = append_new_rows(students, "student_id", last, target)
    assert last == ids[-1]
    assert sorted(r[0] for r in appended.select("student_id").collect()) == [i for i in ids if i > cut]
    copied = spark.read.parquet(target)
    assert copied.count() == len(ids) == copied.select("student_id").distinct().count()
    assert copied.exceptAll(students).count() == 0

    # A write that fails (plain text cannot hold three columns) reports no new last value.
    with pytest.raises(Exception):
        append_new_rows(students, "student_id", None, f"{scratch}/copy-as-text", fmt="text")


def test_incremental_copy_of_an_empty_source(spark, scratch):
    empty = spark.createDataFrame([], "student_id BIGINT, name STRING")
    assert append_new_rows(empty, "student_id", 7, f"{scratch}/copy") == (None, 7)
    assert not os.path.exists(f"{scratch}/copy")


def test_every_table_of_a_catalog_database_is_copied(spark, data_root, scratch):
    root = os.path.join(data_root, "sf0.01")
    db = fresh_database(spark, "source_schema")
    sources = {"student_master": "student_master", "fy_results": "fy_results", "TopTen": "custs"}
    for name, table in sources.items():
        read_table(spark, root, table).write.saveAsTable(f"`{db}`.`{name}`")
    got = dict(import_all_tables(spark, "spark_catalog", db, f"{scratch}/copies").collect())
    expected = {name.lower(): read_table(spark, root, t).count() for name, t in sources.items()}
    assert got == expected
    assert sorted(os.listdir(f"{scratch}/copies")) == sorted(expected)
    copied = spark.read.parquet(f"{scratch}/copies/topten")
    assert copied.exceptAll(read_table(spark, root, "custs")).count() == 0
    empty = fresh_database(spark, "empty_schema")
    assert import_all_tables(spark, "spark_catalog", empty, f"{scratch}/none").count() == 0


def test_import_into_a_managed_table_create_only_or_append(spark, data_root):
    from batchlens.sources.jdbc import import_to_table

    results = read_table(spark, os.path.join(data_root, "sf0.01"), "fy_results")
    n = results.count()
    table = f"`{fresh_database(spark, 'imports')}`.`fy_results`"
    import_to_table(spark, results, table, create_only=True)
    with pytest.raises(Exception):
        import_to_table(spark, results, table, create_only=True)
    assert spark.table(table).count() == n
    import_to_table(spark, results, table, create_only=False)
    assert spark.table(table).count() == 2 * n


@pytest.fixture()
def student_table(spark, data_root):
    """student_master as a table of Spark's own catalog, standing where a database table would."""
    students = read_table(spark, os.path.join(data_root, "sf0.01"), "student_master")
    table = f"`{fresh_database(spark, 'school')}`.`student_master`"
    students.write.saveAsTable(table)
    return table, students


def test_imports_from_a_catalog_table(spark, student_table, scratch):
    from batchlens.datasets import STUDENT_SCHEMA
    from batchlens.sources import files
    from batchlens.sources.jdbc import (import_as_format, import_columns, import_compressed, import_keyless,
                                        import_where)

    table, students = student_table
    assert import_keyless(spark, table).exceptAll(students).count() == 0
    picked = import_where(spark, table, F.col("student_id").isin(1, 3, -5))
    assert sorted(r["student_id"] for r in picked.collect()) == [1, 3]
    assert "PushedFilters: [In(student_id" in picked._jdf.queryExecution().executedPlan().toString()
    two = import_columns(spark, table, ["student_id", "name"])
    assert two.columns == ["student_id", "name"] and two.count() == students.count()
    gz = import_compressed(spark, table, f"{scratch}/gz")
    assert any(name.endswith(".gz") for name in os.listdir(gz))
    assert files.read_delimited(spark, gz, STUDENT_SCHEMA).exceptAll(students).count() == 0
    avro = import_as_format(spark, table, f"{scratch}/avro", "avro")
    assert files.read_avro(spark, avro).exceptAll(students).count() == 0
    with pytest.raises(ValueError):
        import_as_format(spark, table, f"{scratch}/x", "xml")


def test_incremental_import_from_a_catalog_table(spark, student_table, scratch):
    from batchlens.sources.jdbc import import_incremental

    table, students = student_table
    top = max(r["student_id"] for r in students.select("student_id").collect())
    appended, last = import_incremental(spark, table, "student_id", top - 3, f"{scratch}/inc")
    assert last == top and sorted(r["student_id"] for r in appended.collect()) == \
        sorted(r["student_id"] for r in students.where(F.col("student_id") > top - 3).collect())
    assert import_incremental(spark, table, "student_id", last, f"{scratch}/inc") == (None, last)


@pytest.mark.parametrize("n", [1, 4, 7])
def test_parallel_import_of_a_catalog_table_splits_on_key_ranges(spark, student_table, scratch, n):
    from batchlens.sources.jdbc import import_parallel

    table, students = student_table
    out = f"{scratch}/parts-{n}"
    import_parallel(spark, table, "student_id", n).write.parquet(out)
    parts = sorted(f for f in os.listdir(out) if f.startswith("part-"))
    assert len(parts) == n
    ranges = [spark.read.parquet(f"{out}/{p}").agg(F.min("student_id"), F.max("student_id")).first() for p in parts]
    assert all(a[1] < b[0] for a, b in zip(ranges, ranges[1:]))  # disjoint, ascending
    copied = spark.read.parquet(out)
    assert copied.count() == students.count() and copied.exceptAll(students).count() == 0
