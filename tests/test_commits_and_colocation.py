"""Results that appear whole, copies that remember how far they came, and joins without a shuffle. Rows are made up."""

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from batchlens.sources import colocated, commits
from batchlens.sources.incremental import copy_new_rows, read_copy, write_new_rows
from helpers import bag, plan_text


def test_a_failed_write_leaves_the_old_rows_readable(spark, scratch):
    with pytest.raises(LookupError):
        commits.read_published(spark, f"{scratch}/report")
    old = spark.range(10)
    commits.publish(old, f"{scratch}/report")
    reader = commits.read_published(spark, f"{scratch}/report")
    failing = spark.range(0, 1000, 1, 4).withColumn("id", F.when(F.col("id") == 999, F.raise_error(F.lit("made to fail")).cast("long")).otherwise(F.col("id")))
    with pytest.raises(PySparkException):
        commits.publish(failing, f"{scratch}/report")
    assert bag(commits.read_published(spark, f"{scratch}/report").collect()) == bag(old.collect())
    # A new result may be made from the one that it replaces, and readers of the old one can finish.
    commits.publish(commits.read_published(spark, f"{scratch}/report").where("id < 3"), f"{scratch}/report")
    assert commits.read_published(spark, f"{scratch}/report").count() == 3 and reader.count() == 10
    assert len(commits.superseded(spark, f"{scratch}/report")) == 1


def test_a_table_name_shows_old_rows_until_the_new_ones_are_complete(spark, scratch):
    name = "default.replaced_whole"
    for rows in (5, 7):
        commits.publish_table(spark.range(rows), name, f"{scratch}/table")
        assert spark.table(name).count() == rows
    spark.sql(f"DROP VIEW {name}")


def test_a_copy_resumes_from_its_own_last_value(spark, scratch):
    source = spark.range(30).select("id", F.when(F.col("id") % 3 > 0, F.col("id")).alias("value"))
    path = f"{scratch}/copy"
    assert copy_new_rows(source.where("false"), "id", path) is None
    assert copy_new_rows(source.where("id < 10"), "id", path) == "9"
    write_new_rows(source.where("id < 20"), "id", path)  # breaks off before the value is stored
    assert read_copy(spark, path).count() == 10
    assert copy_new_rows(source.where("id < 20"), "id", path) == "19"
    assert copy_new_rows(source.where("id < 20"), "id", path) == "19"  # nothing new
    assert copy_new_rows(source, "id", path) == "29"
    copied = read_copy(spark, path)
    assert bag(copied.select("id", "value").collect()) == bag(source.collect())
    assert {r.run: r["count"] for r in copied.groupBy("run").count().collect()} == {2: 10, 3: 10, 5: 10}


def test_colocated_tables_join_without_a_shuffle(spark):
    # One key holds half of the rows, some are null or unknown to the master.
    facts = spark.range(4000).select("id", F.when(F.col("id") % 2 == 0, 7).when(F.col("id") % 97 > 0, F.col("id") % 200).alias("k"), F.lit(1).alias("key"))
    master = spark.range(150).select(F.col("id").cast("int").alias("k"), F.concat(F.lit("name"), "id").alias("name"))
    facts = facts.withColumn("k", F.col("k").cast("int"))
    names = ["default.colocated_facts", "default.colocated_master"]
    colocated.save_colocated(facts, master, "k", *names, buckets=8)
    for how in ("inner", "left"):
        joined = colocated.join_colocated(spark, *names, "k", how)
        assert "Exchange" not in plan_text(joined)
        assert bag(joined.select("id", "k", "key", "name").collect()) == bag(facts.join(master, "k", how).select("id", "k", "key", "name").collect())
    parts = spark.table(names[0]).groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0]
    assert parts < 1000  # the hot key is spread over the buckets
    with pytest.raises(ValueError):
        colocated.join_colocated(spark, *names, "k", "full")
    for name in names:
        spark.sql(f"DROP TABLE {name}")
