"""Streaming jobs: a stop and restart from the checkpoint neither loses nor doubles rows.

All rows here are made up for the tests.
"""

import datetime as dt
import os
import re

from batchlens.datasets import SPEED_SCHEMA, TWEET_SCHEMA, TXN_SCHEMA
from batchlens.operators import readings
from batchlens.streaming import reports
from helpers import bag

T0 = dt.datetime(2024, 3, 1, 0, 0, 0)


def _speeds(spark, rows):
    return spark.createDataFrame([(v, s, u, T0 + dt.timedelta(seconds=i)) for i, (v, s, u) in enumerate(rows)],
                                 SPEED_SCHEMA)


def _run_twice(first, second, src, job):
    first.write.parquet(f"{src}/incoming/part-0")
    job(f"{src}/incoming", f"{src}/sink", f"{src}/checkpoint")
    second.write.parquet(f"{src}/incoming/part-1")
    return job(f"{src}/incoming", f"{src}/sink", f"{src}/checkpoint")


def test_offence_rate_stream_survives_restart(spark, scratch):
    a = _speeds(spark, [("V1", 70.0, "1709251200000"), ("V1", 60.0, "1709251260000"), ("V2", 65.0, "1709251200000")])
    # The second delivery re-sends one reading of the first.
    b = _speeds(spark, [("V1", 70.0, "1709251200000"), ("V2", 80.0, "1709251320000"), ("V3", None, "1")])
    got = _run_twice(a, b, scratch, lambda s, k, c: reports.speed_offence_stream(spark, s, k, c))
    assert bag(got.collect()) == bag(readings.speed_offence_rate(a.unionByName(b)).collect())
    assert dict(got.collect()) == {"V1": 50.0, "V2": 50.0}


def test_windowed_offences(spark, scratch):
    a = _speeds(spark, [("V1", 70.0, "1709251200000"), ("V1", 90.0, "1709251260000")])
    b = _speeds(spark, [("V1", 70.0, "1709251200000"), ("V1", 50.0, "1709251900000"), ("V1", 99.0, "bad")])
    got = _run_twice(a, b, scratch, lambda s, k, c: reports.speed_offences_per_window(spark, s, k, c))
    rows = {(r["window_start"].replace(tzinfo=None), r["vehicle"]): (r["readings"], r["offences"])
            for r in got.collect()}
    assert rows == {(dt.datetime(2024, 3, 1, 0, 0), "V1"): (2, 2), (dt.datetime(2024, 3, 1, 0, 10), "V1"): (1, 0)}


def test_daily_sales_stream_counts_each_transaction_once(spark, scratch):
    def txns(rows):
        return spark.createDataFrame([(t, d, 1, a, c, "p", "x", "s", "cash") for t, d, a, c in rows], TXN_SCHEMA)
    a = txns([(1, "01-02-2011", 10.0, "Golf"), (2, "01-02-2011", 5.0, "Golf"), (3, "12-30-2010", None, "Yoga")])
    b = txns([(2, "01-02-2011", 5.0, "Golf"), (4, "12-30-2010", 1.5, "Yoga"), (5, "01-03-2011", 2.0, "Golf ")])
    got = _run_twice(a, b, scratch, lambda s, k, c: reports.txn_stream_daily_sales(spark, s, k, c))
    assert bag(got.collect()) == bag([(dt.date(2011, 1, 2), "Golf", 15.0, 2), (dt.date(2010, 12, 30), "Yoga", 1.5, 2),
                                      (dt.date(2011, 1, 3), "Golf ", 2.0, 1)])


def _posts(spark, rows):
    return spark.createDataFrame(
        [(i, None, None, None, None, None, None, None, created, txt, 0, False, None, None, None, None, None)
         for i, created, txt in rows], TWEET_SCHEMA)


def test_hashtags_and_ingest(spark, scratch):
    a = _posts(spark, [("1", "Fri Sep 01 04:55:41 +0000 2017", "Hello #Spark! #spark #a"),
                       ("2", "Fri Sep 01 04:05:00 +0000 2017", "#Spark, and # alone #Über_tag...")])
    b = _posts(spark, [("1", "Fri Sep 01 04:55:41 +0000 2017", "Hello #Spark! #spark #a"),
                       ("3", "Fri Sep 01 05:00:00 +0000 2017", "late\t#spark")])
    got = _run_twice(a, b, f"{scratch}/tags", lambda s, k, c: reports.hashtag_counts_stream(spark, s, k, c))
    counts = {(r["hour"].replace(tzinfo=None).hour, r["hashtag"]): r["n"] for r in got.collect()}
    assert counts == {(4, "#spark"): 2, (4, "#a"): 1, (4, "#über_tag"): 1, (5, "#spark"): 1}
    table = _run_twice(a, b, f"{scratch}/ingest", lambda s, k, c: reports.tweets_stream_ingest(spark, s, k, c))
    assert sorted(r["id"] for r in table.collect()) == ["1", "2", "3"]


def test_empty_source_gives_empty_results(spark, scratch):
    os.makedirs(f"{scratch}/incoming")
    rates = reports.speed_offence_stream(spark, f"{scratch}/incoming", f"{scratch}/sink", f"{scratch}/cp")
    assert rates.count() == 0 and rates.columns == ["vehicle", "pct"]
    posts = reports.tweets_stream_ingest(spark, f"{scratch}/incoming", f"{scratch}/table", f"{scratch}/cp2")
    assert posts.count() == 0


def test_bounded_dedupe_horizon(spark, scratch):
    a = _speeds(spark, [("V1", 70.0, "1709251200000"), ("V1", 60.0, "1709251260000")])
    b = _speeds(spark, [("V1", 70.0, "1709251200000"), ("V2", 80.0, "1709251320000")])
    got = _run_twice(a, b, scratch,
                     lambda s, k, c: reports.speed_offence_stream(spark, s, k, c, dedupe_horizon="1 day"))
    assert dict(got.collect()) == {"V1": 50.0, "V2": 100.0}


def test_snapshots_bound_what_readers_scan(spark, scratch):
    from pyspark.sql import functions as F

    from batchlens.streaming import sinks

    deliveries = [[("V1", 70.0, "1"), ("V2", 50.0, "2")], [("V1", 80.0, "3")], [("V3", 99.0, "4")],
                  [("V2", 90.0, "5"), ("V1", 10.0, "6")], [("V4", 1.0, "7")]]
    src, sink, cp = f"{scratch}/incoming", f"{scratch}/sink", f"{scratch}/cp"

    def run():
        stream = sinks.file_stream(spark, src, SPEED_SCHEMA, files_per_batch=1)
        counts = stream.groupBy("vehicle").agg(F.count("*").alias("n"), F.max("speed").alias("top"))
        sinks.upsert_stream(counts, sink, cp, ["vehicle"], snapshot_every=2)
        return sinks.latest_rows(spark, sink, ["vehicle"], "vehicle STRING, n BIGINT, top DOUBLE")

    for i, rows in enumerate(deliveries):
        _speeds(spark, rows).coalesce(1).write.parquet(f"{src}/part-{i}")
        if i in (2, 4):  # stop and restart twice, mid-way and at the end
            got = run()
    assert sorted(os.listdir(f"{sink}/kind=full")) == ["epoch=1", "epoch=3"]
    assert sorted(os.listdir(f"{sink}/kind=delta")) == ["epoch=0", "epoch=2", "epoch=4"]
    assert bag(got.collect()) == bag([("V1", 3, 80.0), ("V2", 2, 90.0), ("V3", 1, 99.0), ("V4", 1, 1.0)])
    # Readers start at the latest snapshot: older folders are pruned from the scan.
    plan = got._jdf.queryExecution().sparkPlan().toString()
    assert re.search(r"PartitionFilters: \[[^\]]*\(epoch#\d+L >= 3\)", plan), plan


def test_bounded_de_duplication_by_file_arrival(spark, scratch):
    def txns(rows):
        return spark.createDataFrame([(t, d, 1, a, c, "p", "x", "s", "cash") for t, d, a, c in rows], TXN_SCHEMA)
    a = txns([(1, "01-02-2011", 10.0, "Golf"), (2, "01-02-2011", 5.0, "Golf")])
    b = txns([(2, "01-02-2011", 5.0, "Golf"), (3, "12-30-2010", 1.5, "Yoga")])
    got = _run_twice(a, b, f"{scratch}/sales", lambda s, k, c: reports.txn_stream_daily_sales(
        spark, s, k, c, dedupe_horizon="1 hour"))
    assert bag(got.collect()) == bag([(dt.date(2011, 1, 2), "Golf", 15.0, 2), (dt.date(2010, 12, 30), "Yoga", 1.5, 1)])
    posts_a = _posts(spark, [("1", "Fri Sep 01 04:55:41 +0000 2017", "#x"), ("2", "Fri Sep 01 04:05:00 +0000 2017", "y")])
    posts_b = _posts(spark, [("1", "Fri Sep 01 04:55:41 +0000 2017", "#x"), ("3", "Fri Sep 01 05:00:00 +0000 2017", "#x")])
    table = _run_twice(posts_a, posts_b, f"{scratch}/ingest", lambda s, k, c: reports.tweets_stream_ingest(
        spark, s, k, c, dedupe_horizon="1 hour"))
    assert sorted(r["id"] for r in table.collect()) == ["1", "2", "3"]
    tags = _run_twice(posts_a, posts_b, f"{scratch}/tags", lambda s, k, c: reports.hashtag_counts_stream(
        spark, s, k, c, dedupe_horizon="1 hour"))
    assert {(r["hour"].replace(tzinfo=None).hour, r["hashtag"]): r["n"] for r in tags.collect()} == \
        {(4, "#x"): 1, (5, "#x"): 1}
