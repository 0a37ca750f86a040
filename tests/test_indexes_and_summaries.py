"""Indexes, mergeable summaries and text that survives any file, against brute force on small rows made up here."""

import os
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from batchlens.functions.scalar import epoch_millis_to_ts
from batchlens.operators import customers, frequent, likeness, phrases, till
from batchlens.sources import files
from helpers import bag, plan_text


@pytest.fixture(scope="module")
def any_text(spark):
    pick = random.Random(1)
    texts = ["\\N", "", None, "\\", "a\nb", "\r\n", '"', '\\"', "\t", " x ", ","] + ["".join(pick.choice('\\nrtN"\n\r\t, x') for _ in range(pick.randrange(1, 9))) for _ in range(2000)]
    return spark.createDataFrame([(t, k) for k, t in enumerate(texts)], "text string, n int")


def test_any_text_survives_delimited_files(spark, any_text, scratch):
    for sep in (",", "\t"):
        path = files.write_delimited(any_text, f"{scratch}/{ord(sep)}", sep=sep)
        assert bag(files.read_delimited(spark, path, any_text.schema, sep=sep).collect()) == bag(any_text.collect())
        assert spark.read.text(path).count() == any_text.count()  # one line a row: files can be split


def test_any_text_survives_sequencefiles(spark, any_text, scratch):
    path = files.write_sequencefile(any_text, f"{scratch}/seq")
    assert bag(files.read_sequencefile(spark, path, any_text.schema).collect()) == bag(any_text.collect())


def test_impossible_times_are_null(spark):
    rows = spark.createDataFrame([(t,) for t in ("1709251200000", "999999999999999999", "-9223372036854775808", "9223372036854774", "x", None)], "ms string")
    found = [r.s for r in rows.select(epoch_millis_to_ts("ms").cast("string").alias("s")).collect()]
    assert found[0] == "2024-03-01 00:00:00" and found[1:3] == [None, None] and found[3] is not None and found[4:] == [None, None]


def test_avro_files_of_two_versions_are_read_together(spark, scratch):
    old = spark.createDataFrame([("1", "ann", 5), ("2", None, None)], "id string, name string, n int")
    new = spark.createDataFrame([("3", "bob", 1 << 40, None), ("4", "cy", 2, "web")], "id string, account string, total long, source string")
    files.write_avro(old, f"{scratch}/old", files.avro_record_schema(old.schema, "r"))
    files.write_avro(new, f"{scratch}/new", files.avro_record_schema(new.schema, "r"))
    schema = files.avro_record_schema(new.schema, "r", former_names={"account": "name", "total": "n"}, defaults={"source": "unknown"})
    rows = files.read_avro(spark, [f"{scratch}/old", f"{scratch}/new"], schema).collect()
    assert bag(rows) == bag([("1", "ann", 5, "unknown"), ("2", None, None, "unknown"), ("3", "bob", 1 << 40, None), ("4", "cy", 2, "web")])


def test_receipts_are_read_from_listed_files_only(spark, scratch):
    pick, written = random.Random(2), {}
    for day in range(6):
        cards = [pick.choice(["0001", "0002"]) if day % 2 else "0003" for _ in range(20)]
        written[f"till1/day{day}.txt"] = [f"2000-11-0{day + 1} 10:00:0{k % 10};{c}  ;E;A;110411;47100;{k};5;6" for k, c in enumerate(cards)] + ["cut short;0001", ""]
    os.makedirs(f"{scratch}/till1")
    for path, lines in written.items():
        with open(f"{scratch}/{path}", "w") as file:
            file.write("\n".join(lines) + "\n")
    raw = spark.createDataFrame([(p, n, line) for p, lines in written.items() for n, line in enumerate(lines, 1)], "path string, line_no long, line string")
    index = till.receipt_index(raw).cache()
    assert index.agg(F.sum("line_count")).first()[0] == 120
    for card in ("0001", "0003"):
        found = till.receipts_of(index, scratch, card)
        assert Counter(r.line for r in found.collect()) == Counter(line for lines in written.values() for line in lines if f";{card}  ;" in line)
        assert len(found.inputFiles()) == 3
    assert till.receipts_of(index, scratch, "9999").count() == 0


def test_phrases_are_found_as_by_a_scan(spark):
    pick = random.Random(3)
    lines = [(f"f{k % 3}", k, "".join(pick.choice(["a", "b", "B", "c,"]) + pick.choice([" ", "  ", "\t"]) for _ in range(pick.randrange(12)))) for k in range(300)]
    index = phrases.word_positions(spark.createDataFrame(lines, "path string, line_no long, line string")).cache()
    assert index.agg(F.sum(F.size("positions"))).first()[0] == sum(len(line.split()) for _, _, line in lines)
    for phrase in ("a b", "A  a", "b c, a", "b b b", "a", "z", " "):
        words = phrase.lower().split()
        has = lambda line: any(line.lower().split()[k:k + len(words)] == words for k in range(len(line.split()))) if words else False
        assert bag(phrases.find_phrase(index, phrase).collect()) == bag([(p, n) for p, n, line in lines if has(line)]), phrase


def test_frequent_values_keep_their_bounds(spark):
    # A few frequent values, many that occur once, and nulls that count as rows.
    rows = spark.range(200_000).select(F.when(F.col("id") % 10 < 2, F.lit("hot")).when(F.col("id") % 500 == 3, F.lit("warm"))
                                       .when(F.col("id") % 2000 == 5, F.lit("rare")).when(F.col("id") % 10 > 2, F.col("id").cast("string")).alias("v"))
    exact = {r.v: r["count"] for r in rows.where("v is not null").groupBy("v").count().collect()}
    found = {r.key_value: r.row_count for r in frequent.frequent_values(rows, F.col("v")).collect()}
    assert set(found) == {v for v, n in exact.items() if n >= 200}
    assert all(exact[v] <= n <= exact[v] + 20 for v, n in found.items())
    assert frequent.frequent_values(rows.where("false"), F.col("v")).count() == 0


def test_buyers_of_any_days_are_counted_from_summaries(spark):
    pick = random.Random(4)
    sales = [(k, f"{1 + k % 3:02d}-{1 + k % 28:02d}-2011", pick.randrange(20_000)) for k in range(60_000)] + [(-1, "02-30-2011", 1), (-2, "01-01-2011", None)]
    txns = spark.createDataFrame(sales, "txnno long, txndate string, custno long")
    stored = customers.daily_buyer_summaries(txns.unionByName(txns)).cache()
    day = lambda t: f"{t[6:]}-{t[:5]}"
    exact = len({c for _, t, c in sales if c is not None and "2011-01-10" <= day(t) <= "2011-02-20"} )
    assert abs(customers.buyers_in_days(stored, "2011-01-10", "2011-02-20").first()[0] / exact - 1) < 0.02
    assert customers.buyers_in_days(stored, "2012-01-01", "2012-02-01").first()[0] == 0
    each = {str(r.day): r.buyers for r in customers.buyers_up_to_each_day(stored).collect()}
    exact = len({c for _, t, c in sales if c is not None and "2011-02-01" <= day(t) <= "2011-03-02" and t != "02-30-2011"})
    assert len(each) == 84 and abs(each["2011-03-02"] / exact - 1) < 0.02


def test_likeness_is_that_of_all_pieces(spark):
    pick = random.Random(5)
    base = pick.randbytes(60_000)
    blobs = {"a": base, "a copy": base, "b": b"new header" + base, "c": base[:40_000] + pick.randbytes(20_000), "d": pick.randbytes(5_000),
             "e": b"tiny", "f": b"tinz", "g": b"", "h": base[:59_000], "i": b"\0" * 9_000, "j": b"\0" * 20_000, "k": pick.randbytes(200)}
    blobs["l"] = blobs["k"] + b"x"
    pieces = {p: {c[k:k + 64] for k in range(max(len(c) - 63, 1))} for p, c in blobs.items() if c}
    exact = {(p, q): len(pieces[p] & pieces[q]) / len(pieces[p] | pieces[q]) for p in pieces for q in pieces if p < q and "a copy" not in (p, q)}
    table = spark.createDataFrame([(p, bytearray(c)) for p, c in blobs.items()], "path string, content binary")
    found = {(r.path_a, r.path_b): r.likeness for r in likeness.similar_files(likeness.summarize_files(table).cache()).collect()}
    assert {p for p, x in exact.items() if x >= 0.9} <= set(found) and all(exact[p] >= 0.8 for p in found)
    assert all(abs(x / exact[p] - 1) < 0.02 for p, x in found.items())
    assert len(likeness.piece_digests(pick.randbytes(3 << 20))) == likeness.KEPT
