"""File formats: text lines, compressed delimited text, Avro schemas, JSON lines.

All rows here are made up for the tests.
"""

import datetime as dt
import glob
import gzip
import json

import pytest
from pyspark.sql import types as T

from batchlens.plans import conversions
from batchlens.sources import files
from helpers import bag, plan_text

ROWS = [(1, "Sanjay", "Bangalore"), (2, "Rajiv", None), (3, "  padded  ", "")]
SCHEMA = "student_id BIGINT, name STRING, address STRING"


def test_text_lines_round_trip(spark, scratch):
    df = spark.createDataFrame([("learning Hadoop",), ("",), ("  two  spaces ",)], "line STRING")
    files.write_text_lines(df, f"{scratch}/t")
    assert bag(files.read_text_lines(spark, f"{scratch}/t").collect()) == bag(df.collect())
    with pytest.raises(Exception):
        files.write_text_lines(df, f"{scratch}/t")


def test_gzip_delimited_round_trip(spark, scratch):
    df = spark.createDataFrame(ROWS, SCHEMA)
    files.write_delimited(df, f"{scratch}/gz", compression="gzip")
    parts = glob.glob(f"{scratch}/gz/*.csv.gz")
    assert parts and all(gzip.open(p).read() is not None for p in parts)
    assert bag(files.read_delimited(spark, f"{scratch}/gz", SCHEMA).collect()) == bag(ROWS)


def test_avro_schema_shape_and_round_trip(spark, scratch):
    struct = T._parse_datatype_string("id BIGINT, day DATE, name STRING")
    schema = json.loads(files.avro_record_schema(struct, "r", required=("id",)))
    assert [f["type"] for f in schema["fields"]] == [
        "long", ["null", {"type": "int", "logicalType": "date"}], ["null", "string"]]
    rows = [(1, dt.date(2017, 9, 1), "a"), (2, None, None)]
    df = spark.createDataFrame(rows, struct)
    files.write_avro(df, f"{scratch}/a", json.dumps(schema))
    assert bag(files.read_avro(spark, f"{scratch}/a", json.dumps(schema)).collect()) == bag(rows)


def test_json_lines_keep_nulls(spark, scratch):
    df = spark.createDataFrame(ROWS, SCHEMA)
    files.write_json_lines(df, f"{scratch}/j")
    records = [json.loads(line) for p in glob.glob(f"{scratch}/j/*.json") for line in open(p) if line.strip()]
    assert len(records) == 3 and all(set(r) == {"student_id", "name", "address"} for r in records)
    assert bag(files.read_json_lines(spark, f"{scratch}/j", SCHEMA).collect()) == bag(ROWS)


def test_tab_separated_table_keeps_tabs_breaks_and_empties(spark, scratch):
    # Made-up posts whose text holds tabs, line breaks, quotes and empty values.
    rows = [("1", "a\tb\nc", '"quoted"'), ("2", "", None), ("3", None, "x\\y")]
    schema = "id STRING, text STRING, source STRING"
    df = spark.createDataFrame(rows, schema)
    avro_schema = files.avro_record_schema(df.schema, "post")
    files.write_avro(df, f"{scratch}/avro", avro_schema)
    table = conversions.avro_to_text_table(spark, f"{scratch}/avro", avro_schema, schema, "fmt_tsv", "posts")
    assert bag(table.collect()) == bag(rows)


def test_retail_text_export_is_parsed_by_position(spark, scratch):
    import os

    os.makedirs(f"{scratch}/till/day2")
    with open(f"{scratch}/till/day1.txt", "w") as fh:
        fh.write("2000-11-01 00:00:00;00001234  ;E ;E;110411;4710085120468 ;3;51;57\n"
                 "\n"
                 "2000-11-02 10:30:00;00001234;K;A;110411;4710085120468;1;bad;5\n")
    with open(f"{scratch}/till/day2/part.txt", "w") as fh:
        fh.write("not a date;  ;;B;130315;0020000000001;;10;\n"
                 "2001-02-28 23:59:59;00000007;A\n")
    parsed = conversions.retail_lines_from_text(spark, f"{scratch}/till")
    assert "Exchange" not in plan_text(parsed)  # parsing is map-only
    got = bag(parsed.collect())
    assert got == bag([
        (dt.datetime(2000, 11, 1), "00001234", "E", "E", "110411", "4710085120468", 3.0, 51.0, 57.0),
        (dt.datetime(2000, 11, 2, 10, 30), "00001234", "K", "A", "110411", "4710085120468", 1.0, None, 5.0),
        (None, None, None, "B", "130315", "0020000000001", None, 10.0, None),
        (dt.datetime(2001, 2, 28, 23, 59, 59), "00000007", "A", None, None, None, None, None, None),
    ])
