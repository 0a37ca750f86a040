"""File readers and writers: delimited text, text lines, Avro, ORC, JSON and SequenceFile.

Readers always take a declared schema. Writers refuse a target folder that
already exists unless the caller passes ``mode='overwrite'`` (replace it) or
``mode='append'``; nothing is removed by default. Delimited output keeps
leading and trailing spaces and writes NULL as a marker, so a value of spaces,
an empty value and NULL stay distinguishable when read back. Line breaks and
backslashes inside values are written as backslash sequences: every line is a
row, so files can be split, and any text comes back unchanged.
"""

from __future__ import annotations

import json
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from batchlens.functions.records import escape_text, unescape_text

# Spark's built-in Avro file format, addressed by class name so it resolves
# without a separately deployed Avro package.
AVRO = "org.apache.spark.sql.avro.AvroFileFormat"
# Marker written for NULL in delimited text.
NULL_MARKER = "\\N"


def _delimited_options(sep: str, multiline: bool) -> dict[str, str]:
    # NULL is written as the marker and an empty string as a quoted "" (the
    # writer's default); on read an unquoted empty field or the marker is NULL
    # and a quoted empty field is ''.
    return {
        "sep": sep,
        "nullValue": NULL_MARKER,
        "quote": '"',
        "escape": "\\",
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
        "multiLine": "true" if multiline else "false",
        "mode": "PERMISSIVE",
    }


def _text_columns(df: DataFrame, change) -> DataFrame:
    """The rows with ``change`` applied to every text column."""
    return df.select(*[change(F.col(f"`{f.name}`")).alias(f.name) if isinstance(f.dataType, T.StringType) else F.col(f"`{f.name}`")
                       for f in df.schema.fields])


def write_delimited(df: DataFrame, path: str, sep: str = ",", header: bool = False,
                    mode: str = "errorifexists", compression: str | None = None) -> str:
    """Write rows as delimited text, one line each. Text that holds the separator
    is quoted; line breaks and backslashes in text are escaped."""
    writer = _text_columns(df, escape_text).write.mode(mode).options(**_delimited_options(sep, False)).option("header", header)
    writer = writer.option("quoteAll", "false").option("escapeQuotes", "true")
    if compression:
        writer = writer.option("compression", compression)
    writer.csv(path)
    return path


def read_delimited(spark: SparkSession, path: str, schema: str | T.StructType, sep: str = ",",
                   header: bool = False, recursive: bool = False, multiline: bool = False, escaped: bool = True) -> DataFrame:
    """Typed rows from delimited files under ``path``.

    ``header`` skips the first line of every file; ``recursive`` also reads
    files in sub-folders. NULL markers and empty fields read as NULL. Pass
    ``escaped=False`` for files that :func:`write_delimited` did not write:
    backslashes in them stand for themselves.
    """
    reader = spark.read.schema(schema).options(**_delimited_options(sep, multiline)).option("header", header)
    if recursive:
        reader = reader.option("recursiveFileLookup", "true")
    rows = reader.csv(path)
    return _text_columns(rows, unescape_text) if escaped else rows


def read_text_lines(spark: SparkSession, path: str) -> DataFrame:
    """One row per line (column ``line``)."""
    return spark.read.text(path).withColumnRenamed("value", "line")


def write_text_lines(df: DataFrame, path: str, col: str = "line", mode: str = "errorifexists") -> str:
    df.select(F.col(col).alias("value")).write.mode(mode).text(path)
    return path


def spark_type_to_avro(dt: T.DataType):
    simple = {
        T.StringType: "string", T.IntegerType: "int", T.LongType: "long", T.DoubleType: "double",
        T.FloatType: "float", T.BooleanType: "boolean", T.BinaryType: "bytes",
    }
    for cls, name in simple.items():
        if isinstance(dt, cls):
            return name
    if isinstance(dt, T.DateType):
        return {"type": "int", "logicalType": "date"}
    raise TypeError(f"no Avro mapping for {dt.simpleString()}")


def avro_record_schema(schema: T.StructType, name: str, required: tuple[str, ...] = (),
                       former_names: Mapping[str, str] | None = None, defaults: Mapping[str, object] | None = None) -> str:
    """An Avro record schema (JSON text) for a Spark schema.

    Fields are ``["null", T]`` unions unless listed in ``required``. To read
    files written under earlier schemas too, ``former_names`` says what a
    field was called and ``defaults`` what it holds where files lack it
    (else NULL); numbers may have become wider.
    """
    fields = []
    for f in schema.fields:
        t = spark_type_to_avro(f.dataType)
        if f.name in required:
            fields.append({"name": f.name, "type": t})
        elif f.name in (defaults or {}):  # a default is of the first type
            fields.append({"name": f.name, "type": [t, "null"], "default": defaults[f.name]})
        else:
            fields.append({"name": f.name, "type": ["null", t], "default": None})
        if f.name in (former_names or {}):
            fields[-1]["aliases"] = [former_names[f.name]]
    return json.dumps({"type": "record", "name": name, "fields": fields})


def write_avro(df: DataFrame, path: str, avro_schema: str | None = None, mode: str = "errorifexists") -> str:
    writer = df.write.mode(mode).format(AVRO)
    if avro_schema:
        writer = writer.option("avroSchema", avro_schema)
    writer.save(path)
    return path


def read_avro(spark: SparkSession, path: str | list[str], avro_schema: str | None = None) -> DataFrame:
    reader = spark.read.format(AVRO)
    if avro_schema:
        reader = reader.option("avroSchema", avro_schema)
    return reader.load(path)


def write_orc(df: DataFrame, path: str, mode: str = "errorifexists") -> str:
    df.write.mode(mode).orc(path)
    return path


def read_orc(spark: SparkSession, path: str, schema: str | None = None) -> DataFrame:
    reader = spark.read
    if schema:
        reader = reader.schema(schema)
    return reader.orc(path)


def write_json_lines(df: DataFrame, path: str, mode: str = "errorifexists") -> str:
    """One JSON object per record; NULL fields are written explicitly."""
    df.write.mode(mode).option("ignoreNullFields", "false").json(path)
    return path


def read_json_lines(spark: SparkSession, path: str, schema: str | T.StructType) -> DataFrame:
    return spark.read.schema(schema).json(path)


def delimited_record(df: DataFrame, sep: str = "\t", null_marker: str = NULL_MARKER) -> DataFrame:
    """Each row as one delimited string (column ``record``).

    NULL fields become ``null_marker`` so later fields never shift; values are
    rendered with their plain string form, with line breaks, backslashes and
    separators in them escaped.
    """
    parts = [F.coalesce(escape_text(F.col(f"`{c}`").cast("string"), sep), F.lit(null_marker)) for c in df.columns]
    return df.select(F.concat_ws(sep, *parts).alias("record"))


def parse_delimited_record(records: DataFrame, schema: T.StructType, sep: str = "\t",
                           null_marker: str = NULL_MARKER, col: str = "record") -> DataFrame:
    """Typed rows from delimited strings written by :func:`delimited_record`."""
    fields = F.split(F.col(col), sep, -1)
    out = []
    for i, f in enumerate(schema.fields):
        raw = F.get(fields, i)
        out.append(F.when(raw == null_marker, F.lit(None)).otherwise(unescape_text(raw, sep)).cast(f.dataType).alias(f.name))
    return records.select(*out)


def write_sequencefile(df: DataFrame, path: str, sep: str = "\t") -> str:
    """A SequenceFile with one delimited record per row (NullWritable key, Text value).

    SequenceFile output goes through the RDD API, so the records cross to
    Python once on the executors; the rows are rendered to text in the JVM.
    """
    delimited_record(df, sep).rdd.map(lambda r: (None, r[0])).saveAsSequenceFile(path)
    return path


def read_sequencefile(spark: SparkSession, path: str, schema: T.StructType, sep: str = "\t") -> DataFrame:
    records = spark.sparkContext.sequenceFile(
        path, "org.apache.hadoop.io.NullWritable", "org.apache.hadoop.io.Text")
    frame = spark.createDataFrame(records.map(lambda kv: (kv[1],)), "record STRING")
    return parse_delimited_record(frame, schema, sep)
