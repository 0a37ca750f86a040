"""Jobs that load files delivered by other systems, or convert them between formats.

Each takes the locations it reads and writes as arguments and returns what
it wrote, read back under the declared schema, so a caller can check the
round trip.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from batchlens.functions.records import extract_fields
from batchlens.operators.relational import checked_broadcast
from batchlens.operators.retail import load_retail_lines
from batchlens.session import fresh_database, shared_dir
from batchlens.sources import files, tables

# Options of a tab-separated text table whose free text may hold tabs and
# line breaks: such values are quoted, quotes inside are escaped, and reads
# follow quoted values across lines.
TAB_TABLE_OPTIONS = {
    "sep": "\t",
    "quote": '"',
    "escape": "\\",
    "multiLine": "true",
    "nullValue": files.NULL_MARKER,
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def load_feed(spark: SparkSession, deliveries: Sequence[str], schema: str, label: str,
              name: str) -> str:
    """Create a database and managed table; load the first delivery with
    overwrite and append the later ones. Delivered files are read, never
    moved or deleted. Returns the qualified table name."""
    db = fresh_database(spark, label)
    table = tables.qualified(db, name)
    tables.create_table(spark, table, schema)
    for i, path in enumerate(deliveries):
        rows = spark.read.schema(schema).parquet(path)
        if i == 0:
            tables.load_overwrite(spark, rows, table)
        else:
            tables.load_append(spark, rows, table)
    return table


def truncate_and_reload(spark: SparkSession, table: str, deliveries: Sequence[str], schema: str) -> None:
    """Empty a table and load the deliveries again.

    Between the two steps the table must still be in the catalog with the same
    schema and no rows; otherwise the reload is not attempted.
    """
    before = spark.table(table).schema
    tables.truncate(spark, table)
    emptied = spark.table(table)
    if emptied.schema != before or not emptied.isEmpty():
        raise RuntimeError(f"truncating {table} did not leave an empty table with its schema")
    for path in deliveries:
        tables.load_append(spark, spark.read.schema(schema).parquet(path), table)


def avro_to_text_table(spark: SparkSession, src: str, avro_schema: str, schema: str,
                       label: str, name: str) -> DataFrame:
    """Read Avro files under a supplied record schema and copy them into a
    tab-separated text table; returns the table's rows."""
    rows = files.read_avro(spark, src, avro_schema)
    db = fresh_database(spark, label)
    table = tables.qualified(db, name)
    tables.create_table(spark, table, schema, fmt="csv", options=TAB_TABLE_OPTIONS)
    tables.load_append(spark, rows, table)
    return spark.table(table)


def avro_to_json(spark: SparkSession, src: str, avro_schema: str, dst: str,
                 schema: str | T.StructType) -> DataFrame:
    """Avro records to JSON lines; returns the JSON read back."""
    files.write_json_lines(files.read_avro(spark, src, avro_schema), dst)
    return files.read_json_lines(spark, dst, schema)


def delimited_to_format(spark: SparkSession, src: str, schema: str, dst: str, fmt: str,
                        avro_schema: str | None = None) -> DataFrame:
    """Convert comma-separated text to ``avro``, ``orc`` or ``sequencefile``; returns the copy."""
    rows = files.read_delimited(spark, src, schema, escaped=False)
    struct = T._parse_datatype_string(schema)
    if fmt == "avro":
        files.write_avro(rows, dst, avro_schema)
        return files.read_avro(spark, dst, avro_schema).select(*struct.names)
    if fmt == "orc":
        files.write_orc(rows, dst)
        return files.read_orc(spark, dst, schema)
    if fmt == "sequencefile":
        files.write_sequencefile(rows, dst)
        return files.read_sequencefile(spark, dst, struct)
    raise ValueError(f"unsupported format: {fmt}")


def read_export_tree(spark: SparkSession, src: str, schema: str) -> DataFrame:
    """Delimited files anywhere under ``src``, each with one header line."""
    return files.read_delimited(spark, src, schema, header=True, recursive=True, escaped=False)


# Field positions and types of the retail till export, one line per basket
# line: date; card; age code; area; subclass; product; quantity; cost; sales.
RETAIL_TEXT_FIELDS = {
    "txn_date": (0, "string"), "cust_id": (1, "string"), "age": (2, "string"), "area": (3, "string"),
    "prod_subclass": (4, "string"), "prod_id": (5, "string"),
    "qty": (6, "double"), "total_cost": (7, "double"), "total_sales": (8, "double"),
}


def retail_lines_from_text(spark: SparkSession, src: str, sep: str = ";") -> DataFrame:
    """Typed retail lines from the till's raw text export under ``src``.

    Each line is split on ``sep``, its fields trimmed, picked by position and
    cast in the JVM (a short line or a bad number gives NULLs instead of
    failing the job), then typed as the loaded retail feed: keys trimmed,
    empty keys NULL, the date parsed without a time zone. Blank lines are
    skipped. Text files are read in parallel splits.
    """
    raw = spark.read.option("recursiveFileLookup", "true").text(src)
    lines = raw.select(F.col("value").alias("line")).where(F.trim("line") != "")
    return load_retail_lines(extract_fields(lines, RETAIL_TEXT_FIELDS, sep))


def tagged_lines(spark: SparkSession, src: str, group: F.Column, order: Sequence[F.Column]) -> DataFrame:
    """Lines of the text files under ``src`` with what fixes their order.

    ``group`` names the text a line belongs to, ``order`` the pieces of it in
    order (for example the split's byte offset); ``pos`` increases by one per
    line inside a split. Files are read line by line in parallel splits, so
    no file is ever held whole by one task.
    """
    raw = spark.read.option("recursiveFileLookup", "true").text(src)
    return raw.select(group.alias("path"), *[c.alias(f"_o{i}") for i, c in enumerate(order)],
                      F.monotonically_increasing_id().alias("pos"), F.col("value").alias("line"))


def number_lines(tagged: DataFrame) -> DataFrame:
    """(path, line_no, line) from :func:`tagged_lines` output.

    Lines are counted per split; a running sum over the splits of each file
    (a small table: one row per split) gives each split's first line number,
    which is joined back to the lines. That table is checkpointed to the
    shared folder (so the lines are scanned once to build it and once to
    number them) and broadcast once its size is checked, so the lines
    themselves are never shuffled.
    """
    order = [c for c in tagged.columns if c.startswith("_o")]
    keys = ["path", *order]
    splits = tagged.groupBy(*keys).agg(F.count("*").alias("n"), F.min("pos").alias("first"))
    before = Window.partitionBy("path").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    shared_dir(tagged.sparkSession)
    starts = splits.withColumn("start", F.coalesce(F.sum("n").over(before), F.lit(0))).checkpoint()
    starts, _, _ = checked_broadcast(starts)
    joined = tagged.join(starts, keys)
    return joined.select("path", (F.col("start") + F.col("pos") - F.col("first") + 1).alias("line_no"), "line")


def source_lines(spark: SparkSession, src: str) -> DataFrame:
    """(path relative to ``src``, line_no, line) for every text file under ``src``."""
    base = src.rstrip("/")
    rel = F.expr(f"substring(_metadata.file_path, instr(_metadata.file_path, '{base}') + {len(base)})")
    return number_lines(tagged_lines(spark, src, rel, [F.col("_metadata.file_block_start")]))


def copy_text_files(spark: SparkSession, src: str, dst: str) -> str:
    """Copy every text file under ``src`` to a new folder ``dst``, line for line, order kept.

    Each file becomes the folder ``path=<relative name>``; each read split of
    the file becomes a sub-folder ``split=<byte offset, zero-padded>`` holding
    that split's lines in order, so concatenating the split folders in name
    order gives the file. Every line is written by the task that read it:
    the copy needs no shuffle, and a very large file is written by as many
    tasks as it has splits.
    """
    base = src.rstrip("/")
    rel = F.expr(f"substring(_metadata.file_path, instr(_metadata.file_path, '{base}') + {len(base)})")
    split = F.lpad(F.col("_metadata.file_block_start").cast("string"), 20, "0")
    lines = tagged_lines(spark, src, rel, [split])
    ordered = lines.sortWithinPartitions("path", "_o0", "pos")
    ordered.select("path", F.col("_o0").alias("split"), F.col("line").alias("value")) \
        .write.mode("errorifexists").partitionBy("path", "split").text(dst)
    return dst


def read_copied_lines(spark: SparkSession, dst: str) -> DataFrame:
    """(path, line_no, line) of a folder written by :func:`copy_text_files`."""
    raw_order = [F.col("split"), F.col("_metadata.file_name"), F.col("_metadata.file_block_start")]
    tagged = (spark.read.schema("value STRING, path STRING, split STRING").option("basePath", dst).text(dst)
              .select(F.col("path"), *[c.alias(f"_o{i}") for i, c in enumerate(raw_order)],
                      F.monotonically_increasing_id().alias("pos"), F.col("value").alias("line")))
    return number_lines(tagged)
