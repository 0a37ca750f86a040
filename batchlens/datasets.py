"""Declared schemas of the raw feeds and a reader for a folder of Parquet tables.

A *root* is a folder holding one ``<name>.parquet`` per table. Reports never
infer schemas: delimited and Avro inputs are read under the schemas below.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Store transaction feed, one row per sale as delivered.
TXN_SCHEMA = (
    "txnno BIGINT, txndate STRING, custno BIGINT, amount DOUBLE, category STRING, "
    "product STRING, city STRING, state STRING, spendby STRING"
)
# Customer master.
CUST_SCHEMA = "custno BIGINT, firstname STRING, lastname STRING, age INT, profession STRING"
# Retail basket lines (four months), as delivered with padded keys.
RETAIL_SCHEMA = (
    "txn_date STRING, cust_id STRING, age STRING, area STRING, prod_subclass STRING, "
    "prod_id STRING, qty DOUBLE, total_cost DOUBLE, total_sales DOUBLE"
)
# Daily stock prices.
STOCK_SCHEMA = (
    "exchange_name STRING, stock_id STRING, stock_date DATE, open DOUBLE, high DOUBLE, "
    "low DOUBLE, close DOUBLE, volume BIGINT, adj_close DOUBLE"
)
# Speed camera readings.
SPEED_SCHEMA = "vehicle STRING, speed DOUBLE, unixtime STRING, received_at TIMESTAMP_NTZ"
# Staff records.
STAFF_SCHEMA = "id STRING, name STRING, age INT, gender STRING, salary INT"
# Social media posts as written by the collector (17 fields).
TWEET_SCHEMA = (
    "id STRING, user_friends_count INT, user_location STRING, user_description STRING, "
    "user_statuses_count INT, user_followers_count INT, user_name STRING, "
    "user_screen_name STRING, created_at STRING, text STRING, retweet_count BIGINT, "
    "retweeted BOOLEAN, in_reply_to_user_id BIGINT, source STRING, "
    "in_reply_to_status_id BIGINT, media_url_https STRING, expanded_url STRING"
)
# Plain text files, one row per line.
TEXT_LINE_SCHEMA = "path STRING, line_no BIGINT, line STRING"
# Raw till export files, one row per line.
RETAIL_TEXT_SCHEMA = "path STRING, line_no BIGINT, line STRING"
# Sentiment word list.
LEXICON_SCHEMA = "word STRING, score INT"
# Binary files.
BLOB_SCHEMA = "path STRING, content BINARY"
# Source database tables.
STUDENT_SCHEMA = "student_id BIGINT, name STRING, address STRING"
RESULT_SCHEMA = "fy_id BIGINT, student_id BIGINT, result DOUBLE"

SCHEMAS = {
    "txnrecords": TXN_SCHEMA,
    "custs": CUST_SCHEMA,
    "retail_lines": RETAIL_SCHEMA,
    "stock_days": STOCK_SCHEMA,
    "speed_readings": SPEED_SCHEMA,
    "staff": STAFF_SCHEMA,
    "tweets": TWEET_SCHEMA,
    "text_lines": TEXT_LINE_SCHEMA,
    "retail_text": RETAIL_TEXT_SCHEMA,
    "lexicon": LEXICON_SCHEMA,
    "file_blobs": BLOB_SCHEMA,
    "student_master": STUDENT_SCHEMA,
    "fy_results": RESULT_SCHEMA,
}


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one table of a root folder; known feeds are read under their declared schema."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(root, name))
