"""Order-insensitive row comparison and a DuckDB connection over a table folder."""

import datetime as dt
import decimal
import math

import duckdb

TABLES = ["txnrecords", "custs", "retail_lines", "stock_days", "speed_readings", "staff", "tweets",
          "text_lines", "lexicon", "file_blobs", "student_master", "fy_results", "retail_text"]


def duck(root):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    return con


def norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return v


def _key(row):
    return tuple((x is None, str(x)) for x in row)


def bag(rows):
    """Rows as a sorted list of normalised tuples (a multiset)."""
    return sorted((tuple(norm(x) for x in r) for r in rows), key=_key)


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()
