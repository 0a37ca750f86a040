"""User functions callable by name from SQL.

* ``to_upper``: a user-written Python function, vectorised through Arrow
  (a pandas UDF), so rows cross to Python in batches rather than one by one.
  Built-in ``upper`` is the fast path everywhere else; this exists to show how
  a team registers its own code under a name.
* ``userdate``: a temporary SQL function that turns epoch-millisecond text
  into a readable UTC date-time. It is pure SQL, so it runs inside the JVM
  and whole-stage code generation.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import SparkSession
from pyspark.sql.functions import pandas_udf

from batchlens.functions.scalar import epoch_millis_expr


def upper_text_udf():
    """A pandas UDF upper-casing each value with full Unicode case mapping; NULL stays NULL.

    Built inside a function so it is shipped to executors by value and needs
    no import of this package there.
    """
    @pandas_udf("string")
    def upper_text(values: pd.Series) -> pd.Series:
        return values.str.upper()
    return upper_text


def register_to_upper(spark: SparkSession, name: str = "to_upper") -> str:
    spark.udf.register(name, upper_text_udf())
    return name


def register_userdate(spark: SparkSession, name: str = "userdate") -> str:
    """Register ``name(text)``: 'yyyy-MM-dd HH:mm:ss' in UTC, milliseconds dropped.

    The time is built and rendered as a zone-free timestamp (rendering goes
    through a cast to text, not a date format, which would pass through the
    session time zone), so the session's zone and its daylight-saving gaps
    never shift the result.
    """
    body = f"substr(CAST({epoch_millis_expr('x')} AS STRING), 1, 19)"
    spark.sql(
        f"CREATE OR REPLACE TEMPORARY FUNCTION {name}(x STRING) RETURNS STRING RETURN {body}"
    )
    return name
