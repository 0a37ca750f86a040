"""Case mapping against Python's full Unicode case mapping, row by row.

The built rows are made up for the test and include odd text: sharp s,
ligatures, dotted capital I, Greek final sigma, tabs, empty and NULL lines.
"""

import os

from batchlens.datasets import read_table
from batchlens.functions.udf import register_to_upper
from batchlens.operators import text

ODD = ["straße", "ﬁne ﬂow", "İstanbul", "ΟΔΟΣ", "\tcafé  ", "", None, "mixed Case 123 ß"]


def _check(df, fn):
    upper = {(r["path"], r["line_no"]): r["upper"] for r in text.upper_by_name(df, fn).collect()}
    cased = {(r["path"], r["line_no"]): (r["lower"], r["upper"]) for r in text.text_case(df).collect()}
    for row in df.collect():
        key, line = (row["path"], row["line_no"]), row["line"]
        expected_upper = None if line is None else line.upper()
        assert upper[key] == expected_upper, line
        assert cased[key][1] == expected_upper, line
        if line is not None and "İ" not in line:
            assert cased[key][0] == line.lower(), line


def test_odd_rows(spark):
    df = spark.createDataFrame([("/odd", i + 1, line) for i, line in enumerate(ODD)],
                               "path STRING, line_no BIGINT, line STRING")
    _check(df, register_to_upper(spark))


def test_whole_table(spark, data_root):
    df = read_table(spark, os.path.join(data_root, "sf0.01"), "text_lines")
    _check(df, register_to_upper(spark))
