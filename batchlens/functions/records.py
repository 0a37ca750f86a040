"""Field extraction from raw delimited lines and record formatting, as column expressions.

Used where a feed arrives as unparsed lines (split, trim, pick by position,
cast) and where a report is delivered as formatted text records.
"""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def escape_text(text: Column, sep: str | None = None) -> Column:
    """Text without line breaks (or ``sep``): these and backslashes become backslash sequences, so a text that holds none of them is unchanged."""
    marks = {"\\": "\\\\", "\n": "\\n", "\r": "\\r"} | ({sep: "\\t"} if sep else {})
    for plain, written in marks.items():
        text = F.replace(text, F.lit(plain), F.lit(written))
    return text


def unescape_text(text: Column, sep: str | None = None) -> Column:
    """The text that :func:`escape_text` was given."""
    marks = {"\\n": "\n", "\\r": "\r"} | ({"\\t": sep} if sep else {})

    def plain(part: Column) -> Column:
        for written, character in marks.items():
            part = F.replace(part, F.lit(written), F.lit(character))
        return part

    # Between two escaped backslashes, every other one begins a sequence.
    parts = F.transform(F.split(text, r"\\\\", -1), plain)
    return F.when(F.contains(text, F.lit("\\")), F.array_join(parts, "\\")).otherwise(text)


def extract_fields(lines: DataFrame, fields: Mapping[str, tuple[int, str]], sep: str = ",",
                   col: str = "line") -> DataFrame:
    """Typed columns picked by 0-based position from delimited lines.

    ``fields`` maps an output name to (position, type). Values are trimmed of
    spaces; a missing position or a value that does not cast gives NULL, so a
    short or malformed line never fails the job.
    """
    parts = F.split(F.col(col), re.escape(sep), -1)
    return lines.select(*[
        F.trim(F.get(parts, pos)).try_cast(dtype).alias(name) for name, (pos, dtype) in fields.items()])


def format_record(cols: Sequence[Column | str], sep: str = "\t", null_marker: str = "\\N") -> Column:
    """Fields joined by ``sep``; NULL becomes ``null_marker`` so later fields never shift."""
    def text(c):
        c = F.col(c) if isinstance(c, str) else c
        return F.coalesce(c.cast("string"), F.lit(null_marker))
    return F.concat_ws(sep, *[text(c) for c in cols])


def printf_record(fmt: str, *cols: Column | str) -> Column:
    """A record rendered with a printf-style format, e.g. ``'%s\\t%d'``."""
    return F.format_string(fmt, *[F.col(c) if isinstance(c, str) else c for c in cols])
