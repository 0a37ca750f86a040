"""Row-level column expressions shared by the reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Retail age-group codes ranked on their own; other codes are pooled.
AGE_CODES = ("A", "B", "C", "D", "E", "F", "G", "H", "I", "J")

# Epoch start as a time-zone-free timestamp; epoch arithmetic from here does
# not depend on the session time zone.
_EPOCH_NTZ = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def age_level(age: Column | str) -> Column:
    """Customer age level: 'low' below 30, 'middle' 30 to 49, 'old' 50 and above, else 'others'."""
    a = _col(age)
    return (F.when(a < 30, "low").when(a < 50, "middle").when(a >= 50, "old")
            .otherwise("others"))


def staff_band(age: Column | str) -> Column:
    """'<=20', '21-30' or '>30'; NULL when the age is unknown."""
    a = _col(age)
    return F.when(a <= 20, "<=20").when(a <= 30, "21-30").when(a > 30, ">30")


def age_code_group(code: Column | str, other: str) -> Column:
    """The trimmed code when it is one of A-J, else ``other`` (NULL included)."""
    c = F.trim(_col(code))
    return F.when(c.isin(*AGE_CODES), c).otherwise(F.lit(other))


def text_month(text: Column | str, start: int) -> Column:
    """Two characters of a text date starting at 1-based ``start`` (year ignored)."""
    return F.substring(_col(text), start, 2)


def trimmed_or_null(text: Column | str) -> Column:
    """Spaces removed from both ends; an empty result becomes NULL."""
    return F.nullif(F.trim(_col(text)), F.lit(""))


# Text shaped exactly like 'yyyy-MM-dd HH:mm:ss'.
_READABLE_SHAPE = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$"


def parse_local_timestamp(text: Column | str) -> Column:
    """Parse 'yyyy-MM-dd HH:mm:ss' text as a time-zone-free timestamp.

    NULL when the text has another shape or names no real date or time. The
    value never passes through the session time zone, so a wall-clock time
    that a daylight-saving change skips locally is kept as written.
    """
    t = _col(text)
    return F.when(t.rlike(_READABLE_SHAPE), t.try_cast("timestamp_ntz"))


# Times are counted in microseconds of 64 bits: later and earlier milliseconds name no time.
_LAST_MILLI = (1 << 63) // 1000 - 1


def epoch_millis_expr(text_sql: str) -> str:
    """SQL for the UTC time of epoch-millisecond text (NULL if not an integer, or beyond any time)."""
    number = f"try_cast({text_sql} AS BIGINT)"
    return f"timestampadd(MILLISECOND, CASE WHEN {number} BETWEEN -{_LAST_MILLI} AND {_LAST_MILLI} THEN {number} END, {_EPOCH_NTZ})"


def epoch_millis_to_ts(text: str) -> Column:
    """Column version of :func:`epoch_millis_expr` for a column name."""
    return F.expr(epoch_millis_expr(f"`{text}`"))


def us_date(text: Column | str) -> Column:
    """Parse a month-first ``MM-dd-yyyy`` text date; NULL when it does not parse."""
    return F.call_function("try_to_date", _col(text), F.lit("MM-dd-yyyy"))


def share_pct(part: Column, total: Column) -> Column:
    """100 x part / total rounded half-up to 2 places; NULL when total is 0."""
    return F.round(F.try_divide(part * F.lit(100.0), total), 2)
