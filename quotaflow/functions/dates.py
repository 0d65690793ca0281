"""Date parsing and calendar arithmetic expressions."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from quotaflow.functions.text import col_

# Time formats found in exported event logs, tried in this order.
EVENT_TIME_FORMATS = (
    "yyyy-MM-dd HH:mm:ss",
    "yyyy-MM-dd'T'HH:mm:ss",
    "MM/dd/yyyy HH:mm:ss",
    "yyyyMMdd",
)


def parse_mixed_timestamp(c: Column | str, formats=EVENT_TIME_FORMATS) -> Column:
    """Mixed-format text to ``timestamp_ntz``; impossible or unknown text gives NULL.

    The session runs in UTC, so converting the parsed instant to a wall-clock
    timestamp without zone gives back exactly the written time.
    """
    t = F.trim(col_(c))
    parsed = [F.try_to_timestamp(t, F.lit(f)) for f in formats]
    return F.coalesce(*parsed).cast("timestamp_ntz")


def as_date(value: _dt.date | str | Column) -> Column:
    if isinstance(value, Column):
        return value
    if isinstance(value, str):
        value = _dt.date.fromisoformat(value)
    return F.lit(value)


def month_ordinal(d: Column | str) -> Column:
    """Calendar months since year 0, so differences count month boundaries."""
    d = col_(d)
    return F.year(d) * 12 + F.month(d)


def months_between_boundaries(start: Column | str, end: Column | str) -> Column:
    """Month boundaries crossed from ``start`` to ``end`` (31 Jan to 1 Feb is 1)."""
    return month_ordinal(end) - month_ordinal(start)


def minute_boundaries(start: Column | str, end: Column | str) -> Column:
    """Minute boundaries crossed from ``start`` to ``end`` (timestamps)."""
    s = F.date_trunc("minute", col_(start)).cast("timestamp_ntz")
    e = F.date_trunc("minute", col_(end)).cast("timestamp_ntz")
    return F.timestamp_diff("MINUTE", s, e)


def days_between(start: Column | str, end: Column | str) -> Column:
    """Whole days from ``start`` to ``end`` (dates)."""
    return F.datediff(col_(end), col_(start))
