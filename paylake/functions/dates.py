"""Calendar expressions used by the fact and the date dimension."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def to_day(col: str | Column) -> Column:
    """Drop the time of day."""
    return F.to_date(F.col(col) if isinstance(col, str) else col)


def date_key(col: str | Column) -> Column:
    """A date as its yyyymmdd integer key."""
    c = F.col(col) if isinstance(col, str) else col
    return (F.year(c) * 10000 + F.month(c) * 100 + F.dayofmonth(c)).cast("int")


def from_date_key(col: str | Column) -> Column:
    """A yyyymmdd integer key back to a date."""
    c = F.col(col) if isinstance(col, str) else col
    return F.to_date(c.cast("string"), "yyyyMMdd")


def month_start(col: str | Column) -> Column:
    """First day of the month of a date or timestamp."""
    c = F.col(col) if isinstance(col, str) else col
    return F.trunc(F.to_date(c), "month")


def week_start(col: str | Column) -> Column:
    """The Monday on or before a date."""
    c = F.col(col) if isinstance(col, str) else col
    d = F.to_date(c)
    return F.date_sub(d, ((F.dayofweek(d) + 5) % 7).cast("int"))


def ts(value: str | dt.datetime) -> Column:
    """A timestamp-without-zone literal."""
    if isinstance(value, str):
        value = dt.datetime.fromisoformat(value)
    return F.lit(value).cast("timestamp_ntz")


def seconds_between(later: str | Column, earlier: str | Column) -> Column:
    """Fractional seconds from ``earlier`` to ``later`` as a double."""
    a = F.col(later) if isinstance(later, str) else later
    b = F.col(earlier) if isinstance(earlier, str) else earlier
    return F.timestamp_diff("MICROSECOND", b, a).cast("double") / 1e6


def hour_start(col: str | Column) -> Column:
    """A timestamp without zone cut to the start of its hour (no time-zone arithmetic)."""
    c = F.col(col) if isinstance(col, str) else col
    return F.make_timestamp_ntz(F.year(c), F.month(c), F.dayofmonth(c), F.hour(c), F.lit(0), F.lit(0))
