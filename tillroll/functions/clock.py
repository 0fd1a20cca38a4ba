"""Report clocks and time windows.

Operators never read the wall clock: every time-dependent result takes an
explicit ``as_of``. Window bounds are computed once on the driver as
wall-clock literals, so they fold into the plan and reach the Parquet scan.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

Clock = str | dt.datetime | dt.date


def to_datetime(value: Clock) -> dt.datetime:
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None)
    if isinstance(value, dt.date):
        return dt.datetime(value.year, value.month, value.day)
    return dt.datetime.fromisoformat(str(value).strip())


def ts_text(value: Clock) -> str:
    return to_datetime(value).isoformat(sep=" ")


def ts_lit(value: Clock) -> Column:
    """A TIMESTAMP_NTZ literal: wall-clock time without a zone."""
    return F.lit(ts_text(value)).cast("timestamp_ntz")


def date_lit(value: dt.date) -> Column:
    return F.lit(value.isoformat()).cast("date")


def check_days(days: int) -> int:
    if days < 0:
        raise ValueError(f"days must not be negative, got {days}")
    return days


def rolling_start(as_of: Clock, days: int) -> dt.datetime:
    """Start of the rolling window: the same time of day, ``days`` earlier."""
    return to_datetime(as_of) - dt.timedelta(days=check_days(days))


def calendar_start(as_of: Clock, days: int) -> dt.datetime:
    """Start of the calendar window: midnight of ``date(as_of) - days``."""
    day = to_datetime(as_of).date() - dt.timedelta(days=check_days(days))
    return dt.datetime(day.year, day.month, day.day)


def between(col: str | Column, start: Clock, end: Clock) -> Column:
    c = F.col(col) if isinstance(col, str) else col
    return (c >= ts_lit(start)) & (c <= ts_lit(end))
