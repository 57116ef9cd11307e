"""Time expressions that do not depend on the session time zone."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000


def floor_div(value: Column, divisor: int) -> Column:
    """Exact integer division of a long rounding toward negative infinity."""
    return F.call_function("div", value - F.pmod(value, F.lit(divisor)), F.lit(divisor))


def utc_date(ts: Column) -> Column:
    """UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(floor_div(F.unix_micros(ts), MICROS_PER_DAY).cast("int"))


def nanos_to_timestamp(nanos: Column) -> Column:
    """Timestamp of epoch nanoseconds, truncated toward earlier to the microsecond."""
    return F.timestamp_micros(floor_div(nanos, 1000))


def timestamp_to_nanos(ts: Column) -> Column:
    """Epoch nanoseconds of a timestamp."""
    return F.unix_micros(ts) * F.lit(1000)


def to_datetime(value) -> dt.datetime:
    """A bound given as a date, datetime or ISO text, as a UTC datetime.

    A bare date means its midnight UTC.
    """
    if isinstance(value, dt.datetime):
        out = value
    elif isinstance(value, dt.date):
        out = dt.datetime(value.year, value.month, value.day)
    else:
        text = str(value).strip()
        out = dt.datetime.fromisoformat(text) if ("T" in text or " " in text) else dt.datetime.fromisoformat(text + "T00:00:00")
    if out.tzinfo is None:
        out = out.replace(tzinfo=dt.timezone.utc)
    return out.astimezone(dt.timezone.utc)


def to_date(value) -> dt.date | None:
    """A date given as a date, datetime or ISO text; None stays None."""
    if value is None:
        return None
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value).strip())


def date_between(col: Column, start=None, end=None) -> Column:
    """Inclusive date bounds; a missing bound is open. NULL dates fail a bound."""
    cond = F.lit(True)
    if start is not None:
        cond = cond & (col >= F.lit(to_date(start)))
    if end is not None:
        cond = cond & (col <= F.lit(to_date(end)))
    return cond
