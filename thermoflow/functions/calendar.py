"""Calendar buckets and display times for wall-clock timestamps.

Every expression works on TIMESTAMP_NTZ values without a session time zone:
casting an NTZ value to DATE and adding a day-time interval are both plain
wall-clock arithmetic.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

GRAINS = ("day", "week", "month")

# The dashboard shows stored times at this fixed offset from UTC.
DISPLAY_OFFSET_HOURS = 8


def calendar_date(ts: Column) -> Column:
    """Calendar date of a wall-clock timestamp."""
    return ts.cast("date")


def week_start(d: Column) -> Column:
    """Monday on or before a date."""
    return F.trunc(d, "week")


def month_start(d: Column) -> Column:
    """First day of a date's month."""
    return F.trunc(d, "month")


def period_start(grain: str, d: Column) -> Column:
    """Start date of the day, week or month holding a date."""
    if grain == "day":
        return d
    if grain == "week":
        return week_start(d)
    if grain == "month":
        return month_start(d)
    raise ValueError(f"unknown grain {grain!r}")


def hour_start(ts: Column) -> Column:
    """The whole hour holding a wall-clock timestamp.

    Built from its fields rather than ``date_trunc``, which goes through the
    session time zone and moves hours that zone skips.
    """
    return F.make_timestamp_ntz(
        F.year(ts), F.month(ts), F.dayofmonth(ts), F.hour(ts), F.lit(0), F.lit(0)
    )


def display_time(ts: Column, offset_hours: int = DISPLAY_OFFSET_HOURS) -> Column:
    """A stored UTC wall clock shown at a fixed offset, with no daylight saving."""
    return ts + F.make_dt_interval(F.lit(0), F.lit(offset_hours))


def is_number(x: Column) -> Column:
    """True for a temperature that is neither null nor NaN."""
    return x.isNotNull() & ~F.isnan(x)


def wall_clock_literal(value) -> Column:
    """A Python date or naive datetime as a TIMESTAMP_NTZ literal.

    Built from text, so neither the Python process's nor the session's time
    zone shifts it (a datetime literal would be read as a zoned instant).
    """
    if not isinstance(value, dt.datetime):
        value = dt.datetime.combine(value, dt.time())
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")


def months_together(rows: DataFrame) -> DataFrame:
    """The same rows, with those of one month in as few tasks as their size allows."""
    return rows.withColumn("month", F.trunc("datetime", "month")).hint("rebalance", "month").drop("month")
