"""Mean-temperature marts per area: day, Monday-start week and month.

Means pool raw rows: every row weighs one whatever its source, a week is the
mean of its rows rather than of its days, nulls are skipped and a NaN makes
the mean NaN. All three grains come from one scan: each reading is expanded
to its three ``(grain, period_start)`` keys and a single hash aggregation
(partial on the map side, so the shuffle carries one row per group and task)
computes every mean exactly, without re-averaging averages.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from thermoflow.functions.calendar import (
    GRAINS,
    calendar_date,
    is_number,
    month_start,
    period_start,
    wall_clock_literal,
    week_start,
)
from thermoflow.functions.timekeys import record_id
from thermoflow.sources.feeds import HOUR_KEY

MART_COLUMNS = ["grain", "period_start", "area", "avg_temperature"]
# What a mean is made of: the sum of its numbers, how many values it has, and how
# many of them are NaN. These add up, so new rows change a mean without the old ones.
STATE_COLUMNS = ["total", "n_values", "n_nan"]

# Period column name of each grain in the published single-grain marts.
PERIOD_COLUMN = {"day": "date", "week": "week_start", "month": "month_start"}


def _periods(d: Column) -> Column:
    return F.array(
        *[
            F.struct(F.lit(g).alias("grain"), period_start(g, d).alias("period_start"))
            for g in GRAINS
        ]
    )


def mart_state(readings: DataFrame) -> DataFrame:
    """All three marts stacked, each mean with the sums that it is made of."""
    temperature = F.col("temperature")
    parts = (
        readings.select("area", "temperature", F.inline(_periods(calendar_date(F.col("datetime")))))
        .groupBy("grain", "period_start", "area")
        .agg(
            F.sum(F.when(~F.isnan(temperature), temperature)).alias("total"),
            F.count("temperature").alias("n_values"),
            F.count_if(F.isnan(temperature)).alias("n_nan"),
        )
    )
    return _with_means(parts)


def _with_means(parts: DataFrame) -> DataFrame:
    mean = F.when(F.col("n_nan") > 0, F.lit(float("nan"))).when(F.col("n_values") > 0, F.col("total") / F.col("n_values"))
    return parts.select("grain", "period_start", "area", mean.alias("avg_temperature"), *STATE_COLUMNS)


def add_states(current: DataFrame, added: DataFrame) -> DataFrame:
    """The state of marts after rows were added, from the states of both parts."""
    both = current.unionByName(added).groupBy("grain", "period_start", "area")
    return _with_means(both.agg(*(F.sum(c).alias(c) for c in STATE_COLUMNS)))


def mart_grains(readings: DataFrame) -> DataFrame:
    """All three marts stacked: one row per ``(grain, period_start, area)``."""
    return mart_state(readings).select(*MART_COLUMNS)


def mart_history(readings: DataFrame) -> DataFrame:
    """Every mean as it stood after each day on which its period gained rows.

    Rows are summed by day of load first, so that a period's running totals
    cover one row a load day.
    """
    loaded = readings.select(
        "area", "temperature", F.col("created_at").cast("date").alias("load_date"), F.inline(_periods(calendar_date(F.col("datetime"))))
    )
    daily = loaded.groupBy("grain", "period_start", "area", "load_date").agg(
        F.count("*").alias("rows"), F.count("temperature").alias("values"), F.sum("temperature").alias("total")
    )
    upto = Window.partitionBy("grain", "period_start", "area").orderBy("load_date").rowsBetween(Window.unboundedPreceding, 0)
    values = F.sum("values").over(upto)
    return daily.select(
        "grain",
        "period_start",
        "area",
        "load_date",
        F.when(values > 0, F.sum("total").over(upto) / values).alias("avg_temperature"),
        F.sum("rows").over(upto).alias("n_rows"),
    )


def single_grain(readings: DataFrame, grain: str) -> DataFrame:
    """One mart in its published shape: period column, mean, area."""
    d = calendar_date(F.col("datetime"))
    return (
        readings.groupBy(period_start(grain, d).alias(PERIOD_COLUMN[grain]), "area")
        .agg(F.avg("temperature").alias("avg_temperature"))
        .select(PERIOD_COLUMN[grain], "avg_temperature", "area")
    )


def mart_daily(readings: DataFrame) -> DataFrame:
    return single_grain(readings, "day")


def mart_weekly(readings: DataFrame) -> DataFrame:
    return single_grain(readings, "week")


def mart_monthly(readings: DataFrame) -> DataFrame:
    return single_grain(readings, "month")


def split_grains(marts: DataFrame) -> dict[str, DataFrame]:
    """The stacked marts as three published tables keyed by grain."""
    return {
        g: marts.where(F.col("grain") == g).select(
            F.col("period_start").alias(PERIOD_COLUMN[g]), "avg_temperature", "area"
        )
        for g in GRAINS
    }


def touched_bounds(start: dt.date, end: dt.date) -> tuple[dt.date, dt.date]:
    """First and last date of all days, weeks and months touching ``[start, end]``."""
    lo = min(start - dt.timedelta(days=start.weekday()), start.replace(day=1))
    week_end = end + dt.timedelta(days=6 - end.weekday())
    nxt = (end.replace(day=28) + dt.timedelta(days=4)).replace(day=1)
    month_end = nxt - dt.timedelta(days=1)
    return lo, max(week_end, month_end)


def refresh_marts_range(readings: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """Marts, with their state, of only the periods that share a date with ``[start, end]``.

    The scan reads just the dates of those whole periods: the time-range
    filter reaches the Parquet reader, so a partial refresh costs a few
    weeks of data rather than all history.
    """
    if start > end:
        return mart_state(readings.limit(0))
    lo, hi = touched_bounds(start, end)
    scoped = readings.where(
        (F.col("datetime") >= wall_clock_literal(lo))
        & (
            F.col("datetime")
            < wall_clock_literal(hi + dt.timedelta(days=1))
        )
    )
    return mart_state(scoped).where(touched(start, end))


def touched(start: dt.date, end: dt.date) -> Column:
    """True for a mart row whose period shares a date with ``[start, end]``."""
    s, e = F.lit(start), F.lit(end)
    ps = F.col("period_start")
    return (
        ((F.col("grain") == "day") & ps.between(s, e))
        | ((F.col("grain") == "week") & ps.between(week_start(s), week_start(e)))
        | ((F.col("grain") == "month") & ps.between(month_start(s), month_start(e)))
    )


def replace_periods(current: DataFrame, fresh: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """Published marts with the periods touching ``[start, end]`` replaced by ``fresh``."""
    return current.where(~touched(start, end)).unionByName(fresh)


def _same(a: Column, b: Column) -> Column:
    """Equal within 1e-9 relative; null equals null and NaN equals NaN."""
    both_nan = F.isnan(a) & F.isnan(b)
    # NaN sorts as equal to itself, so a number and a NaN would seem close.
    close = ~F.isnan(a) & ~F.isnan(b) & (F.abs(a - b) <= F.lit(1e-9) * F.greatest(F.abs(a), F.abs(b)))
    return (a.isNull() & b.isNull()) | (a.isNotNull() & b.isNotNull() & (both_nan | (a == b) | close))


def changed_periods(before: DataFrame, after: DataFrame) -> DataFrame:
    """Periods that are new after a load or whose mean changed."""
    keys = ["grain", "period_start", "area"]
    b = before.select(*keys, F.col("avg_temperature").alias("old_avg"))
    a = after.select(*keys, F.col("avg_temperature").alias("new_avg"), F.lit(True).alias("_in"))
    j = a.join(b.withColumn("_was", F.lit(True)), keys, "left")
    return j.where(F.col("_was").isNull() | ~_same(F.col("old_avg"), F.col("new_avg"))).select(
        *keys, "old_avg", "new_avg"
    )


def restate_marts(raw: DataFrame, delivered: DataFrame) -> DataFrame:
    """What each mean would be if the last value delivered for an hour counted, not the first.

    ``delivered`` are the flattened rows of all accepted payloads; those of
    ``feeds.flatten_by_day`` are grouped where they are. Copies change nothing. A stored
    value is restated by the latest number delivered under its id after it was stored.
    ``n_restated`` counts the values of a period that differ by that.
    """
    last = F.max(F.struct("created_at", "payload_id", "position", "temperature"))
    by_day = "day" in delivered.columns
    latest = delivered.where(is_number(F.col("temperature"))).groupBy(*(HOUR_KEY if by_day else ["id"])).agg(last.alias("last"))
    key = record_id(F.col("datetime"), F.col("area"), F.col("source")) if by_day else F.col("id")
    latest = latest.select(key.alias("id"), F.struct("last.created_at", "last.temperature").alias("last"))
    later = F.col("last.created_at") > F.col("created_at")
    values = raw.join(latest, "id", "left").select(
        "area",
        F.col("temperature").alias("stored"),
        F.when(later, F.col("last.temperature")).otherwise(F.col("temperature")).alias("restated"),
        F.inline(_periods(calendar_date(F.col("datetime")))),
    )
    return values.groupBy("grain", "period_start", "area").agg(
        F.avg("stored").alias("stored_avg"),
        F.avg("restated").alias("restated_avg"),
        F.count_if(~F.col("stored").eqNullSafe(F.col("restated"))).alias("n_restated"),
    )


# Plain SQL stating what each single-grain mart returns, over a ``readings``
# table; used to test the DataFrame plans above.
MART_DAILY_SQL = """
SELECT CAST(datetime AS DATE) AS date, avg(temperature) AS avg_temperature, area
FROM readings
GROUP BY 1, area
"""

MART_WEEKLY_SQL = """
SELECT CAST(date_trunc('week', CAST(datetime AS DATE)) AS DATE) AS week_start,
       avg(temperature) AS avg_temperature, area
FROM readings
GROUP BY 1, area
"""

MART_MONTHLY_SQL = """
SELECT CAST(date_trunc('month', CAST(datetime AS DATE)) AS DATE) AS month_start,
       avg(temperature) AS avg_temperature, area
FROM readings
GROUP BY 1, area
"""

REFRESH_MARTS_SQL = """
SELECT 'day' AS grain, CAST(datetime AS DATE) AS period_start, area,
       avg(temperature) AS avg_temperature
FROM readings GROUP BY 2, area
UNION ALL
SELECT 'week', CAST(date_trunc('week', CAST(datetime AS DATE)) AS DATE), area, avg(temperature)
FROM readings GROUP BY 2, area
UNION ALL
SELECT 'month', CAST(date_trunc('month', CAST(datetime AS DATE)) AS DATE), area, avg(temperature)
FROM readings GROUP BY 2, area
"""

# The periods touching the first seven days of the stored series, the range
# the partial-refresh job uses by default.
REFRESH_MARTS_RANGE_SQL = """
WITH marts AS (""" + REFRESH_MARTS_SQL + """),
bounds AS (
    SELECT CAST(min(datetime) AS DATE) AS s,
           CAST(min(datetime) + INTERVAL 6 DAY AS DATE) AS e FROM readings
)
SELECT m.* FROM marts m, bounds b
WHERE (m.grain = 'day' AND m.period_start BETWEEN b.s AND b.e)
   OR (m.grain = 'week' AND m.period_start BETWEEN CAST(date_trunc('week', b.s) AS DATE)
                                               AND CAST(date_trunc('week', b.e) AS DATE))
   OR (m.grain = 'month' AND m.period_start BETWEEN CAST(date_trunc('month', b.s) AS DATE)
                                                AND CAST(date_trunc('month', b.e) AS DATE))
"""
