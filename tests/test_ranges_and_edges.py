"""Chosen ranges, and values at the edge of what comparisons cover."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from thermoflow import jobs
from thermoflow.functions.text import fold_area
from thermoflow.operators import marts


def test_ranges_are_the_callers(spark, tables_dir):
    first = jobs.time_range_filter(spark, tables_dir).agg(F.min("datetime")).first()[0]
    day = (first + dt.timedelta(days=2)).date()
    lo = dt.datetime.combine(day, dt.time())
    found = jobs.time_range_filter(spark, tables_dir, lo, lo + dt.timedelta(days=1))
    assert {r[0].date() for r in found.select("datetime").collect()} <= {day}
    requests = jobs.missing_history_requests(spark, tables_dir, day, day)
    assert {r.request_date for r in requests.collect()} <= {day}
    days = jobs.refresh_marts_range(spark, tables_dir).where("grain = 'day'").agg(F.max("period_start")).first()[0]
    assert days <= first.date() + dt.timedelta(days=6)


def test_a_mean_that_becomes_nan_has_changed(spark):
    df = spark.createDataFrame([(1.0, float("nan")), (float("nan"), float("nan")), (2.0, 2.0)], "a double, b double")
    assert [r[0] for r in df.select(marts._same(F.col("a"), F.col("b"))).collect()] == [False, True, True]


def test_no_break_space_is_white_space(spark):
    df = spark.createDataFrame([(" Zürich  ",)], "area string")
    assert df.select(fold_area(F.col("area"))).first()[0] == "zürich"
