"""Request planning, time spellings, quarantine stream and late-data marts."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from thermoflow import jobs
from thermoflow.operators import marts
from thermoflow.sources import feeds, landing
from thermoflow.sources.tables import read_table


def test_lookback_requests_nine_per_place(spark, tables_dir):
    loc = read_table(spark, tables_dir, "locations")
    as_of = dt.date(2025, 3, 31)
    req = landing.lookback_requests(loc, as_of).collect()
    places = {tuple(r) for r in loc.collect()}
    assert len(req) == 9 * len(places)
    history = sorted({r.request_date for r in req if r.source == "WeatherAPI.com"})
    assert history == [as_of - dt.timedelta(days=d) for d in range(7, 0, -1)]
    assert all(r.request_date is None for r in req if r.source != "WeatherAPI.com")


def test_normalize_timestamps_is_zone_free(spark, tables_dir):
    rows = jobs.normalize_timestamps(spark, tables_dir).collect()
    assert len({(r.source, r.time_text) for r in rows}) == len(rows)
    for r in rows:
        text = r.time_text.replace("T", " ")
        for suffix in ("Z",):
            text = text.removesuffix(suffix)
        if len(text) > 19 and text[-6] in "+-":
            text = text[:-6]
        if len(text) == 16:
            text += ":00"
        assert r.datetime == dt.datetime.fromisoformat(text), r


def test_stream_quarantine_equals_rejected_payloads(spark, data_root):
    tables = f"{data_root}/odd"
    got = {(r.payload_id, r.reason) for r in jobs.stream_quarantine(spark, tables).collect()}
    want = {
        (r.payload_id, r.reason)
        for r in feeds.validate_payloads(read_table(spark, tables, "payloads"))
        .where(F.col("reason").isNotNull())
        .collect()
    }
    assert got == want and got


def test_late_data_refresh_equals_marts_over_loaded_raw(spark, tables_dir):
    after = {
        (r.grain, r.period_start, r.area): r.avg_temperature
        for r in jobs.late_data_refresh(spark, tables_dir).collect()
    }
    raw = jobs.hourly_load(spark, tables_dir)
    want = {
        (r.grain, r.period_start, r.area): r.avg_temperature
        for r in marts.mart_grains(raw).collect()
    }
    assert after.keys() == want.keys()
    for k, v in want.items():
        a = after[k]
        assert (a is None and v is None) or (a != a and v != v) or abs(a - v) <= 1e-9 * max(1, abs(v))
    before = {
        (r.grain, r.period_start, r.area): r.avg_temperature
        for r in marts.mart_grains(read_table(spark, tables_dir, "readings")).collect()
    }

    def same(a, b):
        if a is None or b is None:
            return a is None and b is None
        return (a != a and b != b) or abs(a - b) <= 1e-9 * max(abs(a), abs(b))

    want_changed = {k for k, v in want.items() if k not in before or not same(before[k], v)}
    got_changed = {(c.grain, c.period_start, c.area) for c in jobs.changed_periods(spark, tables_dir).collect()}
    assert got_changed == want_changed
