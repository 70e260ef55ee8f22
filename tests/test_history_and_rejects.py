"""Means by load day, and the element at fault in rejected payloads."""

from __future__ import annotations

import datetime as dt
import math

from tests.payload_rows import OM, POLL1_AT, TM, WA, frame, payload
from thermoflow import jobs, schemas
from thermoflow.operators import marts
from thermoflow.sources import feeds


def test_mart_history_by_hand(spark):
    hour = dt.datetime(2025, 3, 31, 5)
    loads = [(1, 10.0), (1, None), (2, 20.0), (4, math.nan), (5, 1.0)]
    rows = [(str(i), hour, t, "Jakarta", OM, dt.datetime(2025, 4, day, 23, 59)) for i, (day, t) in enumerate(loads)]
    found = marts.mart_history(spark.createDataFrame(rows, schemas.OBSERVATIONS)).where("grain = 'week'").orderBy("load_date")
    assert [(r.load_date.day, str(r.avg_temperature), r.n_rows) for r in found.collect()] == [
        (1, "10.0", 2), (2, "15.0", 3), (4, "nan", 4), (5, "nan", 5)
    ]


def test_last_state_of_each_mean_is_the_current_one(spark, tables_dir):
    last = {}
    for r in jobs.mart_history(spark, tables_dir).orderBy("load_date").collect():
        last[r.grain, r.period_start, r.area] = r.avg_temperature
    current = {(r.grain, r.period_start, r.area): r.avg_temperature for r in jobs.refresh_marts(spark, tables_dir).collect()}
    assert last.keys() == current.keys()
    for key, mean in current.items():
        assert str(last[key]) == str(mean) or math.isclose(last[key], mean, rel_tol=1e-9, abs_tol=1e-9), key


def test_reject_detail_names_the_first_bad_element(spark):
    # Garbled on purpose for this test.
    hours = {"forecast": {"forecastday": [{"hour": [{"time": "2025-03-30 22:00", "temp_c": None}, {"time": "2025-03-30 23:00", "temp_c": "7"}, {"time": "2025-02-30 00:00", "temp_c": 1}]}]}}
    steps = {"data": {"timelines": [{"intervals": [{"startTime": 5, "values": {"temperature": True}}]}]}}
    uneven = {"hourly": {"time": ["2025-03-30"], "temperature_2m": []}}
    good = {"hourly": {"time": ["2025-03-30T01:00"], "temperature_2m": [1]}}
    rows = [payload(i, 1, s, b, POLL1_AT) for i, (s, b) in enumerate([(WA, hours), (TM, steps), (OM, uneven), (OM, good), (OM, None)])]
    found = feeds.reject_detail(frame(spark, rows + rows[:2])).orderBy("payload_id").collect()
    assert [(r.payload_id, r.reason, r.position, r.failed_check) for r in found] == [
        (0, "bad_time", 1, "bad_value"), (1, "bad_time", 0, "bad_time"), (2, "length_mismatch", None, None), (4, "not_json", None, None)
    ]


def test_reject_detail_agrees_with_validation(spark, data_root):
    tables = f"{data_root}/odd"
    found = jobs.poll_reject_detail(spark, tables).where("landing = 'payloads'").collect()
    rejected = jobs.validate_payloads(spark, tables).where("reason is not null").collect()
    assert sorted((r.payload_id, r.reason) for r in found) == sorted((r.payload_id, r.reason) for r in rejected)
    assert all((r.position is not None) == (r.reason in ("bad_time", "bad_value")) for r in found)
