"""Bulk reading of provider bodies, and rows kept together by day. All payloads are made up for the tests."""

from __future__ import annotations

import datetime as dt
import json

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from thermoflow import schemas
from thermoflow.sources import feeds
from thermoflow.sources.bodies import read_bodies

NOON = dt.datetime(2025, 3, 1, 12)


def open_meteo(times: list, temperatures: list) -> str:
    return json.dumps({"timezone": "Asia/Tokyo", "hourly": {"time": times, "temperature_2m": temperatures}})


def test_sound_bodies_are_read_in_bulk():
    hours = [{"time": "2025-03-01 12:00", "temp_c": 3}]
    steps = [{"startTime": "2025-03-01T12:00:00+07:00", "values": {"temperature": None}}]
    bodies = [
        open_meteo(["2025-03-01T12:00"], [2.5]),
        json.dumps({"location": {"tz_id": "Asia/Tokyo"}, "forecast": {"forecastday": [{"hour": hours}]}}),
        json.dumps({"data": {"timelines": [{"intervals": steps}]}}),
    ]
    found = read_bodies(pa.array(schemas.SOURCES), pa.array(bodies)).to_pylist()
    assert [f["zone"] for f in found] == ["Asia/Tokyo", "Asia/Tokyo", None]
    assert [(e["datetime"], e["temperature"]) for f in found for e in f["elements"]] == [(NOON, 2.5), (NOON, 3.0), (NOON, None)]


@pytest.mark.parametrize(
    "body",
    [
        None,
        "",
        "[]",
        open_meteo(["2025-02-30T12:00"], [1]),
        open_meteo(["2025-03-01"], [1]),
        open_meteo([7], [1]),
        open_meteo(["2025-03-01T12:00"], [True]),
        open_meteo(["2025-03-01T12:00", "2025-03-01T13:00"], [1.5, "1"]),
        open_meteo(["2025-03-01T12:00"], [float("nan")]),
        open_meteo(["2025-03-01T12:00"], []),
        open_meteo([], []),
        '{"hourly": {}, "hourly": {"time": ["2025-03-01T12:00"], "temperature_2m": [1]}}',
    ],
)
def test_unusual_bodies_are_left_to_the_exact_rules(body):
    sound = open_meteo(["2025-03-01T12:00"], [1])
    found = read_bodies(pa.array([schemas.OPEN_METEO] * 3), pa.array([sound, body, sound])).to_pylist()
    assert [f["elements"] and len(f["elements"]) for f in found] == [1, None, 1]


def test_rows_by_day_are_the_flattened_rows(spark):
    # The hours are out of order, and one day comes back after another.
    times = ["2025-03-01T23:00", "2025-03-02T00:00", "2025-03-01T22:00", "2025-03-02T00:00"]
    payload = (1, 1, "a", schemas.OPEN_METEO, None, NOON, NOON, open_meteo(times, [1, 2, None, 4]))
    validated = feeds.validated_payloads(spark.createDataFrame([payload], schemas.PAYLOADS))
    columns = ["payload_id", "poll_id", "position", "datetime", "temperature", "area", "source", "created_at"]
    by_day = feeds.flatten_by_day(validated)
    assert sorted(by_day.select(columns).collect(), key=lambda r: r.position) == feeds.flatten(validated).select(columns).orderBy("position").collect()
    assert by_day.where(F.col("day") != F.col("datetime").cast("date")).isEmpty()


def test_rows_by_day_are_grouped_without_another_shuffle(spark):
    validated = feeds.validated_payloads(spark.createDataFrame([], schemas.PAYLOADS))
    counted = feeds.flatten_by_day(validated).groupBy(*feeds.HOUR_KEY).count()
    plan = counted._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 2  # of bodies by poll, of parts by day


def test_times_stay_as_they_are_when_payloads_are_moved(spark):
    hours = [f"2025-03-01T{h:02}:00" for h in (21, 22, 23)] + ["2025-03-02T00:00"]
    arrays = [hours, hours[:1], hours[::-1], [*hours, hours[0]], ["2025-03-01T12:30", "2025-03-01T13:31"]]
    rows = [(i, 1, "a", schemas.OPEN_METEO, None, NOON, NOON, open_meteo(times, [1] * len(times))) for i, times in enumerate(arrays)]
    validated = feeds.validated_payloads(spark.createDataFrame(rows, schemas.PAYLOADS), shape=feeds.bare)
    given = {(i, place, dt.datetime.fromisoformat(t)) for i, times in enumerate(arrays) for place, t in enumerate(times)}
    for found in (feeds.flatten(validated), feeds.flatten_by_day(validated)):
        assert {(r.payload_id, r.position, r.datetime) for r in found.collect()} == given and found.count() == len(given)


def test_few_bytes_are_moved_for_hourly_times(spark):
    times = [(NOON + dt.timedelta(hours=h)).isoformat() for h in range(48)]
    row = (1, 1, "a", schemas.OPEN_METEO, None, NOON, NOON, open_meteo(times, [1] * 48))
    parts = feeds.day_parts(feeds.validated_payloads(spark.createDataFrame([row], schemas.PAYLOADS), shape=feeds.bare))
    assert [r.times for r in parts.collect()] == [None] * 3
