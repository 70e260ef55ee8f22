"""Gap-free series, restated means, blended forecasts, salvaged hours and merged places. All rows are made up."""

from __future__ import annotations

import datetime as dt
import math
import random
from collections import defaultdict

from tests.payload_rows import OM, POLL1_AT, TM, WA, frame, payload, write_tables
from thermoflow import jobs, schemas
from thermoflow.operators import forecasts, marts, places, series
from thermoflow.plans import hourly
from thermoflow.plans.warehouse import Warehouse
from thermoflow.session import scratch_path
from thermoflow.sources import feeds

HOUR = dt.timedelta(hours=1)
NAN = float("nan")


def test_series_has_every_hour_once(spark):
    rng, start = random.Random(7), dt.datetime(2025, 3, 8, 22)  # clocks change in the session's zone that night
    rows = [("far", start, 1.0), ("far", start + 5000 * HOUR, 3.0), ("none", start, None), ("one", start + HOUR / 2, 4.0)]
    for area in "ab":
        rows += [(area, start + rng.randrange(200) * HOUR / 2, rng.choice([None, NAN, *range(20)])) for _ in range(60)]
    rows = [(a, t, None if x is None else float(x)) for a, t, x in rows]
    known = defaultdict(list)
    for area, at, x in rows:
        if x is not None and not math.isnan(x):
            known[area, at.replace(minute=0)].append(x)
    expected = {}
    for area in {a for a, _ in known}:
        hours = sorted(h for a, h in known if a == area)
        mean = {h: sum(known[area, h]) / len(known[area, h]) for h in hours}
        for h in hours:
            expected[area, h] = (mean[h], len(known[area, h]), 0)
        for a, b in zip(hours, hours[1:]):
            n = round((b - a) / HOUR)
            for i in range(1, n):
                expected[area, a + i * HOUR] = (mean[a] + (mean[b] - mean[a]) * i / n, 0, n - 1)
    readings = spark.createDataFrame(rows, "area string, datetime timestamp_ntz, temperature double")
    found = series.gap_free_series(readings).collect()
    assert len(found) == len(expected)
    for r in found:
        temperature, *others = expected[r.area, r.datetime]
        assert math.isclose(r.temperature, temperature) and [r.n_rows, r.gap_hours] == others
    assert series.gap_free_series(readings.limit(0)).count() == 0


def test_last_delivered_numbers_restate_means(spark):
    at, first = dt.datetime(2025, 4, 1, 5), dt.datetime(2025, 4, 1)
    stored = [(str(i), at + i * HOUR, x, "a", OM, first) for i, x in enumerate([1.0, 2.0, None, 4.0])]
    delivered = [  # id, created_at, payload_id, position, temperature
        ("0", first + HOUR, 1, 0, 7.0), ("0", first + HOUR, 2, 0, 8.0), ("0", first + HOUR, 2, 1, 9.0), ("0", first + 2 * HOUR, 3, 0, NAN),
        ("1", first, 1, 0, 50.0),  # not later than what is stored
        ("2", first + HOUR, 1, 0, 6.0), ("3", first + HOUR, 1, 0, 4.0), ("other", first + HOUR, 1, 0, 1.0),
    ]
    rows = spark.createDataFrame(delivered, "id string, created_at timestamp_ntz, payload_id long, position int, temperature double")
    found = marts.restate_marts(spark.createDataFrame(stored, schemas.OBSERVATIONS), rows)
    assert {r.grain: (r.stored_avg, r.restated_avg, r.n_restated) for r in found.collect()} == dict.fromkeys(
        ("day", "week", "month"), (7 / 3, 21 / 4, 2)
    )
    unchanged = marts.restate_marts(spark.createDataFrame([("0", at, NAN, "a", OM, first)], schemas.OBSERVATIONS), rows.limit(0)).first()
    assert unchanged.n_restated == 0 and math.isnan(unchanged.restated_avg)


def test_blend_learns_only_from_before(spark):
    cutoff, hours = dt.datetime(2025, 5, 1), 300
    flat = "payload_id long, position int, id string, datetime timestamp_ntz, temperature double, area string, source string, created_at timestamp_ntz, poll_id long, poll_time timestamp_ntz"

    def rows(number, source, made, first, value):
        return [(number, i, f"{source}{number}-{i}", first + i * HOUR / 60, float(value(i)), "a", source, made, number, made) for i in range(hours)]

    april, may = dt.datetime(2025, 4, 10), dt.datetime(2025, 5, 2)
    rng = random.Random(1)
    noise = [rng.uniform(-3, 3) for _ in range(2 * hours)]
    past = [  # one feed is 2 degrees too high, the other right on average, with far larger errors
        *rows(1, OM, april, april + HOUR, lambda i: 12 + noise[i] / 100), *rows(2, TM, april, april + HOUR, lambda i: 10 + noise[i + hours]),
        *rows(3, WA, april + 20 * HOUR, april + HOUR, lambda i: 10),
    ]
    new = [*rows(4, OM, may, may + HOUR, lambda i: 22), *rows(5, TM, may, may + HOUR, lambda i: 23 + i % 2)]
    new += rows(6, OM, may - HOUR, may + HOUR, lambda i: 99)  # an older forecast of the same hours
    later = rows(7, WA, may + 20 * HOUR, may + HOUR, lambda i: -50) + rows(8, WA, may, april + HOUR, lambda i: -50)

    def blended(some):
        found = forecasts.blend_forecasts(spark.createDataFrame(some, flat), cutoff).collect()
        return {r.datetime: (r.open_meteo, r.tomorrow_io, r.temperature) for r in found}

    found = blended(past + new)
    assert len(found) == hours and all(one == 22 and abs(both - 20) < 0.1 for one, _, both in found.values())
    assert blended(past + new + later) == found
    assert all(both == (one + other) / 2 for one, other, both in blended(new).values())
    only = blended([r for r in past + new if r[0] != 5])
    assert all(other is None and abs(both - 20) < 0.1 for _, other, both in only.values())


def hours_of(*pairs):
    return {"hourly": {"time": [t for t, _ in pairs], "temperature_2m": [x for _, x in pairs]}}


def test_good_hours_of_failed_polls_are_salvaged(spark):
    good, bad = ("2025-03-30T01:00", 1.0), ("2025-03-30T02:00", "2.0")
    landed = [
        payload(1, 1, OM, hours_of(good, bad, ("2025-02-30T01:00", 3.0), ("2025-03-30T04:00", None)), POLL1_AT),
        payload(2, 2, OM, {"hourly": {"time": ["2025-03-30T05:00"], "temperature_2m": []}}, POLL1_AT),
        payload(3, 3, OM, hours_of(("2025-03-30T06:00", 6.0)), POLL1_AT),  # loads as it is
    ]
    relayed = [payload(1, 1, OM, hours_of(("2025-03-30T01:00", 9.0), ("2025-03-30T06:00", 9.0), ("2025-03-30T07:00", 7.0)), POLL1_AT)] * 2
    root = write_tables(spark, landed, [], [], relayed_payloads=relayed)
    found = sorted((r.datetime.hour, r.temperature) for r in jobs.salvage_failed_polls(spark, root).collect())
    assert found == [(1, 1.0), (4, None), (7, 7.0)]


def test_rows_without_a_poll_load_once_and_reach_the_marts(spark):
    wh = Warehouse(spark, scratch_path(spark, "rows-warehouse"))
    hourly.hourly_load(wh, frame(spark, [payload(3, 3, OM, hours_of(("2025-03-30T06:00", 6.0)), POLL1_AT)]))
    more = feeds.sound_rows(feeds.validated_payloads(frame(spark, [payload(4, 4, OM, hours_of(("2025-03-30T07:00", 7.0), ("2025-03-30T06:00", 1.0)), POLL1_AT)])))
    assert [r.temperature for r in hourly.load_rows(wh, more).collect()] == [7.0]
    assert hourly.load_rows(wh, more).count() == 0
    hourly.complete_downstream(wh)
    assert {r.avg_temperature for r in wh.current_marts().collect()} == {6.5} and wh.read("fact").count() == 2


def test_spellings_of_a_place_become_one(spark):
    at, first = dt.datetime(2025, 1, 1, 5), dt.datetime(2025, 1, 2)
    spelled = ["Café", "Café", "CAFÉ ", "Cafe"]
    rows = [(f"k{i}", at + (i == 1) * HOUR, None if i == 2 else 1.0, a, OM, first - (i == 2) * HOUR) for i, a in enumerate(spelled)]
    stored = spark.createDataFrame(rows, schemas.OBSERVATIONS)
    names = places.place_names(stored)
    merged = places.merge_places(stored, names).select(*schemas.OBS_COLUMNS)
    # The other spelling's row is older, so it stays although it has no temperature.
    assert sorted((r.area, r.datetime.hour, r.temperature or 0) for r in merged.collect()) == [("Cafe", 5, 1.0), ("Café", 5, 0), ("Café", 6, 1.0)]
    again = places.merge_places(merged, places.place_names(merged)).select(*schemas.OBS_COLUMNS)
    assert set(again.collect()) == set(merged.collect())
    keys = spark.createDataFrame([(3, "Café"), (2, "CAFÉ "), (5, "Cafe"), (9, "unread "), (8, "Unread")], schemas.AREA_KEYS)
    assert set(map(tuple, places.merge_area_keys(keys, names).collect())) == {(2, "Café"), (5, "Cafe"), (8, "Unread")}
