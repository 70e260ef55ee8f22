"""UTC times, forecast errors, migration, and loads that start from requests. All rows are made up."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from tests.payload_rows import OM, POLL1_AT, TM, WA, frame, payload, write_tables
from thermoflow import jobs, schemas
from thermoflow.functions.timekeys import record_id, to_utc
from thermoflow.operators import forecasts, keyfilter, loads
from thermoflow.sources import feeds, landing


def test_utc_across_clock_changes(spark):
    cases = [
        ("2025-03-30T01:30", "Europe/Berlin", "2025-03-30 00:30"),
        ("2025-03-30T02:30", "Europe/Berlin", "2025-03-30 01:30"),  # skipped: the offset before
        ("2025-10-26T02:30", "Europe/Berlin", "2025-10-26 00:30"),  # twice: the earlier one
        ("2025-10-26T03:30", "Europe/Berlin", "2025-10-26 02:30"),
        ("2025-11-02 01:30", "America/New_York", "2025-11-02 05:30"),
        ("2025-07-01T12:00", None, "2025-07-01 12:00"),
        ("2025-07-01T12:00", "Mars/Olympus", "2025-07-01 12:00"),
        ("2025-07-01T12:00", "localtime", "2025-07-01 12:00"),
        ("2025-07-01T12:00:00Z", "Asia/Tokyo", "2025-07-01 12:00"),
        ("2025-07-01T12:00:00-03:30", "Asia/Tokyo", "2025-07-01 15:30"),
        ("2025-07-01T01:00:00+05:45", None, "2025-06-30 19:15"),
    ]
    df = spark.createDataFrame(cases, "text string, zone string, expected string")
    clock = F.regexp_replace(F.substring("text", 1, 16), "T", " ").cast("timestamp_ntz")
    for r in df.select("*", to_utc(F.col("text"), clock, F.col("zone")).alias("utc")).collect():
        assert r.utc == dt.datetime.fromisoformat(r.expected), r


def test_forecasts_are_compared_with_what_was_observed(spark):
    def hours(*pairs):
        return {"timezone": "UTC", "hourly": {"time": [t for t, _ in pairs], "temperature_2m": [x for _, x in pairs]}}

    seen = {"location": {"tz_id": "Asia/Jakarta"}, "forecast": {"forecastday": [{"hour": [
        {"time": "2025-04-01 09:00", "temp_c": 20.0}, {"time": "2025-04-02 09:00", "temp_c": None}]}]}}
    rows = [
        # 02:00 UTC is 09:00 in Jakarta: 26 hours ahead once, and one hour ahead once.
        payload(1, 1, OM, hours(("2025-04-01T02:00", 23.0), ("2025-04-02T02:00", 1.0), ("2025-03-30T02:00", 5.0)), POLL1_AT),
        payload(2, 2, OM, hours(("2025-04-01T02:00", 19.0), ("2025-04-01T02:00", 19.5)), dt.datetime(2025, 4, 1, 1)),
        payload(3, 3, WA, seen, dt.datetime(2025, 4, 3)),
    ]
    validated = feeds.validated_payloads(frame(spark, rows), with_polls=True)
    found = forecasts.forecast_error_by_lead(feeds.utc_rows(validated, keep=["poll_time"]))
    assert sorted(map(tuple, found.collect())) == [(OM, 0, 2, -0.75, 0.75), (OM, 1, 1, 3.0, 3.0)]


def test_migration_merges_old_keys_once(spark):
    at, first = dt.datetime(2025, 1, 1, 5), dt.datetime(2025, 1, 2)
    rows = [("old", at, float("nan"), "a", OM, first), ("older", at, 3.0, "a", OM, first), ("x", at, 4.0, "b", OM, first)]
    stored = spark.createDataFrame(rows, schemas.OBSERVATIONS)
    right = stored.select(record_id(F.col("datetime"), F.lit("a"), F.lit(OM)).alias("id"), "datetime", F.lit(9.0).alias("temperature"), F.lit("a").alias("area"), "source", F.lit(first + dt.timedelta(1)).cast("timestamp_ntz").alias("created_at")).limit(1)
    migrated = loads.migrate_rows(stored.unionByName(right)).select(*schemas.OBS_COLUMNS)
    assert sorted((r.area, r.temperature) for r in migrated.collect()) == [("a", None), ("b", 4.0)]
    assert sorted(loads.migrate_rows(migrated).select(*schemas.OBS_COLUMNS).collect()) == sorted(migrated.collect())


def test_only_stored_keys_that_may_match_are_kept(spark):
    stored, batch = spark.range(100_000), spark.range(99_000, 101_000)
    kept = {r.id for r in keyfilter.may_match(stored, batch, "id").collect()}
    assert kept >= set(range(99_000, 100_000)) and len(kept) < 1_200
    assert keyfilter.may_match(stored, batch.limit(0), "id").count() == 0


def test_keys_are_sent_but_never_land(spark):
    places = spark.createDataFrame([("a", 1.0, 2.0, None)], schemas.LOCATIONS)
    requests = landing.with_ids(landing.lookback_requests(places, dt.date(2025, 4, 1)), "run")

    def refuse(row):  # stands in for a provider; the key is made up
        raise ValueError(landing.request_url(row, {WA: "made-up-key", TM: "made-up-key"}))

    landed = landing.feed_scan(requests, refuse, secrets=("made-up-key",)).collect()
    assert len({r.payload_id for r in landed}) == 9 and len({r.poll_id for r in landed}) == 1
    assert sum("key=***" in r.error for r in landed) == 8 and not any("made-up" in r.error for r in landed)


def test_requests_are_answered_and_loaded(spark):
    day = dt.date(2025, 3, 30)
    history = {"forecast": {"forecastday": [{"hour": [{"time": f"2025-03-30 {h:02}:00", "temp_c": h} for h in range(24)]}]}}
    week = [payload(n, 1, WA, history, POLL1_AT, request_date=day - dt.timedelta(n)) for n in range(7)]
    recorded = [
        *week,
        payload(10, 1, OM, {"hourly": {"time": ["2025-03-30T01:00"], "temperature_2m": [1.0]}}, POLL1_AT),
        payload(11, 1, TM, {"data": {"timelines": [{"intervals": [{"startTime": "2025-03-30T01:00:00Z", "values": {"temperature": 2}}]}]}}, POLL1_AT),
        payload(12, 2, OM, {"hourly": {"time": ["2025-03-30T01:00"], "temperature_2m": [1.0]}}, POLL1_AT, area="elsewhere"),
    ]
    stored = [("k", dt.datetime(2025, 3, 29, 5), 1.0, "Jakarta", WA, POLL1_AT), ("m", dt.datetime(2025, 3, 31), 1.0, "b", OM, POLL1_AT)]
    root = write_tables(spark, recorded, stored, [("Jakarta", 1.0, 2.0, None), ("elsewhere", 3.0, 4.0, None), ("new", 5.0, 6.0, None)])
    # Every history answer repeats the hours of one day, so the poll of Jakarta fails; the other lacks answers.
    assert jobs.fetch_and_load(spark, root).count() == 0
    found = sorted(map(tuple, jobs.backfill_history_gaps(spark, root).where("area = 'Jakarta'").collect()))
    assert found == [
        ("Jakarta", dt.date(2025, 3, 29), 1, "loaded", 1),
        ("Jakarta", dt.date(2025, 3, 30), 0, "loaded", 24),
        ("Jakarta", dt.date(2025, 3, 31), 0, "no_answer", 0),
    ]
