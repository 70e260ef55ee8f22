"""Flattening, keys and validation of the three feeds on hand-written payloads."""

from __future__ import annotations

import datetime as dt

import pytest

from tests.payload_rows import OM, POLL1_AT, POLL1_IDS, TM, WA, frame, golden_rows, payload
from thermoflow.sources import feeds


def test_poll_one_rows_and_keys(spark):
    rows = feeds.union_feeds(frame(spark, golden_rows()[:3])).collect()
    got = {r.id: (r.datetime, r.temperature, r.source) for r in rows}
    assert got == POLL1_IDS
    assert all(r.created_at == POLL1_AT and r.area == "Jakarta" for r in rows)


def test_repeated_payload_counts_once(spark):
    rows = feeds.ingest_parallel_arrays(frame(spark, golden_rows())).collect()
    assert sorted((r.payload_id, r.position) for r in rows) == [
        (1, 0), (1, 1), (1, 2), (4, 0), (4, 1)
    ]


def test_batch_rows_equal_union_of_feeds(spark):
    df = frame(spark, golden_rows())
    a = feeds.union_feeds(df).collect()
    b = feeds.batch_rows(df).select(*feeds.FLAT_COLUMNS).collect()
    assert sorted(a) == sorted(b)


BAD = [
    (payload(10, 9, "Dark Sky", {"x": 1}, POLL1_AT), "unknown_source"),
    (payload(11, 9, OM, {"hourly": {"time": [], "temperature_2m": []}}, POLL1_AT, area=None), "null_area"),
    (payload(12, 9, OM, "<html>502 Bad Gateway</html>", POLL1_AT), "not_json"),
    (payload(13, 9, OM, '{"hourly": {"time": ["2025-03-30T23:00"]', POLL1_AT), "not_json"),
    (payload(14, 9, OM, None, POLL1_AT), "not_json"),
    (payload(15, 9, TM, {"code": 429001, "message": "rate limited"}, POLL1_AT), "missing_field"),
    (payload(16, 9, WA, {"forecast": {"forecastday": [{"date": "2025-03-30"}]}}, POLL1_AT), "missing_field"),
    (payload(17, 9, WA, {"forecast": {"forecastday": []}}, POLL1_AT), "empty_array"),
    (payload(18, 9, TM, {"data": {"timelines": [{"intervals": []}]}}, POLL1_AT), "empty_array"),
    (payload(19, 9, OM, {"hourly": {"time": ["2025-03-30T23:00"], "temperature_2m": [1, 2]}}, POLL1_AT), "length_mismatch"),
    (payload(20, 9, OM, {"hourly": {"time": ["yesterday"], "temperature_2m": [1]}}, POLL1_AT), "bad_time"),
    (payload(21, 9, OM, {"hourly": {"time": ["2025-03-30T23:00"], "temperature_2m": ["1.5"]}}, POLL1_AT), "bad_value"),
    (payload(22, 9, WA, {"forecast": {"forecastday": [{"hour": []}]}}, POLL1_AT), None),
    (payload(23, 9, OM, {"hourly": {"time": ["2025-03-30 23:00:30.5"], "temperature_2m": [None]}}, POLL1_AT), None),
    (payload(24, 9, TM, {"data": {"timelines": [{"intervals": [
        {"startTime": "2025-03-31T17:00:00+08:00", "values": {"temperature": 1}}]}]}}, POLL1_AT), None),
]


@pytest.mark.parametrize("row,reason", BAD, ids=[str(b[0][0]) for b in BAD])
def test_reject_reasons(spark, row, reason):
    got = feeds.validate_payloads(frame(spark, [row])).collect()
    assert [r.reason for r in got] == [reason]


def test_fraction_and_zone_spellings(spark):
    rows = feeds.union_feeds(frame(spark, [BAD[13][0], BAD[14][0]])).collect()
    by_source = {r.source: r for r in rows}
    assert by_source[OM].datetime == dt.datetime(2025, 3, 30, 23, 0, 30, 500000)
    assert by_source[OM].temperature is None
    assert by_source[TM].datetime == dt.datetime(2025, 3, 31, 17)
    import hashlib

    text = "2025-03-30 23:00:30.500000Jakarta" + OM
    assert by_source[OM].id == hashlib.md5(text.encode()).hexdigest()


def test_empty_hour_list_adds_no_rows(spark):
    assert feeds.union_feeds(frame(spark, [BAD[12][0]])).count() == 0
