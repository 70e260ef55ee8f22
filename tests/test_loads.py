"""Loads: first write wins, failed polls add nothing, reruns add nothing, streams equal batches."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from tests.payload_rows import OM, OM_1, POLL1_AT, POLL2_AT, frame, golden_rows, payload
from thermoflow.functions.timekeys import record_id
from thermoflow.operators import marts, polls
from thermoflow.plans import hourly
from thermoflow.plans.warehouse import TABLES, Warehouse
from thermoflow.session import scratch_path


def empty_warehouse(spark):
    return Warehouse(spark, scratch_path(spark, "test-warehouse"))


def test_first_write_wins_and_rerun_adds_nothing(spark):
    wh = empty_warehouse(spark)
    df = frame(spark, golden_rows())
    raw = hourly.hourly_load(wh, df)
    by_id = {r.id: r for r in raw.collect()}
    # 7 keys from poll 1 and one new hour from poll 2; the revised hour keeps 27.0.
    assert len(by_id) == 8
    assert by_id["e76988f8194315db0337a4ff9ce66389"].temperature == 27.0
    again = hourly.hourly_load(wh, df)
    assert again.count() == 8
    assert wh.read("fact").count() == 8
    assert [tuple(r) for r in wh.read("dim_area").collect()] == [(1, "Jakarta")]
    marts = {(r.grain, str(r.period_start)): r.avg_temperature for r in wh.current_marts().collect()}
    assert marts[("day", "2025-03-30")] == (26.0 + 28.0 + 27.0) / 3
    assert marts[("week", "2025-03-24")] == (26.0 + 28.0 + 27.0) / 3
    assert marts[("month", "2025-04-01")] == (27.0 + 29.0 + 25.0) / 3


def test_late_responses_of_a_judged_poll_are_loaded(spark):
    wh = empty_warehouse(spark)
    rows = golden_rows()
    hourly.load_raw(wh, frame(spark, rows[:1]))
    assert wh.read("raw").count() == 3
    for _ in range(2):  # the second time, nothing is new
        hourly.load_raw(wh, frame(spark, rows[:3]))
        assert wh.read("raw").count() == 7
        out = sorted((o.poll_id, o.status, o.new_rows, o.known_rows) for o in wh.read("poll_outcomes").collect())
        assert out == [(1, "loaded", 3, 0), (1, "loaded", 4, 3)]


def test_new_key_twice_in_a_poll_fails_it(spark):
    wh = empty_warehouse(spark)
    body = {"hourly": {"time": ["2025-11-02T01:00", "2025-11-02T01:00"], "temperature_2m": [1.0, 2.0]}}
    rows = [payload(1, 7, OM, body, POLL1_AT)]
    hourly.load_raw(wh, frame(spark, rows))
    assert wh.read("raw").count() == 0
    out = wh.read("poll_outcomes").collect()
    assert [(o.status, o.reason, o.new_rows) for o in out] == [("failed", "duplicate_new_key", None)]


def test_stored_key_repeated_in_a_poll_is_skipped(spark):
    wh = empty_warehouse(spark)
    hourly.load_raw(wh, frame(spark, [payload(1, 1, OM, OM_1, POLL1_AT)]))
    body = {"hourly": {"time": ["2025-03-30T23:00", "2025-03-30T23:00", "2025-04-02T00:00"],
                       "temperature_2m": [1.0, 2.0, 3.0]}}
    later = POLL1_AT + dt.timedelta(hours=1)
    hourly.load_raw(wh, frame(spark, [payload(2, 2, OM, body, later)]))
    assert wh.read("raw").count() == 4
    out = {o.poll_id: (o.status, o.new_rows, o.known_rows) for o in wh.read("poll_outcomes").collect()}
    assert out[2] == ("loaded", 1, 2)


def test_rejected_payload_fails_its_poll(spark):
    wh = empty_warehouse(spark)
    rows = golden_rows()[:3] + [payload(9, 1, OM, "<html>oops</html>", POLL1_AT)]
    hourly.load_raw(wh, frame(spark, rows))
    assert wh.read("raw").count() == 0
    assert [o.reason for o in wh.read("poll_outcomes").collect()] == ["not_json"]
    assert [q.payload_id for q in wh.read("quarantine").collect()] == [9]


def test_resume_after_stop_completes_downstream(spark):
    wh = empty_warehouse(spark)
    hourly.load_raw(wh, frame(spark, golden_rows()))
    assert wh.read("fact").count() == 0
    hourly.hourly_load(wh, frame(spark, golden_rows()))
    assert wh.read("fact").count() == 8
    assert wh.current_marts().count() > 0


def _split_landing(spark, rows, parts):
    """Write payload rows, in landing order, into several files of a landing folder."""
    root = scratch_path(spark, "landing")
    size = -(-len(rows) // parts)
    for i in range(parts):
        chunk = rows[i * size:(i + 1) * size]
        if chunk:
            frame(spark, chunk).coalesce(1).write.parquet(f"{root}/part-{i:03d}")
    return root


def _state(wh):
    """The warehouse's tables as sorted text; means rounded, since their sums may run in any order."""
    means = wh.current_marts().withColumn("avg_temperature", F.round("avg_temperature", 9))
    tables = [wh.read("raw"), wh.read("fact"), wh.read("poll_outcomes").drop("run_at"), means]
    return [sorted(map(str, t.collect())) for t in tables]


def test_rerun_does_not_revive_a_failed_poll(spark):
    """The first poll fails on a repeated new key, which the second one then stores."""
    wh = empty_warehouse(spark)
    hours = ["2025-11-02T01:00", "2025-11-02T01:00", "2025-11-02T02:00"]
    failed = {"hourly": {"time": hours, "temperature_2m": [1.0, 2.0, 3.0]}}
    loaded = {"hourly": {"time": hours[:1], "temperature_2m": [4.0]}}
    later = POLL1_AT + dt.timedelta(hours=1)
    rejected = payload(3, 3, OM, "not json", later)
    df = frame(spark, [payload(1, 1, OM, failed, POLL1_AT), payload(2, 2, OM, loaded, later), rejected])

    def state():
        return [sorted(map(str, wh.read(t).collect())) for t in ("raw", "poll_outcomes", "quarantine")]

    hourly.load_raw(wh, df)
    before = state()
    assert list(map(len, before)) == [1, 3, 1]
    hourly.load_raw(wh, df)
    assert state() == before


def _stop_after(monkeypatch, writes):
    """Let a warehouse append ``writes`` times, then fail."""
    append, left = Warehouse.append, [writes]

    def stopping(self, name, df):
        if not left[0]:
            raise InterruptedError(name)
        left[0] -= 1
        append(self, name, df)

    monkeypatch.setattr(Warehouse, "append", stopping)


def test_a_stopped_load_is_finished_as_planned(spark, monkeypatch):
    """The first poll fails on a repeated new key, which the second one then stores."""
    hours = ["2025-11-02T01:00", "2025-11-02T01:00", "2025-11-02T02:00"]
    failed = {"hourly": {"time": hours, "temperature_2m": [1.0, 2.0, 3.0]}}
    loaded = {"hourly": {"time": hours[:1], "temperature_2m": [4.0]}}
    later, wh = POLL1_AT + dt.timedelta(hours=1), empty_warehouse(spark)
    df = frame(spark, [payload(1, 1, OM, failed, POLL1_AT), payload(2, 2, OM, loaded, later)])
    with monkeypatch.context() as patch:
        _stop_after(patch, 2)  # the record and the raw table are written, the outcomes aren't
        with pytest.raises(InterruptedError):
            hourly.load_raw(wh, df)
    assert [r.temperature for r in hourly.load_raw(wh, df).collect()] == [4.0]
    assert wh.read("raw").count() == 1
    assert sorted((o.poll_id, o.status) for o in wh.read("poll_outcomes").collect()) == [(1, "failed"), (2, "loaded")]


def test_a_load_may_stop_after_any_write(spark, monkeypatch):
    at = POLL1_AT
    made_up = {
        "raw": [("k1", at, 1.0, "a", OM, at), ("k2", at, None, "a", OM, at)],
        "quarantine": [(1, 1, "a", OM, at, at, "not_json", "x")],
        "poll_outcomes": [(1, at, "failed", "not_json", None, None, at), (2, at, "loaded", None, 2, 0, at)],
        "judged_payloads": [(1,), (2,)],
    }
    for writes in range(6):
        wh = empty_warehouse(spark)
        with monkeypatch.context() as patch:
            _stop_after(patch, writes)
            with pytest.raises(InterruptedError):
                hourly.record_load(wh, {n: spark.createDataFrame(rows, TABLES[n]) for n, rows in made_up.items()})
                hourly.finish_loads(wh, resumed=False)
        assert len(hourly.finish_loads(wh)) == (writes > 0)  # without a complete record, nothing was loaded
        for name, rows in made_up.items():
            assert sorted(map(tuple, wh.read(name).collect()), key=str) == (rows if writes else [])


def test_fact_and_marts_add_late_rows_without_reading_history(spark, monkeypatch):
    wh = empty_warehouse(spark)
    rows = golden_rows()
    hourly.hourly_load(wh, frame(spark, rows[:3]))
    late = {"hourly": {"time": ["2025-03-30T01:00", "2025-03-30T02:00"], "temperature_2m": [10.0, None]}}
    hourly.load_raw(wh, frame(spark, [*rows, payload(8, 8, OM, late, POLL2_AT)]))
    raw = wh.read("raw")
    monkeypatch.setattr(wh, "read", lambda name, read=wh.read: read(name) if name != "raw" else pytest.fail("read all history"))
    hourly.complete_downstream(wh)
    assert sorted(wh.read("fact").collect()) == sorted(raw.collect()) and raw.count() == 10
    found = {(r.grain, r.period_start, r.area): r.avg_temperature for r in wh.current_marts().collect()}
    expected = {(r.grain, r.period_start, r.area): r.avg_temperature for r in marts.mart_grains(raw).collect()}
    assert found == pytest.approx(expected)


def test_reads_of_some_days_open_their_months_only(spark):
    wh = empty_warehouse(spark)
    hours = [dt.datetime(2024, 12, 31, 23), dt.datetime(2025, 1, 1), dt.datetime(2025, 1, 31, 23), dt.datetime(2025, 2, 1)]
    rows = spark.createDataFrame([(str(i), h, float(i), "a", OM, h) for i, h in enumerate(hours)], TABLES["raw"])
    wh.append("raw", rows.limit(0))
    assert wh.read("raw").count() == 0
    rows.write.mode("append").parquet(wh.path("raw"))  # as warehouses did before they kept months apart
    wh.append("raw", rows.withColumn("id", F.concat("id", F.lit("m"))))
    assert wh.read("raw").count() == 8
    january = (dt.date(2025, 1, 1), dt.date(2025, 1, 31))
    assert sorted(r.id for r in wh.read("raw", january).collect()) == ["1", "1m", "2", "2m"]
    opened = {r.month for r in wh.stored("raw", january).select(F.regexp_extract(F.input_file_name(), "month=([0-9-]+)", 1).alias("month")).collect()}
    assert opened == {"", "2025-01-01"}


def test_records_leave_out_ids_that_follow_from_the_row(spark):
    wh = Warehouse(spark, scratch_path(spark, "ids"))
    hour = dt.datetime(2025, 3, 1, 12)
    columns = "datetime timestamp_ntz, temperature double, area string, source string, created_at timestamp_ntz, id string"
    rows = spark.createDataFrame([(hour, 1.0, "a", OM, hour, None), (hour, 2.0, "b", OM, hour, "other")], columns)
    rows = rows.withColumn("id", F.coalesce("id", record_id(F.col("datetime"), F.col("area"), F.col("source"))))
    given = {(r.area, r.id) for r in rows.collect()}
    added = hourly.load_rows(wh, rows)
    assert {(r.area, r.id) for r in added.collect()} == {(r.area, r.id) for r in wh.read("raw").collect()} == given
    recorded = spark.read.schema("area string, id string").parquet(f"{wh.path('loads')}/*/raw")
    assert {(r.area, r.id) for r in recorded.collect()} == {("a", None), ("b", "other")}
