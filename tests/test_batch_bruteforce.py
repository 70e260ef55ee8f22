"""Batch reports over flattened rows equal plain Python over the same rows."""

from __future__ import annotations

from collections import defaultdict

import pytest

from thermoflow import jobs
from thermoflow.sources import feeds
from thermoflow.sources.tables import read_table


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def case(request, spark, data_root):
    tables = f"{data_root}/{request.param}"
    rows = [
        r.asDict()
        for r in feeds.batch_rows(read_table(spark, tables, "payloads"), with_polls=True).collect()
    ]
    return tables, rows


def _poll_order(r):
    return (r["poll_time"], r["poll_id"], r["payload_id"], r["position"])


def test_dedup_by_earliest_poll(spark, case):
    tables, rows = case
    want = {}
    for r in sorted(rows, key=_poll_order):
        want.setdefault(r["id"], (r["payload_id"], r["position"]))
    got = {r.id: (r.payload_id, r.position) for r in jobs.dedup_by_earliest_poll(spark, tables).collect()}
    assert got == want


def test_key_violations(spark, case):
    tables, rows = case
    counts = defaultdict(int)
    for r in rows:
        counts[(r["poll_id"], r["id"])] += 1
    want = {k: n for k, n in counts.items() if n > 1}
    got = {(r.poll_id, r.id): r.n for r in jobs.key_violations(spark, tables).collect()}
    assert got == want


def test_forecast_revisions(spark, case):
    tables, rows = case
    by_id = defaultdict(list)
    for r in sorted(rows, key=_poll_order):
        t = r["temperature"]
        if t is not None and t == t:
            by_id[r["id"]].append(t)
    want = {
        k: (len(v), len(set(v)), v[0], v[-1], min(v), max(v))
        for k, v in by_id.items()
        if len(set(v)) >= 2
    }
    got = {
        r.id: (r.n_rows, r.n_values, r.first_temperature, r.last_temperature,
               r.min_temperature, r.max_temperature)
        for r in jobs.forecast_revisions(spark, tables).collect()
    }
    assert got == want


def test_approx_distinct_keys_within_five_percent(spark, case):
    tables, rows = case
    exact = defaultdict(set)
    for r in rows:
        exact[(r["area"], r["source"])].add(r["id"])
    got = {(r.area, r.source): r.estimated_keys for r in jobs.approx_distinct_keys(spark, tables).collect()}
    assert set(got) == set(exact)
    for k, ids in exact.items():
        assert abs(got[k] - len(ids)) <= 0.05 * len(ids), k


def test_batch_preview_and_profile(spark, case):
    tables, rows = case
    rank = {"Open Meteo": 1, "WeatherAPI.com": 2, "Tomorrow.io": 3}
    first = sorted(
        rows,
        key=lambda r: (rank[r["source"]], r["area"].encode(), r["datetime"], r["payload_id"], r["position"]),
    )[:5]
    got = [(r.payload_id, r.position) for r in jobs.batch_preview(spark, tables).collect()]
    assert sorted(got) == sorted((r["payload_id"], r["position"]) for r in first)
    prof = {r.source: (r.n_rows, r.n_payloads) for r in jobs.batch_profile(spark, tables).collect()}
    want = defaultdict(lambda: [0, set()])
    for r in rows:
        want[r["source"]][0] += 1
        want[r["source"]][1].add(r["payload_id"])
    assert prof == {s: (n, len(p)) for s, (n, p) in want.items()}


def _paths(doc, prefix=""):
    out = set()
    if isinstance(doc, dict):
        for k, v in doc.items():
            p = k if prefix == "" else f"{prefix}.{k}"
            out.add(p)
            out |= _paths(v, p)
    elif isinstance(doc, list):
        for v in doc:
            out.add(prefix + "[]")
            out |= _paths(v, prefix + "[]")
    return out


def test_payload_field_inventory(spark, data_root):
    import json

    tables = f"{data_root}/odd"
    seen, counts = set(), defaultdict(int)
    for r in read_table(spark, tables, "payloads").select("payload_id", "source", "body").collect():
        if r.payload_id in seen:
            continue
        seen.add(r.payload_id)
        try:
            doc = json.loads(r.body) if r.body is not None else None
        except ValueError:
            continue
        if isinstance(doc, dict):
            for p in _paths(doc):
                counts[(r.source, p)] += 1
    got = {(r.source, r.path): r.n_payloads for r in jobs.payload_field_inventory(spark, tables).collect()}
    assert got == dict(counts)


def test_reject_summary(spark, data_root):
    tables = f"{data_root}/odd"
    reasons = {r.payload_id: r.reason for r in jobs.validate_payloads(spark, tables).collect()}
    want_n, want_polls = defaultdict(set), defaultdict(set)
    for r in read_table(spark, tables, "payloads").collect():
        if reasons[r.payload_id] is None:
            continue
        k = (r.source, reasons[r.payload_id], r.landed_at.date())
        want_n[k].add(r.payload_id)
        want_polls[k].add(r.poll_id)
    got = {
        (r.source, r.reason, r.landed_date): (r.n_payloads, r.n_polls)
        for r in jobs.reject_summary(spark, tables).collect()
    }
    assert got == {k: (len(v), len(want_polls[k])) for k, v in want_n.items()}
