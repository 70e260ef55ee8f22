"""Applying polls with joins equals applying them one by one in a plain loop."""

from __future__ import annotations

from collections import defaultdict

import pytest

from thermoflow import jobs
from thermoflow.operators import polls
from thermoflow.plans import hourly
from thermoflow.sources import feeds
from thermoflow.sources.tables import read_table


def serial_apply(rows, poll_info, stored, order):
    """Plain loop: polls in order, first write wins, all-or-nothing polls."""
    by_poll = defaultdict(list)
    for r in rows:
        by_poll[r["poll_id"]].append(r)
    stored = set(stored)
    added, outcomes = {}, {}
    for pid in sorted(poll_info, key=lambda p: tuple(poll_info[p][c] for c in order)):
        info = poll_info[pid]
        prow = sorted(by_poll.get(pid, []), key=lambda r: (r["payload_id"], r["position"]))
        if info["poll_reason"] is not None:
            outcomes[pid] = ("failed", info["poll_reason"], None, None)
            continue
        counts = defaultdict(int)
        for r in prow:
            counts[r["id"]] += 1
        if any(n > 1 and k not in stored for k, n in counts.items()):
            outcomes[pid] = ("failed", polls.DUPLICATE_NEW_KEY, None, None)
            continue
        new = known = 0
        for r in prow:
            if r["id"] in stored:
                known += 1
            else:
                added[r["id"]] = (r["datetime"], r["temperature"], r["area"], r["source"], r["created_at"])
                stored.add(r["id"])
                new += 1
        outcomes[pid] = ("loaded", None, new, known)
    return added, outcomes


def _same_temp(a, b):
    return a == b or (a != a and b != b)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("order", [polls.BATCH_ORDER, polls.STREAM_ORDER])
def test_apply_polls_equals_serial_loop(spark, data_root, folder, order):
    tables = f"{data_root}/{folder}"
    payloads = read_table(spark, tables, "payloads")
    validated = feeds.validated_payloads(payloads, with_polls=True).drop("body")
    rows = [r.asDict() for r in feeds.flatten(validated).collect()]
    poll_info = {
        r.poll_id: r.asDict()
        for r in polls.polls_of(validated).collect()
    }
    stored = [r.id for r in read_table(spark, tables, "readings").select("id").collect()]
    want_added, want_out = serial_apply(rows, poll_info, stored, order)

    wh = jobs.seeded_warehouse(spark, tables, tables=("raw",))
    added, outcomes, _ = hourly.plan_raw_load(wh, payloads, order)
    got_added = {
        r.id: (r.datetime, r.temperature, r.area, r.source, r.created_at) for r in added.collect()
    }
    assert set(got_added) == set(want_added)
    for k, v in want_added.items():
        g = got_added[k]
        assert g[0] == v[0] and _same_temp(g[1], v[1]) and g[2:] == v[2:], k
    got_out = {
        r.poll_id: (r.status, r.reason, r.new_rows, r.known_rows) for r in outcomes.collect()
    }
    assert got_out == want_out
