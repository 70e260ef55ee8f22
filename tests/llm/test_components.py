"""Links are joined on the executors, whatever their number."""

from __future__ import annotations

from thermoflow.llm import components


def test_no_links_are_broadcast(spark):
    links = spark.createDataFrame([(2, 1), (3, 2), (5, 4)], "a long, b long")
    for step in (components._tie_larger, components._tie_smaller):
        assert "Broadcast" not in step(links)._jdf.queryExecution().executedPlan().toString()
    assert sorted(map(tuple, components.connected_components(links).collect())) == [(2, 1), (3, 1), (5, 4)]
