"""Fact, dimension and people loads agree with their plain-SQL statement."""

from __future__ import annotations

import pytest

from tests.sql_compare import assert_same_rows
from thermoflow import jobs
from thermoflow.operators import loads

CASES = [
    (jobs.load_fact, loads.LOAD_FACT_SQL),
    (jobs.load_dim_area, loads.LOAD_DIM_AREA_SQL),
    (jobs.rebuild_dim_area_in_turn, loads.REBUILD_DIM_AREA_IN_TURN_SQL),
    (jobs.daily_people_load, loads.DAILY_PEOPLE_LOAD_SQL),
    (jobs.people_batch_outcomes, loads.PEOPLE_BATCH_OUTCOMES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_matches_sql(spark, data_root, job, sql, folder):
    tables = f"{data_root}/{folder}"
    assert_same_rows(job(spark, tables), tables, sql)
