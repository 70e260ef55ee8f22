"""Reports and marts over the stored tables agree with their plain-SQL statement."""

from __future__ import annotations

import pytest

from tests.sql_compare import assert_same_rows
from thermoflow import jobs
from thermoflow.operators import marts, reports

CASES = [
    (jobs.mart_daily, marts.MART_DAILY_SQL),
    (jobs.mart_weekly, marts.MART_WEEKLY_SQL),
    (jobs.mart_monthly, marts.MART_MONTHLY_SQL),
    (jobs.source_daily_means, reports.SOURCE_DAILY_MEANS_SQL),
    (jobs.local_day_means, reports.LOCAL_DAY_MEANS_SQL),
    (jobs.hourly_mean, reports.HOURLY_MEAN_SQL),
    (jobs.distinct_areas, reports.DISTINCT_AREAS_SQL),
    (jobs.local_time_view, reports.LOCAL_TIME_VIEW_SQL),
    (jobs.area_freshness, reports.AREA_FRESHNESS_SQL),
    (jobs.source_agreement, reports.SOURCE_AGREEMENT_SQL),
    (jobs.unusable_temperatures, reports.UNUSABLE_TEMPERATURES_SQL),
    (jobs.hourly_coverage, reports.HOURLY_COVERAGE_SQL),
    (jobs.source_share_monthly, reports.SOURCE_SHARE_MONTHLY_SQL),
    (jobs.reconcile_fact_raw, reports.RECONCILE_FACT_RAW_SQL),
    (jobs.fact_area_join, reports.FACT_AREA_JOIN_SQL),
    (jobs.late_landings, reports.LATE_LANDINGS_SQL),
    (jobs.unlisted_areas, reports.UNLISTED_AREAS_SQL),
    (jobs.missing_hours, reports.MISSING_HOURS_SQL),
    (jobs.time_range_filter, reports.TIME_RANGE_FILTER_SQL),
    (jobs.missing_history_requests, reports.MISSING_HISTORY_REQUESTS_SQL),
    (jobs.area_spelling_variants, reports.AREA_SPELLING_VARIANTS_SQL),
    (jobs.refresh_marts, marts.REFRESH_MARTS_SQL),
    (jobs.record_key, reports.RECORD_KEY_SQL),
    (jobs.audit_record_keys, reports.AUDIT_RECORD_KEYS_SQL),
    (jobs.refresh_marts_range, marts.REFRESH_MARTS_RANGE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_matches_sql(spark, data_root, job, sql, folder):
    tables = f"{data_root}/{folder}"
    assert_same_rows(job(spark, tables), tables, sql)
