"""What jobs over payloads send between tasks and write on the way."""

from __future__ import annotations

import datetime as dt
import glob
import json

from pyspark.sql import functions as F
from pyspark.sql.readwriter import DataFrameWriter

from tests.payload_rows import OM, POLL1_AT, TM, WA, frame, golden_rows, payload
from thermoflow import schemas
from thermoflow.functions.timekeys import record_id
from thermoflow.operators import loads, marts, polls
from thermoflow.plans import hourly
from thermoflow.plans.warehouse import Warehouse
from thermoflow.session import checkpoint_dir, scratch_path
from thermoflow.sources import feeds


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def history(*hours):
    return {"location": {"tz_id": "UTC"}, "forecast": {"forecastday": [{"hour": [{"time": h, "temp_c": 1.5} for h in hours]}]}}


def test_validated_payloads_are_moved_once(spark):
    plan = plan_of(feeds.validated_payloads(frame(spark, golden_rows()), with_polls=True, shape=feeds.bare))
    assert plan.count("Exchange hashpartitioning") == 1


def test_only_rejected_bodies_are_moved(spark):
    plan = plan_of(feeds.rejected_payloads(frame(spark, golden_rows())))
    assert plan.index("Exchange") < plan.index("Filter") < plan.index("ArrowEvalPython")


def test_only_payloads_that_share_hours_may_repeat(spark):
    rows = [
        payload(1, 1, WA, history("2025-03-01 00:00", "2025-03-01 23:00"), POLL1_AT),
        payload(2, 1, WA, history("2025-03-02 00:00", "2025-03-02 23:00"), POLL1_AT),
        payload(3, 2, WA, history("2025-03-01 00:00", "2025-03-01 05:00"), POLL1_AT),
        payload(4, 2, WA, history("2025-03-01 05:00"), POLL1_AT),
        payload(5, 2, WA, history("2025-03-01 06:00"), POLL1_AT),
        payload(6, 3, WA, history("2025-03-01 00:00", "2025-03-01 00:00"), POLL1_AT),
        payload(7, 3, TM, "no object", POLL1_AT),
    ]
    rows += rows[:1]
    validated = feeds.validated_payloads(frame(spark, rows), with_polls=True, shape=feeds.bare)
    assert {r.payload_id: r.may_repeat for r in validated.collect()} == {1: False, 2: False, 3: True, 4: True, 5: False, 6: True, 7: False}
    found = polls.key_violations(feeds.flatten(validated.where("may_repeat"))).collect()
    assert sorted((r.poll_id, r.n) for r in found) == [(2, 2), (3, 2)]


def test_loads_stage_rows_without_their_ids(spark):
    before = set(glob.glob(f"{checkpoint_dir(spark)}/earliest-*"))
    added = hourly.load_raw(Warehouse(spark, scratch_path(spark, "warehouse")), frame(spark, golden_rows()))
    staged, = set(glob.glob(f"{checkpoint_dir(spark)}/earliest-*")) - before
    assert "id" not in spark.read.parquet(staged).columns
    assert added.where("id is null").isEmpty() and added.count() == spark.read.parquet(staged).count()


def hours_of_two_days(first):
    """Made-up hours around midnight with rising temperatures."""
    times = ["2025-03-01T22:00", "2025-03-01T23:00", "2025-03-02T00:00", "2025-03-02T01:00"]
    return {"hourly": {"time": times, "temperature_2m": [first + i for i in range(4)]}}


def test_parts_of_payloads_move_as_plain_arrays(spark):
    rows = [payload(1, 1, OM, hours_of_two_days(1.0), POLL1_AT)] * 2
    validated = feeds.validated_payloads(frame(spark, rows), with_polls=True, shape=feeds.bare)
    assert not any("struct" in kind for _, kind in feeds.day_parts(validated).dtypes)
    columns = ["payload_id", "position", "datetime", "temperature", "area", "source", "created_at"]
    found = feeds.flatten_by_day(validated).select(*columns).collect()
    assert len(found) == 4 and sorted(found) == sorted(feeds.flatten(validated).select(*columns).collect())


def test_rows_of_a_load_are_added_where_they_are(spark, monkeypatch):
    written, partition_by = [], DataFrameWriter.partitionBy
    monkeypatch.setattr(DataFrameWriter, "partitionBy", lambda self, *names: written.append((names, plan_of(self._df))) or partition_by(self, *names))
    hourly.load_raw(Warehouse(spark, scratch_path(spark, "warehouse")), frame(spark, golden_rows()))
    plans = [plan for names, plan in written if names == ("month",)]
    assert plans and not any("Exchange" in plan for plan in plans)


def test_only_hours_are_compared_with_stored_keys(spark):
    rows = [payload(i, i, OM, hours_of_two_days(float(i)), POLL1_AT) for i in (1, 2)]
    validated = feeds.validated_payloads(frame(spark, rows), shape=feeds.bare)
    batch = feeds.flatten(validated).select(*feeds.FLAT_COLUMNS)
    stored = batch.where("payload_id = 1 and position in (1, 2)").select("id")
    found = polls.new_rows_anti_join(validated, stored).collect()
    assert sorted(found) == sorted(batch.where("position in (0, 3)").collect()) and len(found) == 4
    assert sorted(polls.new_rows_anti_join(validated, stored.limit(0)).collect()) == sorted(batch.collect())


def test_delivered_rows_are_grouped_by_day(spark):
    rows = [payload(i, i, OM, hours_of_two_days(first), POLL1_AT) for i, first in ((1, 1.0), (2, 5.0))]
    parsed = feeds.parse_payloads(frame(spark, rows + rows))
    delivered = feeds.flatten_by_day(feeds.bare(parsed))
    stored = feeds.flatten(parsed.where("payload_id = 1").distinct()).withColumn("created_at", F.lit(POLL1_AT - dt.timedelta(hours=1)))
    restated = marts.restate_marts(stored.select(*schemas.OBS_COLUMNS), delivered).where("grain = 'month'").first()
    assert (restated.stored_avg, restated.restated_avg, restated.n_restated) == (2.5, 6.5, 4)


def test_good_hours_are_grouped_by_day(spark):
    # The second payload has a bad element on purpose.
    bad = {"hourly": {"time": ["2025-03-01T22:00", "2025-03-02T05:00"], "temperature_2m": ["x", 9.0]}}
    rows = [payload(1, 1, OM, hours_of_two_days(1.0), POLL1_AT), payload(3, 3, OM, bad, POLL1_AT)]
    parsed = feeds.parse_payloads(frame(spark, rows + rows))
    landed = feeds.bare(feeds.with_sound_elements(parsed)).withColumn("landing", F.lit(0))
    first = loads.first_delivered(feeds.flatten_by_day(landed, keep=["landing"]).where("datetime is not null"))
    assert sorted(r.temperature for r in first.collect()) == [1.0, 2.0, 3.0, 4.0, 9.0]


def test_new_keys_are_grouped_as_bytes(spark):
    stored = spark.createDataFrame([("old", POLL1_AT, 1.0, "a", OM, POLL1_AT)], schemas.OBSERVATIONS)
    rekeyed = loads.rekey_rows(stored)
    assert "unhex(md5" in plan_of(rekeyed)
    assert rekeyed.first().id == stored.select(record_id(F.col("datetime"), F.col("area"), F.col("source"))).first()[0]


def test_a_streamed_day_gets_one_file(spark):
    wh = Warehouse(spark, scratch_path(spark, "warehouse"))
    row = F.struct(F.col("id").cast("string").alias("id"), F.lit(POLL1_AT).alias("datetime"), F.lit(1.0).alias("temperature"), F.lit("a").alias("area"), F.lit(OM).alias("source"), F.lit(POLL1_AT).alias("created_at"))
    rows = spark.range(0, 40, 1, 4).select(row.alias("r")).select("r.*", F.lit(POLL1_AT.date()).alias("day"))
    wh.replace_days("raw", rows, POLL1_AT.date())
    assert wh.read("raw").count() == 40 and len(glob.glob(f"{wh.root}/streamed/raw/day=*/*.parquet")) == 1
