"""Runnable jobs: each takes a session and a folder of tables, returns a DataFrame.

A folder holds the landed ``payloads``, the stored ``readings``,
``fact_readings`` and ``area_keys``, the ``locations`` list and the people
tables, one Parquet table each. Jobs that write (loads, streams, publishing)
build a fresh warehouse under the session's shared checkpoint folder on top
of the folder's stored tables, so the given tables are never modified.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from thermoflow import schemas
from thermoflow.functions.calendar import months_together
from thermoflow.operators import batch_reports, forecasts, loads, marts, places, polls, reports, series
from thermoflow.plans import hourly
from thermoflow.plans.warehouse import Warehouse
from thermoflow.session import materialize, scratch_path, write_stage
from thermoflow.sources import feeds, jdbc, landing
from thermoflow.sources.tables import dedup_landed_payloads as _dedup
from thermoflow.sources.tables import read_table, table_path
from thermoflow.streaming import ingest as stream_ingest_mod


def _payloads(spark, d):
    return read_table(spark, d, "payloads")


def _readings(spark, d):
    return read_table(spark, d, "readings")


STORED = {"raw": "readings", "fact": "fact_readings", "dim_area": "area_keys", "people": "people"}


def seeded_warehouse(
    spark: SparkSession, tables_dir: str, tables=("raw", "fact", "dim_area", "people")
) -> Warehouse:
    """A new warehouse whose named tables start from a folder's stored tables."""
    seeds = {k: table_path(tables_dir, STORED[k]) for k in tables}
    return Warehouse(spark, scratch_path(spark, "warehouse"), seeds)


# Feeds --------------------------------------------------------------------


def ingest_parallel_arrays(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feeds.ingest_parallel_arrays(_payloads(spark, tables_dir))


def ingest_daily_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feeds.ingest_daily_history(_payloads(spark, tables_dir))


def ingest_timeline(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feeds.ingest_timeline(_payloads(spark, tables_dir))


def union_feeds(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feeds.union_feeds(_payloads(spark, tables_dir))


def validate_payloads(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feeds.validate_payloads(_payloads(spark, tables_dir))


def reject_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feeds.reject_summary(_payloads(spark, tables_dir))


def poll_reject_detail(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rejected payloads of both landing tables, with the element at fault."""
    found = [
        feeds.reject_detail(read_table(spark, tables_dir, name)).select(F.lit(name).alias("landing"), "*")
        for name in ("payloads", "relayed_payloads")
    ]
    return found[0].unionByName(found[1])


def dedup_landed_payloads(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _dedup(_payloads(spark, tables_dir))


def normalize_timestamps(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feeds.normalize_timestamps(_payloads(spark, tables_dir))


def conform_schema(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feeds.conform_schema(feeds.batch_rows(_payloads(spark, tables_dir)))


def key_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    validated = feeds.validated_payloads(_payloads(spark, tables_dir), with_polls=True, shape=feeds.bare)
    return polls.key_violations(feeds.flatten(validated.where("may_repeat")))


def new_rows_anti_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    validated = write_stage(feeds.validated_payloads(_payloads(spark, tables_dir), shape=feeds.bare), scratch_path(spark, "validated"))
    return polls.new_rows_anti_join(validated, _readings(spark, tables_dir))


def dedup_by_earliest_poll(spark: SparkSession, tables_dir: str) -> DataFrame:
    validated = feeds.validated_payloads(_payloads(spark, tables_dir), with_polls=True, shape=feeds.bare)
    return polls.earliest_poll_rows(feeds.flatten_by_day(validated, keep=["poll_time"]))


def payload_daily_means(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean temperature per area and day straight from the landed payloads."""
    return marts.mart_daily(dedup_by_earliest_poll(spark, tables_dir))


def batch_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return batch_reports.batch_profile(feeds.batch_rows(_payloads(spark, tables_dir)))


def batch_preview(spark: SparkSession, tables_dir: str) -> DataFrame:
    rows = feeds.batch_rows(_payloads(spark, tables_dir)).select(*feeds.FLAT_COLUMNS)
    return batch_reports.batch_preview(rows)


def approx_distinct_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    return batch_reports.approx_distinct_keys(feeds.batch_rows(_payloads(spark, tables_dir)))


def forecast_revisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    validated = feeds.validated_payloads(_payloads(spark, tables_dir), with_polls=True, shape=feeds.bare)
    return batch_reports.forecast_revisions(feeds.flatten_by_day(validated, keep=["poll_time"]))


def payload_field_inventory(spark: SparkSession, tables_dir: str) -> DataFrame:
    return batch_reports.payload_field_inventory(_payloads(spark, tables_dir))


def late_landings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.late_landings(_payloads(spark, tables_dir))


# Loads ----------------------------------------------------------------------


def hourly_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    wh = seeded_warehouse(spark, tables_dir)
    return hourly.hourly_load(wh, _payloads(spark, tables_dir))


def load_raw_incremental(spark: SparkSession, tables_dir: str) -> DataFrame:
    wh = seeded_warehouse(spark, tables_dir, tables=("raw",))
    return hourly.load_raw(wh, _payloads(spark, tables_dir))


def poll_outcomes(spark: SparkSession, tables_dir: str) -> DataFrame:
    wh = seeded_warehouse(spark, tables_dir, tables=("raw",))
    hourly.load_raw(wh, _payloads(spark, tables_dir))
    return wh.read("poll_outcomes").drop("run_at")


def late_data_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish the marts over the stored readings, load all payloads, and add what they bring."""
    wh = seeded_warehouse(spark, tables_dir, tables=("raw",))
    hourly.add_loads_to_marts(wh)
    hourly.load_raw(wh, _payloads(spark, tables_dir))
    hourly.add_loads_to_marts(wh)
    return wh.current_marts()


def changed_periods(spark: SparkSession, tables_dir: str) -> DataFrame:
    before = marts.mart_grains(_readings(spark, tables_dir))
    after = late_data_refresh(spark, tables_dir)
    return marts.changed_periods(before, after)


def resume_after_stop(spark: SparkSession, tables_dir: str) -> DataFrame:
    wh = seeded_warehouse(spark, tables_dir, tables=("raw", "fact", "dim_area"))
    hourly.complete_downstream(wh)
    return wh.read("fact")


def load_fact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Append the raw rows the fact table lacks; return the fact table afterwards."""
    wh = seeded_warehouse(spark, tables_dir, tables=("raw", "fact"))
    wh.create_if_absent("fact")
    new = write_stage(months_together(loads.load_fact(wh.read("raw"), wh.read("fact"))), scratch_path(spark, "fact-stage"))
    if not new.isEmpty():
        wh.append("fact", new)
    return wh.read("fact")


def load_dim_area(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Append keys for areas the dimension lacks; return the dimension afterwards."""
    wh = seeded_warehouse(spark, tables_dir, tables=("raw", "dim_area"))
    wh.create_if_absent("dim_area")
    new = write_stage(
        loads.new_dim_areas(wh.read("raw"), wh.read("dim_area")), scratch_path(spark, "dim-stage")
    )
    if not new.isEmpty():
        wh.append("dim_area", new)
    return wh.read("dim_area")


def rebuild_dim_area_in_turn(spark: SparkSession, tables_dir: str) -> DataFrame:
    return loads.rebuild_dim_in_turn(_readings(spark, tables_dir))


def daily_people_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    wh = seeded_warehouse(spark, tables_dir, tables=("people",))
    wh.create_if_absent("people")
    appended, _ = loads.people_runs(wh.read("people"), read_table(spark, tables_dir, "people_extract"))
    wh.append("people", appended)
    return wh.read("people")


def people_batch_outcomes(spark: SparkSession, tables_dir: str) -> DataFrame:
    _, outcomes = loads.people_runs(
        read_table(spark, tables_dir, "people"), read_table(spark, tables_dir, "people_extract")
    )
    return outcomes


# Marts and readings reports ------------------------------------------------


def refresh_marts(spark: SparkSession, tables_dir: str) -> DataFrame:
    wh = seeded_warehouse(spark, tables_dir, tables=("raw",))
    wh.publish_marts(marts.mart_state(wh.read("raw")))
    return wh.current_marts()


def mart_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return marts.mart_history(_readings(spark, tables_dir))


def mart_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    return marts.mart_daily(_readings(spark, tables_dir))


def mart_weekly(spark: SparkSession, tables_dir: str) -> DataFrame:
    return marts.mart_weekly(_readings(spark, tables_dir))


def mart_monthly(spark: SparkSession, tables_dir: str) -> DataFrame:
    return marts.mart_monthly(_readings(spark, tables_dir))


def _first_week(readings: DataFrame) -> tuple[dt.datetime, dt.datetime]:
    """The first seven days of the stored series, as a default dashboard range."""
    lo = readings.agg(F.min("datetime")).first()[0]
    if lo is None:
        lo = dt.datetime(1970, 1, 1)
    return lo, lo + dt.timedelta(days=7)


def refresh_marts_range(
    spark: SparkSession, tables_dir: str, start: dt.date | None = None, end: dt.date | None = None
) -> DataFrame:
    """Publish the marts, then replace only the periods touching ``start`` to ``end``.

    Both dates are included; without them it is the first seven days stored.

    Returns the recomputed periods; the published snapshot keeps every other
    period as it was.
    """
    wh = seeded_warehouse(spark, tables_dir, tables=("raw",))
    raw = wh.read("raw")
    wh.publish_marts(marts.mart_state(raw))
    start = start or _first_week(raw)[0].date()
    end = end or start + dt.timedelta(days=6)
    touched = materialize(marts.refresh_marts_range(raw, start, end))
    wh.publish_marts(marts.replace_periods(wh.current_mart_state(), touched, start, end))
    return touched.select(*marts.MART_COLUMNS)


def time_range_filter(
    spark: SparkSession, tables_dir: str, lo: dt.datetime | None = None, hi: dt.datetime | None = None
) -> DataFrame:
    """Readings from ``lo`` up to, not including, ``hi``; by default seven days from the first."""
    r = _readings(spark, tables_dir)
    lo = lo or _first_week(r)[0]
    return reports.time_range_filter(r, lo, hi or lo + dt.timedelta(days=7))


def missing_history_requests(
    spark: SparkSession, tables_dir: str, start: dt.date | None = None, end: dt.date | None = None
) -> DataFrame:
    """One-day requests for every date with missing hours, by default over the whole stored series."""
    r = _readings(spark, tables_dir)
    first, last = r.agg(F.min("datetime"), F.max("datetime")).first()
    start, end = start or (first and first.date()), end or (last and last.date())
    locations = read_table(spark, tables_dir, "locations")
    if start is None or end is None or start > end:
        locations, start, end = locations.limit(0), dt.date(1970, 1, 1), dt.date(1970, 1, 1)
    return reports.missing_history_requests(locations, r, start, end)


def source_daily_means(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.source_daily_means(_readings(spark, tables_dir))


def local_day_means(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.local_day_means(_readings(spark, tables_dir))


def hourly_mean(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.hourly_mean(_readings(spark, tables_dir))


def distinct_areas(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.distinct_areas(_readings(spark, tables_dir))


def local_time_view(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.local_time_view(_readings(spark, tables_dir))


def source_share_monthly(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.source_share_monthly(_readings(spark, tables_dir))


def hourly_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.hourly_coverage(_readings(spark, tables_dir))


def missing_hours(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.missing_hours(_readings(spark, tables_dir))


def area_freshness(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.area_freshness(_readings(spark, tables_dir))


def source_agreement(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.source_agreement(_readings(spark, tables_dir))


def unusable_temperatures(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.unusable_temperatures(_readings(spark, tables_dir))


def reconcile_fact_raw(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.reconcile_fact_raw(
        _readings(spark, tables_dir), read_table(spark, tables_dir, "fact_readings")
    )


def fact_area_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.fact_area_join(
        read_table(spark, tables_dir, "fact_readings"), read_table(spark, tables_dir, "area_keys")
    )


def record_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.record_key(_readings(spark, tables_dir))


def audit_record_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.audit_record_keys(_readings(spark, tables_dir))


def unlisted_areas(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.unlisted_areas(
        read_table(spark, tables_dir, "locations"), _payloads(spark, tables_dir), _readings(spark, tables_dir)
    )


def area_spelling_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.area_spelling_variants(
        read_table(spark, tables_dir, "locations"), _payloads(spark, tables_dir), _readings(spark, tables_dir)
    )


def lookback_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    return landing.lookback_requests(read_table(spark, tables_dir, "locations"))


def _land(spark: SparkSession, responses: DataFrame) -> DataFrame:
    """Write fetched responses once, and read them from there."""
    return write_stage(responses, scratch_path(spark, "landed"))


def feed_scan(
    spark: SparkSession, tables_dir: str, keys: dict[str, str] | None = None, transport: Callable[[dict], str] | None = None
) -> DataFrame:
    """Fetch today's requests for every listed place and land the responses.

    ``keys`` are API keys by source; they go out with the calls and are never stored.
    Another ``transport`` can replace the calls. Without network access every call fails
    fast and lands a null body with its error.
    """
    requests = landing.lookback_requests(read_table(spark, tables_dir, "locations"))
    run = dt.datetime.now(dt.timezone.utc).strftime("%Y-%m-%dT%H")
    call = transport or landing.http_transport(keys, timeout=3.0)
    return _land(spark, landing.feed_scan(landing.with_ids(requests, run), call, secrets=tuple((keys or {}).values())))


def fetch_and_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A scheduled load from the place list on, rehearsed with recorded responses.

    Every listed place that was polled before is asked for again as of its last poll.
    Recorded payloads answer in place of the providers; what lands is loaded onto the
    stored tables like any other payload. Returns the rows added to the raw table.
    """
    payloads = _payloads(spark, tables_dir)
    days = payloads.groupBy(F.col("area").alias("polled")).agg(F.max("fetched_at").cast("date").alias("as_of"))
    polled = read_table(spark, tables_dir, "locations").join(days, F.col("area") == F.col("polled"))
    requests = landing.with_ids(landing.lookback_requests(polled, F.col("as_of")), "rehearsal")
    landed = _land(spark, landing.replay(requests, payloads))
    wh = seeded_warehouse(spark, tables_dir)
    added = hourly.load_raw(wh, landed.select(*schemas.PAYLOADS.fieldNames()))
    hourly.complete_downstream(wh)
    return added


def backfill_history_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ask for every day of the stored series that lacks history hours, and load the answers.

    Recorded payloads answer in place of the provider. Each answer is a poll of its own, and
    polls apply by date. Returns the hours stored for each such place and day before and
    after, and what became of the request.
    """
    wh = seeded_warehouse(spark, tables_dir)
    gaps = write_stage(missing_history_requests(spark, tables_dir), scratch_path(spark, "gaps"))
    # Ids ascend with the date, which puts polls fetched at one time in order of date.
    by_date = F.shiftleft(F.unix_date("request_date").cast("long"), 40) + F.pmod(F.xxhash64("area"), F.lit(1 << 40))
    requests = gaps.select("area", F.lit(schemas.WEATHERAPI).alias("source"), "request_date", by_date.alias("poll_id"), by_date.alias("payload_id"))
    landed = _land(spark, landing.replay(requests, _payloads(spark, tables_dir)))
    hourly.load_raw(wh, landed.where("error is null").select(*schemas.PAYLOADS.fieldNames()))
    hourly.complete_downstream(wh)
    status = wh.read("poll_outcomes").select("poll_id", "status")
    after = reports.history_hours(wh.read("raw")).withColumnRenamed("hours_present", "hours_after")
    return (
        gaps.withColumn("poll_id", by_date)
        .join(status, "poll_id", "left")
        .join(after, ["area", "request_date"], "left")
        .select(
            "area",
            "request_date",
            F.col("hours_present").cast("long").alias("hours_before"),
            F.coalesce("status", F.lit("no_answer")).alias("status"),
            F.coalesce("hours_after", F.lit(0)).cast("long").alias("hours_after"),
        )
    )


def _utc_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flattened rows of all feeds in UTC, parsed once, with their ``poll_time``."""
    validated = feeds.validated_payloads(_payloads(spark, tables_dir), with_polls=True)
    written = write_stage(validated.drop("body"), scratch_path(spark, "validated"))
    return feeds.utc_rows(written, keep=["poll_time"]).select(*feeds.FLAT_COLUMNS, "poll_time")


def _first_utc_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row an hour, place and provider in UTC, from the earliest poll that brought it."""
    validated = feeds.validated_payloads(_payloads(spark, tables_dir), with_polls=True, shape=lambda parsed: feeds.bare(feeds.in_utc(parsed)))
    return polls.earliest_poll_rows(feeds.flatten_by_day(validated, keep=["poll_time"]))


def load_feeds_in_utc(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build a raw table and its marts on UTC times, in which the hours of all feeds match.

    One row an hour, place and provider, from the earliest poll that brought it.
    """
    wh = Warehouse(spark, scratch_path(spark, "utc-warehouse"))
    wh.append("raw", months_together(_first_utc_rows(spark, tables_dir)))
    wh.publish_marts(marts.mart_state(wh.read("raw")))
    return wh.read("raw")


def forecast_error_by_lead(spark: SparkSession, tables_dir: str) -> DataFrame:
    return forecasts.forecast_error_by_lead(_utc_rows(spark, tables_dir))


def migrate_stored_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bring the stored raw and fact tables under today's rules, and rebuild the marts."""
    wh = Warehouse(spark, scratch_path(spark, "migrated-warehouse"))
    wh.append("raw", months_together(loads.migrate_rows(_readings(spark, tables_dir))))
    wh.append("fact", months_together(loads.migrate_rows(read_table(spark, tables_dir, "fact_readings"))))
    wh.publish_marts(marts.mart_state(wh.read("raw")))
    return wh.read("raw")


def gap_free_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """An unbroken hourly series in UTC for each place, from all feeds."""
    return series.gap_free_series(_first_utc_rows(spark, tables_dir))


def blend_forecasts(spark: SparkSession, tables_dir: str, cutoff: dt.datetime | None = None) -> DataFrame:
    """One forecast a place and hour out of both forecasting feeds.

    Payloads fetched before ``cutoff`` teach how the feeds err, later ones are blended. By
    default it is the start of the month of the latest payload.
    """
    if cutoff is None:
        latest = _payloads(spark, tables_dir).agg(F.max("fetched_at")).first()[0] or dt.datetime(1970, 1, 1)
        cutoff = latest.replace(day=1, hour=0, minute=0, second=0, microsecond=0)
    return forecasts.blend_forecasts(_utc_rows(spark, tables_dir), cutoff)


def restate_marts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """After a load of all payloads, each mean beside the one that the last delivered values give."""
    wh = seeded_warehouse(spark, tables_dir, tables=("raw",))
    hourly.load_raw(wh, _payloads(spark, tables_dir))
    delivered = feeds.flatten_by_day(feeds.bare(feeds.parse_payloads(_payloads(spark, tables_dir))))
    return marts.restate_marts(wh.read("raw"), delivered)


def salvage_failed_polls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """After a load, add the good hours of failed polls and of relayed payloads; return those added."""
    wh = seeded_warehouse(spark, tables_dir)
    hourly.load_raw(wh, _payloads(spark, tables_dir))
    landed = [
        feeds.bare(feeds.with_sound_elements(feeds.parse_payloads(read_table(spark, tables_dir, name)))).withColumn("landing", F.lit(turn))
        for turn, name in enumerate(("payloads", "relayed_payloads"))
    ]
    sound = feeds.flatten_by_day(landed[0].unionByName(landed[1]), keep=["landing"]).where("datetime is not null")
    added = hourly.load_rows(wh, loads.first_delivered(sound))
    hourly.complete_downstream(wh)
    return added


def merge_respelled_places(spark: SparkSession, tables_dir: str) -> DataFrame:
    """After a load, bring all spellings of a place under one name in every table; return the raw one."""
    old = seeded_warehouse(spark, tables_dir)
    hourly.hourly_load(old, _payloads(spark, tables_dir))
    # Written, so that their size is known: being few, they go to where the readings are.
    names = write_stage(places.place_names(old.read("raw")), scratch_path(spark, "names"))
    wh = Warehouse(spark, scratch_path(spark, "merged-warehouse"))
    wh.append("raw", months_together(places.merge_places(old.read("raw"), names)))
    wh.append("fact", months_together(places.merge_places(old.read("fact"), names)))
    wh.append("dim_area", places.merge_area_keys(old.read("dim_area"), names))
    wh.publish_marts(marts.mart_state(wh.read("raw")))
    return wh.read("raw")


# In-process database used when no external one is configured. It lives in
# the Spark driver's JVM, so it only serves single-JVM (local) sessions.
LOCAL_DATABASE_URL = "jdbc:derby:memory:thermoflow_marts;create=true"


def publish_marts_jdbc(spark: SparkSession, tables_dir: str, url: str = LOCAL_DATABASE_URL) -> DataFrame:
    """Put the marts over the stored readings into a database; read the daily one back."""
    props = {"driver": "org.apache.derby.jdbc.EmbeddedDriver"} if url.startswith("jdbc:derby") else {}
    all_marts = marts.mart_grains(_readings(spark, tables_dir))
    jdbc.publish_marts_jdbc(all_marts, url, props)
    back = jdbc.read_mart_jdbc(spark, url, "day", props)
    return back.select(
        back["date"].cast("date").alias("date"),
        back["avg_temperature"].cast("double").alias("avg_temperature"),
        back["area"].cast("string").alias("area"),
    )


# Streams ----------------------------------------------------------------------


def _stream_source(spark: SparkSession, tables_dir: str):
    # A glob, so the stream reads the table whether it is one file or a folder.
    return stream_ingest_mod.read_payload_stream(
        spark, table_path(tables_dir, "payloads") + "*", files_per_batch=1
    )


def _run_ingest_stream(spark: SparkSession, tables_dir: str):
    wh = seeded_warehouse(spark, tables_dir, tables=("raw", "fact", "dim_area"))
    loader = stream_ingest_mod.StreamLoader(wh)
    stream_ingest_mod.run_ingest_stream(
        _stream_source(spark, tables_dir), loader, scratch_path(spark, "ingest-checkpoint")
    )
    return wh, loader


def stream_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the landed payloads into the raw table; return the raw table."""
    wh, _ = _run_ingest_stream(spark, tables_dir)
    return wh.read("raw")


def stream_marts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the landed payloads through the load; return the current marts."""
    wh, _ = _run_ingest_stream(spark, tables_dir)
    return wh.current_marts()


def stream_poll_outcomes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the landed payloads through the load; return each poll's outcome."""
    _, loader = _run_ingest_stream(spark, tables_dir)
    return loader.outcomes()


def stream_restart(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stop the stream between raw and fact table, restart it; return the fact table.

    A rehearsal of a failure: the tables end as after one uninterrupted run.
    """
    wh = seeded_warehouse(spark, tables_dir, tables=("raw", "fact", "dim_area"))
    stream_ingest_mod.run_with_a_stop(
        _stream_source(spark, tables_dir), wh, scratch_path(spark, "restart-checkpoint")
    )
    return wh.read("fact")


def stream_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the landed payloads through validation; return the rejected ones."""
    root = stream_ingest_mod.run_quarantine_stream(
        _stream_source(spark, tables_dir),
        scratch_path(spark, "quarantine"),
        scratch_path(spark, "quarantine-checkpoint"),
    )
    return spark.read.parquet(root).select(*stream_ingest_mod.QUARANTINE_COLUMNS)
