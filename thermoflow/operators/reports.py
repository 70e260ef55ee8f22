"""Reports over the stored readings and the landed payloads.

Each function is one declarative plan: a filter and projection that reach
the Parquet scan, at most one hash aggregation keyed on the report's grain,
and joins that Catalyst and adaptive execution plan. Area and source text is
always compared exactly; nothing is trimmed or case-folded unless a report
says so.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from thermoflow import schemas
from thermoflow.functions.calendar import (
    calendar_date,
    display_time,
    hour_start,
    is_number,
    month_start,
    wall_clock_literal,
)
from thermoflow.functions.text import fold_area
from thermoflow.functions.timekeys import key_text, record_id


def source_daily_means(readings: DataFrame) -> DataFrame:
    """Mean and row count per day, area and provider."""
    return readings.groupBy(
        calendar_date(F.col("datetime")).alias("date"), "area", "source"
    ).agg(F.avg("temperature").alias("avg_temperature"), F.count("*").alias("n_rows"))


def local_day_means(readings: DataFrame) -> DataFrame:
    """Daily means by the dashboard's display day (stored UTC shown at UTC+8)."""
    return readings.groupBy(
        calendar_date(display_time(F.col("datetime"))).alias("local_date"), "area"
    ).agg(F.avg("temperature").alias("avg_temperature"))


def hourly_mean(readings: DataFrame) -> DataFrame:
    """One pooled temperature per area and hour across providers."""
    return readings.groupBy("area", "datetime").agg(
        F.avg("temperature").alias("avg_temperature"), F.count("*").alias("n_rows")
    )


def distinct_areas(readings: DataFrame) -> DataFrame:
    """Distinct area texts, compared exactly."""
    return readings.select("area").distinct()


def time_range_filter(readings: DataFrame, lo: dt.datetime, hi: dt.datetime) -> DataFrame:
    """Readings with ``lo <= datetime < hi`` on the stored wall clock."""
    lo_c = wall_clock_literal(lo) if isinstance(lo, dt.date) else lo
    hi_c = wall_clock_literal(hi) if isinstance(hi, dt.date) else hi
    return readings.where((F.col("datetime") >= lo_c) & (F.col("datetime") < hi_c))


def local_time_view(readings: DataFrame) -> DataFrame:
    """Readings with their display time at a fixed UTC+8 next to the stored time."""
    return readings.withColumn("local_datetime", display_time(F.col("datetime")))


def source_share_monthly(readings: DataFrame) -> DataFrame:
    """Each provider's share of the valued rows behind an area's monthly mean."""
    per = readings.groupBy(
        month_start(calendar_date(F.col("datetime"))).alias("month_start"), "area", "source"
    ).agg(F.count(F.when(is_number(F.col("temperature")), 1)).alias("n_rows"))
    # The window is over one (month, area): a handful of providers per group.
    from pyspark.sql import Window

    total = F.sum("n_rows").over(Window.partitionBy("month_start", "area"))
    return per.withColumn(
        "share", F.when(total > 0, F.col("n_rows") / total)
    )


def hourly_coverage(readings: DataFrame) -> DataFrame:
    """Stored and valued hours per area, provider and day."""
    hours = readings.groupBy("area", "source", "datetime").agg(
        F.max(is_number(F.col("temperature")).cast("int")).alias("valued")
    )
    return hours.groupBy("area", "source", calendar_date(F.col("datetime")).alias("date")).agg(
        F.count("*").alias("hours"), F.sum("valued").cast("bigint").alias("valued")
    )


def missing_hours(readings: DataFrame) -> DataFrame:
    """Whole hours without a reading between each series' first and last hour.

    The gaps are found from consecutive distinct hours of each series (a
    window ordered by hour, partitioned by area and source, after a
    per-hour aggregation), and only the gaps themselves are expanded. Work
    grows with the readings plus the missing hours, never with a full
    calendar per series.
    """
    from pyspark.sql import Window

    hours = readings.select("area", "source", hour_start(F.col("datetime")).alias("h")).distinct()
    w = Window.partitionBy("area", "source").orderBy("h")
    gaps = hours.withColumn("nxt", F.lead("h").over(w)).where(
        F.col("nxt") > F.col("h") + F.expr("INTERVAL 1 HOUR")
    )
    return gaps.select(
        "area",
        "source",
        F.explode(
            F.sequence(
                F.col("h") + F.expr("INTERVAL 1 HOUR"),
                F.col("nxt") - F.expr("INTERVAL 1 HOUR"),
                F.expr("INTERVAL 1 HOUR"),
            )
        ).alias("datetime"),
    )


def area_freshness(readings: DataFrame) -> DataFrame:
    """Latest reading hour, latest load time and row count per area."""
    return readings.groupBy("area").agg(
        F.max("datetime").alias("last_datetime"),
        F.max("created_at").alias("last_created_at"),
        F.count("*").alias("n_rows"),
    )


def source_agreement(readings: DataFrame) -> DataFrame:
    """Spread of valued temperatures where several providers report one hour."""
    return (
        readings.where(is_number(F.col("temperature")))
        .groupBy("area", "datetime")
        .agg(
            F.count_distinct("source").alias("n_sources"),
            F.min("temperature").alias("min_temperature"),
            F.max("temperature").alias("max_temperature"),
        )
        .where(F.col("n_sources") >= 2)
        .withColumn("spread", F.col("max_temperature") - F.col("min_temperature"))
    )


def unusable_temperatures(readings: DataFrame) -> DataFrame:
    """Null and NaN temperature counts per area, provider and day."""
    t = F.col("temperature")
    return (
        readings.where(t.isNull() | F.isnan(t))
        .groupBy("area", "source", calendar_date(F.col("datetime")).alias("date"))
        .agg(
            F.count(F.when(t.isNull(), 1)).alias("n_null"),
            F.count(F.when(F.isnan(t), 1)).alias("n_nan"),
        )
    )


def _same_value(a, b):
    return (a.isNull() & b.isNull()) | (a.isNotNull() & b.isNotNull() & (a == b))


def reconcile_fact_raw(readings: DataFrame, fact: DataFrame) -> DataFrame:
    """Ids missing on either side, or holding different values.

    Spark's ``=`` already treats NaN as equal to NaN, so the null-safe
    comparison covers both rules. One full outer join on the key.
    """
    others = [c for c in schemas.OBS_COLUMNS if c != "id"]
    r = readings.select("id", *[F.col(c).alias(f"r_{c}") for c in others], F.lit(True).alias("in_r"))
    f = fact.select("id", *[F.col(c).alias(f"f_{c}") for c in others], F.lit(True).alias("in_f"))
    j = r.join(f, "id", "full")
    differs = F.lit(False)
    for c in others:
        differs = differs | ~F.col(f"r_{c}").eqNullSafe(F.col(f"f_{c}"))
    status = (
        F.when(F.col("in_f").isNull(), F.lit("missing_in_fact"))
        .when(F.col("in_r").isNull(), F.lit("missing_in_raw"))
        .when(differs, F.lit("different"))
    )
    return j.select("id", status.alias("status")).where(F.col("status").isNotNull())


def fact_area_join(fact: DataFrame, area_keys: DataFrame) -> DataFrame:
    """Fact rows with their area's surrogate key, null when the area is unknown.

    The dimension has one row per place, but nothing bounds the number of
    places, so the join strategy is left to adaptive execution: it
    broadcasts the dimension when its measured size is small and falls back
    to a shuffled join otherwise.
    """
    dim = area_keys.select(F.col("area_name").alias("area"), "area_id")
    return fact.join(dim, "area", "left").select(*schemas.OBS_COLUMNS, "area_id")


def record_key(readings: DataFrame) -> DataFrame:
    """Key text and its MD5 for every stored reading."""
    kt = key_text(F.col("datetime"), F.col("area"), F.col("source"))
    return readings.select("id", kt.alias("key_text"), F.md5(kt).alias("computed_id"))


def audit_record_keys(readings: DataFrame) -> DataFrame:
    """Stored readings whose id differs from the key of their own values."""
    expected = record_id(F.col("datetime"), F.col("area"), F.col("source"))
    return readings.select("id", "datetime", "area", "source", expected.alias("expected_id")).where(
        ~F.col("id").eqNullSafe(F.col("expected_id"))
    )


def history_hours(readings: DataFrame) -> DataFrame:
    """How many different hours of each place and date the stored history feed has."""
    return (
        readings.where(F.col("source") == schemas.WEATHERAPI)
        .groupBy("area", calendar_date(F.col("datetime")).alias("request_date"))
        .agg(F.count_distinct("datetime").alias("hours_present"))
    )


def missing_history_requests(
    locations: DataFrame, readings: DataFrame, start: dt.date, end: dt.date
) -> DataFrame:
    """One-day history requests needed where the stored history lacks hours."""
    lo = dt.datetime.combine(start, dt.time())
    hi = dt.datetime.combine(end + dt.timedelta(days=1), dt.time())
    present = history_hours(
        readings.where((F.col("datetime") >= wall_clock_literal(lo)) & (F.col("datetime") < wall_clock_literal(hi)))
    )
    days = locations.select("area").distinct().select(
        "area", F.explode(F.sequence(F.lit(start), F.lit(end))).alias("request_date")
    )
    return (
        days.join(present, ["area", "request_date"], "left")
        .select(
            "area",
            "request_date",
            F.coalesce("hours_present", F.lit(0)).cast("int").alias("hours_present"),
        )
        .where(F.col("hours_present") < 24)
    )


def _area_counts(payloads: DataFrame, readings: DataFrame) -> DataFrame:
    """Per non-null area text: distinct payloads and readings rows carrying it."""
    p = (
        payloads.where(F.col("area").isNotNull())
        .groupBy("area")
        .agg(F.count_distinct("payload_id").alias("payload_rows"))
    )
    r = readings.groupBy("area").agg(F.count("*").alias("reading_rows"))
    return p.join(r, "area", "full").select(
        "area",
        F.coalesce("payload_rows", F.lit(0)).alias("payload_rows"),
        F.coalesce("reading_rows", F.lit(0)).alias("reading_rows"),
    )


def unlisted_areas(locations: DataFrame, payloads: DataFrame, readings: DataFrame) -> DataFrame:
    """Area texts carried by payloads or readings but missing from the place list."""
    listed = locations.select("area").distinct()
    return _area_counts(payloads, readings).join(listed, "area", "left_anti")


def area_spelling_variants(
    locations: DataFrame, payloads: DataFrame, readings: DataFrame
) -> DataFrame:
    """Area texts whose folded form (NFC, trimmed, lower case) another text shares."""
    from pyspark.sql import Window

    listed = locations.select("area").distinct().withColumn("in_locations", F.lit(True))
    texts = (
        _area_counts(payloads, readings)
        .join(listed, "area", "full")
        .select(
            "area",
            F.coalesce("in_locations", F.lit(False)).alias("in_locations"),
            F.coalesce("payload_rows", F.lit(0)).cast("bigint").alias("payload_rows"),
            F.coalesce("reading_rows", F.lit(0)).cast("bigint").alias("reading_rows"),
        )
        .withColumn("folded", fold_area(F.col("area")))
    )
    n = F.count("*").over(Window.partitionBy("folded"))
    return texts.withColumn("_n", n).where(F.col("_n") > 1).select(
        "area", "folded", "in_locations", "payload_rows", "reading_rows"
    )


def late_landings(payloads: DataFrame, threshold: dt.timedelta = dt.timedelta(hours=1)) -> DataFrame:
    """Distinct payloads that landed more than ``threshold`` after their fetch."""
    delay_us = F.timestamp_diff("MICROSECOND", F.col("fetched_at"), F.col("landed_at"))
    limit_us = int(threshold / dt.timedelta(microseconds=1))
    return (
        payloads.select("payload_id", "poll_id", "area", "source", "fetched_at", "landed_at")
        .where(delay_us > F.lit(limit_us))
        .dropDuplicates(["payload_id"])
        .withColumn("delay_seconds", F.floor(delay_us / F.lit(1_000_000)).cast("bigint"))
    )


# Plain SQL stating what several reports return, over tables named as the
# stored ones (``readings``, ``fact_readings``, ``area_keys``, ``payloads``,
# ``locations``); used to test the DataFrame plans above.
SOURCE_DAILY_MEANS_SQL = """
SELECT CAST(datetime AS DATE) AS date, area, source,
       avg(temperature) AS avg_temperature, count(*) AS n_rows
FROM readings
GROUP BY 1, area, source
"""

LOCAL_DAY_MEANS_SQL = """
SELECT CAST(datetime + INTERVAL 8 HOUR AS DATE) AS local_date, area,
       avg(temperature) AS avg_temperature
FROM readings
GROUP BY 1, area
"""

HOURLY_MEAN_SQL = """
SELECT area, datetime, avg(temperature) AS avg_temperature, count(*) AS n_rows
FROM readings
GROUP BY area, datetime
"""

DISTINCT_AREAS_SQL = "SELECT DISTINCT area FROM readings"

LOCAL_TIME_VIEW_SQL = """
SELECT id, datetime, temperature, area, source, created_at,
       datetime + INTERVAL 8 HOUR AS local_datetime
FROM readings
"""

AREA_FRESHNESS_SQL = """
SELECT area, max(datetime) AS last_datetime, max(created_at) AS last_created_at,
       count(*) AS n_rows
FROM readings
GROUP BY area
"""

SOURCE_AGREEMENT_SQL = """
SELECT area, datetime, count(DISTINCT source) AS n_sources,
       min(temperature) AS min_temperature, max(temperature) AS max_temperature,
       max(temperature) - min(temperature) AS spread
FROM readings
WHERE temperature IS NOT NULL AND NOT isnan(temperature)
GROUP BY area, datetime
HAVING count(DISTINCT source) >= 2
"""

UNUSABLE_TEMPERATURES_SQL = """
SELECT area, source, CAST(datetime AS DATE) AS date,
       count(*) FILTER (WHERE temperature IS NULL) AS n_null,
       count(*) FILTER (WHERE isnan(temperature)) AS n_nan
FROM readings
WHERE temperature IS NULL OR isnan(temperature)
GROUP BY area, source, 3
"""

HOURLY_COVERAGE_SQL = """
SELECT area, source, CAST(datetime AS DATE) AS date,
       count(DISTINCT datetime) AS hours,
       count(DISTINCT datetime) FILTER (
           WHERE temperature IS NOT NULL AND NOT isnan(temperature)) AS valued
FROM readings
GROUP BY area, source, 3
"""

SOURCE_SHARE_MONTHLY_SQL = """
WITH per AS (
    SELECT CAST(date_trunc('month', CAST(datetime AS DATE)) AS DATE) AS month_start,
           area, source,
           count(*) FILTER (
               WHERE temperature IS NOT NULL AND NOT isnan(temperature)) AS n_rows
    FROM readings
    GROUP BY 1, area, source
)
SELECT month_start, area, source, n_rows,
       CASE WHEN sum(n_rows) OVER w > 0 THEN n_rows / sum(n_rows) OVER w END AS share
FROM per
WINDOW w AS (PARTITION BY month_start, area)
"""

RECONCILE_FACT_RAW_SQL = """
SELECT coalesce(r.id, f.id) AS id,
       CASE WHEN f.id IS NULL THEN 'missing_in_fact'
            WHEN r.id IS NULL THEN 'missing_in_raw'
            ELSE 'different' END AS status
FROM readings r FULL OUTER JOIN fact_readings f ON r.id = f.id
WHERE r.id IS NULL OR f.id IS NULL
   OR r.datetime IS DISTINCT FROM f.datetime
   OR r.temperature IS DISTINCT FROM f.temperature
   OR r.area IS DISTINCT FROM f.area
   OR r.source IS DISTINCT FROM f.source
   OR r.created_at IS DISTINCT FROM f.created_at
"""

FACT_AREA_JOIN_SQL = """
SELECT f.id, f.datetime, f.temperature, f.area, f.source, f.created_at, k.area_id
FROM fact_readings f LEFT JOIN area_keys k ON k.area_name = f.area
"""

LATE_LANDINGS_SQL = """
SELECT DISTINCT payload_id, poll_id, area, source, fetched_at, landed_at,
       CAST(floor(date_diff('microsecond', fetched_at, landed_at) / 1000000) AS BIGINT)
           AS delay_seconds
FROM payloads
WHERE date_diff('microsecond', fetched_at, landed_at) > CAST(3600000000 AS BIGINT)
"""

UNLISTED_AREAS_SQL = """
WITH p AS (SELECT area, count(DISTINCT payload_id) AS payload_rows
           FROM payloads WHERE area IS NOT NULL GROUP BY area),
     r AS (SELECT area, count(*) AS reading_rows FROM readings GROUP BY area)
SELECT coalesce(p.area, r.area) AS area,
       coalesce(payload_rows, 0) AS payload_rows,
       coalesce(reading_rows, 0) AS reading_rows
FROM p FULL OUTER JOIN r ON p.area = r.area
WHERE coalesce(p.area, r.area) NOT IN (SELECT area FROM locations)
"""

MISSING_HOURS_SQL = """
WITH hours AS (
    SELECT DISTINCT area, source, date_trunc('hour', datetime) AS h FROM readings
),
spans AS (SELECT area, source, min(h) AS lo, max(h) AS hi FROM hours GROUP BY area, source),
grid AS (
    SELECT area, source, unnest(generate_series(lo, hi, INTERVAL 1 HOUR)) AS datetime FROM spans
)
SELECT g.area, g.source, g.datetime
FROM grid g ANTI JOIN hours h ON g.area = h.area AND g.source = h.source AND g.datetime = h.h
"""

# Default dashboard range used by the range jobs: the first seven days of the
# stored series.
TIME_RANGE_FILTER_SQL = """
SELECT * FROM readings
WHERE datetime >= (SELECT min(datetime) FROM readings)
  AND datetime < (SELECT min(datetime) FROM readings) + INTERVAL 7 DAY
"""

MISSING_HISTORY_REQUESTS_SQL = """
WITH bounds AS (
    SELECT CAST(min(datetime) AS DATE) AS lo,
           CAST(max(datetime) AS DATE) AS hi FROM readings
),
days AS (
    SELECT a.area, CAST(unnest(generate_series(b.lo, b.hi, INTERVAL 1 DAY)) AS DATE) AS request_date
    FROM (SELECT DISTINCT area FROM locations) a, bounds b
),
present AS (
    SELECT area, CAST(datetime AS DATE) AS request_date, count(DISTINCT datetime) AS n
    FROM readings WHERE source = 'WeatherAPI.com' GROUP BY 1, 2
)
SELECT d.area, d.request_date, CAST(coalesce(p.n, 0) AS INTEGER) AS hours_present
FROM days d LEFT JOIN present p ON p.area = d.area AND p.request_date = d.request_date
WHERE coalesce(p.n, 0) < 24
"""

AREA_SPELLING_VARIANTS_SQL = """
WITH p AS (SELECT area, count(DISTINCT payload_id) AS payload_rows
           FROM payloads WHERE area IS NOT NULL GROUP BY area),
     r AS (SELECT area, count(*) AS reading_rows FROM readings GROUP BY area),
     l AS (SELECT DISTINCT area FROM locations),
     texts AS (
         SELECT coalesce(l.area, p.area, r.area) AS area,
                l.area IS NOT NULL AS in_locations,
                coalesce(p.payload_rows, 0) AS payload_rows,
                coalesce(r.reading_rows, 0) AS reading_rows
         FROM l FULL OUTER JOIN p ON l.area = p.area
                FULL OUTER JOIN r ON coalesce(l.area, p.area) = r.area
     ),
     folded AS (
         SELECT *, lower(regexp_replace(nfc_normalize(area), '^\\s+|\\s+$', '', 'g')) AS folded
         FROM texts
     )
SELECT area, folded, in_locations, payload_rows, reading_rows
FROM folded
WHERE folded IN (SELECT folded FROM folded GROUP BY folded HAVING count(*) > 1)
"""

_KEY_TEXT_SQL = """
    CASE WHEN epoch_us(datetime) % 1000000 <> 0
         THEN strftime(datetime, '%Y-%m-%d %H:%M:%S.%f')
         ELSE strftime(datetime, '%Y-%m-%d %H:%M:%S') END || area || source
"""

RECORD_KEY_SQL = f"""
SELECT id, {_KEY_TEXT_SQL} AS key_text, md5({_KEY_TEXT_SQL}) AS computed_id
FROM readings
"""

AUDIT_RECORD_KEYS_SQL = f"""
SELECT id, datetime, area, source, md5({_KEY_TEXT_SQL}) AS expected_id
FROM readings
WHERE id IS DISTINCT FROM md5({_KEY_TEXT_SQL})
"""
