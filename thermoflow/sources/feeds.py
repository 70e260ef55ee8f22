"""Parsing, validating and flattening the three provider feeds.

Sound bodies are read in bulk (:mod:`thermoflow.sources.bodies`). Any other is parsed
once into a VARIANT with ``try_parse_json``. The few parts the loader uses are lifted
into one uniform array of ``(time, temperature)`` element pairs per payload:

* parallel arrays: ``hourly.time[i]`` with ``hourly.temperature_2m[i]``;
* per-day history: ``forecast.forecastday[0].hour[i]`` with its ``time`` and
  ``temp_c``;
* timeline: ``data.timelines[0].intervals[i]`` with its ``startTime`` and
  ``values.temperature``.

Elements stay VARIANT until they are checked, so a string where a number
belongs is named as a bad value rather than silently turned into null. The
check and the flattening read the same per-element struct, computed once.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from thermoflow import schemas
from thermoflow.functions.timekeys import record_id, to_utc, wall_clock
from thermoflow.sources.bodies import sound_body
from thermoflow.sources.tables import dedup_landed_payloads

# Reject reasons, in the order they are tested; the first that applies wins.
REASONS = (
    "unknown_source",
    "null_area",
    "not_json",
    "missing_field",
    "empty_array",
    "length_mismatch",
    "bad_time",
    "bad_value",
)

#: What rows of one record key share. The day follows from the hour; rows are kept together by it.
HOUR_KEY = ["area", "source", "day", "datetime"]

FLAT_COLUMNS = [f.name for f in schemas.FLAT_ROWS.fields]

_NUMBER_TYPES = ("BIGINT", "INT", "SMALLINT", "TINYINT", "DOUBLE", "FLOAT")


def _get(v: Column | str, path: str, type_: str) -> Column:
    """``try_variant_get`` on a column: null when the path is absent or mistyped."""
    c = F.col(v) if isinstance(v, str) else v
    return F.try_variant_get(c, path, type_)


def _is_number(x: Column) -> Column:
    kind = F.schema_of_variant(x)
    return kind.isin(*_NUMBER_TYPES) | kind.startswith("DECIMAL")


def _element(t: Column, x: Column) -> Column:
    """Checked form of one element: its time text, wall clock and temperature."""
    text = _get(t, "$", "string")
    temp_ok = x.isNull() | F.is_variant_null(x) | _is_number(x)
    return F.struct(
        text.alias("time_text"),
        wall_clock(text).alias("datetime"),
        F.when(temp_ok, _get(x, "$", "double")).alias("temperature"),
        temp_ok.alias("temp_ok"),
    )


def parse_payloads(payloads: DataFrame) -> DataFrame:
    """Add the parsed element array and the reject reason to each payload.

    Adds ``elements`` (array of checked element structs, null when the feed's
    containers are missing), ``reason`` (null for an accepted payload) and ``zone``
    (the time zone that the body names, if any).
    """
    src = F.col("source")
    df = payloads.withColumn("_sound", sound_body(src, F.col("body")))
    unusual = F.col("_sound.elements").isNull()
    df = df.withColumn("_v", F.when(unusual, F.try_parse_json("body")))
    is_object = F.col("_v").isNotNull() & F.col("body").rlike(r"^\s*\{")

    om_time = _get("_v", "$.hourly.time", "array<variant>")
    om_temp = _get("_v", "$.hourly.temperature_2m", "array<variant>")
    wa_days = _get("_v", "$.forecast.forecastday", "array<variant>")
    wa_hours = _get("_v", "$.forecast.forecastday[0].hour", "array<variant>")
    tm_lines = _get("_v", "$.data.timelines", "array<variant>")
    tm_steps = _get("_v", "$.data.timelines[0].intervals", "array<variant>")
    df = df.withColumns(
        {
            "_om_time": F.when(src == schemas.OPEN_METEO, om_time),
            "_om_temp": F.when(src == schemas.OPEN_METEO, om_temp),
            "_wa_days": F.when(src == schemas.WEATHERAPI, wa_days),
            "_wa_hours": F.when(src == schemas.WEATHERAPI, wa_hours),
            "_tm_lines": F.when(src == schemas.TOMORROW, tm_lines),
            "_tm_steps": F.when(src == schemas.TOMORROW, tm_steps),
        }
    )
    omt, omx = F.col("_om_time"), F.col("_om_temp")
    wad, wah = F.col("_wa_days"), F.col("_wa_hours")
    tml, tms = F.col("_tm_lines"), F.col("_tm_steps")

    missing = (
        F.when(src == schemas.OPEN_METEO, omt.isNull() | omx.isNull())
        .when(src == schemas.WEATHERAPI, wad.isNull() | ((F.size(wad) > 0) & wah.isNull()))
        .otherwise(tml.isNull() | ((F.size(tml) > 0) & tms.isNull()))
    )
    empty = (
        F.when(src == schemas.OPEN_METEO, F.size(omt) == 0)
        .when(src == schemas.WEATHERAPI, F.size(wad) == 0)
        .otherwise((F.size(tml) == 0) | (F.size(tms) == 0))
    )
    mismatch = (src == schemas.OPEN_METEO) & (F.size(omt) != F.size(omx))

    pairs = (
        F.when(
            src == schemas.OPEN_METEO,
            F.transform(
                F.arrays_zip(omt.alias("t"), omx.alias("x")),
                lambda p: _element(p["t"], p["x"]),
            ),
        )
        .when(
            src == schemas.WEATHERAPI,
            F.transform(
                wah, lambda e: _element(_get(e, "$.time", "variant"), _get(e, "$.temp_c", "variant"))
            ),
        )
        .otherwise(
            F.transform(
                tms,
                lambda e: _element(
                    _get(e, "$.startTime", "variant"),
                    _get(e, "$.values.temperature", "variant"),
                ),
            )
        )
    )
    def checked(els: Column) -> Column:
        reason = (
            F.when(~src.isin(*schemas.SOURCES) | src.isNull(), F.lit("unknown_source"))
            .when(F.col("area").isNull(), F.lit("null_area"))
            .when(~is_object, F.lit("not_json"))
            .when(missing, F.lit("missing_field"))
            .when(empty, F.lit("empty_array"))
            .when(mismatch, F.lit("length_mismatch"))
            .when(F.exists(els, lambda e: e["datetime"].isNull()), F.lit("bad_time"))
            .when(F.exists(els, lambda e: ~e["temp_ok"]), F.lit("bad_value"))
        )
        return F.struct(els.alias("elements"), reason.alias("reason"))

    # The element array is bound once as a lambda argument, so the parse and
    # the checks share one evaluation; reading its two fields from one column
    # keeps the optimizer from copying the expensive expression into both.
    df = df.withColumn("_checked", F.when(unusual, F.transform(F.array(pairs), checked)[0]))
    helper = [c for c in df.columns if c.startswith("_")]
    return df.withColumns(
        {
            "elements": F.coalesce("_sound.elements", "_checked.elements"),
            "reason": F.when(unusual, F.col("_checked.reason")).when(F.col("area").isNull(), F.lit("null_area")),
            "zone": F.when(~unusual, F.col("_sound.zone"))
            .when(src == schemas.OPEN_METEO, _get("_v", "$.timezone", "string"))
            .when(src == schemas.WEATHERAPI, _get("_v", "$.location.tz_id", "string")),
        }
    ).drop(*helper)


def reason_rank(reason: Column) -> Column:
    """1-based position of a reason in :data:`REASONS`; null for none."""
    return F.when(
        reason.isNotNull(), F.array_position(F.array(*[F.lit(r) for r in REASONS]), reason)
    )


def bare(parsed: DataFrame) -> DataFrame:
    """Parsed payloads without their bodies, and with only time and temperature of each element."""
    return parsed.drop("body").withColumn("elements", F.transform("elements", lambda e: F.struct(e["datetime"].alias("datetime"), e["temperature"].alias("temperature"))))


def validated_payloads(
    payloads: DataFrame, with_polls: bool = False, shape: Callable[[DataFrame], DataFrame] | None = None
) -> DataFrame:
    """Distinct landed payloads with their elements and reject reason.

    With ``with_polls`` each payload also carries its poll's ``poll_time``
    (earliest ``fetched_at``), ``arrival`` (latest ``landed_at``),
    ``poll_reason`` (the poll's rejected payload whose reason comes first, or
    null) and ``may_repeat``. These are window aggregates over the poll, computed
    on the partitioning that deduplication already produced, so they cost no extra
    shuffle.

    Payloads are parsed where they are read, and moved once. ``shape``, such as
    :func:`bare`, says in what form.
    """
    parsed = parse_payloads(payloads)
    df = _distinct(shape(parsed) if shape else parsed)
    return with_poll_columns(df) if with_polls else df


def _hour_by_hour(first: Column, count: Column) -> Column:
    """``count`` times an hour apart, from ``first`` on; null if that is null."""
    return F.sequence(first, first + F.make_dt_interval(F.lit(0), count - 1), F.make_dt_interval(F.lit(0), F.lit(1)))


def _pack_times(df: DataFrame, times: str) -> DataFrame:
    """Replace an array of times by its first time, in ``_from``, where they are an hour apart.

    Nearly all are, and a time for each value would take much room when payloads are moved.
    """
    first = F.get(times, F.lit(0))
    regular = F.col(times) == _hour_by_hour(first, F.size(times))
    return df.withColumn("_from", F.when(regular, first)).withColumn(times, F.when(F.col("_from").isNull(), F.col(times)))


def _unpacked_times(times: str, values: str) -> Column:
    """The array that :func:`_pack_times` was given; ``values`` has as many elements."""
    return F.coalesce(times, _hour_by_hour(F.col("_from"), F.size(values)))


def _distinct(parsed: DataFrame) -> DataFrame:
    """Each parsed payload once.

    They are moved with an array for each field of their elements. Payloads share their hours,
    so that these arrays compress far better than elements one by one.
    """
    fields = parsed.schema["elements"].dataType.elementType.names
    apart = parsed.withColumns({f"_{f}": F.col("elements")[f] for f in fields}).drop("elements")
    once = dedup_landed_payloads(_pack_times(apart, "_datetime"))
    arrays = {f: F.col(f"_{f}") for f in fields} | {"datetime": _unpacked_times("_datetime", "_temperature")}
    return once.withColumn("elements", F.arrays_zip(*[a.alias(f) for f, a in arrays.items()])).select(*parsed.columns)


def _may_repeat() -> Column:
    """False for payloads none of whose hours can occur twice among those of their poll.

    Only payloads of one place and provider share hours, and only if the spans between
    their first and last hours overlap.
    """
    times = F.when(F.col("reason").isNull(), F.col("elements")["datetime"])
    first, last = F.array_min(times), F.array_max(times)
    in_turn = Window.partitionBy("poll_id", "area", "source").orderBy(first)
    reached = F.max(last).over(in_turn.rowsBetween(Window.unboundedPreceding, -1))
    within = F.size(F.array_distinct(times)) < F.size(times)
    return F.coalesce(within, F.lit(False)) | F.coalesce(reached >= first, F.lit(False)) | F.coalesce(F.lead(first).over(in_turn) <= last, F.lit(False))


def with_poll_columns(df: DataFrame) -> DataFrame:
    """Add ``poll_time``, ``arrival``, ``poll_reason`` and ``may_repeat`` to distinct parsed payloads."""
    w = Window.partitionBy("poll_id")
    rank = F.min(reason_rank(F.col("reason"))).over(w)
    return df.withColumns(
        {
            "may_repeat": _may_repeat(),
            "poll_time": F.min("fetched_at").over(w),
            "arrival": F.max("landed_at").over(w),
            "poll_reason": F.when(
                rank.isNotNull(),
                F.element_at(F.array(*[F.lit(r) for r in REASONS]), rank.cast("int")),
            ),
        }
    )


def rejected_payloads(payloads: DataFrame) -> DataFrame:
    """Distinct payloads that are rejected, with body and reason; no other body is moved."""
    return dedup_landed_payloads(parse_payloads(payloads).drop("elements", "zone").where(F.col("reason").isNotNull()))


def validate_payloads(payloads: DataFrame) -> DataFrame:
    """One row per distinct payload with its reject reason, null when accepted."""
    # Copies are dropped after parsing, so that no body is shuffled.
    reasons = parse_payloads(payloads).select("payload_id", "poll_id", "area", "source", "reason")
    return reasons.dropDuplicates(["payload_id"])


def reject_detail(payloads: DataFrame) -> DataFrame:
    """Every rejected payload, with the first element that fails a check.

    ``position`` and ``failed_check`` are null if the payload was rejected for
    another reason than its elements. An element that fails both checks counts
    as a bad time.
    """
    checks = F.transform("elements", lambda e: F.when(e["datetime"].isNull(), "bad_time").when(~e["temp_ok"], "bad_value"))
    first = F.array_position(F.transform(checks, lambda c: c.isNotNull()), True)
    by_element = F.col("reason").isin("bad_time", "bad_value")
    found = F.when(by_element, F.struct((first - 1).cast("int").alias("position"), F.filter(checks, lambda c: c.isNotNull())[0].alias("failed_check")))
    # Copies are dropped after parsing, so that no body is shuffled.
    detail = parse_payloads(payloads).select("payload_id", "poll_id", "area", "source", "reason", found.alias("found"))
    return detail.where(F.col("reason").isNotNull()).dropDuplicates(["payload_id"]).select(
        "payload_id", "poll_id", "area", "source", "reason", "found.position", "found.failed_check"
    )


def reject_summary(payloads: DataFrame) -> DataFrame:
    """Rejected distinct payloads per provider, reason and landing day.

    A monitoring view of feed health: a provider that starts sending error
    objects or cut-off bodies shows up as a jump in one reason on one day.
    """
    return (
        validated_payloads(payloads)
        .where(F.col("reason").isNotNull())
        .groupBy("source", "reason", F.col("landed_at").cast("date").alias("landed_date"))
        .agg(F.count("*").alias("n_payloads"), F.count_distinct("poll_id").alias("n_polls"))
    )


def flatten(validated: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """One keyed row per element of every accepted payload.

    Rows carry the flattened columns, ``time_text`` unless the payloads are
    :func:`bare`, and any extra payload columns listed in ``keep``.
    """
    extra = list(keep or [])
    texts = ["e.time_text"] if "time_text" in validated.schema["elements"].dataType.elementType.names else []
    # Rejected payloads explode a null array and give no rows. A filter on
    # the reason would be pushed below the parse and repeat it.
    accepted = F.when(F.col("reason").isNull(), F.col("elements"))
    df = validated.select(
        "payload_id",
        "poll_id",
        "area",
        "source",
        "fetched_at",
        *extra,
        F.posexplode(accepted).alias("position", "e"),
    )
    return df.select(
        "payload_id",
        "poll_id",
        F.col("position").cast("int").alias("position"),
        record_id(F.col("e.datetime"), F.col("area"), F.col("source")).alias("id"),
        F.col("e.datetime").alias("datetime"),
        F.col("e.temperature").alias("temperature"),
        "area",
        "source",
        F.col("fetched_at").alias("created_at"),
        *texts,
        *extra,
    )


def flatten_by_day(validated: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """The rows of :func:`flatten`, without ``time_text`` and ``id``, with all of one area, source and ``day`` in one place.

    Whatever is grouped by :data:`HOUR_KEY` then moves no row again.
    """
    return part_rows(day_parts(validated, keep))


def part_rows(parts: DataFrame) -> DataFrame:
    """One row per element of the payload parts that :func:`day_parts` gives, with all their other columns."""
    elements = F.arrays_zip(_unpacked_times("times", "temperatures").alias("datetime"), F.col("temperatures").alias("temperature"))
    kept = [c for c in parts.columns if c not in ("first", "_from", "times", "temperatures")]
    rows = parts.select(*kept, "first", F.posexplode(elements).alias("place", "e"))
    return rows.select(*kept, (F.col("first") + F.col("place")).alias("position"), "e.*").withColumnRenamed("fetched_at", "created_at")


def day_parts(validated: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Accepted payloads cut into days, with all parts of one area, source and ``day`` in one place.

    They take a fraction of the room of single rows. Each has its elements' ``times``, packed,
    and ``temperatures``, and the position of the ``first`` of them in the payload.
    """
    extra = ["payload_id", "poll_id", "area", "source", "fetched_at", *(keep or [])]
    arrays = ["times", "temperatures"]

    def day(e: Column) -> Column:
        return e["datetime"].cast("date")

    # A part begins wherever the day differs from that of the element before.
    begins = F.transform("elements", lambda e, i: F.when((i == 0) | ~day(e).eqNullSafe(day(F.get("elements", i - 1))), i + 1))
    begun = validated.where(F.col("reason").isNull()).select(
        *extra,
        F.col("elements")["datetime"].alias("times"),
        F.col("elements")["temperature"].alias("temperatures"),
        F.filter(begins, lambda i: i.isNotNull()).alias("begins"),
    )
    ends = F.transform("begins", lambda i, n: F.struct(i.alias("begin"), F.coalesce(F.get("begins", n + 1), F.size("times") + 1).alias("end")))
    parts = begun.select(*extra, *arrays, F.inline(ends))
    size = F.col("end") - F.col("begin")
    parts = parts.select(
        *extra,
        F.get("times", F.col("begin") - 1).cast("date").alias("day"),
        (F.col("begin") - 1).alias("first"),
        *[F.slice(c, F.col("begin"), size).alias(c) for c in arrays],
    )
    return _pack_times(parts, "times").repartition("area", "source", "day")


def with_sound_elements(parsed: DataFrame) -> DataFrame:
    """Parsed payloads, those with bad elements accepted too; these elements have no ``datetime``.

    Payloads rejected for anything but single elements have none at all, since their times and
    temperatures may not belong together.
    """
    usable = F.col("reason").isNull() | F.col("reason").isin("bad_time", "bad_value")
    checked = F.transform("elements", lambda e: e.withField("datetime", F.when(e["temp_ok"], e["datetime"])))
    return parsed.withColumns({"elements": F.when(usable, checked), "reason": F.lit(None).cast("string")})


def sound_rows(validated: DataFrame) -> DataFrame:
    """The rows that :func:`flatten` gives, and the good ones of payloads with bad elements."""
    return flatten(with_sound_elements(validated)).where(F.col("id").isNotNull())


def _feed(payloads: DataFrame, source: str) -> DataFrame:
    rows = flatten(validated_payloads(payloads.where(F.col("source") == source), shape=bare))
    return rows.select(*FLAT_COLUMNS)


def ingest_parallel_arrays(payloads: DataFrame) -> DataFrame:
    """Rows of the parallel-array feed: time and temperature paired by position."""
    return _feed(payloads, schemas.OPEN_METEO)


def ingest_daily_history(payloads: DataFrame) -> DataFrame:
    """Rows of the per-day history feed: the hours of each payload's first day."""
    return _feed(payloads, schemas.WEATHERAPI)


def ingest_timeline(payloads: DataFrame) -> DataFrame:
    """Rows of the timeline feed: the first timeline's intervals, zone dropped."""
    return _feed(payloads, schemas.TOMORROW)


def union_feeds(payloads: DataFrame) -> DataFrame:
    """The rows of all three feeds as one batch, from one scan; duplicates are kept."""
    return batch_rows(payloads).select(*FLAT_COLUMNS)


def batch_rows(payloads: DataFrame, with_polls: bool = False, texts: bool = False) -> DataFrame:
    """The union of all feeds from one parse of the landed payloads.

    With ``with_polls`` rows carry ``poll_time``, ``arrival`` and ``poll_reason``
    of their poll, with ``texts`` the ``time_text`` that their time was read from.
    """
    keep = ["poll_time", "arrival", "poll_reason"] if with_polls else []
    return flatten(validated_payloads(payloads, with_polls=with_polls, shape=None if texts else bare), keep=keep)


def utc_rows(validated: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Flattened rows with ``datetime`` in UTC, and ids made from it.

    A time with a zone suffix is shifted by it. Any other is local time in the zone that
    its body names, or UTC if it names none.
    """
    return flatten(in_utc(validated), keep=keep)


def in_utc(validated: DataFrame) -> DataFrame:
    """Validated payloads with the times of their elements in UTC."""
    zone = F.col("zone")
    return validated.withColumn("elements", F.transform("elements", lambda e: e.withField("datetime", to_utc(e["time_text"], e["datetime"], zone))))


def conform_schema(rows: DataFrame) -> DataFrame:
    """Reduce flattened rows to the raw table's six columns, order and types.

    A missing column raises an analysis error; nothing is filled with nulls.
    """
    return rows.select(
        *[F.col(f.name).cast(f.dataType).alias(f.name) for f in schemas.OBSERVATIONS.fields]
    )


def normalize_timestamps(payloads: DataFrame) -> DataFrame:
    """Every distinct time spelling of accepted payloads with its wall clock."""
    rows = batch_rows(payloads, texts=True)
    return rows.groupBy("source", "time_text").agg(F.first("datetime").alias("datetime"))
