"""Applying polls in turn onto the raw table, first write wins.

A poll is one place at one hour: nine provider responses. Polls are applied
in a stated order (poll time then poll id for the batch loader, arrival first
for the stream). A poll fails and adds nothing when one of its payloads is
rejected, or when a key that is not yet stored occurs on two of its rows;
otherwise each of its rows with an unseen key is added, and that key counts
as stored from then on.

Applying polls one by one would be a serial loop over all history. Instead
the result is computed with joins and aggregations over all polls at once:

* a key's row is added by the earliest loaded poll that carries it;
* a poll that carries a new key twice fails unless an earlier loaded poll
  carried that key exactly once (only such a poll can have added it).

Only the second rule is recursive, and only for the few keys that occur twice
in one poll (repeated local hours around daylight-saving changes). Those keys
and their carriers are cut out into a small checkpointed table and resolved
by a fixed-point loop over poll statuses; every round settles at least the
earliest undecided poll, so the loop ends and the result is exact.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from thermoflow.functions.calendar import months_together
from thermoflow.functions.timekeys import record_id
from thermoflow.operators.keyfilter import may_match
from thermoflow.session import materialize, scratch_path, write_stage
from thermoflow.sources import feeds

BATCH_ORDER = ("poll_time", "poll_id")
STREAM_ORDER = ("arrival", "poll_time", "poll_id")

LOADED = "loaded"
FAILED = "failed"
PENDING = "pending"
DUPLICATE_NEW_KEY = "duplicate_new_key"


def poll_key(order: tuple[str, ...]) -> Column:
    """A comparable struct of a poll's ordering columns."""
    return F.struct(*[F.col(c) for c in order])


def polls_of(validated: DataFrame) -> DataFrame:
    """One row per poll from validated payloads that carry poll columns."""
    return validated.groupBy("poll_id").agg(
        F.first("poll_time").alias("poll_time"),
        F.first("arrival").alias("arrival"),
        F.first("poll_reason").alias("poll_reason"),
        F.count("*").alias("n_payloads"),
        F.sum(F.when(F.col("reason").isNull(), F.size("elements"))).alias("n_rows"),
    )


def _repeated_keys(validated: DataFrame, stored_ids: DataFrame, order: tuple[str, ...]) -> DataFrame:
    """New keys that occur twice in some poll, with every poll that carries them: poll_id, id, n, ord.

    Small: only repeated local hours produce them. They are looked for in the few payloads
    that may repeat hours, and their carriers where the payloads are, so no row is moved
    that has no such key.
    """
    spark, hour = validated.sparkSession, ["area", "source", "datetime"]

    def hours(payloads: DataFrame) -> DataFrame:
        columns = sorted({"poll_id", *order})
        rows = payloads.select(*columns, "area", "source", F.explode("elements.datetime").alias("datetime"))
        return rows.withColumn("_hour", F.xxhash64(*hour))

    key = record_id(F.col("datetime"), F.col("area"), F.col("source"))
    twice = hours(validated.where("may_repeat")).groupBy("poll_id", *hour, "_hour").count().where("count > 1")
    repeated = write_stage(twice.select(*hour, "_hour", key.alias("id")).distinct(), scratch_path(spark, "repeated"))
    stored = may_match(stored_ids.select("id"), repeated, "id")
    new = write_stage(repeated.join(stored, "id", "left_anti"), scratch_path(spark, "repeated-new"))
    carried = may_match(hours(validated), new, "_hour").drop("_hour").join(new.drop("_hour"), hour)
    per_poll = carried.groupBy("id", *sorted({"poll_id", *order})).agg(F.count("*").alias("n"))
    return materialize(per_poll.select("poll_id", "id", "n", poll_key(order).alias("ord")))


def _resolve_statuses(focus: DataFrame, polls: DataFrame) -> DataFrame:
    """Status per poll: loaded or failed, with the failure reason."""
    dup_polls = focus.where(F.col("n") >= 2).select("poll_id").distinct().withColumn("dup", F.lit(True))
    status = (
        polls.select("poll_id", "poll_reason")
        .join(dup_polls, "poll_id", "left")
        .select(
            "poll_id",
            F.when(F.col("poll_reason").isNotNull(), F.lit(FAILED))
            .when(F.col("dup"), F.lit(PENDING))
            .otherwise(F.lit(LOADED))
            .alias("status"),
            F.when(F.col("poll_reason").isNotNull(), F.col("poll_reason")).alias("reason"),
        )
    )
    status = materialize(status)
    while True:
        pend = status.where(F.col("status") == PENDING)
        if pend.isEmpty():
            return status
        st = status.select("poll_id", "status")
        singles = (
            focus.where(F.col("n") == 1)
            .join(st, "poll_id")
            .groupBy("id")
            .agg(
                F.min(F.when(F.col("status") == LOADED, F.col("ord"))).alias("first_ok"),
                F.min(F.when(F.col("status") == PENDING, F.col("ord"))).alias("first_pend"),
            )
        )
        checks = (
            focus.where(F.col("n") >= 2)
            .join(pend.select("poll_id"), "poll_id", "left_semi")
            .join(singles, "id", "left")
            .select(
                "poll_id",
                F.when(F.col("first_ok") < F.col("ord"), F.lit(1))
                .when(
                    (F.col("first_pend").isNull() | (F.col("first_pend") > F.col("ord"))),
                    F.lit(2),
                )
                .otherwise(F.lit(0))
                .alias("verdict"),
            )
            .groupBy("poll_id")
            .agg(
                F.max((F.col("verdict") == 2).cast("int")).alias("uncovered"),
                F.min((F.col("verdict") == 1).cast("int")).alias("all_covered"),
            )
        )
        updated = status.join(checks, "poll_id", "left").select(
            "poll_id",
            F.when(F.col("status") != PENDING, F.col("status"))
            .when(F.col("uncovered") == 1, F.lit(FAILED))
            .when(F.col("all_covered") == 1, F.lit(LOADED))
            .otherwise(F.lit(PENDING))
            .alias("status"),
            F.when(F.col("status") != PENDING, F.col("reason"))
            .when(F.col("uncovered") == 1, F.lit(DUPLICATE_NEW_KEY))
            .alias("reason"),
        )
        status = materialize(updated)


def apply_polls(
    validated: DataFrame,
    polls: DataFrame,
    stored_ids: DataFrame,
    order: tuple[str, ...] = BATCH_ORDER,
) -> tuple[DataFrame, DataFrame]:
    """Apply polls in turn; return ``(added, outcomes)``.

    ``validated`` are parsed payloads with their poll's columns, read several times, so
    they should be written before; ``polls`` has one row per poll (:func:`polls_of`);
    ``stored_ids`` holds the keys stored before the first poll. ``added`` holds the six
    raw columns of every added row plus the adding ``poll_id``, those of a month together; ``outcomes`` has one row
    per poll with ``status``, ``reason``, ``new_rows`` and ``known_rows``.
    """
    spark = validated.sparkSession
    sound = validated.where(F.col("poll_reason").isNull())
    status = _resolve_statuses(_repeated_keys(sound, stored_ids, order), polls)
    # Written, so that their size is known: being few, they go to where the payloads are.
    failed = write_stage(status.where(F.col("reason") == DUPLICATE_NEW_KEY).select("poll_id"), scratch_path(spark, "failed"))
    rows = feeds.flatten_by_day(sound.join(failed, "poll_id", "left_anti"), keep=[c for c in order if c != "poll_id"])
    first = F.min(F.struct(*order, "payload_id", "position", "temperature", "created_at"))
    earliest = rows.groupBy(*feeds.HOUR_KEY).agg(first.alias("first")).select(
        "datetime",
        "first.temperature",
        "area",
        "source",
        "first.created_at",
        "first.poll_id",
    )
    # Ids follow from the other columns and take most of the room, so these are written without.
    key = record_id(F.col("datetime"), F.col("area"), F.col("source"))
    earliest = write_stage(earliest, scratch_path(spark, "earliest")).withColumn("id", key)
    stored = may_match(stored_ids.select("id"), earliest, "id")
    new = months_together(earliest.join(stored, "id", "left_anti").drop("id"))
    added = write_stage(new, scratch_path(spark, "added")).withColumn("id", key)
    per_poll_new = added.groupBy("poll_id").agg(F.count("*").alias("new_rows"))
    outcomes = (
        polls.select("poll_id", "poll_time", "n_rows")
        .join(status, "poll_id")
        .join(per_poll_new, "poll_id", "left")
        .select(
            "poll_id",
            "poll_time",
            "status",
            "reason",
            F.when(F.col("status") == LOADED, F.coalesce("new_rows", F.lit(0)))
            .cast("bigint")
            .alias("new_rows"),
            F.when(
                F.col("status") == LOADED,
                F.coalesce("n_rows", F.lit(0)) - F.coalesce("new_rows", F.lit(0)),
            )
            .cast("bigint")
            .alias("known_rows"),
        )
    )
    return added, outcomes


def earliest_poll_rows(rows: DataFrame) -> DataFrame:
    """One row per key: the one from the earliest poll that carried it.

    Polls are ordered by poll time then poll id, rows inside a poll by
    payload id then position. Later values are dropped, never averaged.
    """
    if "day" in rows.columns:  # rows of flatten_by_day are grouped where they are
        first = F.min(F.struct("poll_time", "poll_id", "payload_id", "position", "temperature", "created_at"))
        id_ = record_id(F.col("datetime"), F.col("area"), F.col("source")).alias("id")
        found = rows.groupBy(*feeds.HOUR_KEY).agg(first.alias("first")).select("datetime", "area", "source", id_, "first.*")
        return found.select(*feeds.FLAT_COLUMNS)
    cols = [c for c in rows.columns if c not in ("poll_time",)]
    w = F.min(
        F.struct("poll_time", "poll_id", "payload_id", "position", F.struct(*cols).alias("r"))
    )
    return rows.groupBy("id").agg(w.alias("w")).select(
        *[F.col(f"w.r.{c}").alias(c) for c in cols]
    )


def new_rows_anti_join(validated: DataFrame, stored: DataFrame) -> DataFrame:
    """Rows of accepted payloads whose key is not in the stored table; only the key is compared.

    Many payloads carry the same hours. So each hour's key is looked up once, and what is
    stored of a day meets the payloads' parts of that day; single rows are never moved.
    ``validated`` are read twice, so they should be written before.
    """
    day = ["area", "source", "day"]
    key = record_id(F.col("datetime"), F.col("area"), F.col("source"))
    hours = feeds.flatten_by_day(validated).select(*feeds.HOUR_KEY).distinct().withColumn("id", key)
    known = may_match(hours, stored, "id").join(stored.select("id"), "id", "left_semi")
    by_day = known.groupBy(*day).agg(F.collect_set("datetime").alias("known"))
    rows = feeds.part_rows(feeds.day_parts(validated).join(by_day, day, "left"))
    is_known = F.coalesce(F.array_contains("known", F.col("datetime")), F.lit(False))
    return rows.where(~is_known).withColumn("id", key).select(*feeds.FLAT_COLUMNS)


def key_violations(rows: DataFrame) -> DataFrame:
    """Keys that occur on more than one row of one poll, with their count."""
    return (
        rows.groupBy("poll_id", "id")
        .agg(F.count("*").alias("n"))
        .where(F.col("n") > 1)
    )
