"""The hourly load: landed payloads to raw, then fact, dimension and marts.

Every step is safe to repeat. What a load is going to write (rows, poll outcomes,
rejected and judged payloads) is recorded before any table changes. A load that
stopped is finished from its record before the next one is planned, so no poll is
judged twice on half-changed tables. Fact table, dimension and marts add the rows of the
loads that they don't cover yet, so the work of a load follows its new rows.
"""

from __future__ import annotations

import time

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, StructField, StructType

from thermoflow import schemas
from thermoflow.functions.calendar import months_together
from thermoflow.functions.timekeys import record_id
from thermoflow.operators import loads, marts, polls
from thermoflow.operators.keyfilter import may_match
from thermoflow.plans.warehouse import TABLES, Warehouse
from thermoflow.session import materialize, scratch_path, write_stage
from thermoflow.sources import feeds

WAREHOUSE_TABLES = ("raw", "fact", "dim_area", "poll_outcomes", "judged_payloads", "quarantine", "load_log", "mart_log", "downstream_log")

# The tables that a load record fills, in the order of writing, and what tells their rows apart.
RECORDED = {"raw": ["id"], "quarantine": ["payload_id"], "poll_outcomes": ["poll_id", "run_at"], "judged_payloads": ["payload_id"]}

# Marks recorded raw rows whose id is the key of their own time, area and source.
ID_FOLLOWS = "id_follows"


class KeyViolation(RuntimeError):
    """Rows about to be appended would repeat or omit the raw table's key."""


def check_keys(rows: DataFrame) -> None:
    """Fail before a write when a key is null or occurs twice among the rows."""
    # Hashes take a fraction of the room of keys. Only if two are equal are the keys compared.
    hashed = F.when(F.col("id").isNotNull(), F.xxhash64("id")).alias("hash")
    if rows.groupBy(hashed).count().where("hash is null or count > 1").isEmpty():
        return
    bad = rows.groupBy("id").agg(F.count("*").alias("n")).where(
        F.col("id").isNull() | (F.col("n") > 1)
    )
    if not bad.isEmpty():
        raise KeyViolation(f"duplicate or null keys, e.g. {bad.limit(5).collect()}")


def plan_raw_load(
    wh: Warehouse, payloads: DataFrame, order: tuple[str, ...] = polls.BATCH_ORDER
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Apply all polls of the landed payloads onto the stored raw table.

    Returns ``(added, outcomes, rejected)``: rows to append with their
    ``poll_id``, one outcome per poll, and rejected payloads with reasons.
    """
    # Parsed once and written without the bodies: the rows, the poll
    # table and the reject list all read this instead of re-parsing JSON.
    validated = write_stage(feeds.validated_payloads(payloads, with_polls=True, shape=feeds.bare), scratch_path(wh.spark, "validated"))
    poll_table = polls.polls_of(validated)
    stored = wh.read("raw").select("id")
    added, outcomes = polls.apply_polls(validated, poll_table, stored, order)
    # Only rejected payloads need their bodies again: join the (few) reject
    # reasons first, so deduplication shuffles just those bodies rather than
    # the whole landing table a second time.
    reasons = validated.where(F.col("reason").isNotNull()).select("payload_id", "reason")
    rejected = (
        payloads.join(reasons, "payload_id")
        .dropDuplicates(["payload_id"])
        .select("payload_id", "poll_id", "area", "source", "fetched_at", "landed_at", "reason", "body")
    )
    return added, outcomes, rejected


def load_raw(wh: Warehouse, payloads: DataFrame, order=polls.BATCH_ORDER) -> DataFrame:
    """Append unseen keys of loaded polls to raw; record outcomes and rejects.

    Polls are left out if earlier loads have judged all their payloads, so a rerun
    changes nothing. A poll with payloads that landed since is judged again as a
    whole and gets a further outcome. A load that stopped earlier is finished first.
    Returns the rows added (six columns), those of a finished earlier load included.
    """
    wh.create_if_absent(*WAREHOUSE_TABLES)
    done = finish_loads(wh)
    landed = write_stage(payloads.select("payload_id", "poll_id").distinct(), scratch_path(wh.spark, "landed-ids"))
    judged = may_match(wh.read("judged_payloads"), landed, "payload_id")
    unjudged = write_stage(landed.join(judged, "payload_id", "left_anti"), scratch_path(wh.spark, "unjudged-stage"))
    if not unjudged.isEmpty():
        polls_due = unjudged.select(F.col("poll_id").alias("due")).distinct()
        due = payloads.join(polls_due, F.col("poll_id").eqNullSafe(F.col("due")), "left_semi")
        added, outcomes, rejected = plan_raw_load(wh, due, order)
        kept = may_match(wh.read("quarantine").select("payload_id"), landed, "payload_id")
        record_load(
            wh,
            {
                "raw": added,
                "quarantine": rejected.join(kept, "payload_id", "left_anti"),
                "poll_outcomes": outcomes.withColumn("run_at", F.localtimestamp()),
                "judged_payloads": unjudged,
            },
        )
        done += finish_loads(wh, resumed=False)
    return _recorded(wh, "raw", done)


def record_load(wh: Warehouse, rows: dict[str, DataFrame]) -> None:
    """Write down all rows that a load is going to add, and then that they are complete.

    Those for the raw table should have each month's together. Their ids take more room than
    all else, and are left out where they follow from the row.
    """
    load = time.time_ns()
    for name in RECORDED:
        some = rows[name].select(*TABLES[name].fieldNames())
        if name == "raw":
            follows = F.coalesce(F.col("id") == _own_id(), F.lit(False))
            some = some.withColumns({"id": F.when(~follows, F.col("id")), ID_FOLLOWS: follows})
        some.write.parquet(_record_path(wh, load, name))
    check_keys(_recorded(wh, "raw", [load]))
    wh.append("load_log", wh.spark.createDataFrame([(load, False)], "load long, finished boolean"))


def _record_path(wh: Warehouse, load: int, name: str) -> str:
    return f"{wh.path('loads')}/{load}/{name}"


def _recorded(wh: Warehouse, name: str, loads: list[int]) -> DataFrame:
    if not loads:
        return wh.spark.createDataFrame([], TABLES[name])
    paths = [_record_path(wh, load, name) for load in loads]
    if name != "raw":
        return wh.spark.read.schema(TABLES[name]).parquet(*paths)
    rows = wh.spark.read.schema(StructType([*TABLES[name].fields, StructField(ID_FOLLOWS, BooleanType())])).parquet(*paths)
    return rows.withColumn("id", F.when(F.col(ID_FOLLOWS), _own_id()).otherwise(F.col("id"))).drop(ID_FOLLOWS)


def _own_id() -> Column:
    return record_id(F.col("datetime"), F.col("area"), F.col("source"))


def finish_loads(wh: Warehouse, resumed: bool = True) -> list[int]:
    """Add the rows of recorded loads that aren't finished; return the loads' numbers.

    If a load was ``resumed``, some of its rows may be stored already, and are left out.
    """
    log = wh.read("load_log").groupBy("load").agg(F.max("finished").alias("finished"))
    begun = sorted(r.load for r in log.where("not finished").collect())
    for load in begun:
        for name, keys in RECORDED.items():
            rows = _recorded(wh, name, [load])
            if resumed:
                stored = may_match(wh.read(name), rows, keys[0]).select(*keys)
                left = rows.join(stored, keys, "left_anti")
                rows = write_stage(months_together(left) if name == "raw" else left, scratch_path(wh.spark, "resumed"))
            if not rows.isEmpty():
                wh.append(name, rows)
        wh.append("load_log", wh.spark.createDataFrame([(load, True)], "load long, finished boolean"))
    return begun


def load_rows(wh: Warehouse, rows: DataFrame) -> DataFrame:
    """Append rows to raw that come from no poll, if their ids aren't stored; return those added.

    They are recorded like those of any load, so a stop loses and doubles none, and the
    marts add them. ``rows`` have each id once.
    """
    wh.create_if_absent(*WAREHOUSE_TABLES)
    finish_loads(wh)
    rows = write_stage(rows.select(*TABLES["raw"].fieldNames()), scratch_path(wh.spark, "rows"))
    stored = may_match(wh.read("raw").select("id"), rows, "id")
    nothing = {name: wh.spark.createDataFrame([], TABLES[name]) for name in RECORDED}
    record_load(wh, nothing | {"raw": months_together(rows.join(stored, "id", "left_anti"))})
    return _recorded(wh, "raw", finish_loads(wh, resumed=False))


def complete_downstream(wh: Warehouse, in_full: bool = False) -> None:
    """Bring fact, dimension and marts level with the raw table.

    Fact table and dimension get what the loads since they were last level have added.
    The first time, and ``in_full``, they are compared with the whole raw table, which
    also finishes runs of other loaders that stopped after their raw append. That is
    needed, and marts must be rebuilt, if the raw table changed otherwise than by loads.
    """
    wh.create_if_absent(*WAREHOUSE_TABLES)
    level, upto = wh.last_load(), None if in_full else wh.downstream_upto()
    new = [] if upto is None else wh.loads_since(upto)
    if upto is None or new:
        raw = wh.read("raw") if upto is None else _recorded(wh, "raw", new)
        fact = wh.read("fact") if upto is None else may_match(wh.read("fact"), raw, "id")
        wh.append("fact", months_together(loads.load_fact(raw, fact)))
        new_dim = write_stage(loads.new_dim_areas(raw, wh.read("dim_area")), scratch_path(wh.spark, "dim-stage"))
        if not new_dim.isEmpty():
            wh.append("dim_area", new_dim)
        wh.append("downstream_log", wh.spark.createDataFrame([(level,)], "upto_load long"))
    if in_full:
        wh.publish_marts(marts.mart_state(wh.read("raw")))
    else:
        add_loads_to_marts(wh)


def add_loads_to_marts(wh: Warehouse) -> None:
    """Publish marts that cover all finished loads.

    The rows of loads that the current snapshot lacks are summed by period and added to
    it, so history isn't read again, however late the rows are. Without a snapshot, the
    marts are built from the whole raw table.
    """
    upto = wh.marts_upto()
    if upto is None:
        wh.publish_marts(marts.mart_state(wh.read("raw")))
        return
    new = wh.loads_since(upto)
    if new:
        added = marts.mart_state(_recorded(wh, "raw", new))
        wh.publish_marts(marts.add_states(wh.current_mart_state(), added), new[-1])


def update_marts(wh: Warehouse, added: DataFrame) -> None:
    """Publish marts where only the periods holding newly added rows change.

    The touched ``(grain, period_start, area)`` keys come from the added rows
    (small); their means are recomputed over the raw rows of those whole
    periods only (of appended rows, the files of these months), and
    every other period is carried over from the current snapshot. A stream
    therefore does work in proportion to what it adds, not to all history.
    Before the first snapshot, or after loads it doesn't cover, the marts are built
    in full.
    """
    if wh.marts_upto() != wh.last_load():
        wh.publish_marts(marts.mart_state(wh.read("raw")))
        return
    span = added.agg(F.min("datetime"), F.max("datetime")).first()
    if span[0] is None:
        return
    lo, hi = marts.touched_bounds(span[0].date(), span[1].date())
    keys = ["grain", "period_start", "area"]
    touched = materialize(marts.mart_grains(added).select(*keys).distinct())
    fresh = marts.mart_state(wh.read("raw", (lo, hi))).join(touched, keys, "left_semi")
    kept = wh.current_mart_state().join(touched, keys, "left_anti")
    wh.publish_marts(kept.unionByName(fresh))


def hourly_load(wh: Warehouse, payloads: DataFrame) -> DataFrame:
    """The whole load; returns the raw table afterwards."""
    load_raw(wh, payloads)
    complete_downstream(wh)
    return wh.read("raw")
