"""Insert-if-absent loads and serial keys for the fact, dimension and people tables.

Parquet tables have no keys, sequences or conflict clauses, so each load is
an anti-join against the target on its key followed by an append. Serial
keys are dense and follow a stated total order, so reruns give the same ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from thermoflow import schemas
from thermoflow.functions.timekeys import record_id
from thermoflow.session import materialize
from thermoflow.sources.feeds import HOUR_KEY

# Row-index bits of monotonically_increasing_id: the partition id sits above.
_ROW_BITS = 33


def dense_sequence(df: DataFrame, order: list[str], start, name: str) -> DataFrame:
    """Number the rows ``start + 1, start + 2, …`` in ``order``, without gaps.

    ``order`` must be total. The rows are range-partitioned and sorted once
    and checkpointed, so the per-partition counts and the row positions see
    the same partitions. Only the partition counts (one row per partition,
    bounded by the partition count rather than the data) are combined into
    offsets; no step moves all rows into one task.
    """
    start_c = F.lit(int(start))
    ranged = materialize(
        df.repartitionByRange(*order).sortWithinPartitions(*order).withColumns(
            {"_mid": F.monotonically_increasing_id()}
        )
    )
    ranged = ranged.withColumns(
        {
            "_part": F.shiftright(F.col("_mid"), _ROW_BITS),
            "_row": F.col("_mid").bitwiseAND(F.lit((1 << _ROW_BITS) - 1)),
        }
    )
    counts = ranged.groupBy("_part").agg(F.count("*").alias("_n"))
    offsets = counts.withColumn(
        "_off",
        F.coalesce(
            F.sum("_n").over(
                Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
            ),
            F.lit(0),
        ),
    ).select("_part", "_off")
    numbered = ranged.join(F.broadcast(offsets), "_part").withColumn(
        name, (start_c + F.col("_off") + F.col("_row") + F.lit(1)).cast("bigint")
    )
    return numbered.drop("_mid", "_part", "_row", "_off")


def _max_key(table: DataFrame, key: str) -> int:
    """Current maximum of a serial key, 0 for an empty table."""
    return int(table.agg(F.coalesce(F.max(key), F.lit(0))).first()[0])


def rekey_rows(stored: DataFrame) -> DataFrame:
    """Stored rows with ids made from the row itself, each id once.

    Of rows that share an id then, the one stored first stays whole; of equally old
    ones, that with the smaller old id.
    """
    row = F.struct("created_at", F.col("id").alias("old_id"), "datetime", "temperature", "area", "source")
    # As bytes, keys take half the room of their text.
    key = F.unhex(record_id(F.col("datetime"), F.col("area"), F.col("source")))
    kept = stored.groupBy(key.alias("key")).agg(F.min(row).alias("row"))
    return kept.select(F.lower(F.hex("key")).alias("id"), *(f"row.{c}" for c in schemas.OBS_COLUMNS if c != "id"))


def migrate_rows(stored: DataFrame) -> DataFrame:
    """Stored rows under today's rules: ids made from the row itself, null for NaN.

    Older loaders wrote ids from another time spelling, which let the same hour in
    twice. Migrated rows pass unchanged.
    """
    return rekey_rows(stored.withColumn("temperature", F.when(~F.isnan("temperature"), F.col("temperature"))))


def first_delivered(rows: DataFrame) -> DataFrame:
    """One row an id: the earliest, then by ``landing``, payload and position.

    ``rows`` are those of ``feeds.flatten_by_day``, grouped where they are. Copies of a
    payload change nothing.
    """
    first = F.min(F.struct("created_at", "landing", "payload_id", "position", "temperature"))
    kept = rows.groupBy(*HOUR_KEY).agg(first.alias("first")).select("datetime", "area", "source", "first.*")
    return kept.withColumn("id", record_id(F.col("datetime"), F.col("area"), F.col("source"))).select(*schemas.OBS_COLUMNS)


def load_fact(raw: DataFrame, fact: DataFrame) -> DataFrame:
    """Raw rows whose id the fact table lacks, all six columns unchanged."""
    return raw.join(fact.select("id"), "id", "left_anti").select(*schemas.OBS_COLUMNS)


def new_dim_areas(raw: DataFrame, dim: DataFrame) -> DataFrame:
    """Dimension rows for areas not yet in it, keyed after the current maximum.

    New names get ``max(area_id) + 1, + 2, …`` in binary name order. The
    maximum is one scalar aggregate.
    """
    names = raw.select(F.col("area").alias("area_name")).distinct()
    fresh = names.join(dim.select("area_name"), "area_name", "left_anti")
    seq = dense_sequence(fresh, ["area_name"], _max_key(dim, "area_id"), "area_id")
    return seq.select(F.col("area_id").cast("bigint"), "area_name")


def rebuild_dim_in_turn(raw: DataFrame) -> DataFrame:
    """The area dimension as daily loads in created-at order would build it.

    Each area enters on the date of its earliest ``created_at``; replaying
    the loads in date order, each continuing the ids in name order, equals
    one dense numbering by ``(first_loaded, area_name)``.
    """
    firsts = raw.groupBy(F.col("area").alias("area_name")).agg(
        F.to_date(F.min("created_at")).alias("first_loaded")
    )
    seq = dense_sequence(firsts, ["first_loaded", "area_name"], 0, "area_id")
    return seq.select("area_id", "area_name", "first_loaded")


NAME_LIMIT = 50


def people_runs(people: DataFrame, extract: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Apply daily people extracts in date order; return ``(appended, outcomes)``.

    A run with a name over 50 characters fails whole. Rows of loaded runs
    get ids continuing from the table's maximum in run date, then extract
    order. Nothing is deduplicated.
    """
    runs = extract.groupBy("run_date").agg(
        F.count("*").alias("n_rows"),
        F.max((F.char_length("name") > NAME_LIMIT).cast("int")).alias("_bad"),
    )
    ok = runs.where(F.coalesce("_bad", F.lit(0)) == 0).select("run_date")
    rows = extract.join(ok, "run_date", "left_semi")
    seq = dense_sequence(rows, ["run_date", "extract_id"], _max_key(people, "id"), "id")
    appended = materialize(seq.select("id", "name", "age", "run_date"))
    ids = appended.groupBy("run_date").agg(
        F.min("id").alias("first_id"), F.max("id").alias("last_id")
    )
    outcomes = runs.join(ids, "run_date", "left").select(
        "run_date",
        F.when(F.coalesce("_bad", F.lit(0)) == 1, F.lit("failed"))
        .otherwise(F.lit("loaded"))
        .alias("status"),
        "n_rows",
        "first_id",
        "last_id",
    )
    return appended, outcomes


# Plain SQL stating what the loads return, over tables named as the stored
# ones; used to test the DataFrame plans above.
LOAD_FACT_SQL = """
SELECT * FROM fact_readings
UNION ALL
SELECT r.* FROM readings r ANTI JOIN fact_readings f ON r.id = f.id
"""

LOAD_DIM_AREA_SQL = """
WITH fresh AS (
    SELECT DISTINCT area AS area_name FROM readings
    WHERE area NOT IN (SELECT area_name FROM area_keys)
)
SELECT area_id, area_name FROM area_keys
UNION ALL
SELECT CAST((SELECT coalesce(max(area_id), 0) FROM area_keys)
            + row_number() OVER (ORDER BY area_name) AS BIGINT), area_name
FROM fresh
"""

REBUILD_DIM_AREA_IN_TURN_SQL = """
WITH firsts AS (
    SELECT area AS area_name, CAST(min(created_at) AS DATE) AS first_loaded
    FROM readings GROUP BY area
)
SELECT CAST(row_number() OVER (ORDER BY first_loaded, area_name) AS BIGINT) AS area_id,
       area_name, first_loaded
FROM firsts
"""

_PEOPLE_RUNS_SQL = """
WITH runs AS (
    SELECT run_date, count(*) AS n_rows,
           coalesce(max(CASE WHEN length(name) > 50 THEN 1 ELSE 0 END), 0) AS bad
    FROM people_extract GROUP BY run_date
),
numbered AS (
    SELECT e.run_date, e.name, e.age,
           CAST((SELECT coalesce(max(id), 0) FROM people)
                + row_number() OVER (ORDER BY e.run_date, e.extract_id) AS BIGINT) AS id
    FROM people_extract e JOIN runs r ON e.run_date = r.run_date AND r.bad = 0
)
"""

DAILY_PEOPLE_LOAD_SQL = _PEOPLE_RUNS_SQL + """
SELECT id, name, age FROM people
UNION ALL
SELECT id, name, age FROM numbered
"""

PEOPLE_BATCH_OUTCOMES_SQL = _PEOPLE_RUNS_SQL + """
SELECT r.run_date, CASE WHEN r.bad = 1 THEN 'failed' ELSE 'loaded' END AS status,
       r.n_rows, min(n.id) AS first_id, max(n.id) AS last_id
FROM runs r LEFT JOIN numbered n ON n.run_date = r.run_date
GROUP BY r.run_date, r.bad, r.n_rows
"""
