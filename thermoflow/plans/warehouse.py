"""A folder of Parquet tables that the loads write: raw, fact, dimension, marts.

Each table is a folder of Parquet files, optionally on top of a read-only
seed location holding earlier loads (for example an existing raw table), so a
warehouse can continue from stored history without copying it. Appends add
files to the warehouse's own folder; those of the raw and the fact table are kept by
month, so that a read of some days opens the files of their months only. Only rows that
a stream added are replaced, by day of arrival, when polls turn up out of order.

Marts are published as snapshots: every refresh writes all three grains in
one job to a new ``version=N`` folder and then appends ``N`` to a small
commit log. Readers open the newest logged version, so they see the three
grains of one refresh together or the previous refresh, never a mix.
"""

from __future__ import annotations

import datetime as dt
import time

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DateType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from thermoflow import schemas
from thermoflow.functions.calendar import wall_clock_literal
from thermoflow.operators.marts import MART_COLUMNS

MARTS = StructType(
    [
        StructField("grain", StringType()),
        StructField("period_start", DateType()),
        StructField("area", StringType()),
        StructField("avg_temperature", DoubleType()),
        StructField("total", DoubleType()),
        StructField("n_values", LongType()),
        StructField("n_nan", LongType()),
    ]
)

POLL_OUTCOMES = StructType(
    [
        StructField("poll_id", LongType()),
        StructField("poll_time", TimestampNTZType()),
        StructField("status", StringType()),
        StructField("reason", StringType()),
        StructField("new_rows", LongType()),
        StructField("known_rows", LongType()),
        StructField("run_at", TimestampNTZType()),
    ]
)

JUDGED_PAYLOADS = StructType([StructField("payload_id", LongType())])

QUARANTINE = StructType(
    [
        StructField("payload_id", LongType()),
        StructField("poll_id", LongType()),
        StructField("area", StringType()),
        StructField("source", StringType()),
        StructField("fetched_at", TimestampNTZType()),
        StructField("landed_at", TimestampNTZType()),
        StructField("reason", StringType()),
        StructField("body", StringType()),
    ]
)

# Loads are numbered in ascending order. A snapshot says up to which load it goes.
LOAD_LOG = StructType([StructField("load", LongType()), StructField("finished", BooleanType())])

MART_LOG = StructType(
    [StructField("version", LongType()), StructField("committed_at", TimestampNTZType()), StructField("upto_load", LongType())]
)

# The last load whose rows are in the fact table and the dimension.
DOWNSTREAM_LOG = StructType([StructField("upto_load", LongType())])

TABLES = {
    "raw": schemas.OBSERVATIONS,
    "fact": schemas.OBSERVATIONS,
    "dim_area": schemas.AREA_KEYS,
    "poll_outcomes": POLL_OUTCOMES,
    "judged_payloads": JUDGED_PAYLOADS,
    "quarantine": QUARANTINE,
    "people": schemas.PEOPLE,
    "load_log": LOAD_LOG,
    "mart_log": MART_LOG,
    "downstream_log": DOWNSTREAM_LOG,
}

# Tables whose appended rows are kept by the month of their hour.
BY_MONTH = ("raw", "fact")


class Warehouse:
    """Named Parquet tables under one root folder, with optional seeds."""

    def __init__(self, spark: SparkSession, root: str, seeds: dict[str, str] | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.seeds = dict(seeds or {})

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def _exists(self, path: str) -> bool:
        try:
            self.spark.read.schema("found string").parquet(path)  # with a schema given, no file is opened
            return True
        except AnalysisException:
            return False

    def create_if_absent(self, *names: str) -> None:
        """Create each named table as an empty Parquet folder when it is missing."""
        for name in names:
            if not self._exists(self.path(name)):
                schema = TABLES[name]
                self.spark.createDataFrame([], schema).write.mode("ignore").parquet(self.path(name))

    def read(self, name: str, days: tuple[dt.date, dt.date] | None = None) -> DataFrame:
        """The whole table, with the rows that a stream keeps by day.

        With ``days``, only rows with an hour from the first to the last of them.
        """
        rows = self.stored(name, days)
        if self._exists(self._days(name)):
            rows = rows.unionByName(self.streamed(name).drop("day"))
        if days:
            end = days[1] + dt.timedelta(days=1)
            rows = rows.where((F.col("datetime") >= wall_clock_literal(days[0])) & (F.col("datetime") < wall_clock_literal(end)))
        return rows

    def stored(self, name: str, days: tuple[dt.date, dt.date] | None = None) -> DataFrame:
        """The table's seed location (if any) and the rows appended to it.

        With ``days``, appended rows of months without any of them are left out.
        """
        schema = TABLES[name]
        self.create_if_absent(name)
        paths = [self.path(name)]
        if name in self.seeds:
            paths.insert(0, self.seeds[name])
        rows = self.spark.read.schema(schema).parquet(*paths)
        if name not in BY_MONTH or not self._exists(self._months(name)):
            return rows
        appended = self.spark.read.schema(StructType([*schema.fields, StructField("month", DateType())])).parquet(self._months(name))
        if days:
            appended = appended.where(F.col("month").between(days[0].replace(day=1), days[1]))
        return rows.unionByName(appended.drop("month"))

    def append(self, name: str, df: DataFrame) -> None:
        """Add rows to a table.

        A month of the raw or the fact table gets a file from each task that holds some of its
        rows, so these should come with :func:`~thermoflow.functions.calendar.months_together`.
        """
        rows = df.select(*[F.col(f.name).cast(f.dataType) for f in TABLES[name].fields])
        if name in BY_MONTH:
            rows = rows.withColumn("month", F.trunc("datetime", "month"))
            rows.write.mode("append").partitionBy("month").parquet(self._months(name))
        else:
            rows.write.mode("append").parquet(self.path(name))

    def _months(self, name: str) -> str:
        return f"{self.root}/by_month/{name}"

    # Rows that a stream may have to replace -----------------------------------

    def _days(self, name: str) -> str:
        return f"{self.root}/streamed/{name}"

    def _all_streamed(self, name: str) -> DataFrame:
        schema = StructType([*TABLES[name].fields, StructField("day", DateType())])
        if not self._exists(self._days(name)):
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(self._days(name))

    def streamed(self, name: str) -> DataFrame:
        """The table's streamed rows with their ``day``."""
        return self._all_streamed(name).where(F.col(TABLES[name].fields[0].name).isNotNull())

    def replace_days(self, name: str, rows: DataFrame, first: dt.date) -> None:
        """Replace the streamed rows of all days from ``first`` on.

        Each day so far gets a row of nulls, which readers skip, so that a day
        left without rows is replaced too. ``rows`` must not read the table.
        """
        days = self._all_streamed(name).where(F.col("day") >= F.lit(first)).select("day").distinct().collect()
        schema = StructType([*TABLES[name].fields, StructField("day", DateType())])
        empty = self.spark.createDataFrame([(*[None] * len(TABLES[name].fields), d.day) for d in days], schema)
        # Rebalanced, a day gets one file, not one from each task that held some of its rows.
        both = rows.select(*[F.col(f.name).cast(f.dataType) for f in schema.fields]).unionByName(empty).hint("rebalance", "day")
        both.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("day").parquet(self._days(name))

    # How far the tables go ---------------------------------------------------

    def downstream_upto(self) -> int | None:
        """The last load that fact table and dimension cover, or None before the first comparison."""
        return self.read("downstream_log").agg(F.max("upto_load")).first()[0]

    def loads_since(self, load: int) -> list[int]:
        """Numbers of the loads finished after ``load``, in order."""
        later = self.read("load_log").where(F.col("finished") & (F.col("load") > load)).select("load").distinct()
        return sorted(r.load for r in later.collect())  # a row for each load since

    # Marts -----------------------------------------------------------------

    def publish_marts(self, marts: DataFrame, upto_load: int | None = None) -> int:
        """Write all grains as one new snapshot, then log it as current.

        ``marts`` come with their state. ``upto_load`` is the last load they cover, by
        default the last one finished.
        """
        version = time.time_ns()
        covered = self.last_load() if upto_load is None else upto_load
        marts.select(*[f.name for f in MARTS.fields]).write.partitionBy("grain").parquet(
            f"{self.path('marts')}/version={version}"
        )
        log = self.spark.createDataFrame([(version, covered)], "version bigint, upto_load bigint").withColumn(
            "committed_at", F.localtimestamp()
        )
        self.create_if_absent("mart_log")
        self.append("mart_log", log)
        return version

    def last_load(self) -> int:
        """The last finished load of the raw table; 0 before the first."""
        return self.read("load_log").where("finished").agg(F.max("load")).first()[0] or 0

    def latest_mart_version(self) -> int | None:
        """Version of the newest committed mart snapshot, or None."""
        return self._latest_snapshot()[0]

    def marts_upto(self) -> int | None:
        """The last load that the newest snapshot covers, or None before the first one."""
        return self._latest_snapshot()[1]

    def _latest_snapshot(self) -> tuple[int | None, int | None]:
        newest = self.read("mart_log").agg(F.max(F.struct("version", "upto_load")).alias("newest")).first().newest
        return (newest.version, newest.upto_load or 0) if newest else (None, None)

    def current_mart_state(self) -> DataFrame:
        """The newest committed snapshot with its state; empty before the first refresh."""
        version = self.latest_mart_version()
        if version is None:
            return self.spark.createDataFrame([], MARTS)
        snap = self.spark.read.schema(
            StructType([f for f in MARTS.fields if f.name != "grain"] + [MARTS["grain"]])
        ).parquet(f"{self.path('marts')}/version={version}")
        return snap.select(*[f.name for f in MARTS.fields])

    def current_marts(self) -> DataFrame:
        """The three marts as last published: grain, period_start, area, avg_temperature."""
        return self.current_mart_state().select(*MART_COLUMNS)
