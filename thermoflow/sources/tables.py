"""Reading the stored and landed tables with their declared schemas.

Every table is read with the ``StructType`` from :mod:`thermoflow.schemas`, so
column pruning and filter push-down reach the Parquet scan and a drifting file
fails instead of changing types.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from thermoflow import schemas


def table_path(tables_dir: str, name: str) -> str:
    """Path of a named Parquet table inside a folder of tables."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one of the known tables from a folder, with its declared schema."""
    return spark.read.schema(schemas.TABLES[name]).parquet(table_path(tables_dir, name))


def dedup_landed_payloads(payloads: DataFrame) -> DataFrame:
    """Keep each landed payload once, dropping exact re-deliveries.

    Rows sharing a ``payload_id`` are identical copies, and a payload belongs
    to exactly one poll, so deduplicating on ``(poll_id, payload_id)`` is the
    same as on ``payload_id``. Hash-partitioning by ``poll_id`` first makes the
    one shuffle of the (large) bodies also serve every later per-poll step:
    poll times, poll failures and the in-poll key check need no second
    exchange.
    """
    return payloads.repartition("poll_id").dropDuplicates(["poll_id", "payload_id"])
