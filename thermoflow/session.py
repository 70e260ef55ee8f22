"""Session-level helpers: where to put intermediate tables.

Jobs that must cut lineage or stage rows before an append write them under
the shared folder the cluster names in ``spark.checkpoint.dir``. That folder
must be reachable from every executor (HDFS, S3, a shared mount), so on a
cluster nothing here falls back to a machine-local temporary folder; only a
single-machine ``local`` session without the setting gets one.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_dir(spark: SparkSession) -> str:
    """The session's shared checkpoint folder.

    Read from ``spark.checkpoint.dir`` (or the context's checkpoint folder).
    Only a single-machine ``local`` session without one gets a fresh folder
    of its own, since there every task sees the same disk; on a cluster an
    unset folder is an error.
    """
    found = spark.conf.get("spark.checkpoint.dir", None)
    sc = spark.sparkContext
    if not found:
        try:
            found = sc.getCheckpointDir()
        except Exception:
            found = None
    if not found and sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="thermoflow-checkpoints-"))
        found = sc.getCheckpointDir()
    if not found:
        raise RuntimeError(
            "set spark.checkpoint.dir (or SparkContext.setCheckpointDir) to a folder "
            "shared by all executors before running jobs that stage intermediate tables"
        )
    if not _context_dir_set(sc):
        sc.setCheckpointDir(found)
    return found.rstrip("/")


def _context_dir_set(sc) -> bool:
    try:
        return bool(sc.getCheckpointDir())
    except Exception:
        return False


def scratch_path(spark: SparkSession, label: str) -> str:
    """A fresh, unique folder name under the shared checkpoint folder."""
    return f"{checkpoint_dir(spark)}/{label}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Cut a DataFrame's lineage with a reliable checkpoint.

    The data are written to the shared checkpoint folder, so a lost executor
    re-reads them instead of re-running the plan, and later appends to the
    tables the plan read cannot change the result.
    """
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def write_stage(df: DataFrame, path: str) -> DataFrame:
    """Write a DataFrame as Parquet and return a reader of what was written."""
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
