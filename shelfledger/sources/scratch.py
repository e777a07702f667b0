"""Intermediate results persisted to shared storage so that they survive executor loss.

All data is written under `spark.checkpoint.dir`.
"""

import atexit
import shutil
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from shelfledger.sources.folders import Folder
from shelfledger.sources.tables import write_table

CHECKPOINT_SETTING = "spark.checkpoint.dir"


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory, setting it if needed. Only local mode falls back to a temporary directory."""
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        checkpoint_dir = spark.conf.get(
            CHECKPOINT_SETTING, None
        ) or _get_local_temp_dir(sc.master)
        sc.setCheckpointDir(checkpoint_dir)
    return sc.getCheckpointDir()


def _get_local_temp_dir(master: str) -> str:
    if not master.startswith("local"):
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that every executor can reach"
        )
    temp_dir = tempfile.mkdtemp(prefix="shelfledger-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    return temp_dir


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint the DataFrame to truncate its lineage, preserving partitioning and order."""
    get_checkpoint_dir(rows.sparkSession)
    return rows.checkpoint()


def materialize(rows: DataFrame) -> DataFrame:
    """Write the DataFrame to a scratch Parquet table and read it back.

    Unlike a checkpoint, the table has accurate size statistics, so downstream joins broadcast it exactly when it is
    small enough. Downstream scans also benefit from column pruning.
    """
    return write_table(rows, new_scratch_path(rows.sparkSession, "table"))


class _TemporaryFolder(Folder):
    """A uniquely named scratch directory. These are the only directories the library ever deletes."""

    def __init__(self, spark: SparkSession, prefix: str):
        super().__init__(spark, new_scratch_path(spark, prefix))

    def discard(self) -> None:
        self._files.delete(self._locate(""), True)


@contextmanager
def temporary_table(rows: DataFrame) -> Iterator[DataFrame]:
    """Like `materialize`, but delete the table on exit. Intended for long-running jobs."""
    folder = _TemporaryFolder(rows.sparkSession, "temporary")
    try:
        yield write_table(rows, folder.path)
    finally:
        folder.discard()


class IterationCheckpointer:
    """Materializes each iteration's result and keeps only the latest, so each may depend only on the previous one."""

    def __init__(self) -> None:
        self._latest: _TemporaryFolder | None = None

    def store(self, rows: DataFrame) -> DataFrame:
        """Materialize the DataFrame, then delete the table written by the previous call."""
        folder = _TemporaryFolder(rows.sparkSession, "pass")
        materialized_df = write_table(rows, folder.path)
        if self._latest:
            self._latest.discard()
        self._latest = folder
        return materialized_df
