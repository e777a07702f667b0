"""An archive that compacts the landing folder's small files into a few large files (packs) per month.

    packs/run=<id>/archive_month=<day>/pack=<n>/   a Parquet file with one row per archived file, including its content
    manifest/                                      every file's size and checksum

A run's packs become visible only after they are read back, verified and committed to the manifest. Output from an
interrupted run is never read, so no file is lost or duplicated. Packs are immutable.
"""

import uuid
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, length, lit, pmod, sha2, xxhash64

from shelfledger.functions.columns import integer_divide
from shelfledger.functions.dates import date_literal, month_start
from shelfledger.sources.scratch import materialize, temporary_table
from shelfledger.sources.stored_table import LOAD_NO, StoredTable, TableLayout

_FILE_SCHEMA = "file_key string, landed_at timestamp_ntz, archive_month date"
_MANIFEST_LAYOUT = TableLayout(f"{_FILE_SCHEMA}, byte_count bigint, sha256 string")


class ArchiveError(OSError):
    """Raised when the archived files do not match the manifest."""


class LandingArchive:
    """An archive of landing files in `folder`, which need not exist yet. Concurrent writers are not supported."""

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._packs = f"{folder}/packs"
        self._manifest = StoredTable(spark, f"{folder}/manifest", _MANIFEST_LAYOUT)

    def add(self, files: DataFrame, pack_bytes: int = 2**30) -> None:
        """Archive new (file_key, landed_at, body) rows in packs of about `pack_bytes` uncompressed bytes."""
        incoming = files.select(
            "file_key",
            "landed_at",
            month_start(col("landed_at").cast("date")).alias("archive_month"),
            col("body").cast("binary").alias("content"),
        )
        if self._manifest.load_count():
            # Anti-join the keys first to avoid shuffling file bodies when there are few new files.
            new_keys = materialize(
                files.select("file_key").join(
                    self._manifest.read(), "file_key", "left_anti"
                )
            )
            incoming = incoming.join(new_keys, "file_key", "left_semi")
        with temporary_table(
            incoming.withColumn("size", length("content"))
        ) as new_files:
            packs_per_month = new_files.groupBy("archive_month").agg(
                (integer_divide(F.sum("size"), pack_bytes) + 1).alias("packs")
            )
            if pack_count := packs_per_month.agg(F.sum("packs")).first()[0]:
                run_id = uuid.uuid4().hex
                (
                    # Safe to broadcast: there is only one row per month.
                    new_files.join(broadcast(packs_per_month), "archive_month")
                    .withColumn("pack", pmod(xxhash64("file_key"), "packs"))
                    .select(*incoming.columns, "pack")
                    .repartition(pack_count, "archive_month", "pack")
                    .write.partitionBy("archive_month", "pack")
                    .parquet(f"{self._packs}/run={run_id}", compression="zstd")
                )
                _validate_against_manifest(
                    _build_manifest_entries(self._read([run_id])),
                    _build_manifest_entries(new_files),
                )
                self._manifest.commit(run_id, _build_manifest_entries(new_files))

    def restore(self, month: date | None = None) -> DataFrame:
        """Return file_key, landed_at, archive_month and content for the archived files.

        If `month` is given (as any date in that month), only that month's partitions are read.
        """
        files = self._read(self._manifest.loads())
        return (
            files.filter(col("archive_month") == date_literal(month.replace(day=1)))
            if month
            else files
        )

    def verify(self) -> DataFrame:
        """Return the manifest with each file's run number, raising ArchiveError if the restored files differ from it."""
        _validate_against_manifest(
            _build_manifest_entries(self.restore()), self._manifest.read()
        )
        return self._manifest.read(with_load_no=True).select(
            "file_key",
            "landed_at",
            "archive_month",
            col(LOAD_NO).alias("added_in_run"),
            "byte_count",
            "sha256",
        )

    def _read(self, run_ids: list[str]) -> DataFrame:
        reader = self._spark.read.schema(f"{_FILE_SCHEMA}, content binary")
        if run_ids:
            reader = reader.option("basePath", self._packs)
        archived_files = reader.parquet(
            *(f"{self._packs}/run={run_id}" for run_id in run_ids)
        )
        return archived_files.select(
            "file_key", "landed_at", "archive_month", "content"
        )


def _build_manifest_entries(files: DataFrame) -> DataFrame:
    size_and_checksum = length("content").cast("bigint").alias("byte_count"), sha2(
        "content", 256
    ).alias("sha256")
    return files.select("file_key", "landed_at", "archive_month", *size_and_checksum)


def _validate_against_manifest(actual: DataFrame, expected: DataFrame) -> None:
    signed_entries = actual.withColumn("sign", lit(1)).union(
        expected.withColumn("sign", lit(-1))
    )
    if (
        mismatch := signed_entries.groupBy(*expected.columns)
        .agg(F.sum("sign").alias("sign"))
        .filter("sign != 0")
        .first()
    ):
        raise ArchiveError(
            f"{mismatch.file_key} is missing from the archive, doubled or altered"
        )
