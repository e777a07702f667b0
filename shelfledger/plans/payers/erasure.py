"""A payments table, partitioned by month, that supports erasing the PII (accounts and notes) of dormant payers.

Directory layout:

    lines/version=<v>/month_start=<day>/   one month's lines, written by a single load or erasure
    catalogue/                             the table's active partition folders and their erased row counts

An erasure rewrites the affected partitions and then updates the catalogue in one atomic commit, so an interrupted run
never leaves a payer partially erased. This module doesn't delete data files: superseded folders still contain the
accounts until the table's owner deletes the paths returned by `MonthlyPaymentsTable.replaced_folders`.
"""

import uuid
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    concat,
    count_if,
    inline,
    lit,
    struct,
    when,
)

from shelfledger.functions.columns import all_not_null
from shelfledger.functions.dates import date_literal, iso_date, month_start
from shelfledger.operators.joins import lookup_join, semi_join
from shelfledger.plans.tender_lines import PAYER_COLUMN
from shelfledger.session import batched_listing
from shelfledger.sources.folders import Folder
from shelfledger.sources.layouts import TENDER_COLUMNS, build_string_schema
from shelfledger.sources.scratch import temporary_table
from shelfledger.sources.stored_table import StoredTable, TableLayout
from shelfledger.sources.tables import write_table

_PII_COLUMNS = (PAYER_COLUMN, "tender_description")
_COLUMNS = (*TENDER_COLUMNS, "month_start", "erased")
_SCHEMA = f"{build_string_schema(TENDER_COLUMNS)}, erased boolean, version string, month_start date"
_CATALOGUE_LAYOUT = TableLayout(
    "folder string, month_start date, erased_rows bigint, in_use boolean",
    keys=["folder"],
    live="in_use",
)
# Spark's partition directory name for null values.
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def store_payments(tenders: DataFrame, path: str, load: str) -> None:
    """Append one load of payment lines to the `MonthlyPaymentsTable` at `path`."""
    MonthlyPaymentsTable(tenders.sparkSession, path).add(tenders, load)


class MonthlyPaymentsTable:
    """A month-partitioned payments table at `path`, which need not exist yet. Supports one writer at a time."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._lines = Folder(spark, f"{path}/lines")
        self._catalogue = StoredTable(spark, f"{path}/catalogue", _CATALOGUE_LAYOUT)

    def add(self, tenders: DataFrame, load: str) -> None:
        """Append the lines unchanged, including duplicates and all versions. Idempotent per load name."""
        if not self._catalogue.has_load(load):
            lines = tenders.withColumns(
                {
                    "month_start": month_start(iso_date("sale_date")),
                    "erased": lit(False),
                }
            )
            self._catalogue.commit(load, self._write(lines))

    def read(self) -> DataFrame:
        """Return all lines, with `month_start` (null if the sale date can't be parsed) and the `erased` flag."""
        return self._scan(_list_folder_names(self._catalogue.read()))

    def erase_dormant(self, cutoff: date) -> None:
        """Set the account and note to null in all lines of payers who have no line dated on or after the cutoff.

        Only the affected months are rewritten, so repeating an erasure is a no-op. Retry the call if it is
        interrupted. The list of dormant accounts is kept in shared scratch storage only for the duration of the call.
        """
        with temporary_table(
            _find_dormant_payers(self.read(), cutoff)
        ) as dormant_payers:
            replaced_entries = semi_join(
                self._catalogue.read(), dormant_payers.select(inline("months"))
            )
            if folders := _list_folder_names(replaced_entries):
                new_entries = self._write(
                    _erase_pii(self._scan(folders), dormant_payers)
                )
                changes = new_entries.unionByName(
                    replaced_entries.withColumn("in_use", lit(False))
                )
                self._catalogue.commit(f"erasure-{cutoff}-{uuid.uuid4().hex}", changes)

    def erased_rows(self) -> DataFrame:
        """Return the number of erased lines per month. The result contains no account identifiers."""
        return (
            self._catalogue.read()
            .groupBy("month_start")
            .agg(F.sum("erased_rows").alias("erased_rows"))
        )

    def replaced_folders(self) -> list[str]:
        """List folders superseded by an erasure or orphaned by an interrupted run. Deleting them completes the erasure.

        Versions after the latest committed load or erasure are excluded, since a write may be in progress.
        """
        load_count = self._catalogue.load_count()
        active_folders = set(_list_folder_names(self._catalogue.read()))
        versions = (
            name
            for name in self._lines.names()
            if _version_prefix(0) < name < _version_prefix(load_count + 1)
        )
        stale_folders = []
        for version in versions:
            partitions = {
                f"{version}/{name}"
                for name in self._lines.names(version)
                if name.startswith("month_start=")
            }
            stale_folders += (
                sorted(partitions - active_folders)
                if partitions & active_folders
                else [version]
            )
        return [f"{self._lines.path}/{folder}" for folder in stale_folders]

    def _scan(self, folders: Sequence[str]) -> DataFrame:
        reader = self._spark.read.schema(_SCHEMA)
        if not folders:
            return reader.parquet().limit(0).select(*_COLUMNS)
        with batched_listing(self._spark):
            paths = (f"{self._lines.path}/{folder}" for folder in folders)
            return (
                reader.option("basePath", self._lines.path)
                .parquet(*paths)
                .select(*_COLUMNS)
            )

    def _write(self, lines: DataFrame) -> DataFrame:
        """Write the lines as a new version and return its catalogue entries. Large months are split across tasks."""
        version = _version_prefix(self._catalogue.load_count() + 1) + uuid.uuid4().hex
        rebalanced = lines.select(*_COLUMNS).hint("rebalance", "month_start")
        partition_value = coalesce(
            col("month_start").cast("string"), lit(_NULL_PARTITION)
        )
        return (
            write_table(
                rebalanced,
                f"{self._lines.path}/{version}",
                partition_by=["month_start"],
            )
            .groupBy("month_start")
            .agg(count_if("erased").alias("erased_rows"))
            .withColumns(
                {
                    "folder": concat(lit(f"{version}/month_start="), partition_value),
                    "in_use": lit(True),
                }
            )
        )


def _find_dormant_payers(lines: DataFrame, cutoff: date) -> DataFrame:
    """Return each dormant payer with the `months` they appear in, as structs so `collect_set` keeps null months."""
    is_recent = iso_date("sale_date") >= date_literal(cutoff)
    return (
        lines.filter(all_not_null(PAYER_COLUMN))
        .groupBy(PAYER_COLUMN)
        .agg(
            count_if(is_recent).alias("recent"),
            collect_set(struct("month_start")).alias("months"),
        )
        .filter(col("recent") == 0)
        .drop("recent")
    )


def _erase_pii(lines: DataFrame, dormant_payers: DataFrame) -> DataFrame:
    flagged_lines = lookup_join(
        lines,
        dormant_payers.select(PAYER_COLUMN, lit(True).alias("dormant")),
        [PAYER_COLUMN],
        "left",
    )
    redacted_cols = {
        name: when(col("dormant").isNull(), col(name)) for name in _PII_COLUMNS
    }
    return flagged_lines.withColumns(
        {**redacted_cols, "erased": coalesce("dormant", "erased")}
    )


def _list_folder_names(catalogue: DataFrame) -> list[str]:
    """Collect the folder names to the driver. There is at most one per load and month."""
    return [row.folder for row in catalogue.select("folder").collect()]


def _version_prefix(load_number: int) -> str:
    return f"version={load_number:09d}-"
