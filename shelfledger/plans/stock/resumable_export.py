"""A per-region export of weekly stock changes that can be interrupted at any point and resumed.

Output directory layout:

    lines/                      snapshot of the data, computed once so that all runs export the same rows
    regions/run-<n>/<region>/   a region's completed file, under the run that wrote it
    manifest/                   one row per completed region, with control totals read back from its file
    _runs/<n>/                  staging directory for run n
    _COMPLETE                   marker written once every region is in the manifest

A run's files are published together, and only once fully written. Files that an interrupted run leaves under
`_runs` are never read, and the next run rewrites those regions. No step loops over individual regions.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit

from shelfledger.functions.text import with_empty_as_null
from shelfledger.operators.joins import null_safe_join
from shelfledger.plans.stock.weekly_balance import (
    CHANGE_SCHEMA,
    SERIES_KEYS,
    weekly_changes,
)
from shelfledger.sources.csv_files import read_delivery, write_csv_per_key
from shelfledger.sources.folders import Folder
from shelfledger.sources.scratch import materialize
from shelfledger.sources.stored_table import StoredTable, TableLayout

COMPLETE_MARKER = "_COMPLETE"

_LINES = TableLayout(CHANGE_SCHEMA)
_MANIFEST_LAYOUT = TableLayout(
    "area string, written_in_run int, row_count bigint, net_quantity bigint"
)


def get_or_create_export_lines(
    goods: DataFrame, moves: DataFrame, output: str
) -> DataFrame:
    """Return the export snapshot in `output`, creating it on the first run. Empty strings become null, as in CSV."""
    snapshot = StoredTable(moves.sparkSession, f"{output}/lines", _LINES)
    snapshot.commit(
        "all", weekly_changes(with_empty_as_null(goods), with_empty_as_null(moves))
    )
    return snapshot.read()


def resume_export(goods: DataFrame, moves: DataFrame, output: str) -> DataFrame:
    """Start or resume the export in `output` and return its manifest."""
    return export_pending_regions(
        get_or_create_export_lines(goods, moves, output), output
    )


def read_manifest(spark: SparkSession, output: str) -> DataFrame:
    """Read the manifest of completed regions: area, written_in_run, row_count and net_quantity."""
    return _manifest(spark, output).read()


def export_pending_regions(
    lines: DataFrame, output: str, stop_after: int | None = None
) -> DataFrame:
    """Write the regions in `lines` that have not been exported yet, and return the manifest.

    `stop_after` limits the run to that many regions, in ascending order, so that a large export can be spread over
    several batch windows.
    """
    spark = lines.sparkSession
    folder = Folder(spark, output)
    if not folder.exists(COMPLETE_MARKER):
        run_id = max(map(int, folder.names("_runs")), default=0) + 1
        # The previous run may have been interrupted between publishing its files and updating the manifest.
        _record_run(lines, folder, run_id - 1)
        folder.mark(f"_runs/{run_id}/_STARTED")
        pending = materialize(_find_pending_regions(lines, output))
        batch_regions = (
            pending if stop_after is None else pending.orderBy("area").limit(stop_after)
        )
        sorted_lines = null_safe_join(
            lines, batch_regions, ["area"], "left_semi"
        ).orderBy(*SERIES_KEYS, "weekofyear")
        write_csv_per_key(sorted_lines, f"{output}/_runs/{run_id}/files", "area")
        folder.publish(f"_runs/{run_id}/files", f"regions/run-{run_id}")
        _record_run(lines, folder, run_id)
        if stop_after is None or pending.count() <= stop_after:
            folder.mark(COMPLETE_MARKER)
    return read_manifest(spark, output)


def _find_pending_regions(lines: DataFrame, output: str) -> DataFrame:
    completed = read_manifest(lines.sparkSession, output)
    return null_safe_join(
        lines.select("area").distinct(), completed, ["area"], "left_anti"
    )


def _record_run(lines: DataFrame, folder: Folder, run_id: int) -> None:
    """Add a run's published files to the manifest, unless they are already recorded."""
    spark = lines.sparkSession
    run_name = f"run-{run_id}"
    manifest = _manifest(spark, folder.path)
    if folder.exists(f"regions/{run_name}") and not manifest.has_load(run_name):
        manifest.commit(
            run_name,
            read_delivery(spark, f"{folder.path}/regions/{run_name}", lines.schema)
            .groupBy("area", lit(run_id).alias("written_in_run"))
            .agg(
                count("*").alias("row_count"), F.sum("sumstock").alias("net_quantity")
            ),
        )


def _manifest(spark: SparkSession, output: str) -> StoredTable:
    return StoredTable(spark, f"{output}/manifest", _MANIFEST_LAYOUT)
