"""Per-store CSV exports of payment lines, with control totals to verify completeness and integrity."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, count, count_distinct, length

from shelfledger.functions.text import with_empty_as_null
from shelfledger.session import session_settings
from shelfledger.sources.csv_files import read_delivery, write_csv_per_key
from shelfledger.sources.scratch import checkpoint, new_scratch_path
from shelfledger.sources.tables import read_table

# Spark plans scans with a 4 MB open cost per file, so with many small stores the largest is read by a single task.
_LOW_OPEN_COST_SETTINGS = {"spark.sql.files.openCostInBytes": "64k"}


def deliver_to_stores(
    tenders: DataFrame, output: str, single_file: bool = True
) -> DataFrame:
    """Write a file per store code to the new directory `output`, and return control totals read back from the files.

    The totals are file, row, null and character counts per store. Empty strings become null in CSV.
    """
    write_csv_per_key(with_empty_as_null(tenders), output, "store_code", single_file)
    with session_settings(tenders.sparkSession, _LOW_OPEN_COST_SETTINGS):
        return checkpoint(
            _compute_control_totals(
                read_delivery(tenders.sparkSession, output, tenders.schema)
            )
        )


def _compute_control_totals(exported: DataFrame) -> DataFrame:
    row_null_count = sum(col(name).isNull().cast("int") for name in exported.columns)
    return exported.groupBy("store_code").agg(
        count_distinct("_metadata.file_path").alias("file_count"),
        count("*").alias("row_count"),
        F.sum(row_null_count).alias("null_fields"),
        F.sum(length(concat_ws("", *exported.columns))).alias("char_count"),
    )


def tender_export_by_store(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export payment lines to one CSV file per store and return the control totals."""
    return deliver_to_stores(
        read_table(spark, data_dir, "tenders"),
        output or new_scratch_path(spark, "store-delivery"),
    )
