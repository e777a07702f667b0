"""Payment totals per sale date and store, computed from the raw point-of-sale lines."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from shelfledger.plans.tender_lines import parse_line_amount
from shelfledger.sources import layouts
from shelfledger.sources.console import present
from shelfledger.sources.csv_files import SOURCE_FORMAT, CsvFormat, read_export
from shelfledger.sources.object_store import ObjectStoreConfig, configure_object_store

DATE_STORE_KEYS = ["sale_date", "store_code"]


def tender_totals(tenders: DataFrame) -> DataFrame:
    """Compute the exact total and line count, grouped by the raw date and store strings.

    All lines are included, regardless of type, status or version. Also supports streaming DataFrames.
    """
    return tenders.groupBy(*DATE_STORE_KEYS).agg(
        F.sum(parse_line_amount()).alias("tender_detail_amount"),
        count("*").alias("line_count"),
    )


def report_tender_totals(
    spark: SparkSession,
    path: str,
    *,
    store: ObjectStoreConfig | None = None,
    csv_format: CsvFormat = SOURCE_FORMAT
) -> DataFrame:
    """Aggregate a payment export and print the first rows.

    Registers the input as the temporary view `tender_lines` and the result as `daily_tender_totals`.
    """
    configure_object_store(spark, store)
    tenders = read_export(spark, path, layouts.TENDER_COLUMNS, csv_format)
    tenders.createOrReplaceTempView("tender_lines")
    totals = tender_totals(tenders).select(
        *DATE_STORE_KEYS, col("tender_detail_amount").cast("double")
    )
    return present(totals, "daily_tender_totals")
