"""Payer switching between stores."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_distinct

from shelfledger.functions.columns import all_not_null, with_columns_evaluated_once
from shelfledger.operators.hot_keys import HotKeys
from shelfledger.operators.ordered import previous_non_null, scan_in_order
from shelfledger.plans.tender_lines import (
    PAYER_COLUMN,
    is_order_type,
    get_latest_versions,
    parse_line_timestamp,
    with_clean_store_code,
)
from shelfledger.sources.tables import read_table


def count_switches(tenders: DataFrame) -> DataFrame:
    """Count store switches between consecutive purchases, and the distinct payers making them, per store pair.

    Lines are deduplicated to their latest version, and store codes are normalized for case and padding. Purchases
    with the same timestamp are ordered by store code.
    """
    latest_lines = get_latest_versions(
        tenders, [PAYER_COLUMN, "store_code", "order_type", "sale_date", "sale_time"]
    )
    sales = with_clean_store_code(latest_lines).filter(
        is_order_type("sale") & all_not_null(PAYER_COLUMN, "store_code")
    )
    checkouts = (
        with_columns_evaluated_once(sales, at=parse_line_timestamp())
        .filter(all_not_null("at"))
        .select(PAYER_COLUMN, "at", col("store_code").alias("to_store"))
        .distinct()
    )
    hot_keys = HotKeys(tenders.filter(all_not_null(PAYER_COLUMN)), [PAYER_COLUMN])
    return (
        scan_in_order(
            checkouts,
            [PAYER_COLUMN],
            ["at", "to_store"],
            hot=hot_keys,
            from_store=previous_non_null("to_store"),
        )
        .filter(col("from_store") != col("to_store"))
        .groupBy("from_store", "to_store")
        .agg(count("*").alias("switches"), count_distinct(PAYER_COLUMN).alias("payers"))
    )


def payer_store_switches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how often payers switch stores between consecutive purchases."""
    return count_switches(read_table(spark, data_dir, "tenders"))
