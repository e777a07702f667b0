"""Campaign uplift in payment amounts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when

from shelfledger.functions.columns import all_not_null, safe_ratio
from shelfledger.functions.dates import month_start
from shelfledger.operators.groups import with_group_aggregates
from shelfledger.plans.tender_lines import (
    is_order_type,
    get_latest_versions,
    get_valid_store_lines,
    with_clean_store_code,
)
from shelfledger.sources.scratch import materialize
from shelfledger.sources.tables import read_table

_STORE_MONTH_KEYS = ["store_code", "month_start"]


def measure_uplift(tenders: DataFrame) -> DataFrame:
    """Compare each campaign's revenue with a baseline of the same number of average non-campaign payments.

    The baseline is computed per store and month to control for store price levels and seasonality. Only positive sale
    lines are included, and only where the store also had such lines without a campaign that month. Lines are
    deduplicated to their latest version.
    """
    latest_lines = get_latest_versions(
        tenders,
        [
            "store_code",
            "sale_date",
            "order_type",
            "tender_detail_amount",
            "activity_id",
        ],
    )
    monthly_totals = materialize(
        get_valid_store_lines(
            with_clean_store_code(latest_lines).filter(is_order_type("sale"))
        )
        .filter(col("amount") > 0)
        .groupBy(
            "store_code", month_start("sale_day").alias("month_start"), "activity_id"
        )
        .agg(count("*").alias("line_count"), F.sum("amount").alias("amount"))
    )
    baseline_payment = F.max(
        when(col("activity_id").isNull(), safe_ratio("amount", "line_count"))
    )
    return (
        with_group_aggregates(
            monthly_totals, _STORE_MONTH_KEYS, usual_payment=baseline_payment
        )
        .filter(all_not_null("activity_id", "usual_payment"))
        .groupBy("activity_id")
        .agg(
            F.sum("line_count").alias("line_count"),
            F.sum("amount").cast("double").alias("amount"),
            F.sum(col("line_count") * col("usual_payment")).alias("expected_amount"),
        )
        .withColumn("uplift_factor", safe_ratio("amount", "expected_amount"))
    )


def campaign_uplift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each campaign's uplift over non-campaign payments in the same store and month."""
    return measure_uplift(read_table(spark, data_dir, "tenders"))
