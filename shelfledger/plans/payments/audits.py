"""Payment audits: duplicate charges, missing receipts, daily revenue outliers and order sampling."""

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    least,
    lit,
    row_number,
    struct,
    weekday,
    when,
    xxhash64,
)

from shelfledger.functions.columns import (
    all_not_null,
    integer_divide,
    with_columns_evaluated_once,
)
from shelfledger.functions.dates import second_ordinal
from shelfledger.functions.numbers import parse_serial_number
from shelfledger.operators.groups import top_n_per_group
from shelfledger.operators.ordered import (
    find_missing_ranges,
    previous_non_null,
    scan_in_order,
)
from shelfledger.plans.tender_lines import (
    PAYER_COLUMN,
    is_order_type,
    get_latest_versions,
    parse_line_amount,
    parse_line_timestamp,
    get_valid_store_lines,
)
from shelfledger.sources.scratch import checkpoint
from shelfledger.sources.tables import read_table


def find_duplicate_charges(tenders: DataFrame, within_seconds: int = 120) -> DataFrame:
    """Find charges that repeat an earlier charge's store, payer and amount within `within_seconds`.

    Only the latest version of each line is used, so resent and corrected lines are not flagged as duplicates.
    """
    charge_keys = ["store_code", PAYER_COLUMN, "amount"]
    lines = get_latest_versions(
        tenders,
        [
            "id",
            "store_code",
            PAYER_COLUMN,
            "order_type",
            "sale_date",
            "sale_time",
            "tender_detail_amount",
        ],
    )
    charges = checkpoint(
        with_columns_evaluated_once(
            lines.filter(is_order_type("sale")),
            amount=parse_line_amount(),
            charged_at=parse_line_timestamp(),
        )
        .filter(
            all_not_null("store_code", PAYER_COLUMN, "charged_at") & (col("amount") > 0)
        )
        .select("id", *charge_keys, second_ordinal("charged_at").alias("second"))
    )
    gap_seconds = col("second") - col("earlier.second")
    return (
        scan_in_order(
            charges,
            charge_keys,
            ["second", "id"],
            earlier=previous_non_null(struct("id", "second")),
        )
        .filter(gap_seconds <= within_seconds)
        .select(
            "id",
            col("earlier.id").alias("previous_id"),
            *charge_keys,
            gap_seconds.cast("int").alias("gap_seconds")
        )
    )


def find_receipt_gaps(tenders: DataFrame) -> DataFrame:
    """Find ranges of receipt numbers missing from each store's export, which indicate lost uploads."""
    lines = tenders.filter(all_not_null("store_code"))
    receipts = with_columns_evaluated_once(
        lines, receipt=parse_serial_number("order_no")
    ).filter(all_not_null("receipt"))
    gaps = find_missing_ranges(receipts, ["store_code"], "receipt")
    return gaps.withColumn(
        "missing_count", col("last_missing") - col("first_missing") + 1
    )


def find_unusual_days(
    tenders: DataFrame, mad_threshold: int = 5, min_sample_size: int = 8
) -> DataFrame:
    """Find daily totals over `mad_threshold` median absolute deviations (MAD) from the store's median for that weekday."""
    weekday_window = Window.partitionBy("store_code", "weekday")
    daily_totals = (
        get_valid_store_lines(tenders)
        .groupBy("store_code", "sale_day")
        .agg(F.sum("amount").alias("day_total"))
        .withColumn("weekday", weekday("sale_day"))
        .withColumn("peers", count("*").over(weekday_window))
        .filter(col("peers") >= min_sample_size)
    )
    totals_with_median = _with_median(
        daily_totals, weekday_window, "day_total", "median_total"
    )
    deviations = totals_with_median.withColumn(
        "distance", F.abs(col("day_total") - col("median_total"))
    )
    metric_columns = (
        col(name).cast("double")
        for name in ("day_total", "median_total", "median_deviation")
    )
    return (
        _with_median(deviations, weekday_window, "distance", "median_deviation")
        .filter(col("distance") > col("median_deviation") * mad_threshold)
        .select("store_code", "sale_day", *metric_columns)
    )


def _with_median(
    df: DataFrame, window: WindowSpec, value_column: str, output_column: str
) -> DataFrame:
    """Add the exact decimal median over `window`, which has one row per week. Spark's median rounds to a double."""
    lower, upper = (
        F.max(
            when(
                col("place") == integer_divide(col("peers") + offset, 2),
                col(value_column),
            )
        ).over(window)
        for offset in (1, 2)
    )
    ranked = df.withColumn("place", row_number().over(window.orderBy(value_column)))
    return ranked.withColumn(output_column, (lower + upper) * Decimal("0.5"))


def sample_orders(
    tenders: DataFrame, orders_per_store: int = 25, seed: int = 0
) -> DataFrame:
    """Draw a random sample of orders stratified by store; `weight` is the number of orders each row represents.

    Orders with the lowest seeded hash are selected, so the sample is deterministic and independent of row order.
    """
    order_keys = ["store_code", "order_unique_id"]
    orders = tenders.select(*order_keys).filter(all_not_null(*order_keys)).distinct()
    order_counts = orders.groupBy("store_code").agg(count("*").alias("store_orders"))
    return (
        top_n_per_group(
            orders,
            ["store_code"],
            [xxhash64(lit(seed), *order_keys), "order_unique_id"],
            orders_per_store,
        )
        .join(order_counts, "store_code")
        .withColumn(
            "weight", col("store_orders") / least("store_orders", lit(orders_per_store))
        )
    )


def duplicate_charges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report repeated charges with the same payer, amount and store within two minutes."""
    return find_duplicate_charges(read_table(spark, data_dir, "tenders"))


def receipt_number_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report ranges of receipt numbers missing from each store's payment export."""
    return find_receipt_gaps(read_table(spark, data_dir, "tenders"))


def store_day_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily revenue outliers per store and weekday."""
    return find_unusual_days(read_table(spark, data_dir, "tenders"))


def order_audit_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic sample of 25 orders per store, with weights for estimating totals."""
    return sample_orders(read_table(spark, data_dir, "tenders"))
