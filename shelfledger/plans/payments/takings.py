"""Revenue by region, month and payment method. All versions of each line are included, as in the daily totals."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    kll_sketch_agg_bigint,
    kll_sketch_get_quantile_bigint,
    last,
    lit,
    when,
)

from shelfledger.functions.columns import all_not_null, safe_ratio, sum_where
from shelfledger.functions.dates import month_ordinal, month_start
from shelfledger.functions.numbers import MONEY
from shelfledger.operators.ordered import cumulative_window
from shelfledger.plans.stock.stores import get_daily_store_attributes
from shelfledger.plans.tender_lines import (
    get_dated_lines,
    is_order_type,
    get_valid_store_lines,
    with_amount,
)
from shelfledger.sources.tables import read_table

QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
# The KLL sketch's rank error is about 0.06% at this size; results are exact for groups with fewer values than this.
_SKETCH_SIZE = 4096
_AMOUNT_SCALE_FACTOR = 10_000


def takings_by_area(moves: DataFrame, tenders: DataFrame) -> DataFrame:
    """Aggregate revenue by day and region, taking each store's region from its latest movements as of that day."""
    daily_totals = (
        with_amount(get_dated_lines(tenders))
        .groupBy("store_code", "sale_day")
        .agg(count("*").alias("line_count"), F.sum("amount").alias("amount"))
    )
    regions = get_daily_store_attributes(moves, ["area"]).toDF(
        "store_code", "sale_day", "area"
    )
    # Region rows have a null line count, so they sort before the revenue rows for the same day.
    latest_area = last("area", ignorenulls=True).over(
        cumulative_window(["store_code"], "sale_day", "line_count")
    )
    return (
        daily_totals.unionByName(regions, allowMissingColumns=True)
        .withColumn("area", latest_area)
        .filter(all_not_null("line_count"))
        .groupBy("area", "sale_day")
        .agg(
            F.sum("line_count").alias("line_count"),
            count("store_code").alias("stores"),
            F.sum("amount").cast("double").alias("amount"),
        )
    )


def year_on_year(tenders: DataFrame) -> DataFrame:
    """Compare monthly revenue year over year for stores with payments in both months."""
    prior_year_window = (
        Window.partitionBy("store_code")
        .orderBy(month_ordinal("month_start"))
        .rangeBetween(-12, -12)
    )
    return (
        get_valid_store_lines(tenders)
        .groupBy("store_code", month_start("sale_day").alias("month_start"))
        .agg(F.sum("amount").alias("amount"))
        .withColumn("earlier", F.max("amount").over(prior_year_window))
        .groupBy("month_start")
        .agg(
            count("*").alias("stores"),
            count("earlier").alias("comparable_stores"),
            F.sum(when(all_not_null("earlier"), col("amount")))
            .cast("double")
            .alias("amount"),
            F.sum("earlier").cast("double").alias("amount_year_before"),
        )
        .withColumn("growth_factor", safe_ratio("amount", "amount_year_before"))
    )


def payment_mix(tenders: DataFrame) -> DataFrame:
    """Sum inflows and outflows by store, month, payment method and provider, with the share of monthly store inflows."""
    amount = col("amount")
    monthly_paid_in = F.sum("paid_in").over(
        Window.partitionBy("store_code", "month_start")
    )
    return (
        with_amount(get_dated_lines(tenders))
        .groupBy(
            "store_code",
            month_start("sale_day").alias("month_start"),
            "tender_dept_name",
            "tender_company",
        )
        .agg(
            count("*").alias("line_count"),
            sum_where(amount > 0, amount).alias("paid_in"),
            sum_where(amount < 0, -amount).cast("double").alias("paid_out"),
        )
        .withColumn("paid_in_share", safe_ratio("paid_in", monthly_paid_in))
        .withColumn("paid_in", col("paid_in").cast("double"))
    )


def amount_quantiles(tenders: DataFrame) -> DataFrame:
    """Compute the minimum, maximum and approximate `QUANTILES` of sale amounts per store and payment method.

    The sketch uses scaled integers (ten-thousandths) instead of doubles, so each estimate exactly matches an input amount.
    """
    scaled_amount = (col("amount") * _AMOUNT_SCALE_FACTOR).cast("bigint")
    quantile_columns = (
        (col("estimates")[index].cast("decimal(18,0)") / _AMOUNT_SCALE_FACTOR)
        .cast(MONEY)
        .alias(name)
        for index, name in enumerate(QUANTILES)
    )
    return (
        with_amount(tenders.filter(is_order_type("sale")))
        .filter(all_not_null("amount"))
        .groupBy("store_code", "tender_dept_name")
        .agg(
            count("*").alias("line_count"),
            F.min("amount").alias("min_amount"),
            F.max("amount").alias("max_amount"),
            kll_sketch_agg_bigint(scaled_amount, _SKETCH_SIZE).alias("sketch"),
        )
        .withColumn(
            "estimates",
            kll_sketch_get_quantile_bigint("sketch", lit(list(QUANTILES.values()))),
        )
        .select(
            "store_code",
            "tender_dept_name",
            "line_count",
            "min_amount",
            *quantile_columns,
            "max_amount",
        )
    )


def area_daily_takings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report revenue per day and region, attributing each store to its region as of that day."""
    return takings_by_area(
        read_table(spark, data_dir, "stock_moves"),
        read_table(spark, data_dir, "tenders"),
    )


def same_store_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report year-over-year monthly revenue growth for stores with payments in both months."""
    return year_on_year(read_table(spark, data_dir, "tenders"))


def tender_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each store's monthly revenue by payment method and provider."""
    return payment_mix(read_table(spark, data_dir, "tenders"))


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the approximate median and upper quantiles of sale amounts per store and payment method."""
    return amount_quantiles(read_table(spark, data_dir, "tenders"))
