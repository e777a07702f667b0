"""Data completeness checks: late-booked movements and store days with no payments."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, count, lit, unix_date

from shelfledger.functions.columns import all_not_null, with_columns_evaluated_once
from shelfledger.functions.dates import compact_date, month_ordinal
from shelfledger.operators.ordered import cumulative_window
from shelfledger.plans.movements import get_sales
from shelfledger.plans.tender_lines import get_dated_lines
from shelfledger.sources.tables import read_table


def booking_delays(moves: DataFrame) -> DataFrame:
    """Count each region's movements by booking delay in months, with the cumulative share booked.

    This shows how long a month must stay open, and how far back loads will restate balances. A movement booked before
    the month it occurred in has a negative delay. Movements with an unparseable date or booking month are excluded.
    """
    counts = moves.groupBy("area", "sellmonth", "selldate").count()
    parsed = with_columns_evaluated_once(
        counts,
        day=compact_date("selldate"),
        booked=compact_date(concat("sellmonth", lit("01"))),
    )
    cumulative_movements = F.sum("movements").over(
        cumulative_window(["area"], "months_late")
    )
    return (
        parsed.filter(all_not_null("day", "booked"))
        .groupBy(
            "area",
            (month_ordinal("booked") - month_ordinal("day")).alias("months_late"),
        )
        .agg(F.sum("count").alias("movements"))
        .withColumn(
            "cumulative_share",
            cumulative_movements / F.sum("movements").over(Window.partitionBy("area")),
        )
    )


def find_silent_tills(moves: DataFrame, tenders: DataFrame) -> DataFrame:
    """Find date ranges in which a store recorded sales but no payment lines, which suggests missing uploads.

    Each range is a run of consecutive days, ended by a day with a payment line or a day without sales.
    """
    sales = get_sales(moves).select(col("stockid").alias("store_code"), "day", "units")
    payments = get_dated_lines(tenders).select(
        "store_code", col("sale_day").alias("day")
    )
    is_payment = col("units").isNull()
    return (
        sales.unionByName(payments, allowMissingColumns=True)
        .filter(all_not_null("store_code"))
        .groupBy("store_code", "day")
        .agg(F.max(is_payment).alias("paid"), F.sum("units").alias("units"))
        .filter(~col("paid"))
        .withColumn(
            "spell",
            unix_date("day")
            - count("*").over(cumulative_window(["store_code"], "day")),
        )
        .groupBy("store_code", "spell")
        .agg(
            F.min("day").alias("first_day"),
            F.max("day").alias("last_day"),
            count("*").alias("selling_days"),
            F.sum("units").alias("units"),
        )
        .drop("spell")
    )


def late_booking_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the distribution of stock movement booking delays, in months, per region."""
    return booking_delays(read_table(spark, data_dir, "stock_moves"))


def missing_payment_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report runs of consecutive days on which a store has sales but no payment lines."""
    return find_silent_tills(
        read_table(spark, data_dir, "stock_moves"),
        read_table(spark, data_dir, "tenders"),
    )
