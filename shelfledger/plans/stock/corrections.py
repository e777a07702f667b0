"""Corrections to previously reported balances caused by late-arriving movements."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from shelfledger.functions.columns import sum_where
from shelfledger.functions.dates import date_literal, week_start
from shelfledger.operators.ordered import cumulative_window
from shelfledger.plans.fiscal_calendar import REPORT_DAY, last_quarter_end
from shelfledger.plans.movements import PRODUCT_KEYS, get_valid_movements
from shelfledger.sources.tables import read_table

_SERIES_KEYS = ["area", *PRODUCT_KEYS]


def corrections_since(
    moves: DataFrame, closing_day: date = date(2020, 9, 30)
) -> DataFrame:
    """Return weekly balances per region and product, up to month-end `closing_day`, that late bookings changed.

    `reported` sums the movements booked by that month. `corrected` sums all movements, including those without a
    booking month. Consumers of the earlier figures need only these rows.
    """
    is_booked_by_close = col("sellmonth") <= f"{closing_day:%Y%m}"
    running_window = cumulative_window(_SERIES_KEYS, "week_start")
    return (
        get_valid_movements(moves)
        .filter(col("day") <= date_literal(closing_day))
        .groupBy(*_SERIES_KEYS, week_start("day").alias("week_start"))
        .agg(
            sum_where(is_booked_by_close, "quantity").alias("reported"),
            F.sum("quantity").alias("corrected"),
        )
        .withColumns(
            {
                name: F.sum(name).over(running_window)
                for name in ("reported", "corrected")
            }
        )
        .filter(col("reported") != col("corrected"))
    )


def weekly_balance_corrections(
    spark: SparkSession, data_dir: str, report_day: date = REPORT_DAY
) -> DataFrame:
    """Return weekly balances up to the last quarter end that late bookings changed."""
    return corrections_since(
        read_table(spark, data_dir, "stock_moves"), last_quarter_end(report_day)
    )
