"""Stock availability per store: stockouts, weeks of cover and ageing."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    datediff,
    inline,
    least,
    lit,
    struct,
    when,
)

from shelfledger.functions.columns import safe_ratio, sum_where
from shelfledger.operators.ordered import cumulative_window
from shelfledger.plans.fiscal_calendar import REPORT_DAY
from shelfledger.plans.movements import (
    STORE_PRODUCT_KEYS,
    is_sale,
    get_store_movements,
    get_store_movements_as_of,
)
from shelfledger.sources.tables import read_table


def find_stockouts(moves: DataFrame) -> DataFrame:
    """Find stockout periods for products that a store previously had in stock.

    A period runs from the day the closing balance drops to zero or below until the next day it is positive; `end_day`
    and `days_out` are null for ongoing stockouts.
    """
    running_window = cumulative_window(STORE_PRODUCT_KEYS, "day")
    closing_balance = col("closing")
    opening_balance = col("closing") - col("change")
    return (
        get_store_movements(moves)
        .groupBy(*STORE_PRODUCT_KEYS, "day")
        .agg(F.sum("quantity").alias("change"))
        .withColumn("closing", F.sum("change").over(running_window))
        .filter((opening_balance <= 0) | (closing_balance <= 0))
        .withColumn(
            "start_day",
            F.max(when(opening_balance > 0, col("day"))).over(running_window),
        )
        .filter(col("start_day").isNotNull())
        .groupBy(*STORE_PRODUCT_KEYS, "start_day")
        .agg(
            F.min(when(closing_balance > 0, col("day"))).alias("end_day"),
            F.min(closing_balance).alias("lowest_balance"),
        )
        .select(
            *STORE_PRODUCT_KEYS,
            "start_day",
            "end_day",
            datediff("end_day", "start_day").alias("days_out"),
            "lowest_balance",
        )
    )


def compute_stock_positions(
    moves: DataFrame, keys: Sequence[str], report_day: date, lookback_weeks: int
) -> DataFrame:
    """Compute `on_hand`, `recent_units` sold and `idle_days` since the last sale for each key as of `report_day`."""
    return (
        get_store_movements_as_of(moves, report_day)
        .groupBy(*keys)
        .agg(
            F.sum("quantity").alias("on_hand"),
            (
                -sum_where(is_sale() & (col("age") < 7 * lookback_weeks), "quantity")
            ).alias("recent_units"),
            F.min(when(is_sale(), col("age"))).alias("idle_days"),
        )
    )


def stock_cover(
    moves: DataFrame, report_day: date = REPORT_DAY, lookback_weeks: int = 4
) -> DataFrame:
    """Compute weeks of cover per store and product at the recent sales rate; null if there are no recent sales."""
    return (
        compute_stock_positions(moves, STORE_PRODUCT_KEYS, report_day, lookback_weeks)
        .filter(col("on_hand") > 0)
        .withColumn(
            "cover_weeks", safe_ratio(col("on_hand") * lookback_weeks, "recent_units")
        )
        .select(
            *STORE_PRODUCT_KEYS, "on_hand", "recent_units", "cover_weeks", "idle_days"
        )
    )


def stock_by_age(
    moves: DataFrame,
    report_day: date = REPORT_DAY,
    band_ends: Sequence[int] = (30, 90, 180),
) -> DataFrame:
    """Group each store's stock into age bands by days since arrival, assuming FIFO depletion.

    Under FIFO, stock on hand consists of the most recent inbound units. The units up to a given age are therefore the
    inbound units up to that age, capped at stock on hand, so one sum per band is enough and no sort is needed.
    """
    band_starts = [0, *(end + 1 for end in band_ends)]
    labels = [
        *(f"{start}-{end}" for start, end in zip(band_starts, band_ends)),
        f"{band_starts[-1]}+",
    ]
    on_hand = F.sum("quantity")
    inbound_totals = (
        sum_where((col("quantity") > 0) & (col("age") <= end), "quantity")
        for end in band_ends
    )
    cumulative_units = col("up_to_age")
    bands = (
        struct(
            lit(label).alias("age_band"),
            (cumulative_units[index + 1] - cumulative_units[index]).alias("units"),
        )
        for index, label in enumerate(labels)
    )
    return (
        get_store_movements_as_of(moves, report_day)
        .groupBy(*STORE_PRODUCT_KEYS)
        .agg(
            array(
                lit(0),
                *(least(inbound, on_hand) for inbound in inbound_totals),
                on_hand,
            ).alias("up_to_age")
        )
        .select("stockid", inline(array(*bands)))
        .filter(col("units") > 0)
        .groupBy("stockid", "age_band")
        .agg(F.sum("units").alias("units"), count("*").alias("products"))
    )


def stockout_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report stockout periods per store and product."""
    return find_stockouts(read_table(spark, data_dir, "stock_moves"))


def weeks_of_cover(
    spark: SparkSession, data_dir: str, report_day: date = REPORT_DAY
) -> DataFrame:
    """Report weeks of cover per store and product, including stock with no recent sales."""
    return stock_cover(read_table(spark, data_dir, "stock_moves"), report_day)


def stock_ageing(
    spark: SparkSession, data_dir: str, report_day: date = REPORT_DAY
) -> DataFrame:
    """Report each store's stock on hand by age band."""
    return stock_by_age(read_table(spark, data_dir, "stock_moves"), report_day)
