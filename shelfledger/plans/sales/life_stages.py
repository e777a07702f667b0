"""Life cycle stages (growth, maturity and decline) per product and region."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, unix_date, when

from shelfledger.functions.columns import all_not_null, sum_where
from shelfledger.functions.dates import week_start
from shelfledger.plans.movements import PRODUCT_KEYS, is_sale, get_valid_movements
from shelfledger.sources.tables import read_table

_SERIES_KEYS = ["area", *PRODUCT_KEYS]


def divide_lives(moves: DataFrame) -> DataFrame:
    """Compute the maturity period, its closing stock and units sold per stage for each region and product with sales.

    Each week with sales gets a centred three-week rolling sum of units (`level`). The peak is the first week with the
    highest sum, and maturity runs from the first to the last week with at least half of that value.
    """
    week = col("week")
    units = col("units")
    rolling_units = col("level")
    series_window = Window.partitionBy(*_SERIES_KEYS)
    mature_week = when(2 * rolling_units >= col("top"), week)

    def sum_units_where(condition: Column) -> Column:
        return sum_where(condition, units)

    return (
        get_valid_movements(moves.filter(all_not_null(*_SERIES_KEYS)))
        .groupBy(*_SERIES_KEYS, week_start("day").alias("week"))
        .agg(
            (-sum_where(is_sale(), "quantity")).alias("units"),
            F.sum("quantity").alias("change"),
        )
        .withColumn(
            "level",
            when(
                units > 0,
                F.sum(units).over(
                    series_window.orderBy(unix_date(week)).rangeBetween(-7, 7)
                ),
            ),
        )
        .withColumn("top", F.max(rolling_units).over(series_window))
        .filter(all_not_null("top"))
        .withColumns(
            {
                "mature_from": F.min(mature_week).over(series_window),
                "mature_to": F.max(mature_week).over(series_window),
            }
        )
        .groupBy(*_SERIES_KEYS, "mature_from")
        .agg(
            F.min(when(rolling_units == col("top"), week)).alias("peak_week"),
            F.max("mature_to").alias("mature_to"),
            sum_units_where(week < col("mature_from")).alias("growth_units"),
            sum_units_where(week.between(col("mature_from"), col("mature_to"))).alias(
                "mature_units"
            ),
            sum_units_where(week > col("mature_to")).alias("decline_units"),
            sum_where(week <= col("mature_to"), "change").alias("stock_left"),
        )
    )


def product_life_stages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report growth, maturity and decline per product and region, with the stock on hand at the end of maturity."""
    return divide_lives(read_table(spark, data_dir, "stock_moves"))
