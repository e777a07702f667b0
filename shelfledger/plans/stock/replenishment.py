"""Replenishment order proposals for stores."""

import math
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, greatest, lit, sqrt, when

from shelfledger.functions.columns import integer_divide, sum_where
from shelfledger.plans.fiscal_calendar import REPORT_DAY
from shelfledger.plans.movements import (
    STORE_PRODUCT_KEYS,
    is_sale,
    get_store_movements_as_of,
)
from shelfledger.sources.tables import read_table


def propose_orders(
    moves: DataFrame,
    report_day: date = REPORT_DAY,
    recent_weeks: int = 8,
    lead_weeks: int = 2,
    safety: float = 1.645,
) -> DataFrame:
    """Compute the order quantity needed to reach the target stock level for each store and product below it.

    The target is the expected demand over `lead_weeks` plus `safety` standard deviations of that demand, estimated from
    sales in the last `recent_weeks`, including weeks without sales. The default gives a 95% service level if demand is
    roughly normal. Negative book stock is treated as zero.
    """
    week_columns = [f"week_{offset}" for offset in range(recent_weeks)]
    units_sold = when(is_sale(), -col("quantity").cast("bigint"))
    weekly_sales = (
        sum_where(integer_divide("age", 7) == offset, units_sold).alias(name)
        for offset, name in enumerate(week_columns)
    )
    mean = col("weekly_mean")
    stddev = sqrt(sum((col(name) - mean) ** 2 for name in week_columns) / recent_weeks)
    return (
        get_store_movements_as_of(moves, report_day)
        .groupBy(*STORE_PRODUCT_KEYS)
        .agg(greatest(F.sum("quantity"), lit(0)).alias("on_hand"), *weekly_sales)
        .withColumn("weekly_mean", sum(map(col, week_columns)) / recent_weeks)
        .withColumn(
            "target",
            ceil(mean * lead_weeks + stddev * (safety * math.sqrt(lead_weeks))),
        )
        .withColumn("order_units", col("target") - col("on_hand"))
        .filter(col("order_units") > 0)
        .drop(*week_columns)
    )


def reorder_proposals(
    spark: SparkSession, data_dir: str, report_day: date = REPORT_DAY
) -> DataFrame:
    """Propose orders for each store that cover two weeks of demand plus safety stock."""
    return propose_orders(read_table(spark, data_dir, "stock_moves"), report_day)
