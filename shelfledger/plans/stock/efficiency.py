"""Inventory turnover and shrinkage per store."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    coalesce,
    col,
    datediff,
    dayofmonth,
    explode,
    greatest,
    last_day,
    lead,
    lit,
    sequence,
    when,
)

from shelfledger.functions.columns import all_not_null, safe_ratio, sum_where
from shelfledger.functions.dates import date_literal, month_ordinal, month_start
from shelfledger.operators.groups import with_group_aggregates
from shelfledger.operators.ordered import cumulative_window
from shelfledger.plans.fiscal_calendar import REPORT_DAY, RESET_DAY
from shelfledger.plans.movements import sum_net_units_sold, get_valid_movements
from shelfledger.sources.scratch import checkpoint
from shelfledger.sources.tables import read_table


def monthly_turnover(moves: DataFrame, report_day: date = REPORT_DAY) -> DataFrame:
    """Compute units sold net of returns, mean daily closing stock and their ratio per store and month.

    A month is included if the store had movements or held stock in it. Stock is carried forward until the store's last
    movement or the report day, whichever is later. Each movement is weighted by the days left in its month, including
    its own day, so the mean is computed without generating daily rows.
    """
    days_in_stock = datediff(last_day("day"), "day").cast("bigint") + 1
    month_days = dayofmonth(last_day("month_start"))
    closing = col("closing")
    next_month = lead("month_start").over(
        Window.partitionBy("stockid").orderBy("month_start")
    )
    gap_end = coalesce(
        month_ordinal(next_month), month_ordinal(date_literal(report_day)) + 1
    )
    # A movement with a reset date counts toward the balance but doesn't imply continuous stock, so skip gap filling.
    holds_stock = (closing > 0) & (col("month_start") != date_literal(RESET_DAY))
    gap_months = greatest(
        when(holds_stock, gap_end - month_ordinal("month_start") - 1), lit(0)
    )
    mean_stock = (
        (closing - col("change")) * month_days + col("unit_days")
    ) / month_days
    has_movements = col("later") == 0
    return (
        get_valid_movements(moves.filter(all_not_null("stockid")))
        .groupBy("stockid", month_start("day").alias("month_start"))
        .agg(
            sum_net_units_sold().alias("net_sold"),
            F.sum("quantity").alias("change"),
            F.sum(col("quantity") * days_in_stock).alias("unit_days"),
        )
        .withColumn(
            "closing",
            F.sum("change").over(cumulative_window(["stockid"], "month_start")),
        )
        .withColumn("quiet_months", gap_months)
        .withColumn("later", explode(sequence(lit(0), "quiet_months")))
        .select(
            "stockid",
            add_months("month_start", "later").alias("month_start"),
            when(has_movements, col("net_sold")).otherwise(0).alias("net_sold"),
            when(has_movements, mean_stock).otherwise(closing).alias("mean_stock"),
        )
        .withColumn("turnover", safe_ratio("net_sold", "mean_stock"))
    )


def losses_by_store(moves: DataFrame) -> DataFrame:
    """Compute each store's stock count and damage losses as a share of delivered units, with its peers' loss rate.

    Peers are the other stores in the same region. A store that changed region has one row per region.
    """
    reason = col("reasonbian")
    store_totals = checkpoint(
        get_valid_movements(
            moves.filter(reason.isin("receipt", "transfer_in", "count", "damage"))
        )
        .filter(all_not_null("area", "stockid"))
        .groupBy("area", "stockid")
        .agg(
            sum_where(reason.isin("receipt", "transfer_in"), "quantity").alias(
                "delivered"
            ),
            (-sum_where(reason == "count", "quantity")).alias("missing"),
            (-sum_where(reason == "damage", "quantity")).alias("damaged"),
        )
    )
    lost = col("missing") + col("damaged")
    delivered = col("delivered")
    return with_group_aggregates(
        store_totals, ["area"], area_lost=F.sum(lost), area_delivered=F.sum(delivered)
    ).select(
        *store_totals.columns,
        safe_ratio(lost, delivered).alias("loss_rate"),
        safe_ratio(col("area_lost") - lost, col("area_delivered") - delivered).alias(
            "peer_loss_rate"
        ),
    )


def stock_turnover(
    spark: SparkSession, data_dir: str, report_day: date = REPORT_DAY
) -> DataFrame:
    """Compute the monthly inventory turnover ratio for each store."""
    return monthly_turnover(read_table(spark, data_dir, "stock_moves"), report_day)


def store_shrinkage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each store's missing and damaged stock with the other stores in its region."""
    return losses_by_store(read_table(spark, data_dir, "stock_moves"))
