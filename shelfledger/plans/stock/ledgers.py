"""Store stock ledgers at movement, weekly and monthly grain."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lag, lit

from shelfledger.functions.columns import sum_where
from shelfledger.functions.dates import month_start, week_start
from shelfledger.operators.hot_keys import HotKeys
from shelfledger.operators.ordered import cumulative_window, with_running_total
from shelfledger.plans.movements import (
    STORE_PRODUCT_KEYS,
    get_valid_movements,
    get_store_movements,
    parse_movements,
)
from shelfledger.sources.tables import read_table

# Maps each roll-forward column to the reason codes it sums. Any other reason counts as an adjustment.
REASON_COLUMNS = {
    "received": ["receipt"],
    "sold": ["sale"],
    "returned": ["return"],
    "transferred": ["transfer_in", "transfer_out"],
}


def movement_ledger(moves: DataFrame) -> DataFrame:
    """Return each movement with the daily closing balance for its store and product.

    Movements with an unparseable date are ordered first, and unparseable quantities are excluded from the balance.
    """
    entries = parse_movements(moves).select(
        *STORE_PRODUCT_KEYS, "reasonbian", col("day").alias("sell_day"), "quantity"
    )
    hot_keys = HotKeys(moves, STORE_PRODUCT_KEYS)
    return with_running_total(
        entries, STORE_PRODUCT_KEYS, "sell_day", "quantity", "balance", hot=hot_keys
    )


def floored_balances(moves: DataFrame) -> DataFrame:
    """Compute weekly store balances floored at zero. `shortfall` is the week's implied unbooked delivery.

    No iteration over weeks is needed: the cumulative shortfall is the negated running minimum of the booked balance,
    floored at zero.
    """
    running_window = cumulative_window(STORE_PRODUCT_KEYS, "week_start")
    prior_total_shortfall = lag("added", default=0).over(
        Window.partitionBy(*STORE_PRODUCT_KEYS).orderBy("week_start")
    )
    return (
        get_store_movements(moves)
        .groupBy(*STORE_PRODUCT_KEYS, week_start("day").alias("week_start"))
        .agg(F.sum("quantity").alias("net_change"))
        .withColumn("booked", F.sum("net_change").over(running_window))
        .withColumn("added", greatest(-F.min("booked").over(running_window), lit(0)))
        .select(
            *STORE_PRODUCT_KEYS,
            "week_start",
            "net_change",
            (col("booked") + col("added")).alias("balance"),
            (col("added") - prior_total_shortfall).alias("shortfall"),
        )
    )


def roll_forward(moves: DataFrame) -> DataFrame:
    """Compute opening stock, signed changes by reason and closing stock per store and month."""
    reason_totals = [
        sum_where(col("reasonbian").isin(reasons), "quantity").alias(name)
        for name, reasons in REASON_COLUMNS.items()
    ]
    return (
        get_valid_movements(moves)
        .groupBy("stockid", month_start("day").alias("month_start"))
        .agg(F.sum("quantity").alias("change"), *reason_totals)
        .withColumn(
            "closing",
            F.sum("change").over(cumulative_window(["stockid"], "month_start")),
        )
        .select(
            "stockid",
            "month_start",
            (col("closing") - col("change")).alias("opening"),
            *REASON_COLUMNS,
            (col("change") - sum(map(col, REASON_COLUMNS))).alias("adjusted"),
            "closing",
        )
    )


def store_stock_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each stock movement with the daily closing balance for its store and product."""
    return movement_ledger(read_table(spark, data_dir, "stock_moves"))


def floored_stock_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weekly store balances floored at zero, with the implied unbooked deliveries."""
    return floored_balances(read_table(spark, data_dir, "stock_moves"))


def monthly_stock_roll_forward(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each store's monthly opening and closing stock, with changes broken down by reason."""
    return roll_forward(read_table(spark, data_dir, "stock_moves"))
