"""Sales by category and release wave."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_count, col, count, count_distinct, grouping_id

from shelfledger.functions.columns import safe_ratio, sum_where
from shelfledger.functions.numbers import parse_unsigned_decimal
from shelfledger.plans.movements import (
    PRODUCT_KEYS,
    sum_net_units_sold,
    get_valid_movements,
    get_sales,
)
from shelfledger.plans.products import build_product_master
from shelfledger.sources.tables import read_table

_CATEGORY_COLUMNS = ["biglei", "midlei", "smalllei"]
_WAVE_KEYS = ["yearseason", "boduan", "smalllei"]


def roll_up_sales(goods: DataFrame, moves: DataFrame) -> DataFrame:
    """Roll up units, list value and product count by region and category, from grand total (depth 0) to subcategory (depth 4)."""
    rollup_columns = ["area", *_CATEGORY_COLUMNS]
    products = build_product_master(
        goods, [*_CATEGORY_COLUMNS, "sellprice"]
    ).withColumn("price", parse_unsigned_decimal("sellprice"))
    return (
        get_sales(moves)
        .groupBy("area", *PRODUCT_KEYS)
        .agg(F.sum("units").alias("units"))
        .join(products, PRODUCT_KEYS)
        .rollup(*rollup_columns)
        .agg(
            (len(rollup_columns) - bit_count(grouping_id())).alias("depth"),
            F.sum("units").alias("units"),
            F.sum(col("units") * col("price")).cast("double").alias("list_value"),
            count_distinct(*PRODUCT_KEYS).alias("products"),
        )
        .select("depth", *rollup_columns, "units", "list_value", "products")
    )


def sell_through(goods: DataFrame, moves: DataFrame) -> DataFrame:
    """Compute units sold net of returns as a share of units received, per season, release wave and subcategory."""
    units_received = sum_where(col("reasonbian") == "receipt", "quantity")
    return (
        get_valid_movements(moves)
        .groupBy(*PRODUCT_KEYS)
        .agg(units_received.alias("received"), sum_net_units_sold().alias("net_sold"))
        .join(build_product_master(goods, _WAVE_KEYS), PRODUCT_KEYS)
        .groupBy(*_WAVE_KEYS)
        .agg(
            count("*").alias("products"),
            F.sum("received").alias("received"),
            F.sum("net_sold").alias("net_sold"),
        )
        .withColumn("sell_through", safe_ratio("net_sold", "received"))
    )


def category_sales_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report units sold and their list value by region and category hierarchy, with subtotals."""
    return roll_up_sales(
        read_table(spark, data_dir, "goods"), read_table(spark, data_dir, "stock_moves")
    )


def sell_through_by_wave(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the sell-through rate per season, release wave and subcategory."""
    return sell_through(
        read_table(spark, data_dir, "goods"), read_table(spark, data_dir, "stock_moves")
    )
