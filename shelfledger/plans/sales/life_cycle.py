"""Sales over a product's life cycle, measured from its first sale in any store."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count, datediff

from shelfledger.functions.columns import integer_divide
from shelfledger.operators.ordered import cumulative_window
from shelfledger.plans.movements import PRODUCT_KEYS, get_sales
from shelfledger.plans.products import build_product_master
from shelfledger.sources.tables import read_table


def sales_by_age(moves: DataFrame) -> DataFrame:
    """Return `launch_day`, `age` (days since launch) and `units` for each product and day with sales."""
    return (
        get_sales(moves)
        .groupBy(*PRODUCT_KEYS, "day")
        .agg(F.sum("units").alias("units"))
        .withColumn("launch_day", F.min("day").over(Window.partitionBy(*PRODUCT_KEYS)))
        .select(
            *PRODUCT_KEYS,
            "launch_day",
            datediff("day", "launch_day").alias("age"),
            "units"
        )
    )


def subcategory_curves(goods: DataFrame, moves: DataFrame) -> DataFrame:
    """Compute units sold, product count and cumulative share of units per subcategory and week since launch."""
    cumulative_units = F.sum("units").over(cumulative_window(["smalllei"], "age_week"))
    return (
        sales_by_age(moves)
        .groupBy(*PRODUCT_KEYS, integer_divide("age", 7).cast("int").alias("age_week"))
        .agg(F.sum("units").alias("units"))
        .join(build_product_master(goods, ["smalllei"]), PRODUCT_KEYS)
        .groupBy("smalllei", "age_week")
        .agg(F.sum("units").alias("units"), count("*").alias("products"))
        .withColumn(
            "cumulative_share",
            cumulative_units / F.sum("units").over(Window.partitionBy("smalllei")),
        )
    )


def sales_curves_by_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the distribution of each subcategory's sales by weeks since product launch."""
    return subcategory_curves(
        read_table(spark, data_dir, "goods"), read_table(spark, data_dir, "stock_moves")
    )
