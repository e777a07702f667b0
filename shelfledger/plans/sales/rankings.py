"""Product rankings by units sold, with ties broken by style and colour in ascending order."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, date_add, struct, when

from shelfledger.functions.columns import all_not_null
from shelfledger.functions.dates import week_start
from shelfledger.operators.groups import top_n_per_group
from shelfledger.operators.joins import lookup_join
from shelfledger.operators.ordered import (
    group_sum,
    position,
    running_sum,
    scan_in_slices,
)
from shelfledger.plans.movements import PRODUCT_KEYS, get_sales
from shelfledger.sources.scratch import materialize
from shelfledger.sources.tables import read_table

_RANKING_KEYS = ["area", "week_start"]


def _ranking_sort_keys() -> list[Column]:
    return [(-col("units")).alias("lead"), *map(col, PRODUCT_KEYS)]


def weekly_charts(moves: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the top N products per region and week, with their previous week's rank even if outside the top N.

    To avoid ranking a whole week, the top products are selected within each partition. A product's previous rank is
    the count of products that sorted at or ahead of it in the previous week.
    """
    weekly_sales = materialize(
        get_sales(moves.filter(all_not_null("area")))
        .groupBy("area", week_start("day").alias("week_start"), *PRODUCT_KEYS)
        .agg(F.sum("units").alias("units"))
    )
    top_products = materialize(
        top_n_per_group(
            weekly_sales, _RANKING_KEYS, _ranking_sort_keys(), top_n, "place"
        )
    )

    previous_week = weekly_sales.select(
        "area",
        date_add("week_start", 7).alias("week_start"),
        *PRODUCT_KEYS,
        struct(*_ranking_sort_keys()).alias("standing")
    )
    previous_sort_key = col("standing").alias("own")
    top_product_sort_keys = top_products.join(
        previous_week, [*_RANKING_KEYS, *PRODUCT_KEYS]
    ).select(*_RANKING_KEYS, "place", previous_sort_key)
    previous_ranks = (
        lookup_join(
            previous_week.drop(*PRODUCT_KEYS), top_product_sort_keys, _RANKING_KEYS
        )
        .filter(col("standing") <= col("own"))
        .groupBy(*_RANKING_KEYS, "place")
        .agg(count("*").cast("int").alias("previous_place"))
    )
    return top_products.join(previous_ranks, [*_RANKING_KEYS, "place"], "left")


def abc_classes(
    moves: DataFrame, a_percent: int = 80, b_percent: int = 95
) -> DataFrame:
    """Rank all products and compute their cumulative share of units and ABC class.

    A product is class A if higher-ranked products account for under `a_percent` of all units, and B if under `b_percent`.
    """
    product_sales = (
        get_sales(moves).groupBy(*PRODUCT_KEYS).agg(F.sum("units").alias("units"))
    )
    ranked = scan_in_slices(
        product_sales,
        [],
        _ranking_sort_keys(),
        place=position(),
        through=running_sum("units"),
        total=group_sum("units"),
    )
    preceding_units, total_units = (
        units.cast("decimal(20,0)")
        for units in (col("through") - col("units"), col("total"))
    )
    abc_class = (
        when(preceding_units * 100 < total_units * a_percent, "A")
        .when(preceding_units * 100 < total_units * b_percent, "B")
        .otherwise("C")
    )
    share = col("through") / col("total")
    return ranked.select(
        *PRODUCT_KEYS,
        "units",
        "place",
        share.alias("cumulative_share"),
        abc_class.alias("abc_class")
    )


def top_products_by_area_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the ten best-selling products per region and week, with their previous week's rank."""
    return weekly_charts(read_table(spark, data_dir, "stock_moves"))


def product_abc_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all products by units sold and classify them as A, B or C by cumulative share."""
    return abc_classes(read_table(spark, data_dir, "stock_moves"))
