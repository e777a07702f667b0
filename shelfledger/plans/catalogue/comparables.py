"""Nearest-neighbour search for similar products from earlier years, which buyers use to benchmark new products."""

import math
from itertools import product

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    floor,
    greatest,
    lit,
    log1p,
    sqrt,
    struct,
    try_add,
    when,
    xxhash64,
    zip_with,
)

from shelfledger.functions.columns import all_not_null
from shelfledger.functions.numbers import parse_unsigned_decimal
from shelfledger.functions.text import matches
from shelfledger.operators.groups import top_n_per_group
from shelfledger.operators.joins import lookup_join, repartition_evenly
from shelfledger.plans.products import build_product_master
from shelfledger.sources.scratch import materialize
from shelfledger.sources.tables import read_table

_PRODUCT_KEY = ["typeid", "color"]
_FEATURE_COLUMNS = ["ordering", "operations", "price"]
# The hash comes first because sorts compare the leading column fastest, and it resolves nearly every comparison.
_CELL_KEY = ["cell_hash", "smalllei", "level", "cell"]
_OLDEST_FIRST = ["year", *_PRODUCT_KEY]
_NEAREST_FIRST = ["distance", "match_typeid", "match_color"]
# Cells at level n are 2^n wide. The finest cells are narrower than the smallest score increment.
_FINEST_LEVEL = -7
# Fallback level for products with too few candidates: one cell per subcategory, holding its oldest products.
_OLDEST_LEVEL = 99


def find_comparables(goods: DataFrame, k: int = 5) -> DataFrame:
    """Return up to `k` nearest neighbours for each product, among earlier years' products in the same subcategory.

    Distance is Euclidean over the two scores and 5 * ln(1 + price). To avoid comparing all pairs in a subcategory,
    each product uses the finest grid in which its own cell has enough candidates, and searches that cell and the 26
    adjacent ones. The result is exact unless a neighbour is more than one cell width away, which is rare.

    The grids have one row per product and level, so they are shuffled and never broadcast.
    """
    products = materialize(_points(goods))
    # Among products with identical features, the k oldest are eligible wherever the others are, so keep only those.
    candidates = materialize(
        top_n_per_group(products, ["smalllei", *_FEATURE_COLUMNS], _OLDEST_FIRST, k)
    )
    max_coordinate = products.agg(F.max(greatest(*_FEATURE_COLUMNS))).first()[0] or 1
    levels = explode(lit(list(range(_FINEST_LEVEL, math.frexp(max_coordinate)[1] + 1))))
    candidate_cells = _with_cell(
        repartition_evenly(candidates).withColumn("level", levels), _cell_coordinates()
    )

    kth_oldest = top_n_per_group(
        candidate_cells, _CELL_KEY, ["year"], k, "place"
    ).filter(col("place") == k)
    dense_cells = kth_oldest.select(*_CELL_KEY, col("year").alias("enough_after"))
    product_cells = _with_cell(
        repartition_evenly(products).withColumn("level", levels), _cell_coordinates()
    )
    query_points = materialize(
        lookup_join(product_cells, dense_cells, _CELL_KEY, "left", broadcast=False)
        .groupBy(*products.columns)
        .agg(
            F.min(when(col("year") > col("enough_after"), col("level"))).alias("level")
        )
        .fillna({"level": _OLDEST_LEVEL})
    )
    fallback_candidates = top_n_per_group(
        candidates, ["smalllei"], _OLDEST_FIRST, k
    ).withColumn("level", lit(_OLDEST_LEVEL))
    grid_index = candidate_cells.union(
        _with_cell(fallback_candidates, _cell_coordinates())
    ).select(*_CELL_KEY, struct(*products.columns).alias("match"))

    same_cell_pairs = _join_candidate_pairs(
        _with_cell(query_points, _cell_coordinates()), grid_index
    )
    same_cell_top_k = materialize(
        top_n_per_group(same_cell_pairs, _PRODUCT_KEY, _NEAREST_FIRST, k, "place")
    )
    # The k-th nearest match in a product's own cell bounds the search radius, which leaves few pairs to sort.
    search_radii = same_cell_top_k.filter(col("place") == k).select(
        *query_points.columns, col("distance").alias("reach")
    )
    adjacent_cell_pairs = _join_candidate_pairs(
        _expand_to_neighbour_cells(search_radii), grid_index
    ).filter(col("distance") <= col("reach"))
    pairs = same_cell_top_k.select(*_PRODUCT_KEY, *_NEAREST_FIRST).union(
        adjacent_cell_pairs.select(*_PRODUCT_KEY, *_NEAREST_FIRST)
    )
    nearest = top_n_per_group(pairs, _PRODUCT_KEY, _NEAREST_FIRST, k, "place")
    return nearest.select(
        *_PRODUCT_KEY, "place", "match_typeid", "match_color", "distance"
    )


def _join_candidate_pairs(query_points: DataFrame, grid_index: DataFrame) -> DataFrame:
    """Join each query point to every older product in its cell, adding that product's key and distance."""
    return (
        lookup_join(query_points, grid_index, _CELL_KEY, broadcast=False)
        .filter(col("match.year") < col("year"))
        .withColumns({f"match_{name}": col(f"match.{name}") for name in _PRODUCT_KEY})
        .withColumn(
            "distance",
            sqrt(
                sum(
                    (col(axis) - col(f"match.{axis}")) ** 2 for axis in _FEATURE_COLUMNS
                )
            ),
        )
        .drop("cell_hash", "cell", "match")
    )


def _expand_to_neighbour_cells(products: DataFrame) -> DataFrame:
    """Explode each product into one row per adjacent cell (up to 26) within its search radius, `reach`."""
    steps = [
        list(step)
        for step in product((-1, 0, 1), repeat=len(_FEATURE_COLUMNS))
        if any(step)
    ]
    cell_width = F.pow(lit(2), "level")

    def axis_distance(axis: str, step: Column) -> Column:
        offset = col(axis) - floor(col(axis) / cell_width) * cell_width
        return when(step < 0, offset).when(step > 0, cell_width - offset).otherwise(0)

    cell_distance = sqrt(
        sum(
            axis_distance(axis, col("step")[index]) ** 2
            for index, axis in enumerate(_FEATURE_COLUMNS)
        )
    )
    within_radius = (
        repartition_evenly(products)
        .withColumn("step", explode(lit(steps)))
        .filter(cell_distance <= col("reach"))
    )
    return _with_cell(
        within_radius, zip_with(_cell_coordinates(), "step", try_add)
    ).drop("step")


def _points(goods: DataFrame) -> DataFrame:
    """Return the features of the products that have a subcategory, a year, both scores and a price."""
    return (
        build_product_master(
            goods, ["smalllei", "goodsyear", "dingscore", "yunyingscore", "sellprice"]
        )
        .select(
            col("kuanid").alias("typeid"),
            "color",
            "smalllei",
            when(
                matches("goodsyear", "[0-9]{4}"), col("goodsyear").try_cast("int")
            ).alias("year"),
            parse_unsigned_decimal("dingscore").cast("double").alias("ordering"),
            parse_unsigned_decimal("yunyingscore").cast("double").alias("operations"),
            (5 * log1p(parse_unsigned_decimal("sellprice"))).alias("price"),
        )
        .filter(all_not_null("smalllei", "year", *_FEATURE_COLUMNS))
    )


def _cell_coordinates() -> Column:
    return array(
        *(floor(col(axis) / F.pow(lit(2), "level")) for axis in _FEATURE_COLUMNS)
    )


def _with_cell(df: DataFrame, cell: Column) -> DataFrame:
    return df.withColumn("cell", cell).withColumn(
        "cell_hash", xxhash64("smalllei", "level", "cell")
    )


def comparable_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each product's five most similar products from earlier years in the same subcategory."""
    return find_comparables(read_table(spark, data_dir, "goods"))
