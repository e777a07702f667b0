"""Clustering of products by their early sales curve, to separate short-lived trends from steady sellers."""

from datetime import date

from pyspark.ml.clustering import KMeans
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    avg,
    broadcast,
    col,
    datediff,
    lit,
    sqrt,
    zip_with,
)

from shelfledger.functions.columns import integer_divide, sum_where
from shelfledger.functions.dates import date_literal
from shelfledger.plans.fiscal_calendar import REPORT_DAY
from shelfledger.plans.models.fitting import with_features
from shelfledger.plans.movements import PRODUCT_KEYS
from shelfledger.plans.sales.life_cycle import sales_by_age
from shelfledger.sources.scratch import checkpoint
from shelfledger.sources.tables import read_table

_FORTNIGHTS = 13
_CURVE_DAYS = 14 * _FORTNIGHTS
_SHARE_COLUMNS = [f"share_{fortnight}" for fortnight in range(_FORTNIGHTS)]


def build_sales_curves(moves: DataFrame, report_day: date, min_units: int) -> DataFrame:
    """Compute each fortnight's share of a product's unit sales over its first 26 weeks.

    Products are included only if that period is complete by `report_day` and they sold at least `min_units` in it.
    """
    is_complete = datediff(date_literal(report_day), "launch_day") >= _CURVE_DAYS - 1
    shares = (
        (
            sum_where(integer_divide("age", 14) == fortnight, "units") / F.sum("units")
        ).alias(name)
        for fortnight, name in enumerate(_SHARE_COLUMNS)
    )
    return (
        sales_by_age(moves)
        .filter(is_complete & (col("age") < _CURVE_DAYS))
        .groupBy(*PRODUCT_KEYS)
        .agg(F.sum("units").alias("total_units"), *shares)
        .filter(col("total_units") >= min_units)
    )


def cluster_curves(
    moves: DataFrame,
    report_day: date = REPORT_DAY,
    num_clusters: int = 4,
    min_units: int = 30,
    seed: int = 0,
) -> DataFrame:
    """Return each product's k-means cluster and the distance from its sales curve to the cluster centroid."""
    curves = checkpoint(build_sales_curves(moves, report_day, min_units))
    # Spark's k-means fails with fewer than two distinct points.
    if curves.select(_SHARE_COLUMNS).distinct().limit(2).count() < 2:
        assignments = curves.withColumn("cluster_id", lit(0))
    else:
        features = with_features(curves, _SHARE_COLUMNS)
        model = KMeans(
            k=num_clusters, seed=seed, maxIter=100, tol=5e-4, predictionCol="cluster_id"
        ).fit(features)
        assignments = model.transform(features)

    # The model's centroids lag its final assignments by one iteration, so recompute them (one row per cluster).
    centroids = assignments.groupBy("cluster_id").agg(
        array(*map(avg, _SHARE_COLUMNS)).alias("mean")
    )
    squared_diffs = zip_with(
        array(*_SHARE_COLUMNS), "mean", lambda share, mean: (share - mean) ** 2
    )
    distance = sqrt(aggregate(squared_diffs, lit(0.0), lambda acc, x: acc + x))
    with_centroid = assignments.join(broadcast(centroids), "cluster_id")
    return with_centroid.select(
        *PRODUCT_KEYS, "total_units", "cluster_id", distance.alias("distance")
    )


def sales_curve_clusters(
    spark: SparkSession, data_dir: str, report_day: date = REPORT_DAY
) -> DataFrame:
    """Group products into four clusters by the shape of their sales curve over the first 26 weeks."""
    return cluster_curves(read_table(spark, data_dir, "stock_moves"), report_day)
