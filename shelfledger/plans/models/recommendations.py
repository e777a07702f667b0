"""Collaborative filtering that recommends styles a store hasn't sold but similar stores have."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, dayofmonth, desc, explode, least, lit, sequence

from shelfledger.functions.columns import all_not_null
from shelfledger.functions.dates import compact_date
from shelfledger.operators.groups import top_n_per_group
from shelfledger.operators.joins import lookup_join
from shelfledger.operators.ordered import find_missing_ranges, sort_and_number
from shelfledger.operators.similarity import compute_affinities
from shelfledger.session import get_shuffle_partitions
from shelfledger.sources.scratch import materialize
from shelfledger.sources.tables import read_table

# Styles that a store first sold on these days of the month are held out to measure the model's recall.
HOLDOUT_DAYS = (7, 17, 27)
# Popularity only breaks ties and serves as a fallback when neighbours supply too few candidates.
_POPULARITY_WEIGHT = 1e-9


def get_sold_styles(
    movements: DataFrame, holdout_days: Sequence[int] = ()
) -> DataFrame:
    """Return the distinct (stockid, kuanid) pairs with a dated sale.

    Pairs are excluded if their first sale falls on a day of the month in `holdout_days`.
    """
    return (
        movements.filter(
            (col("reasonbian") == "sale") & all_not_null("stockid", "kuanid")
        )
        .groupBy("stockid", "kuanid")
        .agg(F.min(compact_date("selldate")).alias("first_sold"))
        .filter(
            all_not_null("first_sold")
            & ~dayofmonth("first_sold").isin(list(holdout_days))
        )
        .drop("first_sold")
    )


def recommend_styles(
    sold_styles: DataFrame, places: int = 10, num_neighbours: int = 10
) -> DataFrame:
    """Return the top `places` styles for each store among those that only other stores have sold.

    This is a k-nearest-neighbour model. A style's score is the summed similarity of the store's neighbours that sell
    it, plus a small popularity term that grows with the number of stores selling it. Every style has a score, and the
    top results are exact without a cross join of stores and styles: each is either sold by a neighbour or among the
    most popular styles that the store hasn't sold.
    """
    store_styles = materialize(
        sold_styles.select(col("stockid").alias("owner"), "kuanid")
    )
    # From here on, styles are identified by their popularity rank, `item`.
    ranked_styles = sort_and_number(
        store_styles.groupBy("kuanid").count(), [desc("count"), "kuanid"], "item"
    )
    store_items = materialize(
        lookup_join(store_styles, ranked_styles, ["kuanid"]).select("owner", "item")
    )

    candidates = (
        _neighbour_votes(store_items, num_neighbours)
        .unionByName(
            _get_popular_unsold_styles(
                store_items, ranked_styles.count(), places
            ).withColumn("votes", lit(0))
        )
        .groupBy("owner", "item")
        .agg(F.sum(col("votes").cast("decimal(24,18)")).cast("double").alias("votes"))
        .join(store_items, ["owner", "item"], "left_anti")
    )
    top_candidates = (
        top_n_per_group(candidates, ["owner"], [desc("votes"), "item"], places)
        .join(ranked_styles, "item")
        .withColumn(
            "score",
            col("votes") + _POPULARITY_WEIGHT * col("count") / (col("count") + 1),
        )
    )
    recommendations = top_n_per_group(
        top_candidates, ["owner"], [desc("score"), "kuanid"], places, "place"
    )
    return recommendations.select(
        col("owner").alias("stockid"), "place", "kuanid", "score"
    )


def _neighbour_votes(store_items: DataFrame, num_neighbours: int) -> DataFrame:
    """Return one similarity-weighted vote per style sold by each of a store's nearest neighbours.

    Similarity is the squared affinity divided by the product of both stores' style counts. Stores of any size can
    vote, but one that sells everything, such as the online store, has low similarity despite overlapping with every
    store. This keeps its assortment from being recommended everywhere.
    """
    style_counts = store_items.groupBy("owner").count()
    similarities = (
        compute_affinities(store_items)
        .join(style_counts, "owner")
        .join(style_counts.toDF("peer", "peer_count"), "peer")
        .select(
            "owner",
            "peer",
            (col("links") ** 2 / col("count") / col("peer_count")).alias("votes"),
        )
    )
    neighbours = top_n_per_group(
        similarities, ["peer"], [desc("votes"), "owner"], num_neighbours
    )
    # These few rows fan out in the join, so they need more partitions than their size alone would suggest.
    repartitioned = neighbours.repartition(
        get_shuffle_partitions(store_items.sparkSession), "owner", "peer"
    )
    return lookup_join(store_items, repartitioned, ["owner"]).select(
        col("peer").alias("owner"), "item", "votes"
    )


def _get_popular_unsold_styles(
    store_items: DataFrame, num_styles: int, places: int
) -> DataFrame:
    """Return at least the `places` most popular styles each store hasn't sold, using the first gaps in its ranks."""
    sentinels = store_items.select(
        "owner", explode(lit([0, num_styles + 1])).alias("item")
    )
    gaps = find_missing_ranges(store_items.unionByName(sentinels), ["owner"], "item")
    ranks = sequence(
        "first_missing", least("last_missing", col("first_missing") + places - 1)
    )
    return top_n_per_group(gaps, ["owner"], ["first_missing"], places).select(
        "owner", explode(ranks).alias("item")
    )


def store_style_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend ten styles that each store hasn't sold, based on similar stores, with some sales held out."""
    return recommend_styles(
        get_sold_styles(read_table(spark, data_dir, "stock_moves"), HOLDOUT_DAYS)
    )
