"""Store attribute history and assortment similarity, derived from stock movements."""

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, lag, lead, struct, when

from shelfledger.functions.columns import all_not_null, with_columns_evaluated_once
from shelfledger.functions.dates import compact_date
from shelfledger.operators.groups import top_n_per_group
from shelfledger.operators.ordered import cumulative_window
from shelfledger.operators.similarity import find_similar_sets
from shelfledger.sources.scratch import materialize, new_scratch_path
from shelfledger.sources.tables import read_table, write_table

_STORE_ATTRIBUTES = ["area", "owner", "stocktype"]


def get_daily_store_attributes(
    moves: DataFrame, attributes: Sequence[str]
) -> DataFrame:
    """Return the most frequent attribute combination per store and `day` with movements. Ties go to the lowest."""
    counts = (
        moves.filter(all_not_null("stockid", *attributes))
        .groupBy("stockid", "selldate", *attributes)
        .count()
    )
    most_frequent = top_n_per_group(
        counts, ["stockid", "selldate"], [desc("count"), *attributes]
    )
    # Each date has only one valid string representation, so it can be parsed after aggregation, once per store.
    parsed = with_columns_evaluated_once(
        most_frequent, day=compact_date("selldate")
    ).filter(all_not_null("day"))
    return parsed.select("stockid", "day", *attributes)


def store_periods(moves: DataFrame) -> DataFrame:
    """Build the SCD Type 2 history of each store's region, owner and type. `valid_to` is the next period's start."""
    attributes = struct(*_STORE_ATTRIBUTES)
    is_unchanged = attributes.eqNullSafe(
        lag(attributes).over(Window.partitionBy("stockid").orderBy("day"))
    )
    return (
        get_daily_store_attributes(moves, _STORE_ATTRIBUTES)
        .withColumn("changed_on", when(~is_unchanged, col("day")))
        .withColumn(
            "valid_from",
            F.max("changed_on").over(cumulative_window(["stockid"], "day")),
        )
        .groupBy("stockid", "valid_from", *_STORE_ATTRIBUTES)
        .agg(count("*").alias("active_days"))
        .withColumn(
            "valid_to",
            lead("valid_from").over(
                Window.partitionBy("stockid").orderBy("valid_from")
            ),
        )
        .select("stockid", "valid_from", "valid_to", *_STORE_ATTRIBUTES, "active_days")
    )


def similar_stores(moves: DataFrame, threshold: Fraction = Fraction(2, 5)) -> DataFrame:
    """Find all store pairs whose sets of styles have a Jaccard similarity of at least `threshold`."""
    store_styles = moves.select(
        col("stockid").alias("owner"), col("kuanid").alias("item")
    )
    assortments = materialize(
        store_styles.filter(all_not_null("owner", "item")).distinct()
    )
    return find_similar_sets(assortments, threshold).toDF(
        "store_a", "store_b", "shared_styles", "similarity"
    )


def store_history(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write and return a store dimension table with validity periods for region, owner and store type."""
    periods = store_periods(read_table(spark, data_dir, "stock_moves"))
    return write_table(periods, output or new_scratch_path(spark, "store-history"))


def similar_store_assortments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of stores that carry largely the same styles."""
    return similar_stores(read_table(spark, data_dir, "stock_moves"))
