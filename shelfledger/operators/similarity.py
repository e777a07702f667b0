"""Set similarity operators over a table of distinct (owner, item) rows."""

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    greatest,
    inline,
    least,
    lit,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from shelfledger.functions.columns import integer_divide
from shelfledger.operators.groups import with_group_aggregates
from shelfledger.operators.hot_keys import HotKeys
from shelfledger.operators.joins import lookup_join
from shelfledger.operators.ordered import (
    group_sum,
    position,
    previous_non_null,
    scan_in_order,
)
from shelfledger.session import get_shuffle_partitions
from shelfledger.sources.scratch import materialize

_OWNERS_PER_BLOCK = 256


def find_similar_sets(members: DataFrame, threshold: Fraction) -> DataFrame:
    """Return all owner pairs with Jaccard similarity of at least `threshold`: owner_a < owner_b, shared, similarity.

    The result is exact. It uses prefix filtering (Chaudhuri et al. 2006, Bayardo et al. 2007): with each set sorted
    by ascending item frequency, the prefixes of two similar sets must overlap. Very frequent items therefore never
    generate candidate pairs. `members` is read several times, so pass a materialized table.
    """
    if not 0 < threshold <= 1:
        raise ValueError("the threshold must be above 0 and at most 1")
    hot_owners = HotKeys(members, ["owner"])
    with_item_counts = with_group_aggregates(members, ["item"], owners=count("*"))
    ranked = scan_in_order(
        with_item_counts,
        ["owner"],
        ["owners", "item"],
        hot=hot_owners,
        place=position(),
        size=group_sum(lit(1)),
    )
    is_in_prefix = col("place") <= col("size") - _max_overlap_below_threshold(
        col("size"), threshold
    )
    prefix_items = materialize(
        ranked.filter(is_in_prefix & (col("owners") > 1)).drop("place")
    )

    candidates = _candidates(prefix_items, threshold).withColumnRenamed(
        "owner_a", "owner"
    )
    union_size = col("size_a") + col("size_b") - col("shared")
    return (
        lookup_join(members, candidates, ["owner"], hot=hot_owners)
        .join(
            members.withColumnRenamed("owner", "owner_b"),
            ["owner_b", "item"],
            "left_semi",
        )
        .groupBy(col("owner").alias("owner_a"), "owner_b", "size_a", "size_b")
        .agg(count("*").alias("shared"))
        .filter(_meets_threshold(col("shared"), threshold))
        .select(
            "owner_a",
            "owner_b",
            "shared",
            (col("shared") / union_size).alias("similarity"),
        )
    )


def _candidates(prefix_items: DataFrame, threshold: Fraction) -> DataFrame:
    """Return the pairs whose prefix overlap plus maximum possible suffix overlap meets the threshold.

    Items with many owners are salted into blocks to spread the self-join across tasks.
    """
    num_partitions = get_shuffle_partitions(prefix_items.sparkSession)
    last_block = integer_divide(col("owners") - 1, _OWNERS_PER_BLOCK)

    def build_join_side(suffix: str, block: Column) -> DataFrame:
        suffixed_columns = (
            col(name).alias(f"{name}_{suffix}") for name in ("owner", "size")
        )
        # The join outputs far more rows than it reads, so stop AQE from coalescing partitions based on input size.
        return prefix_items.select(
            "item", block.alias("block"), *suffixed_columns
        ).repartition(num_partitions, "item", "block")

    min_size = least("size_a", "size_b")
    max_size = greatest("size_a", "size_b")
    return (
        build_join_side("a", pmod(xxhash64("owner"), last_block + 1))
        .join(
            build_join_side("b", explode(sequence(lit(0), last_block))),
            ["item", "block"],
        )
        .filter(
            (col("owner_a") < col("owner_b")) & _meets_threshold(min_size, threshold)
        )
        .groupBy("owner_a", "owner_b", "size_a", "size_b")
        .count()
        .filter(
            _meets_threshold(
                col("count") + _max_overlap_below_threshold(max_size, threshold),
                threshold,
            )
        )
        .drop("count")
    )


def _max_overlap_below_threshold(size: Column, threshold: Fraction) -> Column:
    """Return the largest overlap at which a set of this size stays below the threshold against any other set."""
    return integer_divide(size * threshold.numerator - 1, threshold.denominator)


def _meets_threshold(overlap: Column, threshold: Fraction) -> Column:
    return (
        overlap * threshold.denominator
        >= (col("size_a") + col("size_b") - overlap) * threshold.numerator
    )


def compute_affinities(members: DataFrame) -> DataFrame:
    """Estimate the affinity between owners from their shared items, as (owner, peer, links) in both directions.

    Each item's owners are sorted by a per-item hash, and each is linked to its predecessor. Two owners of an item
    with n owners are linked with probability 2/n, so `links` estimates their resource-allocation index (Zhou et al.
    2009), which weights rare items highest. Each row generates at most one link, regardless of item frequency.
    """
    with_peer = scan_in_order(
        members,
        ["item"],
        [xxhash64("item", "owner"), "owner"],
        peer=previous_non_null("owner"),
    )
    symmetric_edges = array(
        struct("owner", "peer"),
        struct(col("peer").alias("owner"), col("owner").alias("peer")),
    )
    return (
        with_peer.filter(col("peer").isNotNull())
        .select(inline(symmetric_edges))
        .groupBy("owner", "peer")
        .agg(count("*").alias("links"))
    )
