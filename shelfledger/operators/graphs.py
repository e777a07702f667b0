"""Graph algorithms whose iteration count grows logarithmically with path length.

Each iteration is checkpointed to shared storage, so query plans don't grow and losing an executor only requires
recomputing part of one iteration.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    inline,
    least,
    lit,
    struct,
    when,
)

from shelfledger.functions.columns import all_not_null
from shelfledger.operators.groups import with_group_aggregates
from shelfledger.operators.hot_keys import HotKeys
from shelfledger.operators.joins import lookup_join
from shelfledger.sources.scratch import IterationCheckpointer


def group_linked_members(
    df: DataFrame, member_col: str, link_cols: Sequence[str]
) -> DataFrame:
    """Group members that share the same non-null `link_cols` values, directly or transitively.

    Returns one row per non-null member, with group_id (the group's minimum member) and group_size. Members that share
    a value are each linked to the smallest of them, so there are never more edges than rows.
    """
    members = df.filter(all_not_null(member_col))
    linkable = members.filter(all_not_null(*link_cols)).select(
        col(member_col).alias("node"), *link_cols
    )
    edges = with_group_aggregates(linkable, link_cols, neighbour=F.min("node"))
    non_roots = connected_components(edges.select("node", "neighbour"))

    with_counts = with_group_aggregates(non_roots, ["component"], followers=count("*"))
    roots = (
        non_roots.groupBy("component")
        .agg(count("*").alias("followers"))
        .withColumn("node", col("component"))
    )
    return (
        members.select(member_col)
        .distinct()
        .join(
            with_counts.unionByName(roots).withColumnRenamed("node", member_col),
            member_col,
            "left",
        )
        .select(
            member_col,
            coalesce("component", member_col).alias("group_id"),
            coalesce(col("followers") + 1, lit(1)).alias("group_size"),
        )
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Compute connected components from undirected (node, neighbour) edges.

    Returns (node, component) for every node except each component's minimum, which serves as the component id.
    Alternates the large-star and small-star steps of Kiveris et al., "Connected Components in MapReduce and Beyond"
    (2014), which never increase the edge count.
    """
    checkpointer = IterationCheckpointer()
    distinct_edges = edges.filter(col("node") != col("neighbour")).distinct()
    edges, edge_count, changed_count = _checkpoint_iteration(
        checkpointer, distinct_edges, lit(True)
    )
    while changed_count:
        edges, edge_count, changed_count = _checkpoint_iteration(
            checkpointer, _contract_stars(edges, edge_count), col("moved")
        )
    return edges.select("node", col("neighbour").alias("component"))


def _checkpoint_iteration(
    checkpointer: IterationCheckpointer, df: DataFrame, is_active: Column
) -> tuple[DataFrame, int, int]:
    """Checkpoint `df` and return it with its total and unconverged row counts, both observed during the write."""
    metrics = Observation()
    checkpointed = checkpointer.store(
        df.observe(metrics, count("*").alias("all"), count_if(is_active).alias("open"))
    )
    return checkpointed, metrics.get["all"], metrics.get["open"]


def _contract_stars(edges: DataFrame, edge_count: int) -> DataFrame:
    """Link each node's larger neighbours (large-star), then smaller ones (small-star), to its neighbourhood minimum."""
    node = col("node")
    neighbour = col("neighbour")
    min_neighbour = col("lowest")
    symmetric_edges = edges.select(
        inline(
            array(
                struct(node, neighbour),
                struct(neighbour.alias("node"), node.alias("neighbour")),
            )
        )
    )
    # Large-star never increases a node's number of smaller neighbours, so both steps can use the same hot keys.
    hot = HotKeys(symmetric_edges, ["node"], row_count=edge_count)
    large_star_edges = (
        with_group_aggregates(
            symmetric_edges, ["node"], hot=hot, lowest=F.min(neighbour)
        )
        .filter(neighbour > node)
        .select(
            neighbour.alias("node"),
            least(min_neighbour, node).alias("neighbour"),
            (min_neighbour < node).alias("moved"),
        )
    )
    return (
        with_group_aggregates(
            large_star_edges, ["node"], hot=hot, lowest=F.min(neighbour)
        )
        .groupBy(
            when(neighbour == min_neighbour, node).otherwise(neighbour).alias("node"),
            min_neighbour.alias("neighbour"),
        )
        .agg(F.max(col("moved") | (neighbour != min_neighbour)).alias("moved"))
    )


def trace_ancestors(df: DataFrame, key_col: str, parent_col: str) -> DataFrame:
    """Resolve each row's root ancestor by following parent links. `key_col` must be unique.

    Returns the key, `ending`, `root` (the last existing row in the chain) and `depth` (the number of hops to it).
    `ending` is 'rooted' for a null parent, 'orphaned' for a missing parent, and 'circular' if the chain reaches a
    cycle, in which case root and depth are null.

    Each iteration doubles the distance covered. While any acyclic chain is unresolved, the shortest one resolves in
    the next iteration, so an iteration that resolves none proves that the rest are circular.
    """
    initial_chains = df.select(
        col(key_col).alias("node"),
        col(key_col).alias("root"),
        col(parent_col).alias("next"),
        lit(0).cast("bigint").alias("depth"),
        when(col(parent_col).isNull(), "rooted").alias("ending"),
    )
    checkpointer = IterationCheckpointer()
    is_active = col("ending").isNull()
    chains, _, active_count = _checkpoint_iteration(
        checkpointer, initial_chains, is_active
    )
    prev_active_count = None
    while active_count not in (0, prev_active_count):
        updated = chains.filter(~is_active).unionByName(
            _pointer_jump(chains.filter(is_active), chains, active_count)
        )
        prev_active_count = active_count
        chains, _, active_count = _checkpoint_iteration(
            checkpointer, updated, is_active
        )
    return chains.select(
        col("node").alias(key_col),
        coalesce("ending", lit("circular")).alias("ending"),
        when(~is_active, col("root")).alias("root"),
        when(~is_active, col("depth")).alias("depth"),
    )


def _pointer_jump(
    active_chains: DataFrame, chains: DataFrame, active_count: int
) -> DataFrame:
    """Extend each unresolved chain with the chain that starts at its `next` node."""
    successors = chains.select(
        col("node").alias("next"),
        struct("root", "next", "depth", "ending").alias("onward"),
    )
    hot = HotKeys(active_chains, ["next"], row_count=active_count)
    return lookup_join(active_chains, successors, ["next"], "left", hot=hot).select(
        "node",
        coalesce("onward.root", "root").alias("root"),
        col("onward.next").alias("next"),
        coalesce(col("depth") + 1 + col("onward.depth"), "depth").alias("depth"),
        when(col("onward").isNull(), "orphaned")
        .otherwise(col("onward.ending"))
        .alias("ending"),
    )
