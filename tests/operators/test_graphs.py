"""Tests for connected components and ancestor traversal on long chains, stars and cycles."""

import random
from itertools import pairwise

import pytest

from shelfledger.operators.graphs import group_linked_members, trace_ancestors
from shelfledger.sources.folders import Folder
from shelfledger.sources.scratch import get_checkpoint_dir
from tests.builders import make_df
from tests.comparison import sort_rows, collect_sorted


@pytest.mark.usefixtures("large_data_plans")
def test_groups_transitively_linked_members(spark):
    members = random.Random(3).sample(range(1_000), 400)
    chain, clique, (hub, *spokes), isolated = (
        members[:150],
        members[150:250],
        members[250:390],
        members[390:],
    )
    rows = [
        *(
            (member, f"link{i}")
            for i, pair in enumerate(pairwise(chain))
            for member in pair
        ),
        *((member, "crowd") for member in clique * 2),
        *((member, f"spoke{spoke}") for spoke in spokes for member in (hub, spoke)),
        *((member, None) for member in isolated),
        (None, "crowd"),
        (None, "link0"),
    ]
    components = [chain, clique, [hub, *spokes], *([member] for member in isolated)]
    components_df = group_linked_members(
        make_df(spark, "member int, shared string", rows), "member", ["shared"]
    )
    assert collect_sorted(components_df) == sort_rows(
        (member, min(component), len(component))
        for component in components
        for member in component
    )


def test_classifies_nodes_as_rooted_orphaned_or_circular(spark):
    rooted = [(node, node - 1 if node else None) for node in range(70)]
    orphaned = [(100, -1), (101, 100)]
    circular = [(200, 200), (300, 301), (301, 302), (302, 300), (303, 302)]
    ancestors_df = trace_ancestors(
        make_df(spark, "id bigint, parent bigint", rooted + orphaned + circular),
        "id",
        "parent",
    )
    assert collect_sorted(ancestors_df) == [
        *((node, "rooted", 0, node) for node, _ in rooted),
        (100, "orphaned", 100, 0),
        (101, "orphaned", 100, 1),
        *((node, "circular", None, None) for node, _ in circular),
    ]


def test_retains_only_the_final_checkpoint(spark):
    checkpoint_dir = Folder(spark, get_checkpoint_dir(spark))
    existing_checkpoints = set(checkpoint_dir.names())
    ancestors_df = trace_ancestors(
        spark.range(40).selectExpr("id", "nullif(id - 1, -1) AS parent"), "id", "parent"
    )
    assert len(set(checkpoint_dir.names()) - existing_checkpoints) == 1
    assert ancestors_df.filter("root = 0").count() == 40
