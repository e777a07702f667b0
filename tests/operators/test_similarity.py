"""Tests for the set similarity join against a brute-force pairwise comparison."""

import random
from fractions import Fraction
from itertools import combinations

import pytest

from shelfledger.operators.similarity import compute_affinities, find_similar_sets
from tests.builders import make_df
from tests.comparison import assert_same_rows, collect_sorted


def make_members_df(spark, item_sets: dict[int, set[int]]):
    return make_df(
        spark,
        "owner int, item int",
        ((owner, item) for owner, items in item_sets.items() for item in items),
    )


@pytest.mark.parametrize(
    "threshold", [Fraction(1, 10), Fraction(2, 5), Fraction(1)], ids=str
)
def test_similar_pairs_match_brute_force(spark, threshold):
    rng = random.Random(5)
    item_sets = {
        owner: {0, *rng.sample(range(25), rng.randrange(12))} for owner in range(300)
    }
    pairs = (
        (a, b, len(item_sets[a] & item_sets[b]), len(item_sets[a] | item_sets[b]))
        for a, b in combinations(item_sets, 2)
    )
    expected = [
        (a, b, overlap, overlap / union_size)
        for a, b, overlap, union_size in pairs
        if Fraction(overlap, union_size) >= threshold
    ]
    assert expected
    assert_same_rows(
        collect_sorted(find_similar_sets(make_members_df(spark, item_sets), threshold)),
        expected,
    )


def test_rejects_zero_threshold(spark):
    with pytest.raises(ValueError, match="threshold"):
        find_similar_sets(make_members_df(spark, {}), Fraction(0))


def test_affinity_links_scale_linearly_with_row_count(spark):
    item_sets = {owner: {0} for owner in range(100)} | {
        100: {1, 2, 3},
        101: {1, 2, 3, 4},
    }
    link_counts = {
        (owner, peer): count
        for owner, peer, count in collect_sorted(
            compute_affinities(make_members_df(spark, item_sets))
        )
    }
    assert link_counts[100, 101] == link_counts[101, 100] == 3
    assert sum(link_counts.values()) == 2 * (99 + 3)
