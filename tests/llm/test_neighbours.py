"""Tests for collision-counting LSH search against brute-force nearest neighbours."""

import math

import numpy as np
import pytest

from shelfledger.llm.neighbours import LshConfig, LshIndex, nearest_neighbours
from tests.builders import make_df
from tests.comparison import collect_sorted
from tests.llm.corpora import with_conflicting_columns

_VECTORS_SCHEMA = "vec_id long, embedding array<double>"


def recall(neighbours: list[tuple], points: np.ndarray, k: int = 10) -> float:
    """Return the fraction of (query_id, rank, vec_id, distance) rows in the true top k, asserting exact distances."""
    hits = []
    for query_id, _, vec_id, distance in neighbours:
        distances = np.linalg.norm(points - points[query_id], axis=1)
        assert vec_id != query_id and distance == pytest.approx(
            distances[vec_id], rel=1e-12
        )
        hits.append(distances[vec_id] <= np.partition(distances, k)[k])
    return np.mean(hits)


@pytest.mark.parametrize("spread", [0, 1e6])
def test_recall_across_multiple_blocks(spark, spread):
    rng = np.random.default_rng(0)
    points = (
        rng.standard_normal((3000, 32))
        + spread * rng.standard_normal((7, 32))[np.arange(3000) % 7]
    )
    vectors_df = make_df(spark, _VECTORS_SCHEMA, enumerate(points.tolist()))
    neighbours = collect_sorted(
        nearest_neighbours(
            vectors_df,
            vectors_df.filter("vec_id % 5 = 0"),
            10,
            LshConfig(block_rows=140),
        )
    )
    assert [row[:2] for row in neighbours] == [
        (query_id, rank) for query_id in range(0, 3000, 5) for rank in range(1, 11)
    ]
    assert recall(neighbours, points) >= 0.95


@pytest.mark.parametrize(("spread", "verified_share"), [(0, 0.5), (100, 0.01)])
def test_verifies_only_candidates_with_high_collision_counts(spread, verified_share):
    rng = np.random.default_rng(0)
    points = (
        rng.standard_normal((8000, 64))
        + spread * rng.standard_normal((200, 64))[np.arange(8000) % 200]
    )
    index = LshIndex(np.arange(8000), points, 10, LshConfig())
    neighbours = [
        (query_id, 0, *pair)
        for query_id in range(50)
        for pair in zip(*index.search(query_id, points[query_id]))
    ]
    assert recall(neighbours, points) >= 0.95
    assert index.verified < verified_share * 50 * 8000


def test_breaks_ties_among_many_duplicates_by_lowest_id(spark):
    vectors_df = make_df(
        spark, _VECTORS_SCHEMA, ((vec_id, [1.0, vec_id % 3]) for vec_id in range(900))
    )
    neighbours_df = nearest_neighbours(
        vectors_df, vectors_df.filter("vec_id = 3"), 3, LshConfig(block_rows=100)
    )
    assert collect_sorted(neighbours_df) == [
        (3, 1, 0, 0.0),
        (3, 2, 6, 0.0),
        (3, 3, 9, 0.0),
    ]


def test_handles_edge_case_rows(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [-math.inf, 1.0],
    ]
    rows = [
        (0, [1.0, 1.0]),
        (1, [4.0, 5.0]),
        (1, [4.0, 5.0]),
        (1, [9.0, 9.0]),
        (2, [1.0, 1e30]),
        (3, [1.0] * 5000),
    ]
    rows += [(None, [1.0, 2.0]), *enumerate(invalid_vectors, 10)]
    vectors_df = with_conflicting_columns(
        make_df(spark, _VECTORS_SCHEMA, rows),
        "dimensions query_id rank distance vector_block",
    )
    assert collect_sorted(nearest_neighbours(vectors_df, vectors_df)) == [
        (0, 1, 1, 5.0),
        (0, 2, 2, 1e30),
        (1, 1, 0, 5.0),
        (1, 2, 2, 1e30),
        (2, 1, 0, 1e30),
        (2, 2, 1, 1e30),
    ]


def test_returns_empty_without_queries_or_candidates(spark):
    empty_df = make_df(spark, _VECTORS_SCHEMA, [])
    single_row_df = make_df(spark, _VECTORS_SCHEMA, [(0, [1.0])])
    assert all(
        nearest_neighbours(*inputs).isEmpty()
        for inputs in [
            (empty_df, single_row_df),
            (single_row_df, empty_df),
            (single_row_df, single_row_df),
        ]
    )
