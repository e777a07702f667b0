"""Approximate nearest neighbours by counting collisions in query-centred windows.

Based on Huang et al., "Query-Aware Locality-Sensitive Hashing for Approximate Nearest Neighbor Search" (2015). Vectors
and queries are hash-partitioned into blocks of bounded size. Each vector block is indexed and searched for each query
block, so nothing is broadcast or collected. The per-block results are then merged into a global top k.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    exists,
    explode,
    forall,
    lit,
    pmod,
    sequence,
    size,
    xxhash64,
)

from shelfledger.llm.arrays import flatten_values, concat_ranges
from shelfledger.llm.tasks import Columns, map_block_pairs
from shelfledger.operators.groups import top_n_per_group

_RADIUS_SAMPLE_SIZE = 9
_NARROW_SHARE = 0.05
# The radius growth factor is squared after each step, so even outliers need few iterations.
_FIRST_WIDENING, _LARGEST_WIDENING = 1.05, 16.0


@dataclass(frozen=True)
class LshConfig:
    """Configuration for the LSH index.

    projections: the number of random projections, each stored as a sorted array.
    half_width: the extent of a window on either side of the query, as a multiple of the search radius.
    recall: the minimum probability that a vector within the radius is verified. Determines the collision threshold.
    block_rows: the mean number of vectors per block. Query blocks are four times as large, as they need no index.
    """

    projections: int = 192
    half_width: float = 1.4
    recall: float = 0.97
    block_rows: int = 8192
    seed: int = 0

    @cached_property
    def threshold(self) -> int:
        """The highest collision count that a vector exactly at the radius reaches with probability >= `recall`."""
        collision_prob = math.erf(self.half_width / math.sqrt(2))
        tail_prob = 0.0
        for collisions in range(self.projections, 0, -1):
            tail_prob += (
                math.comb(self.projections, collisions)
                * collision_prob**collisions
                * (1 - collision_prob) ** (self.projections - collisions)
            )
            if tail_prob >= self.recall:
                return collisions
        return 0


def nearest_neighbours(
    vectors: DataFrame, queries: DataFrame, k: int = 10, config: LshConfig | None = None
) -> DataFrame:
    """Return each query's approximate `k` nearest vectors: query_id, rank (from 1), vec_id, exact Euclidean `distance`.

    Both inputs need `vec_id` and `embedding`; other columns are ignored. A query is compared with vectors of the same
    dimension and a different id, and all are returned if there are fewer than `k`. Ties go to the smaller vec_id.
    Rows are skipped if their id is null, or their embedding is null, empty, all zeros or has a null or non-finite
    component. Duplicate (query_id, vec_id) pairs are deduplicated, keeping the smallest distance.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    config = config or LshConfig()
    num_vector_blocks = vectors.count() // config.block_rows + 1
    num_query_blocks = queries.count() // (4 * config.block_rows) + 1

    def search_block(
        vector_block: pa.Table, query_block: pa.Table
    ) -> Iterator[Columns]:
        index = LshIndex(*_as_matrix(vector_block), k, config)
        query_ids, query_points = _as_matrix(query_block)
        ids, distances = zip(
            *(index.search(*query) for query in zip(query_ids, query_points))
        )
        yield np.repeat(
            query_ids, [len(neighbour_ids) for neighbour_ids in ids]
        ), np.concatenate(ids), np.concatenate(distances)

    candidates = map_block_pairs(
        _filter_valid_vectors(vectors).withColumns(
            {
                "vector_block": _hash_block_id(num_vector_blocks),
                "query_block": _explode_block_ids(num_query_blocks),
            }
        ),
        _filter_valid_vectors(queries).withColumns(
            {
                "vector_block": _explode_block_ids(num_vector_blocks),
                "query_block": _hash_block_id(num_query_blocks),
            }
        ),
        ["dimensions", "vector_block", "query_block"],
        search_block,
        "query_id long, vec_id long, distance double",
    )
    pairs = candidates.groupBy("query_id", "vec_id").agg(
        F.min("distance").alias("distance")
    )
    nearest = top_n_per_group(
        pairs, ["query_id"], ["distance", "vec_id"], limit=k, place="rank"
    )
    return nearest.select("query_id", "rank", "vec_id", "distance")


class LshIndex:
    """An LSH index over one block of vectors, sorted along each random projection.

    The initial search radius is the median distance to the k-th neighbour over a sample of nine vectors in the block.
    """

    def __init__(self, ids: np.ndarray, points: np.ndarray, k: int, config: LshConfig):
        self._ids = ids
        self._points = points
        self._k = k
        self._hashing = config
        self._directions = np.random.default_rng(config.seed).standard_normal(
            (config.projections, points.shape[1])
        )
        projected = self._directions @ points.T
        order = np.argsort(projected, axis=1)
        self._sorted = np.take_along_axis(projected, order, axis=1)
        self._rows = order.astype(np.min_scalar_type(len(ids)))
        self._places = np.empty_like(self._rows)
        np.put_along_axis(self._places, order, np.arange(len(ids)), axis=1)

        sample = points[np.linspace(0, len(ids) - 1, _RADIUS_SAMPLE_SIZE).astype(int)]
        kth_distances = (
            np.unique(_euclidean_distances(points, point))[: k + 1][-1]
            for point in sample
        )
        self._first_radius = float(np.median(list(kth_distances))) or 1.0
        self.verified = 0

    def search(self, query_id: int, query: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the ids and distances of the nearest vectors found, expanding the radius until k lie within it."""
        centres = self._directions @ query
        is_unvisited = self._ids != query_id
        ids = np.empty(0, np.int64)
        distances = np.empty(0)
        radius = self._first_radius
        growth_factor = _FIRST_WIDENING
        while True:
            meets_threshold = (
                self._collisions(centres, radius) >= self._hashing.threshold
                if radius < math.inf
                else True
            )
            new_candidates = np.flatnonzero(is_unvisited & meets_threshold)
            is_unvisited[new_candidates] = False
            self.verified += len(new_candidates)
            ids, distances = self._nearest(
                np.append(ids, self._ids[new_candidates]),
                np.append(
                    distances, _euclidean_distances(self._points[new_candidates], query)
                ),
            )
            kth_distance = distances[-1] if len(ids) == self._k else math.inf
            if kth_distance <= radius or not is_unvisited.any():
                return ids, distances
            radius = min(radius * growth_factor, kth_distance)
            growth_factor = min(growth_factor**2, _LARGEST_WIDENING)

    def _collisions(self, centres: np.ndarray, radius: float) -> np.ndarray:
        """Count the projections in which each vector falls in the query window. A larger radius needs no rehashing."""
        half_window = self._hashing.half_width * radius
        start, end = self._count_below(
            np.stack([centres - half_window, centres + half_window])
        )
        if (end - start).mean() < _NARROW_SHARE * len(self._ids):
            flat_indices = concat_ranges(
                np.arange(len(start)) * len(self._ids) + start, end - start
            )
            return np.bincount(self._rows.take(flat_indices), minlength=len(self._ids))
        # Range checks are faster than enumerating wide windows. Positions before a window underflow to large values.
        start, width = (
            values.astype(self._places.dtype)[:, None]
            for values in (start, end - start)
        )
        in_window = self._places - start < width
        return in_window.view(np.uint8).sum(
            axis=0, dtype=np.min_scalar_type(len(centres))
        )

    def _count_below(self, limits: np.ndarray) -> np.ndarray:
        """Count the values below each limit with a vectorized binary search over all sorted projections."""
        projection_indices = np.arange(len(self._sorted))
        num_vectors = len(self._ids)
        counts = np.zeros(limits.shape, np.int64)
        for power in reversed(range(num_vectors.bit_length())):
            candidate_counts = np.minimum(counts + 2**power, num_vectors)
            counts = np.where(
                self._sorted[projection_indices, candidate_counts - 1] < limits,
                candidate_counts,
                counts,
            )
        return counts

    def _nearest(
        self, ids: np.ndarray, distances: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        order = np.lexsort((ids, distances))
        top_k_indices = order[
            np.sort(np.unique(ids[order], return_index=True)[1])[: self._k]
        ]
        return ids[top_k_indices], distances[top_k_indices]


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    typed_vectors = vectors.select(
        col("vec_id").cast("long"), "embedding", size("embedding").alias("dimensions")
    )
    is_finite = forall("embedding", lambda value: F.abs(value) < math.inf)
    return typed_vectors.filter(
        col("vec_id").isNotNull()
        & is_finite
        & exists("embedding", lambda value: value != 0)
    )


def _hash_block_id(num_blocks: int) -> Column:
    return pmod(xxhash64("vec_id", "embedding"), num_blocks).cast("int")


def _explode_block_ids(num_blocks: int) -> Column:
    return explode(sequence(lit(0), lit(num_blocks - 1)))


def _as_matrix(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    table = table.sort_by("vec_id")
    values, _ = flatten_values(table["embedding"])
    return table["vec_id"].to_numpy(), values.astype(np.float64).reshape(len(table), -1)


def _euclidean_distances(points: np.ndarray, query: np.ndarray) -> np.ndarray:
    return np.sqrt(np.square(points - query).sum(axis=1))
