"""Blocks of the sparse document-by-shingle incidence matrix, and the block products computed within a task."""

from dataclasses import dataclass
from functools import cached_property

import numpy as np

from shelfledger.llm.arrays import offsets_to_row_indices, concat_ranges, run_starts
from shelfledger.llm.tasks import slice_by_cost

# A column uses dense multiplication if it contributes to more than 1 / _DENSE_THRESHOLD of the output cells.
_DENSE_THRESHOLD = 400
_DENSE_COLUMNS_AT_ONCE = 512
_SPARSE_PAIRS_AT_ONCE = 2**20


@dataclass(frozen=True)
class Incidence:
    """A binary matrix in CSR layout: row i holds the distinct shingles `shingles[offsets[i] : offsets[i + 1]]`."""

    shingles: np.ndarray
    offsets: np.ndarray

    @property
    def sizes(self) -> np.ndarray:
        """The number of shingles in each row."""
        return np.diff(self.offsets)

    def overlaps(self, other: "Incidence") -> np.ndarray:
        """Multiply this matrix by the transpose of `other`, counting the shingles shared by each pair of rows.

        Rare shingles use scatter-add. Shingles shared by many rows, as in near-duplicates, use dense matrix products.
        """
        left, right = self._columns, other._columns
        _, left_idx, right_idx = np.intersect1d(
            left.shingles, right.shingles, assume_unique=True, return_indices=True
        )
        counts = np.zeros((len(self.sizes), len(other.sizes)), np.int32)
        pair_counts = left.heights[left_idx] * right.heights[right_idx]

        dense_columns = np.flatnonzero(pair_counts * _DENSE_THRESHOLD > counts.size)
        for batch in (
            dense_columns[batch_slice]
            for batch_slice in slice_by_cost(
                np.ones_like(dense_columns), _DENSE_COLUMNS_AT_ONCE
            )
        ):
            counts += (
                left.dense(left_idx[batch]) @ right.dense(right_idx[batch]).T
            ).astype(np.int32)

        sparse_columns = np.flatnonzero(pair_counts * _DENSE_THRESHOLD <= counts.size)
        for batch in (
            sparse_columns[batch_slice]
            for batch_slice in slice_by_cost(
                pair_counts[sparse_columns], _SPARSE_PAIRS_AT_ONCE
            )
        ):
            right_columns = np.repeat(right_idx[batch], left.heights[left_idx[batch]])
            left_rows = np.repeat(
                left.rows_in(left_idx[batch]), right.heights[right_columns]
            )
            np.add.at(
                counts.ravel(),
                left_rows * counts.shape[1] + right.rows_in(right_columns),
                np.int32(1),
            )
        return counts

    @cached_property
    def _columns(self) -> "_Columns":
        order = np.argsort(self.shingles)
        starts = np.flatnonzero(run_starts(self.shingles[order]))
        nonzero_counts = np.diff(starts, append=len(order))
        return _Columns(
            self.shingles[order[starts]],
            starts,
            nonzero_counts,
            offsets_to_row_indices(self.offsets)[order],
            len(self.sizes),
        )


@dataclass(frozen=True)
class _Columns:
    """The incidence matrix in CSC layout: column j has `heights[j]` row indices, stored in `rows` from `starts[j]`."""

    shingles: np.ndarray
    starts: np.ndarray
    heights: np.ndarray
    rows: np.ndarray
    row_count: int

    def rows_in(self, columns: np.ndarray) -> np.ndarray:
        return self.rows[concat_ranges(self.starts[columns], self.heights[columns])]

    def dense(self, columns: np.ndarray) -> np.ndarray:
        matrix = np.zeros((self.row_count, len(columns)), np.float32)
        matrix[
            self.rows_in(columns),
            np.repeat(np.arange(len(columns)), self.heights[columns]),
        ] = 1
        return matrix


def find_component_roots(adjacency: np.ndarray, order: np.ndarray) -> np.ndarray:
    """For each node of a symmetric adjacency matrix, return the node of its connected component first in `order`."""
    roots = np.arange(len(adjacency))
    is_unvisited = adjacency.any(axis=1)
    for node in order[is_unvisited[order]]:
        frontier = [node] if is_unvisited[node] else []
        while len(frontier):
            roots[frontier], is_unvisited[frontier] = node, False
            frontier = np.flatnonzero(adjacency[frontier].any(axis=0) & is_unvisited)
    return roots
