"""Splitter search for histogram sort: find key boundaries that divide a table's total weight into given fractions.

Based on Solomonik and Kalé, "Highly Scalable Parallel Sorting" (2010). Input rows are never shuffled. Each pass
sums the exact weight between candidate boundaries and collects only those totals, a few dozen per unresolved boundary.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count

_PROBES_PER_BRACKET = 32
_HISTOGRAM_SCHEMA = "bucket long, first_key long, last_key long, weight long, rows long"


@dataclass(frozen=True, order=True)
class Splitter:
    """A partition boundary just below `key`, with the exact total weight and count of rows with smaller keys."""

    key: int
    weight_below: int
    rows_below: int


@dataclass(frozen=True)
class SplitTarget:
    """A target boundary: the weight below it and the allowed error, both as fractions of the total weight."""

    share: float
    tolerance: float


@dataclass(frozen=True)
class _Bracket:
    """The lower and upper bounds of the key range that contains a target."""

    low: Splitter
    high: Splitter
    wanted: float
    slack: float

    @property
    def best(self) -> Splitter:
        bounds = (
            (self.low, self.high)
            if self.high.key <= np.iinfo(np.int64).max
            else (self.low,)
        )
        return min(bounds, key=lambda bound: abs(bound.weight_below - self.wanted))

    @property
    def probes(self) -> range:
        """The keys to probe next. Empty once a bound is within tolerance or the bracket holds a single key."""
        width = self.high.key - self.low.key
        if width <= 1 or abs(self.best.weight_below - self.wanted) <= self.slack:
            return range(0)
        return range(self.low.key, self.high.key, -(-width // _PROBES_PER_BRACKET))


def find_splitters(
    weights_df: DataFrame, targets: Sequence[SplitTarget]
) -> list[Splitter]:
    """Find a splitter for each target, given a materialized table with non-null integer columns `key` and `weight`.

    Rows with equal keys are never split. If their weight exceeds the tolerance, the closer boundary is used. Each
    splitter is independent of the other targets and of the table's partitioning.
    """
    min_key, max_key, total, num_rows = weights_df.agg(
        F.min("key"), F.max("key"), F.sum("weight"), count("*")
    ).first()
    if not num_rows:
        return [Splitter(0, 0, 0)] * len(targets)
    bounds = Splitter(min_key, 0, 0), Splitter(max_key + 1, total, num_rows)
    brackets = [
        _Bracket(*bounds, target.share * total, target.tolerance * total)
        for target in targets
    ]
    while probes := {
        key
        for bracket in brackets
        if bracket.probes
        for key in (*bracket.probes, bracket.high.key)
    }:
        histogram = _Histogram(
            weights_df,
            np.array(sorted(key for key in probes if key <= max_key), np.int64),
        )
        brackets = [
            histogram.narrow(bracket) if bracket.probes else bracket
            for bracket in brackets
        ]
    return [bracket.best for bracket in brackets]


class _Histogram:
    """The weight, row count and key range of each non-empty bucket between adjacent probes."""

    def __init__(self, weights_df: DataFrame, probes: np.ndarray):
        def aggregate_batches(batches):
            aggs = [("key", "min"), ("key", "max"), ("weight", "sum"), ("key", "count")]
            for batch in batches:
                bucket_ids = pa.array(
                    np.searchsorted(probes, batch["key"].to_numpy(), side="right")
                )
                stats = (
                    pa.table(batch)
                    .append_column("bucket", bucket_ids)
                    .group_by("bucket", False)
                    .aggregate(aggs)
                )
                yield from stats.rename_columns(
                    ["bucket", "first_key", "last_key", "weight", "rows"]
                ).to_batches()

        buckets = (
            weights_df.select("key", "weight")
            .mapInArrow(aggregate_batches, _HISTOGRAM_SCHEMA)
            .groupBy("bucket")
            .agg(F.min("first_key"), F.max("last_key"), F.sum("weight"), F.sum("rows"))
            .toArrow()
            .sort_by("bucket")
        )
        _, self._first_keys, self._last_keys, weights, row_counts = (
            column.to_numpy() for column in buckets.columns
        )
        self._below = np.cumsum([[0, *weights], [0, *row_counts]], axis=1).T

    def narrow(self, bracket: _Bracket) -> _Bracket:
        """Return the bracket's first non-empty probe interval that reaches the target, trimmed to its actual keys."""
        edges = np.searchsorted(
            self._first_keys, np.array(bracket.probes, np.int64)
        ).tolist()
        edges.append(
            int(np.searchsorted(self._first_keys, bracket.high.key - 1, side="right"))
        )
        start, end = next(
            (a, b)
            for a, b in pairwise(edges)
            if a < b and self._below[b, 0] >= bracket.wanted
        )
        low = Splitter(int(self._first_keys[start]), *self._below[start].tolist())
        high = Splitter(int(self._last_keys[end - 1]) + 1, *self._below[end].tolist())
        return _Bracket(low, high, bracket.wanted, bracket.slack)
