"""Shard documents by histogram sort into key-ordered shards of nearly equal byte size, with a single shuffle."""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    get,
    lit,
    octet_length,
    row_number,
    split,
    when,
    xxhash64,
)

from shelfledger.functions.columns import ColumnOrName, as_column, null_to_zero
from shelfledger.llm.splitters import Splitter, SplitTarget, find_splitters
from shelfledger.session import get_shuffle_partitions
from shelfledger.sources.scratch import temporary_table
from shelfledger.sources.tables import write_table

_MIN_KEY = int(np.iinfo(np.int64).min)
_ID_MASK = 2**24 - 1
# Key ranges within a shard only parallelize the sort, so they can tolerate some skew.
_RANGE_TOLERANCE = 0.1


def content_key() -> Column:
    """Return a hash key that sorts duplicate texts together, salted with doc_id so large groups can be split."""
    return (
        xxhash64("text")
        .bitwiseAND(~_ID_MASK)
        .bitwiseOR(xxhash64("doc_id").bitwiseAND(_ID_MASK))
    )


def shard_documents(
    docs: DataFrame,
    num_shards: int,
    key: ColumnOrName | None = None,
    tolerance: float = 0.001,
) -> DataFrame:
    """Add `size` (UTF-8 text bytes plus one), `shard` (0-based) and `slot` (0-based row number within the shard).

    Shards are contiguous ranges of `key`, a deterministic integer that defaults to `content_key`. Shard sizes are
    within `tolerance` of the mean, unless the rows of a single key exceed that margin. Each shard is sorted by several
    tasks, using slot offsets from the splitter search, so task size does not grow with shard size.

    Null texts have size 1 and null keys sort first. Ties are broken by doc_id and text, and duplicate rows get
    separate slots. If there are fewer documents than shards, some shards are empty.
    """
    if num_shards < 1:
        raise ValueError("there must be at least one shard")
    sort_key = coalesce(
        as_column(content_key() if key is None else key).cast("long"), lit(_MIN_KEY)
    )
    size = null_to_zero(octet_length("text")).cast("long") + 1
    ranges_per_shard = -(-get_shuffle_partitions(docs.sparkSession) // num_shards)
    with temporary_table(
        docs.select(sort_key.alias("key"), size.alias("weight"))
    ) as weights_df:
        range_starts, shard_ids = _compute_key_ranges(
            weights_df, num_shards, ranges_per_shard, tolerance
        )
    row_offsets = np.array([start.rows_below for start in range_starts])
    slot_offsets = row_offsets - row_offsets[np.searchsorted(shard_ids, shard_ids)]

    # To avoid column name collisions, `slot` temporarily holds the sort key and `shard` the range id.
    range_id = col("shard")
    row_index = (
        row_number().over(
            Window.partitionBy(range_id).orderBy("slot", "doc_id", "text")
        )
        - 1
    )
    return (
        docs.withColumns({"size": size, "shard": lit(0), "slot": sort_key})
        .withColumn(
            "shard",
            _find_floor_index([start.key for start in range_starts], col("slot")),
        )
        .repartitionById(len(range_starts), range_id)
        .withColumn("slot", row_index + _array_literal(slot_offsets)[range_id])
        .withColumn("shard", _array_literal(shard_ids)[range_id].cast("int"))
    )


def write_shards(docs: DataFrame, path: str, num_shards: int) -> DataFrame:
    """Shard the documents, write them to a new directory partitioned by shard, and return the written table."""
    return write_table(shard_documents(docs, num_shards), path, partition_by=["shard"])


def _compute_key_ranges(
    weights_df: DataFrame, num_shards: int, ranges_per_shard: int, tolerance: float
) -> tuple[list[Splitter], np.ndarray]:
    """Return the lower bound and shard id of each key range, in ascending key order."""
    num_ranges = num_shards * ranges_per_shard
    shard_targets = [
        SplitTarget(i / num_shards, tolerance / num_shards / 2)
        for i in range(1, num_shards)
    ]
    range_targets = [
        SplitTarget(i / num_ranges, _RANGE_TOLERANCE / num_ranges)
        for i in range(num_ranges)
        if i % ranges_per_shard
    ]
    splitters = find_splitters(weights_df, shard_targets + range_targets)
    boundaries = sorted(
        (splitter, i < len(shard_targets)) for i, splitter in enumerate(splitters)
    )
    range_starts, is_shard_boundary = zip(
        (Splitter(_MIN_KEY, 0, 0), False), *boundaries
    )
    return list(range_starts), np.cumsum(is_shard_boundary)


def _find_floor_index(sorted_bounds: Sequence[int], value: Column) -> Column:
    """Binary search for the index of the last bound <= `value`. The first bound must be <= `value`."""
    bounds = _array_literal(sorted_bounds)
    steps = lit(
        [2**power for power in reversed(range(len(sorted_bounds).bit_length()))]
    )
    return aggregate(
        steps,
        lit(0),
        lambda idx, step: when(get(bounds, idx + step) <= value, idx + step).otherwise(
            idx
        ),
    )


def _array_literal(values: Sequence[int]) -> Column:
    """Build a constant array that is passed to Spark as a single literal, regardless of its length."""
    return split(lit(",".join(map(str, values))), ",").cast("array<long>")
