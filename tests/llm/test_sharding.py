"""Tests for histogram-sort splitters and document sharding."""

import random
from collections import Counter

import pytest
from pyspark.sql.functions import col, lit, repeat

from shelfledger.llm.sharding import shard_documents, write_shards
from shelfledger.llm.splitters import SplitTarget, find_splitters
from shelfledger.session import SHUFFLE_PARTITIONS_SETTING, session_settings
from tests.builders import make_df
from tests.comparison import sort_rows, collect_sorted
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    make_documents_df,
    random_text,
    collect_dicts,
    with_conflicting_columns,
)

# A third of the rows have the same text.
_SKEWED_ROWS = [
    (doc_id, random_text(doc_id if doc_id % 3 else 0, 8)) for doc_id in range(6000)
]


def _assert_contiguous_slots(rows: list[dict]) -> None:
    counts = Counter(row["shard"] for row in rows)
    expected = [
        (shard, slot) for shard, count in counts.items() for slot in range(count)
    ]
    assert sorted((row["shard"], row["slot"]) for row in rows) == sorted(expected)


def test_splitters_are_optimal_and_have_exact_counts(spark):
    rng = random.Random(0)
    keys = [
        -(2**63),
        2**63 - 1,
        *[7] * 50,
        *(rng.randrange(-(2**bits), 2**bits) for bits in range(63)),
    ]
    rows = [(key, rng.randint(0, 99)) for key in keys]
    total_weight = sum(weight for _, weight in rows)
    targets = [SplitTarget(decile / 10, 0) for decile in range(1, 10)]
    prefix_sums = [
        sum(weight for key, weight in rows if key < boundary) for boundary in keys
    ]
    for target, splitter in zip(
        targets, find_splitters(make_df(spark, "key long, weight long", rows), targets)
    ):
        weights_below = [weight for key, weight in rows if key < splitter.key]
        assert (splitter.weight_below, splitter.rows_below) == (
            sum(weights_below),
            len(weights_below),
        )
        assert abs(sum(weights_below) - target.share * total_weight) == min(
            abs(prefix_sum - target.share * total_weight) for prefix_sum in prefix_sums
        )


def test_shard_sizes_are_within_tolerance_on_skewed_data(spark):
    rows = collect_dicts(
        shard_documents(make_documents_df(spark, _SKEWED_ROWS), 5, tolerance=0.002)
    )
    shard_sizes = [
        sum(row["size"] for row in rows if row["shard"] == shard) for shard in range(5)
    ]
    assert shard_sizes == pytest.approx(
        [sum(len(text) + 1 for _, text in _SKEWED_ROWS) / 5] * 5, rel=0.002
    )
    _assert_contiguous_slots(rows)


def test_shard_assignment_is_independent_of_input_and_shuffle_partitioning(spark):
    expected = collect_sorted(
        shard_documents(make_documents_df(spark, _SKEWED_ROWS, 1), 4)
    )
    with session_settings(spark, {SHUFFLE_PARTITIONS_SETTING: "23"}):
        assert (
            collect_sorted(
                shard_documents(make_documents_df(spark, _SKEWED_ROWS[::-1], 5), 4)
            )
            == expected
        )


def test_shards_are_globally_sorted_with_a_single_exchange(spark):
    docs_df = spark.range(500).select(
        col("id").alias("doc_id"), repeat(lit("é"), "id").alias("text")
    )
    sharded_df = shard_documents(docs_df, 3, key="doc_id")
    assert (
        sharded_df._jdf.queryExecution().executedPlan().toString().count("Exchange")
        == 1
    )
    assert [
        row.doc_id for row in sharded_df.orderBy("shard", "slot").collect()
    ] == list(range(500))


def test_preserves_edge_case_rows_and_extra_columns(spark):
    rows = collect_dicts(
        shard_documents(
            with_conflicting_columns(
                make_documents_df(spark, EDGE_CASE_ROWS), "Size shard slot key weight"
            ),
            40,
        )
    )
    expected = [
        (doc_id, text, len((text or "").encode()) + 1, "key")
        for doc_id, text in EDGE_CASE_ROWS
    ]
    assert sort_rows(
        (row["doc_id"], row["text"], row["size"], row["key"]) for row in rows
    ) == sort_rows(expected)
    assert {row["shard"] for row in rows} <= set(range(40))
    _assert_contiguous_slots(rows)


def test_handles_empty_input(spark):
    assert shard_documents(make_documents_df(spark, []), 4).isEmpty()


def test_output_is_partitioned_by_shard(spark, tmp_path):
    assert write_shards(
        make_documents_df(spark, _SKEWED_ROWS), str(tmp_path / "shards"), 3
    ).count() == len(_SKEWED_ROWS)
    assert sorted(path.name for path in tmp_path.glob("shards/shard=*")) == [
        "shard=0",
        "shard=1",
        "shard=2",
    ]
