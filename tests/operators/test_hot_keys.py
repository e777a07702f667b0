"""Tests that hot keys are detected and distributed across partitions without changing results."""

import random
from collections import Counter

import pytest
from pyspark.sql.functions import col, count, lit, nullif, spark_partition_id, when

from shelfledger.operators.groups import top_n_per_group, with_group_aggregates
from shelfledger.operators.hot_keys import HotKeys
from shelfledger.operators.joins import lookup_join, semi_join
from shelfledger.operators.ordered import position, scan_in_order, with_running_total
from shelfledger.session import session_settings
from tests.builders import make_df
from tests.comparison import sort_rows, collect_sorted

pytestmark = pytest.mark.usefixtures("large_data_plans")

_RNG = random.Random(1)
_FACT_ROWS = [
    (_RNG.choice(["hot", None, f"k{_RNG.randrange(60)}"]), number)
    for number in range(600)
]


@pytest.fixture
def facts(spark):
    return make_df(spark, "key string, number int", _FACT_ROWS)


def test_detects_only_high_frequency_keys(facts):
    hot_keys = HotKeys(facts, ["key"])
    assert collect_sorted(facts.filter(hot_keys.matches).select("key").distinct()) == [
        (None,),
        ("hot",),
    ]
    assert not HotKeys(facts, ["number"])


@pytest.mark.parametrize("null_safe", [False, True])
def test_salted_join_matches_unsalted_join(spark, facts, null_safe):
    labels = [("hot", "a"), ("hot", "b"), (None, "c"), ("k1", "d"), ("unused", "e")]
    joined_df = lookup_join(
        facts,
        make_df(spark, "key string, label string", labels),
        ["key"],
        "left",
        null_safe=null_safe,
    )

    def get_expected_labels(key):
        return [
            label
            for lookup_key, label in labels
            if lookup_key == key and (null_safe or key)
        ] or [None]

    assert collect_sorted(joined_df) == sort_rows(
        (key, number, label)
        for key, number in _FACT_ROWS
        for label in get_expected_labels(key)
    )


def test_semi_join_returns_each_matching_row_once(spark):
    df = spark.range(400_000).select(nullif("id", lit(0)).alias("key"))
    keys_df = df.filter("key IS NULL OR key < 100000").select(col("key").cast("int"))
    assert semi_join(df, keys_df.union(keys_df)).count() == 100_000


def test_adds_group_aggregates_to_every_row(facts):
    group_sizes = Counter(key for key, _ in _FACT_ROWS)
    result_df = with_group_aggregates(facts, ["key"], size=count("*"))
    assert collect_sorted(result_df) == sort_rows(
        (key, number, group_sizes[key]) for key, number in _FACT_ROWS
    )


def test_top_n_per_group_applies_partial_limit_before_shuffle(facts, capsys):
    top_n_per_group(facts, ["key"], ["number"], limit=2).explain()
    assert "Partial" in capsys.readouterr().out.split("Exchange")[-1]


_SKEW_SAFE_OPERATORS = {
    "join": lambda df: lookup_join(
        df, df.sparkSession.range(9_000).toDF("key"), ["key"]
    ),
    "group": lambda df: with_group_aggregates(df, ["key"], size=count("*")),
    "scan": lambda df: scan_in_order(df, ["key"], ["id"], place=position()),
    "total": lambda df: with_running_total(
        df.withColumn("day", lit(1)), ["key"], "day", "id", "total"
    ),
}


@pytest.mark.parametrize("operator", list(_SKEW_SAFE_OPERATORS))
def test_distributes_hot_key_across_partitions(spark, operator):
    skewed_df = spark.range(9_000, numPartitions=8).withColumn(
        "key", when(col("id") % 3 == 0, 0).otherwise(col("id"))
    )
    with session_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        result = collect_sorted(
            _SKEW_SAFE_OPERATORS[operator](skewed_df).select(spark_partition_id(), "*")
        )
    assert len(result) == 9_000
    assert max(Counter(partition_id for partition_id, *_ in result).values()) < 1_800
