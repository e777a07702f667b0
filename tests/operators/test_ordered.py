"""Tests for ordered scans over groups split into slices, checked against plain Python loops."""

import random
from itertools import groupby, pairwise

import pytest

from shelfledger.operators import ordered
from shelfledger.session import session_settings
from tests.builders import make_df
from tests.comparison import sort_rows, collect_sorted

_RNG = random.Random(2)
# Include long runs of nulls so that some slices contain only null values.
_ROWS = [
    (
        _RNG.choice(["hot", None, f"k{step % 40}"]),
        step,
        None if step % 700 < 400 else _RNG.randint(-5, 5),
    )
    for step in _RNG.sample(range(1_400), 900)
]
_GROUPS = [
    list(group) for _, group in groupby(sort_rows(_ROWS), key=lambda row: row[0])
]


@pytest.fixture
def rows(spark, large_data_plans):
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        yield make_df(spark, "key string, step int, value int", _ROWS)


def non_null_values(rows: list[tuple]) -> list[int]:
    return [value for *_, value in rows if value is not None]


def sum_or_none(rows: list[tuple]) -> int | None:
    return sum(non_null_values(rows)) if non_null_values(rows) else None


def test_scans_propagate_state_across_slices(rows):
    result_df = ordered.scan_in_order(
        rows,
        ["key"],
        ["step"],
        place=ordered.position(),
        through=ordered.running_sum("value"),
        overall=ordered.group_sum("value"),
        before=ordered.previous_non_null("value"),
        after=ordered.next_non_null("value"),
    )
    assert collect_sorted(result_df) == [
        (
            *row,
            row_number,
            sum_or_none(group[:row_number]),
            sum_or_none(group),
            [None, *non_null_values(group[: row_number - 1])][-1],
            [*non_null_values(group[row_number:]), None][0],
        )
        for group in _GROUPS
        for row_number, row in enumerate(group, start=1)
    ]


def test_assigns_row_numbers_in_sort_order(rows):
    numbered_rows = ordered.sort_and_number(rows, ["key", "step"], "line").collect()
    assert numbered_rows == [
        (row_number, *row) for row_number, row in enumerate(sort_rows(_ROWS), start=1)
    ]


def test_rows_in_same_period_share_running_total(rows):
    periods_df = rows.selectExpr("key", "nullif(step div 50, 0) AS period", "value")
    assert collect_sorted(
        ordered.with_running_total(periods_df, ["key"], "period", "value", "total")
    ) == sort_rows(
        (
            key,
            step // 50 or None,
            value,
            sum_or_none([row for row in group if row[1] // 50 <= step // 50]),
        )
        for group in _GROUPS
        for key, step, value in group
    )


def test_finds_missing_ranges(rows):
    assert collect_sorted(
        ordered.find_missing_ranges(rows.union(rows), ["key"], "step")
    ) == [
        (key, low + 1, high - 1)
        for group in _GROUPS
        for (key, low, _), (_, high, _) in pairwise(group)
        if high > low + 1
    ]


def test_finds_missing_ranges_at_block_boundaries(spark):
    gaps = [(-65, -64), (-1, 0), (63, 63), (128, 128), (192, 319), (400, 2**63 - 2)]
    present = {*range(-100, 400), 2**63 - 1} - {
        number for low, high in gaps[:-1] for number in range(low, high + 1)
    }
    numbers_df = make_df(
        spark, "key int, number bigint", ((1, number) for number in present)
    )
    assert (
        collect_sorted(
            ordered.find_missing_ranges(numbers_df, ["key"], "number").drop("key")
        )
        == gaps
    )
