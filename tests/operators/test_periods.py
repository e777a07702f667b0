"""Tests for the covering-period lookup against a brute-force range join."""

import random
from datetime import date, timedelta

from shelfledger.operators.periods import best_covering_period
from tests.builders import make_df
from tests.comparison import sort_rows, collect_sorted


def test_selects_highest_ranked_covering_period_per_day(spark):
    rng = random.Random(4)
    base_date = date(2019, 1, 1)
    start_dates = (base_date + timedelta(rng.randrange(600)) for _ in range(90))
    intervals = (
        (start, start + timedelta(rng.choice([-3, 0, 7, 40, 300])))
        for start in start_dates
    )
    periods = [
        *((f"k{rank % 9}", *interval, rank) for rank, interval in enumerate(intervals)),
        ("k0", None, base_date + timedelta(30), 100),
        ("k1", base_date + timedelta(500), None, 100),
        ("k2", None, None, -1),
        (None, None, None, 100),
    ]
    dates = [
        date.min,
        date.max,
        *(base_date + timedelta(offset) for offset in range(-5, 700)),
    ]
    day_rows = [(key, day) for key in {key for key, *_ in periods} for day in dates]

    def get_covering_ranks(key, day):
        covering_periods = (
            period
            for period in periods
            if (period[1] or day) <= day <= (period[2] or day)
        )
        return [
            rank
            for period_key, _, _, rank in covering_periods
            if key and period_key == key
        ]

    result_df = best_covering_period(
        make_df(spark, "key string, day date", day_rows * 2),
        make_df(spark, "key string, first date, last date, rank int", periods),
        ["key"],
        day="day",
        first="first",
        last="last",
        rank="rank",
    )
    assert collect_sorted(result_df) == sort_rows(
        (*row, max(get_covering_ranks(*row)))
        for row in day_rows
        if get_covering_ranks(*row)
    )
