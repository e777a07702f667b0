"""Tests for reports on small synthetic inputs, with hand-computed expected results."""

from datetime import date

import pytest

from shelfledger.plans.intake.completeness import booking_delays, find_silent_tills
from shelfledger.plans.offers.coverage import find_gaps_and_overlaps
from shelfledger.plans.offers.uplift import measure_uplift
from shelfledger.plans.payers.store_switches import count_switches
from shelfledger.plans.stock.corrections import corrections_since
from shelfledger.plans.stock.efficiency import losses_by_store, monthly_turnover
from shelfledger.plans.stock.replenishment import propose_orders
from shelfledger.plans.tender_lines import get_latest_versions
from shelfledger.sources.layouts import STOCK_MOVE_COLUMNS, TENDER_COLUMNS
from tests.builders import make_df, source
from tests.comparison import collect_sorted


def make_moves_df(spark, columns: str, rows: list[tuple]):
    """Build a stock movements DataFrame for a single product."""
    return source(
        spark,
        STOCK_MOVE_COLUMNS,
        f"kuanid color {columns}",
        (("K1", "red", *row) for row in rows),
    )


def test_unselected_column_still_breaks_version_ties(spark):
    versions = [
        ("1", "t2", "S2", "1"),
        ("1", "t2", "S1", "9"),
        ("1", "t1", "S3", "5"),
        ("2", None, "S1", None),
    ]
    tenders = source(
        spark,
        TENDER_COLUMNS,
        "id modified_time store_code tender_detail_amount",
        versions * 2,
    )
    assert collect_sorted(
        get_latest_versions(tenders, ["id", "tender_detail_amount"])
    ) == [("1", "1"), ("2", None)]


def test_store_switches_ignore_corrections_and_store_code_formatting(spark):
    rows = [
        ("1", "t1", "corrected", "S2", "2020-01-01"),
        ("1", "t2", "corrected", "S1", "2020-01-01"),
        ("2", "t1", "loyal", "S1", "2020-01-01"),
        ("3", "t1", "loyal", " s1 ", "2020-01-02"),
        *(
            (f"4{day}", "t1", "restless", store, f"2020-01-0{day}")
            for day, store in enumerate(["S1", "s2"] * 2, 1)
        ),
    ]
    columns = "id modified_time tender_openid store_code sale_date sale_time order_type"
    tenders = source(
        spark, TENDER_COLUMNS, columns, ((*row, "12:00:00", "sale") for row in rows)
    )
    assert collect_sorted(count_switches(tenders)) == [
        ("S1", "S2", 2, 1),
        ("S2", "S1", 1, 1),
    ]


def test_uplift_deduplicates_payments_to_latest_version(spark):
    rows = [
        ("1", "t1", None, "10"),
        ("2", "t1", "A", "1000"),
        ("2", "t2", "A", "10"),
        *[("3", "t1", "B", "25")] * 2,
    ]
    columns = "id modified_time activity_id tender_detail_amount store_code sale_date order_type"
    tenders = source(
        spark,
        TENDER_COLUMNS,
        columns,
        ((*row, "S1", "2020-01-01", "sale") for row in rows),
    )
    assert collect_sorted(measure_uplift(tenders)) == [
        ("A", 1, 10, 10, 1),
        ("B", 1, 25, 10, 2.5),
    ]


def test_payment_gap_ends_on_payment_or_day_without_sales(spark):
    days = ["20000101", "20200228", "20200229", "20200301", "20200302", "20200304"]
    moves = make_moves_df(
        spark,
        "stockid reasonbian numbian selldate",
        [("S1", "sale", "-2", day) for day in days],
    )
    tenders = source(
        spark,
        TENDER_COLUMNS,
        "store_code sale_date",
        [("S1", "2020-03-01"), ("S2", "2020-03-02")],
    )
    assert [row[1:] for row in collect_sorted(find_silent_tills(moves, tenders))] == [
        (date(2000, 1, 1), date(2000, 1, 1), 1, 2),
        (date(2020, 2, 28), date(2020, 2, 29), 2, 4),
        (date(2020, 3, 2), date(2020, 3, 2), 1, 2),
        (date(2020, 3, 4), date(2020, 3, 4), 1, 2),
    ]


def test_turnover_is_zero_in_months_without_sales(spark):
    movements = [
        ("S1", "receipt", "20200401", "30"),
        ("S1", "sale", "20200616", "-20"),
        ("S2", "receipt", "20200401", "4"),
        ("S2", "sale", "20200416", "-4"),
        ("reset", "receipt", "20000101", "7"),
    ]
    turnover = monthly_turnover(
        make_moves_df(spark, "stockid reasonbian selldate numbian", movements),
        date(2020, 7, 31),
    )
    assert [
        (store, month.month, *metrics)
        for store, month, *metrics in collect_sorted(turnover)
    ] == [
        ("S1", 4, 0, 30, 0),
        ("S1", 5, 0, 30, 0),
        ("S1", 6, 20, 20, 1),
        ("S1", 7, 0, 10, 0),
        ("S2", 4, 4, 2, 2),
        ("reset", 1, 0, 7, 0),
    ]


def test_compares_store_loss_rate_with_regional_peers(spark):
    movements = [
        ("east", "S1", "receipt", "80"),
        ("east", "S1", "transfer_in", "20"),
        ("east", "S1", "count", "-7"),
        ("east", "S1", "damage", "-3"),
        ("east", "S1", "sale", "-50"),
        ("east", "S2", "receipt", "50"),
        ("east", "S2", "count", "1"),
        ("west", "S3", "damage", "-1"),
    ]
    moves = make_moves_df(
        spark,
        "area stockid reasonbian numbian selldate",
        [(*row, "20200101") for row in movements],
    )
    assert collect_sorted(losses_by_store(moves)) == [
        ("east", "S1", 100, 7, 3, 0.1, -0.02),
        ("east", "S2", 50, -1, 0, -0.02, 0.1),
        ("west", "S3", 0, 0, 1, None, None),
    ]


def test_proposed_order_covers_lead_time_demand_and_safety_stock(spark):
    # Weekly sales of 2 and 6 have mean 4 and stddev 2, so a four-week lead time needs 16 + 1.5 * 2 * 2 = 22 units.
    sales = [
        (store, "sale", *sale)
        for store in ("S1", "S2")
        for sale in (("20201224", "-2"), ("20201225", "-6"))
    ]
    receipts = [
        ("S1", "receipt", "20200101", "13"),
        ("S2", "receipt", "20200101", "30"),
    ]
    moves = make_moves_df(
        spark, "stockid reasonbian selldate numbian", sales + receipts
    )
    proposed_orders = propose_orders(moves, recent_weeks=2, lead_weeks=4, safety=1.5)
    assert collect_sorted(proposed_orders) == [("S1", "K1", "red", 5, 4, 22, 17)]


def test_booking_delays_count_calendar_months(spark):
    bookings = [
        ("201912", "20191201"),
        ("201912", "20191231"),
        ("202001", "20191231"),
        ("202003", "20191201"),
    ]
    moves = make_moves_df(
        spark,
        "area sellmonth selldate",
        [("east", *row) for row in [*bookings, ("201913", "20191201")]],
    )
    assert collect_sorted(booking_delays(moves)) == [
        ("east", 0, 2, 0.5),
        ("east", 1, 1, 0.75),
        ("east", 3, 1, 1),
    ]


def test_finds_campaign_gaps_and_overlaps(spark):
    periods = [
        ("A", date(2020, 1, start), date(2020, 1, end))
        for start, end in [(1, 5), (6, 10), (9, 12), (16, 20)]
    ]
    result = collect_sorted(
        find_gaps_and_overlaps(
            make_df(
                spark, "activity_id string, valid_from date, valid_to date", periods
            )
        )
    )
    intervals = [(start.day, end.day, *rest) for _, start, end, *rest in result]
    assert intervals == [(9, 10, 2, "overlap"), (13, 15, 0, "gap")]


@pytest.mark.parametrize("late_month", ["202010", None])
def test_late_booking_corrects_balances_from_its_week_onward(spark, late_month):
    movements = [
        ("202009", "20200901", "10"),
        (late_month, "20200908", "-3"),
        ("202009", "20200915", "-1"),
        ("202010", "20201001", "-5"),
    ]
    corrections = collect_sorted(
        corrections_since(make_moves_df(spark, "sellmonth selldate numbian", movements))
    )
    assert [row[3:] for row in corrections] == [
        (date(2020, 9, 7), 10, 7),
        (date(2020, 9, 14), 9, 6),
    ]
