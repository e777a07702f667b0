"""Tests that stored tables stay correct after late, out-of-order or duplicate loads."""

from datetime import date

import pytest
from shelfledger.plans.payments.restatement import read_restated_totals, restate_totals
from shelfledger.plans.payments.versions import (
    read_latest_tenders,
    read_tenders_without_id,
    upsert_tenders,
)
from shelfledger.plans.stock.incremental_balance import load_movements, read_balances
from shelfledger.sources.layouts import STOCK_MOVE_COLUMNS, TENDER_COLUMNS
from shelfledger.sources.tables import read_table
from tests.builders import list_data_files, source
from tests.comparison import collect_sorted


def test_upsert_keeps_latest_version(spark, tmp_path):
    columns = "id modified_time order_id"
    loads = {
        "monday": [
            ("1", "t2", "new"),
            ("2", "t1", "a"),
            ("3", None, "old"),
            (None, "t1", "no id"),
        ],
        "tuesday": [
            ("1", "t1", "old"),
            ("2", "t1", "b"),
            ("2", "t1", None),
            ("3", "t1", None),
            ("4", "t1", "added"),
        ],
    }
    for load_id in ("monday", "tuesday", "monday"):
        upsert_tenders(
            source(spark, TENDER_COLUMNS, columns, loads[load_id]),
            str(tmp_path),
            load_id,
        )

    latest_df = read_latest_tenders(spark, str(tmp_path))
    assert latest_df.columns == list(TENDER_COLUMNS)
    expected = [
        ("1", "t2", "new"),
        ("2", "t1", "b"),
        ("3", "t1", None),
        ("4", "t1", "added"),
    ]
    assert collect_sorted(latest_df.select(columns.split())) == expected
    assert collect_sorted(
        read_tenders_without_id(spark, str(tmp_path)).select("order_id")
    ) == [("no id",)]


def test_late_movement_restates_balances_from_its_week_onward(spark, tmp_path):
    loads = {
        "january": [
            ("K1", "20190107", "10"),
            ("K1", "20190121", "-4"),
            ("K2", "20190121", "1"),
        ],
        "february": [("K1", "20190115", "-1"), ("K1", "someday", "-1")],
    }
    for load_id in ("january", "february", "february"):
        load_movements(
            source(
                spark, STOCK_MOVE_COLUMNS, "kuanid selldate numbian", loads[load_id]
            ),
            str(tmp_path),
            load_id,
        )
    assert collect_sorted(
        read_balances(spark, str(tmp_path)).drop("area", "color")
    ) == [
        ("K1", date(2019, 1, 7), 10, 10, 1),
        ("K1", date(2019, 1, 14), -1, 9, 2),
        ("K1", date(2019, 1, 21), -4, 5, 2),
        ("K2", date(2019, 1, 21), 1, 1, 1),
    ]


def test_load_rewrites_only_affected_daily_partitions(spark, tmp_path):
    def run_load(load_id, rows):
        restate_totals(
            source(
                spark, TENDER_COLUMNS, "sale_date store_code tender_detail_amount", rows
            ),
            str(tmp_path),
            load_id,
        )
        return set(list_data_files(tmp_path)) - set(
            list_data_files(tmp_path / "_loads")
        )

    initial_files = run_load(
        "first",
        [
            ("2020-01-01", "S1", "1"),
            ("2020-01-02", "S1", "2"),
            ("2020-01-02", "S2", "4"),
        ],
    )
    late_rows = [("2020-01-02", "S1", "8"), ("2020-01-02", None, "x")]
    all_files = run_load("late", late_rows)
    assert {file.parent.name for file in all_files - initial_files} == {
        "sale_day=2020-01-02"
    }
    assert run_load("late", late_rows) == all_files
    assert collect_sorted(read_restated_totals(spark, str(tmp_path))) == [
        (date(2020, 1, 1), "S1", 1, 1, False),
        (date(2020, 1, 2), None, None, None, True),
        (date(2020, 1, 2), "S1", 2, 10, True),
        (date(2020, 1, 2), "S2", 4, 4, True),
    ]
