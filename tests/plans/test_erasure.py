"""Tests for erasing dormant payers' personal data, using synthetic accounts and descriptions."""

from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from shelfledger.plans.payers.erasure import MonthlyPaymentsTable
from shelfledger.sources.layouts import TENDER_COLUMNS
from tests.builders import list_data_files, source
from tests.comparison import sort_rows, collect_sorted

_CUTOFF = date(2020, 1, 1)
_COLUMNS = "tender_openid tender_description sale_date tender_detail_amount"
_ACTIVE_ROWS = [
    ("ann", "old", "2019-02-03", "1"),
    ("ann", "", "2019-03-04", "2"),
    ("ann", None, "2020-01-01", "3"),
    (None, "guest", "2019-03-05", "4"),
]
_DORMANT_ROWS = [
    *[("Ann", "twice", "2019-03-06", "5")] * 2,
    ("Ann", "eve", "2019-12-31", "NaN"),
    ("", "unreadable", "2020-02-30", "7"),
]
_EXPECTED_ROWS = sort_rows(
    [
        *((*row, False) for row in _ACTIVE_ROWS),
        *((None, None, *row[2:], True) for row in _DORMANT_ROWS),
    ]
)


@pytest.fixture
def table(spark, tmp_path) -> MonthlyPaymentsTable:
    payments_table = MonthlyPaymentsTable(spark, str(tmp_path))
    payments_table.add(
        source(spark, TENDER_COLUMNS, _COLUMNS, _ACTIVE_ROWS + _DORMANT_ROWS), "history"
    )
    return payments_table


def _lines(table: MonthlyPaymentsTable) -> list[tuple]:
    return collect_sorted(table.read().select(*_COLUMNS.split(), "erased"))


def test_erasure_rewrites_only_affected_partitions_and_is_idempotent(table, tmp_path):
    table.erase_dormant(_CUTOFF)
    files = list_data_files(tmp_path)
    replaced_folders = [Path(folder) for folder in table.replaced_folders()]
    assert _lines(table) == _EXPECTED_ROWS
    assert [folder.name.partition("=")[2][:7] for folder in replaced_folders] == [
        "2019-03",
        "2019-12",
        "__HIVE_",
    ]
    erased_counts = {
        month: count for month, count in collect_sorted(table.erased_rows()) if count
    }
    assert erased_counts == {None: 1, date(2019, 3, 1): 2, date(2019, 12, 1): 1}

    current_files = (
        file
        for file in files
        if file.suffix == ".parquet" and file.parent not in replaced_folders
    )
    values = {
        value
        for file in current_files
        for column in pq.ParquetFile(file).read()
        for value in column.to_pylist()
    }
    assert "ann" in values and not values & {"Ann", "twice", "eve", "unreadable"}

    table.erase_dormant(_CUTOFF)
    assert list_data_files(tmp_path) == files


def test_later_load_is_idempotent_and_keeps_its_payers_active(spark, table):
    for _ in range(2):
        table.add(
            source(
                spark, TENDER_COLUMNS, _COLUMNS, [("Ann", "back", "2020-06-01", "8")]
            ),
            "june",
        )
    table.erase_dormant(_CUTOFF)
    table.erase_dormant(date(2020, 6, 1))
    assert [
        (row[3], row[4]) for row in sorted(_lines(table), key=lambda row: row[3])
    ] == [(amount, amount in "1237") for amount in [*"12345578", "NaN"]]
