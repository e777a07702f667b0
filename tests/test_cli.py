"""End-to-end tests for the command-line interface."""

import pytest

from shelfledger.cli import main
from shelfledger.plans.stock.incremental_balance import read_balances
from shelfledger.reports import REPORTS
from shelfledger.sources.layouts import (
    GOODS_COLUMNS,
    STOCK_MOVE_COLUMNS,
    STUDENT_COLUMNS,
    TENDER_COLUMNS,
)
from tests.builders import read_csv_rows, list_data_files, write_csv_export
from tests.comparison import collect_sorted

pytestmark = pytest.mark.usefixtures("spark")


@pytest.fixture
def exports(tmp_path):
    """Create a directory with one small CSV export per source."""
    export_dir = tmp_path / "exports"
    moves = [
        ("east", "S1", "K1", "red", "20190101", "5"),
        ("east", "S1", "K1", "red", "20190108", "-2"),
    ]
    write_csv_export(
        export_dir / "goods" / "a.csv",
        GOODS_COLUMNS,
        "typeid color smalllei typecolorid",
        [("K1", "red", "tee", "K1-R")],
    )
    write_csv_export(
        export_dir / "stock_moves" / "a.csv",
        STOCK_MOVE_COLUMNS,
        "area stockid kuanid color selldate numbian",
        moves,
    )
    write_csv_export(
        export_dir / "tenders" / "a.csv",
        TENDER_COLUMNS,
        "tender_detail_amount",
        [("1.25",), ("2",)],
    )
    write_csv_export(
        export_dir / "students" / "a.csv", STUDENT_COLUMNS, "id birth", [("1", "1985")]
    )
    write_csv_export(
        export_dir / "landing" / "a.csv", STOCK_MOVE_COLUMNS, "area", [("east",)]
    )
    return export_dir


def run(*args) -> None:
    main([str(arg) for arg in args])


def test_nightly_writes_all_outputs(exports, tmp_path):
    run("nightly", exports, tmp_path / "out")
    results = {
        job_dir.name: [
            ",".join(row)
            for file in list_data_files(job_dir)
            for row in read_csv_rows(file)[1:]
        ]
        for job_dir in (tmp_path / "out").iterdir()
    }
    assert results == {
        "weekly_balance": ["east,tee,K1-R,1,5,5", "east,tee,K1-R,2,-2,3"],
        "tender_totals": [",,3.25"],
        "birth_cohorts": ["80后,1"],
        "line_count": ["2"],
    }


@pytest.fixture
def imported(exports, tmp_path):
    """Import the goods and stock movement exports and return the tables directory."""
    for table in ("goods", "stock_moves"):
        run("import", table, exports / table, tmp_path / "tables")
    return tmp_path / "tables"


def test_report_writes_result_table_or_export_files(spark, imported, tmp_path):
    run("report", "weekly_stock_balance", imported, "--output", tmp_path / "table")
    assert collect_sorted(
        spark.read.parquet(str(tmp_path / "table")).select("weekofyear", "sumsumstock")
    ) == [(1, 5), (2, 3)]
    run(
        "report",
        "sorted_weekly_change_export",
        imported,
        "--output",
        tmp_path / "listing",
    )
    assert [
        len(read_csv_rows(file)) for file in list_data_files(tmp_path / "listing")
    ] == [3]


def test_sql_files_can_query_upstream_results(imported, tmp_path, capsys):
    (tmp_path / "matched.sql").write_text(
        "SELECT numbian FROM stock_moves JOIN goods ON kuanid = typeid"
    )
    (tmp_path / "total.sql").write_text(
        "SELECT 1000 + sum(int(numbian)) AS total FROM matched"
    )
    run(
        "sql",
        "--tables",
        imported,
        tmp_path / "matched.sql",
        tmp_path / "total.sql",
        "--keep",
        "matched",
    )
    assert "1003" in capsys.readouterr().out


@pytest.mark.parametrize(("day", "on_hand"), [("2019-01-07", 5), ("2031-01-01", 3)])
def test_report_day_option_sets_as_of_date(spark, imported, tmp_path, day, on_hand):
    run(
        "report",
        "weeks_of_cover",
        imported,
        "--report-day",
        day,
        "--output",
        tmp_path / "cover",
    )
    assert collect_sorted(
        spark.read.parquet(str(tmp_path / "cover")).select("on_hand")
    ) == [(on_hand,)]


@pytest.mark.parametrize(
    "arguments",
    [
        "report tender_mix tables --report-day 2021-01-01",
        "sql a.sql --db-table a=b",
        "sql a.sql --csv a=b",
    ],
)
def test_rejects_inapplicable_options(arguments):
    with pytest.raises(SystemExit):
        run(*arguments.split())


def test_completed_export_is_not_rewritten(imported, tmp_path):
    for _ in range(2):
        run("export-changes", imported, tmp_path / "out")
    assert [
        file.parents[1].name for file in list_data_files(tmp_path / "out" / "regions")
    ] == ["run-1"]


def test_load_updates_target_table(spark, exports, tmp_path):
    run(
        "load",
        "stock-balances",
        exports / "stock_moves",
        tmp_path / "balances",
        "january",
    )
    assert collect_sorted(
        read_balances(spark, str(tmp_path / "balances")).select("balance")
    ) == [(3,), (5,)]


def test_erase_payers_prints_counts_and_directories_to_delete(tmp_path, capsys):
    # Dummy account IDs for testing.
    rows = [("gone", "2019-05-06"), ("here", "2020-05-06")]
    export_path = write_csv_export(
        tmp_path / "a.csv", TENDER_COLUMNS, "tender_openid sale_date", rows
    )
    run("load", "payment-months", export_path, tmp_path / "table", "history")
    run("erase-payers", tmp_path / "table", "2020-01-01")
    *counts, _, dir_to_delete = capsys.readouterr().out.splitlines()
    assert counts == ["2019-05-01: 1 erased", "2020-05-01: 0 erased"]
    assert dir_to_delete.endswith("month_start=2019-05-01")


def test_watch_without_interval_exits_after_processing_available_data(
    exports, tmp_path, capsys
):
    run("watch", "tender-totals", exports / "tenders", tmp_path / "job")
    assert "3.25" in capsys.readouterr().out


def test_reports_lists_one_report_per_line(capsys):
    run("reports")
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == sorted(
        REPORTS
    )
