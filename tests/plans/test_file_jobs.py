"""Tests for jobs that read files and write to files or the console, with hand-computed expected results."""

import pytest

from shelfledger.plans.intake.line_count import report_line_count
from shelfledger.plans.stock.deliveries import export_weekly_balance
from shelfledger.sources.layouts import (
    GOODS_COLUMNS,
    STOCK_MOVE_COLUMNS,
    STUDENT_COLUMNS,
    TENDER_COLUMNS,
)
from tests.builders import list_data_files, write_csv_export
from tests.comparison import collect_sorted

_GOODS = [
    ("K1-R", "K1", "tee", "red"),
    ("K1-B", "K1", "tee", "blue"),
    ("K2-R", "K2", "coat", "red"),
    ("K2-R", "K2", "coat", "red"),
    ("K3-R", "K3", "hat", "red"),
]
_HEADER = "area,smallLei,typeColorId,weekofyear,sumstock,sumsumstock"


@pytest.fixture
def deliver(spark, tmp_path):
    """Provide a function that runs the weekly balance export on movements and returns each output file's lines."""

    def run_export(movements: list[tuple]) -> list[list[str]]:
        goods_path = write_csv_export(
            tmp_path / "goods.csv",
            GOODS_COLUMNS,
            "typecolorid typeid smalllei color",
            _GOODS,
        )
        moves_path = write_csv_export(
            tmp_path / "moves.csv",
            STOCK_MOVE_COLUMNS,
            "area selldate kuanid color numbian",
            movements,
        )
        export_weekly_balance(spark, goods_path, moves_path, str(tmp_path / "out"))
        return sorted(
            file.read_text().splitlines() for file in list_data_files(tmp_path / "out")
        )

    return run_export


def test_exports_weekly_balances_per_region(deliver):
    movements = [
        ("east", "20191230", "K1", "red", "100"),
        ("east", "20190304", "K1", "red", "3.7"),
        ("east", "20190101", "K1", "red", "10"),
        ("east", "20190106", "K1", "red", "-3"),
        ("east", "20190107", "K1", "red", "5"),
        ("east", "20190101", "K1", "blue", "4"),
        ("east", "20190102", "K1", "blue", "abc"),
        ("east", "20190101", "K1", None, "9"),
        ("west", "20190108", "K2", "red", "6"),
        ("west", "20190108", "K1", "red", "-2"),
        ("north", "20190101", "K1", "green", "9"),
    ]
    assert deliver(movements) == [
        [
            _HEADER,
            "east,tee,K1-B,1,4,4",
            "east,tee,K1-R,1,107,107",
            "east,tee,K1-R,2,5,112",
            "east,tee,K1-R,10,3,115",
        ],
        [_HEADER, "west,coat,K2-R,2,12,12", "west,tee,K1-R,2,-2,-2"],
    ]
    with pytest.raises(FileExistsError):
        deliver(movements)


def test_export_keeps_rows_with_invalid_date_or_quantity_or_null_region(deliver):
    movements = [
        ("west", "bad", "K1", "red", "7"),
        ("west", "20190108", "K1", "red", "-2"),
        ("west", "20190115", "K1", "red", "abc"),
        (None, "20190101", "K1", "red", "1"),
    ]
    assert deliver(movements) == [
        [_HEADER, ",tee,K1-R,1,1,1"],
        [_HEADER, "west,tee,K1-R,,7,7", "west,tee,K1-R,2,-2,5", "west,tee,K1-R,3,,5"],
    ]


@pytest.mark.parametrize(
    ("body", "lines"),
    [
        ("a\n\nb\n", 3),
        ("a\r\nb", 2),
        ("a\r\rb\r", 3),
        ("", 0),
        ("\ufeff", 0),
        ("\ufeff\n", 1),
        ('"a\x0b\x85\nb"', 2),
    ],
)
def test_line_count(spark, tmp_path, capsys, body, lines):
    for name in ("one.txt", "below/two.csv"):
        (tmp_path / name).parent.mkdir(exist_ok=True)
        (tmp_path / name).write_bytes(body.encode())
    assert collect_sorted(report_line_count(spark, str(tmp_path))) == [(2 * lines,)]
    assert f" {2 * lines}|" in capsys.readouterr().out
