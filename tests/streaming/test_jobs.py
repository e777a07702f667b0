"""Tests for the streaming jobs against hand-computed results.

Each job is stopped and restarted between micro-batches. It also crashes once after writing the last batch but before
Spark commits it to the checkpoint, so that batch is replayed.
"""

from collections.abc import Callable
from datetime import datetime

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame

from shelfledger.session import session_settings
from shelfledger.sources.layouts import (
    GOODS_COLUMNS,
    STOCK_MOVE_COLUMNS,
    TENDER_COLUMNS,
)
from shelfledger.streaming.arrivals import read_csv_stream, read_landing_stream
from shelfledger.streaming.job import StreamJob
from shelfledger.streaming.refunds import RefundMatchingJob
from shelfledger.streaming.stock import StockUploadsJob, WeeklyBalancesJob
from shelfledger.streaming.takings import CorrectedTakingsJob, TenderTotalsJob
from shelfledger.streaming.traffic import StoreTrafficJob
from shelfledger.streaming.visits import PayerVisitsJob
from tests.builders import write_csv_export, source
from tests.comparison import collect_sorted


def crash_and_resume(job: StreamJob, stream_df: DataFrame) -> list[tuple]:
    original_apply = job.apply

    def apply_and_crash(batch_df: DataFrame, load_id: str) -> None:
        original_apply(batch_df, load_id)
        raise OSError("the power failed")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        StreamingQueryException, match="power failed"
    ):
        patch.setattr(job, "apply", apply_and_crash)
        job.catch_up(stream_df)
    return collect_sorted(job.catch_up(stream_df))


@pytest.fixture
def folder(tmp_path) -> str:
    return str(tmp_path / "job")


@pytest.fixture
def feed(spark, tmp_path) -> Callable[..., tuple[list[tuple], list[tuple]]]:
    """Provide a helper that streams two CSV exports in sequence and returns the job's result after each."""

    def run(
        job: StreamJob,
        columns: str,
        first_batch: list[tuple],
        second_batch: list[tuple],
        layout=TENDER_COLUMNS,
    ):
        write_csv_export(tmp_path / "inbox" / "early.csv", layout, columns, first_batch)
        stream_df = read_csv_stream(spark, str(tmp_path / "inbox"), layout)
        intermediate = collect_sorted(job.catch_up(stream_df))
        write_csv_export(tmp_path / "inbox" / "late.csv", layout, columns, second_batch)
        return intermediate, crash_and_resume(job, stream_df)

    return run


def make_timestamp(time_str: str, date_str: str = "2020-03-08") -> datetime:
    return datetime.fromisoformat(f"{date_str} {time_str}")


def test_tender_totals_count_each_row_exactly_once(spark, folder, feed):
    columns = "sale_date store_code tender_detail_amount"
    first_batch = [
        ("d1", "S1", "1.10"),
        ("d1", "S1", "1.10"),
        ("d2", None, "NaN"),
        ("d3", "S1", "4"),
    ]
    second_batch = [("d1", "S1", "-0.2"), ("d2", "", "x"), ("d0", "S1", "3")]
    intermediate, final = feed(
        TenderTotalsJob(spark, folder), columns, first_batch, second_batch
    )
    assert intermediate == [
        ("d1", "S1", 2.2, 2),
        ("d2", None, None, 1),
        ("d3", "S1", 4, 1),
    ]
    assert final == [
        ("d0", "S1", 3, 1),
        ("d1", "S1", 2, 3),
        ("d2", None, None, 2),
        ("d3", "S1", 4, 1),
    ]


def test_running_job_result_is_readable_between_batches(spark, folder, tmp_path):
    input_dir = tmp_path / "inbox"
    job = TenderTotalsJob(spark, folder, state_partitions=2)
    input_dir.mkdir()
    query = job.start(
        read_csv_stream(spark, str(input_dir), TENDER_COLUMNS), every="100 milliseconds"
    )
    try:
        for count in (1, 2):
            write_csv_export(
                tmp_path / "upload", TENDER_COLUMNS, "tender_detail_amount", [("5",)]
            )
            (tmp_path / "upload").rename(input_dir / f"{count}.csv")
            # The first call can return after a directory listing that started before the file arrived.
            query.processAllAvailable()
            query.processAllAvailable()
            assert collect_sorted(job.result()) == [(None, None, 5 * count, count)]
        assert query.lastProgress.stateOperators[0].numShufflePartitions == 2
    finally:
        query.stop()


def test_correction_retracts_previous_version(spark, folder, feed):
    columns = "id modified_time store_code tender_detail_amount"
    first_batch = [
        ("1", "t1", "S1", "10"),
        ("2", "t5", "S2", "20"),
        ("3", "t1", "S3", "5"),
        (None, "t1", "S2", "99"),
    ]
    second_batch = [
        ("1", "t2", "S2", "11"),
        ("1", "t2", "S2", "11"),
        ("2", "t4", "S4", "7"),
        ("3", "t2", "S3", "void"),
    ]
    intermediate, final = feed(
        CorrectedTakingsJob(spark, folder), columns, first_batch, second_batch
    )
    assert intermediate == [
        (None, "S1", 1, 10),
        (None, "S2", 1, 20),
        (None, "S3", 1, 5),
    ]
    assert final == [(None, "S2", 2, 31), (None, "S3", 1, None)]


def test_late_movement_updates_subsequent_weekly_balances(spark, folder, feed):
    goods_df = source(
        spark,
        GOODS_COLUMNS,
        "typeid color typecolorid smalllei",
        [("K1", "red", "K1-R", "")] * 2,
    )
    columns = "kuanid color selldate numbian"
    first_batch = [("K1", "red", "20190108", "x"), ("K1", "red", "20190122", "5")]
    second_batch = [
        ("K1", "red", "20200115", "-1"),
        ("K1", "red", "20200122", "1"),
        ("K9", "red", "20200115", "9"),
    ]
    results = feed(
        WeeklyBalancesJob(spark, folder, goods_df),
        columns,
        first_batch,
        second_batch,
        STOCK_MOVE_COLUMNS,
    )
    series_key = (None, None, "K1-R")
    assert results == (
        [(*series_key, 2, None, None), (*series_key, 4, 10, 10)],
        [
            (*series_key, 2, None, None),
            (*series_key, 3, -2, -2),
            (*series_key, 4, 12, 10),
        ],
    )


def test_each_checkout_counts_in_four_sliding_windows(spark, folder, feed):
    def make_row(order_id: str, sale_time: str, order_type: str = "sale") -> tuple:
        return "S1", order_id, order_type, "2020-03-08", sale_time

    columns = "store_code order_unique_id order_type sale_date sale_time"
    first_batch = [make_row("A", "02:15:00")] * 2
    second_batch = [
        make_row("A", "02:15:00"),
        make_row("B", "02:14:59"),
        make_row("C", "02:00:00", "void"),
    ]
    _, final = feed(StoreTrafficJob(spark, folder), columns, first_batch, second_batch)
    expected_counts = {"01:15": 1, "01:30": 2, "01:45": 2, "02:00": 2, "02:15": 1}
    assert final == [
        ("S1", make_timestamp(window_start), count)
        for window_start, count in expected_counts.items()
    ]


def test_late_event_merges_two_visits(spark, folder, feed):
    def make_rows(*orders: tuple) -> list[tuple]:
        return [
            ("S1", "P", "2020-03-08", sale_time, order_id)
            for sale_time, order_id in orders
        ]

    columns = "store_code tender_openid sale_date sale_time order_unique_id"
    first_batch = make_rows(
        ("01:40:00", "A"), ("02:30:00", "B"), ("03:00:00", "B"), ("09:00:00", None)
    )
    second_batch = make_rows(("02:05:00", "A"), ("08:45:00", None), ("03:00:00", "B"))
    intermediate, final = feed(
        PayerVisitsJob(spark, folder), columns, first_batch, second_batch
    )
    assert len(intermediate) == 4
    expected_visits = [
        ("01:40", "02:30", 2),
        ("03:00", "03:00", 1),
        ("08:45", "09:00", 0),
    ]
    assert final == [
        ("S1", "P", make_timestamp(start), make_timestamp(end), order_count)
        for start, end, order_count in expected_visits
    ]


def test_visit_can_extend_across_week_boundary(spark, folder, feed):
    columns = "store_code tender_openid order_unique_id sale_date sale_time"
    sunday, monday = "2020-03-08", "2020-03-09"
    first_batch = [
        *(("S1", payer, "A", sunday, "23:50:00") for payer in "PQ"),
        ("S1", "Q", "C", monday, "00:10:00"),
    ]
    second_batch = [
        ("S1", "P", "D", monday, "00:05:00"),
        ("S1", "Q", "E", sunday, "23:25:00"),
    ]
    assert feed(PayerVisitsJob(spark, folder), columns, first_batch, second_batch)[
        1
    ] == [
        ("S1", "P", make_timestamp("23:50"), make_timestamp("00:05", monday), 2),
        ("S1", "Q", make_timestamp("23:25"), make_timestamp("00:10", monday), 3),
    ]


def test_column_count_mismatch_fails_stream_until_file_is_fixed(
    spark, folder, tmp_path
):
    input_dir = tmp_path / "inbox"
    job = TenderTotalsJob(spark, folder)
    write_csv_export(
        input_dir / "day" / "good.csv",
        TENDER_COLUMNS,
        "tender_detail_amount",
        [("1",)] * 3_000,
    )
    with (input_dir / "day" / "good.csv").open("a") as file:
        file.write("a,short,row\n")
    write_csv_export(
        input_dir / "odd.csv", TENDER_COLUMNS[1:], "tender_detail_amount", [("5",)]
    )
    stream_df = read_csv_stream(spark, str(input_dir), TENDER_COLUMNS)
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "32k"}):
        with pytest.raises(
            StreamingQueryException, match="odd.csv should have 25 columns"
        ):
            job.catch_up(stream_df)
        assert job.result().isEmpty()
        write_csv_export(
            input_dir / "odd.csv", TENDER_COLUMNS, "tender_detail_amount", [("5",)]
        )
        assert collect_sorted(job.catch_up(stream_df)) == [(None, None, 3_005, 3_002)]


def test_refund_matches_sale_regardless_of_arrival_order(spark, folder, feed):
    columns = "order_id order_unique_id order_type sale_date sale_time"
    first_batch = [
        ("1", "sold", "sale", "2020-03-01", "12:00:00"),
        ("2", "returned at once", "refund", "2020-03-08", "02:30:00"),
    ]
    second_batch = [
        *first_batch,
        ("1", "just in time", "refund", "2020-03-31", "12:00:00"),
        ("1", "too late", "refund", "2020-03-31", "12:00:01"),
        ("1", "too early", "refund", "2020-03-01", "11:59:59"),
        ("2", "sold", "sale", "2020-03-08", "02:30:00"),
    ]
    job = RefundMatchingJob(spark, folder)
    intermediate, final = feed(job, columns, first_batch, second_batch * 2)
    assert job.remembered_orders().count() == len(second_batch)
    assert intermediate == []
    assert final == [
        (
            "1",
            "sold",
            make_timestamp("12:00", "2020-03-01"),
            "just in time",
            make_timestamp("12:00", "2020-03-31"),
            30 * 86_400,
        ),
        (
            "2",
            "sold",
            make_timestamp("02:30"),
            "returned at once",
            make_timestamp("02:30"),
            0,
        ),
    ]


def test_resent_uploads_are_deduplicated(spark, folder, tmp_path):
    input_dir = tmp_path / "inbox"
    job = StockUploadsJob(spark, folder)
    input_dir.mkdir()
    upload = "a,b,c,d,e,f,g,h,i,j\r\n,S1,,,K1,red,,5\r\n,S1,,,K1,red,,-1\r\n"
    for name, body in {
        "1.csv": upload,
        "2.csv": upload,
        "narrow.csv": "a,b\n1,2",
        "log.txt": upload + " ",
    }.items():
        (input_dir / name).write_bytes(body.encode())
    stream_df = read_landing_stream(spark, str(input_dir))
    assert collect_sorted(job.catch_up(stream_df)) == [("S1", "K1", "red", 2, 4)]

    for name, body in {"3.csv": upload, "4.csv": upload.replace("5", "x")}.items():
        (input_dir / name).write_bytes(body.encode())
    assert crash_and_resume(job, stream_df) == [("S1", "K1", "red", 4, 3)]
    expected_skipped = [
        ("2.csv", 10, "copy"),
        ("3.csv", 10, "copy"),
        ("narrow.csv", 2, "wrong_width"),
    ]
    assert collect_sorted(job.skipped_files()) == expected_skipped
