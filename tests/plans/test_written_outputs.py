"""Tests for the files and partitions written by load and export jobs, beyond the rows they return."""

from datetime import datetime

import pytest
from pyspark.errors import AnalysisException

from shelfledger.plans.intake.uploads import ingest_uploads
from shelfledger.plans.intake.validation import load_typed_tenders, quarantine_movements
from shelfledger.plans.payments.store_delivery import deliver_to_stores
from shelfledger.plans.stock import enriched_movements, resumable_export
from shelfledger.plans.stock.deliveries import export_change_listing
from shelfledger.session import session_settings
from shelfledger.sources.folders import Folder
from shelfledger.sources.layouts import LANDING_FILES_SCHEMA, TENDER_COLUMNS
from shelfledger.sources.tables import read_table
from tests.builders import read_csv_rows, list_data_files, make_df, source
from tests.comparison import collect_sorted


@pytest.fixture
def goods(spark, variant_dirs):
    return read_table(spark, variant_dirs["awkward"], "goods")


@pytest.fixture
def moves(spark, variant_dirs):
    return read_table(spark, variant_dirs["awkward"], "stock_moves")


def test_change_listing_is_globally_sorted_across_files(spark, goods, moves, tmp_path):
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        listing = export_change_listing(goods, moves, str(tmp_path / "out"))
    file_contents = [read_csv_rows(file) for file in list_data_files(tmp_path / "out")]
    assert len(file_contents) > 1
    assert all(rows[0] == listing.columns for rows in file_contents)
    assert [int(row[0]) for rows in file_contents for row in rows[1:]] == list(
        range(1, listing.count() + 1)
    )
    with pytest.raises(FileExistsError):
        export_change_listing(goods, moves, str(tmp_path / "out"))


def test_read_area_uses_partition_pruning(spark, goods, moves, tmp_path, capsys):
    path = str(tmp_path / "enriched")
    all_rows = collect_sorted(
        enriched_movements.write_partitioned_by_area(
            enriched_movements.enrich_movements(goods, moves), path
        )
    )
    for area in (None, "", "东一区"):
        area_df = enriched_movements.read_area(spark, path, area)
        assert (
            collect_sorted(area_df) == [row for row in all_rows if row[0] == area] != []
        )
        area_df.explain()
        assert "PartitionFilters: []" not in capsys.readouterr().out


def test_union_of_clean_and_quarantined_movements_equals_input(goods, moves, tmp_path):
    clean_df, quarantine_df = quarantine_movements(
        goods, moves, str(tmp_path / "checked")
    )
    assert collect_sorted(
        clean_df.unionByName(quarantine_df.drop("problem"))
    ) == collect_sorted(moves)
    assert {file.parent.name for file in list_data_files(tmp_path)} == {
        "table=clean",
        "table=quarantine",
    }


def test_invalid_payment_lines_are_quarantined_unchanged(spark, tmp_path):
    columns = "id store_code sale_date sale_time tender_detail_amount"
    invalid_rows = [
        ("1", "s1", "2019-02-30", "10:00:00", "1", "bad_date"),
        ("2", "s1", "2019/2/3", "24:00:00", "1", "bad_time"),
        ("3", "s1", "20190203", "10:00:00", "NaN", "bad_amount"),
        ("4", "  ", "20190203", "10:00:00", "1", "missing_store"),
    ]
    valid_rows = [
        ("5", " s1", "2019/2/3", "10:00:00", "1"),
        ("6", "S1", "20200101", "00:00:00", "2"),
    ]
    tenders = source(
        spark, TENDER_COLUMNS, columns, [row[:-1] for row in invalid_rows] + valid_rows
    )
    typed_df, quarantine_df = load_typed_tenders(tenders, str(tmp_path / "out"))
    assert (
        collect_sorted(quarantine_df.select(*columns.split(), "problem"))
        == invalid_rows
    )
    normalized_rows = [("S1", datetime(2019, 2, 3, 10)), ("S1", datetime(2020, 1, 1))]
    assert collect_sorted(typed_df.select("store_code", "sold_at")) == normalized_rows
    partitions = {
        file.parent.name for file in list_data_files(tmp_path / "out" / "table=typed")
    }
    assert partitions == {"sale_month=2019-02", "sale_month=2020-01"}


def test_rejected_uploads_are_listed_with_column_count(spark, tmp_path):
    bodies = {
        "good.csv": "," * 9 + "\neast",
        "narrow.csv": "a,b\n1,2",
        "empty.csv": "",
        "log.txt": "started",
    }
    files_df = make_df(
        spark,
        LANDING_FILES_SCHEMA,
        ((key, datetime(2020, 1, 1), body) for key, body in bodies.items()),
    )
    movements_df, rejected_df = ingest_uploads(files_df, str(tmp_path / "out"))
    assert collect_sorted(movements_df.select("file_key", "line_no", "area")) == [
        ("good.csv", 2, "east")
    ]
    assert collect_sorted(rejected_df) == [("empty.csv", None), ("narrow.csv", 2)]


@pytest.mark.parametrize(
    ("load", "table"),
    [(ingest_uploads, "landing_files"), (load_typed_tenders, "tenders")],
)
def test_load_with_two_outputs_scans_input_once(
    spark, variant_dirs, tmp_path, load, table
):
    df = read_table(spark, variant_dirs["awkward"], table)
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    assert all(
        collect_sorted(output)
        for output in load(df.mapInArrow(count_rows, df.schema), str(tmp_path / "out"))
    )
    assert rows_read.value == df.count()


def test_store_codes_differing_by_case_or_whitespace_get_separate_files(
    spark, tmp_path
):
    tenders = source(
        spark,
        TENDER_COLUMNS,
        "store_code",
        [("S1",), ("S1",), ("s1",), ("S1 ",), ("",), (None,)],
    )
    totals = deliver_to_stores(tenders, str(tmp_path / "out"))
    assert collect_sorted(totals) == [
        (None, 1, 2, 50, 0),
        ("S1", 1, 2, 48, 4),
        ("S1 ", 1, 1, 24, 3),
        ("s1", 1, 1, 24, 2),
    ]
    assert [read_csv_rows(file)[0] for file in list_data_files(tmp_path / "out")] == [
        list(TENDER_COLUMNS)
    ] * 4
    with pytest.raises(AnalysisException, match="already exists"):
        deliver_to_stores(tenders, str(tmp_path / "out"))


def test_export_resumes_after_crash_without_rewriting_completed_files(
    spark, tmp_path, monkeypatch
):
    schema = "area string, smalllei string, typecolorid string, weekofyear int, sumstock bigint"
    df = make_df(
        spark,
        schema,
        [
            (area, "tee", "K1", week, week)
            for area in (None, "a/b", "z")
            for week in (10, 2)
        ],
    )
    output_dir = tmp_path / "out"
    original_publish = Folder.publish

    def publish_and_crash(*args):
        original_publish(*args)
        raise OSError("the connection broke")

    with monkeypatch.context() as patch, pytest.raises(OSError, match="broke"):
        patch.setattr(Folder, "publish", publish_and_crash)
        resumable_export.export_pending_regions(df, str(output_dir), stop_after=1)
    (completed_file,) = list_data_files(output_dir / "regions")
    original_mtime = completed_file.stat().st_mtime_ns
    assert not (output_dir / resumable_export.COMPLETE_MARKER).exists()

    for _ in range(2):
        manifest = resumable_export.export_pending_regions(df, str(output_dir))
        assert collect_sorted(manifest) == [
            (None, 1, 2, 12),
            ("a/b", 2, 2, 12),
            ("z", 2, 2, 12),
        ]
    assert completed_file.stat().st_mtime_ns == original_mtime
    assert (output_dir / resumable_export.COMPLETE_MARKER).exists()
    weeks = [
        [row[3] for row in read_csv_rows(file)]
        for file in list_data_files(output_dir / "regions")
    ]
    assert weeks == [["weekofyear", "2", "10"]] * 3
