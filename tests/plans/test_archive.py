"""Tests for the landing file archive, using synthetic files."""

from datetime import date, datetime

import pytest

from shelfledger.plans.intake.archive import ArchiveError, LandingArchive
from shelfledger.sources.layouts import LANDING_FILES_SCHEMA
from tests.builders import list_data_files, make_df
from tests.comparison import collect_sorted

_JANUARY_FILES = [
    (f"stock/{i:02d}.csv", datetime(2020, 1, 31, 23, 59, 59, i), "x" * 100)
    for i in range(60)
]
_MARCH_FILES = [
    ("a.txt", datetime(2020, 3, 8, 2, 30), "﻿ 华东\r\n\r"),
    ("empty.txt", datetime(2020, 3, 1), ""),
]


@pytest.fixture
def archive(spark, tmp_path) -> LandingArchive:
    landing_archive = LandingArchive(spark, str(tmp_path))
    landing_archive.add(
        make_df(spark, LANDING_FILES_SCHEMA, _JANUARY_FILES), pack_bytes=2_500
    )
    return landing_archive


def test_add_is_incremental_and_restore_prunes_partitions(
    spark, archive, tmp_path, capsys
):
    january_mtimes = {
        file: file.stat().st_mtime_ns for file in list_data_files(tmp_path / "packs")
    }
    for _ in range(2):
        archive.add(make_df(spark, LANDING_FILES_SCHEMA, _JANUARY_FILES + _MARCH_FILES))
    assert (len(january_mtimes), len(list_data_files(tmp_path / "packs"))) == (3, 4)
    assert all(
        file.stat().st_mtime_ns == mtime for file, mtime in january_mtimes.items()
    )

    march_df = archive.restore(date(2020, 3, 15))
    assert collect_sorted(march_df) == [
        (key, timestamp, date(2020, 3, 1), body.encode())
        for key, timestamp, body in _MARCH_FILES
    ]
    march_df.explain()
    assert "PartitionFilters: []" not in capsys.readouterr().out


def test_verify_detects_duplicate_pack_file(archive, tmp_path):
    pack_file = list_data_files(tmp_path / "packs")[0]
    pack_file.with_name("copy.parquet").write_bytes(pack_file.read_bytes())
    with pytest.raises(ArchiveError, match="stock/"):
        archive.verify()
