"""Tests for text file sources, object store settings and the shared checkpoint directory."""

import gzip
import os
from datetime import datetime
from types import SimpleNamespace

import pytest

from shelfledger.sources import scratch
from shelfledger.sources.folders import Folder
from shelfledger.sources.object_store import ObjectStoreConfig, configure_object_store
from shelfledger.sources.text_files import (
    HiddenFileError,
    find_first_line,
    read_landing_folder,
    read_lines,
)
from tests.comparison import collect_sorted

# Dummy endpoint and credentials for testing.
_STORE = ObjectStoreConfig("http://store.invalid:9000", "made-up-key", "made-up-secret")


def test_landing_files_preserve_key_mtime_and_body(spark, tmp_path):
    file = tmp_path / "in box" / "stock" / "a+b 100%.csv"
    file.parent.mkdir(parents=True)
    file.write_bytes(b"one\r\ntwo")
    os.utime(file, (0, 86_400))
    actual = collect_sorted(read_landing_folder(spark, str(tmp_path / "in box")))
    assert actual == [("stock/a+b 100%.csv", datetime(1970, 1, 2), "one\r\ntwo")]


def test_landing_folder_includes_empty_uploads(spark, tmp_path):
    (tmp_path / "stock").mkdir()
    for name in ("stock/a b.csv", "_SUCCESS"):
        (tmp_path / name).touch()
        os.utime(tmp_path / name, (0, 86_400))
    assert collect_sorted(read_landing_folder(spark, str(tmp_path))) == [
        ("stock/a b.csv", datetime(1970, 1, 2), "")
    ]
    (tmp_path / "stock" / "_b.csv").write_text("data")
    with pytest.raises(HiddenFileError, match="_b.csv"):
        read_landing_folder(spark, str(tmp_path))


def test_read_lines_includes_hidden_files(spark, tmp_path):
    for name in (
        "a.txt",
        "_b.txt",
        ".c.txt",
        "day/_d e",
        "_old/day/f.txt",
        "_old/.g.txt",
    ):
        (tmp_path / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / name).write_text("one\ntwo")
    (tmp_path / ".h.gz").write_bytes(gzip.compress(b"one\ntwo"))
    spark.range(0).selectExpr("'none'").write.text(str(tmp_path / "written"))
    assert (
        collect_sorted(read_lines(spark, str(tmp_path)))
        == [("one",)] * 7 + [("two",)] * 7
    )
    assert collect_sorted(read_lines(spark, str(tmp_path / "_b.txt"))) == [
        ("one",),
        ("two",),
    ]


def test_find_first_line_checks_only_first_non_blank_line(spark, tmp_path):
    (tmp_path / "a b.csv").write_text(
        "\ufeff \r\n\r 华东 \r" + "more\n" * 500_000, encoding="utf-8"
    )
    (tmp_path / "c.csv.gz").write_bytes(gzip.compress(b"packed"))
    (tmp_path / "d.csv").write_text("one\u2028line\x85", encoding="utf-8")
    (tmp_path / "blank.csv").write_text("\n \n")
    # This file is deliberately truncated: reading it to EOF would fail.
    (tmp_path / "e.csv.gz").write_bytes(
        gzip.compress(b"start\n" + os.urandom(2**20).hex("\n").encode())[:-100]
    )
    expected = {
        "a%20b.csv": "华东",
        "c.csv.gz": "packed",
        "d.csv": "one\u2028line\x85",
        "e.csv.gz": "start",
    }
    for name, text in expected.items():
        assert find_first_line(
            spark, str(tmp_path), lambda line, text=text: line == text
        ).file.endswith(name)
    assert (
        find_first_line(
            spark, str(tmp_path), lambda line: ~line.isin(*expected.values())
        )
        is None
    )


def test_object_store_settings_propagate_to_hadoop_conf(spark):
    session = spark.newSession()
    configure_object_store(session, _STORE)
    hadoop_conf = session._jsparkSession.sessionState().newHadoopConf()
    conf_keys = [
        "endpoint",
        "access.key",
        "secret.key",
        "path.style.access",
        "connection.ssl.enabled",
    ]
    assert [hadoop_conf.get(f"fs.s3a.{key}") for key in conf_keys] == [
        "http://store.invalid:9000",
        "made-up-key",
        "made-up-secret",
        "true",
        "false",
    ]


def test_object_store_settings_can_be_scoped_to_bucket():
    settings = ObjectStoreConfig("https://store.invalid", bucket="sales").settings()
    assert all(
        key.startswith("fs.s3a.bucket.sales.") and not key.endswith(".key")
        for key in settings
    )


def test_credentials_require_both_keys_and_are_hidden_from_repr():
    assert "made-up" not in repr(_STORE)
    with pytest.raises(ValueError, match="both"):
        ObjectStoreConfig(_STORE.endpoint, access_key=_STORE.access_key)


def test_materialize_writes_to_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get(scratch.CHECKPOINT_SETTING)
    assert checkpoint_dir in scratch.get_checkpoint_dir(spark)
    assert all(
        checkpoint_dir in file
        for file in scratch.materialize(spark.range(3)).inputFiles()
    )


@pytest.mark.parametrize("master", ["yarn", "spark://master.invalid:7077"])
def test_cluster_requires_explicit_checkpoint_dir(master):
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match=scratch.CHECKPOINT_SETTING):
        scratch.get_checkpoint_dir(cluster_session)


def test_temporary_table_cleans_up_only_its_own_files(spark):
    checkpoint_dir = Folder(spark, scratch.get_checkpoint_dir(spark))
    materialized_df = scratch.materialize(spark.range(3))
    with scratch.temporary_table(materialized_df) as temp_df:
        assert temp_df.count() == 3
    assert not [name for name in checkpoint_dir.names() if name.startswith("temporary")]
    assert materialized_df.count() == 3
