"""Directory trees with many small files are listed on the executors and read with multiple files per task."""

import uuid
from collections.abc import Callable

import pytest

from shelfledger.plans.intake.line_count import report_line_count
from shelfledger.session import session_settings
from shelfledger.sources.folders import Folder
from shelfledger.sources.text_files import read_lines

_NUM_FOLDERS = 40
_FILES = 5 * _NUM_FOLDERS


@pytest.fixture
def uploads(tmp_path):
    for i in range(_FILES):
        file = tmp_path / f"day{i % _NUM_FOLDERS}" / f"{i}.csv"
        file.parent.mkdir(exist_ok=True)
        file.write_text("word\none\n")
    return tmp_path


@pytest.fixture
def bucket(spark, uploads):
    """Mount the uploads directory under a fake s3a:// URI."""
    bucket_name = f"b{uuid.uuid4().hex}"
    mount_conf = {
        "fs.s3a.impl": "org.apache.hadoop.fs.viewfs.ViewFileSystemOverloadScheme",
        f"fs.viewfs.mounttable.{bucket_name}.linkFallback": uploads.parent.as_uri(),
    }
    with session_settings(spark, mount_conf):
        yield f"s3a://{bucket_name}/{uploads.name}"


def _count_completed_tasks(spark, action: Callable[[], object]) -> int:
    tracker = spark.sparkContext.statusTracker()

    def get_job_ids() -> set[int]:
        spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
        return set(tracker.getJobIdsForGroup())

    previous_job_ids = get_job_ids()
    action()
    stages = [
        tracker.getStageInfo(stage_id)
        for job_id in get_job_ids() - previous_job_ids
        for stage_id in tracker.getJobInfo(job_id).stageIds
    ]
    return sum(stage.numCompletedTasks for stage in stages if stage)


def test_line_count_packs_small_files_into_few_tasks(spark, bucket):
    listing_tasks = _count_completed_tasks(spark, lambda: read_lines(spark, bucket))
    with session_settings(
        spark,
        {
            "spark.sql.files.maxPartitionBytes": "16m",
            "spark.sql.files.minPartitionNum": "1",
        },
    ):
        counting_tasks = (
            _count_completed_tasks(spark, lambda: report_line_count(spark, bucket))
            - listing_tasks
        )
    assert spark.table("text_line_count").first().line_count == 2 * _FILES
    assert counting_tasks < _FILES / 20


def test_hidden_file_listing_fetches_only_hidden_files(
    spark, uploads, bucket, monkeypatch
):
    (uploads / "day0" / "late [1]" / "again").mkdir(parents=True)
    (uploads / "day0" / "late [1]" / "again" / "_a.csv").write_text("word")
    original_matching = Folder._matching
    fetched_files = []

    def matching_spy(folder: Folder, pattern: str):
        entries = original_matching(folder, pattern)
        fetched_files.extend(
            entry.getPath().getName() for entry in entries if entry.isFile()
        )
        return entries

    monkeypatch.setattr(Folder, "_matching", matching_spy)
    assert list(Folder(spark, bucket).hidden_files()) == [
        f"{bucket}/day0/late%20%5B1%5D/again/_a.csv"
    ]
    assert fetched_files == ["_a.csv"]
