"""Tests that applying a small batch scans only a fraction of a large stored table."""

from collections.abc import Callable
from contextlib import suppress

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from shelfledger.plans.stock.incremental_balance import load_movements
from shelfledger.session import session_settings
from shelfledger.streaming.job import StreamJob
from shelfledger.streaming.refunds import RefundMatchingJob
from shelfledger.streaming.stock import WeeklyBalancesJob
from shelfledger.streaming.visits import PayerVisitsJob

_NUM_STORED_ROWS = 100_000
# Scale Parquet row groups down so their size relative to the test tables matches production.
_SMALL_ROW_GROUPS = {"parquet.block.size": "16384"}


def _generate_string_df(spark, count: int, **column_exprs: str) -> DataFrame:
    return spark.range(count).select(
        [expr(sql).cast("string").alias(name) for name, sql in column_exprs.items()]
    )


def _generate_moves(spark, count: int) -> DataFrame:
    style_expr = f"id * 7919 % {_NUM_STORED_ROWS}"
    return _generate_string_df(
        spark,
        count,
        area="'east'",
        kuanid=style_expr,
        color="'red'",
        selldate="20200101",
        numbian="1",
    )


def _generate_tenders(spark, count: int) -> DataFrame:
    key_exprs = dict.fromkeys(["tender_openid", "order_id", "order_unique_id"], "id")
    date_expr = "DATE '2000-01-01' + int(id % 7000)"
    return _generate_string_df(
        spark,
        count,
        **key_exprs,
        store_code="'S1'",
        order_type="'sale'",
        sale_date=date_expr,
        sale_time="'12:00:00'",
    )


def _count_rows_read_by_small_batch(
    spark, generate_df: Callable, apply_batch: Callable[[DataFrame, str], None]
) -> int:
    def count_input_records() -> int:
        context = spark.sparkContext._jsc.sc()
        context.listenerBus().waitUntilEmpty()
        tracker = spark.sparkContext.statusTracker()
        status_store = context.statusStore()
        job_ids = tracker.getJobIdsForGroup(job_group)
        stages = []
        for stage_id in {
            stage_id
            for job_id in job_ids
            for stage_id in tracker.getJobInfo(job_id).stageIds
        }:
            # A long-running session evicts skipped stages first. They read no input, but every task that ran must be counted.
            with suppress(Py4JJavaError):
                stages.append(status_store.lastStageAttempt(stage_id))
        completed_tasks = sum(
            status_store.job(job_id).numCompletedTasks() for job_id in job_ids
        )
        assert sum(stage.numCompleteTasks() for stage in stages) == completed_tasks
        return sum(stage.inputRecords() for stage in stages)

    with session_settings(spark, _SMALL_ROW_GROUPS):
        apply_batch(generate_df(spark, _NUM_STORED_ROWS), "history")
    job_group = f"small batch of {apply_batch}"
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        apply_batch(generate_df(spark, 5), "small")
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    return count_input_records()


def _make_batch_handler(job: StreamJob) -> Callable[[DataFrame, str], None]:
    return lambda batch_df, load_id: job.apply(job.prepare(batch_df), load_id)


def test_load_movements_avoids_full_scan(spark, tmp_path):
    rows_read = _count_rows_read_by_small_batch(
        spark,
        _generate_moves,
        lambda batch_df, load_id: load_movements(batch_df, str(tmp_path), load_id),
    )
    assert 0 < rows_read < _NUM_STORED_ROWS / 5


def test_weekly_balances_avoid_full_scan(spark, tmp_path):
    def apply_batch(moves_df: DataFrame, load_id: str) -> None:
        goods_df = moves_df.selectExpr(
            "kuanid AS typecolorid", "kuanid AS typeid", "'tee' AS smalllei", "color"
        )
        _make_batch_handler(WeeklyBalancesJob(spark, str(tmp_path), goods_df))(
            moves_df, load_id
        )

    assert (
        0
        < _count_rows_read_by_small_batch(spark, _generate_moves, apply_batch)
        < _NUM_STORED_ROWS / 5
    )


@pytest.mark.parametrize("job", [PayerVisitsJob, RefundMatchingJob])
def test_payment_streams_avoid_full_scan(spark, tmp_path, job):
    assert (
        0
        < _count_rows_read_by_small_batch(
            spark, _generate_tenders, _make_batch_handler(job(spark, str(tmp_path)))
        )
        < _NUM_STORED_ROWS / 5
    )
