"""Tests that intermediate tables expanded from a small input stay distributed and are not broadcast."""

import re
from collections.abc import Callable
from datetime import date

from pyspark.sql import DataFrame

from shelfledger.plans.catalogue.comparables import find_comparables
from shelfledger.plans.offers.usage import count_redemptions
from shelfledger.session import get_shuffle_partitions
from shelfledger.sources.layouts import GOODS_COLUMNS, TENDER_COLUMNS
from tests.builders import make_df, source
from tests.comparison import collect_sorted


def _capture_rows_and_plans(
    spark, job: Callable[[], DataFrame]
) -> tuple[list[tuple], str]:
    """Run the job and return its sorted rows and the final physical plans of all queries it executed."""

    def list_executions() -> list:
        spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
        executions = spark._jsparkSession.sharedState().statusStore().executionsList()
        return [executions.apply(i) for i in range(executions.size())]

    prior_ids = {query.executionId() for query in list_executions()}
    rows = collect_sorted(job())
    return rows, "".join(
        query.physicalPlanDescription()
        for query in list_executions()
        if query.executionId() not in prior_ids
    )


def test_comparable_product_grids_are_not_broadcast(spark):
    scores = {
        "new": "4.1",
        "a": "4.2",
        "b": "4.4",
        "c": "4.5",
        "d": "4.6",
        "e": "4.9",
        "across": "3.9",
        "far": "3.1",
    }
    rows = [
        (key, "red", "tee", "2020" if key == "new" else "2019", score, "5", "99")
        for key, score in scores.items()
    ]
    goods = source(
        spark,
        GOODS_COLUMNS,
        "typeid color smalllei goodsyear dingscore yunyingscore sellprice",
        rows,
    )
    result, plans = _capture_rows_and_plans(spark, lambda: find_comparables(goods))
    assert [row[3] for row in result] == ["a", "across", "b", "c", "d"]
    assert "Join" in plans
    assert plans.count("BroadcastExchange") == 0


def test_offer_period_blocks_are_built_in_parallel_and_not_broadcast(spark):
    periods = [
        (1, "A1", None, None, 5),
        (2, "A1", date(2020, 3, 1), date(2020, 3, 31), 1),
    ]
    offers = make_df(
        spark,
        "offer_id bigint, activity_id string, valid_from date, valid_to date, max_uses int",
        periods,
    )
    days = ["2020-02-29", "2020-03-01", "2020-03-31"]
    columns = "order_type activity_id sale_date order_unique_id tender_detail_amount"
    tenders = source(
        spark,
        TENDER_COLUMNS,
        columns,
        [("sale", "A1", day, f"order {day}", "2.5") for day in days],
    )
    result, plans = _capture_rows_and_plans(
        spark, lambda: count_redemptions(offers, tenders)
    )
    assert result == [(1, 1, 1, 2.5, False), (2, 2, 2, 5.0, True)]
    assert re.findall(r"HashedRelationBroadcastMode\(.*string", plans) == []
    assert plans.count(f"RoundRobinPartitioning({get_shuffle_partitions(spark)})") > 0
