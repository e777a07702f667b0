"""Tests that each model recovers a known pattern from small synthetic tables while ignoring irrelevant rows."""

from datetime import date, timedelta

import pytest

from shelfledger.plans.models import (
    curve_clusters,
    demand,
    launches,
    payer_returns,
    recommendations,
)
from shelfledger.sources.layouts import (
    GOODS_COLUMNS,
    STOCK_MOVE_COLUMNS,
    TENDER_COLUMNS,
)
from tests.builders import source
from tests.comparison import collect_sorted

# Synthetic movements that do not parse as valid product sales.
_EDGE_CASE_MOVES = [
    ("east", "S1", "K1", "red", "sale", "20200230", "-900"),
    ("east", "S1", "K1", "red", "SALE", "20200101", "-900"),
    ("east", "S1", None, "red", "sale", "20200101", "-900"),
    (None,) * 7,
]


def make_sales_df(spark, sales):
    """Build a stock movements DataFrame from (store, style, day, units) tuples, plus the edge-case rows."""
    rows = [
        ("east", store, style, "red", "sale", f"{day:%Y%m%d}", f"-{units}")
        for store, style, day, units in sales
    ]
    return source(
        spark,
        STOCK_MOVE_COLUMNS,
        "area stockid kuanid color reasonbian selldate numbian",
        rows + _EDGE_CASE_MOVES,
    )


def test_forecast_matches_constant_demand(spark):
    weekly_units = {"K1": 5, "K2": 50, "K3": 500}
    goods = source(
        spark,
        GOODS_COLUMNS,
        "typeid smalllei color",
        [(style, style, "red") for style in weekly_units] * 2,
    )
    week_starts = [date(2020, 1, 6) + timedelta(weeks=week) for week in range(52)]
    moves = make_sales_df(
        spark,
        (
            ("S1", style, day, units)
            for style, units in weekly_units.items()
            for day in week_starts
        ),
    )
    forecasts = collect_sorted(demand.forecast_demand(goods, moves))
    assert len(forecasts) == 3 * 12
    assert [row[-1] for row in forecasts] == pytest.approx(
        [weekly_units[row[1]] for row in forecasts], rel=0.05
    )


def test_launch_predictions_track_ordering_score(spark):
    products = [(f"K{i}", i % 8 + 1, date(2020, 1, 1)) for i in range(80)]
    products += [("low", 3, date(2020, 8, 1)), ("high", 7, date(2020, 8, 1))]
    goods_rows = [(style, "red", str(score), "n/a") for style, score, _ in products]
    goods = source(spark, GOODS_COLUMNS, "typeid color dingscore sellprice", goods_rows)
    moves = make_sales_df(
        spark, (("S1", style, day, 2**score - 1) for style, score, day in products)
    )
    predicted = {
        style: units
        for style, *_, units in collect_sorted(launches.predict_launches(goods, moves))
    }
    assert predicted == pytest.approx({"low": 7, "high": 127}, rel=0.1)


def test_assigns_one_cluster_per_curve_shape(spark):
    launch_date = date(2020, 1, 1)
    peak_offsets = {f"K{i}": i % 4 * 50 for i in range(40)}
    first_sales = [
        ("S1", style, launch_date, 1 + i % 3) for i, style in enumerate(peak_offsets)
    ]
    peak_sales = [
        ("S1", style, launch_date + timedelta(offset), 60)
        for style, offset in peak_offsets.items()
    ]
    assignments = collect_sorted(
        curve_clusters.cluster_curves(make_sales_df(spark, first_sales + peak_sales))
    )
    cluster_peaks = {
        (cluster, peak_offsets[style]) for style, _, _, cluster, _ in assignments
    }
    assert sorted(cluster for cluster, _ in cluster_peaks) == [0, 1, 2, 3]


def test_recommends_styles_from_similar_stores_over_popular_styles(spark):
    stores = [("rare", i) for i in range(4)] + [("common", i) for i in range(9)]
    sales = (
        (f"{segment}{store}", f"{segment}{style}", date(2020, 1, 1), 1)
        for segment, store in stores
        for style in range(12)
        if style != store
    )
    recommended = collect_sorted(
        recommendations.recommend_styles(
            recommendations.get_sold_styles(make_sales_df(spark, sales)), places=1
        )
    )
    assert [style for _, _, style, _ in recommended] == sorted(
        f"{segment}{store}" for segment, store in stores
    )


def test_predicts_return_for_repeat_payers_but_not_one_time_payers(spark):
    repeat_rows = [
        (f"regular{payer}", "sale", f"2020-{month:02}-15")
        for payer in range(20)
        for month in range(1, 12)
    ]
    one_time_rows = [
        (f"once{payer}", "sale", f"2020-{payer % 9 + 1:02}-15") for payer in range(40)
    ]
    ignored_rows = [
        ("once0", "refund", "2020-10-15"),
        ("once0", "sale", "20201015"),
        (None, "sale", "2020-01-15"),
    ]
    tenders = source(
        spark,
        TENDER_COLUMNS,
        "tender_openid order_type sale_date",
        repeat_rows + one_time_rows * 2 + ignored_rows,
    )
    predictions = collect_sorted(payer_returns.predict_returns(tenders))
    assert len(predictions) == 60
    for payer, _, came_back, probability in predictions:
        assert came_back == (probability > 0.5) == payer.startswith("regular")
