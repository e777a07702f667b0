"""Model tests: check exact outputs against brute-force results on edge-case tables, and accuracy on held-out data."""

import math
from collections import Counter, defaultdict
from datetime import date, timedelta

import numpy as np
import pytest
from pyspark.sql.functions import col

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
from shelfledger.sources.tables import read_table
from tests.builders import source
from tests.comparison import collect_sorted, fetch_sql_rows

_AGED_SALES_SQL = """(
    SELECT *, min(move_day) OVER (PARTITION BY kuanid, color) AS launch_day, move_day - launch_day AS age FROM sales
)"""
_LAUNCHES_SQL = f"""SELECT kuanid, color, launch_day, sum(units) FILTER (age < 56)
    FROM {_AGED_SALES_SQL} SEMI JOIN priced_goods USING (kuanid, color) WHERE {{}} GROUP BY ALL"""
_SERIES_SALES_SQL = """sales JOIN (SELECT kuanid, color, min(smalllei) AS smalllei FROM priced_goods GROUP BY ALL)
    USING (kuanid, color)"""
_SERIES_FILTER_SQL = (
    "area IS NOT NULL AND smalllei IS NOT NULL AND min(move_day) < DATE '2020-10-05'"
)


@pytest.fixture
def large_sample(data_root) -> str:
    """Return the path of a dataset large enough for model training."""
    return str(data_root / "sf0.1")


def assert_facts_and_predictions(
    result_df, expected: list[tuple], max_prediction: float = 1e30
) -> None:
    """Assert that all columns but the last match `expected`, and the last is between 0 and `max_prediction`."""
    rows = collect_sorted(result_df)
    assert [row[:-1] for row in rows] == expected
    assert all(0 <= row[-1] <= max_prediction for row in rows)


def test_models_handle_minimal_training_data(spark):
    goods = source(
        spark,
        GOODS_COLUMNS,
        "typeid color smalllei",
        [("old", "red", "tee"), ("new", "red", "tee")],
    )
    launch_dates = {"old": "20200101", "new": "20201001"}
    sales = (
        ("east", "S1", style, "red", "sale", day, "-40")
        for style, day in launch_dates.items()
    )
    moves = source(
        spark,
        STOCK_MOVE_COLUMNS,
        "area stockid kuanid color reasonbian selldate numbian",
        sales,
    )
    visits = [
        ("P1", "sale", "2020-01-01"),
        ("P2", "sale", "2020-01-01"),
        ("P2", "sale", "2020-09-01"),
    ]
    tenders = source(
        spark, TENDER_COLUMNS, "tender_openid order_type sale_date", visits
    )

    assert collect_sorted(launches.predict_launches(goods, moves))[0][
        3:
    ] == pytest.approx((40, 40))
    assert collect_sorted(curve_clusters.cluster_curves(moves)) == [
        ("old", "red", 40, 0, 0)
    ]
    assert (
        collect_sorted(
            recommendations.recommend_styles(recommendations.get_sold_styles(moves))
        )
        == []
    )
    assert [
        row[-1] for row in collect_sorted(payer_returns.predict_returns(tenders))
    ] == pytest.approx([0.5, 0.5], abs=1e-3)
    forecasts = collect_sorted(
        demand.forecast_demand(goods, moves.where("kuanid = 'new'"), weeks=2)
    )
    assert [row[-1] for row in forecasts] == pytest.approx([40, 40])


class TestDemandForecast:
    def test_series_and_actual_units_match_sql(self, spark, tables):
        expected_sql = f"""SELECT area, smalllei, DATE '2020-10-05' + 7 * week::INTEGER AS monday,
                sum(if(week_start = DATE '2020-10-05' + 7 * week::INTEGER, units, 0))
            FROM {_SERIES_SALES_SQL}, range(12) weeks(week) GROUP BY area, smalllei, monday HAVING {_SERIES_FILTER_SQL}"""
        assert_facts_and_predictions(
            demand.weekly_demand_forecast(spark, tables),
            fetch_sql_rows(expected_sql, tables),
        )

    def test_outperforms_yearly_mean_baseline(self, spark, large_sample):
        baseline_sql = f"""SELECT area, smalllei, sum(if(DATE '2020-10-05' - move_day BETWEEN 1 AND 364, units, 0)) / 52
            FROM {_SERIES_SALES_SQL} GROUP BY area, smalllei HAVING {_SERIES_FILTER_SQL}"""
        means = {
            (area, smalllei): mean
            for area, smalllei, mean in fetch_sql_rows(baseline_sql, large_sample)
        }
        rows = collect_sorted(demand.weekly_demand_forecast(spark, large_sample))
        total_abs_error = sum(abs(actual - forecast) for *_, actual, forecast in rows)
        assert (
            total_abs_error / sum(abs(row[3] - means[row[:2]]) for row in rows) <= 0.8
        )

    def test_no_leakage_from_current_or_future_weeks(self, spark, variant_dirs):
        goods, moves = (
            read_table(spark, variant_dirs["hot"], name)
            for name in ("goods", "stock_moves")
        )
        full_forecasts, truncated_forecasts = (
            [
                row[-1]
                for row in collect_sorted(
                    demand.forecast_demand(goods, input_df, weeks=3)
                )
            ]
            for input_df in (moves, moves.where(col("selldate") < "20201019"))
        )
        assert truncated_forecasts == pytest.approx(full_forecasts)

    def test_training_includes_old_sales(self, spark):
        goods = source(
            spark, GOODS_COLUMNS, "typeid color smalllei", [("K1", "red", "tee")]
        )

        def forecast(old_units: list[int]) -> float:
            old = (
                (date(2015, 1, 5) + timedelta(weeks=week), units)
                for week, units in enumerate(old_units)
            )
            recent = (
                (date(2020, 9, 28) - timedelta(weeks=week), 20 + week % 3)
                for week in range(30)
            )
            sales = (
                ("east", "K1", "red", "sale", f"{day:%Y%m%d}", f"-{units}")
                for day, units in (*old, *recent)
            )
            moves = source(
                spark,
                STOCK_MOVE_COLUMNS,
                "area kuanid color reasonbian selldate numbian",
                sales,
            )
            return demand.forecast_demand(goods, moves, weeks=1).first().forecast_units

        assert forecast([10, 40] * 25) != pytest.approx(
            forecast([30, 120] * 25), rel=0.01
        )


class TestLaunchPrediction:
    def test_products_and_actual_units_match_sql(self, spark, tables):
        expected = fetch_sql_rows(
            _LAUNCHES_SQL.format("launch_day BETWEEN '2020-07-01' AND '2020-11-06'"),
            tables,
        )
        assert_facts_and_predictions(
            launches.launch_sales_prediction(spark, tables), expected
        )

    def test_outperforms_training_mean_baseline(self, spark, large_sample):
        training_rows = fetch_sql_rows(
            _LAUNCHES_SQL.format("launch_day <= '2020-05-06'"), large_sample
        )
        mean_log_units = np.mean([math.log1p(units) for *_, units in training_rows])
        rows = collect_sorted(launches.launch_sales_prediction(spark, large_sample))
        actual, predicted = np.log1p([row[3:] for row in rows]).T
        assert (
            np.linalg.norm(actual - predicted) / np.linalg.norm(actual - mean_log_units)
            <= 0.8
        )


class TestScoreEffects:
    def test_matches_numpy_least_squares(self, spark, tables):
        categories = fetch_sql_rows(
            """SELECT midlei, list([1, TRY_CAST(dingscore AS DOUBLE), TRY_CAST(yunyingscore AS DOUBLE)]),
                list(ln(units))
            FROM (SELECT kuanid, color, sum(units) AS units FROM sales GROUP BY ALL)
            JOIN product_master USING (kuanid, color)
            WHERE regexp_full_match(COLUMNS('score$'), '[0-9]{1,9}([.][0-9]{1,2})?') GROUP BY ALL""",
            tables,
        )
        fits = collect_sorted(launches.score_effect_regression(spark, tables))
        for fit, (midlei, x, y) in zip(fits, categories, strict=True):
            assert fit[:2] == (midlei, len(y))
            coefficients, rss, rank, _ = np.linalg.lstsq(x, y)
            if len(y) >= 5 and rank == 3:
                assert fit[2:] == pytest.approx(
                    (*coefficients, 1 - rss[0] / (len(y) * np.var(y))),
                    rel=1e-5,
                    abs=1e-9,
                )
            else:
                assert fit[2:] == (None,) * 4

    def test_collinear_scores_give_null_fit_and_constant_sales_give_null_r_squared(
        self, spark
    ):
        products = [
            (f"L{n}", "line", f"{n * 0.1:.1f}", f"{n * 0.3 + 1:.1f}", n)
            for n in range(1, 8)
        ]
        products += [(f"F{n}", "flat", str(n), str(n * n), 3) for n in range(1, 8)]
        goods_rows = (("red", *row[:4]) for row in products)
        goods = source(
            spark,
            GOODS_COLUMNS,
            "color typeid midlei dingscore yunyingscore",
            goods_rows,
        )
        sales = ((row[0], "red", "sale", "20200101", f"-{row[4]}") for row in products)
        moves = source(
            spark, STOCK_MOVE_COLUMNS, "kuanid color reasonbian selldate numbian", sales
        )
        constant_fit, collinear_fit = collect_sorted(
            launches.score_effects(goods, moves)
        )
        assert constant_fit == pytest.approx(("flat", 7, math.log(3), 0, 0, None))
        assert collinear_fit == ("line", 7, None, None, None, None)


class TestCurveClusters:
    @staticmethod
    def checked_clusters(
        spark, data_dir: str
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Validate the clustered products and distances, then return the curves, centroids and distances."""
        shares_sql = ", ".join(
            f"sum(if(age // 14 = {fortnight}, units, 0)) / sum(units)"
            for fortnight in range(13)
        )
        expected = fetch_sql_rows(
            f"""SELECT kuanid, color, sum(units), [{shares_sql}] FROM {_AGED_SALES_SQL}
            WHERE launch_day <= '2020-07-03' AND age < 182 GROUP BY ALL HAVING sum(units) >= 30""",
            data_dir,
        )
        rows = collect_sorted(curve_clusters.sales_curve_clusters(spark, data_dir))
        assert [row[:3] for row in rows] == [row[:3] for row in expected]
        curves = np.array([row[3] for row in expected])
        clusters = np.array([row[3] for row in rows])
        assert set(clusters) <= {0, 1, 2, 3}
        centroids = {
            cluster: curves[clusters == cluster].mean(axis=0)
            for cluster in set(clusters)
        }
        distances = np.array(
            [
                np.linalg.norm(curve - centroids[cluster])
                for curve, cluster in zip(curves, clusters)
            ]
        )
        assert [row[4] for row in rows] == pytest.approx(list(distances), abs=1e-9)
        return curves, np.array(list(centroids.values())), distances

    def test_products_and_distances_match_reference(self, spark, tables):
        self.checked_clusters(spark, tables)

    def test_clusters_have_low_within_cluster_variance(self, spark, large_sample):
        curves, centroids, distances = self.checked_clusters(spark, large_sample)
        min_distances = np.linalg.norm(curves[:, None] - centroids, axis=2).min(axis=1)
        assert np.isclose(distances, min_distances).mean() >= 0.97
        assert (distances**2).sum() / (
            (curves - curves.mean(axis=0)) ** 2
        ).sum() <= 0.35


class TestRecommendations:
    @staticmethod
    def known_and_hidden(data_dir: str) -> tuple[dict[str, set], set]:
        pairs = fetch_sql_rows(
            """SELECT stockid, kuanid, day(min(move_day)) IN (7, 17, 27) FROM movements
            WHERE reasonbian = 'sale' AND move_day IS NOT NULL AND stockid || kuanid IS NOT NULL GROUP BY ALL""",
            data_dir,
        )
        train = defaultdict(set)
        for store, style, is_holdout in pairs:
            if not is_holdout:
                train[store].add(style)
        return train, {
            (store, style) for store, style, is_holdout in pairs if is_holdout
        }

    def test_returns_top_ten_unsold_styles_per_store_in_rank_order(self, spark, tables):
        train, _ = self.known_and_hidden(tables)
        styles = set().union(*train.values())
        rows = collect_sorted(
            recommendations.store_style_recommendations(spark, tables)
        )
        ranks = {
            store: range(1, min(10, len(styles - sold)) + 1)
            for store, sold in train.items()
        }
        assert [row[:2] for row in rows] == sorted(
            (store, rank) for store in train for rank in ranks[store]
        )
        assert rows == sorted(rows, key=lambda row: (row[0], -row[3], row[2]))
        assert len(
            {
                (store, style)
                for store, _, style, _ in rows
                if style in styles - train[store]
            }
        ) == len(rows)

    def test_much_larger_store_contributes_to_recommendations(self, spark):
        assortments = {
            "small": ["big0", "big1"],
            "large": [f"big{i}" for i in range(50)],
        }
        assortments |= {f"other{i}": ["popular"] for i in range(5)}
        sold_df = source(
            spark,
            STOCK_MOVE_COLUMNS,
            "stockid kuanid",
            ((store, s) for store in assortments for s in assortments[store]),
        )
        [top_recommendation] = (
            recommendations.recommend_styles(sold_df, places=1)
            .where("stockid = 'small'")
            .collect()
        )
        assert top_recommendation.kuanid.startswith("big")

    def test_outperforms_popularity_baseline_on_holdout(self, spark, large_sample):
        train, holdout = self.known_and_hidden(large_sample)
        store_counts = Counter(style for sold in train.values() for style in sold)
        popular = sorted(store_counts, key=lambda style: (-store_counts[style], style))
        baseline = {
            (store, style)
            for store in train
            for style in [s for s in popular if s not in train[store]][:10]
        }
        recommended = collect_sorted(
            recommendations.store_style_recommendations(spark, large_sample).select(
                "stockid", "kuanid"
            )
        )
        assert len(holdout.intersection(recommended)) / len(holdout & baseline) >= 1.2


class TestPayerReturns:
    def test_payers_and_outcomes_match_sql(self, spark, tables):
        expected_sql = """SELECT tender_openid, count(DISTINCT sale_day) FILTER (sale_day < '2020-10-01') AS visit_days,
                bool_or(sale_day - DATE '2020-10-01' BETWEEN 0 AND 89)
            FROM payment_lines WHERE order_type = 'sale' AND tender_openid IS NOT NULL
            GROUP BY ALL HAVING visit_days > 0"""
        assert_facts_and_predictions(
            payer_returns.payer_return_prediction(spark, tables),
            fetch_sql_rows(expected_sql, tables),
            1,
        )

    def test_meets_auc_threshold_and_outperforms_constant_baseline(
        self, spark, large_sample
    ):
        payers = (
            payer_returns.payer_return_prediction(spark, large_sample)
            .toArrow()
            .to_pandas()
        )
        labels = payers.came_back
        num_positives = payers.came_back.sum()
        u_statistic = (
            payers.probability.rank()[labels].sum()
            - num_positives * (num_positives + 1) / 2
        )
        assert u_statistic / (num_positives * (len(payers) - num_positives)) >= 0.72
        assert ((payers.probability - labels) ** 2).mean() / labels.var(ddof=0) <= 0.9

    def test_no_leakage_from_cutoff_date_onward(self, spark, variant_dirs):
        tenders = read_table(spark, variant_dirs["hot"], "tenders")
        full_predictions, truncated_predictions = (
            [row[-1] for row in collect_sorted(payer_returns.predict_returns(input_df))]
            for input_df in (tenders, tenders.where(col("sale_date") < "2020-10-01"))
        )
        assert truncated_predictions == pytest.approx(full_predictions)
