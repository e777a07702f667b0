"""Tests for nearest-neighbour search of comparable products over merged product records."""

import math
import random

import pytest

from shelfledger.plans.catalogue.comparables import (
    comparable_products,
    find_comparables,
)
from shelfledger.sources.layouts import GOODS_COLUMNS
from tests.builders import source
from tests.comparison import collect_sorted, fetch_sql_rows

_PRODUCTS_SQL = """SELECT typeid, color, smalllei, goodsyear, dingscore, yunyingscore, sellprice FROM product_master
    WHERE typeid || color || smalllei IS NOT NULL AND regexp_full_match(goodsyear, '[0-9]{4}')
        AND regexp_full_match(COLUMNS('score$|sellprice'), '[0-9]{1,9}([.][0-9]{1,2})?')"""


def assert_nearest_neighbour_recall(
    neighbours: list[tuple], products: list[tuple]
) -> None:
    features = {
        row[:2]: (float(row[4]), float(row[5]), 5 * math.log1p(float(row[6])))
        for row in products
    }
    distances = {
        product[:2]: {
            candidate[:2]: math.dist(features[product[:2]], features[candidate[:2]])
            for candidate in older_products
        }
        for product in products
        for older_products in [
            [
                candidate
                for candidate in products
                if candidate[2] == product[2] and candidate[3] < product[3]
            ]
        ]
    }
    expected_ranks = [
        (*key, i + 1)
        for key, candidates in distances.items()
        for i in range(min(5, len(candidates)))
    ]
    assert [row[:3] for row in neighbours] == sorted(expected_ranks)
    assert len({row[:2] + row[3:5] for row in neighbours}) == len(neighbours)
    assert [row[5] for row in neighbours] == pytest.approx(
        [distances[row[:2]][row[3:5]] for row in neighbours]
    )
    misses = sum(
        row[5] > sorted(distances[row[:2]].values())[:5][-1] + 1e-6
        for row in neighbours
    )
    assert misses <= 0.01 * len(neighbours)


def test_comparable_products_on_sample_tables(spark, tables):
    assert_nearest_neighbour_recall(
        collect_sorted(comparable_products(spark, tables)),
        fetch_sql_rows(_PRODUCTS_SQL, tables),
    )


def test_comparable_products_in_large_subcategory_with_duplicates_and_outliers(spark):
    rng = random.Random(0)

    def generate_features(index: int) -> list[str]:
        stddev = 1e8 if index % 100 == 1 else index % 3
        return [f"{abs(rng.gauss(5, stddev)):.1f}" for _ in range(3)]

    rows = [
        (f"K{i}", "red", "tee", str(rng.randint(2017, 2020)), *generate_features(i))
        for i in range(1500)
    ]
    goods_df = source(
        spark,
        GOODS_COLUMNS,
        "typeid color smalllei goodsyear dingscore yunyingscore sellprice",
        rows,
    )
    assert_nearest_neighbour_recall(collect_sorted(find_comparables(goods_df)), rows)
