"""Tests that compare sketch estimates and samples with exact results."""

from bisect import bisect_left, bisect_right
from collections import Counter

from pyspark.sql.functions import expr

from shelfledger.plans.payers import head_counts
from shelfledger.plans.payments import audits, takings
from tests.comparison import collect_sorted, fetch_sql_rows


def generate_tender_lines(spark, num_rows: int, **column_exprs: str):
    """Generate payment lines with string columns defined by SQL expressions over a sequential `id`."""
    string_columns = [
        expr(sql).cast("string").alias(name) for name, sql in column_exprs.items()
    ]
    return spark.range(num_rows, numPartitions=8).select(string_columns)


def test_approx_distinct_payers_is_within_tolerance(spark, tables):
    exact_rows = fetch_sql_rows(
        """SELECT store_code, month_start, count(*), count(DISTINCT tender_openid) FROM payment_lines
        WHERE store_code IS NOT NULL AND tender_openid IS NOT NULL AND sale_day IS NOT NULL
        GROUP BY CUBE (store_code, month_start)""",
        tables,
    )
    approx_rows = collect_sorted(head_counts.approx_distinct_payers(spark, tables))
    assert [row[:3] for row in approx_rows] == [row[:3] for row in exact_rows]
    assert all(
        abs(approx[3] - exact[3]) <= max(2, 0.03 * exact[3])
        for approx, exact in zip(approx_rows, exact_rows)
    )


def test_payer_sketches_are_compact_and_merge_across_loads(spark):
    first_df, second_df = (
        head_counts.build_payer_sketches(
            generate_tender_lines(
                spark,
                200_000,
                store_code="'S1'",
                sale_date="'2020-01-05'",
                tender_openid=f"id + {offset}",
            )
        )
        for offset in (0, 100_000)
    )
    assert len(first_df.first().sketch) < 17_000
    for *_, line_count, payer_count in collect_sorted(
        head_counts.estimate_payers(first_df.union(second_df))
    ):
        assert line_count == 400_000
        assert abs(payer_count - 300_000) < 9_000


def assert_quantiles(row: tuple, sorted_amounts: list) -> None:
    *_, count, min_amount, p50, p90, p99, max_amount = row
    assert (count, min_amount, max_amount) == (
        len(sorted_amounts),
        sorted_amounts[0],
        sorted_amounts[-1],
    )
    for quantile, estimate in zip(takings.QUANTILES.values(), (p50, p90, p99)):
        lower_rank = bisect_left(sorted_amounts, estimate)
        upper_rank = bisect_right(sorted_amounts, estimate)
        assert lower_rank < upper_rank
        assert lower_rank / count - 0.005 <= quantile <= upper_rank / count + 0.005


def test_approx_quantiles_are_within_tolerance(spark, tables):
    exact_rows = fetch_sql_rows(
        """SELECT store_code, tender_dept_name, list(amount ORDER BY amount) FROM payment_lines
        WHERE order_type = 'sale' AND amount IS NOT NULL GROUP BY ALL""",
        tables,
    )
    for row, (*group_key, amounts) in zip(
        collect_sorted(takings.approx_amount_quantiles(spark, tables)),
        exact_rows,
        strict=True,
    ):
        assert list(row[:2]) == group_key
        assert_quantiles(row, amounts)


def test_quantiles_stay_accurate_for_group_much_larger_than_sketch(spark):
    group_exprs = {
        "store_code": "NULL",
        "tender_dept_name": "'cash'",
        "order_type": "'sale'",
    }
    tenders = generate_tender_lines(
        spark, 300_000, **group_exprs, tender_detail_amount="id * id"
    )
    (row,) = collect_sorted(takings.amount_quantiles(tenders))
    assert_quantiles(row, [i**2 for i in range(300_000)])


def test_audit_sample_is_stratified_and_weighted_by_store(spark, tables):
    orders = fetch_sql_rows(
        "SELECT DISTINCT store_code, order_unique_id FROM tenders", tables
    )
    order_counts = Counter(
        store for store, order in orders if None not in (store, order)
    )
    sample = collect_sorted(audits.order_audit_sample(spark, tables))
    sampled_keys = {row[:2] for row in sample}
    assert len(sampled_keys) == len(sample)
    assert sampled_keys <= set(orders)
    assert Counter(store for store, _ in sampled_keys) == {
        store: min(size, 25) for store, size in order_counts.items()
    }
    assert all(
        (size, weight) == (order_counts[store], max(1, size / 25))
        for store, _, size, weight in sample
    )


def test_audit_sample_is_deterministic_and_unbiased(spark):
    tenders = generate_tender_lines(
        spark, 20_000, store_code="id div 200", order_unique_id="100 + id % 200"
    )
    sample = collect_sorted(audits.sample_orders(tenders))
    assert 0.46 < sum(order < "200" for _, order, *_ in sample) / len(sample) < 0.54

    shuffled_with_duplicates = tenders.union(
        tenders.filter("order_unique_id < '150'")
    ).repartition(3)
    assert collect_sorted(audits.sample_orders(shuffled_with_duplicates)) == sample
    assert collect_sorted(audits.sample_orders(tenders, seed=1)) != sample
