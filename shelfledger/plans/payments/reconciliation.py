"""Reconciliation checks for payment totals. All versions of each payment line are included."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, posexplode

from shelfledger.functions.columns import all_not_null, null_to_zero, sum_where
from shelfledger.functions.dates import iso_date, month_start
from shelfledger.functions.numbers import parse_unsigned_decimal
from shelfledger.operators.hot_keys import HotKeys
from shelfledger.operators.joins import lookup_join
from shelfledger.plans.movements import PRODUCT_KEYS, get_store_movements
from shelfledger.plans.products import get_joinable_products
from shelfledger.plans.tender_lines import (
    get_dated_lines,
    parse_line_amount,
    with_amount,
)
from shelfledger.sources.tables import read_table


def goods_against_takings(
    goods: DataFrame, moves: DataFrame, tenders: DataFrame
) -> DataFrame:
    """Compute the list value of sales net of returns, revenue, and revenue minus list value per store and month."""
    payments = get_dated_lines(tenders.filter(all_not_null("store_code"))).select(
        "store_code",
        month_start("sale_day").alias("month_start"),
        parse_line_amount().alias("takings"),
    )
    # Reduce the list value's precision; at 38 digits, Spark would round the difference to two decimal places.
    list_value = F.sum("list_value").cast("decimal(34,2)")
    revenue = F.sum("takings")
    return (
        _compute_list_values(goods, moves)
        .unionByName(payments, allowMissingColumns=True)
        .groupBy("store_code", "month_start")
        .agg(
            list_value.cast("double").alias("list_value"),
            revenue.cast("double").alias("takings"),
            (null_to_zero(revenue) - null_to_zero(list_value))
            .cast("double")
            .alias("difference"),
        )
    )


def _compute_list_values(goods: DataFrame, moves: DataFrame) -> DataFrame:
    """Compute net sales per store, month and product, valued at the product's lowest valid list price."""
    prices = (
        get_joinable_products(goods)
        .groupBy(*PRODUCT_KEYS)
        .agg(F.min(parse_unsigned_decimal("sellprice")).alias("price"))
    )
    sales_and_returns = moves.filter(col("reasonbian").isin("sale", "return"))
    net_sales = (
        get_store_movements(sales_and_returns)
        .groupBy(
            col("stockid").alias("store_code"),
            month_start("day").alias("month_start"),
            *PRODUCT_KEYS
        )
        .agg((-F.sum("quantity")).alias("units"))
    )
    priced_sales = lookup_join(
        net_sales,
        prices.filter(all_not_null("price")),
        PRODUCT_KEYS,
        hot=HotKeys(sales_and_returns, PRODUCT_KEYS),
    )
    return priced_sales.select(
        "store_code", "month_start", (col("units") * col("price")).alias("list_value")
    )


def calendar_against_trading_days(tenders: DataFrame) -> DataFrame:
    """Find daily store totals that differ between calendar date and business date, which extends past midnight.

    A line with one unparseable date contributes only to the total for its other date.
    """
    by_sale_date, by_business_date = (
        sum_where(col("side") == date_index, "amount") for date_index in range(2)
    )
    exploded_dates = posexplode(
        array(iso_date("sale_date"), iso_date("business_date"))
    ).alias("side", "report_day")
    return (
        with_amount(tenders)
        .select("store_code", "amount", exploded_dates)
        .filter(all_not_null("report_day"))
        .groupBy("store_code", "report_day")
        .agg(
            by_sale_date.cast("double").alias("by_sale_date"),
            by_business_date.cast("double").alias("by_business_date"),
            (by_sale_date - by_business_date).cast("double").alias("difference"),
        )
        .filter(col("difference") != 0)
    )


def stock_tender_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the list value of goods sold with revenue, per store and month."""
    return goods_against_takings(
        *(
            read_table(spark, data_dir, name)
            for name in ("goods", "stock_moves", "tenders")
        )
    )


def business_day_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily store totals that differ between calendar date and business date."""
    return calendar_against_trading_days(read_table(spark, data_dir, "tenders"))
