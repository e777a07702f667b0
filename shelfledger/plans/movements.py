"""Stock movement parsing and filters shared by all stock and sales reports."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, datediff

from shelfledger.functions.columns import (
    all_not_null,
    sum_where,
    with_columns_evaluated_once,
)
from shelfledger.functions.dates import compact_date, date_literal
from shelfledger.functions.numbers import parse_integer

PRODUCT_KEYS = ["kuanid", "color"]
STORE_PRODUCT_KEYS = ["stockid", *PRODUCT_KEYS]


def parse_movements(movements: DataFrame) -> DataFrame:
    """Add the parsed `day` and signed `quantity` columns. Unparseable values become null."""
    return with_columns_evaluated_once(
        movements, day=compact_date("selldate"), quantity=parse_integer("numbian")
    )


def get_valid_movements(movements: DataFrame) -> DataFrame:
    """Return the parsed movements that have both a valid day and a valid quantity."""
    return parse_movements(movements).filter(all_not_null("day", "quantity"))


def get_store_movements(movements: DataFrame) -> DataFrame:
    """Return the valid movements with non-null store and product keys."""
    return get_valid_movements(movements.filter(all_not_null(*STORE_PRODUCT_KEYS)))


def get_store_movements_as_of(movements: DataFrame, report_day: date) -> DataFrame:
    """Return store movements on or before `report_day`, with their `age` in days as of that date."""
    with_age = get_store_movements(movements).withColumn(
        "age", datediff(date_literal(report_day), "day")
    )
    return with_age.filter(col("age") >= 0)


def is_sale() -> Column:
    """Check whether a parsed movement is recorded as a sale and has a negative quantity."""
    return (col("reasonbian") == "sale") & (col("quantity") < 0)


def sum_net_units_sold() -> Column:
    """Sum the units sold, net of returns, over a group of parsed movements."""
    return -sum_where(col("reasonbian").isin("sale", "return"), "quantity")


def get_sales(movements: DataFrame) -> DataFrame:
    """Return valid sales with non-null product keys, adding `units` as the positive quantity sold."""
    raw_sales = movements.filter(
        (col("reasonbian") == "sale") & all_not_null(*PRODUCT_KEYS)
    )
    return (
        get_valid_movements(raw_sales)
        .filter(is_sale())
        .withColumn("units", -col("quantity").cast("bigint"))
    )
