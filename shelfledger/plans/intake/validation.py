"""Row-level validation that quarantines invalid records for manual review."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, substring, when

from shelfledger.functions.columns import all_not_null, with_columns_evaluated_once
from shelfledger.functions.dates import (
    compact_date,
    combine_date_and_time,
    parse_lenient_date,
)
from shelfledger.functions.numbers import parse_integer
from shelfledger.functions.text import empty_as_null
from shelfledger.operators.joins import lookup_join
from shelfledger.plans.movements import PRODUCT_KEYS
from shelfledger.plans.products import get_joinable_products
from shelfledger.plans.tender_lines import clean_store_code, parse_line_amount
from shelfledger.sources.scratch import new_scratch_path
from shelfledger.sources.tables import read_table, write_table


def validate_movements(goods: DataFrame, moves: DataFrame) -> DataFrame:
    """Add a `problem` column with each movement's first failed check, or null if it is valid.

    The checks cover errors that would distort the weekly report. Every input row is returned once, otherwise unchanged.
    """
    known_products = (
        get_joinable_products(goods)
        .select(*PRODUCT_KEYS)
        .distinct()
        .withColumn("listed", lit(True))
    )
    problem = (
        when(~all_not_null(*map(empty_as_null, ["area", *PRODUCT_KEYS])), "missing_key")
        .when(compact_date("selldate").isNull(), "bad_date")
        .when(parse_integer("numbian").isNull(), "bad_quantity")
        .when(col("listed").isNull(), "unknown_product")
    )
    return lookup_join(moves, known_products, PRODUCT_KEYS, "left").select(
        *moves.columns, problem.alias("problem")
    )


def quarantine_movements(
    goods: DataFrame, moves: DataFrame, folder: str
) -> tuple[DataFrame, DataFrame]:
    """Write the tables `table=clean` and `table=quarantine` into the new `folder`, in one pass, and return both."""
    destination = when(col("problem").isNull(), "clean").otherwise("quarantine")
    stored = write_table(
        validate_movements(goods, moves).withColumn("table", destination),
        folder,
        ["table"],
    )
    clean, quarantine = (
        stored.filter(col("table") == name).drop("table")
        for name in ("clean", "quarantine")
    )
    return clean.drop("problem"), quarantine


def validate_tenders(tenders: DataFrame) -> DataFrame:
    """Parse each payment line's `store`, `sold_at` and `amount`, and set `problem` to the first failed check, or null.

    Known date formats are normalized, and store codes are trimmed and upper-cased.
    """
    parsed = with_columns_evaluated_once(
        tenders,
        sale_day=parse_lenient_date("sale_date"),
        amount=parse_line_amount(),
        store=clean_store_code(),
    )
    return with_columns_evaluated_once(
        parsed, sold_at=combine_date_and_time("sale_day", "sale_time")
    ).withColumn(
        "problem",
        when(col("sale_day").isNull(), "bad_date")
        .when(col("sold_at").isNull(), "bad_time")
        .when(col("amount").isNull(), "bad_amount")
        .when(col("store").isNull(), "missing_store"),
    )


def load_typed_tenders(tenders: DataFrame, folder: str) -> tuple[DataFrame, DataFrame]:
    """Write `table=typed`, with a subfolder per sale_month, and `table=quarantine` in one pass, and return both.

    The quarantine holds the unreadable lines unchanged, with their `problem`. `folder` must not exist yet.
    """
    is_valid = col("problem").isNull()
    common_columns = ["id", "order_unique_id", "order_type"]
    routed = validate_tenders(tenders).select(
        *common_columns,
        when(is_valid, col("store")).otherwise(col("store_code")).alias("store_code"),
        *(when(is_valid, col(name)).alias(name) for name in ("sold_at", "amount")),
        *(
            when(~is_valid, col(name)).alias(name)
            for name in tenders.drop(*common_columns, "store_code").columns
        ),
        "problem",
        when(is_valid, "typed").otherwise("quarantine").alias("table"),
        when(is_valid, substring(col("sale_day").cast("string"), 1, 7))
        .otherwise("all")
        .alias("sale_month"),
    )
    stored = write_table(routed, folder, ["table", "sale_month"])
    typed, quarantine = (
        stored.filter(col("table") == name) for name in ("typed", "quarantine")
    )
    return typed.select(
        *common_columns, "store_code", "sold_at", "amount"
    ), quarantine.select(*tenders.columns, "problem")


def stock_validation_quarantine(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Quarantine and return the stock movements that the weekly report would drop or misattribute, with the reason."""
    goods = read_table(spark, data_dir, "goods")
    moves = read_table(spark, data_dir, "stock_moves")
    _, quarantine = quarantine_movements(
        goods, moves, output or new_scratch_path(spark, "checked-movements")
    )
    return quarantine


def tender_typed_load(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load the payment lines into a typed table, excluding invalid lines."""
    typed, _ = load_typed_tenders(
        read_table(spark, data_dir, "tenders"),
        output or new_scratch_path(spark, "typed-tenders"),
    )
    return typed
