"""Order-level aggregates built from the latest version of each payment line."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_size,
    col,
    collect_set,
    count,
    count_distinct,
    count_if,
    min_by,
    sort_array,
    struct,
    when,
)

from shelfledger.functions.columns import all_not_null
from shelfledger.plans.tender_lines import (
    PAYER_COLUMN,
    is_order_type,
    get_latest_versions,
    with_amount,
)
from shelfledger.sources.tables import read_table


def summarise_orders(tenders: DataFrame) -> DataFrame:
    """Return each order's line count, total, payer count and payment methods, and the method of its largest line."""
    lines = get_latest_versions(
        tenders,
        [
            "id",
            "order_unique_id",
            PAYER_COLUMN,
            "tender_detail_amount",
            "tender_dept_name",
        ],
    )
    amount_sort_key = struct(col("amount").isNull(), -F.abs("amount"), "id")
    return (
        with_amount(lines.filter(all_not_null("order_unique_id")))
        .groupBy("order_unique_id")
        .agg(
            count("*").alias("line_count"),
            F.sum("amount").cast("double").alias("amount"),
            count_distinct(PAYER_COLUMN).alias("payers"),
            sort_array(collect_set("tender_dept_name")).alias("methods"),
            min_by("tender_dept_name", amount_sort_key).alias("main_method"),
        )
        .withColumn(
            "methods", when(array_size("methods") > 0, array_join("methods", "+"))
        )
    )


def audit_refunds(tenders: DataFrame) -> DataFrame:
    """Compare each refunded order's refunds with its payments and classify it as 'partial', 'full', 'excess' or 'no_sale'."""
    lines = with_amount(
        get_latest_versions(tenders, ["order_id", "order_type", "tender_detail_amount"])
    )
    refunded, paid = col("refunded"), col("paid")
    refund_status = (
        when(paid.isNull(), "no_sale")
        .when(refunded > paid, "excess")
        .when(refunded == paid, "full")
        .otherwise("partial")
    )
    return (
        lines.filter(all_not_null("order_id", "amount"))
        .groupBy("order_id")
        .agg(
            count_if(is_order_type("refund")).alias("refund_lines"),
            F.sum(when(is_order_type("refund"), -col("amount"))).alias("refunded"),
            F.sum(when(is_order_type("sale"), col("amount"))).alias("paid"),
        )
        .filter(col("refund_lines") > 0)
        .select(
            "order_id",
            "refund_lines",
            refunded.cast("double"),
            paid.cast("double"),
            refund_status.alias("finding"),
        )
    )


def order_payment_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each order's total and payment breakdown."""
    return summarise_orders(read_table(spark, data_dir, "tenders"))


def refund_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the amount refunded against the amount paid for each refunded order."""
    return audit_refunds(read_table(spark, data_dir, "tenders"))
