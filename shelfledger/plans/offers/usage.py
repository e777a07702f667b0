"""Offer lineage and redemption counts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    lit,
    struct,
    when,
)

from shelfledger.functions.columns import all_not_null, null_to_zero
from shelfledger.operators.graphs import trace_ancestors
from shelfledger.operators.groups import with_group_aggregates
from shelfledger.operators.joins import lookup_join
from shelfledger.operators.periods import best_covering_period
from shelfledger.plans.tender_lines import (
    get_dated_lines,
    is_order_type,
    parse_line_amount,
)
from shelfledger.sources.scratch import materialize
from shelfledger.sources.tables import read_table


def trace_renewals(offers: DataFrame) -> DataFrame:
    """Return each offer's root offer, its renewal depth and the number of offers sharing that root.

    `lineage` is 'rooted', 'orphaned' if the chain leads to a deleted offer, or 'circular' if it leads to a cycle.
    """
    chains = trace_ancestors(offers, "offer_id", "parent_offer_id")
    return with_group_aggregates(chains, ["root"], relatives=count("*")).select(
        "offer_id",
        col("ending").alias("lineage"),
        col("root").alias("root_offer_id"),
        col("depth").cast("int"),
        when(all_not_null("root"), col("relatives")).alias("family_size"),
    )


def count_redemptions(offers: DataFrame, tenders: DataFrame) -> DataFrame:
    """Return each offer's payment count, order count and total amount, and whether its orders exceed `max_uses`.

    A sale is attributed to the offer in its campaign that was valid on the sale date. If several match, the one with
    the latest start date is chosen, with ties broken by the highest offer_id.
    """
    payments = materialize(
        get_dated_lines(
            tenders.filter(is_order_type("sale") & all_not_null("activity_id"))
        ).select(
            "activity_id",
            "sale_day",
            "order_unique_id",
            parse_line_amount().alias("amount"),
        )
    )
    ranked_offers = offers.withColumn("offer", struct("valid_from", "offer_id"))
    offer_by_day = best_covering_period(
        payments,
        ranked_offers,
        ["activity_id"],
        day="sale_day",
        first="valid_from",
        last="valid_to",
        rank="offer",
    )
    redemptions = (
        lookup_join(
            payments, offer_by_day, ["activity_id", "sale_day"], broadcast=False
        )
        .groupBy("offer.offer_id")
        .agg(
            count("*").alias("line_count"),
            count_distinct("order_unique_id").alias("order_count"),
            F.sum("amount").cast("double").alias("amount"),
        )
    )
    return offers.join(redemptions, "offer_id", "left").select(
        "offer_id",
        null_to_zero("line_count").alias("line_count"),
        null_to_zero("order_count").alias("order_count"),
        "amount",
        coalesce(null_to_zero("order_count") > col("max_uses"), lit(False)).alias(
            "over_limit"
        ),
    )


def offer_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace each offer through its renewal chain to the root offer."""
    return trace_renewals(read_table(spark, data_dir, "offers"))


def offer_redemptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute payments to the offer valid on the sale date and flag offers that exceed their usage limit."""
    return count_redemptions(
        read_table(spark, data_dir, "offers"), read_table(spark, data_dir, "tenders")
    )
