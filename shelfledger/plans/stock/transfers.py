"""Transfers between stores: matching past transfers and proposing new ones."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    col,
    collect_list,
    count,
    datediff,
    explode,
    floor,
    greatest,
    least,
    lit,
    struct,
    unix_date,
    when,
)

from shelfledger.functions.columns import all_not_null
from shelfledger.operators.groups import top_n_per_group
from shelfledger.operators.hot_keys import HotKeys
from shelfledger.operators.joins import lookup_join
from shelfledger.operators.ordered import previous_non_null, running_sum, scan_in_order
from shelfledger.plans.fiscal_calendar import REPORT_DAY
from shelfledger.plans.movements import PRODUCT_KEYS, get_store_movements
from shelfledger.plans.stock.availability import compute_stock_positions
from shelfledger.sources.scratch import checkpoint
from shelfledger.sources.tables import read_table

_TRANSFER_KEYS = [*PRODUCT_KEYS, "units"]
_AREA_PRODUCT_KEYS = ["area", *PRODUCT_KEYS]


def match_transfers(moves: DataFrame, max_days: int = 7) -> DataFrame:
    """Match each dispatch to the earliest arrival of the same product and units at another store within `max_days`.

    Ties go to the lowest store id. `to_store` and `arrived_day` are null for unmatched dispatches (lost in transit).
    """
    is_dispatch = col("reasonbian") == "transfer_out"
    transfers = checkpoint(
        get_store_movements(
            moves.filter(col("reasonbian").isin("transfer_out", "transfer_in"))
        )
        .withColumn(
            "units", col("quantity").cast("bigint") * when(is_dispatch, -1).otherwise(1)
        )
        .filter(col("units") > 0)
        .groupBy("reasonbian", "stockid", *_TRANSFER_KEYS, "day")
        .agg(count("*").alias("dispatches"))
    )
    bucket_days = max_days + 1
    dispatches = transfers.filter(is_dispatch).withColumn(
        "span", _day_bucket(bucket_days)
    )
    candidates = _get_candidate_arrivals(transfers.filter(~is_dispatch), bucket_days)

    def is_valid_match(candidate: Column) -> Column:
        is_within_max_days = datediff(candidate["arrived_day"], "day").between(
            0, max_days
        )
        return is_within_max_days & (candidate["to_store"] != col("stockid"))

    return (
        lookup_join(dispatches, candidates, [*_TRANSFER_KEYS, "span"], "left")
        .withColumn("match", array_min(F.filter("options", is_valid_match)))
        .withColumnsRenamed({"stockid": "from_store", "day": "sent_day"})
        .select(
            "from_store",
            *PRODUCT_KEYS,
            "sent_day",
            "units",
            "dispatches",
            "match.to_store",
            "match.arrived_day",
        )
    )


def _get_candidate_arrivals(arrivals: DataFrame, bucket_days: int) -> DataFrame:
    """Collect candidate arrivals per transfer key and date bucket: up to two per day, from that bucket and the next.

    A dispatch excludes only its own store, so a day's two lowest store ids always include its best match.
    """
    bucket = _day_bucket(bucket_days)
    return (
        top_n_per_group(arrivals, [*_TRANSFER_KEYS, "day"], ["stockid"], limit=2)
        .withColumn(
            "option",
            struct(col("day").alias("arrived_day"), col("stockid").alias("to_store")),
        )
        .withColumn("span", explode(array(bucket, bucket - 1)))
        .groupBy(*_TRANSFER_KEYS, "span")
        .agg(collect_list("option").alias("options"))
    )


def _day_bucket(bucket_days: int) -> Column:
    return floor(unix_date("day") / bucket_days)


def plan_rebalancing(
    moves: DataFrame, report_day: date = REPORT_DAY, recent_weeks: int = 4
) -> DataFrame:
    """Propose transfers per region and product from stores with a surplus over recent sales to stores with a deficit.

    The largest surplus is allocated to the largest deficit first. Separate running sums map the surpluses and the
    deficits to consecutive intervals of units, and each overlap between the two is a transfer. Every overlap begins at
    the start of one of its intervals, so each interval only needs to check the closest preceding one of the opposite
    type. This avoids a cross join between stores.
    """
    surplus = col("surplus")
    imbalances = checkpoint(
        compute_stock_positions(
            moves.filter(all_not_null("area")),
            [*_AREA_PRODUCT_KEYS, "stockid"],
            report_day,
            recent_weeks,
        )
        .select(
            *_AREA_PRODUCT_KEYS,
            "stockid",
            (greatest("on_hand", lit(0)) - col("recent_units")).alias("surplus"),
        )
        .filter(surplus != 0)
    )
    hot_keys = HotKeys(imbalances, _AREA_PRODUCT_KEYS)
    has_surplus = surplus > 0
    interval_size = F.abs(surplus)
    intervals = (
        scan_in_order(
            imbalances,
            _AREA_PRODUCT_KEYS,
            [-interval_size, "stockid"],
            hot=hot_keys,
            given=running_sum(when(has_surplus, interval_size)),
            taken=running_sum(when(~has_surplus, interval_size)),
        )
        .withColumn("stop", _choose_column(has_surplus, "given", "taken"))
        .withColumn("start", col("stop") - interval_size)
    )
    interval = struct("stockid", "stop")
    return (
        scan_in_order(
            intervals,
            _AREA_PRODUCT_KEYS,
            ["start", has_surplus],
            hot=hot_keys,
            giver=previous_non_null(when(has_surplus, interval)),
            taker=previous_non_null(when(~has_surplus, interval)),
        )
        .withColumn("partner", _choose_column(has_surplus, "taker", "giver"))
        .select(
            *_AREA_PRODUCT_KEYS,
            _choose_column(has_surplus, "stockid", "partner.stockid").alias(
                "from_store"
            ),
            _choose_column(has_surplus, "partner.stockid", "stockid").alias("to_store"),
            when(
                all_not_null("partner"), least("stop", "partner.stop") - col("start")
            ).alias("units"),
        )
        .filter(col("units") > 0)
    )


def _choose_column(condition: Column, if_true: str, if_false: str) -> Column:
    return when(condition, col(if_true)).otherwise(col(if_false))


def transfer_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each outbound transfer to its arrival at another store, if any."""
    return match_transfers(read_table(spark, data_dir, "stock_moves"))


def store_rebalancing_plan(
    spark: SparkSession, data_dir: str, report_day: date = REPORT_DAY
) -> DataFrame:
    """Propose transfers from overstocked to understocked stores in the same region."""
    return plan_rebalancing(read_table(spark, data_dir, "stock_moves"), report_day)
