"""Sessionize each payer's till lines into store visits."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, explode, lit, sequence, when

from shelfledger.functions.columns import ColumnOrName, integer_divide
from shelfledger.functions.dates import second_ordinal, seconds_between
from shelfledger.operators.joins import lookup_join
from shelfledger.operators.ordered import cumulative_window
from shelfledger.plans.tender_lines import PAYER_COLUMN
from shelfledger.sources.scratch import temporary_table
from shelfledger.sources.stored_table import StoredTable, TableLayout
from shelfledger.streaming.job import StreamJob
from shelfledger.streaming.till_events import get_timestamped_lines

SESSION_GAP_SECONDS = 30 * 60

_SESSION_KEYS = ["store_code", PAYER_COLUMN]
# Stored orders and visits are partitioned into weekly periods, so a batch only reads the periods near its own rows.
_SLOTS_PER_PERIOD = 7 * 86_400 // SESSION_GAP_SECONDS


class PayerVisitsJob(StreamJob):
    """Sessionize lines by store and payer with a 30-minute inactivity gap, and count the orders in each visit.

    Event time is bucketed into slots as long as the gap. Lines in the same slot always belong to the same visit, so
    they are pre-aggregated into one span before sorting: even a hot key such as a shared guest account has at most 48
    spans per store and day. Each batch extends or merges the visits its spans touch and recomputes only those.
    """

    _ORDERS = TableLayout(
        f"store_code string, {PAYER_COLUMN} string, slot bigint, order_unique_id string, first_at timestamp_ntz,"
        " last_at timestamp_ntz, period bigint",
        period="period",
    )
    # A visit is stored once for each period it overlaps.
    _VISITS = TableLayout(
        f"store_code string, {PAYER_COLUMN} string, first_at timestamp_ntz, last_at timestamp_ntz, order_count bigint,"
        " period bigint",
        keys=[*_SESSION_KEYS, "first_at", "period"],
        live="last_at IS NOT NULL",
        period="period",
    )

    def prepare(self, events_df: DataFrame) -> DataFrame:
        return get_timestamped_lines(
            events_df, *_SESSION_KEYS, optional=["order_unique_id"]
        ).withColumn("slot", _slot("at"))

    def apply(self, batch_df: DataFrame, load_id: str) -> None:
        orders_table = self.table("orders", self._ORDERS)
        visits_table = self.table("visits", self._VISITS)
        orders_table.commit(
            load_id,
            batch_df.groupBy(*_SESSION_KEYS, "slot", "order_unique_id")
            .agg(F.min("at").alias("first_at"), F.max("at").alias("last_at"))
            .withColumn("period", _period("slot")),
        )
        new_orders_df = orders_table.read_load(load_id)
        slot = col("slot")
        lookup_keys_df = new_orders_df.select(
            *_SESSION_KEYS, _explode_periods(slot - 1, slot + 1)
        )
        stored_visits_df = visits_table.lookup(lookup_keys_df).drop("period").distinct()
        with temporary_table(
            _merge_changed_spans(stored_visits_df, new_orders_df)
        ) as spans_df:
            periods = _explode_periods(_slot("first_at"), _slot("last_at"))
            superseded_df = spans_df.filter(
                ~col("is_new") & (col("first_at") > col("visit_start"))
            )
            tombstones_df = superseded_df.select(*_SESSION_KEYS, "first_at", periods)
            upserts_df = _recompute_visits(spans_df, orders_table).select("*", periods)
            visits_table.commit(
                load_id, upserts_df.unionByName(tombstones_df, allowMissingColumns=True)
            )

    def result(self) -> DataFrame:
        visits_df = self.table("visits", self._VISITS).read()
        return visits_df.filter(col("period") == _period(_slot("first_at"))).drop(
            "period"
        )


def _slot(timestamp: ColumnOrName) -> Column:
    return integer_divide(second_ordinal(timestamp), SESSION_GAP_SECONDS)


def _period(slot: ColumnOrName) -> Column:
    return integer_divide(slot, _SLOTS_PER_PERIOD)


def _explode_periods(first_slot: Column, last_slot: Column) -> Column:
    return explode(sequence(_period(first_slot), _period(last_slot))).alias("period")


def _merge_changed_spans(
    stored_visits_df: DataFrame, new_orders_df: DataFrame
) -> DataFrame:
    """Return the new spans and the stored visits they affect, each labeled with the start of its merged visit."""
    new_spans_df = new_orders_df.groupBy(*_SESSION_KEYS, "slot").agg(
        F.min("first_at").alias("first_at"),
        F.max("last_at").alias("last_at"),
        lit(True).alias("is_new"),
    )
    running_window = cumulative_window(_SESSION_KEYS, "first_at", "is_new")
    previous_max_end = F.max("last_at").over(
        running_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_visit_start = col("reach").isNull() | (
        seconds_between("reach", "first_at") >= SESSION_GAP_SECONDS
    )
    return (
        stored_visits_df.select(
            *_SESSION_KEYS, "first_at", "last_at", lit(False).alias("is_new")
        )
        .unionByName(new_spans_df.drop("slot"))
        .withColumn("reach", previous_max_end)
        .withColumn(
            "visit_start",
            F.max(when(is_visit_start, col("first_at"))).over(running_window),
        )
        .withColumn(
            "changed",
            F.max("is_new").over(Window.partitionBy(*_SESSION_KEYS, "visit_start")),
        )
        .filter("changed")
        .drop("reach", "changed")
    )


def _recompute_visits(spans_df: DataFrame, orders_table: StoredTable) -> DataFrame:
    """Recompute each visit's end time and order count from the stored orders in its spans' slots."""
    slots_df = spans_df.select(
        *_SESSION_KEYS,
        "visit_start",
        explode(sequence(_slot("first_at"), _slot("last_at"))).alias("slot"),
    )
    candidate_orders_df = orders_table.lookup(
        slots_df.select(_period("slot").alias("period"))
    )
    return (
        lookup_join(candidate_orders_df, slots_df, [*_SESSION_KEYS, "slot"])
        .groupBy(*_SESSION_KEYS, col("visit_start").alias("first_at"))
        .agg(
            F.max("last_at").alias("last_at"),
            count_distinct("order_unique_id").alias("order_count"),
        )
    )
