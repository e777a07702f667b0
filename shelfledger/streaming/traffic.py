"""Streaming checkout counts per store."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, window

from shelfledger.plans.tender_lines import is_order_type
from shelfledger.sources.stored_table import TableLayout
from shelfledger.streaming.job import StatefulJob
from shelfledger.streaming.till_events import (
    drop_nearby_duplicates,
    get_timestamped_lines,
)


class StoreTrafficJob(StatefulJob):
    """Counts checkouts per store in 60-minute windows that slide every 15 minutes.

    A checkout is a distinct (store, order, timestamp), so split payments, resent lines and corrections count once.
    The state store holds only these keys; each batch increments the stored counts with its new checkouts.
    """

    layout = TableLayout(
        "store_code string, period_start timestamp_ntz, checkouts bigint",
        keys=["store_code", "period_start"],
        additive=True,
    )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        lines = get_timestamped_lines(
            stream_df.filter(is_order_type("sale")), "store_code", "order_unique_id"
        )
        return drop_nearby_duplicates(lines).distinct()

    def changes(self, batch_df: DataFrame) -> DataFrame:
        period_start = window("at", "60 minutes", "15 minutes")["start"].alias(
            "period_start"
        )
        return batch_df.groupBy("store_code", period_start).agg(
            count("*").alias("checkouts")
        )
