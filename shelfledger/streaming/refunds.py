"""Match refunds to their original sales, regardless of arrival order."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, explode, struct, when

from shelfledger.functions.columns import integer_divide
from shelfledger.functions.dates import second_ordinal, seconds_between
from shelfledger.operators.joins import lookup_join
from shelfledger.plans.tender_lines import is_order_type
from shelfledger.sources.scratch import temporary_table
from shelfledger.sources.stored_table import TableLayout
from shelfledger.streaming.job import StreamJob
from shelfledger.streaming.till_events import get_timestamped_lines

RETURN_WINDOW_SECONDS = 30 * 86_400

_JOIN_KEYS = ["order_id", "order_type", "period"]


class RefundMatchingJob(StreamJob):
    """Matches each refund to every sale with the same order_id in the preceding 30 days.

    Sales and refunds are deduplicated and stored in time buckets the length of the return window. Each batch joins
    only its new orders, each against the two buckets that could contain a match. Skewed keys, such as a placeholder
    order_id sent by POS terminals, are distributed across all tasks.
    """

    _ORDERS = TableLayout(
        "order_id string, order_unique_id string, order_type string, at timestamp_ntz, period bigint",
        period="period",
    )
    _PAIRS = TableLayout(
        "order_id string, sale_order string, sold_at timestamp_ntz, refund_order string, refunded_at timestamp_ntz,"
        " wait_seconds bigint"
    )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        lines = stream_df.filter(is_order_type("sale") | is_order_type("refund"))
        events = get_timestamped_lines(
            lines, "order_id", "order_unique_id", "order_type"
        )
        return events.withColumn(
            "period", integer_divide(second_ordinal("at"), RETURN_WINDOW_SECONDS)
        )

    def apply(self, batch_df: DataFrame, load_id: str) -> None:
        orders = self.table("orders", self._ORDERS)
        with temporary_table(batch_df.distinct()) as incoming_orders:
            existing_orders = orders.lookup(incoming_orders.select("period"))
            orders.commit(
                load_id,
                incoming_orders.join(
                    existing_orders, incoming_orders.columns, "left_anti"
                ),
            )
        probe_df = _build_probe_rows(orders.read_load(load_id))
        self.table("pairs", self._PAIRS).commit(
            load_id,
            _join_sales_and_refunds(orders.lookup(probe_df.select("period")), probe_df),
        )

    def result(self) -> DataFrame:
        return self.table("pairs", self._PAIRS).read()

    def remembered_orders(self) -> DataFrame:
        """Return the stored sales and refunds that future batches can match against."""
        return self.table("orders", self._ORDERS).read().drop("period")


def _build_probe_rows(new_orders: DataFrame) -> DataFrame:
    """Build one probe row per order and candidate period, with the opposite order type and the order as `seeker`."""
    is_sale = is_order_type("sale")
    return new_orders.select(
        "order_id",
        when(is_sale, "refund").otherwise("sale").alias("order_type"),
        explode(array("period", col("period") + when(is_sale, 1).otherwise(-1))).alias(
            "period"
        ),
        struct("order_unique_id", "at").alias("seeker"),
    )


def _join_sales_and_refunds(stored_orders: DataFrame, probe_df: DataFrame) -> DataFrame:
    stored = struct("order_unique_id", "at")
    probe = col("seeker")
    stored_is_sale = is_order_type("sale")
    sale = when(stored_is_sale, stored).otherwise(probe)
    refund = when(stored_is_sale, probe).otherwise(stored)
    return (
        lookup_join(stored_orders, probe_df, _JOIN_KEYS)
        .select(
            "order_id",
            sale["order_unique_id"],
            sale["at"],
            refund["order_unique_id"],
            refund["at"],
        )
        .toDF("order_id", "sale_order", "sold_at", "refund_order", "refunded_at")
        .withColumn("wait_seconds", seconds_between("sold_at", "refunded_at"))
        .filter(col("wait_seconds").between(0, RETURN_WINDOW_SECONDS))
        # Deduplicate: a sale and refund in the same batch match once in each direction.
        .distinct()
    )
