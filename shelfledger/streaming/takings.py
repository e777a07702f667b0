"""Streaming jobs that maintain daily revenue per store from payment lines."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, inline, lit, struct, when

from shelfledger.functions.columns import sum_where
from shelfledger.functions.numbers import MONEY_TOTAL
from shelfledger.functions.text import with_empty_as_null
from shelfledger.plans.payments.daily_totals import DATE_STORE_KEYS, tender_totals
from shelfledger.plans.payments.versions import find_newer_versions
from shelfledger.plans.tender_lines import with_amount
from shelfledger.sources.layouts import TENDER_COLUMNS, build_string_schema
from shelfledger.sources.stored_table import TableLayout
from shelfledger.streaming.job import StatefulJob, StreamJob

_TAKINGS_COLUMNS = [*DATE_STORE_KEYS, "tender_detail_amount"]


class TenderTotalsJob(StatefulJob):
    """Maintains the total amount and line count per sale date and store, without deduplicating lines."""

    output_mode = "update"
    layout = TableLayout(
        f"sale_date string, store_code string, tender_detail_amount {MONEY_TOTAL}, line_count bigint",
        keys=DATE_STORE_KEYS,
    )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return tender_totals(with_empty_as_null(stream_df.select(*_TAKINGS_COLUMNS)))

    def result(self) -> DataFrame:
        return (
            super()
            .result()
            .withColumn(
                "tender_detail_amount", col("tender_detail_amount").cast("double")
            )
        )


class CorrectedTakingsJob(StreamJob):
    """Maintains the line count and amount per sale date and store, using only the latest version of each line.

    A newer version is added to the totals and the superseded version is retracted, even if its date or store differs.
    """

    _LINES = TableLayout(
        f"{build_string_schema(TENDER_COLUMNS)}, replaced struct<{build_string_schema(_TAKINGS_COLUMNS)}>",
        keys=["id"],
        cluster="id",
    )
    _TOTALS = TableLayout(
        f"sale_date string, store_code string, line_count bigint, amount_count bigint, amount {MONEY_TOTAL}",
        keys=DATE_STORE_KEYS,
        additive=True,
        live="line_count > 0",
    )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return stream_df.filter(col("id").isNotNull())

    def apply(self, batch_df: DataFrame, load_id: str) -> None:
        lines = self.table("lines", self._LINES)
        lines.commit(load_id, find_newer_versions(lines, batch_df))
        self.table("totals", self._TOTALS).commit(
            load_id, _compute_deltas(lines.read_load(load_id))
        )

    def result(self) -> DataFrame:
        amount = when(col("amount_count") > 0, col("amount")).cast("double")
        return (
            self.table("totals", self._TOTALS)
            .read()
            .select(*DATE_STORE_KEYS, "line_count", amount.alias("amount"))
        )


def _compute_deltas(versions: DataFrame) -> DataFrame:
    """Compute the net change to each total by adding new versions and subtracting the versions they supersede."""

    def build_signed_record(record: Column, sign: int) -> Column:
        return struct(record.alias("booking"), lit(sign).alias("sign"))

    sign, amount = col("sign"), col("amount")
    signed_records = (
        versions.select(
            inline(
                array(
                    build_signed_record(struct(*_TAKINGS_COLUMNS), 1),
                    build_signed_record(col("replaced"), -1),
                )
            )
        )
        .filter(col("booking").isNotNull())
        .select("booking.*", sign)
    )
    return (
        with_amount(signed_records)
        .groupBy(*DATE_STORE_KEYS)
        .agg(
            F.sum(sign).alias("line_count"),
            sum_where(amount.isNotNull(), sign).alias("amount_count"),
            F.sum(amount * sign).alias("amount"),
        )
    )
