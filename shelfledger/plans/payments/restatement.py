"""Incremental daily totals partitioned by sale day. Each load overwrites only the affected partitions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from shelfledger.functions.numbers import MONEY_TOTAL
from shelfledger.plans.tender_lines import get_dated_lines, parse_line_amount
from shelfledger.sources.stored_table import LOAD_NO, StoredTable, TableLayout

_KEYS = ["sale_day", "store_code"]
_TOTALS = TableLayout(
    f"sale_day date, store_code string, previous_amount {MONEY_TOTAL}, amount {MONEY_TOTAL}",
    keys=_KEYS,
    period="sale_day",
    folder_per_period=True,
)


def restate_totals(tenders: DataFrame, path: str, load: str) -> None:
    """Add a load of payment lines to the totals at `path`. Idempotent per load name.

    Each sale day partition in the load is fully overwritten, for all stores. Other partitions are not read.
    """
    table = StoredTable(tenders.sparkSession, path, _TOTALS)
    incoming = get_dated_lines(tenders).select(
        *_KEYS, parse_line_amount().alias("amount")
    )
    existing = table.lookup(incoming.select("sale_day")).withColumn(
        "previous_amount", col("amount")
    )
    table.commit(
        load,
        existing.unionByName(incoming, allowMissingColumns=True)
        .groupBy(*_KEYS)
        .agg(
            F.sum("previous_amount").alias("previous_amount"),
            F.sum("amount").alias("amount"),
        ),
    )


def read_restated_totals(spark: SparkSession, path: str) -> DataFrame:
    """Read each total before (`previous_amount`) and after (`amount`) the latest load, flagging the days it rewrote."""
    table = StoredTable(spark, path, _TOTALS)
    is_rewritten = col(LOAD_NO) == table.load_count()
    previous_amount = when(is_rewritten, col("previous_amount")).otherwise(
        col("amount")
    )
    return table.read(with_load_no=True).select(
        *_KEYS,
        previous_amount.cast("double").alias("previous_amount"),
        col("amount").cast("double"),
        is_rewritten.alias("rewritten"),
    )
