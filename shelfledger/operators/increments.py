"""Incremental updates to stored running balances, with support for late-arriving data."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from shelfledger.operators.ordered import cumulative_window
from shelfledger.sources.scratch import temporary_table
from shelfledger.sources.stored_table import StoredTable


def add_to_balances(
    table: StoredTable,
    load_id: str,
    deltas: DataFrame,
    delta_col: str,
    balance_col: str,
) -> None:
    """Apply per-period deltas to a running balance table keyed by series columns followed by a calendar period.

    Each affected series is rewritten from its earliest changed period. Earlier periods and other series are unchanged.
    """
    if table.has_load(load_id):
        return
    *series_keys, period_col = table.layout.keys
    if not table.load_count():
        table.commit(
            load_id,
            deltas.withColumn(
                balance_col,
                F.sum(delta_col).over(cumulative_window(series_keys, period_col)),
            ),
        )
        return
    with temporary_table(deltas) as incoming:
        existing = table.lookup(incoming.select(*series_keys)).drop(balance_col)
        table.commit(
            load_id,
            _recompute_balances(
                existing, incoming, series_keys, period_col, delta_col, balance_col
            ),
        )


def _recompute_balances(
    existing: DataFrame,
    incoming: DataFrame,
    series_keys: Sequence[str],
    period_col: str,
    delta_col: str,
    balance_col: str,
) -> DataFrame:
    window = cumulative_window(series_keys, period_col)
    return (
        existing.withColumn("changed", lit(False))
        .unionByName(incoming.withColumn("changed", lit(True)))
        # Both inputs already have one row per period, so the aggregation and the window can share this shuffle.
        .repartition(*series_keys)
        .groupBy(*series_keys, period_col)
        .agg(F.sum(delta_col).alias(delta_col), F.max("changed").alias("changed"))
        .withColumns(
            {
                balance_col: F.sum(delta_col).over(window),
                "changed": F.max("changed").over(window),
            }
        )
        .filter("changed")
    )
