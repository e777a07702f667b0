"""Per-group ranking and aggregation operators."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import broadcast, col, row_number

from shelfledger.functions.columns import ColumnOrName
from shelfledger.operators.hot_keys import HotKeys
from shelfledger.operators.joins import null_safe_join


def top_n_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[ColumnOrName],
    limit: int = 1,
    place: str | None = None,
) -> DataFrame:
    """Return the first `limit` rows of each group. If given, `place` names a column for the 1-based row number.

    For limits up to 1,000, Spark applies the group limit within each input partition, so a hot key only shuffles
    a few rows per task.
    """
    rank_col = place or "_place"
    ranked = df.withColumn(
        rank_col, row_number().over(Window.partitionBy(*keys).orderBy(*order))
    )
    top_rows = ranked.filter(col(rank_col) <= limit)
    return top_rows if place else top_rows.drop(rank_col)


def with_group_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    *,
    hot: HotKeys | None = None,
    **aggregates: Column
) -> DataFrame:
    """Add the named group-level aggregates to each row. Null keys are grouped like any other value.

    Non-hot keys use a single window. Hot keys use map-side aggregation, so their rows are never shuffled; the
    results, one row per hot key, are broadcast and joined back.
    """
    hot = HotKeys(df, keys) if hot is None else hot
    window = Window.partitionBy(*keys)
    non_hot_df = df.filter(~hot.matches).withColumns(
        {name: expr.over(window) for name, expr in aggregates.items()}
    )
    if not hot:
        return non_hot_df
    hot_df = df.filter(hot.matches)
    hot_aggregates = hot_df.groupBy(*keys).agg(
        *(expr.alias(name) for name, expr in aggregates.items())
    )
    return non_hot_df.unionByName(
        null_safe_join(hot_df, broadcast(hot_aggregates), keys)
    )
