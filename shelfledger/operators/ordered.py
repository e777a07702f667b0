"""Running sums, ranks and lag/lead over ordered groups of any size.

A window function processes each group in a single task. That works when the calendar bounds the group size, such as
one row per day or week. The operators here handle the other cases: they range-partition large groups into slices,
process the slices in parallel, and propagate one partial aggregate per slice across partition boundaries.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_get,
    bit_or,
    bitwise_not,
    broadcast,
    coalesce,
    col,
    count,
    explode,
    expr,
    lit,
    max_by,
    min_by,
    monotonically_increasing_id,
    pmod,
    sequence,
    shiftleft,
    shiftrightunsigned,
    spark_partition_id,
    struct,
    when,
)

from shelfledger.functions.columns import (
    ColumnOrName,
    as_column,
    null_to_zero,
    bit_mask,
)
from shelfledger.operators.hot_keys import HotKeys
from shelfledger.operators.joins import lookup_join, null_safe_join
from shelfledger.sources.scratch import checkpoint, materialize

_SLICE = "_slice"


def cumulative_window(keys: Sequence[ColumnOrName], *order: ColumnOrName) -> WindowSpec:
    """Return a window from the start of the group through the current row. Intended for calendar-bounded groups."""
    return _through_current_row(Window.partitionBy(*keys).orderBy(*order))


def _through_current_row(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def _before_current_row(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


@dataclass(frozen=True)
class Scan:
    """Definition of one output column of `scan_in_order`. Create it with the factory functions below.

    within_slice: computes the local result within a slice, given the value's column name and an ordered window.
    summary: computes a slice's partial aggregate, given the column name and each row's sort key.
    across_slices: computes the value carried into a slice, given the summary column name and a window over slices.
    combine: merges the local result and the carried value into the final result.
    """

    value: Column
    within_slice: Callable[[str, WindowSpec], Column]
    summary: Callable[[str, Column], Column]
    across_slices: Callable[[str, WindowSpec], Column]
    combine: Callable[[Column, Column], Column]


def running_sum(value: ColumnOrName) -> Scan:
    """Return a scan for the cumulative sum through the current row, which is null until the first non-null value."""
    return Scan(
        as_column(value),
        within_slice=lambda name, window: F.sum(name).over(
            _through_current_row(window)
        ),
        summary=lambda name, _: F.sum(name),
        across_slices=lambda name, window: F.sum(name).over(
            _before_current_row(window)
        ),
        combine=lambda local, carry: coalesce(local + carry, local, carry),
    )


def position() -> Scan:
    """Return a scan for the 1-based row number within the group."""
    return running_sum(lit(1))


def group_sum(value: ColumnOrName) -> Scan:
    """Return a scan for the sum over the whole group."""

    def window_total(name: str, window: WindowSpec) -> Column:
        return F.sum(name).over(
            window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
        )

    return Scan(
        as_column(value),
        window_total,
        lambda name, _: F.sum(name),
        window_total,
        lambda _, carry: carry,
    )


def previous_non_null(value: ColumnOrName) -> Scan:
    """Return a scan for the last non-null value before the current row. Wrap `value` in a struct to include nulls."""
    return _nearest(value, "lag", max_by)


def next_non_null(value: ColumnOrName) -> Scan:
    """Return a scan for the first non-null value after the current row."""
    return _nearest(value, "lead", min_by)


def _nearest(
    value: ColumnOrName, offset_func: str, boundary_agg: Callable[[str, Column], Column]
) -> Scan:
    def nearest_non_null(name: str, window: WindowSpec) -> Column:
        return expr(f"{offset_func}(`{name}`) IGNORE NULLS").over(window)

    def summarize_slice(name: str, sort_key: Column) -> Column:
        return boundary_agg(name, when(col(name).isNotNull(), sort_key))

    return Scan(
        as_column(value), nearest_non_null, summarize_slice, nearest_non_null, coalesce
    )


def scan_in_order(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[ColumnOrName],
    *,
    hot: HotKeys | None = None,
    **scans: Scan,
) -> DataFrame:
    """Add a column for each named scan, evaluated per group in ascending `order`, which must have no ties.

    Null keys are grouped like any other value, and nulls sort first. Negate a numeric column to sort descending.
    Non-hot keys use a single window; only hot keys are range-partitioned into slices.
    """
    hot = HotKeys(df, keys) if hot is None else hot
    non_hot_df = _scan_groups(
        _with_scan_inputs(df.filter(~hot.matches), scans), keys, order, scans
    )
    return (
        non_hot_df.unionByName(
            scan_in_slices(df.filter(hot.matches), keys, order, **scans)
        )
        if hot
        else non_hot_df
    )


def scan_in_slices(
    df: DataFrame, keys: Sequence[str], order: Sequence[ColumnOrName], **scans: Scan
) -> DataFrame:
    """Like `scan_in_order`, but for a whole table (no keys) or a bounded number of groups that may all be large.

    The number of slice summaries is at most the group count plus the shuffle partition count, so they are broadcast.
    """
    # Range bounds are resampled on every evaluation. Checkpoint so that both consumers see the same slices.
    sliced = checkpoint(
        _with_scan_inputs(df.repartitionByRange(*keys, *order), scans).withColumn(
            _SLICE, spark_partition_id()
        )
    )
    slice_window = Window.partitionBy(*keys).orderBy(_SLICE)
    carry_cols = {name: f"_received_{name}" for name in scans}
    carry_df = (
        sliced.groupBy(*keys, _SLICE)
        .agg(
            *(
                scan.summary(name, struct(*order)).alias(name)
                for name, scan in scans.items()
            )
        )
        .withColumns(
            {
                carry_cols[name]: scan.across_slices(name, slice_window)
                for name, scan in scans.items()
            }
        )
        .drop(*scans)
    )
    local_df = _scan_groups(sliced, [*keys, _SLICE], order, scans)
    return (
        null_safe_join(local_df, broadcast(carry_df), [*keys, _SLICE])
        .withColumns(
            {
                name: scan.combine(col(name), col(carry_cols[name]))
                for name, scan in scans.items()
            }
        )
        .drop(_SLICE, *carry_cols.values())
    )


def _with_scan_inputs(df: DataFrame, scans: dict[str, Scan]) -> DataFrame:
    return df.withColumns({name: scan.value for name, scan in scans.items()})


def _scan_groups(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[ColumnOrName],
    scans: dict[str, Scan],
) -> DataFrame:
    window = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumns(
        {name: scan.within_slice(name, window) for name, scan in scans.items()}
    )


def sort_and_number(
    df: DataFrame, order: Sequence[ColumnOrName], output_col: str
) -> DataFrame:
    """Sort `df` and add a 1-based row number with a single shuffle. Partitions and rows stay in sorted order."""
    sliced = checkpoint(
        df.orderBy(*order).withColumns(
            {_SLICE: spark_partition_id(), output_col: monotonically_increasing_id()}
        )
    )
    # The ids are consecutive within a partition, so one offset per partition makes them globally consecutive.
    rows_before = null_to_zero(
        F.sum("rows").over(_before_current_row(Window.orderBy(_SLICE)))
    )
    offsets = (
        sliced.groupBy(_SLICE)
        .agg(count("*").alias("rows"), F.min(output_col).alias("first_id"))
        .select(_SLICE, (rows_before + 1 - col("first_id")).alias("_shift"))
    )
    return sliced.join(broadcast(offsets), _SLICE).select(
        (col(output_col) + col("_shift")).alias(output_col), *df.columns
    )


def with_running_total(
    df: DataFrame,
    keys: Sequence[str],
    period_col: str,
    value_col: str,
    output_col: str,
    *,
    hot: HotKeys | None = None,
) -> DataFrame:
    """Add each group's cumulative sum of `value_col` over the current and all earlier calendar periods.

    Rows in the same period share a total. The null period sorts first, and the total is null until the first non-null
    value. Hot keys are pre-aggregated per period on the map side, and only those sums go through the window.
    """
    hot = HotKeys(df, keys) if hot is None else hot
    window = (
        Window.partitionBy(*keys)
        .orderBy(period_col)
        .rangeBetween(Window.unboundedPreceding, Window.currentRow)
    )
    non_hot_df = df.filter(~hot.matches).withColumn(
        output_col, F.sum(value_col).over(window)
    )
    if not hot:
        return non_hot_df
    hot_df = df.filter(hot.matches)
    period_sums = hot_df.groupBy(*keys, period_col).agg(
        F.sum(value_col).alias(output_col)
    )
    running_totals = materialize(
        period_sums.withColumn(output_col, F.sum(output_col).over(window))
    )
    return non_hot_df.unionByName(
        lookup_join(hot_df, running_totals, [*keys, period_col], null_safe=True)
    )


def find_missing_ranges(df: DataFrame, keys: Sequence[str], seq_col: str) -> DataFrame:
    """Find gaps between each group's minimum and maximum integer, as inclusive (first_missing, last_missing) ranges."""
    return (
        scan_in_order(
            materialize(_find_run_boundaries(df, keys, seq_col)),
            keys,
            [seq_col],
            below=previous_non_null(seq_col),
        )
        .filter(col("starts_run") & (col("below") + 1 < col(seq_col)))
        .select(
            *keys,
            (col("below") + 1).alias("first_missing"),
            (col(seq_col) - 1).alias("last_missing"),
        )
    )


def _find_run_boundaries(df: DataFrame, keys: Sequence[str], seq_col: str) -> DataFrame:
    """Return the values that start or end a run of consecutive integers, within blocks of 64.

    Each block is packed into a 64-bit bitmap before the shuffle, so dense sequences are cheap to shuffle.
    """
    value = col(seq_col).cast("bigint")
    bits = col("bits")
    is_run_start = bit_get(bits.bitwiseAND(bitwise_not(shiftleft(bits, 1))), "bit") == 1
    is_run_end = (
        bit_get(bits.bitwiseAND(bitwise_not(shiftrightunsigned(bits, 1))), "bit") == 1
    )
    return (
        df.groupBy(*keys, (value - pmod(value, 64)).alias("block"))
        .agg(bit_or(bit_mask(value)).alias("bits"))
        .withColumn("bit", explode(sequence(lit(0), lit(63))))
        .filter(is_run_start | is_run_end)
        .select(
            *keys,
            (col("block") + col("bit")).alias(seq_col),
            is_run_start.alias("starts_run"),
        )
    )
