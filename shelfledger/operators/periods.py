"""Range join between days and the periods that cover them, using binning to avoid a cross join."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    datediff,
    explode,
    greatest,
    inline,
    least,
    lit,
    sequence,
    struct,
)

from shelfledger.functions.columns import ColumnOrName, integer_divide
from shelfledger.functions.dates import date_literal
from shelfledger.operators.joins import repartition_evenly

_FAN_OUT = 16
# Block sizes in days. Sixteen blocks of the largest size cover the full date range (years 0001 to 9999).
_BLOCK_DAYS = [_FAN_OUT**level for level in range(6)]


def best_covering_period(
    days: DataFrame,
    periods: DataFrame,
    keys: Sequence[str],
    *,
    day: str,
    first: str,
    last: str,
    rank: str
) -> DataFrame:
    """Return the maximum `rank` per distinct (keys, day) among the periods with the same keys that cover the day.

    Period bounds are inclusive, and a null bound is open-ended. Unmatched days and rows with null keys are dropped.

    Each period is split into a few dozen aligned blocks of 1, 16, 256, ... days, and only the maximum rank is kept per
    block. Each day is then joined to the six blocks that contain it. The cost is linear in days plus periods, however
    many periods overlap for a key. Spark estimates the size of the blocks from the much smaller periods table, so the
    periods are repartitioned before they are exploded and a merge hint prevents a broadcast.
    """
    block_days = explode(lit(_BLOCK_DAYS)).alias("block_days")
    intervals = repartition_evenly(periods).select(
        *keys,
        rank,
        _day_ordinal(greatest(first, date_literal(date.min))).alias("start"),
        (_day_ordinal(least(last, date_literal(date.max))) + 1).alias("stop"),
        block_days,
    )
    max_rank_per_block = (
        intervals.select(
            *keys,
            rank,
            "block_days",
            inline(
                _boundary_block_ranges(col("start"), col("stop"), col("block_days"))
            ),
        )
        .filter(col("low") < col("high"))
        .withColumn("block", explode(sequence("low", col("high") - 1)))
        .groupBy(*keys, "block_days", "block")
        .agg(F.max(rank).alias(rank))
    )
    return (
        days.select(*keys, day)
        .distinct()
        .select("*", block_days)
        .withColumn("block", integer_divide(_day_ordinal(day), col("block_days")))
        .join(max_rank_per_block.hint("merge"), [*keys, "block_days", "block"])
        .groupBy(*keys, day)
        .agg(F.max(rank).alias(rank))
    )


def _day_ordinal(day: ColumnOrName) -> Column:
    return datediff(day, date_literal(date.min))


def _boundary_block_ranges(start: Column, stop: Column, block_days: Column) -> Column:
    """Return the two ranges [low, high) of full blocks at the ends of [start, stop) not covered by a larger block."""

    def full_block_range(block_size: Column) -> tuple[Column, Column]:
        return integer_divide(start + block_size - 1, block_size), integer_divide(
            stop, block_size
        )

    low, high = full_block_range(block_days)
    inner_low, inner_high = (
        block * _FAN_OUT for block in full_block_range(block_days * _FAN_OUT)
    )
    left_end = least(high, inner_low)
    return array(
        struct(low.alias("low"), left_end.alias("high")),
        struct(greatest(low, left_end, inner_high).alias("low"), high.alias("high")),
    )
