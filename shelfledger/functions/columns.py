"""Small helpers for building column expressions."""

import operator
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    coalesce,
    col,
    inline,
    lit,
    pmod,
    struct,
    when,
)

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    """Convert a column name to a Column. An existing Column is returned unchanged."""
    return col(value) if isinstance(value, str) else value


def all_not_null(*columns: ColumnOrName) -> Column:
    """Return true where all columns are non-null. Unlike `dropna`, this filter is pushed down to the Parquet scan."""
    return reduce(operator.and_, (as_column(column).isNotNull() for column in columns))


def null_to_zero(value: ColumnOrName) -> Column:
    """Replace null with 0."""
    return coalesce(value, lit(0))


def sum_where(condition: Column, value: ColumnOrName) -> Column:
    """Sum `value` over the rows matching `condition`, returning 0 if there are none."""
    return null_to_zero(F.sum(when(condition, as_column(value))))


def integer_divide(dividend: ColumnOrName, divisor: Column | int) -> Column:
    """Perform exact integer division, truncating towards zero."""
    return call_function("div", as_column(dividend), lit(divisor))


def safe_ratio(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Return `numerator / denominator` as a double, or null if the denominator is not positive."""
    denominator = as_column(denominator)
    return when(
        denominator > 0,
        as_column(numerator).cast("double") / denominator.cast("double"),
    )


def bit_mask(position: Column) -> Column:
    """Return a 64-bit mask with only the bit at `position` modulo 64 set."""
    return call_function(
        "shiftleft", lit(1).cast("bigint"), pmod(position, 64).cast("int")
    )


def with_columns_evaluated_once(df: DataFrame, **exprs: Column) -> DataFrame:
    """Add columns that are evaluated once per row, regardless of how many downstream filters reference them.

    Predicate pushdown inlines a projected expression into every pushed filter, so a date would be parsed up to four
    times. Spark doesn't inline generator output. Filters on other columns are still pushed down to the scan.
    """
    # Project the expressions first, because subexpression elimination applies to the projection but not the generator.
    temp_columns = {f"_parsed_{name}": expr for name, expr in exprs.items()}
    fields = struct(
        *(col(temp_name).alias(name) for name, temp_name in zip(exprs, temp_columns))
    )
    return (
        df.withColumns(temp_columns)
        .select("*", inline(array(fields)))
        .drop(*temp_columns)
    )
