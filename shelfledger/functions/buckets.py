"""Bucket values into labeled ranges."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, when

from shelfledger.functions.columns import ColumnOrName, as_column


def range_label(
    value: ColumnOrName, ranges: Sequence[tuple[int, int, str]], default: str
) -> Column:
    """Return the label of the first (low, high, label) range containing the value. Bounds are inclusive.

    Null and unmatched values get `default`.
    """
    value = as_column(value)
    return coalesce(
        *(when(value.between(low, high), label) for low, high, label in ranges),
        lit(default)
    )
