"""Numeric parsing for export data."""

from pyspark.sql import Column
from pyspark.sql.functions import lit, substring_index, when

from shelfledger.functions.columns import ColumnOrName, as_column
from shelfledger.functions.text import matches

MONEY = "decimal(18,4)"
MONEY_TOTAL = "decimal(38,4)"

# Nearly all quantities are single digits, and a set lookup is several times cheaper than a regex match.
_SINGLE_DIGITS = [str(number) for number in range(-9, 10)]
_INTEGER_PATTERN = r" *[+-]?[0-9]+(?:\.[0-9]*)? *"

_MANTISSA = r"[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)"
_ZERO_MANTISSA = r"[+-]?(?:0+(?:\.0*)?|\.0+)"
_EXPONENT = r"[eE][+-]?[0-9]+"
_UNDERFLOW_EXPONENT = r"[eE]-0*[1-9][0-9]{5,}"


def parse_integer(text: ColumnOrName) -> Column:
    """Parse a 32-bit integer from ASCII digits, allowing a sign and surrounding spaces. Fractions are truncated."""
    text = as_column(text)
    integer_part = substring_index(text, ".", 1).try_cast("int")
    return when(text.isin(_SINGLE_DIGITS), text.try_cast("int")).when(
        matches(text, _INTEGER_PATTERN), integer_part
    )


def parse_money(text: ColumnOrName) -> Column:
    """Parse an amount as an exact decimal with scale 4, so sums don't depend on row order.

    Accepts a sign, decimal point, exponent and surrounding spaces, and rounds half away from zero. Returns null for
    `NaN`, currency symbols, commas and amounts that overflow the type.
    """
    amount = as_column(text).try_cast(MONEY)
    # The cast rejects 0e99 as too large, and takes minutes to round 1e-99999999.
    is_zero = matches(
        text, f" *(?:{_ZERO_MANTISSA}{_EXPONENT}|{_MANTISSA}{_UNDERFLOW_EXPONENT}) *"
    )
    return (
        when(matches(text, f" *{_MANTISSA} *"), amount)
        .when(is_zero, lit(0).cast(MONEY))
        .when(matches(text, f" *{_MANTISSA}{_EXPONENT} *"), amount)
    )


def parse_unsigned_decimal(text: ColumnOrName) -> Column:
    """Parse a price or score with up to nine integer digits and two decimal places, and no sign, unit or spaces."""
    return when(
        matches(text, r"[0-9]{1,9}(?:\.[0-9]{1,2})?"),
        as_column(text).try_cast("decimal(11,2)"),
    )


def parse_serial_number(text: ColumnOrName) -> Column:
    """Parse a serial number of 1 to 18 ASCII digits as a bigint, dropping leading zeros."""
    return when(matches(text, "[0-9]{1,18}"), as_column(text).try_cast("bigint"))
