"""Date and TIMESTAMP_NTZ parsing for export data, plus calendar arithmetic.

Each parser accepts only valid Gregorian dates in its documented format, in the years 0001 to 9999. Parsers validate
the format and then convert, which is faster than datetime pattern parsing and never uses the session time zone.
"""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    date_sub,
    datediff,
    dayofmonth,
    extract,
    hour,
    last_day,
    lit,
    make_date,
    minute,
    octet_length,
    second,
    translate,
    trunc,
    weekday,
    when,
)

from shelfledger.functions.columns import ColumnOrName, as_column, integer_divide
from shelfledger.functions.text import matches

_YEAR = "(?!0000)[0-9]{4}"
_ISO_DATE = _YEAR + "-[0-9]{2}-[0-9]{2}"
_CLOCK_TIME = "(?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]"


def compact_date(text: ColumnOrName) -> Column:
    """Parse a date in yyyyMMdd format."""
    number = when(octet_length(text) == 8, as_column(text).try_cast("int"))
    year = integer_divide(number, 10_000)
    month = integer_divide(number, 100) % 100
    day = number % 100
    # Eight bytes that parse to an eight-digit number can't contain a sign or space, so most rows skip the regex.
    is_digits = (number >= 10_000_000) | matches(text, _YEAR + "[0-9]{4}")
    is_in_month = (day <= 28) | (
        day <= dayofmonth(last_day(make_date(year, month, lit(1))))
    )
    return when(
        is_digits & month.between(1, 12) & (day >= 1),
        when(is_in_month, make_date(year, month, day)),
    )


def iso_date(text: ColumnOrName) -> Column:
    """Parse a date in yyyy-MM-dd format."""
    return when(matches(text, _ISO_DATE), as_column(text).try_cast("date"))


def parse_lenient_date(text: ColumnOrName) -> Column:
    """Parse a date in any known point-of-sale format: yyyy-MM-dd, yyyy-MM-dd 00:00:00, yyyy/M/d or yyyyMMdd."""
    return (
        when(
            matches(text, _ISO_DATE + "(?: 00:00:00)?"),
            as_column(text).try_cast("date"),
        )
        .when(
            matches(text, _YEAR + "/[0-9]{1,2}/[0-9]{1,2}"),
            translate(text, "/", "-").try_cast("date"),
        )
        .otherwise(compact_date(text))
    )


def parse_iso_timestamp(text: ColumnOrName) -> Column:
    """Parse a TIMESTAMP_NTZ in yyyy-MM-dd HH:mm:ss format."""
    return when(
        matches(text, f"{_ISO_DATE} {_CLOCK_TIME}"),
        as_column(text).try_cast("timestamp_ntz"),
    )


def combine_date_and_time(date_col: ColumnOrName, time_col: ColumnOrName) -> Column:
    """Build a TIMESTAMP_NTZ from a date (DATE or yyyy-MM-dd string) and an HH:mm:ss string."""
    return parse_iso_timestamp(
        concat(as_column(date_col).cast("string"), lit(" "), as_column(time_col))
    )


def date_literal(value: date) -> Column:
    """Return a date literal that doesn't depend on the time zone of any process."""
    return lit(value.isoformat()).cast("date")


def week_start(date_col: ColumnOrName) -> Column:
    """Return the Monday of the week containing the date."""
    return date_sub(date_col, weekday(date_col))


def month_start(date_col: ColumnOrName) -> Column:
    """Truncate the date to the first day of the month."""
    return trunc(date_col, "month")


def iso_year(date_col: ColumnOrName) -> Column:
    """Return the ISO week-numbering year, e.g. 2020 for 2019-12-30."""
    return extract(lit("YEAROFWEEK"), date_col)


def month_ordinal(date_col: ColumnOrName) -> Column:
    """Return a sequential month index for computing differences in calendar months."""
    return F.year(date_col) * 12 + F.month(date_col)


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the wall-clock difference between two TIMESTAMP_NTZ values in whole seconds."""
    return second_ordinal(end) - second_ordinal(start)


def second_ordinal(timestamp: ColumnOrName) -> Column:
    """Return wall-clock seconds since 0001-01-01, for bucketing TIMESTAMP_NTZ values into intervals."""
    days = datediff(as_column(timestamp).cast("date"), date_literal(date.min)).cast(
        "bigint"
    )
    return (
        days * 86_400
        + hour(timestamp) * 3_600
        + minute(timestamp) * 60
        + second(timestamp)
    )
