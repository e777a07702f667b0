"""Parse lines and fields from uploaded files, each stored as a single string value.

Lines end with LF, CRLF or CR. A field may be enclosed in double quotes, inside which commas are literal and quotes
are escaped with a backslash. Spark's CSV reader doesn't expose the line numbers or field counts that validation needs.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_size,
    concat,
    length,
    lit,
    octet_length,
    regexp_count,
    regexp_extract,
    regexp_extract_all,
    replace,
    split,
    substr,
    trim,
    when,
)

from shelfledger.functions.columns import ColumnOrName, as_column
from shelfledger.functions.text import empty_as_null, matches

_BYTE_ORDER_MARK = "\ufeff"
_LINE_END = r"\r\n|\r|\n"
_LEADING_BLANK_LINES = r"\A(?:[ \r\n]*[\r\n])?+"
# Possessive quantifiers keep the regex engine's stack depth constant regardless of field length.
_QUOTED_FIELD = r'"(?:[^"\\]++|\\"?+)*+"'


def strip_byte_order_mark(content: ColumnOrName) -> Column:
    """Remove the leading byte order mark (BOM), if present."""
    content = as_column(content)
    return when(
        content.startswith(_BYTE_ORDER_MARK), substr(content, lit(2))
    ).otherwise(content)


def split_lines(text: ColumnOrName) -> Column:
    """Split the text into lines. A trailing line terminator yields an empty last element, which is not a line."""
    unix_text = replace(replace(text, lit("\r\n"), lit("\n")), lit("\r"), lit("\n"))
    return split(unix_text, "\n")


def ends_mid_line(text: ColumnOrName) -> Column:
    """Return true if the text is non-empty and has no trailing line terminator."""
    text = as_column(text)
    return ~((text == "") | text.endswith("\n") | text.endswith("\r"))


def is_blank(line: ColumnOrName) -> Column:
    """Return true if the line is empty or contains only spaces."""
    return trim(line) == ""


def header_line(text: ColumnOrName) -> Column:
    """Return the first non-blank line, or null if there is none."""
    return empty_as_null(
        regexp_extract(text, _LEADING_BLANK_LINES + r"( *+[^\r\n]++)", 1)
    )


def header_line_no(text: ColumnOrName) -> Column:
    """Return the 1-based line number of the first non-blank line."""
    return (
        regexp_count(regexp_extract(text, _LEADING_BLANK_LINES, 0), lit(_LINE_END)) + 1
    )


def split_fields(line: ColumnOrName) -> Column:
    """Split a CSV line into fields, preserving their quotes."""
    line = as_column(line)
    quoted_fields = regexp_extract_all(
        concat(line, lit(",")), lit(f"({_QUOTED_FIELD}|[^,]*+),"), 1
    )
    return when(line.contains('"'), quoted_fields).otherwise(split(line, ","))


def field_count(line: ColumnOrName) -> Column:
    """Return the number of fields in a CSV line, or null for a null line."""
    line = as_column(line)
    comma_count = octet_length(line) - octet_length(replace(line, lit(",")))
    return when(line.contains('"'), array_size(split_fields(line))).otherwise(
        comma_count + 1
    )


def field_value(field: ColumnOrName) -> Column:
    """Unquote and unescape a CSV field, returning null if the value is empty."""
    field = as_column(field)
    unquoted = replace(substr(field, lit(2), length(field) - 2), lit('\\"'), lit('"'))
    return (
        when(field.isin("", '""'), None)
        .when(field.startswith('"') & matches(field, _QUOTED_FIELD), unquoted)
        .otherwise(field)
    )
