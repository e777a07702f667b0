"""String matching and normalization."""

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    concat,
    length,
    lit,
    nullif,
    octet_length,
    regexp_replace,
    sha2,
    substring,
    translate,
    upper,
    when,
)

from shelfledger.functions.columns import ColumnOrName, as_column

_READABLE_NAME_LENGTH = 40


def matches(text: ColumnOrName, pattern: str) -> Column:
    """Return true if the entire string, including any trailing newline, matches the regex."""
    return as_column(text).rlike(rf"\A(?:{pattern})\z")


def empty_as_null(text: ColumnOrName) -> Column:
    """Replace an empty string with null."""
    return nullif(text, lit(""))


def with_empty_as_null(df: DataFrame) -> DataFrame:
    """Replace empty strings with null in every string column, matching the CSV reader."""
    return df.withColumns(
        {name: empty_as_null(name) for name, dtype in df.dtypes if dtype == "string"}
    )


def ascii_upper(text: ColumnOrName) -> Column:
    """Convert ASCII letters to uppercase, leaving other characters unchanged."""
    translated = translate(text, string.ascii_lowercase, string.ascii_uppercase)
    return when(length(text) == octet_length(text), upper(text)).otherwise(translated)


def ascii_lower(text: ColumnOrName) -> Column:
    """Convert ASCII letters to lowercase, leaving other characters unchanged."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def safe_folder_name(key: ColumnOrName, ascii_only: bool = False) -> Column:
    """Build a short, unique directory name (sanitized prefix plus hash) for any key, including null and empty keys.

    The hash prevents collisions between keys that are too long for a file name or differ only in case or punctuation.
    """
    text = as_column(key).cast("string")
    unsafe_pattern = "[^0-9A-Za-z]" if ascii_only else r"[^0-9\p{L}]"
    prefix = regexp_replace(
        substring(text, 1, _READABLE_NAME_LENGTH), unsafe_pattern, "_"
    )
    return coalesce(
        concat(prefix, lit("-"), substring(sha2(text, 256), 1, 24)), lit("null")
    )
