"""Parsing, filtering and deduplication of payment lines, shared by all payment and payer reports."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bitwise_not, col, desc, isnull, struct, trim, xxhash64

from shelfledger.functions.columns import all_not_null, with_columns_evaluated_once
from shelfledger.functions.dates import combine_date_and_time, iso_date
from shelfledger.functions.numbers import parse_money
from shelfledger.functions.text import ascii_upper, empty_as_null
from shelfledger.operators.groups import top_n_per_group
from shelfledger.sources.layouts import TENDER_COLUMNS, get_leading_columns
from shelfledger.sources.scratch import materialize

PAYER_COLUMN = "tender_openid"


def parse_line_amount() -> Column:
    """Parse the line's exact amount, which is negative for refunds."""
    return parse_money("tender_detail_amount")


def parse_line_timestamp() -> Column:
    """Parse the line's transaction timestamp, in the store's local time."""
    return combine_date_and_time("sale_date", "sale_time")


def is_order_type(order_type: str) -> Column:
    """Return a predicate for lines of the given order type: 'sale', 'refund' or 'void'."""
    return col("order_type") == order_type


def clean_store_code() -> Column:
    """Trim and uppercase the store code, returning null if it is blank."""
    return ascii_upper(empty_as_null(trim("store_code")))


def with_clean_store_code(tenders: DataFrame) -> DataFrame:
    """Replace `store_code` with its normalized value."""
    return tenders.withColumn("store_code", clean_store_code())


def get_dated_lines(tenders: DataFrame) -> DataFrame:
    """Parse the sale date into `sale_day` and drop lines without a valid date."""
    return with_columns_evaluated_once(tenders, sale_day=iso_date("sale_date")).filter(
        all_not_null("sale_day")
    )


def with_amount(tenders: DataFrame) -> DataFrame:
    """Add the parsed `amount` column, which is null for unparseable values."""
    return with_columns_evaluated_once(tenders, amount=parse_line_amount())


def get_valid_store_lines(tenders: DataFrame) -> DataFrame:
    """Return the lines with a non-null store code, sale day and amount."""
    return with_amount(get_dated_lines(tenders)).filter(
        all_not_null("store_code", "amount")
    )


def get_purchases(tenders: DataFrame) -> DataFrame:
    """Return the sale lines with a valid date and a non-null payer."""
    return get_dated_lines(
        tenders.filter(is_order_type("sale") & all_not_null(PAYER_COLUMN))
    )


def get_version_order_columns(columns: Sequence[str] = TENDER_COLUMNS) -> list[str]:
    """Return the sort columns that rank a line's versions, limited to those that can affect the selected `columns`.

    The latest version has the greatest modified_time. Ties go to the greatest row, compared column by column, so the
    result is deterministic regardless of arrival order. All values are compared as strings, with nulls lowest.
    """
    tiebreakers = (
        name
        for name in get_leading_columns(TENDER_COLUMNS, columns)
        if name not in ("id", "modified_time")
    )
    return ["modified_time", *tiebreakers]


def get_latest_versions(
    tenders: DataFrame, columns: Sequence[str] = TENDER_COLUMNS
) -> DataFrame:
    """Return the selected columns of the latest version of each line. Lines with a null id are dropped.

    Only the selected columns are shuffled. The others are used as tiebreakers only for the few lines whose latest
    versions share a modified_time but differ in the selected columns.
    """
    lines = tenders.filter(all_not_null("id"))
    if set(get_version_order_columns(columns)) <= {"modified_time", *columns}:
        return _deduplicate_by_id(lines, columns)
    payload = struct(*columns).alias("wanted")
    digest = xxhash64(payload, *map(isnull, columns))
    latest = F.max(struct("modified_time", digest.alias("digest"), payload))
    # Among the versions with the latest modified_time, inverting the bits selects the lowest digest, not the highest.
    latest_min_digest = F.max(
        struct("modified_time", bitwise_not(digest).alias("digest"))
    )
    has_conflict = latest["digest"] != bitwise_not(latest_min_digest["digest"])
    candidates = materialize(
        lines.groupBy("id").agg(
            latest["wanted"].alias("wanted"), has_conflict.alias("disputed")
        )
    )
    conflicting_lines = lines.join(
        materialize(candidates.filter("disputed").select("id")), "id", "left_semi"
    )
    return (
        candidates.filter("NOT disputed")
        .select("wanted.*")
        .union(_deduplicate_by_id(conflicting_lines, columns))
    )


def _deduplicate_by_id(lines: DataFrame, columns: Sequence[str]) -> DataFrame:
    return top_n_per_group(
        lines, ["id"], [desc(name) for name in get_version_order_columns(columns)]
    ).select(*columns)
