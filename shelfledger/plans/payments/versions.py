"""Upserts and version history for payment lines that point-of-sale terminals resend or correct."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc, struct

from shelfledger.functions.columns import all_not_null, with_columns_evaluated_once
from shelfledger.functions.dates import parse_iso_timestamp
from shelfledger.operators.groups import top_n_per_group
from shelfledger.operators.hot_keys import HotKeys
from shelfledger.operators.ordered import (
    next_non_null,
    position,
    previous_non_null,
    scan_in_order,
)
from shelfledger.plans.tender_lines import (
    get_latest_versions,
    parse_line_amount,
    get_version_order_columns,
)
from shelfledger.sources.layouts import TENDER_COLUMNS, build_string_schema
from shelfledger.sources.scratch import new_scratch_path
from shelfledger.sources.stored_table import StoredTable, TableLayout
from shelfledger.sources.tables import read_table, write_table

_LATEST_LAYOUT = TableLayout(
    build_string_schema(TENDER_COLUMNS), keys=["id"], cluster="id"
)
_QUARANTINE_LAYOUT = TableLayout(build_string_schema(TENDER_COLUMNS))


def find_newer_versions(table: StoredTable, tenders: DataFrame) -> DataFrame:
    """Return incoming lines that are new or supersede a stored version, with that stored version as `replaced`."""
    version = struct(*get_version_order_columns())
    existing = table.lookup(tenders.select("id")).select(
        "id", version.alias("replaced")
    )
    incoming = get_latest_versions(tenders).join(existing, "id", "left")
    return incoming.filter(col("replaced").isNull() | (version > col("replaced")))


def upsert_tenders(tenders: DataFrame, folder: str, load: str) -> None:
    """Upsert a payment export into the latest-version table under `folder`. Idempotent per load name.

    New ids are inserted and outdated lines replaced, so loads can be applied in any order. Lines with a null id are
    quarantined.
    """
    latest, quarantine = _tables(tenders.sparkSession, folder)
    quarantine.commit(load, tenders.filter(col("id").isNull()))
    latest.commit(load, find_newer_versions(latest, tenders))


def read_latest_tenders(spark: SparkSession, folder: str) -> DataFrame:
    """Read the latest version of every line loaded by `upsert_tenders`, with all columns."""
    latest, _ = _tables(spark, folder)
    return latest.read()


def read_tenders_without_id(spark: SparkSession, folder: str) -> DataFrame:
    """Read the lines quarantined by `upsert_tenders`."""
    _, quarantine = _tables(spark, folder)
    return quarantine.read()


def _tables(spark: SparkSession, folder: str) -> tuple[StoredTable, StoredTable]:
    return StoredTable(spark, f"{folder}/latest", _LATEST_LAYOUT), StoredTable(
        spark, f"{folder}/quarantine", _QUARANTINE_LAYOUT
    )


def version_history(tenders: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of payment lines, with each version's validity interval and amount change.

    Rows with the same id and timestamp are deduplicated to the highest in version order. Unparseable timestamps are dropped.
    """
    attribute_columns = ["store_code", "summary_status"]
    valid_lines = with_columns_evaluated_once(
        tenders, valid_from=parse_iso_timestamp("modified_time")
    ).filter(all_not_null("id", "valid_from"))
    sort_keys = [
        desc(name)
        for name in get_version_order_columns(
            [*attribute_columns, "tender_detail_amount"]
        )
    ]
    versions = top_n_per_group(valid_lines, ["id", "valid_from"], sort_keys)
    history = scan_in_order(
        versions.select(
            "id", "valid_from", *attribute_columns, parse_line_amount().alias("amount")
        ),
        ["id"],
        ["valid_from"],
        hot=HotKeys(tenders.filter(all_not_null("id")), ["id"]),
        version_no=position(),
        valid_to=next_non_null("valid_from"),
        earlier=previous_non_null(struct("amount")),
    )
    amount_change = (col("amount") - col("earlier.amount")).alias("amount_change")
    return history.select(
        "id",
        col("version_no").cast("int"),
        "valid_from",
        "valid_to",
        *attribute_columns,
        "amount",
        amount_change,
    )


def tender_version_history(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write and return the audit history of every payment line."""
    history = version_history(read_table(spark, data_dir, "tenders"))
    return write_table(history, output or new_scratch_path(spark, "version-history"))
