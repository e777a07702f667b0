"""CSV exports of the weekly stock figures."""

from pyspark.sql import DataFrame, SparkSession

from shelfledger.operators.ordered import sort_and_number
from shelfledger.plans.stock.weekly_balance import (
    BALANCE_SCHEMA,
    SERIES_KEYS,
    sorted_weekly_balances,
    weekly_changes,
)
from shelfledger.session import (
    SHUFFLE_PARTITIONS_SETTING,
    session_settings,
    get_shuffle_partitions,
)
from shelfledger.sources import layouts
from shelfledger.sources.csv_files import (
    SOURCE_FORMAT,
    CsvFormat,
    read_delivery,
    read_export,
    write_csv,
    write_csv_per_key,
)
from shelfledger.sources.folders import require_unused_path
from shelfledger.sources.object_store import ObjectStoreConfig, configure_object_store
from shelfledger.sources.scratch import new_scratch_path
from shelfledger.sources.tables import read_table

# The CSV header that regional consumers expect.
DELIVERY_HEADER = [
    "area",
    "smallLei",
    "typeColorId",
    "weekofyear",
    "sumstock",
    "sumsumstock",
]
# Spark pads part file numbers to five digits, so more files than this would not sort correctly by name.
_MAX_FILES = 100_000


def export_weekly_balance(
    spark: SparkSession,
    goods_path: str,
    moves_path: str,
    output: str,
    *,
    store: ObjectStoreConfig | None = None,
    csv_format: CsvFormat = SOURCE_FORMAT,
    one_file: bool = True,
) -> None:
    """Read the product and movement exports and write the weekly balances as one sorted CSV file per region.

    `output` must not exist yet. The output is not read back; use `read_weekly_balance` for that.
    """
    configure_object_store(spark, store)
    require_unused_path(spark, output)
    goods = read_export(spark, goods_path, layouts.GOODS_COLUMNS, csv_format)
    moves = read_export(spark, moves_path, layouts.STOCK_MOVE_COLUMNS, csv_format)
    write_csv_per_key(
        sorted_weekly_balances(goods, moves).toDF(*DELIVERY_HEADER),
        output,
        "area",
        one_file,
    )


def read_weekly_balance(spark: SparkSession, output: str) -> DataFrame:
    """Read the exported weekly balances from `output`."""
    return read_delivery(spark, output, BALANCE_SCHEMA)


def export_change_listing(goods: DataFrame, moves: DataFrame, output: str) -> DataFrame:
    """Write the weekly changes as CSV, numbered by line_no and globally sorted across files in file name order.

    `output` must not exist yet. Returns the numbered rows.
    """
    spark = moves.sparkSession
    require_unused_path(spark, output)
    with session_settings(
        spark,
        {
            SHUFFLE_PARTITIONS_SETTING: str(
                min(get_shuffle_partitions(spark), _MAX_FILES)
            )
        },
    ):
        numbered_changes = sort_and_number(
            weekly_changes(goods, moves), [*SERIES_KEYS, "weekofyear"], "line_no"
        )
    write_csv(numbered_changes, output)
    return numbered_changes


def sorted_weekly_change_export(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export weekly stock changes with row numbers, globally sorted across all output files."""
    goods = read_table(spark, data_dir, "goods")
    moves = read_table(spark, data_dir, "stock_moves")
    return export_change_listing(
        goods, moves, output or new_scratch_path(spark, "change-listing")
    )
