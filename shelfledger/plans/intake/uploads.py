"""Ingestion and auditing of raw store uploads, given as one row per file: file_key, landed_at and body."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    col,
    get,
    isnull,
    octet_length,
    posexplode_outer,
    sha2,
    struct,
    transform,
    when,
)

from shelfledger.functions import raw_files
from shelfledger.functions.columns import all_not_null, with_columns_evaluated_once
from shelfledger.functions.numbers import parse_integer
from shelfledger.operators.groups import with_group_aggregates
from shelfledger.sources.layouts import STOCK_MOVE_COLUMNS
from shelfledger.sources.scratch import checkpoint, new_scratch_path
from shelfledger.sources.tables import read_table, write_table


def is_csv() -> Column:
    """Return true for CSV files, which hold the stock movements."""
    return col("file_key").endswith(".csv")


def has_movement_header() -> Column:
    """Return true if the header's field count matches the stock movement schema; never null."""
    return col("header_fields").eqNullSafe(len(STOCK_MOVE_COLUMNS))


def body_digest() -> Column:
    """Return the SHA-256 digest of the body, used to detect duplicates without shuffling file contents."""
    return sha2("body", 256)


def with_header(files: DataFrame) -> DataFrame:
    """Add each file's `text` and `header_fields`; the latter is null unless the file is a CSV with a header."""
    with_text = files.withColumn("text", raw_files.strip_byte_order_mark("body"))
    return with_columns_evaluated_once(
        with_text,
        header_fields=when(
            is_csv(), raw_files.field_count(raw_files.header_line("text"))
        ),
    )


def extract_movements(files: DataFrame) -> DataFrame:
    """Return file_key, line_no and the movement columns for each data line of CSV files with the expected field count.

    Columns are mapped by position, ignoring header names. Short lines are padded and long lines truncated. `numbian`
    is parsed as an integer, and the other fields remain strings.
    """
    return _parse_uploads(files).filter(has_movement_header()).drop("header_fields")


def ingest_uploads(files: DataFrame, folder: str) -> tuple[DataFrame, DataFrame]:
    """Write the `table=movements` and `table=rejected_files` partitions to a new `folder` in one pass and return both.

    CSV files whose header has the wrong field count are rejected and listed with that count (null without a header).
    """
    destination = when(has_movement_header(), "movements").otherwise("rejected_files")
    stored = write_table(
        _parse_uploads(files).withColumn("table", destination), folder, ["table"]
    )
    movements, rejected = (
        stored.filter(col("table") == name) for name in ("movements", "rejected_files")
    )
    return movements.drop("table", "header_fields"), rejected.select(
        "file_key", "header_fields"
    )


def _parse_uploads(files: DataFrame) -> DataFrame:
    """Return the `extract_movements` rows with `header_fields`, plus one placeholder row per rejected CSV file."""
    all_lines = when(has_movement_header(), raw_files.split_lines("text"))
    is_data_line = (col("line_no") > col("header_line_no")) & ~raw_files.is_blank(
        "line"
    )
    lines = (
        with_header(files.filter(is_csv()))
        .withColumn("header_line_no", raw_files.header_line_no("text"))
        .select(
            "file_key",
            "header_fields",
            "header_line_no",
            posexplode_outer(all_lines).alias("index", "line"),
        )
        .withColumn("line_no", col("index").cast("bigint") + 1)
        .filter(is_data_line | col("line").isNull())
    )
    movement_columns = (
        raw_files.field_value(get("fields", index)).alias(name)
        for index, name in enumerate(STOCK_MOVE_COLUMNS)
    )
    return (
        with_columns_evaluated_once(lines, fields=raw_files.split_fields("line"))
        .select("file_key", "header_fields", "line_no", *movement_columns)
        .withColumn("numbian", parse_integer("numbian"))
    )


def audit_files(files: DataFrame) -> DataFrame:
    """Return each file's size, line counts, header field count and ragged line counts.

    For non-empty duplicates, `copy_of` identifies the earliest file with the same content.
    """
    file_stats = checkpoint(_compute_file_stats(files))
    with_original = with_group_aggregates(
        file_stats, ["digest"], original=F.min(struct("landed_at", "file_key"))
    )
    is_duplicate = (col("byte_count") > 0) & (
        col("original.file_key") != col("file_key")
    )
    return with_original.withColumn(
        "copy_of", when(is_duplicate, col("original.file_key"))
    ).drop("landed_at", "digest", "original")


def _compute_file_stats(files: DataFrame) -> DataFrame:
    """Compute per-file statistics. File bodies are dropped in the scan stage, so they are never shuffled."""
    header_fields = col("header_fields")
    field_counts = transform(
        raw_files.split_lines("text"),
        lambda line: when(~raw_files.is_blank(line), raw_files.field_count(line)),
    )
    trailing_empty_count = (~raw_files.ends_mid_line("text")).cast("bigint")

    def count_lines_where(predicate) -> Column:
        return array_size(F.filter("widths", predicate)).cast("bigint")

    return with_columns_evaluated_once(with_header(files), widths=field_counts).select(
        "file_key",
        "landed_at",
        body_digest().alias("digest"),
        octet_length("body").cast("bigint").alias("byte_count"),
        (array_size("widths") - trailing_empty_count).alias("line_count"),
        (count_lines_where(isnull) - trailing_empty_count).alias("blank_lines"),
        header_fields,
        when(
            all_not_null(header_fields),
            count_lines_where(lambda field_count: field_count < header_fields),
        ).alias("short_lines"),
        when(
            all_not_null(header_fields),
            count_lines_where(lambda field_count: field_count > header_fields),
        ).alias("long_lines"),
    )


def stock_csv_ingest(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load the stores' raw CSV uploads into a single movements table."""
    movements, _ = ingest_uploads(
        read_table(spark, data_dir, "landing_files"),
        output or new_scratch_path(spark, "uploads"),
    )
    return movements


def landing_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each upload's size, line counts, header field count and ragged lines, and whether it is a duplicate."""
    return audit_files(read_table(spark, data_dir, "landing_files"))
