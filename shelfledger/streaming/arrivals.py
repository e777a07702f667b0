"""Streaming file sources. `files_per_batch` limits the size of each micro-batch."""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    arrow_udf,
    col,
    format_string,
    raise_error,
    when,
    xxhash64,
)
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from shelfledger.sources.csv_files import SOURCE_FORMAT, CsvFormat
from shelfledger.sources.layouts import build_string_schema
from shelfledger.sources.text_files import WHOLE_FILE_OPTIONS, as_landing_files

FILES_PER_BATCH = 1_000

_RAGGED_COLUMN = "_ragged"


def read_csv_stream(
    spark: SparkSession,
    folder: str,
    columns: Sequence[str],
    files_per_batch: int = FILES_PER_BATCH,
    csv_format: CsvFormat = SOURCE_FORMAT,
) -> DataFrame:
    """Stream CSV exports with a header row as string columns mapped by position. Ragged rows are padded or truncated.

    A header with the wrong column count fails its batch before anything is written. The job can resume once the file
    is fixed in place. Files whose names start with `_` or `.` are considered incomplete and skipped until renamed.
    """
    # Read headers as data rows. Spark only flags a wrong column count as a corrupt record if it parses all columns.
    options = {
        "header": False,
        "columnPruning": False,
        "columnNameOfCorruptRecord": _RAGGED_COLUMN,
    }
    reader = _build_stream_reader(spark, files_per_batch).options(
        **csv_format.read_options() | options
    )
    df = reader.schema(build_string_schema([*columns, _RAGGED_COLUMN])).csv(folder)
    file_path = col("_metadata.file_path")
    block_start = col("_metadata.file_block_start")
    is_header = _differs_from_previous(xxhash64(file_path, block_start)) & (
        block_start == 0
    )
    header_error = raise_error(
        format_string(f"%s should have {len(columns)} columns", file_path)
    )
    return df.filter(
        when(~is_header, True).when(col(_RAGGED_COLUMN).isNotNull(), header_error)
    ).select(*columns)


def read_parquet_stream(
    spark: SparkSession,
    folder: str,
    schema: StructType | str,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Stream Parquet files with a fixed schema."""
    return _build_stream_reader(spark, files_per_batch).schema(schema).parquet(folder)


def read_landing_stream(
    spark: SparkSession, folder: str, files_per_batch: int = FILES_PER_BATCH
) -> DataFrame:
    """Stream raw uploads as one row (file_key, landed_at, body) per file."""
    return as_landing_files(
        _build_stream_reader(spark, files_per_batch).text(folder, **WHOLE_FILE_OPTIONS),
        folder,
    )


def _build_stream_reader(spark: SparkSession, files_per_batch: int) -> DataStreamReader:
    # By default, Spark ignores files more than a week older than the newest file it has seen.
    return spark.readStream.options(
        maxFilesPerTrigger=files_per_batch, maxFileAge="36500d"
    )


def _differs_from_previous(column: Column) -> Column:
    """Flag the first row of each partition and every row whose numeric value differs from the previous row's.

    Uses a UDF because streaming DataFrames do not support window functions such as `lag`.
    """

    @arrow_udf("boolean")
    def flag_changes(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        previous_value = None
        for values in (batch.to_numpy() for batch in batches):
            yield pa.array(
                np.append(values[:1] != previous_value, values[1:] != values[:-1])
            )
            previous_value = values[-1]

    return flag_changes.asNondeterministic()(column)
