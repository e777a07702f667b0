"""Helpers for running vectorized Python inside Spark tasks on slices of bounded size.

Rows are never split across slices, so task memory scales with the slice size or the longest text. Spark's default
64 MB batches would be held in several copies, off-heap and in Python, so
`spark.sql.execution.arrow.maxBytesPerBatch` is set to 4 MB unless the session already sets it.
"""

import io
import zipfile
from collections.abc import Callable, Iterator, Sequence
from functools import cache
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, coalesce, col, inline, lit, make_valid_utf8
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shelfledger.llm.arrays import (
    combine_chunks,
    value_lengths,
    lengths_to_offsets,
    run_starts,
)
from shelfledger.sources.folders import Folder
from shelfledger.sources.scratch import new_scratch_path

Columns = Sequence[pa.Array | pa.ChunkedArray | np.ndarray | list]

SLICE_SIZE = 2**19
# A fixed cost per row also bounds the number of rows in a slice.
_ROW_OVERHEAD = 256
_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def plain_text() -> Column:
    """Return the `text` column as valid UTF-8, with nulls replaced by empty strings."""
    return make_valid_utf8(coalesce(col("text").cast("string"), lit(""))).alias("text")


def slice_by_cost(costs: np.ndarray, budget: int) -> list[slice]:
    """Return consecutive slices that each cost less than `budget`, excluding their last element."""
    starts = np.flatnonzero(run_starts(lengths_to_offsets(costs)[:-1] // budget))
    return [
        slice(start, end) for start, end in pairwise([*starts.tolist(), len(costs)])
    ]


def slice_column(column: pa.Array, size: int = SLICE_SIZE) -> list[slice]:
    """Split a string or list column into slices of about `size` bytes or elements."""
    return slice_by_cost(value_lengths(column) + _ROW_OVERHEAD, size)


def with_computed_columns(
    df: DataFrame,
    input_col: Column,
    func: Callable[[pa.Array], Columns],
    schema: str,
    size: int = SLICE_SIZE,
) -> DataFrame:
    """Add the columns that `func` computes from slices of `input_col`. No other column leaves the JVM."""
    spark_schema, build_batch = _prepare_batch_builder(df.sparkSession, schema)

    @arrow_udf(spark_schema)
    def compute_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for row_slice in slice_column(batch, size):
                yield build_batch(func(batch[row_slice])).to_struct_array()

    # Spark would re-evaluate a plain projection in every downstream filter, but evaluates a generator only once.
    return df.drop(*spark_schema.names).select(
        "*", inline(F.array(compute_udf(input_col)))
    )


def map_slices(
    df: DataFrame, func: Callable[..., Columns], schema: str, size: int = SLICE_SIZE
) -> DataFrame:
    """Apply `func` to the columns of each slice. Slices are sized by the last column."""
    spark_schema, build_batch = _prepare_batch_builder(df.sparkSession, schema)

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in slice_column(batch.columns[-1], size):
                yield build_batch(func(*batch[row_slice].columns))

    return df.mapInArrow(map_batches, spark_schema)


def map_blocks(
    df: DataFrame, keys: Sequence[str], func: Callable[[pa.Table], Columns], schema: str
) -> DataFrame:
    """Group rows into blocks by `keys` and apply `func` to each. The caller must choose keys that bound block size."""
    spark_schema, build_batch = _prepare_batch_builder(df.sparkSession, schema)
    return df.groupBy(*keys).applyInArrow(
        lambda block: pa.table(build_batch(func(block))), spark_schema
    )


def map_block_pairs(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    func: Callable[[pa.Table, pa.Table], Iterator[Columns]],
    schema: str,
) -> DataFrame:
    """Cogroup by `keys` and apply `func` where both sides have rows. Like `map_blocks`, but `func` yields batches."""
    spark_schema, build_batch = _prepare_batch_builder(left.sparkSession, schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def map_pair(lhs, rhs):
        return pa.Table.from_batches(
            map(build_batch, func(lhs, rhs)) if len(lhs) and len(rhs) else [],
            arrow_schema,
        )

    # toDF assigns new expression ids, avoiding ambiguous columns when both sides derive from the same DataFrame.
    return (
        left.groupBy(*keys)
        .cogroup(right.toDF(*right.columns).groupBy(*keys))
        .applyInArrow(map_pair, spark_schema)
    )


def _prepare_batch_builder(
    spark: SparkSession, schema: str
) -> tuple[StructType, Callable[[Columns], pa.RecordBatch]]:
    """Prepare the session, then return the parsed schema and a function that builds record batches matching it."""
    _ship_library(spark)
    spark.conf.set(_BATCH_SETTING, spark.conf.get(_BATCH_SETTING, "4m"))
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def build_batch(columns: Columns) -> pa.RecordBatch:
        return pa.record_batch(
            [
                _to_arrow_array(*pair)
                for pair in zip(columns, arrow_schema.types, strict=True)
            ],
            schema=arrow_schema,
        )

    return spark_schema, build_batch


def _to_arrow_array(
    column: pa.Array | pa.ChunkedArray | np.ndarray | list, dtype: pa.DataType
) -> pa.Array:
    """Convert to an Arrow array of `dtype`. Spark has no unsigned types, so uint64 is reinterpreted as signed."""
    if isinstance(column, list):
        return pa.array(column, dtype)
    array = (
        pa.array(column) if isinstance(column, np.ndarray) else combine_chunks(column)
    )
    return array.view(dtype) if array.type == pa.uint64() else array.cast(dtype)


@cache
def _ship_library(spark: SparkSession) -> None:
    """Ship this package as a zip so executors don't need it installed. No-op if it was loaded from an archive."""
    package_dir = Path(__file__).parents[1]
    if not package_dir.is_dir():
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", strict_timestamps=False) as archive:
        for module in package_dir.rglob("*.py"):
            archive.write(module, module.relative_to(package_dir.parent))
    folder, _, name = f"{new_scratch_path(spark, package_dir.name)}.zip".rpartition("/")
    Folder(spark, folder).create(name, buffer.getvalue())
    spark.sparkContext.addPyFile(f"{folder}/{name}")
