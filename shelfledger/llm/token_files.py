"""Compact storage for token ids, Huffman-encoded with a single code table for the whole corpus.

A token folder holds two Parquet tables, so it works with Spark's commit protocol on any file system:

- `documents` has one row per document, sorted by doc_id across files in name order: doc_id, `start` (its global token
  offset), n_tokens, `bits` (the encoded ids) and `checkpoints` (the bit offset of each block).
- `code` has a single row: `ids`, their `code_bits`, and `block_tokens`. It is written last as a completion marker.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    coalesce,
    col,
    greatest,
    lit,
    octet_length,
)
from pyspark.sql.types import BinaryType

from shelfledger.functions.columns import integer_divide
from shelfledger.llm.arrays import (
    flatten_bytes,
    flatten_values,
    from_bytes,
    from_values,
    lengths_to_offsets,
    pack_ids,
    concat_ranges,
    unpack_ids,
)
from shelfledger.llm.huffman import HuffmanCode, limited_code_lengths
from shelfledger.llm.splitters import SplitTarget, find_splitters
from shelfledger.llm.tasks import Columns, map_slices, with_computed_columns
from shelfledger.session import session_settings, get_shuffle_partitions
from shelfledger.sources.folders import require_unused_path
from shelfledger.sources.scratch import temporary_table

_DOCUMENTS_SCHEMA = (
    "doc_id long, start long, n_tokens long, checkpoints array<long>, bits binary"
)
_CODE_SCHEMA = "ids array<int>, code_bits array<int>, block_tokens int"
_ID_LIMIT = 2**22
_FILE_TOLERANCE = 0.05
_COUNT_BATCH_SIZE = 2**23
# About half the bytes of packed ids are zero, and the default codec compresses them poorly.
_COMPRESSION = {"spark.sql.parquet.compression.codec": "zstd"}
_MAX_POSITION = int(np.iinfo(np.int64).max)


def write_token_files(
    tokens_df: DataFrame, path: str, max_code_bits: int = 18, block_tokens: int = 128
) -> None:
    """Write (doc_id, ids) rows to a new token folder, with about one file per shuffle partition.

    `ids` is an array or a binary column of little-endian 32-bit integers. The Huffman code is optimal for the corpus's
    token frequencies, subject to a maximum codeword length of `max_code_bits`. Documents are encoded map-side, so only
    encoded data is shuffled for the sort.

    Null arrays are treated as empty, null ids are skipped, and ids outside 0 to 2^22 - 1 raise an error. Null doc_ids
    sort first. Rows with duplicate doc_ids are all written, ordered by their encoded bits. Other columns are ignored.
    """
    spark = tokens_df.sparkSession
    require_unused_path(spark, path)
    packed_df = _with_packed_ids(tokens_df).withColumn(
        "weight", integer_divide(octet_length("ids"), 4)
    )
    with session_settings(spark, _COMPRESSION), temporary_table(packed_df) as staged_df:
        code = _fit_huffman_code(staged_df, max_code_bits, block_tokens)
        _encode_sorted_documents(staged_df, code).write.parquet(f"{path}/documents")
    code_table = pa.table(
        {
            "ids": [code.symbols],
            "code_bits": [code.lengths],
            "block_tokens": [block_tokens],
        }
    )
    spark.createDataFrame(code_table, _CODE_SCHEMA).write.parquet(f"{path}/code")


def read_token_files(
    spark: SparkSession, path: str, start: int = 0, end: int = _MAX_POSITION
) -> DataFrame:
    """Read a token folder as (doc_id, start, ids) rows, with `ids` packed as little-endian 32-bit integers.

    If `start` or `end` is given, return only the ids at global positions [start, end), from the documents that overlap
    that range. Only the required files are read and only the required blocks are decoded. The `start` column holds the
    position of each row's first returned id.
    """
    code_row = spark.read.schema(_CODE_SCHEMA).parquet(f"{path}/code").first()
    code = HuffmanCode(
        np.array(code_row.ids or [0]),
        np.array(code_row.code_bits or [1]),
        code_row.block_tokens,
    )
    block_size = code.block_symbols

    def decode(
        doc_ids: pa.Array,
        starts: pa.Array,
        counts: pa.Array,
        checkpoints: pa.Array,
        bits: pa.Array,
    ) -> Columns:
        starts = starts.to_numpy()
        counts = counts.to_numpy()
        (bit_offsets, checkpoint_offsets), (data, byte_offsets) = flatten_values(
            checkpoints
        ), flatten_bytes(bits)
        low = (start - starts).clip(0, counts)
        high = (end - starts).clip(0, counts)
        num_blocks = code.block_counts(high) - low // block_size
        block_idx = concat_ranges(low // block_size, num_blocks)
        doc_idx = np.repeat(np.arange(len(num_blocks)), num_blocks)
        positions = (
            8 * byte_offsets[doc_idx]
            + bit_offsets[checkpoint_offsets[doc_idx] + block_idx]
        )
        ids = code.decode(
            data,
            positions,
            np.minimum(high[doc_idx] - block_size * block_idx, block_size),
        )
        drop_idx = concat_ranges(
            lengths_to_offsets(high - low + low % block_size)[:-1], low % block_size
        )
        return (
            doc_ids,
            starts + low,
            pack_ids(
                np.delete(ids, drop_idx) if len(drop_idx) else ids,
                lengths_to_offsets(high - low),
            ),
        )

    first_pos = col("start")
    last_pos = col("start") + greatest(col("n_tokens") - 1, lit(0))
    docs = (
        spark.read.schema(_DOCUMENTS_SCHEMA)
        .parquet(f"{path}/documents")
        .filter((first_pos < end) & (last_pos >= start))
    )
    return map_slices(docs, decode, "doc_id long, start long, ids binary")


def _with_packed_ids(tokens_df: DataFrame) -> DataFrame:
    df = tokens_df.select(col("doc_id").cast("long"), col("ids").alias("given"))
    if df.schema["given"].dataType == BinaryType():
        return df.select("doc_id", coalesce("given", lit(b"")).alias("ids"))
    ids = array_compact("given").cast("array<int>")
    return with_computed_columns(
        df, ids, lambda lists: [pack_ids(*flatten_values(lists))], "ids binary"
    ).drop("given")


def _fit_huffman_code(
    tokens_df: DataFrame, max_code_bits: int, block_tokens: int
) -> HuffmanCode:
    """Fit a Huffman code to the corpus. The id range bounds the number of counts collected to the driver."""

    def count_ids(packed_ids: pa.Array) -> Columns:
        ids, _ = unpack_ids(packed_ids)
        if ids.min(initial=0) < 0 or ids.max(initial=0) >= _ID_LIMIT:
            raise ValueError(f"token ids must be from 0 to {_ID_LIMIT - 1}")
        counts = np.bincount(ids)
        return np.flatnonzero(counts), counts[counts > 0]

    counts_df = (
        map_slices(
            tokens_df.select("ids"), count_ids, "id int, count long", _COUNT_BATCH_SIZE
        )
        .groupBy("id")
        .sum("count")
    )
    ids, frequencies = (
        column.to_numpy() for column in counts_df.toArrow().sort_by("id").columns
    )
    return HuffmanCode(
        ids, limited_code_lengths(frequencies, max_code_bits), block_tokens
    )


def _encode_sorted_documents(tokens_df: DataFrame, code: HuffmanCode) -> DataFrame:
    """Build `documents` with one partition per file. The splitter search also provides each file's token offset."""
    num_files = get_shuffle_partitions(tokens_df.sparkSession)
    keyed_df = tokens_df.withColumn("key", coalesce("doc_id", lit(-_MAX_POSITION - 1)))
    splitters = sorted(
        find_splitters(
            keyed_df,
            [
                SplitTarget(i / num_files, _FILE_TOLERANCE / num_files)
                for i in range(1, num_files)
            ],
        )
    )
    boundary_keys = np.array([splitter.key for splitter in splitters], np.int64)
    file_starts = np.array([0, *(splitter.weight_below for splitter in splitters)])

    def encode(keys: pa.Array, doc_ids: pa.Array, packed_ids: pa.Array) -> Columns:
        ids, offsets = unpack_ids(packed_ids)
        data, byte_offsets, bit_offsets = code.encode(ids, offsets)
        file_idx = np.searchsorted(boundary_keys, keys.to_numpy(), side="right")
        counts = np.diff(offsets)
        checkpoints = from_values(
            bit_offsets, lengths_to_offsets(code.block_counts(counts))
        )
        return (
            file_idx,
            doc_ids,
            file_starts[file_idx],
            counts,
            checkpoints,
            from_bytes(data, byte_offsets, pa.binary()),
        )

    window = Window.partitionBy("file").orderBy("doc_id", "bits", "n_tokens")
    running_total = F.sum("n_tokens").over(
        window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        map_slices(
            keyed_df.select("key", "doc_id", "ids"),
            encode,
            f"file int, {_DOCUMENTS_SCHEMA}",
        )
        .repartitionById(num_files, "file")
        .withColumn("start", col("start") + running_total - col("n_tokens"))
        .drop("file")
    )
