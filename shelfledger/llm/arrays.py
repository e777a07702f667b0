"""NumPy views of Arrow columns. Variable-length rows are represented as a flat array plus row start offsets."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each row, followed by the end offset of the last row."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def offsets_to_row_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the row index of each value in the flat array."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges [start, start + length) for the given starts and lengths."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def row_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each row of integers or booleans, returning 0 for empty rows. uint64 sums wrap on overflow."""
    prefix_sums = np.zeros(
        len(values) + 1, np.uint64 if values.dtype == np.uint64 else np.int64
    )
    np.cumsum(values, out=prefix_sums[1:])
    return np.diff(prefix_sums[offsets])


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the start of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    return is_run_start


def distinct(values: np.ndarray) -> np.ndarray:
    """Return the distinct values in ascending order. At high cardinality, sorting is much faster than `np.unique`."""
    sorted_values = np.sort(values, axis=None)
    return sorted_values[run_starts(sorted_values)]


def is_between(data: np.ndarray, first: str, last: str) -> np.ndarray:
    """Return a boolean mask of the bytes within an inclusive ASCII character range."""
    return (data >= ord(first)) & (data <= ord(last))


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Hash uint64 values with the bijective mixing function of the SplitMix64 generator."""
    mixed = (values ^ (values >> 30)) * 0xBF58476D1CE4E5B9
    mixed ^= mixed >> 27
    mixed *= 0x94D049BB133111EB
    mixed ^= mixed >> 31
    return mixed


def sliding_integers(data: np.ndarray, dtype: str) -> np.ndarray:
    """Return the integer at each byte offset from 0 to `len(data)` inclusive, zero-padding past the end."""
    padded = np.concatenate([data, np.zeros(np.dtype(dtype).itemsize, np.uint8)])
    return np.ndarray(len(data) + 1, dtype, padded, strides=(1,))


def combine_chunks(column: pa.Array | pa.ChunkedArray) -> pa.Array:
    """Return the column as a single contiguous array."""
    return column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column


def flatten_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the bytes and offsets of a string or binary column. The column must not contain nulls."""
    column = combine_chunks(column).cast(pa.large_binary())
    _, offset_buffer, data = column.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64, len(column) + 1, 8 * column.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_bytes(
    data: np.ndarray, offsets: np.ndarray, data_type: pa.DataType
) -> pa.Array:
    """Build a string or binary column from bytes and offsets."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(data_type, len(offsets) - 1, buffers)


def flatten_values(column: pa.Array, null: int = 0) -> tuple[np.ndarray, np.ndarray]:
    """Return the values and offsets of a numeric list column. Null lists become empty and null values become `null`."""
    return pc.list_flatten(column).fill_null(null).to_numpy(), lengths_to_offsets(
        value_lengths(column)
    )


def from_values(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    """Build a list column from values and offsets."""
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)


def pack_ids(ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Pack each row of IDs as little-endian int32 bytes. Spark transfers binary values much faster than arrays."""
    return from_bytes(
        ids.astype("<i4", copy=False).view(np.uint8), 4 * offsets, pa.binary()
    )


def unpack_ids(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the IDs and offsets of a binary column produced by `pack_ids`."""
    data, offsets = flatten_bytes(column)
    if (offsets % 4).any():
        raise ValueError("packed ids take four bytes each")
    return data.view("<i4"), offsets // 4


def value_lengths(column: pa.Array) -> np.ndarray:
    """Return the element count of each list or the byte length of each string, with 0 for nulls."""
    length_fn = (
        pc.list_value_length if pa.types.is_list(column.type) else pc.binary_length
    )
    return length_fn(column).fill_null(0).to_numpy().astype(np.int64)
