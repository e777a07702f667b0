"""Tests for Huffman coding and Huffman-encoded token files."""

import itertools

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException

from shelfledger.llm.huffman import HuffmanCode, limited_code_lengths
from shelfledger.llm.token_files import read_token_files, write_token_files
from tests.builders import list_data_files, make_df
from tests.comparison import sort_rows, collect_sorted
from tests.llm.corpora import with_conflicting_columns

_TOKENS_SCHEMA = "doc_id long, ids array<int>"


def _read(spark, path, *token_range: int) -> list[tuple]:
    rows = collect_sorted(read_token_files(spark, str(path), *token_range))
    return [
        (doc_id, offset, np.frombuffer(ids, "<u4").tolist())
        for doc_id, offset, ids in rows
    ]


@settings(derandomize=True, deadline=None)
@given(
    st.lists(
        st.integers(0, 12).map(lambda exponent: 2**exponent), min_size=1, max_size=7
    ),
    st.integers(3, 5),
)
def test_length_limited_codes_are_optimal(counts, max_bits):
    lengths = limited_code_lengths(np.array(counts), max_bits)
    candidates = itertools.combinations_with_replacement(
        range(1, max_bits + 1), len(counts)
    )
    min_cost = min(
        np.dot(sorted(counts)[::-1], candidate)
        for candidate in candidates
        if sum(2.0**-bits for bits in candidate) <= 1
    )
    assert lengths.max() <= max_bits and sum(2.0**-lengths) <= 1
    assert lengths @ counts == min_cost


def test_codewords_are_canonical_and_blocks_decode_independently():
    # The codewords are 7: 0, 3: 10, 1: 110 and 5: 111.
    code = HuffmanCode(np.array([1, 3, 5, 7]), np.array([3, 2, 3, 1]), block_symbols=2)
    encoded, offsets, checkpoints = code.encode(
        np.array([5, 7, 3, 1, 5, 3]), np.array([0, 5, 5, 6])
    )
    assert encoded[:3].tolist() == [0b11101011, 0b01110000, 0b10000000]
    assert (offsets.tolist(), checkpoints.tolist()) == ([0, 2, 2, 3], [0, 4, 9, 0])
    assert code.decode(encoded, np.array([4]), np.array([2])).tolist() == [3, 1]


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    rng = np.random.default_rng(0)
    path = tmp_path_factory.mktemp("tokens") / "corpus"
    sizes = [*range(300), 400_000]
    rows = [
        (3 * i - 50, (rng.zipf(1.3, size) % 50_000).tolist())
        for i, size in enumerate(sizes)
    ]
    shuffled_df = with_conflicting_columns(
        make_df(spark, _TOKENS_SCHEMA, rows).repartition(4),
        "start file key weight bits",
    )
    write_token_files(shuffled_df, str(path), max_code_bits=16)
    return path, rows


def test_documents_round_trip_with_token_offsets(spark, corpus):
    path, rows = corpus
    offsets = itertools.accumulate((len(ids) for _, ids in rows), initial=0)
    assert _read(spark, path) == [
        (doc_id, offset, ids) for (doc_id, ids), offset in zip(rows, offsets)
    ]


def test_files_are_sorted_and_compressed_close_to_entropy_bound(corpus):
    path, rows = corpus
    stored_rows = [
        row
        for file in list_data_files(path / "documents")
        for row in pq.read_table(file).to_pylist()
    ]
    _, counts = np.unique(np.concatenate([ids for _, ids in rows]), return_counts=True)
    assert [row["doc_id"] for row in stored_rows] == [doc_id for doc_id, _ in rows]
    assert (
        8 * sum(len(row["bits"]) for row in stored_rows)
        < 1.05 * -(counts * np.log2(counts / counts.sum())).sum()
    )


@pytest.mark.parametrize(
    ("first", "end"), [(0, 1), (1000, 30_000), (200_001, 200_130), (444_000, 10**9)]
)
def test_reads_arbitrary_token_ranges(spark, corpus, first, end):
    path, rows = corpus
    actual = _read(spark, path, first, end)
    assert actual[0][1] == first
    assert [token for *_, ids in actual for token in ids] == [
        token for _, ids in rows for token in ids
    ][first:end]


@pytest.mark.parametrize(
    ("rows", "expected"),
    [
        ([], []),
        ([(1, None), (2, [])], [(1, 0, []), (2, 0, [])]),
        (
            [(5, [9, None, 9]), (5, [9, 9]), (None, [9])],
            [(None, 0, [9]), (5, 1, [9, 9]), (5, 3, [9, 9])],
        ),
    ],
)
def test_handles_edge_case_rows(spark, tmp_path, rows, expected):
    write_token_files(make_df(spark, _TOKENS_SCHEMA, rows), str(tmp_path / "tokens"))
    assert _read(spark, tmp_path / "tokens") == sort_rows(expected)


def test_rejects_invalid_token_ids_and_existing_output_path(spark, tmp_path):
    with pytest.raises(PythonException, match="token ids must be"):
        write_token_files(
            make_df(spark, _TOKENS_SCHEMA, [(1, [-1])]), str(tmp_path / "tokens")
        )
    with pytest.raises(FileExistsError):
        write_token_files(make_df(spark, _TOKENS_SCHEMA, []), str(tmp_path))
