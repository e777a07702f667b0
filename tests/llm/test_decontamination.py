"""Tests for benchmark leak detection. All benchmark items and documents are synthetic."""

import numpy as np
import pytest

from shelfledger.llm.decontamination import LeakSearchConfig, find_leaks, window_shape
from shelfledger.llm.simhash import HammingIndex, WindowHasher
from tests.builders import make_df
from tests.llm.corpora import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    make_documents_df,
    random_text,
    collect_dicts,
    replace_words,
    with_conflicting_columns,
)

_ITEMS_SCHEMA = "item_id long, text string"


def _collect_leaks(spark, texts, items, config=None) -> list[list[tuple]]:
    leaks_df = find_leaks(
        make_documents_df(spark, enumerate(texts)),
        make_df(spark, _ITEMS_SCHEMA, items),
        config,
    )
    return [
        [tuple(leak) for leak in row.leaks]
        for row in leaks_df.orderBy("doc_id").collect()
    ]


@pytest.mark.parametrize(("width", "stride"), [(1, 1), (14, 2), (255, 16)])
def test_fingerprint_is_bitwise_majority_of_window_hashes(width, stride):
    hashes = (
        np.random.default_rng(0)
        .integers(0, 2**64, 900, np.uint64)
        .repeat([300] + [1] * 899)
    )
    bits = (hashes[:, None] >> np.arange(64, dtype=np.uint64) & 1).astype(int)
    majorities = (
        bits[start : start + width].sum(axis=0) > width / 2
        for start in range(0, len(bits) - width + 1, stride)
    )
    expected = [sum(2**bit for bit in range(64) if flags[bit]) for flags in majorities]
    assert WindowHasher(hashes).fingerprints(width, stride).tolist() == expected


@pytest.mark.parametrize("radius", [0, 2, 3, 4, 9, 12])
def test_hamming_index_radius_search_matches_brute_force(radius):
    rng = np.random.default_rng(radius)
    fingerprints = rng.integers(0, 2**64, 40, np.uint64)
    queries = fingerprints.repeat(300) ^ np.packbits(
        rng.random((12_000, 64)) < (radius + 0.5) / 64
    ).view(np.uint64)
    expected = np.nonzero(np.bitwise_count(queries[:, None] ^ fingerprints) <= radius)
    assert set(zip(*HammingIndex(fingerprints, radius).search(queries))) == set(
        zip(*expected)
    )


def test_item_contains_full_window_at_any_offset():
    for num_words in range(1, 1000):
        width, stride = window_shape(num_words)
        assert 0.75 * min(num_words, 255) < width <= num_words - stride + 1


@pytest.mark.parametrize("search", [None, LeakSearchConfig(portion_bytes=5_000)])
def test_finds_exact_copies_at_any_length_and_offset(spark, search):
    items = [
        (size, random_text(size, size))
        for size in [5, 6, 15, 16, 17, 31, 32, 47, 64, 130, 255, 700]
    ]
    cases = [(item, offset) for item in items for offset in range(17)]
    texts = [
        f"{random_text(0, offset)} {text.upper().replace(' ', ', ')} {random_text(1, offset % 3)}"
        for (_, text), offset in cases
    ]
    assert _collect_leaks(spark, texts, items, search) == [
        [(item_id, 1.0, offset)] for (item_id, _), offset in cases
    ]


def test_finds_near_duplicates_with_exact_similarity(spark):
    items = [(item_id, random_text(item_id, 45)) for item_id in range(100)]
    leaks_per_doc = _collect_leaks(
        spark,
        [
            f"{random_text(500, 30)} {replace_words(text, [20])} {random_text(501, 30)}"
            for _, text in items
        ],
        items,
    )
    assert sum(map(len, leaks_per_doc)) >= 98
    for (item_id, text), leaks in zip(items, leaks_per_doc):
        weights = [len("".join(text.split()[start : start + 5])) for start in range(41)]
        assert [leak[:2] for leak in leaks] in (
            [],
            [(item_id, pytest.approx(1 - sum(weights[16:21]) / sum(weights)))],
        )


def test_ignores_reversed_partial_and_heavily_edited_copies(spark):
    words = random_text(0, 40).split()
    word_lists = [
        words[::-1],
        words[:20],
        words[20:],
        words[:12] * 4,
        replace_words(" ".join(words), range(0, 40, 6)).split(),
    ]
    assert (
        _collect_leaks(spark, map(" ".join, word_lists), [(1, " ".join(words))])
        == [[]] * 5
    )


def test_handles_edge_case_documents_and_items(spark):
    suffix = " ".join(LONG_TEXT.split()[-30:])
    items = [
        (1, suffix),
        (1, suffix),
        (None, random_text(4, 40)),
        (3, random_text(3, 40)),
        (4, None),
        (5, ""),
        (6, "one"),
    ]
    docs_df = with_conflicting_columns(
        make_documents_df(spark, EDGE_CASE_ROWS), "leaks row item_id"
    )
    rows = collect_dicts(
        find_leaks(
            docs_df,
            with_conflicting_columns(make_df(spark, _ITEMS_SCHEMA, items), "doc_id"),
        )
    )
    assert len(rows) == len(EDGE_CASE_ROWS) and {row["row"] for row in rows} == {"row"}
    assert {
        row["text"]: [leak["item_id"] for leak in row["leaks"]]
        for row in rows
        if row["leaks"]
    } == {
        LONG_TEXT: [1],
        random_text(4, 40): [None],
        random_text(3, 40): [3],
    }


def test_empty_inputs_return_no_leaks(spark):
    assert _collect_leaks(spark, [], [(1, random_text(0, 20))]) == []
    assert _collect_leaks(spark, [random_text(0, 20)], []) == [[]]
