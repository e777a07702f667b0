"""Tests for vectorized word tokenization and shingling against plain Python."""

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from shelfledger.llm.words import (
    extract_alphanumeric_words,
    shingle_sets,
    split_on_whitespace,
)

_WORDS = [
    "a",
    "A",
    "é",
    "É",
    "a\x00",
    "abcdefgh",
    "abcdefghi",
    "abcdefghabcdefghx",
    " ",
    " ",
    "\n",
    "\x0b",
    " ",
]
_TEXTS = st.lists(
    st.lists(st.sampled_from(_WORDS), max_size=30).map("".join), min_size=1, max_size=6
)


@settings(derandomize=True, deadline=None)
@given(_TEXTS)
def test_hashes_match_if_and_only_if_words_match(texts):
    words = [word for text in texts for word in text.encode().lower().split()]
    hashes = split_on_whitespace(pa.array(["skipped", *texts])[1:]).hashes().tolist()
    assert (
        len(set(zip(words, hashes, strict=True))) == len(set(words)) == len(set(hashes))
    )


@settings(derandomize=True, deadline=None)
@given(_TEXTS, st.integers(1, 5))
def test_hashed_shingles_preserve_set_sizes_and_overlaps(texts, width):
    tokenized = [text.encode().lower().split() for text in texts]
    expected = [
        {
            tuple(words[i : i + width])
            for i in range(max(len(words) - width + 1, bool(words)))
        }
        for words in tokenized
    ]
    values, offsets = shingle_sets(pa.array(texts), width)
    hashed = [values[start:end].tolist() for start, end in zip(offsets, offsets[1:])]
    assert [len(shingles) for shingles in hashed] == [
        len(shingles) for shingles in expected
    ]
    assert [len(set(a) & set(b)) for a in hashed for b in hashed] == [
        len(a & b) for a in expected for b in expected
    ]


def test_alphanumeric_words_ignore_case_and_punctuation():
    words = extract_alphanumeric_words(
        pa.array(["“Été,” said B2—商品!", "été said b2 商 品"])
    )
    assert words.offsets.tolist() == [0, 5, 10]
    assert words.hashes()[:5].tolist() == words.hashes()[5:].tolist()
