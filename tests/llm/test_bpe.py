"""Test the streaming BPE encoder, decoder and per-word tokenization against the `tokenizers` library."""

import itertools
import json
import random
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shelfledger.llm import library_tokens
from shelfledger.llm.bpe import (
    StreamingDecoder,
    StreamingEncoder,
    decode_documents,
    encode_documents,
    compute_lookahead_bound,
)
from shelfledger.llm.library_tokens import tokenize_documents
from shelfledger.llm.vocabulary import Vocabulary, read_vocabulary
from tests.builders import make_df
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    make_documents_df,
    random_text,
    collect_dicts,
    with_conflicting_columns,
)

_ATOMS = [
    *"'lrevst aé1.\n\t\x1c\x85  商😀",
    "  ",
    "\r\n",
    "the",
    "<|endoftext|>",
    "<|endof",
    "<",
    "'ll",
]
_REPEATED_STRINGS = [
    "a" * 300,
    "ab" * 170,
    " " * 290,
    "=" * 333,
    "-" * 401,
    "'" * 270,
    "90" * 150,
    "ÃÂ" * 140,
    "\n" * 280,
]
_TEXTS = st.lists(st.sampled_from(_ATOMS * 3 + _REPEATED_STRINGS), max_size=25).map(
    "".join
)


@pytest.fixture(scope="module")
def encoder(vocabulary):
    return StreamingEncoder(vocabulary)


def _encode_in_chunks(
    encoder: StreamingEncoder, text: str, chunk_size: int
) -> list[int]:
    chunks = (
        text[start : start + chunk_size] for start in range(0, len(text), chunk_size)
    )
    return np.frombuffer(b"".join(encoder.encode(chunks)), np.int32).tolist()


@settings(derandomize=True, deadline=None, max_examples=400)
@given(text=_TEXTS, size=st.sampled_from([1, 2, 3, 7, 50, 10_000]))
def test_encoding_matches_library_for_any_chunk_size(encoder, library, text, size):
    assert (
        _encode_in_chunks(encoder, text, size)
        == library.encode(text, add_special_tokens=False).ids
    )


def test_unicode_character_classes_match_library(encoder, library):
    code_points = itertools.chain(
        range(0xD800), range(0xE000, 0x34000), range(0x34000, 0x110000, 61)
    )
    text = "".join(f"{chr(code_point)}'s" for code_point in code_points)
    assert (
        _encode_in_chunks(encoder, text, 10_000)
        == library.encode(text, add_special_tokens=False).ids
    )


def test_lookahead_covers_chained_merges():
    # With the merges ef, de, cd, bc and ab in rank order, a trailing f changes every token back to the first.
    pairs = [b"ef", b"de", b"cd", b"bc", b"ab"]
    merges = [(*pair, 256 + rank) for rank, pair in enumerate(pairs)]
    chained_vocab = Vocabulary(
        [bytes([byte]) for byte in range(256)] + pairs, list(range(256)), merges, {}, ""
    )
    assert compute_lookahead_bound(chained_vocab) == 5
    for prefix_length in range(15):
        text = "x" * prefix_length + "abcdef" + "abcde"
        assert _encode_in_chunks(StreamingEncoder(chained_vocab), text, 1) == [
            ord("x")
        ] * prefix_length + [260, 258, 256, 97, 259, 257]


@pytest.mark.parametrize("seed", range(40))
def test_lookahead_covers_random_merge_lists(seed):
    rng = random.Random(seed)
    tokens = [bytes([byte]) for byte in range(256)]
    merges = []
    while len(merges) < 2 + seed % 7:
        left, right = rng.choices([*b"ab", *range(256, len(tokens))], k=2)
        if (
            tokens[left] + tokens[right] not in tokens
            and len(tokens[left] + tokens[right]) <= 4
        ):
            merges.append((left, right, len(tokens)))
            tokens.append(tokens[left] + tokens[right])

    def reference_encode(text: str) -> list[int]:
        for left, right, merged in merges:
            text = text.replace(chr(left) + chr(right), chr(merged))
        return list(map(ord, text))

    encoder = StreamingEncoder(Vocabulary(tokens, list(range(256)), merges, {}, ""))
    text = b"".join(rng.choices([b"a", b"b", *tokens[256:]], k=400)).decode()
    expected_ids = reference_encode(text)
    end_offsets = np.cumsum([len(tokens[token_id]) for token_id in expected_ids])
    for prefix_length in range(len(text)):
        num_stable = np.searchsorted(
            end_offsets, prefix_length - encoder.lookahead, side="right"
        )
        assert (
            reference_encode(text[:prefix_length])[:num_stable]
            == expected_ids[:num_stable]
        )
    assert _encode_in_chunks(encoder, text, 1) == expected_ids


def test_encodes_unbounded_word_in_constant_memory(encoder):
    encoded_chunks = encoder.encode(itertools.repeat("lookahead" * 50))
    tracemalloc.start()
    emitted_size = sum(len(chunk) for chunk in itertools.islice(encoded_chunks, 1000))
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert emitted_size > 190_000
    assert peak_bytes < 150_000


@settings(derandomize=True, deadline=None)
@given(ids=st.lists(st.integers(0, 255) | st.integers(0, 50_300), max_size=30))
def test_incremental_decoding_matches_library(vocabulary, library, ids):
    decoded = StreamingDecoder(vocabulary).decode(
        np.array([token_id]) for token_id in ids
    )
    assert "".join(decoded) == library.decode(ids, skip_special_tokens=False)


def test_edge_case_rows_round_trip(spark, vocabulary, library):
    docs_df = with_conflicting_columns(
        make_documents_df(spark, EDGE_CASE_ROWS), "ids decoded"
    )
    rows = collect_dicts(
        decode_documents(encode_documents(docs_df, vocabulary), vocabulary)
    )
    assert len(rows) == len(EDGE_CASE_ROWS)
    for row in rows:
        assert row["decoded"] == (row["text"] or "")
        assert (
            row["ids"] == library.encode(row["decoded"], add_special_tokens=False).ids
        )


def test_decoding_skips_null_and_unknown_ids(spark, vocabulary):
    ids_df = make_df(
        spark, "ids array<int>", [(None,), ([],), ([None, 64, -5, 10**9, 65],)]
    )
    assert [row.decoded for row in decode_documents(ids_df, vocabulary).collect()] == [
        "",
        "",
        "ab",
    ]


def test_per_word_tokenization_matches_full_text_tokenization(
    spark, vocabulary, library
):
    rng = np.random.default_rng(0)
    fuzzed_rows = [
        (doc_id, "".join(rng.choice(_ATOMS, doc_id % 30))) for doc_id in range(5000)
    ]
    rows = collect_dicts(
        tokenize_documents(
            with_conflicting_columns(
                make_documents_df(spark, EDGE_CASE_ROWS + fuzzed_rows), "ids"
            ),
            vocabulary,
            end_id=2,
        )
    )
    assert len(rows) == len(EDGE_CASE_ROWS + fuzzed_rows)
    for row in rows:
        expected = [*library.encode(row["text"] or "", add_special_tokens=False).ids, 2]
        assert np.frombuffer(row["ids"], "<u4").tolist() == expected


def test_word_cache_resets_when_full(vocabulary, library, monkeypatch):
    monkeypatch.setattr(library_tokens, "_SLOTS", 64)
    monkeypatch.setattr(library_tokens, "_REMEMBERED_IDS", 3_000)
    tokenizer = library_tokens._CachedWordTokenizer(vocabulary)
    for text in (random_text(index % 7, 100 * (index % 6)) for index in range(40)):
        assert (
            tokenizer.tokenize(pa.array([text]))[0].tolist()
            == library.encode(text, add_special_tokens=False).ids
        )


@pytest.mark.parametrize("rows", [[], [(1, None)], [(1, " ")]])
def test_tokenizers_agree_on_empty_null_and_blank_input(spark, vocabulary, rows):
    docs_df = make_documents_df(spark, rows)
    per_word_ids = [
        np.frombuffer(row.ids, "<u4").tolist()
        for row in tokenize_documents(docs_df, vocabulary).collect()
    ]
    assert [
        row.ids for row in encode_documents(docs_df, vocabulary).collect()
    ] == per_word_ids


def test_rejects_unsupported_tokenizer_configs(vocabulary, tmp_path):
    config_path = tmp_path / "tokenizer.json"
    config = json.loads(vocabulary.source)
    config_path.write_text(json.dumps(config | {"normalizer": {"type": "Lowercase"}}))
    with pytest.raises(ValueError, match="not a plain byte-level"):
        read_vocabulary(str(config_path))
    config["model"]["merges"].reverse()
    config_path.write_text(json.dumps(config))
    with pytest.raises(ValueError, match="before its use"):
        read_vocabulary(str(config_path))
