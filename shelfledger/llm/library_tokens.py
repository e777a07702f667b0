"""Tokenization with the `tokenizers` library, encoding each distinct word rather than each text.

Byte-level BPE splits a text into pre-tokens and never merges across them. Texts are split only at guaranteed pre-token
boundaries, so concatenating the token ids of the words gives the same result as encoding the full text.
"""

from functools import cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from shelfledger.llm.arrays import (
    flatten_bytes,
    from_bytes,
    is_between,
    lengths_to_offsets,
    pack_ids,
    concat_ranges,
)
from shelfledger.llm.tasks import Columns, plain_text, with_computed_columns
from shelfledger.llm.vocabulary import Vocabulary
from shelfledger.llm.words import WordSpans

# The word cache uses 64 MiB per worker.
_SLOTS, _REMEMBERED_IDS = 2**21, 2**23
_WORDS_PER_STRING, _STRINGS_PER_CALL = 64, 256
# UTF-8 lead bytes of all non-ASCII whitespace characters.
_UNICODE_SPACE_LEAD_BYTES = b"\xc2\xe1\xe2\xe3"


def tokenize_documents(
    docs: DataFrame, vocabulary: Vocabulary, end_id: int | None = None
) -> DataFrame:
    """Add `ids`: the token ids of the full text, followed by `end_id` if given. The library adds no special tokens.

    Ids are packed as little-endian 32-bit integers. Null text is treated as empty, and rows are encoded independently.
    """
    broadcast_tokenizer = docs.sparkSession.sparkContext.broadcast(
        _CachedWordTokenizer(vocabulary)
    )

    def tokenize_batch(texts: pa.Array) -> Columns:
        ids, offsets = broadcast_tokenizer.value.tokenize(texts)
        if end_id is not None:
            ids = np.insert(ids, offsets[1:], end_id)
            offsets = offsets + np.arange(len(offsets))
        return [pack_ids(ids, offsets)]

    return with_computed_columns(docs, plain_text(), tokenize_batch, "ids binary")


class _CachedWordTokenizer:
    """A `Tokenizer` wrapper with a bounded per-worker cache of each word's token ids."""

    def __init__(self, vocabulary: Vocabulary):
        self._source = vocabulary.source
        self._token_lengths = np.array([len(token) for token in vocabulary.tokens])
        self._in_added_token = np.zeros((256, 256), bool)
        for pair in (
            pair for token in vocabulary.added for pair in pairwise(token.encode())
        ):
            self._in_added_token[pair] = True
        # A cache slot holds a word's hash and the span of its ids as start << 32 | count. Allocated on each worker.
        self._slots = np.empty((0, 2), np.int64)
        self._ids = np.empty(0, np.int32)
        self._used = 0

    def tokenize(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token ids of all texts and the per-text offsets."""
        data, offsets = flatten_bytes(texts)
        if self._used + len(data) >= len(self._ids):
            self._slots, self._used = np.zeros((_SLOTS, 2), np.int64), 0
            self._ids = np.empty(max(_REMEMBERED_IDS, len(data)), np.int32)
        boundaries = self._word_edges(data, offsets)
        words = WordSpans(
            data,
            boundaries[:-1],
            np.diff(boundaries),
            np.searchsorted(boundaries, offsets),
        )
        hashes = words.hashes().view(np.int64)
        cached_hashes, id_spans = self._slots.take(hashes & (_SLOTS - 1), axis=0).T

        cache_misses = np.flatnonzero(cached_hashes != hashes)
        new_hashes, first_indices, inverse_indices = np.unique(
            hashes[cache_misses], return_index=True, return_inverse=True
        )
        new_id_spans = self._learn(
            from_bytes(data, boundaries, pa.string()).take(cache_misses[first_indices])
        )
        self._slots[new_hashes & (_SLOTS - 1)] = np.stack(
            [new_hashes, new_id_spans], axis=1
        )
        id_spans[cache_misses] = new_id_spans[inverse_indices]
        counts = id_spans & (2**32 - 1)
        return (
            self._ids.take(concat_ranges(id_spans >> 32, counts)),
            lengths_to_offsets(counts)[words.offsets],
        )

    def _word_edges(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Find word boundaries: before the last space of a run, and after a run of ASCII letters or a lone newline."""
        is_letter = is_between(data | 0x20, "a", "z")
        is_non_space = (data > ord(" ")) & np.logical_and.reduce(
            [data != lead_byte for lead_byte in _UNICODE_SPACE_LEAD_BYTES]
        )
        is_non_space[offsets[offsets < len(data)]] = False
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[:-2] = (data[:-1] == ord(" ")) & is_non_space[1:]
        is_boundary[1:-1] |= is_letter[:-1] & ~is_letter[1:] & (data[1:] < 128)
        is_boundary[2:-1] |= (
            is_between(data[:-2], "!", "~")
            & (data[1:-1] == ord("\n"))
            & is_non_space[2:]
        )
        candidates = np.flatnonzero(is_boundary)
        is_boundary[
            candidates[self._in_added_token[data[candidates - 1], data[candidates]]]
        ] = False
        is_boundary[offsets] = True
        return np.flatnonzero(is_boundary)

    def _learn(self, words: pa.Array) -> np.ndarray:
        """Encode the words, cache their token ids, and return each word's packed span in the id buffer."""
        (data, boundaries), base_offset = flatten_bytes(words), self._used
        # The library is faster on long strings, and a word starting with a space and a letter is safe to concatenate.
        can_concat = pc.match_substring_regex(words, "^ [a-zA-Z]").to_numpy(
            zero_copy_only=False
        )
        can_concat = (
            can_concat & ~self._in_added_token[data[boundaries[:-1] - 1], ord(" ")]
        )
        can_concat[::_WORDS_PER_STRING] = False
        strings = from_bytes(
            data, boundaries[np.append(~can_concat, True)], pa.string()
        ).to_pylist()
        for start in range(0, len(strings), _STRINGS_PER_CALL):
            batch = strings[start : start + _STRINGS_PER_CALL]
            ids = self._tokenizer.encode_batch_fast(
                [batch], is_pretokenized=True, add_special_tokens=False
            )[0].ids
            self._ids[self._used : self._used + len(ids)] = ids
            self._used += len(ids)
        offsets = np.searchsorted(
            lengths_to_offsets(
                self._token_lengths[self._ids[base_offset : self._used]]
            ),
            boundaries,
        )
        return (base_offset + offsets[:-1]) << 32 | np.diff(offsets)

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self._source)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer
