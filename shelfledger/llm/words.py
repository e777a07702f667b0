"""Vectorized word tokenization and shingling, using 64-bit hashes."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from shelfledger.llm.arrays import (
    sliding_integers,
    flatten_bytes,
    from_values,
    is_between,
    splitmix64,
    lengths_to_offsets,
    concat_ranges,
    row_sums,
    run_starts,
)

# 2^64 divided by the golden ratio.
_ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_LOW_BYTE_MASKS = np.array([2 ** (8 * count) - 1 for count in range(9)], np.uint64)
_NON_ASCII_PUNCTUATION = r"[^\x00-\x7f\p{L}\p{M}\p{N}]"
_UNSPACED_SCRIPTS = r"[\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}]"


@dataclass(frozen=True)
class WordSpans:
    """Words as byte spans of `data`. Text i contains words `offsets[i]` to `offsets[i + 1]` (exclusive)."""

    data: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    offsets: np.ndarray

    def hashes(self) -> np.ndarray:
        """Hash each full word in 8-byte chunks."""
        windows = sliding_integers(self.data, "<u8")
        hashes = self.stems(8) + self.lengths.view(np.uint64) * _ODD_MULTIPLIER
        long_words = np.flatnonzero(self.lengths > 8)
        extra_chunks = (self.lengths[long_words] - 1) // 8
        word_idx = np.repeat(long_words, extra_chunks)
        byte_pos = 8 * concat_ranges(1, extra_chunks)
        chunks = (
            windows[self.starts[word_idx] + byte_pos]
            & _LOW_BYTE_MASKS[np.minimum(self.lengths[word_idx] - byte_pos, 8)]
        )
        hashes[long_words] += row_sums(
            splitmix64(splitmix64(chunks) + byte_pos.view(np.uint64)),
            lengths_to_offsets(extra_chunks),
        )
        return hashes

    def stems(self, length: int) -> np.ndarray:
        """Hash the first `length` bytes of each word. `length` must be at most 8."""
        return splitmix64(
            sliding_integers(self.data, "<u8")[self.starts]
            & _LOW_BYTE_MASKS[np.minimum(self.lengths, length)]
        )


def split_on_whitespace(texts: pa.Array) -> WordSpans:
    """Lowercase ASCII letters and split on ASCII whitespace."""
    data, offsets = flatten_bytes(pc.ascii_lower(texts))
    return _words_from_mask(
        data, offsets, (data != ord(" ")) & ~is_between(data, "\t", "\r")
    )


def extract_alphanumeric_words(texts: pa.Array) -> WordSpans:
    """Extract lowercased runs of letters and digits. In scripts without spaces, each character is a word."""
    normalized = pc.replace_substring_regex(
        pc.utf8_lower(texts), _NON_ASCII_PUNCTUATION, " "
    )
    data, offsets = flatten_bytes(
        pc.replace_substring_regex(normalized, _UNSPACED_SCRIPTS, r" \0 ")
    )
    return _words_from_mask(
        data,
        offsets,
        is_between(data, "a", "z") | is_between(data, "0", "9") | (data > 127),
    )


def shingles(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash each window of `width` consecutive words, indexed by start position."""
    count = max(len(hashes) - width + 1, 0)
    combined = hashes[:count].copy()
    for step in range(1, width):
        combined *= _ODD_MULTIPLIER
        combined += hashes[step : step + count]
    return splitmix64(combined)


def shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct shingle hashes, with offsets. Words come from `split_on_whitespace`.

    A text with fewer than `width` words yields one shingle of all its words, and a text without words yields none.
    """
    words = split_on_whitespace(texts)
    word_counts = np.diff(words.offsets)
    padded_offsets = lengths_to_offsets(np.maximum(word_counts, width))
    padded = np.zeros(padded_offsets[-1], np.uint64)
    padded[concat_ranges(padded_offsets[:-1], word_counts)] = words.hashes()

    counts = np.maximum(word_counts - width + 1, word_counts > 0)
    values = shingles(padded, width)[concat_ranges(padded_offsets[:-1], counts)]
    offsets = lengths_to_offsets(counts)
    for text_shingles in np.split(values, offsets[1:-1]):
        text_shingles.sort()
    is_first = run_starts(values)
    is_first[offsets[:-1][counts > 0]] = True
    return values[is_first], lengths_to_offsets(row_sums(is_first, offsets))


def bottom_k_shingles(values: np.ndarray, offsets: np.ndarray, k: int) -> pa.Array:
    """Return the `k` smallest hashes of each set from `shingle_sets`.

    These are a uniform sample, so near duplicates have nearly identical sketches.
    """
    counts = np.minimum(np.diff(offsets), k)
    return from_values(
        values[concat_ranges(offsets[:-1], counts)].view(np.int64),
        lengths_to_offsets(counts),
    )


def _words_from_mask(
    data: np.ndarray, offsets: np.ndarray, word_mask: np.ndarray
) -> WordSpans:
    is_continuation = np.zeros(len(data) + 1, bool)
    is_continuation[1:-1] = word_mask[1:] & word_mask[:-1]
    is_continuation[offsets] = False
    starts = np.flatnonzero(word_mask & ~is_continuation[:-1])
    lengths = np.flatnonzero(word_mask & ~is_continuation[1:]) + 1 - starts
    return WordSpans(data, starts, lengths, np.searchsorted(starts, offsets))
