"""Length-limited canonical Huffman coding, vectorized over arrays of symbols."""

from dataclasses import dataclass
from functools import cached_property

import numpy as np

from shelfledger.llm.arrays import (
    sliding_integers,
    lengths_to_offsets,
    concat_ranges,
    row_sums,
    run_starts,
)

# A codeword must fit in a 32-bit read, whichever bit of the first byte it starts at.
MAX_CODE_BITS = 24


def limited_code_lengths(counts: np.ndarray, max_bits: int) -> np.ndarray:
    """Compute optimal code lengths of at most `max_bits` using package-merge (Larmore and Hirschberg, 1990)."""
    if not 0 < max_bits <= MAX_CODE_BITS or len(counts) > 2**max_bits:
        raise ValueError(
            f"{len(counts)} symbols can't have codes of at most {max_bits} bits (at most {MAX_CODE_BITS})"
        )
    order = np.argsort(counts, kind="stable")
    level, leaf_masks = np.empty(0, np.int64), []
    for _ in range(max_bits):
        weights = np.concatenate([counts[order], level[:-1:2] + level[1::2]])
        weight_order = np.argsort(weights, kind="stable")
        level = weights[weight_order]
        leaf_masks.append(weight_order < len(counts))

    lengths = np.zeros(len(counts), np.int64)
    selected_count = 2 * len(counts) - 2
    for is_leaf in reversed(leaf_masks):
        leaf_count = int(is_leaf[:selected_count].sum())
        lengths[order[:leaf_count]] += 1
        selected_count = 2 * (selected_count - leaf_count)
    return lengths.clip(min=1)


@dataclass(frozen=True)
class HuffmanCode:
    """A canonical Huffman code over non-negative symbols. Codewords are assigned by length, then by symbol.

    Each row of symbols is encoded as an MSB-first bitstream, zero-padded to a byte boundary. The bit offset of every
    `block_symbols`-th symbol is a checkpoint, from which its block can be decoded independently.
    """

    symbols: np.ndarray
    lengths: np.ndarray
    block_symbols: int

    def encode(
        self, symbols: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Encode all rows. Return the bytes, the rows' byte offsets, and checkpoints relative to each row's start."""
        codeword_table, length_table = self._encoding_tables
        lengths = length_table[symbols]
        counts = np.diff(offsets)
        unpadded_offsets = lengths_to_offsets(lengths)
        byte_offsets = lengths_to_offsets((row_sums(lengths, offsets) + 7) // 8)
        positions = unpadded_offsets[:-1] + np.repeat(
            8 * byte_offsets[:-1] - unpadded_offsets[offsets[:-1]], counts
        )

        # Shift each codeword into place within a 64-bit window that begins at the 32-bit word it starts in.
        word_idx = positions >> 5
        group_starts = np.flatnonzero(run_starts(word_idx))
        merged = np.bitwise_or.reduceat(
            codeword_table[symbols] >> (positions & 31).view(np.uint64), group_starts
        )
        stream = np.zeros(byte_offsets[-1] // 4 + 2, np.uint32)
        stream[word_idx[group_starts]] = merged >> 32
        stream[word_idx[group_starts] + 1] |= merged.astype(np.uint32)

        blocks_per_row = self.block_counts(counts)
        row_starts = np.repeat(offsets[:-1], blocks_per_row)
        checkpoints = (
            unpadded_offsets[
                row_starts + self.block_symbols * concat_ranges(0, blocks_per_row)
            ]
            - unpadded_offsets[row_starts]
        )
        return stream.astype(">u4").view(np.uint8), byte_offsets, checkpoints

    def decode(
        self, data: np.ndarray, checkpoints: np.ndarray, counts: np.ndarray
    ) -> np.ndarray:
        """Decode the first `counts` symbols of the blocks at the given bit offsets, one lookup per block per step."""
        symbol_table, length_table, width = self._decoding_tables
        steps = int(counts.max(initial=0))
        windows = sliding_integers(
            np.append(data, np.zeros(steps * MAX_CODE_BITS // 8, np.uint8)), ">u4"
        ).astype(np.uint32)
        decoded = np.empty((steps, len(counts)), np.int32)
        positions = checkpoints.astype(np.int64)
        for step in range(steps):
            prefixes = (
                windows[positions >> 3]
                << (positions & 7).astype(np.uint32)
                >> (32 - width)
            )
            decoded[step] = symbol_table.take(prefixes)
            positions += length_table.take(prefixes)
        return decoded.T[np.arange(steps) < counts[:, None]]

    def block_counts(self, symbol_counts: np.ndarray) -> np.ndarray:
        """Return the number of blocks in each row, given its symbol count."""
        return -(-symbol_counts // self.block_symbols)

    @cached_property
    def _canonical(self) -> tuple[np.ndarray, np.ndarray, int]:
        order = np.lexsort((self.symbols, self.lengths))
        return (
            self.symbols[order],
            self.lengths[order].astype(np.int64),
            int(self.lengths.max(initial=1)),
        )

    @cached_property
    def _encoding_tables(self) -> tuple[np.ndarray, np.ndarray]:
        """Lookup tables from each symbol to its codeword, left-aligned in 64 bits, and its code length."""
        symbols, lengths, width = self._canonical
        size = int(symbols.max(initial=0)) + 1
        codeword_table = np.zeros(size, np.uint64)
        length_table = np.zeros(size, np.uint8)
        codeword_table[symbols] = lengths_to_offsets(1 << (width - lengths))[:-1].view(
            np.uint64
        ) << (64 - width)
        length_table[symbols] = lengths
        return codeword_table, length_table

    @cached_property
    def _decoding_tables(self) -> tuple[np.ndarray, np.ndarray, int]:
        """Lookup tables from each `width`-bit prefix to the symbol and length of its leading codeword."""
        symbols, lengths, width = self._canonical
        entries = np.resize(
            np.repeat(np.arange(len(symbols)), 1 << (width - lengths)), 2**width
        )
        return (
            symbols[entries].astype(np.int32),
            lengths[entries].astype(np.uint8),
            width,
        )
