"""SimHash fingerprints of sliding windows, and a search for all fingerprints within a Hamming radius."""

import numpy as np

from shelfledger.llm.arrays import lengths_to_offsets, concat_ranges

# Each bit position uses a one-byte counter.
MAX_WINDOW_WORDS = 255
_BLOCKS, _BLOCK_BITS = 4, 16


class WindowHasher:
    """Computes the 64-bit SimHash of any window over a sequence of word hashes, by majority vote on each bit."""

    def __init__(self, hashes: np.ndarray):
        # Sum eight one-byte counters as a single uint64. Carries cancel out when two prefix sums are subtracted.
        votes = (
            np.unpackbits(hashes.view(np.uint8)).view(np.uint64).reshape(len(hashes), 8)
        )
        self._votes_before = np.zeros((len(hashes) + 1, 8), np.uint64)
        np.cumsum(votes, axis=0, out=self._votes_before[1:])

    def fingerprints(self, width: int, stride: int = 1) -> np.ndarray:
        """Return the fingerprint of each `width`-word window starting at 0, `stride`, 2 * `stride` and so on."""
        end_sums = self._votes_before[width::stride]
        votes = end_sums - self._votes_before[::stride][: len(end_sums)]
        return np.packbits(votes.view(np.uint8) > width // 2).view(np.uint64)


class HammingIndex:
    """Multi-index hashing (Norouzi, Punjani and Fleet, "Fast Search in Hamming Space", 2012).

    A budget of `radius + 1` bits is split across the four blocks of a fingerprint. Two fingerprints within the radius
    must differ in some block by less than that block's budget. Each fingerprint is indexed under all such variants, so
    four lookups find every match.
    """

    def __init__(self, fingerprints: np.ndarray, radius: int):
        self._fingerprints = fingerprints
        self._radius = radius
        self._tables = []
        all_masks = np.arange(2**_BLOCK_BITS, dtype=np.uint16)
        for block_idx, block in enumerate(
            _split_fingerprints(fingerprints)[: radius + 1]
        ):
            flip_masks = all_masks[
                np.bitwise_count(all_masks) <= (radius - block_idx) // _BLOCKS
            ]
            keys = (block[:, None] ^ flip_masks).ravel()
            counts = np.bincount(keys, minlength=2**_BLOCK_BITS)
            postings = (np.argsort(keys, kind="stable") // len(flip_masks)).astype(
                np.int32
            )
            self._tables.append(
                (counts > 0, lengths_to_offsets(counts).astype(np.int32), postings)
            )

    @property
    def most_candidates(self) -> int:
        """The maximum number of candidates a single lookup can return."""
        return max(int(np.diff(offsets).max()) for _, offsets, _ in self._tables)

    def search(self, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return query and fingerprint indices for all pairs within the radius. A pair may appear up to four times."""
        pairs = []
        for block, (is_occupied, offsets, postings) in zip(
            _split_fingerprints(queries), self._tables
        ):
            hit_idx = np.flatnonzero(is_occupied.take(block))
            keys = block[hit_idx].astype(np.int64)
            counts = offsets[keys + 1] - offsets[keys]
            query_idx = np.repeat(hit_idx, counts)
            candidate_idx = postings[concat_ranges(offsets[keys], counts)]
            is_match = (
                np.bitwise_count(queries[query_idx] ^ self._fingerprints[candidate_idx])
                <= self._radius
            )
            pairs.append((query_idx[is_match], candidate_idx[is_match]))
        return tuple(map(np.concatenate, zip(*pairs)))


def _split_fingerprints(fingerprints: np.ndarray) -> np.ndarray:
    return fingerprints.view(np.uint16).reshape(len(fingerprints), _BLOCKS).T
