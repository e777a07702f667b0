"""Detect exact and near-duplicate occurrences of benchmark items in documents.

Sliding windows of roughly an item's length are hashed to SimHash fingerprints. A multi-index returns every item
window within a Hamming radius, and each candidate is verified by exact weighted-shingle similarity.
Documents are scanned without a shuffle; the items are broadcast in batches of bounded size.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    collect_set,
    concat,
    explode,
    sort_array,
)

from shelfledger.llm.arrays import distinct, splitmix64, concat_ranges
from shelfledger.llm.lookups import row_key, join_by_row_key
from shelfledger.llm.simhash import MAX_WINDOW_WORDS, HammingIndex, WindowHasher
from shelfledger.llm.tasks import (
    Columns,
    slice_by_cost,
    plain_text,
    with_computed_columns,
)
from shelfledger.llm.words import extract_alphanumeric_words, shingles
from shelfledger.sources.scratch import materialize, new_scratch_path

_LEAKS = "array<struct<item_id: long, similarity: double, first_word: long>>"
_MAX_STRIDE = 16
_WORDS_AT_ONCE, _CANDIDATES_AT_ONCE = 2**15, 2**20


@dataclass(frozen=True)
class LeakSearchConfig:
    """Match thresholds and search parameters for leak detection.

    An item-length span of text is a leak if it contains at least a `similarity` fraction, by weight, of the item's
    distinct shingles of `shingle_words` words. A shingle's weight is the byte length of its words, so short function
    words count for less than rare terms. Candidates are within Hamming distance `radius` on 64-bit fingerprints; an
    exact copy is at distance 0, and changing one word in thirty flips about five bits. Each batch of `portion_bytes`
    of items takes one pass over the documents.
    """

    shingle_words: int = 5
    similarity: float = 0.8
    radius: int = 9
    portion_bytes: int = 2**20

    def __post_init__(self):
        if self.shingle_words < 1 or self.radius < 0 or not 0 < self.similarity <= 1:
            raise ValueError(
                "shingles need a word, the radius can't be negative, and similarity is a positive share"
            )


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, config: LeakSearchConfig | None = None
) -> DataFrame:
    """Add `leaks`, an array of (item_id, similarity, first_word) for the matched items of `benchmark` (item_id, text).

    Words are case-insensitive alphanumeric runs. `first_word` is the 0-based word offset of the first shingle in the
    item's best match, with ties going to the earliest. Null or empty text has no leaks, and items that are null or
    shorter than a shingle never match. Items are deduplicated, and one without an id is reported with a null id.
    Rows with a null or duplicate doc_id each get the leaks of their own text.
    """
    spark, config = docs.sparkSession, config or LeakSearchConfig()
    indexes = (
        _ItemIndex(items, config)
        for items in _iter_benchmark_batches(benchmark, config.portion_bytes)
    )
    # The first batch is searched lazily, with no shuffle. Any later batches write their matches to scratch tables.
    result_df = _with_leaks(docs, next(indexes))
    scratch_paths = []
    for index in indexes:
        scratch_paths.append(new_scratch_path(spark, "leaks"))
        batch_leaks_df = _with_leaks(docs.select(row_key().alias("row"), "text"), index)
        batch_leaks_df.select("row", explode("leaks").alias("leak")).write.parquet(
            scratch_paths[-1]
        )
    if scratch_paths:
        row_leaks_df = materialize(
            spark.read.parquet(*scratch_paths)
            .groupBy("row")
            .agg(collect_set("leak").alias("leaks"))
        )
        joined_df, lookup_col = join_by_row_key(result_df, row_leaks_df)
        result_df = joined_df.withColumn(
            "leaks", coalesce(concat("leaks", col(lookup_col)["leaks"]), "leaks")
        ).drop(lookup_col)
    return result_df.withColumn("leaks", sort_array(array_distinct("leaks")))


def window_shape(item_words: int) -> tuple[int, int]:
    """Return the window width and stride used to search for an item of `item_words` words.

    A window is about one stride shorter than the item, so one window falls entirely inside the item at any offset.
    Items of similar length share a shape, and up to 255 words a window covers over three quarters of the item.
    """
    stride = min(2 ** max(item_words.bit_length() - 4, 0), _MAX_STRIDE)
    return min(item_words - stride + 1, MAX_WINDOW_WORDS) // stride * stride, stride


def _with_leaks(docs: DataFrame, index: "_ItemIndex") -> DataFrame:
    broadcast_index = docs.sparkSession.sparkContext.broadcast(index)
    return with_computed_columns(
        docs,
        plain_text(),
        lambda texts: broadcast_index.value.find(texts),
        f"leaks {_LEAKS}",
    )


def _iter_benchmark_batches(
    benchmark: DataFrame, target_bytes: int
) -> Iterator[list[tuple[int | None, str]]]:
    """Yield the distinct items in at least one batch. Each batch is under `target_bytes`, excluding its last item."""
    batch, batch_bytes = [], 0
    for item_id, text in (
        benchmark.select(col("item_id").cast("long"), plain_text())
        .distinct()
        .toLocalIterator()
    ):
        if batch_bytes >= target_bytes:
            yield batch
            batch, batch_bytes = [], 0
        batch.append((item_id, text))
        batch_bytes += len(text.encode()) + 1
    yield batch


class _ItemIndex:
    """Index over a batch of benchmark items: window fingerprints grouped by window shape, plus shingle weights."""

    def __init__(self, items: list[tuple[int | None, str]], config: LeakSearchConfig):
        self._search = config
        self._ids = pa.array([item_id for item_id, _ in items], pa.int64())
        words = extract_alphanumeric_words(
            pa.array([text for _, text in items], pa.string())
        )
        hashes = words.hashes()
        self._sizes = np.diff(words.offsets)
        width = config.shingle_words

        shingle_counts = np.maximum(self._sizes - width + 1, 0)
        positions = concat_ranges(words.offsets[:-1], shingle_counts)
        shingle_items = np.repeat(np.arange(len(items)), shingle_counts)
        self._keys, first_idx = np.unique(
            _shingle_keys(shingles(hashes, width)[positions], shingle_items),
            return_index=True,
        )
        self._weights = sum(
            words.lengths[positions[first_idx] + step] for step in range(width)
        )
        self._total_weights = np.bincount(
            shingle_items[first_idx], self._weights, len(items)
        )

        hasher, self._shapes = WindowHasher(hashes), {}
        shapes = np.array(
            [window_shape(size) for size in self._sizes.tolist()], np.int64
        ).reshape(len(items), 2)
        for window, stride in np.unique(shapes[shingle_counts > 0], axis=0).tolist():
            shape_items = np.flatnonzero(
                (shapes == (window, stride)).all(axis=1) & (shingle_counts > 0)
            )
            window_counts = self._sizes[shape_items] - window + 1
            item_idx = np.repeat(shape_items, window_counts)
            window_offsets = concat_ranges(0, window_counts)
            index = HammingIndex(
                hasher.fingerprints(window)[words.offsets[item_idx] + window_offsets],
                config.radius,
            )
            self._shapes[window, stride] = (
                index,
                item_idx,
                window_offsets,
                max(_CANDIDATES_AT_ONCE // index.most_candidates, 1),
            )

    def find(self, texts: pa.Array) -> Columns:
        """Return the leaks in each text, keeping the best match per item."""
        words = extract_alphanumeric_words(texts)
        hashes, best_matches = words.hashes(), {}
        for candidates in self._candidates(hashes, words.offsets):
            for batch_slice in slice_by_cost(
                self._sizes[candidates[:, 1]], _CANDIDATES_AT_ONCE
            ):
                for text_idx, item_idx, similarity, first_word in self._verified(
                    hashes, words.offsets, *candidates[batch_slice].T
                ):
                    sort_key = -similarity, first_word
                    best_matches[text_idx, item_idx] = min(
                        best_matches.get((text_idx, item_idx), sort_key), sort_key
                    )
        leaks = [[] for _ in texts]
        for (text_idx, item_idx), (neg_similarity, first_word) in best_matches.items():
            leaks[text_idx].append(
                (self._ids[item_idx].as_py(), -neg_similarity, first_word)
            )
        return [leaks]

    def _candidates(
        self, hashes: np.ndarray, offsets: np.ndarray
    ) -> Iterator[np.ndarray]:
        """Yield bounded batches of distinct (text index, item index, implied start word of the item) rows."""
        # Align each text to a multiple of every stride, so its windows don't depend on the preceding texts.
        padded_sizes = -(-np.diff(offsets) // _MAX_STRIDE) * _MAX_STRIDE
        word_by_pos = concat_ranges(offsets[:-1], padded_sizes)
        text_by_pos = np.repeat(np.arange(len(padded_sizes)), padded_sizes)
        for chunk_start in range(0, len(word_by_pos), _WORDS_AT_ONCE):
            hasher = WindowHasher(
                hashes.take(
                    word_by_pos[
                        chunk_start : chunk_start + _WORDS_AT_ONCE + MAX_WINDOW_WORDS
                    ],
                    mode="clip",
                )
            )
            for (window, stride), (
                index,
                item_idx,
                window_offsets,
                batch_size,
            ) in self._shapes.items():
                fingerprints = hasher.fingerprints(window, stride)[
                    : _WORDS_AT_ONCE // stride
                ]
                for batch_start in range(0, len(fingerprints), batch_size):
                    query_idx, match_idx = index.search(
                        fingerprints[batch_start : batch_start + batch_size]
                    )
                    positions = chunk_start + (batch_start + query_idx) * stride
                    text_idx = text_by_pos[positions]
                    word_idx = word_by_pos[positions]
                    if (in_bounds := word_idx + window <= offsets[text_idx + 1]).any():
                        yield np.unique(
                            np.stack(
                                [
                                    text_idx,
                                    item_idx[match_idx],
                                    word_idx - window_offsets[match_idx],
                                ],
                                1,
                            )[in_bounds],
                            axis=0,
                        )

    def _verified(
        self,
        hashes: np.ndarray,
        offsets: np.ndarray,
        text_idx: np.ndarray,
        item_idx: np.ndarray,
        starts: np.ndarray,
    ) -> Iterator[tuple[int, int, float, int]]:
        """Return (text index, item index, similarity, first matched word) for candidates that meet the threshold.

        Each candidate span is padded by an eighth of the item's length on both sides to allow for inserted words.
        """
        width = self._search.shingle_words
        item_sizes = self._sizes[item_idx]
        span_starts = np.maximum(starts - item_sizes // 8, offsets[text_idx])
        span_lengths = (
            np.minimum(starts + item_sizes + item_sizes // 8, offsets[text_idx + 1])
            - span_starts
        )
        span_idx = np.repeat(np.arange(len(item_idx)), span_lengths)
        positions = concat_ranges(span_starts, span_lengths)
        span_shingles = shingles(hashes[positions], width)
        valid_idx = np.flatnonzero(
            span_idx[: len(span_shingles)] == span_idx[width - 1 :]
        )
        keys = _shingle_keys(span_shingles[valid_idx], item_idx[span_idx[valid_idx]])
        key_idx = np.searchsorted(self._keys, keys) % len(self._keys)
        match_idx = valid_idx[self._keys[key_idx] == keys]
        key_idx = key_idx[self._keys[key_idx] == keys]
        matched_spans, matched_shingles = np.divmod(
            distinct(span_idx[match_idx] * len(self._keys) + key_idx), len(self._keys)
        )
        similarities = (
            np.bincount(matched_spans, self._weights[matched_shingles], len(item_idx))
            / self._total_weights[item_idx]
        )
        passed = np.flatnonzero(similarities >= self._search.similarity)
        first_words = (
            positions[match_idx[np.searchsorted(span_idx[match_idx], passed)]]
            - offsets[text_idx[passed]]
        )
        return zip(
            text_idx[passed].tolist(),
            item_idx[passed].tolist(),
            similarities[passed].tolist(),
            first_words.tolist(),
        )


def _shingle_keys(shingle_hashes: np.ndarray, item_idx: np.ndarray) -> np.ndarray:
    return shingle_hashes ^ splitmix64(item_idx.astype(np.uint64))
