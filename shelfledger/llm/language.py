"""Language identification with hyperdimensional profiles.

Based on Joshi, Halseth and Kanerva, "Language Geometry Using Random Indexing" (2016). Every letter has a random +1/-1
vector. A trigram's vector is the element-wise product of its letters' vectors, each rotated by its position. A profile
is the sum of the trigram vectors of a text or a language, weighted by the square roots of their counts so that a few
frequent trigrams don't dominate.
"""

import sys
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_repeat,
    col,
    collect_list,
    lit,
    pmod,
    sort_array,
    try_add,
    xxhash64,
    zip_with,
)

from shelfledger.llm.arrays import from_values, splitmix64, lengths_to_offsets
from shelfledger.llm.tasks import (
    Columns,
    map_blocks,
    map_slices,
    plain_text,
    with_computed_columns,
)

UNDETERMINED = "und"

_LETTER_BITS = 21
_LETTERS_AT_ONCE = 2**20
_TRIGRAMS_PER_PRODUCT = 1024
# Each language's trigrams are aggregated in this many partitions, so no single task holds all of a large language.
_PROFILE_PARTITIONS = 64


@dataclass(frozen=True)
class LanguageModel:
    """Language labels in ascending order, each with a unit-length prototype vector."""

    languages: tuple[str, ...]
    prototypes: np.ndarray

    @property
    def chance_score(self) -> float:
        """Three standard deviations of the cosine similarity between profiles that have no trigram in common."""
        return 3 / self.prototypes.shape[1] ** 0.5


def train_language_model(
    docs: DataFrame, dimensions: int = 2048, max_languages: int = 1000
) -> LanguageModel:
    """Learn a prototype for each `lang` from the trigram counts of all its texts.

    Rows with a null `lang` or without letters are ignored, and duplicate rows count each time. `dimensions` must be a
    multiple of 64. To bound the model size, more than `max_languages` distinct labels raises a ValueError.
    """
    if dimensions < 64 or dimensions % 64:
        raise ValueError("dimensions must be a positive multiple of 64")

    def build_partial_profile(partition: pa.Table) -> Columns:
        partition = partition.sort_by("trigram")
        trigrams = partition["trigram"].to_numpy()
        weights = np.sqrt(partition["count"].to_numpy())
        profile = sum(
            weights[batch] @ _encode_trigrams(trigrams[batch], dimensions)
            for batch in _trigram_batch_slices(len(trigrams))
        )
        return [partition["lang"][0].as_py()], from_values(
            profile, np.array([0, dimensions])
        )

    labelled_docs = docs.filter(col("lang").isNotNull()).select(
        col("lang").cast("string"), plain_text()
    )
    counts = (
        map_slices(
            labelled_docs,
            _count_trigrams_by_language,
            "lang string, trigram long, count long",
        )
        .groupBy("lang", "trigram")
        .agg(F.sum("count").alias("count"))
        .withColumn("part", pmod(xxhash64("trigram"), _PROFILE_PARTITIONS))
    )
    partial_profiles = sort_array(collect_list("profile"))
    profile_sum = aggregate(
        partial_profiles,
        array_repeat(lit(0.0), dimensions),
        lambda acc, x: zip_with(acc, x, try_add),
    )
    profiles = sorted(
        map_blocks(
            counts,
            ["lang", "part"],
            build_partial_profile,
            "lang string, profile array<double>",
        )
        .groupBy("lang")
        .agg(profile_sum.alias("profile"))
        .take(max_languages + 1)
    )
    if len(profiles) > max_languages:
        raise ValueError(f"lang has more than {max_languages} different values")
    prototypes = np.array([row.profile for row in profiles]).reshape(
        len(profiles), dimensions
    )
    return LanguageModel(
        tuple(row.lang for row in profiles), _normalize_rows(prototypes)
    )


def identify_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add `lang_pred`, the language whose prototype is nearest to the text, and `lang_score`, their cosine similarity.

    Scores range from 0 to 1, and ties go to the first language. A text that is null or has no letters is labelled `und`
    with score 0, as is every text if the model has no languages. Each row is classified independently on its full text.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)

    def predict_batch(texts: pa.Array) -> Columns:
        languages = broadcast_model.value.languages
        prototypes = broadcast_model.value.prototypes
        if not languages:
            return [UNDETERMINED] * len(texts), np.zeros(len(texts))
        profiles = text_profiles(texts, prototypes.shape[1])
        similarities = _normalize_rows(profiles) @ prototypes.T
        label_indices = np.where(
            profiles.any(axis=1), similarities.argmax(axis=1), len(languages)
        )
        return pa.array([*languages, UNDETERMINED]).take(
            label_indices
        ), similarities.max(axis=1).clip(0, 1)

    return with_computed_columns(
        docs, plain_text(), predict_batch, "lang_pred string, lang_score double"
    )


def text_profiles(texts: pa.Array, dimensions: int) -> np.ndarray:
    """Return one profile vector per text. A text without letters gets the zero vector.

    Weights are rounded to multiples of 0.25 so that sums are exact and a profile is independent of its batch.
    """
    trigrams, flat_indices, counts = _trigram_counts(texts, np.arange(len(texts)))
    profiles = np.zeros((len(texts), dimensions))
    for batch in _trigram_batch_slices(len(trigrams)):
        start, end = np.searchsorted(
            flat_indices, [batch.start * len(texts), batch.stop * len(texts)]
        )
        weights = np.zeros((len(trigrams[batch]), len(texts)), np.float32)
        weights.flat[flat_indices[start:end] - batch.start * len(texts)] = (
            np.round(4 * np.sqrt(counts[start:end])) / 4
        )
        profiles += weights.T @ _encode_trigrams(trigrams[batch], dimensions)
    return profiles


def _count_trigrams_by_language(languages: pa.Array, texts: pa.Array) -> Columns:
    labels = languages.dictionary_encode()
    trigrams, flat_indices, counts = _trigram_counts(texts, labels.indices.to_numpy())
    return (
        labels.dictionary.take(flat_indices % len(texts)),
        trigrams[flat_indices // len(texts)],
        counts,
    )


def _trigram_counts(
    texts: pa.Array, group_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the distinct trigrams, sorted flat indices (trigram index * len(texts) + group id) and counts per index.

    One trigram is centred on each letter: three lowercase code points packed into an integer, with 0 for non-letters.
    """
    joined_text = f" {' '.join(texts.to_pylist())}  "
    offsets = lengths_to_offsets(pc.utf8_length(texts).to_numpy() + 1)
    trigrams = np.empty(0, np.int64)
    partial_counts = []
    for start in range(0, offsets[-1], _LETTERS_AT_ONCE):
        end = start + _LETTERS_AT_ONCE
        letters = _letter_table().take(
            np.frombuffer(joined_text[start : end + 2].encode("utf-32-le"), np.uint32)
        )
        letter_positions = np.flatnonzero(letters[1:-1])
        chunk_trigrams = (
            letters[:-2] << 2 * _LETTER_BITS
            | letters[1:-1] << _LETTER_BITS
            | letters[2:]
        ).take(letter_positions)
        encoded = pc.dictionary_encode(np.append(trigrams, chunk_trigrams))
        flat_indices = encoded.indices.to_numpy()[len(trigrams) :] * np.int64(
            len(texts)
        )
        flat_indices += np.repeat(group_ids, np.diff(offsets.clip(start, end))).take(
            letter_positions
        )
        partial_counts.append(np.unique(flat_indices, return_counts=True))
        trigrams = encoded.dictionary.to_numpy()
    flat_indices, counts = map(np.concatenate, zip(*partial_counts))
    flat_indices, inverse_indices = np.unique(flat_indices, return_inverse=True)
    return trigrams, flat_indices, np.bincount(inverse_indices, counts).astype(np.int64)


@cache
def _letter_table() -> np.ndarray:
    table = np.zeros(sys.maxunicode + 1, np.int64)
    letters = np.flatnonzero(
        np.char.isalpha(np.arange(len(table), dtype="<u4").view("<U1"))
    )
    table[letters] = [
        ord(chr(code_point).lower()[0]) for code_point in letters.tolist()
    ]
    return table


def _encode_trigrams(trigrams: np.ndarray, dimensions: int) -> np.ndarray:
    """Encode trigrams as +1/-1 vectors. Letter vectors are bit-packed, so their element-wise product is an XOR."""
    packed_vectors = np.zeros((len(trigrams), dimensions // 8), np.uint8)
    for position in range(3):
        letters, inverse_indices = np.unique(
            (trigrams >> position * _LETTER_BITS) % 2**_LETTER_BITS, return_inverse=True
        )
        letter_vectors = splitmix64(
            splitmix64(letters.astype(np.uint64) + 1)[:, None]
            + np.arange(dimensions // 64, dtype=np.uint64)
        )
        packed_vectors ^= np.roll(letter_vectors.view(np.uint8), position, axis=1)[
            inverse_indices
        ]
    signs = 1 - 2 * np.unpackbits(
        np.arange(256, dtype=np.uint8)[:, None], axis=1
    ).astype(np.float32)
    return signs.take(packed_vectors, axis=0).reshape(len(trigrams), dimensions)


def _trigram_batch_slices(trigram_count: int) -> list[slice]:
    return [
        slice(start, start + _TRIGRAMS_PER_PRODUCT)
        for start in range(0, trigram_count, _TRIGRAMS_PER_PRODUCT)
    ]


def _normalize_rows(vectors: np.ndarray) -> np.ndarray:
    norms = np.linalg.norm(vectors, axis=1, keepdims=True)
    return vectors / np.where(norms > 0, norms, 1)
