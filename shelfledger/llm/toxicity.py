"""Toxicity classification using multiple-instance learning.

A document is a bag of sentences and is toxic if any sentence is. Each sentence gets a logistic score, and the scores
are combined with noisy-OR: P(document) = 1 - product(1 - P(sentence)). Training on document-level labels yields
sentence scores that identify the offending sentences (Viola, Platt and Zhang, "Multiple Instance Boosting", 2005).
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    count_if,
    explode,
    log,
    size,
    struct,
    when,
    xxhash64,
)

from shelfledger.llm.arrays import (
    distinct,
    flatten_bytes,
    flatten_values,
    from_bytes,
    from_values,
    lengths_to_offsets,
    offsets_to_row_indices,
    row_sums,
)
from shelfledger.llm.tasks import Columns, map_slices, plain_text, with_computed_columns
from shelfledger.llm.words import (
    extract_alphanumeric_words,
    shingle_sets,
    bottom_k_shingles,
)
from shelfledger.sources.scratch import temporary_table

# Prefixes of these byte lengths are used as features alongside whole words, so inflected forms share a feature.
_STEM_BYTES = (4, 6)
# Feature selection thresholds: minimum number of toxic examples, minimum lift over clean examples, and minimum
# G statistic (the chi-squared critical value at p = 0.01).
_LEAST_EXAMPLES = 2
_LEAST_LIFT = 3
_LEAST_EVIDENCE = 6.63
_SHINGLE_WORDS, _ANCHORS = 5, 8
_STEPS = 400
_STEP_SIZE = 0.15
_WEIGHT_PENALTY = 0.2
_FIRST_WEIGHT, _FIRST_BIAS = 2.0, -10.0
# Probability of a toxic label that no sentence explains. Without it, the model would overfit rare words to such labels.
_LABEL_NOISE = 0.01


@dataclass(frozen=True)
class ToxicityModel:
    """Logistic sentence model: log-odds are `bias` plus a weight for each occurrence of the hashed `features`."""

    features: np.ndarray
    weights: np.ndarray
    bias: float


@dataclass(frozen=True)
class _SentenceBags:
    """Per-document sentence offsets, plus a (sentence, feature) index pair for each occurrence of a known feature."""

    offsets: np.ndarray
    sentence: np.ndarray
    feature: np.ndarray

    def log_odds(self, weights: np.ndarray, bias: float) -> np.ndarray:
        return bias + np.bincount(
            self.sentence, weights[self.feature], self.offsets[-1]
        )

    def totals(self, sentence_values: np.ndarray) -> np.ndarray:
        return np.bincount(
            offsets_to_row_indices(self.offsets), sentence_values, len(self.offsets) - 1
        )


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    examples_per_class: int = 20_000,
    max_features: int = 5_000,
    max_occurrences: int = 2_000_000,
) -> ToxicityModel:
    """Train a sentence-level model from `labels` (doc_id, toxic 0 or 1), using the full texts of a bounded sample.

    At most `examples_per_class` ids per class are sampled by hash, then reweighted to the true class sizes. Spark
    selects the features most strongly associated with toxic texts, up to `max_features` features and
    `max_occurrences` total occurrences in the sample. Only the positions of those occurrences are collected.

    Labels other than 0 and 1, null ids and texts without words are ignored. An id with several labels is toxic if
    any of them is. Exact and near duplicates are removed within each class; otherwise every word of a heavily
    duplicated text would appear to predict its label. Without toxic examples, every score is close to 0.
    """
    valid_labels = labels.filter(
        col("doc_id").isNotNull() & col("toxic").cast("int").isin(0, 1)
    )
    doc_labels = valid_labels.groupBy("doc_id").agg(
        (F.max(col("toxic").cast("int")) == 1).alias("toxic")
    )
    class_sizes = dict(doc_labels.groupBy("toxic").count().collect())
    clean_ids, toxic_ids = (
        doc_labels.filter(col("toxic") == label)
        .orderBy(xxhash64("doc_id"), "doc_id")
        .limit(examples_per_class)
        for label in (False, True)
    )
    sampled_docs = docs.select("doc_id", "text").join(
        broadcast(clean_ids.union(toxic_ids)), "doc_id"
    )
    texts = sampled_docs.select("toxic", plain_text()).filter(
        col("text").rlike(r"[\p{L}\p{N}]")
    )
    with temporary_table(texts.distinct()) as sample, temporary_table(
        _deduplicate_example_keys(sample)
    ) as deduped_keys:
        examples = sample.join(
            broadcast(deduped_keys), _example_key() == col("key"), "left_semi"
        )
        features = _select_features(examples, max_features, max_occurrences)
        train_data = _featurize_examples(examples, features)
    class_weights = np.array(
        [
            max(class_sizes.get(label, 0) / examples_per_class, 1)
            for label in (False, True)
        ]
    )
    return ToxicityModel(
        features,
        *_fit_noisy_or(train_data, len(features), class_weights / class_weights.min()),
    )


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Add `toxicity`, the probability that the whole text is toxic, and `offending`, an array of (start, end, score).

    For a text at or above the threshold, `offending` holds the spans of sentences that score at least half the
    text's maximum sentence score, as end-exclusive code point offsets; otherwise it is empty. Null texts and texts
    without words score 0. Rows are scored independently.
    """

    def score_batch(texts: pa.Array) -> Columns:
        sentences, offsets = _split_sentences(texts)
        bags, has_words = _build_bags(sentences, offsets, model.features)
        clean_nll = (
            np.logaddexp(0, bags.log_odds(model.weights, model.bias)) * has_words
        )
        toxicity = -np.expm1(-bags.totals(clean_nll))
        scores = -np.expm1(-clean_nll)
        doc_idx = offsets_to_row_indices(offsets)

        max_scores = np.zeros(len(texts))
        np.maximum.at(max_scores, doc_idx, scores)
        is_offending = (
            (toxicity[doc_idx] >= threshold)
            & (scores >= max_scores[doc_idx] / 2)
            & has_words
        )
        char_offsets = lengths_to_offsets(pc.utf8_length(sentences).to_numpy())
        starts, ends = (
            bounds - char_offsets[offsets[doc_idx]]
            for bounds in (char_offsets[:-1], char_offsets[1:])
        )
        spans = pa.StructArray.from_arrays(
            [starts, ends, scores], ["start", "end", "score"]
        ).filter(is_offending)
        return toxicity, from_values(
            spans, lengths_to_offsets(row_sums(is_offending, offsets))
        )

    schema = (
        "toxicity double, offending array<struct<start: int, end: int, score: double>>"
    )
    return with_computed_columns(docs, plain_text(), score_batch, schema)


def _split_sentences(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split after each line feed and each space that follows `.`, `!` or `?`. Return the sentences and offsets."""
    data, offsets = flatten_bytes(texts)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:] = data == ord("\n")
    is_boundary[2:] |= (data[1:] == ord(" ")) & np.logical_or.reduce(
        [data[:-1] == mark for mark in b".!?"]
    )
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    return from_bytes(data, boundaries, pa.string()), np.searchsorted(
        boundaries, offsets
    )


def _hash_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the feature hashes (one row per feature type, one column per word) and the word offsets."""
    words = extract_alphanumeric_words(texts)
    return (
        np.stack(
            [words.hashes(), *(words.stems(length) + length for length in _STEM_BYTES)]
        ),
        words.offsets,
    )


def _build_bags(
    sentences: pa.Array, offsets: np.ndarray, vocabulary: np.ndarray
) -> tuple[_SentenceBags, np.ndarray]:
    """Return the sentence bags and a mask of the sentences that contain at least one word."""
    features, word_offsets = _hash_features(sentences)
    feature_idx = (
        pc.index_in(features.ravel(), pa.array(vocabulary))
        .fill_null(-1)
        .to_numpy()
        .reshape(features.shape)
    )
    word_idx, type_idx = np.nonzero(feature_idx.T >= 0)
    sentence_idx = np.searchsorted(word_offsets, word_idx, side="right") - 1
    return (
        _SentenceBags(offsets, sentence_idx, feature_idx[type_idx, word_idx]),
        np.diff(word_offsets) > 0,
    )


def _example_key() -> Column:
    return xxhash64("toxic", "text").alias("key")


def _deduplicate_example_keys(sample: DataFrame) -> DataFrame:
    """Return example keys, dropping near duplicates: those sharing most bottom-k shingles with lower keys in a class."""

    def compute_sketches(texts: pa.Array) -> Columns:
        return [bottom_k_shingles(*shingle_sets(texts, _SHINGLE_WORDS), _ANCHORS)]

    sketches = with_computed_columns(
        sample, col("text"), compute_sketches, "anchors array<long>"
    ).select(
        "toxic",
        struct(_example_key(), size("anchors").alias("size")).alias("example"),
        "anchors",
    )
    first_per_shingle = (
        sketches.withColumn("anchor", explode("anchors"))
        .groupBy("toxic", "anchor")
        .agg(F.min("example").alias("example"))
    )
    return (
        first_per_shingle.groupBy("example")
        .count()
        .filter(2 * col("count") >= col("example.size"))
        .select("example.key")
    )


def _select_features(
    examples: DataFrame, max_features: int, max_occurrences: int
) -> np.ndarray:
    """Select the features most significantly overrepresented in toxic examples, ranked by G statistic."""

    def count_features(labels: pa.Array, texts: pa.Array) -> Columns:
        features, offsets = _hash_features(texts)
        encoded = pc.dictionary_encode(features.ravel())
        codes = encoded.indices.to_numpy().astype(np.int64).reshape(features.shape)
        pairs = distinct(codes * len(texts) + offsets_to_row_indices(offsets))
        feature_idx = pairs // len(texts)
        is_toxic = labels.to_numpy(zero_copy_only=False)[pairs % len(texts)]
        return (
            encoded.dictionary,
            np.bincount(feature_idx, is_toxic),
            np.bincount(feature_idx),
            np.bincount(codes.ravel()),
        )

    num_toxic, num_examples = examples.agg(count_if("toxic"), count("*")).first()
    if num_toxic in (0, num_examples):
        return np.empty(0, np.uint64)
    toxic_freq = col("toxic")
    doc_freq = col("present")
    toxic_rate = num_toxic / num_examples
    observed_and_expected = [
        (toxic_freq, doc_freq * toxic_rate),
        (doc_freq - toxic_freq, doc_freq * (1 - toxic_rate)),
        (num_toxic - toxic_freq, (num_examples - doc_freq) * toxic_rate),
        (
            num_examples - doc_freq - num_toxic + toxic_freq,
            (num_examples - doc_freq) * (1 - toxic_rate),
        ),
    ]
    g_statistic = 2 * sum(
        when(obs > 0, obs * log(obs / exp)).otherwise(0)
        for obs, exp in observed_and_expected
    )
    has_min_lift = toxic_freq / num_toxic >= _LEAST_LIFT * (doc_freq - toxic_freq) / (
        num_examples - num_toxic
    )
    selected = (
        map_slices(
            examples,
            count_features,
            "feature long, toxic double, present double, occurrences long",
        )
        .groupBy("feature")
        .agg(*(F.sum(name).alias(name) for name in ("toxic", "present", "occurrences")))
        .filter(
            (toxic_freq >= _LEAST_EXAMPLES)
            & has_min_lift
            & (g_statistic >= _LEAST_EVIDENCE)
        )
        .orderBy(g_statistic.desc(), "feature")
        .take(max_features)
    )
    within_budget = np.cumsum([row.occurrences for row in selected]) <= max_occurrences
    return np.array([row.feature for row in selected], np.int64).view(np.uint64)[
        within_budget
    ]


def _featurize_examples(examples: DataFrame, features: np.ndarray) -> pa.Table:
    """Collect each example's label, count of sentences with words, and feature positions, in deterministic order."""

    def featurize_batch(keys: pa.Array, labels: pa.Array, texts: pa.Array) -> Columns:
        bags, has_words = _build_bags(*_split_sentences(texts), features)
        offsets = np.searchsorted(bags.sentence, bags.offsets)
        sentence_idx = bags.sentence - bags.offsets[offsets_to_row_indices(offsets)]
        occurrences = from_values(sentence_idx, offsets), from_values(
            bags.feature, offsets
        )
        return keys, labels, row_sums(has_words, bags.offsets), *occurrences

    schema = "key long, toxic boolean, sentences long, sentence array<int>, feature array<int>"
    return (
        map_slices(
            examples.select(_example_key(), "toxic", "text"), featurize_batch, schema
        )
        .toArrow()
        .sort_by("key")
    )


def _fit_noisy_or(
    train_data: pa.Table, feature_count: int, class_weights: np.ndarray
) -> tuple[np.ndarray, float]:
    """Maximize the noisy-OR likelihood using Adam, with an L1 penalty and non-negative weights.

    Sentences without features all have the bias as their log-odds, so only their count per example is needed.
    """
    (sentence_idx, offsets), (feature_idx, _) = flatten_values(
        train_data["sentence"]
    ), flatten_values(train_data["feature"])
    sentence_keys, sentence_idx = np.unique(
        offsets_to_row_indices(offsets) << 32 | sentence_idx, return_inverse=True
    )
    bags = _SentenceBags(
        np.searchsorted(sentence_keys >> 32, np.arange(len(train_data) + 1)),
        sentence_idx,
        feature_idx,
    )
    featureless_counts = train_data["sentences"].to_numpy() - np.diff(bags.offsets)
    is_toxic = train_data["toxic"].to_numpy()
    sample_weights = class_weights[is_toxic.astype(int)]

    params = np.append(np.full(feature_count, _FIRST_WEIGHT), _FIRST_BIAS)
    moment1 = np.zeros_like(params)
    moment2 = np.zeros_like(params)
    for step in range(1, _STEPS + 1):
        clean_nll = np.logaddexp(0, bags.log_odds(params[:-1], params[-1]))
        bias_nll = np.logaddexp(0, params[-1])
        total_nll = (
            bags.totals(clean_nll) + featureless_counts * bias_nll + _LABEL_NOISE
        )
        grad_total = sample_weights * np.where(
            is_toxic, np.exp(-total_nll) / np.expm1(-total_nll), 1
        )
        grad_log_odds = grad_total[sentence_keys >> 32] * -np.expm1(-clean_nll)
        gradient = np.append(
            np.bincount(feature_idx, grad_log_odds[sentence_idx], feature_count)
            + _WEIGHT_PENALTY,
            grad_log_odds.sum()
            + grad_total @ featureless_counts * -np.expm1(-bias_nll),
        )
        moment1 = 0.9 * moment1 + 0.1 * gradient
        moment2 = 0.99 * moment2 + 0.01 * gradient**2
        learning_rate = _STEP_SIZE * min(1, 2 - 2 * step / _STEPS)
        params -= (
            learning_rate
            * moment1
            / (1 - 0.9**step)
            / (np.sqrt(moment2 / (1 - 0.99**step)) + 1e-8)
        )
        params[:-1] = params[:-1].clip(min=0)
    return params[:-1], float(params[-1])
