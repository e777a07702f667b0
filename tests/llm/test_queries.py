"""Tests for report queries on the sample tables against plain Python reference results."""

import hashlib
import itertools
import zlib

import numpy as np
import pyarrow.parquet as pq
import pytest

from shelfledger.llm import queries
from tests.comparison import collect_sorted
from tests.llm.test_credentials import find_standalone_spans
from tests.llm.test_jaccard import brute_force_jaccard
from tests.llm.test_neighbours import recall


def _read_column(data_dir, table_name: str, column: str) -> dict:
    table = pq.read_table(f"{data_dir}/{table_name}.parquet")
    return dict(sorted(zip(table[0].to_pylist(), table[column].to_pylist())))


def _sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.fixture(scope="module")
def sample(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="module")
def texts(sample) -> dict[int, str]:
    return _read_column(sample, "documents", "text")


def test_balanced_shards(spark, sample, texts):
    rows = collect_sorted(queries.balanced_shards(spark, sample))
    assert [row[:3] for row in rows] == [
        (doc_id, len(text.encode()) + 1, zlib.crc32(text.encode()))
        for doc_id, text in texts.items()
    ]
    shard_sizes = np.bincount([row[4] for row in rows], [row[1] for row in rows])
    assert shard_sizes == pytest.approx(
        [shard_sizes.mean()] * 16, abs=max(row[1] for row in rows)
    )


def test_toxicity_precision_and_recall_on_held_out_documents(spark, data_root):
    labels = _read_column(data_root / "sf0.1", "labels", "toxic")
    rows = (
        queries.toxicity_scores(spark, str(data_root / "sf0.1"))
        .filter("held_out")
        .collect()
    )
    pairs = [
        (labels[row.doc_id], row.predicted) for row in rows if row.doc_id in labels
    ]
    assert pairs.count((1, 1)) >= 0.8 * sum(label for label, _ in pairs)
    assert pairs.count((1, 1)) >= 0.9 * sum(predicted for _, predicted in pairs)


def test_near_duplicate_components(spark, sample, texts):
    expected = brute_force_jaccard(
        list(texts.items()), queries.JaccardJoinConfig(shingle_words=4, percent=85)
    )
    assert collect_sorted(queries.near_duplicate_components(spark, sample)) == expected


def test_language_accuracy_on_held_out_documents(spark, sample):
    languages = _read_column(sample, "documents", "lang")
    rows = queries.document_languages(spark, sample).filter("held_out").collect()
    assert {row.doc_id for row in rows} == {
        doc_id for doc_id in languages if zlib.crc32(str(doc_id).encode()) % 4 == 2
    }
    assert np.mean([row.lang_pred == languages[row.doc_id] for row in rows]) >= 0.99


def test_embedding_neighbours(spark, data_root):
    points = np.array(
        list(_read_column(data_root / "sf0.1", "embeddings", "embedding").values())
    )
    neighbours = collect_sorted(
        queries.embedding_neighbours(spark, str(data_root / "sf0.1"))
    )
    assert len(neighbours) == 10 * len(points[::100])
    assert recall(neighbours, points) >= 0.95


def test_token_reports(spark, sample, texts, library):
    token_ids = {
        doc_id: library.encode(text, add_special_tokens=False).ids
        for doc_id, text in texts.items()
    }
    assert collect_sorted(queries.bpe_round_trip(spark, sample)) == [
        (
            doc_id,
            len(token_ids[doc_id]),
            _sha256(",".join(map(str, token_ids[doc_id]))),
            _sha256(text),
        )
        for doc_id, text in texts.items()
    ]
    offsets = itertools.accumulate(
        (len(ids) + 1 for ids in token_ids.values()), initial=0
    )
    assert collect_sorted(queries.token_file_index(spark, sample)) == [
        (
            doc_id,
            offset,
            len(token_ids[doc_id]) + 1,
            zlib.crc32(np.array([*token_ids[doc_id], 2], "<u4")),
        )
        for doc_id, offset in zip(token_ids, offsets)
    ]


def test_secret_spans(spark, sample, texts):
    expected = []
    for doc_id, text in texts.items():
        spans = find_standalone_spans(text)
        counts = (
            sum(span[0] == kind for span in spans)
            for kind in ("assign", "access", "hex")
        )
        expected.append(
            (
                doc_id,
                *counts,
                _sha256(",".join(":".join(map(str, span)) for span in spans)),
            )
        )
    assert collect_sorted(queries.secret_spans(spark, sample).drop("spans")) == expected


def test_benchmark_leaks(spark, sample, texts):
    benchmark_items = _read_column(sample, "benchmark", "text").values()
    flagged_ids = {
        row.doc_id
        for row in queries.benchmark_leaks(spark, sample)
        .filter("contaminated")
        .collect()
    }
    assert (
        flagged_ids
        == {
            doc_id
            for doc_id, text in texts.items()
            if any(item in text for item in benchmark_items)
        }
        != set()
    )
