"""Tests for the Jaccard similarity join against a brute-force pairwise comparison."""

import random
from dataclasses import replace

import numpy as np
import pytest

from shelfledger.llm import tiles
from shelfledger.llm.arrays import lengths_to_offsets
from shelfledger.llm.incidence import Incidence
from shelfledger.llm.jaccard import (
    JaccardJoinConfig,
    count_links,
    drop_near_duplicates,
    group_similar_documents,
)
from shelfledger.llm.lookups import BROADCAST_ROWS_SETTING
from shelfledger.session import session_settings
from tests.comparison import sort_rows, collect_sorted
from tests.llm.corpora import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    make_documents_df,
    random_text,
    replace_words,
    with_conflicting_columns,
)

_JOIN = JaccardJoinConfig(shingle_words=4, percent=85)


def brute_force_jaccard(
    rows: list[tuple], config: JaccardJoinConfig, counting: bool = False
) -> list[tuple]:
    """Compare all pairs and return (doc_id, n_shingles, component_id) rows, or (doc_id, n_links) if `counting`."""
    width = config.shingle_words
    tokenized = [(text or "").encode().lower().split() for _, text in rows]
    shingles = [
        {
            tuple(words[i : i + width])
            for i in range(max(len(words) - width + 1, bool(words)))
        }
        for words in tokenized
    ]
    components = [{i} for i in range(len(rows))]
    degrees = [0] * len(rows)
    for i, j in ((i, j) for i in range(len(rows)) for j in range(i)):
        overlap = len(shingles[i] & shingles[j])
        if overlap and 100 * overlap >= config.percent * (
            len(shingles[i]) + len(shingles[j]) - overlap
        ):
            degrees[i], degrees[j], merged = (
                degrees[i] + 1,
                degrees[j] + 1,
                components[i] | components[j],
            )
            for member in merged:
                components[member] = merged
    component_ids = [
        min((rows[i][0] for i in component if rows[i][0] is not None), default=None)
        for component in components
    ]
    doc_ids = [doc_id for doc_id, _ in rows]
    return sort_rows(
        zip(doc_ids, degrees)
        if counting
        else zip(doc_ids, map(len, shingles), component_ids)
    )


def _make_near_duplicate_corpus() -> list[tuple]:
    """Build a corpus with borderline near-duplicates, a long chain, a large cluster and shared boilerplate."""
    rng, texts = random.Random(0), []
    for seed in range(25):
        base_text = random_text(seed, rng.randint(8, 120))
        word_indices = range(base_text.count(" ") + 1)
        texts += [
            replace_words(
                base_text, rng.sample(word_indices, rng.randint(0, 3)), variant
            )
            for variant in range(5)
        ]
    texts += [
        " ".join(random_text(100, 400).split()[start : start + 100])
        for start in range(0, 300, 6)
    ]
    texts += [
        replace_words(random_text(101, 150), [rng.randrange(150)], variant)
        for variant in range(90)
    ]
    texts += [random_text(102, 30).upper()] * 40
    texts += [f"{random_text(103, 60)}\n{random_text(200 + i, i)}" for i in range(40)]
    return list(zip(rng.sample(range(1000), len(texts)), texts))


def test_incidence_overlaps_counts_shared_columns():
    rng = np.random.default_rng(0)
    left, right = (
        rng.random((n_rows, 2000)) < np.linspace(0, 0.9, 2000) ** 4
        for n_rows in (70, 50)
    )
    left_sparse, right_sparse = (
        Incidence(np.nonzero(mask)[1], lengths_to_offsets(mask.sum(axis=1)))
        for mask in (left, right)
    )
    assert (left_sparse.overlaps(right_sparse) == left.astype(int) @ right.T).all()


@pytest.mark.parametrize(
    "join", [_JOIN, JaccardJoinConfig(2, 40, block_rows=50), JaccardJoinConfig(1, 100)]
)
def test_links_and_components_match_brute_force(spark, join):
    rows = _make_near_duplicate_corpus()
    assert collect_sorted(
        group_similar_documents(make_documents_df(spark, rows), join)
    ) == brute_force_jaccard(rows, join)
    assert collect_sorted(
        count_links(make_documents_df(spark, rows), join)
    ) == brute_force_jaccard(rows, join, counting=True)


def test_finds_all_links_with_small_blocks_and_shuffle_joins(spark, large_data_plans):
    rows = _make_near_duplicate_corpus()
    config = replace(_JOIN, block_rows=16)
    expected = brute_force_jaccard(rows, config)
    with session_settings(spark, {BROADCAST_ROWS_SETTING: "0"}):
        assert (
            collect_sorted(
                group_similar_documents(make_documents_df(spark, rows), config)
            )
            == expected
        )
        assert collect_sorted(
            count_links(make_documents_df(spark, rows), config)
        ) == brute_force_jaccard(rows, config, counting=True)
        deduplicated_df = drop_near_duplicates(make_documents_df(spark, rows), config)
        assert collect_sorted(deduplicated_df.select("doc_id")) == sort_rows(
            {(row[2],) for row in expected}
        )


def test_finds_links_across_distant_blocks(spark):
    rng = random.Random(0)
    config = JaccardJoinConfig(1, 65, block_rows=8)
    rows = [
        (doc_id, " ".join(map(str, rng.sample(range(30), 10)))) for doc_id in range(400)
    ]
    assert collect_sorted(
        group_similar_documents(make_documents_df(spark, rows), config)
    ) == brute_force_jaccard(rows, config)


def test_large_near_duplicate_cluster_scales_linearly(spark, monkeypatch):
    rng = random.Random(0)
    base_text = random_text(0, 200)
    config = replace(_JOIN, block_rows=20)
    # 1% of the documents fall below the similarity threshold and must be compared with all the others.
    edit_counts = {doc_id: 8 if doc_id % 100 == 1 else 1 for doc_id in range(2000)}
    rows = [
        (doc_id, replace_words(base_text, rng.sample(range(0, 200, 4), n), doc_id))
        for doc_id, n in edit_counts.items()
    ]
    original_visits, visit_counts = tiles.visits, []
    monkeypatch.setattr(
        tiles,
        "visits",
        lambda *args: visit_counts.append(original_visits(*args).count())
        or original_visits(*args),
    )
    actual = collect_sorted(
        group_similar_documents(make_documents_df(spark, rows), config).drop(
            "n_shingles"
        )
    )
    assert actual == [
        (doc_id, doc_id if n > 1 else 0) for doc_id, n in edit_counts.items()
    ]
    assert sum(visit_counts) < 10 * len(rows)


def test_similarity_threshold_is_inclusive(spark):
    words = random_text(0, 23).split()
    rows = [(1, " ".join(words)), (2, " ".join(words[:20])), (3, " ".join(words[4:]))]
    assert collect_sorted(
        group_similar_documents(make_documents_df(spark, rows), _JOIN)
    ) == [(1, 20, 1), (2, 17, 1), (3, 16, 3)]


def test_handles_edge_case_rows(spark):
    rows = [
        *EDGE_CASE_ROWS,
        (20, replace_words(LONG_TEXT, [-1])),
        (21, "ONE"),
        (None, "one"),
        (22, "É"),
        (23, "é"),
    ]
    docs_df = with_conflicting_columns(
        make_documents_df(spark, rows),
        "row node digest n_shingles component_id block count",
    )
    assert collect_sorted(
        group_similar_documents(docs_df, _JOIN)
    ) == brute_force_jaccard(rows, _JOIN)
    assert collect_sorted(count_links(docs_df, _JOIN)) == brute_force_jaccard(
        rows, _JOIN, counting=True
    )


def test_deduplication_keeps_one_row_per_component_and_preserves_columns(spark):
    docs_df = with_conflicting_columns(
        make_documents_df(
            spark, [*EDGE_CASE_ROWS, (0, replace_words(random_text(4, 40), [0]))]
        ),
        "row firsts component n_links",
    )
    expected = {*EDGE_CASE_ROWS, (0, replace_words(random_text(4, 40), [0]))} - {
        (None, random_text(4, 40)),
        (2**63 - 1, random_text(5, 40)),
    }
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert collect_sorted(deduplicated_df) == sort_rows(
        (*row, *docs_df.columns[2:]) for row in expected
    )


def test_handles_empty_input(spark):
    assert group_similar_documents(make_documents_df(spark, [])).isEmpty()
