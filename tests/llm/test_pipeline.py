"""Tests for the corpus pipeline on synthetic documents, one of which contains a fake API key."""

import pytest

from corpus_pipeline import STAGES, run
from tests.builders import make_df
from tests.comparison import sort_rows, collect_sorted
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    random_text,
    collect_dicts,
    replace_words,
    with_conflicting_columns,
)

_DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
_BENCHMARK_ITEM = random_text(900, 30)


def _make_corpus_df(spark, rows, lang="aa"):
    return make_df(
        spark,
        _DOCUMENTS_SCHEMA,
        ((doc_id, text, lang, None, text and len(text) or 0) for doc_id, text in rows),
    )


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory) -> str:
    path = tmp_path_factory.mktemp("corpus")
    make_df(spark, "item_id long, text string", [(1, _BENCHMARK_ITEM)]).write.parquet(
        f"{path}/benchmark.parquet"
    )
    return str(path)


def test_pipeline_applies_all_stages(spark, folder, library):
    clean_texts = {doc_id: random_text(doc_id, 200) for doc_id in range(20)}
    dirty_texts = {
        20: "12 34",
        21: clean_texts[0],
        22: replace_words(clean_texts[1], [100]),
        23: f"{random_text(23, 50)} {_BENCHMARK_ITEM} {random_text(24, 50)}",
        24: f"{random_text(25, 200)} api_key=madeUpForTheTest",
    }
    unknown_language_df = _make_corpus_df(
        spark, [(25, random_text(0, 200, "αβγδε"))], lang=None
    )
    _make_corpus_df(spark, (clean_texts | dirty_texts).items()).union(
        unknown_language_df
    ).write.parquet(f"{folder}/documents.parquet")
    rows = collect_dicts(run(spark, folder))
    assert {row["doc_id"]: row["text"] for row in rows} == clean_texts | {
        24: f"{random_text(25, 200)} [REDACTED]"
    }
    for row in rows:
        assert row["ids"] == library.encode(row["text"]).ids
        assert (row["n_chars"], row["n_tokens"], row["round_trip"]) == (
            len(row["text"]),
            len(row["ids"]),
            True,
        )


@pytest.mark.parametrize(("name", "stage"), STAGES)
def test_stage_preserves_edge_case_rows_and_conflicting_columns(
    spark, folder, name, stage
):
    dropped_by_stage = {
        "language_id": [*EDGE_CASE_ROWS[:4], (None, None)],
        "ngram_jaccard_join": [
            (9, random_text(2, 40)),
            (2**63 - 1, random_text(5, 40)),
        ],
    }
    conflicting_columns = (
        "given row lang_score lang_pred leaks secrets masked decoded component a.b"
    )
    expected_rows = list(EDGE_CASE_ROWS)
    for row in dropped_by_stage.get(name, []):
        expected_rows.remove(row)
    docs_df, expected_df = (
        with_conflicting_columns(
            _make_corpus_df(spark, rows, lang=None), conflicting_columns
        )
        for rows in (EDGE_CASE_ROWS, expected_rows)
    )
    result_df = stage(spark, docs_df, folder)
    assert result_df.columns == docs_df.columns + ["ids", "n_tokens", "round_trip"] * (
        name == "bpe_encoding"
    )
    assert sort_rows(
        row[: len(docs_df.columns)] for row in result_df.collect()
    ) == collect_sorted(expected_df)


def test_language_stage_handles_labelled_edge_case_rows(spark, folder):
    docs_df = with_conflicting_columns(
        _make_corpus_df(spark, EDGE_CASE_ROWS), "given lang_score lang_pred"
    )
    filtered_df = STAGES[0][1](spark, docs_df, folder)
    assert filtered_df.columns == docs_df.columns
    assert (
        {7, 9, None}
        <= {row.doc_id for row in filtered_df.collect()}
        <= {doc_id for doc_id, _ in EDGE_CASE_ROWS[4:]}
    )


@pytest.mark.parametrize(("name", "stage"), STAGES)
def test_stage_handles_empty_input(spark, folder, name, stage):
    assert stage(spark, _make_corpus_df(spark, []), folder).isEmpty()
