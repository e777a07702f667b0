"""Tests for the toxicity model trained on document-level labels. All texts and insults are synthetic."""

import pytest

from shelfledger.llm.toxicity import score_toxicity, train_toxicity_model
from tests.builders import make_df
from tests.llm.corpora import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    make_documents_df,
    random_text,
    collect_dicts,
    with_conflicting_columns,
)

_LABELS_SCHEMA = "doc_id long, toxic int"
_INSULTS = ["You zorx", "What a quuxwit", "Such wyrzy talk"]


def _make_example(number: int) -> tuple[int, str]:
    sentences = [random_text(100 * number + i, 8) for i in range(3 + number % 9)]
    if number % 4 == 0:
        sentences.insert(number % 3, f"{_INSULTS[number % 3]} {random_text(number, 3)}")
    return number, "You said what a day. Such talk. " + ". ".join(sentences)


@pytest.fixture(scope="module")
def training(spark):
    labels = [(doc_id, int(doc_id % 4 == 0)) for doc_id in range(100, 400)]
    edge_case_labels = [
        (None, 1),
        (1, 1),
        (2, 1),
        (5, None),
        (6, 7),
        (100, 0),
        (101, 0),
    ]
    docs_df = make_documents_df(
        spark, [*map(_make_example, range(100, 400)), *EDGE_CASE_ROWS]
    )
    return with_conflicting_columns(docs_df, "toxic feature"), with_conflicting_columns(
        make_df(spark, _LABELS_SCHEMA, labels + edge_case_labels), "text"
    )


@pytest.fixture(scope="module")
def model(training):
    return train_toxicity_model(*training)


def _collect_flagged_ids(spark, model) -> set[int]:
    scored_df = score_toxicity(
        make_documents_df(spark, map(_make_example, range(400, 600))), model
    )
    return {row.doc_id for row in scored_df.filter("toxicity >= 0.5").collect()}


def test_classifies_unseen_documents(spark, model):
    assert _collect_flagged_ids(spark, model) == set(range(400, 600, 4))


def test_downsampled_training_data_gives_same_predictions(spark, training):
    assert _collect_flagged_ids(
        spark, train_toxicity_model(*training, examples_per_class=50)
    ) == set(range(400, 600, 4))


def test_locates_toxic_sentence_at_end_of_long_text(spark, model):
    text = f"Ça va 😀.\n{LONG_TEXT}. YOU ZORX! Fine."
    [row] = collect_dicts(score_toxicity(make_documents_df(spark, [(1, text)]), model))
    assert [text[span["start"] : span["end"]] for span in row["offending"]] == [
        "YOU ZORX! "
    ]


def test_combines_sentence_scores_with_noisy_or(spark, model):
    single_row, repeated_row = (
        score_toxicity(
            make_documents_df(spark, [(1, "zorx"), (2, "zorx. zorx")]), model
        )
        .orderBy("doc_id")
        .collect()
    )
    assert 1 - repeated_row.toxicity == pytest.approx((1 - single_row.toxicity) ** 2)


def test_edge_case_rows_are_preserved_and_not_flagged(spark, model):
    rows = collect_dicts(
        score_toxicity(
            with_conflicting_columns(
                make_documents_df(spark, EDGE_CASE_ROWS), "toxicity offending score"
            ),
            model,
        )
    )
    assert len(rows) == len(EDGE_CASE_ROWS)
    assert all(
        0 <= row["toxicity"] < 0.5
        and row["offending"] == []
        and row["score"] == "score"
        for row in rows
    )
    assert {row["toxicity"] for row in rows if row["doc_id"] in (1, 2, 3)} == {0}


@pytest.mark.parametrize("labels", [[], [(101, 0), (102, 0)]])
def test_flags_nothing_without_positive_labels(spark, training, labels):
    assert not _collect_flagged_ids(
        spark, train_toxicity_model(training[0], make_df(spark, _LABELS_SCHEMA, labels))
    )


def test_handles_empty_input(spark):
    docs_df = make_documents_df(spark, [])
    assert score_toxicity(
        docs_df, train_toxicity_model(docs_df, make_df(spark, _LABELS_SCHEMA, []))
    ).isEmpty()
