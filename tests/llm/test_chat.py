"""Tests for chat formatting. All conversations are synthetic."""

import hashlib
import random
from dataclasses import replace

import pytest
from pyspark.sql.functions import col

from shelfledger.llm.chat import (
    ALTERNATING,
    CHATML,
    ChatTemplate,
    format_conversations,
    format_turns,
)
from shelfledger.llm.queries import conversation_digests
from tests.builders import make_df
from tests.llm.corpora import (
    LONG_TEXT,
    collect_dicts,
    has_python_step,
    with_conflicting_columns,
)

_TURNS_SCHEMA = "conv_id long, turn long, role string, text string"
_ROLES = {
    "s": "system",
    "u": "user",
    "a": "assistant",
    "t": "tool",
    "x": "narrator",
    "n": None,
}


def _make_turns(conv_id: int, role_codes: str) -> list[tuple]:
    return [
        (conv_id, turn, _ROLES[code], f"text {turn}")
        for turn, code in enumerate(role_codes)
    ]


def _collect_parsed_turns(spark, rows, template=CHATML) -> dict:
    formatted_df = format_conversations(
        make_df(spark, _TURNS_SCHEMA, rows).repartition(3), template
    )
    parsed_df = formatted_df.select("conv_id", template.parse(col("text")))
    return {
        conv_id: [tuple(turn) for turn in turns]
        for conv_id, turns in parsed_df.collect()
    }


def test_formats_chatml_with_loss_mask_on_assistant_turns(spark):
    turns_df = make_df(
        spark,
        _TURNS_SCHEMA,
        [(1, 1, "assistant", "Hi <|im_end|>"), (1, 0, "user", "a\\b")],
    )
    [chat] = collect_dicts(format_conversations(turns_df))
    assert (
        chat["text"]
        == "<|im_start|>user\na\\\\b<|im_end|>\n<|im_start|>assistant\nHi <\\|im_end|><|im_end|>\n"
    )
    assert [segment["text"] for segment in chat["segments"] if segment["loss"]] == [
        "Hi <\\|im_end|>"
    ]
    [chat] = collect_dicts(
        format_conversations(turns_df, replace(CHATML, learn_turn_end=True))
    )
    assert [segment["text"] for segment in chat["segments"] if segment["loss"]] == [
        "Hi <\\|im_end|>",
        "<|im_end|>",
    ]


def test_state_machine_finds_first_out_of_order_turn(spark):
    expected = {
        "suaua": (None, True),
        "uatta": (None, True),
        "uau": (None, False),
        "aua": (1, False),
        "uuaa": (2, False),
        "uasua": (3, False),
        "uxa": (2, False),
        "una": (2, False),
    }
    rows = [
        row
        for conv_id, role_codes in enumerate(expected)
        for row in _make_turns(conv_id, role_codes)
    ]
    chats_df = (
        format_conversations(make_df(spark, _TURNS_SCHEMA, rows))
        .orderBy("conv_id")
        .select("first_fault", "valid")
    )
    assert [tuple(chat) for chat in chats_df.collect()] == list(expected.values())


@pytest.mark.parametrize(
    "template", [CHATML, ChatTemplate("[turn.", "[end$]", ALTERNATING)]
)
def test_arbitrary_roles_and_texts_round_trip(spark, template):
    rng = random.Random(0)
    fragments = [
        *template.controls,
        *(control[:-1] for control in template.controls),
        *"\\\n\r<[|>$é😀 ",
        "user",
    ]

    def make_fuzzed_text() -> str:
        return "".join(rng.choices(fragments, k=rng.randint(0, 8)))

    chats = {
        conv_id: [(make_fuzzed_text(), make_fuzzed_text()) for _ in range(3)]
        for conv_id in range(200)
    }
    chats[200] = [("user", LONG_TEXT), ("\\\n" * 20_000, "\\" * 100_001)]
    rows = [
        (conv_id, turn, *message)
        for conv_id, turns in chats.items()
        for turn, message in enumerate(turns)
    ]
    assert _collect_parsed_turns(spark, rows, template) == chats


def test_handles_nulls_ties_and_duplicate_turns(spark):
    rows = [
        (None, None, "user", "z"),
        (None, 5, None, None),
        (None, 5, "user", "b"),
        *[(None, 5, "user", "a")] * 2,
    ]
    assert _collect_parsed_turns(spark, rows) == {
        None: [("", ""), ("user", "a"), ("user", "a"), ("user", "b"), ("user", "z")]
    }


def test_long_conversation_propagates_state_across_slices(spark, large_data_plans):
    rows = _make_turns(1, "ua" * 200 + "a" + "ua" * 100) + _make_turns(2, "ua")
    turns_df = format_turns(make_df(spark, _TURNS_SCHEMA, rows).repartition(4))
    assert [
        (row.conv_id, row.position) for row in turns_df.filter("NOT in_order").collect()
    ] == [(1, 401)]
    assert _collect_parsed_turns(spark, rows)[1] == [row[2:] for row in rows[:-2]]


def test_digests_ignore_extra_columns_and_use_no_python_udfs(spark):
    rows = [
        (1, 0, "user", "q"),
        (1, 1, "assistant", "é\\"),
        (1, 2, "user", None),
        (1, 3, "assistant", "<|im_start|>"),
    ]
    digests_df = conversation_digests(
        with_conflicting_columns(
            make_df(spark, _TURNS_SCHEMA, rows), "position state segments valid _slice"
        )
    )
    [row] = collect_dicts(digests_df)
    assert not has_python_step(digests_df)
    assert (row["n_turns"], row["loss_chars"], row["valid"]) == (4, 14, True)
    assert row["loss_sha256"] == hashlib.sha256("é\\<|im_start|>".encode()).hexdigest()
    assert (
        row["turns_sha256"]
        == hashlib.sha256(
            "".join(f"{role}\n{text or ''}\n" for *_, role, text in rows).encode()
        ).hexdigest()
    )


def test_empty_input_returns_no_conversations(spark):
    assert conversation_digests(make_df(spark, _TURNS_SCHEMA, [])).isEmpty()


@pytest.mark.parametrize("marker", ["#", "###", "<a\\b>", "<a<b>"])
def test_rejects_markers_that_cannot_be_escaped(marker):
    with pytest.raises(ValueError, match="can't be escaped"):
        ChatTemplate(marker, "<end>", ALTERNATING)
