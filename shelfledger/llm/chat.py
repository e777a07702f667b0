"""Chat formatting: render conversations as templated training text, with a loss flag on every segment.

Uses only built-in Spark functions.
"""

import re
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    flatten,
    length,
    lit,
    max_by,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    sort_array,
    struct,
    substr,
    transform,
    when,
)

from shelfledger.operators.ordered import position, previous_non_null, scan_in_order


@dataclass(frozen=True)
class TurnStateMachine:
    """A finite-state machine that validates role order. It has a start state and one state per previous role.

    opening: the roles allowed from the start state.
    transitions: the roles allowed from each other state.
    closing: the accepting states, in which a conversation may end.
    """

    opening: tuple[str, ...]
    transitions: Mapping[str, tuple[str, ...]]
    closing: tuple[str, ...]

    def allows(self, state: Column, role: Column) -> Column:
        """Return whether `role` is a valid transition from `state`. The start state is null."""
        allowed = when(state.isNull(), role.isin(list(self.opening)))
        for source, targets in self.transitions.items():
            allowed = allowed.when(state == source, role.isin(list(targets)))
        return allowed.otherwise(False)


@dataclass(frozen=True)
class ChatTemplate:
    """Renders a turn as `turn_start`, the role, a newline, the text, `turn_end` and a newline.

    In roles and texts, backslashes are doubled and a backslash is inserted after the first character of each marker
    and `reserved` string, so that content can't inject a turn. The loss covers the texts of `learned_roles`, and
    their end markers too if `learn_turn_end` is set.
    """

    turn_start: str
    turn_end: str
    order: TurnStateMachine
    learned_roles: tuple[str, ...] = ("assistant",)
    learn_turn_end: bool = False
    reserved: tuple[str, ...] = ()

    def __post_init__(self):
        for control in self.controls:
            if (
                len(control) < 2
                or set(control) & set("\\\n")
                or any(control[0] in c[1:] for c in self.controls)
            ):
                raise ValueError(
                    f"{control!r} can't be escaped: a control string needs two characters or more, no backslash or "
                    "line feed, and a first character that occurs nowhere else in one"
                )

    @property
    def controls(self) -> tuple[str, ...]:
        """The control strings that must be escaped in roles and texts."""
        return (self.turn_start, self.turn_end, *self.reserved)

    def escape(self, text: Column) -> Column:
        """Escape backslashes and control strings in the text. `unescape` is the inverse."""
        first_char_patterns = (
            f"{re.escape(control[0])}(?={re.escape(control[1:])})"
            for control in self.controls
        )
        return regexp_replace(text, "|".join([r"\\", *first_char_patterns]), r"$0\\")

    def segments(self, role: Column, text: Column) -> Column:
        """Render one turn as an array of (text, loss) segments."""
        is_learned_role = role.isin(list(self.learned_roles))
        escaped_role = replace(self.escape(role), lit("\n"), lit("\\\n"))
        parts = [
            (concat(lit(self.turn_start), escaped_role, lit("\n")), lit(False)),
            (self.escape(text), is_learned_role),
            (lit(self.turn_end), is_learned_role & lit(self.learn_turn_end)),
            (lit("\n"), lit(False)),
        ]
        return array(
            *(struct(part.alias("text"), loss.alias("loss")) for part, loss in parts)
        )

    def parse(self, formatted: Column) -> Column:
        """Parse a formatted conversation into an array of (role, text) turns."""

        def parse_turn(body: Column) -> Column:
            role = regexp_extract(body, r"(?s)^(?:[^\\\n]++|\\.)*+", 0)
            text = substr(body, length(role) + 2)
            return struct(unescape(role).alias("role"), unescape(text).alias("text"))

        turn_pattern = (
            f"(?s){re.escape(self.turn_start)}(.*?){re.escape(self.turn_end)}"
        )
        return transform(
            regexp_extract_all(formatted, lit(turn_pattern), 1), parse_turn
        )


ALTERNATING = TurnStateMachine(
    opening=("system", "user"),
    transitions={
        "system": ("user",),
        "user": ("assistant",),
        "assistant": ("user", "tool"),
        "tool": ("tool", "assistant"),
    },
    closing=("assistant",),
)
CHATML = ChatTemplate(
    "<|im_start|>", "<|im_end|>", ALTERNATING, reserved=("<|endoftext|>",)
)


def unescape(text: Column) -> Column:
    """Restore an escaped role or text to its original value."""
    return regexp_replace(text, r"(?s)\\(.)", "$1")


def format_turns(turns: DataFrame, template: ChatTemplate = CHATML) -> DataFrame:
    """Format each (conv_id, turn, role, text) row as conv_id, position (1-based), role, in_order and segments.

    `in_order` is true if the template's state machine allows the role after the previous one. Out-of-order turns are
    still formatted. A null role or text is treated as empty, and rows with a null conv_id form one conversation.
    Turns are sorted by number with nulls last, then by role and text, and duplicate rows are kept as separate turns.
    Other columns are ignored. Very long conversations are split into slices, with only the state carried between them.
    """
    normalized_df = turns.select(
        "conv_id",
        "turn",
        *(
            coalesce(col(name).cast("string"), lit("")).alias(name)
            for name in ("role", "text")
        ),
    )
    sort_keys = [col("turn").isNull(), "turn", "role", "text"]
    return scan_in_order(
        normalized_df,
        ["conv_id"],
        sort_keys,
        position=position(),
        state=previous_non_null("role"),
    ).select(
        "conv_id",
        "position",
        "role",
        template.order.allows(col("state"), col("role")).alias("in_order"),
        template.segments(col("role"), col("text")).alias("segments"),
    )


def format_conversations(
    turns: DataFrame, template: ChatTemplate = CHATML
) -> DataFrame:
    """Aggregate `format_turns` into one row per conversation: conv_id, text, segments, first_fault and valid.

    `first_fault` is the position of the first out-of-order turn, if any. A conversation is valid if it has none and
    ends in a closing state. Its text is a single value, so use `format_turns` for gigabyte-sized conversations.
    """
    conversations_df = (
        format_turns(turns, template)
        .groupBy("conv_id")
        .agg(
            flatten(
                sort_array(collect_list(struct("position", "segments")))["segments"]
            ).alias("segments"),
            F.min(when(~col("in_order"), col("position"))).alias("first_fault"),
            max_by("role", "position").alias("state"),
        )
    )
    return conversations_df.select(
        "conv_id",
        array_join("segments.text", "").alias("text"),
        "segments",
        "first_fault",
        (
            col("first_fault").isNull()
            & col("state").isin(list(template.order.closing))
        ).alias("valid"),
    )
