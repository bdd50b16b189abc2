"""Format conversations for training, using only built-in Spark functions.

A template defines the turn delimiters and a finite-state machine whose states are roles. Every turn is one
transition: it is validated against the state machine and emits three segments (header, text and footer), each with a
loss mask flag.
"""

import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridseer.operators.joins import join_lookup

# Conversations are partitioned into blocks of this many turn numbers, so a very long one is spread across tasks.
BLOCK_TURNS = 4_096


def _default_transitions() -> dict[str, tuple[str, ...]]:
    return {
        "system": ("user",),
        "user": ("assistant",),
        "assistant": ("user", "tool"),
        "tool": ("assistant", "tool"),
    }


@dataclass(frozen=True)
class ChatTemplate:
    """A chat template that renders each turn as ``turn_start + role + role_end + text + turn_end``.

    Within texts and roles, the escape character and the control strings are encoded as the escape character plus a
    digit. This prevents a text from opening or closing a turn, and is fully reversible.
    """

    first_roles: tuple[str, ...] = ("system", "user")
    transitions: Mapping[str, tuple[str, ...]] = field(
        default_factory=_default_transitions
    )
    last_roles: tuple[str, ...] = ("assistant",)
    loss_roles: tuple[str, ...] = ("assistant",)
    loss_on_turn_end: bool = False
    turn_start: str = "### "
    role_end: str = ": "
    turn_end: str = "</turn>\n"
    control_strings: tuple[str, ...] = ("###", "</turn>")
    escape_character: str = "\\"

    def __post_init__(self) -> None:
        for marker in self.turn_start, self.turn_end:
            if not any(control in marker for control in self.control_strings):
                raise ValueError(f"the marker {marker!r} must hold a control string")
        if any(
            self.turn_end.startswith(self.turn_end[offset:])
            for offset in range(1, len(self.turn_end))
        ):
            raise ValueError(
                "turn_end must not end as it begins, or the end of a text could pass for a part of it"
            )
        escape, *delimiters = self._reserved_in_roles
        if (
            len(escape) != 1
            or len(delimiters) > 9
            or any(escape in delimiter for delimiter in delimiters)
        ):
            raise ValueError(
                "a template has one escape character, and at most eight control strings without it"
            )
        if any(
            not reserved or reserved[0].isdigit()
            for reserved in self._reserved_in_roles
        ):
            raise ValueError(
                "the escape character, control strings and role_end must begin with something but a digit"
            )

    @property
    def _reserved(self) -> tuple[str, ...]:
        return self.escape_character, *self.control_strings

    @property
    def _reserved_in_roles(self) -> tuple[str, ...]:
        return *self._reserved, self.role_end

    def allows(self, state: Column, role: Column) -> Column:
        """Check whether ``role`` may follow ``state``, which is the previous role or null for the first turn."""
        is_allowed = F.when(state.isNull(), role.isin(list(self.first_roles)))
        for previous_role, next_roles in self.transitions.items():
            is_allowed = is_allowed.when(
                state == previous_role, role.isin(list(next_roles))
            )
        return is_allowed.otherwise(False)

    def segments(self, role: Column, text: Column) -> Column:
        """Return a turn's header, escaped text and footer as structs of ``text`` and ``loss``."""
        header = F.concat(
            F.lit(self.turn_start),
            _escape(role, self._reserved_in_roles),
            F.lit(self.role_end),
        )
        is_loss_role = role.isin(list(self.loss_roles))
        parts = [
            (header, F.lit(False)),
            (_escape(text, self._reserved), is_loss_role),
            (F.lit(self.turn_end), is_loss_role & F.lit(self.loss_on_turn_end)),
        ]
        return F.array(
            *(F.struct(part.alias("text"), loss.alias("loss")) for part, loss in parts)
        )

    def unescape(self, text: Column) -> Column:
        """Restore the original text of an escaped segment."""
        return _unescape(text, self._reserved)

    def parse(self, formatted: Column) -> Column:
        """Parse a formatted conversation into turns, as structs of ``role`` and ``text``."""

        def parse_turn(turn: Column) -> Column:
            parts = F.split(
                F.substr(turn, F.lit(len(self.turn_start) + 1)),
                re.escape(self.role_end),
                2,
            )
            role = _unescape(parts[0], self._reserved_in_roles)
            text = self.unescape(parts[1])
            return F.struct(role.alias("role"), text.alias("text"))

        return F.transform(
            F.array_remove(F.split(formatted, re.escape(self.turn_end)), ""), parse_turn
        )


def format_turns(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    block_turns: int = BLOCK_TURNS,
) -> DataFrame:
    """Validate and format rows of ``conv_id``, ``turn``, ``role`` and ``text`` without collecting whole conversations.

    Returns one row per turn with ``conv_id``, a zero-based ``position``, ``role``, an ``in_order`` flag and
    ``segments``. Out-of-order turns are flagged but still formatted. Null texts and roles become empty strings. Rows
    with a null ``turn`` sort last, ties are broken by role and text, and duplicate rows are kept as separate
    turns. All rows with a null ``conv_id`` form one conversation.
    """
    turns = _normalise_nulls(turns).withColumn(
        "block", F.coalesce(F.expr(f"turn DIV {block_turns}"), F.lit(2**63 - 1))
    )
    block_stats = turns.groupBy("conversation", "block").agg(
        F.count("*").alias("n_turns"),
        F.max(F.struct("turn", "role"))["role"].alias("last_role"),
    )
    conversation_window = Window.partitionBy("conversation").orderBy("block")
    block_entry_states = block_stats.select(
        "conversation",
        "block",
        (F.sum("n_turns").over(conversation_window) - F.col("n_turns")).alias(
            "n_before"
        ),
        F.lag("last_role").over(conversation_window).alias("entry_state"),
    )
    block_window = Window.partitionBy("conversation", "block").orderBy(
        "turn", "role", "text"
    )
    state = F.coalesce(F.lag("role").over(block_window), "entry_state")
    return join_lookup(
        turns, block_entry_states, ["conversation", "block"], "inner"
    ).select(
        "conversation.conv_id",
        (F.col("n_before") + F.row_number().over(block_window) - 1).alias("position"),
        "role",
        template.allows(state, F.col("role")).alias("in_order"),
        template.segments(F.col("role"), F.col("text")).alias("segments"),
    )


def format_conversations(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    block_turns: int = BLOCK_TURNS,
) -> DataFrame:
    """Build one training example per conversation: ``conv_id``, ``segments``, full ``text`` and validation results.

    ``first_error`` is the position of the first out-of-order turn, or null. ``is_complete`` is true if there is none
    and the last role may end a conversation. Nulls, ties and duplicates are handled as in ``format_turns``.

    Validation needs only the roles, so the texts are shuffled just once, to build the example. Each example is one row
    and must fit in a task's memory; for larger conversations, write the output of ``format_turns`` instead.
    """
    validated_turns = format_turns(
        turns.withColumn("text", F.lit("")), template, block_turns
    )
    validation_results = validated_turns.groupBy(
        F.struct("conv_id").alias("conversation")
    ).agg(
        F.min(F.when(~F.col("in_order"), F.col("position"))).alias("first_error"),
        F.max_by(F.col("role").isin(list(template.last_roles)), "position").alias(
            "may_end"
        ),
    )
    sorted_turns = F.sort_array(
        F.collect_list(
            F.struct(F.isnull("turn").alias("comes_last"), "turn", "role", "text")
        )
    )
    segments = F.flatten(
        F.transform(
            sorted_turns, lambda turn: template.segments(turn["role"], turn["text"])
        )
    )
    examples = (
        _normalise_nulls(turns).groupBy("conversation").agg(segments.alias("segments"))
    )
    return examples.join(
        validation_results.hint("shuffle_hash"), "conversation"
    ).select(
        "conversation.conv_id",
        "segments",
        F.array_join("segments.text", "").alias("text"),
        "first_error",
        (F.col("first_error").isNull() & F.col("may_end")).alias("is_complete"),
    )


def _normalise_nulls(turns: DataFrame) -> DataFrame:
    """Replace null roles and texts with empty strings, and wrap ``conv_id`` in a struct as a null-safe join key."""
    filled_columns = (
        F.coalesce(name, F.lit("")).alias(name) for name in ("role", "text")
    )
    return turns.select(
        F.struct("conv_id").alias("conversation"), "turn", *filled_columns
    )


def _escape(text: Column, reserved: Sequence[str]) -> Column:
    for digit, string in enumerate(reserved):
        text = F.replace(text, F.lit(string), F.lit(f"{reserved[0]}{digit}"))
    return text


def _unescape(text: Column, reserved: Sequence[str]) -> Column:
    for digit, string in reversed(list(enumerate(reserved))):
        text = F.replace(text, F.lit(f"{reserved[0]}{digit}"), F.lit(string))
    return text
