"""Tests for chat formatting. All conversations are synthetic."""

import random

import pytest
from pyspark.sql import functions as F

from gridseer.llm.chat_format import ChatTemplate, format_conversations, format_turns
from gridseer.llm.tables import SCHEMAS
from gridseer.session import create_local_dataframe
from tests.llm.corpus import with_conflicting_columns

TAGGED_TEMPLATE = ChatTemplate(
    turn_start="<|start|>",
    role_end="\n",
    turn_end="<|end|>",
    control_strings=("<|",),
    loss_on_turn_end=True,
)


def format_examples(spark, rows, template=ChatTemplate(), **options):
    turns_df = with_conflicting_columns(
        create_local_dataframe(spark, rows, SCHEMAS["conversations"])
    )
    return format_conversations(turns_df, template, **options)


def test_loss_mask_covers_only_assistant_content(spark):
    rows = [(1, 1, "assistant", "a\\b ### c"), (1, 0, "user", "hi")]
    example = format_examples(spark, rows).first()
    assert example.text == "### user: hi</turn>\n### assistant: a\\0b \\1 c</turn>\n"
    assert [segment.text for segment in example.segments if segment.loss] == [
        "a\\0b \\1 c"
    ]
    assert [
        segment.loss
        for segment in format_examples(spark, rows, TAGGED_TEMPLATE).first().segments
    ] == [False] * 4 + [True] * 2


@pytest.mark.parametrize("block_turns", [1, 2, 4096])
def test_state_machine_reports_first_out_of_order_turn(spark, block_turns):
    roles = {
        "s": "system",
        "u": "user",
        "a": "assistant",
        "t": "tool",
        "x": "stranger",
        "-": None,
    }
    expected = {
        "suaua": (None, True),
        "uatta": (None, True),
        "uau": (None, False),
        "aua": (0, False),
        "uauua": (3, False),
        "uasua": (2, False),
        "uxa": (1, False),
        "ua-": (2, False),
    }
    rows = [
        (conv_id, 3 * i - 4, roles[code], "")
        for conv_id, codes in enumerate(expected)
        for i, code in enumerate(codes)
    ]
    result_df = (
        format_examples(spark, rows[::-1], block_turns=block_turns)
        .sort("conv_id")
        .select("first_error", "is_complete")
    )
    assert [tuple(row) for row in result_df.collect()] == list(expected.values())


@pytest.mark.parametrize("template", [ChatTemplate(), TAGGED_TEMPLATE])
def test_arbitrary_text_and_roles_round_trip(spark, template):
    rng = random.Random(4)
    fragments = [
        "\\",
        "#",
        "### ",
        "</turn>",
        "</tu",
        "\n",
        ": ",
        ":",
        "0",
        "1",
        "<|",
        "end|>",
        "é",
    ]
    rows = [
        (
            conv_id,
            turn_index,
            *("".join(rng.choices(fragments, k=rng.randrange(n))) for n in (4, 12)),
        )
        for conv_id in range(200)
        for turn_index in range(3)
    ]
    parsed_df = format_examples(spark, rows, template).select(
        "conv_id", F.posexplode(template.parse(F.col("text")))
    )
    assert (
        sorted(
            (conv_id, turn_index, *message)
            for conv_id, turn_index, message in parsed_df.collect()
        )
        == rows
    )


def test_handles_edge_case_rows(spark):
    long_text = "word " * 500_000
    rows = [
        (None, None, "user", "last"),
        (None, 2, "user", "b"),
        (None, 2, "user", "a"),
        (None, 1, None, None),
    ]
    rows += [(5, 0, "user", long_text)] * 2
    parsed = dict(
        format_examples(spark, rows)
        .select("conv_id", ChatTemplate().parse(F.col("text")))
        .collect()
    )
    assert parsed == {
        None: [("", ""), ("user", "a"), ("user", "b"), ("user", "last")],
        5: [("user", long_text)] * 2,
    }
    assert format_examples(spark, []).collect() == []


def test_ordered_turns_concatenate_to_formatted_conversations(spark):
    rng = random.Random(5)
    column_values = (
        [None, 1, 2],
        [None, *range(-9, 30)],
        [None, "user", "assistant"],
        [None, "a", "###", "\\", "Z"],
    )
    rows = [tuple(map(rng.choice, column_values)) for _ in range(300)]
    turns = (
        format_turns(
            create_local_dataframe(spark, rows, SCHEMAS["conversations"]), block_turns=4
        )
        .sort("position")
        .collect()
    )
    for example in format_examples(spark, rows).collect():
        conv_turns = [turn for turn in turns if turn.conv_id == example.conv_id]
        assert [turn.position for turn in conv_turns] == list(range(len(conv_turns)))
        assert [
            segment for turn in conv_turns for segment in turn.segments
        ] == example.segments


def test_no_python_runs_on_executors(spark, capsys):
    format_examples(spark, [(1, 0, "user", "hi")]).explain()
    plan = capsys.readouterr().out
    assert "Window" in plan and not any(
        name in plan for name in ("Python", "Arrow", "Pandas", "RDD")
    )


@pytest.mark.parametrize(
    "fault",
    [
        {"turn_end": "\n"},
        {"turn_end": "###"},
        {"escape_character": "#"},
        {"role_end": "1"},
    ],
)
def test_rejects_template_that_cannot_round_trip(fault):
    with pytest.raises(ValueError):
        ChatTemplate(**fault)
