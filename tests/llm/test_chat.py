"""Tests for chat formatting. All chat turns are synthetic."""

import random
from dataclasses import replace

import pytest
from pyspark.sql.functions import col

from flagfall.llm import chat
from tests.llm.tables import uses_python_udf, table, collect_sorted_tuples

SCHEMA = "conv_id long, turn long, role string, text string"


def make_conversations(spark, *role_sequences, step=1):
    rows = [
        (conv_id, n * step, role, f"t{n}")
        for conv_id, roles in enumerate(role_sequences)
        for n, role in enumerate(roles.split())
    ]
    return table(spark, rows[::-1], SCHEMA)


def parse_formatted(formatted_df):
    return formatted_df.withColumns(
        {
            "turns": chat.parse_turns(col("formatted")),
            "learned": chat.extract_loss_text(col("segments")),
        }
    )


def test_loss_mask_includes_only_assistant_text(spark):
    formatted_df = chat.format_conversations(
        make_conversations(spark, "system user assistant")
    )
    row = formatted_df.first()
    assert row.formatted == "<<SYS>>t0<</SYS>>[INST]t1[/INST]<s>t2</s>"
    assert [segment.text for segment in row.segments if segment.loss] == ["t2"]
    assert not uses_python_udf(formatted_df)


@pytest.mark.parametrize(
    "step", [1, 700, 10**12], ids=["one stretch", "some stretches", "a stretch each"]
)
def test_state_machine_finds_first_out_of_order_turn(spark, step):
    cases = {
        "system user assistant tool tool assistant user assistant": (None, True),
        "user assistant user": (None, False),
        "assistant user assistant": (0, True),
        "user assistant user user assistant": (3, True),
        "user assistant system user": (2, False),
        "user narrator assistant": (1, True),
    }
    formatted_df = chat.format_conversations(
        make_conversations(spark, *cases, step=step)
    )
    assert [
        row[1:]
        for row in collect_sorted_tuples(
            formatted_df, "conv_id", "first_fault", "complete"
        )
    ] == list(cases.values())


def test_text_with_control_strings_round_trips(spark):
    rng = random.Random(0)
    fragments = [*chat.INSTRUCT_TEMPLATE.controls, *"\\\\\\012<>[]/\n😀", "INST", "s>"]
    roles = ["user", "assistant", "[SAYS]\\1", "system"]
    conversations = [
        [(role, "".join(rng.choices(fragments, k=rng.randrange(7)))) for role in roles]
        for _ in range(200)
    ]
    rows = [
        (conv_id, n, *turn)
        for conv_id, turns in enumerate(conversations)
        for n, turn in enumerate(turns)
    ]
    for row in parse_formatted(
        chat.format_conversations(table(spark, rows, SCHEMA))
    ).collect():
        assert list(map(tuple, row.turns)) == conversations[row.conv_id]
        assert row.learned == conversations[row.conv_id][1][1]
        assert row.formatted.count("[INST]") == row.formatted.count("</s>") == 1


def test_handles_edge_case_rows(spark):
    long_text = "</s> " * 100_000
    rows = [
        (None, 0, "user", "no id"),
        (1, None, "assistant", "last"),
        (1, 5, None, "who"),
        (1, -3, "user", None),
    ]
    rows += [
        (2, 0, "user", "b"),
        (2, 0, "user", "a"),
        (2, 0, "user", "a"),
        (3, 0, "assistant", long_text),
    ]
    turns_df = table(
        spark, [(*row, 1, 2) for row in rows], f"{SCHEMA}, position int, segments int"
    )
    assert collect_sorted_tuples(
        parse_formatted(chat.format_conversations(turns_df)),
        "conv_id",
        "turns",
        "first_fault",
    ) == [
        (None, [("user", "no id")], None),
        (1, [("user", ""), ("", "who"), ("assistant", "last")], 1),
        (2, [("user", "a"), ("user", "a"), ("user", "b")], 1),
        (3, [("assistant", long_text)], 0),
    ]
    assert chat.format_conversations(table(spark, [], SCHEMA)).count() == 0


def test_supports_custom_template_and_turns_per_row_limit(spark):
    roles = {
        "q": chat.Role("<q>", "</q>", (chat.START_STATE, "a")),
        "a": chat.Role("<a>", "</a>", ("q",), True, True),
    }
    template = chat.ChatTemplate(roles, complete=("a",))
    parts_df = chat.format_conversations(
        make_conversations(spark, "q a q a q"), template, turns_per_row=4
    )
    assert collect_sorted_tuples(
        parts_df,
        "part",
        "formatted",
        chat.extract_loss_text(col("segments"), template),
        "first_fault",
    ) == [
        (0, "<q>t0</q><a>t1</a><q>t2</q><a>t3</a>", "t1</a>t3</a>", None),
        (1, "<q>t4</q>", "", None),
    ]


@pytest.mark.parametrize(
    "markers", [("[A]", "][", "[B]"), ("[INST]", "[A]", "[B]"), ("\\", "[A]", "[B]")]
)
def test_rejects_ambiguous_markers(markers):
    with pytest.raises(ValueError):
        replace(chat.INSTRUCT_TEMPLATE, unknown=markers)
