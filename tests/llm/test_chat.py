"""Tests for chat formatting and validation. All conversations are synthetic."""

import random
import re
from itertools import product

import pytest
from pyspark.sql.functions import col

from starcast.llm import chat
from starcast.llm.chat import Role, Template
from tests.llm.corpus import with_conflicting_columns
from tests.support import assert_rows, make_df

ROLES = {"s": "system", "u": "user", "a": "assistant", "t": "tool", "x": "narrator"}


def make_turns(spark, rows):
    return make_df(spark, rows, "conv_id bigint, turn bigint, role string, text string")


def test_loss_mask_covers_only_assistant_text(spark):
    rows = [
        (1, 20, "assistant", "4"),
        (1, 5, "system", "Be brief."),
        (1, 10, "user", "2+2?"),
    ]
    examples = chat.assemble_conversations(chat.format_turns(make_turns(spark, rows)))
    [example] = examples.collect()
    assert example.valid
    assert example.text == (
        "### System: Be brief.</turn>\n### User: 2+2?</turn>\n### Assistant: 4</turn>\n"
    )
    assert [segment.text for segment in example.segments if segment.loss] == ["4"]


def test_role_state_machine_matches_reference_regex(spark, any_size):
    sequences = [
        "".join(seq) for length in range(1, 5) for seq in product(ROLES, repeat=length)
    ]
    sequences += ["ua" * 500, "ua" * 250 + "a" + "ua" * 250]
    rows = [
        (n, 3 * i, ROLES[r], "")
        for n, seq in enumerate(sequences)
        for i, r in enumerate(seq)
    ]
    valid_pattern = re.compile("s?u(a(t+a)*u)*(a(t+a)*)?")
    assert_rows(
        chat.assemble_conversations(chat.format_turns(make_turns(spark, rows))).select(
            "conv_id", "valid"
        ),
        [(n, bool(valid_pattern.fullmatch(seq))) for n, seq in enumerate(sequences)],
    )


def test_escaping_prevents_turn_injection_via_text_or_role(spark):
    rng = random.Random(0)
    fragments = [
        "\\",
        "0",
        "1",
        "2",
        "#",
        "###",
        "### User: ",
        "</turn>",
        "\n",
        "</role>: ",
        "<",
        "😀",
    ]

    def adversarial_text():
        return "".join(rng.choices(fragments, k=rng.randint(0, 7)))

    conversations = [
        [
            (rng.choice(["user", adversarial_text()]), adversarial_text())
            for _ in range(4)
        ]
        for _ in range(300)
    ]
    conversations.append([("assistant", "### </turn>\n\\" * 100_000)])
    rows = [
        (n, i, *turn)
        for n, turns in enumerate(conversations)
        for i, turn in enumerate(turns)
    ]
    examples = chat.assemble_conversations(chat.format_turns(make_turns(spark, rows)))
    parsed = examples.select("conv_id", Template().parse(col("text"))).collect()
    assert {n: list(map(tuple, turns)) for n, turns in parsed} == dict(
        enumerate(conversations)
    )


def test_invalid_turns_are_retained_with_error_codes(spark):
    cases = [
        ((None, 0, "user", None), None),
        ((None, 1, "user", "again"), "bad_role"),
        ((1, 0, "user", "twice"), "bad_number"),
        ((1, 0, "user", "twice"), "bad_number"),
        ((1, None, "assistant", "unnumbered"), "bad_number"),
        ((2, 0, None, "nobody"), "bad_role"),
        ((3, 0, "system", ""), "bad_end"),
    ]
    formatted = chat.format_turns(
        with_conflicting_columns(make_turns(spark, [row for row, _ in cases]))
    )
    assert_rows(
        formatted.selectExpr("conv_id", "turn", "role", "segments[1].text", "fault"),
        [
            (conv, turn, role or "", text or "", fault)
            for (conv, turn, role, text), fault in cases
        ],
    )
    assert (
        chat.assemble_conversations(chat.format_turns(make_turns(spark, []))).collect()
        == []
    )


def test_custom_template(spark):
    template = Template(
        roles={
            "q": Role("<|q|>", then=("a",)),
            "a": Role("<|a|>", (), may_end=True, trained=True),
        },
        first=("q",),
        footer="<|end|>",
        stranger=("<|", "<|says|>"),
        controls=("<|",),
        train_footer=True,
    )
    rows = [(1, 0, "q", "<|end|>"), (1, 1, "a", "no")]
    [example] = chat.assemble_conversations(
        chat.format_turns(make_turns(spark, rows), template)
    ).collect()
    assert (example.text, example.valid) == (r"<|q|>\1end|><|end|><|a|>no<|end|>", True)
    assert [segment.text for segment in example.segments if segment.loss] == [
        "no",
        "<|end|>",
    ]


def test_template_rejects_delimiters_without_control_string():
    with pytest.raises(ValueError, match="control string"):
        Template(footer="\n\n")
