"""Tests for normalizing chat layouts to canonical turns and round-tripping chat templates.

All chat turns in this file are synthetic.
"""

import json
import random

import pytest
from pyspark.sql.functions import col

from tests.llm.support import assert_no_python_udfs, with_conflicting_columns
from trendmill.llm.chat_layouts import LAYOUTS, Layout, TurnSpec, with_turns
from trendmill.llm.chat_templates import (
    HEADER_TEMPLATE,
    INSTRUCTION_TEMPLATE,
    ChatTemplate,
    with_formatted_text,
)
from trendmill.runtime import create_small_dataframe

EXPECTED_TURNS = [("user", "q"), ("assistant", "a")]
RECORDS = [
    (
        {"prompt": "q", "completion": "a", "meta": {"id": [1]}},
        "prompt_completion",
        EXPECTED_TURNS,
    ),
    (
        {"completion": 4, "prompt": None},
        "prompt_completion",
        [("user", ""), ("assistant", "4")],
    ),
    ({"instruction": "q", "input": "", "output": "a"}, "instruction", EXPECTED_TURNS),
    (
        {"system": "s", "instruction": "q", "input": "i", "output": "[1]"},
        "instruction",
        [("system", "s"), ("user", "q\n\ni"), ("assistant", "[1]")],
    ),
    ({"question": "q", "answer": "a"}, "question_answer", EXPECTED_TURNS),
    (
        {
            "conversations": [
                {"from": "human", "value": "q"},
                {"value": "a", "from": "gpt"},
            ]
        },
        "speaker_list",
        EXPECTED_TURNS,
    ),
    (
        {"messages": [{"role": "user", "content": [{"text": "q"}]}, {"content": "a"}]},
        "messages",
        [("user", "q"), ("", "a")],
    ),
    (
        {"contents": [{"role": "model", "parts": [{"text": "a"}, {"text": "b"}]}]},
        "content_parts",
        [("assistant", "a\n\nb")],
    ),
    (
        {"dialog": {"history": [{"user": "q", "bot": "a"}] * 2}},
        "exchanges",
        EXPECTED_TURNS * 2,
    ),
    ({"prompt": "q"}, None, None),
    ({"messages": '[{"role": "user", "content": "a string, not a list"}]'}, None, None),
    ([1, 2], None, None),
]


def make_records_df(spark, texts):
    return with_conflicting_columns(
        create_small_dataframe(spark, [[text] for text in texts], "record string")
    )


def make_conversations_df(spark, conversations):
    schema = "turns array<struct<role: string, text: string>>"
    return create_small_dataframe(spark, [[turns] for turns in conversations], schema)


def test_detects_layout_from_schema_fingerprint(spark):
    turns_df = with_turns(
        make_records_df(spark, [json.dumps(r[0]) for r in RECORDS] + [None, "{", ""])
    )
    rows = turns_df.collect()
    assert [(r.layout, r.turns) for r in rows] == [r[1:] for r in RECORDS] + [
        (None, None)
    ] * 3
    assert rows[0].fingerprint == rows[1].fingerprint != rows[2].fingerprint
    assert rows[0]["a.b"] == "extra"
    assert_no_python_udfs(with_formatted_text(turns_df))


def test_accepts_custom_layout_and_rejects_conflicting_layouts(spark):
    custom_layout = Layout(
        "ticket",
        [TurnSpec(["ticket.body"], "user"), TurnSpec(["reply.lines[].t"], "assistant")],
    )
    records_df = make_records_df(
        spark, ['{"ticket": {"body": "q"}, "reply": {"lines": [{"t": "a"}]}}']
    )
    assert with_turns(records_df, [custom_layout]).first().turns == EXPECTED_TURNS
    with pytest.raises(ValueError, match="same fields"):
        with_turns(records_df, [*LAYOUTS, LAYOUTS[0]._replace(name="twin")])


@pytest.mark.parametrize("template", [INSTRUCTION_TEMPLATE, HEADER_TEMPLATE])
def test_arbitrary_turns_round_trip(spark, template):
    rng = random.Random(0)
    fragments = [
        "</s>",
        "<s>",
        "[INST]",
        "[/INST]",
        "<\\/s>",
        "[\\\\ROLE]",
        "<|eot_id|>",
        "[/TURN]",
    ]
    fragments += ["<", "[", "\\", "/s>", "INST]", "\n\n", "😀", "$1", " "]

    def random_turn():
        role = rng.choice(["user", "assistant", "assistant", "system", "", "[/ROLE]\n"])
        return role, "".join(rng.choices(fragments, k=rng.randint(0, 6)))

    chats = [[random_turn() for _ in range(rng.randint(0, 6))] for _ in range(500)]
    chats += [
        [("assistant", "long </s>" * 200_000)],
        EXPECTED_TURNS * 5000,
        EXPECTED_TURNS,
        EXPECTED_TURNS,
    ]
    parsed_df = with_formatted_text(
        make_conversations_df(spark, chats), template
    ).select(
        template.read_turns(col("formatted")),
        template.read_learned_text(col("segments")),
    )
    assert parsed_df.collect() == [
        (turns, "".join(text for role, text in turns if role == "assistant"))
        for turns in chats
    ]


def test_renders_text_and_loss_mask(spark):
    conversations_df = make_conversations_df(
        spark, [[("user", "</s>a<b"), ("assistant", "ok"), (None, None)], None]
    )
    chat_row, null_row = with_formatted_text(
        conversations_df, learn_to_stop=True
    ).collect()
    assert chat_row.formatted == r"<s>[INST]<\/s>a<b[/INST]ok</s>[ROLE][/ROLE][/TURN]"
    assert [segment.text for segment in chat_row.segments if segment.loss] == [
        "ok",
        "</s>",
    ]
    assert null_row == (None, None, None)


def test_handles_empty_input_and_rejects_ambiguous_template(spark):
    assert with_formatted_text(with_turns(make_records_df(spark, []))).count() == 0
    with pytest.raises(ValueError, match="control string"):
        ChatTemplate("", {"user": ("User: ", "\n")}, ("<a>", "<b>", "<c>"))
