"""Test chat formatting with handwritten examples and round trips. All turns are synthetic."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from nearwake.llm import chat
from tests.builders import values
from tests.llm.corpus import uses_python_udf, table, with_extra_columns

TURN_SCHEMA = "conv_id bigint, turn bigint, role string"
TEMPLATE = chat.ChatTemplate()


def make_text_turns_df(spark, rows):
    return table(spark, rows, f"{TURN_SCHEMA}, text string").withColumn(
        "parts", chat.text_parts()
    )


def test_parts_become_placeholders_in_order(spark, capsys):
    question = [
        {"type": "image", "uri": "a.png", "width": 57, "height": 28},
        {"type": "text", "text": "é <|image|>?"},
        {"type": "audio", "uri": "b.wav", "seconds": 1.01},
    ]
    answer = [{"type": "document", "uri": "c.pdf", "pages": 2}, None, {"type": "image"}]
    rows = [(1, 1, "assistant", answer), (1, 0, "user", question)]
    formatted = chat.format_conversations(
        table(spark, rows, f"{TURN_SCHEMA}, parts array<{chat.PART_SCHEMA}>")
    )
    (row,) = formatted.collect()
    assert row.formatted == (
        "<|turn|>user<|body|><|image|>\né <\\|image|>?\n<|audio|><|end|>\n"
        "<|turn|>assistant<|body|><|document|>\n<|image|><|end|>\n"
    )
    assert list(map(tuple, row.attachments)) == [
        ("image", "a.png", 3, 20),
        ("audio", "b.wav", 26, 44),
        ("document", "c.pdf", 512, 86),
        ("image", None, 1, 99),
    ]
    assert (row.n_turns, row.attachment_tokens, row.loss_spans) == (2, 542, [(86, 108)])
    assert not uses_python_udf(formatted, capsys)


def test_adversarial_texts_round_trip(spark):
    control_strings = [
        "<|turn|>",
        "<|body|>",
        "<|end|>",
        "<|image|>",
        *TEMPLATE.reserved,
    ]
    fragments = [*control_strings, *"<<[\\\\\n$1🙂", "|end|>", "/s>", "INST]", "<|end"]
    rng = random.Random(6)

    def make_random_text() -> str:
        return "".join(rng.choices(fragments, k=rng.randint(0, 8)))

    conversations = [
        [
            (rng.choice(["assistant", make_random_text()]), make_random_text())
            for _ in range(n)
        ]
        for n in range(1, 60)
    ]
    conversations.append([("assistant", "<" + "\\" * 500_000 + "s>" * 100_000)])
    rows = [
        (n, i, *turn)
        for n, conversation in enumerate(conversations)
        for i, turn in enumerate(conversation)
    ]
    rng.shuffle(rows)
    formatted = F.col("formatted")
    parsed = chat.format_conversations(make_text_turns_df(spark, rows)).select(
        "conv_id",
        formatted,
        TEMPLATE.read_turns(formatted),
        TEMPLATE.read_spans(formatted, F.col("loss_spans")),
    )
    for conversation, (_, rendered, turns, loss_texts) in zip(
        conversations, sorted(parsed.collect()), strict=True
    ):
        assert turns == conversation
        assert loss_texts == [
            text for role, text in conversation if role == "assistant"
        ]
        assert [rendered.count(control) for control in control_strings] == [
            len(conversation)
        ] * 3 + [0] * 6


def test_handles_edge_case_rows_segments_and_column_name_collisions(spark):
    rows = [(1, 0, "b", "x"), (1, 0, "a", "y"), (1, 0, "a", "y"), (1, 4, None, None)]
    rows += [(1, None, "c", ""), (1, -1, "d", "z"), (None, 0, "e", "w")]
    turns = with_extra_columns(
        make_text_turns_df(spark, rows), "segment", "pieces", "formatted"
    )
    formatted = chat.format_conversations(turns, turns_per_segment=4)
    assert values(
        formatted.select("conv_id", "segment", TEMPLATE.read_turns("formatted"))
    ) == [
        (None, 0, [("e", "w")]),
        (1, None, [("c", "")]),
        (1, -1, [("d", "z")]),
        (1, 0, [("a", "y"), ("a", "y"), ("b", "x")]),
        (1, 1, [("", "")]),
    ]
    without_parts = table(
        spark, [(1, 0, "a", None)], f"{TURN_SCHEMA}, parts array<{chat.PART_SCHEMA}>"
    )
    (empty_body_row,) = chat.format_conversations(without_parts).collect()
    assert empty_body_row.formatted == "<|turn|>a<|body|><|end|>\n"
    assert chat.format_conversations(make_text_turns_df(spark, [])).collect() == []


def test_duplicate_and_null_turn_numbers_respect_segment_size_limit(spark, capsys):
    texts_by_key = {
        (None, 0): [f"{n:02}" for n in range(21)],
        (1, None): ["same"] * 30,
        (1, 0): ["a", "b"],
    }
    rows = [
        (*key, "user", text) for key, texts in texts_by_key.items() for text in texts
    ]
    random.Random(1).shuffle(rows)
    turns = with_extra_columns(
        make_text_turns_df(spark, rows), "place", "sequel", "n_turns"
    )
    formatted = chat.format_conversations(turns, turns_per_segment=8)
    parsed = formatted.select(
        "conv_id", "segment", "sequel", TEMPLATE.read_turns("formatted").text
    )
    assert values(parsed) == [
        (*key, start // 8, texts[start : start + 8])
        for key, texts in texts_by_key.items()
        for start in range(0, len(texts), 8)
    ]
    assert not uses_python_udf(formatted, capsys)


@pytest.mark.parametrize("control", ["#", "<<SYS>>", "<a\nb>", "\\end"])
def test_rejects_unescapable_control_strings(control):
    with pytest.raises(ValueError, match="control strings"):
        chat.ChatTemplate(turn_end=control)
