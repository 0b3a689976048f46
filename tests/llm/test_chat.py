"""Tests for chat formatting. All turns here are synthetic test data."""

import random

from pyspark.sql.functions import col

from askmill.llm.chat import (
    BEGIN,
    CONTROL_STRINGS,
    END,
    PART_TYPE,
    ROLE,
    format_conversations,
    parse_conversations,
    text_parts,
)
from tests.llm.corpus import table
from tests.support import get_physical_plan

TURN_SCHEMA = f"conv_id long, turn long, role string, parts array<{PART_TYPE}>"


def make_text_part(text):
    return {"type": "text", "text": text}


def make_text_turns(spark, rows):
    turns = table(spark, rows, "conv_id long, turn long, role string, text string")
    return turns.withColumn("parts", text_parts(col("text")))


def test_typed_parts_become_ordered_placeholders_with_expanded_tokens(spark):
    image = {"type": "image", "uri": "cat.png", "width": 56, "height": 57}
    audio = {"type": "audio", "uri": "purr.wav", "seconds": 1.5}
    document = {"type": "document", "uri": "care.pdf", "pages": 2}
    rows = [
        (
            1,
            1,
            "assistant",
            [make_text_part("A cat."), document, make_text_part("Bye")],
        ),
        (1, 0, "user", [make_text_part("See "), image, audio]),
    ]
    [chat] = format_conversations(table(spark, rows, TURN_SCHEMA)).collect()
    assert chat.text == (
        "<s><|role|>user<|content|>See <|image_1|><|audio_2|></s>"
        "<|role|>assistant<|content|>A cat.<|document_3|>Bye</s>"
    )
    assert [tuple(attachment) for attachment in chat.attachments] == [
        (chat.text.index("<|image"), "image", "cat.png", 6),
        (chat.text.index("<|audio"), "audio", "purr.wav", 38),
        (chat.text.index("<|document"), "document", "care.pdf", 512),
    ]
    assert [chat.text[start : start + length] for start, length in chat.loss_spans] == [
        "A cat.",
        "Bye",
    ]
    assert (chat.n_turns, chat.n_tokens) == (2, 9 + 5 + 6 + 38 + 512)


def test_text_round_trips_without_control_token_injection(spark):
    rng = random.Random(0)
    fragments = [
        *CONTROL_STRINGS,
        ROLE,
        "<",
        "|",
        "/",
        "s>",
        "[",
        "INST]",
        "\\",
        "\n",
        "😀",
        "role|>",
        "a" * 700,
    ]
    chats = {
        n: ["".join(rng.choices(fragments, k=rng.randrange(5))) for _ in range(4)]
        for n in range(400)
    }
    rows = [
        (n, 0, role, [make_text_part(first)])
        for n, (role, first, _, _) in chats.items()
    ]
    rows += [
        (n, 1, "assistant", [make_text_part(second), make_text_part(third)])
        for n, (_, _, second, third) in chats.items()
    ]
    for chat in parse_conversations(
        format_conversations(table(spark, rows, TURN_SCHEMA))
    ).collect():
        role, first, second, third = chats.pop(chat.conv_id)
        assert [tuple(turn) for turn in chat.turns] == [
            (role, first),
            ("assistant", second + third),
        ]
        assert chat.loss_text == second + third
        assert [
            chat.text.count(token) for token in ("<|", END, "[INST]", "[/INST]")
        ] == [4, 2, 0, 0]
    assert not chats


def test_handles_nulls_ties_duplicates_and_long_texts(spark):
    long_text = "é" * 300_000
    rows = [
        (1, None, "user", "last"),
        (1, 2, "user", "b"),
        (1, 2, "user", "a"),
        (1, 0, None, None),
    ]
    rows += [(1, 3, "assistant", long_text)] * 2 + [(None, 0, "assistant", "")]
    chats = {
        chat.conv_id: chat
        for chat in parse_conversations(
            format_conversations(make_text_turns(spark, rows))
        ).collect()
    }
    assert [turn.text for turn in chats[1].turns] == [
        "",
        "a",
        "b",
        long_text,
        long_text,
        "last",
    ]
    assert (chats[1].turns[0].role, chats[1].loss_text) == ("", long_text * 2)
    assert (chats[None].n_turns, chats[None].loss_spans) == (1, [])


def test_handles_missing_and_unknown_parts(spark):
    malformed_parts = [
        None,
        {"type": "video", "uri": "v"},
        {"type": "audio", "seconds": float("nan")},
        {"text": "hi"},
    ]
    rows = [(1, 0, "user", None), (1, 1, "user", []), (1, 2, "user", malformed_parts)]
    [chat] = parse_conversations(
        format_conversations(table(spark, rows, TURN_SCHEMA))
    ).collect()
    assert [turn.text for turn in chat.turns] == ["", "", "<|document_1|><|audio_2|>hi"]
    assert [attachment.tokens for attachment in chat.attachments] == [256, 25]


def test_splits_long_conversation_into_segments_without_data_loss(spark):
    turns = make_text_turns(spark, [(1, n, "assistant", f"{n},") for n in range(250)])
    segments = (
        parse_conversations(format_conversations(turns, turns_per_segment=100))
        .orderBy("segment")
        .collect()
    )
    assert [segment.n_turns for segment in segments] == [100, 100, 50]
    assert "".join(segment.loss_text for segment in segments) == "".join(
        f"{n}," for n in range(250)
    )


def test_splits_skewed_conversation_evenly_regardless_of_turn_numbers(
    spark, as_if_large
):
    hot_rows = [
        (1, turn, "assistant", f"{n % 50:02},")
        for turn in (-5, 7, 10**15, None)
        for n in range(70)
    ]
    other_rows = [
        (2, 0, "assistant", "a"),
        (2, 10**9, "assistant", "b"),
        (None, 3, "assistant", "c"),
    ]
    formatted = format_conversations(
        make_text_turns(spark, hot_rows + other_rows), turns_per_segment=50
    )
    assert "_block" in get_physical_plan(formatted)
    segments = parse_conversations(formatted).orderBy("conv_id", "segment").collect()
    expected_sizes = [
        (None, 0, 1),
        *((1, n, 50) for n in range(5)),
        (1, 5, 30),
        (2, 0, 2),
    ]
    assert [
        (segment.conv_id, segment.segment, segment.n_turns) for segment in segments
    ] == expected_sizes
    text_per_turn_number = "".join(sorted(text for *_, text in hot_rows[:70]))
    assert (
        "".join(segment.loss_text for segment in segments)
        == f"c{text_per_turn_number * 4}ab"
    )
    assert all(segment.text.count(BEGIN) == 1 for segment in segments)


def test_segmenting_unskewed_conversations_adds_no_shuffle(spark):
    turns = make_text_turns(spark, [(1, 0, "user", "hi")] * 9)
    assert (
        get_physical_plan(format_conversations(turns, turns_per_segment=2)).count(
            "Exchange"
        )
        == 1
    )
    assert format_conversations(
        make_text_turns(spark, []), turns_per_segment=2
    ).isEmpty()


def test_uses_one_shuffle_without_python_udfs_and_handles_empty_input(spark):
    plan = get_physical_plan(
        parse_conversations(
            format_conversations(make_text_turns(spark, [(1, 0, "user", "hi")] * 9))
        )
    )
    assert plan.count("Exchange") == 1 and "Python" not in plan
    assert format_conversations(make_text_turns(spark, [])).isEmpty()
