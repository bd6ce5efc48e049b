"""Tests for conversation snapshot deduplication and chat rendering. All turns are synthetic."""

import random

from gaugeflow.llm.formatting.chats import ChatTemplate, format_chats
from tests.llm import brute_force
from tests.llm.corpora import table

FIELDS = "conv_id long, turn long, role string, text string"


def format_chatml(turns):
    return "".join(f"<|im_start|>{role}\n{text}<|im_end|>\n" for role, text in turns)


def test_renders_only_maximal_conversations(spark, many_partitions, at_scale):
    rng = random.Random(14)
    part_turns = 3 if at_scale else 4096
    turns = [("user", "hi"), ("assistant", "hi"), ("assistant", "né 😀\n")]
    chats = [rng.choices(turns, k=rng.randrange(1, 12)) for _ in range(40)]
    chats += [chat[: rng.randrange(len(chat)) + 1] for chat in chats * 3]
    chats += [
        [("user", "long " * 100_000)],
        [("a", "bc")],
        [("ab", "c")],
        turns * 40,
        turns * 39,
    ]
    rng.shuffle(chats)
    rows = [
        (conv_id, 10 * n - 7, *turn)
        for conv_id, chat in enumerate(chats)
        for n, turn in enumerate(chat)
    ]

    parts = sorted(
        format_chats(table(spark, rows, FIELDS), part_turns=part_turns).collect()
    )
    expected_ids = sorted(brute_force.maximal_conversations(dict(enumerate(chats))))
    assert [part.conv_id for part in parts if part.part == 0] == expected_ids
    for conv_id in expected_ids:
        chat_parts = [part for part in parts if part.conv_id == conv_id]
        assert "".join(part.text for part in chat_parts) == format_chatml(
            chats[conv_id]
        )
        assert max(part.n_turns for part in chat_parts) == min(
            part_turns, len(chats[conv_id])
        )
        loss_texts = [
            part.text[start:end]
            for part in chat_parts
            for start, end in part.loss_spans
        ]
        assert loss_texts == [
            f"{text}<|im_end|>\n"
            for role, text in chats[conv_id]
            if role == "assistant"
        ]


def test_handles_nulls_ties_and_duplicate_rows(spark):
    rows = [
        *[
            (1, 0, None, "a"),
            (1, None, "user", "last"),
            (1, 5, "bot", None),
            (1, 0, None, "a"),
        ],
        *[
            (2, 0, "user", "x"),
            (2, 0, "user", "y"),
            (3, 4, "user", "y"),
            (3, 4, "user", "x"),
        ],
        (None, 0, "user", "orphan"),
    ]
    template = ChatTemplate("", ": ", "\n", trained_roles=("bot",))
    first, second = sorted(format_chats(table(spark, rows, FIELDS), template).collect())
    assert first == (1, 0, 3, "unknown: a\nbot: \nuser: last\n", [(16, 17)])
    assert (second.conv_id, sorted(second.text.splitlines())) == (
        2,
        ["user: x", "user: y"],
    )


def test_empty_input_returns_no_rows(spark):
    assert format_chats(table(spark, [], FIELDS)).collect() == []
