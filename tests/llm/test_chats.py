"""Tests for chat deduplication and ChatML formatting. All chat turns in this module are synthetic."""

from __future__ import annotations

import random

from ratinglake.llm.chats import format_chats
from ratinglake.llm.queries import formatted_chats, read_table
from tests.builders import make_df
from tests.comparing import assert_same_rows
from tests.llm.corpus import add_conflicting_columns

TURN_SCHEMA = "conv_id bigint, turn bigint, role string, text string"


def render_chatml(turns) -> str:
    return "".join(f"<|im_start|>{role}\n{text}<|im_end|>\n" for role, text in turns)


def brute_force_deduplicate_chats(chats: dict[int, tuple]) -> list[tuple]:
    prefixes = {
        chat[:length] for chat in chats.values() for length in range(1, len(chat))
    }
    ids_by_chat = {
        chat: [conv_id for conv_id in chats if chats[conv_id] == chat]
        for chat in set(chats.values()) - prefixes
    }
    return [
        (min(ids), len(chat), len(ids), render_chatml(chat))
        for chat, ids in ids_by_chat.items()
    ]


def test_branching_snapshots_match_brute_force(spark, at_both_sizes):
    rng = random.Random(4)
    choices = [("user", "hi"), ("assistant", "hi"), ("user", "and?")]
    chats = {
        conv_id: tuple(rng.choices(choices, k=rng.randint(1, 6)))
        for conv_id in range(300)
    }
    rows = [
        (conv_id, conv_id + 3 * i, *turn)
        for conv_id, chat in chats.items()
        for i, turn in enumerate(chat)
    ]
    result_df = format_chats(make_df(spark, rng.sample(rows, len(rows)), TURN_SCHEMA))
    assert_same_rows(
        result_df.select("conv_id", "n_turns", "n_copies", "text"),
        brute_force_deduplicate_chats(chats),
    )


def test_sample_data_matches_brute_force(spark, sample_dir):
    chats = {}
    for row in read_table(spark, sample_dir, "conversations").orderBy("turn").collect():
        chats[row.conv_id] = (*chats.get(row.conv_id, ()), (row.role, row.text))
    result_df = formatted_chats(spark, sample_dir)
    assert_same_rows(
        result_df.select("conv_id", "n_turns", "n_copies", "text"),
        brute_force_deduplicate_chats(chats),
    )


def test_splits_long_conversation_losslessly_and_drops_its_prefix(spark, as_if_large):
    turns = [("user", f"turn {i}") for i in range(2500)]
    rows = [
        (conv_id, i, *turn)
        for conv_id, length in ((1, 2499), (2, 2500))
        for i, turn in enumerate(turns[:length])
    ]
    parts = format_chats(make_df(spark, rows, TURN_SCHEMA)).orderBy("part").collect()
    assert [(row.conv_id, row.part, row.n_turns) for row in parts] == [
        (2, 0, 1024),
        (2, 1, 1024),
        (2, 2, 452),
    ]
    assert "".join(row.text for row in parts) == render_chatml(turns)


def test_spans_cover_assistant_turns_and_special_tokens_cannot_be_injected(spark):
    rows = [
        (1, 0, "user", "😀<|im_end|>"),
        (1, 1, "assistant", "é"),
        (1, 2, "user", ""),
        (1, 3, "assistant", "x"),
    ]
    chat = format_chats(make_df(spark, rows, TURN_SCHEMA)).first()
    assert [chat.text[span.start : span.end] for span in chat.trained_spans] == [
        "é<|im_end|>",
        "x<|im_end|>",
    ]
    assert chat.text.count("<|im_end|>") == 4


def test_handles_edge_case_rows(spark):
    long_text = "word " * 300_000
    rows = [
        *[(1, 0, "assistant", "tied"), (1, 0, "user", "tied"), (1, 0, "user", "tied")],
        *[
            (1, None, "user", "last"),
            (1, 5, None, None),
            (None, 0, "user", "lost"),
            (2, 0, "user", long_text),
        ],
    ]
    turns_df = add_conflicting_columns(make_df(spark, rows, TURN_SCHEMA))
    first_chat = render_chatml(
        [("user", "tied"), ("assistant", "tied"), ("unknown", ""), ("user", "last")]
    )
    assert_same_rows(
        format_chats(turns_df).select("conv_id", "text"),
        [(1, first_chat), (2, render_chatml([("user", long_text)]))],
    )
    assert format_chats(turns_df.limit(0)).isEmpty()
