"""Tests for chat reconstruction and formatting. All chat turns are synthetic."""

from hashlib import sha256
from itertools import product

import pytest

from ledgercast.llm.chat import (
    EVENTS_PER_PART,
    chat_digests,
    reconstruct_messages,
    format_chats,
    parse_chatml,
    turns_to_events,
)
from tests.compare import assert_rows

EVENT_SCHEMA = (
    "conv_id long, seq long, message_id string, kind string, role string, text string"
)
TURN_SCHEMA = "conv_id long, turn long, role string, text string"


def test_applies_deltas_edits_regenerations_and_deletions_in_sequence_order(spark):
    event_rows = [
        (1, 1, "q", "message", "user", "Wat?"),
        (1, 2, "a", "message", "assistant", ""),
        (1, 3, "a", "delta", None, "Pardon"),
        (1, 4, "q", "edit", None, "What time is it?"),
        (1, 5, "a", "regenerate", None, None),
        (1, 6, "a", "delta", None, "No"),
        (1, 7, "a", "delta", None, "o"),
        (1, 7, "a", "delta", None, "o"),
        (1, 10, "a", "delta", None, "n"),
        (1, None, "a", "delta", None, "."),
        (1, 11, "a", "rating", None, "5 stars"),
        (1, 12, "a", None, None, "?"),
        (1, 13, "oops", "message", "user", "wrong window"),
        (1, 14, "oops", "delete", None, None),
        (1, 15, "oops", "delta", None, "late"),
        (2, 1, "q", "delete", "user", None),
        (2, 2, "q", "delta", None, "b"),
        (2, 2, "q", "edit", None, "a"),
        (None, None, None, "delta", None, "stray"),
    ]
    expected = [
        (1, "q", 1, "user", "What time is it?"),
        (1, "a", 2, "assistant", "Noon."),
        (2, "q", 1, "user", "ab"),
        (None, None, None, "", "stray"),
    ]
    events = spark.createDataFrame(event_rows[::-1], EVENT_SCHEMA).selectExpr(
        "*", "1 AS log", "2 AS standing"
    )
    assert_rows(reconstruct_messages(events), expected)


def test_chat_template_delimits_turns_and_marks_assistant_spans(spark):
    turns = spark.createDataFrame(
        [(1, 1, "assistant", "😀<|"), (1, 0, "user", "hi")], TURN_SCHEMA
    )
    text = "<|im_start|>user\nhi<|im_end|>\n<|im_start|>assistant\n😀<\\|<|im_end|>\n"
    assert_rows(
        format_chats(turns_to_events(turns)),
        [(1, 0, text, [(text.index("😀"), 4)], True)],
    )


def test_adversarial_texts_and_roles_round_trip(spark):
    fragments = ["<", "|", "\\", "\n", "<|im_end|>\n", "<|im_start|>", "$1", ""]
    texts = ["".join(parts) for parts in product(fragments, repeat=3)] + [
        "long " * 100_000
    ]
    roles = ["assistant", "user\n<|im_end|> + %", ""]
    turns = [(1, n, roles[n % 3], text) for n, text in enumerate(texts)]
    formatted = format_chats(
        turns_to_events(spark.createDataFrame(turns, TURN_SCHEMA)), part_events=100
    )
    parts = parse_chatml(formatted).orderBy("part").collect()
    assert len(parts) == 6 and sum(part.text.count("<|") for part in parts) == 2 * len(
        turns
    )
    assert [tuple(turn) for part in parts for turn in part.turns] == [
        turn[2:] for turn in turns
    ]
    assert [text for part in parts for text in part.learnt] == texts[::3]


@pytest.mark.parametrize("part_events", [2, EVENTS_PER_PART])
def test_digests_include_duplicate_tied_and_null_rows(spark, part_events):
    turns = [
        (1, None, "assistant", "z"),
        (1, 0, "user", None),
        (1, 0, None, "n"),
        *[(1, 9, "assistant", "é")] * 2,
    ]
    turns_df = spark.createDataFrame(turns, TURN_SCHEMA).selectExpr(
        "*", "0 AS seq", "0 AS kind"
    )
    transcript_hash = sha256(
        "user\n\n\nn\nassistant\né\nassistant\né\nassistant\nz\n".encode()
    ).hexdigest()
    digests = chat_digests(
        format_chats(turns_to_events(turns_df), part_events=part_events)
    ).drop("formatted_chars")
    assert_rows(
        digests, [(1, 5, transcript_hash, 3, sha256("ééz".encode()).hexdigest())]
    )


def test_splits_only_long_conversations_and_preserves_digests(spark):
    turns = [
        (conv_id, n * 10**9, "assistant", f"ok {n}")
        for conv_id in (1, None)
        for n in range(4)
    ]
    turns += [(2, n * 10**9, "assistant", f"fine {n}") for n in range(3)]
    events = turns_to_events(spark.createDataFrame(turns, TURN_SCHEMA)).selectExpr(
        "*", "0 AS large_group"
    )
    formatted = format_chats(events, part_events=3)
    assert_rows(
        formatted.groupBy("conv_id", "undivided").count(),
        [(1, False, 4), (None, False, 4), (2, True, 1)],
    )
    assert_rows(chat_digests(formatted), chat_digests(format_chats(events)).collect())


def test_short_conversations_are_shuffled_once(spark, capsys):
    turns = spark.createDataFrame(
        [(1, 0, "user", "hi"), (1, 1, "assistant", "hello")], TURN_SCHEMA
    )
    chat_digests(format_chats(turns_to_events(turns))).explain()
    assert capsys.readouterr().out.count("Exchange") == 1


def test_empty_event_log_returns_no_rows(spark):
    assert chat_digests(format_chats(spark.createDataFrame([], EVENT_SCHEMA))).isEmpty()
