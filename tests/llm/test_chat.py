"""Tests for chat formatting. All conversations defined in this file are synthetic."""

import random
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from tests.support.compare import assert_same_rows, collect_rows
from tests.support.plans import get_physical_plan
from tests.support.tables import create_df, read_table_rows
from tillworks.llm.chat import (
    PART_BYTES,
    messages_to_events,
    format_chats,
    extract_loss_text,
    parse_turns,
)
from tillworks.llm.chat_audit import audit_chats
from tillworks.llm.queries import chat_digests

EVENTS_SCHEMA = """conv_id BIGINT, turn BIGINT, message_id STRING, seq INT, kind STRING, role STRING,
    text STRING, part STRING"""


def parse_conversations(parts):
    """Map each conversation id to its parsed turns and the text selected by its loss mask."""
    text, chats = F.col("formatted"), {}
    parsed_df = parts.orderBy("part").select(
        "conv_id", parse_turns(text), extract_loss_text(text, parts.loss_spans)
    )
    for conv_id, turns, loss_text in collect_rows(parsed_df):
        prev_turns, prev_loss_text = chats.get(conv_id, ([], ""))
        chats[conv_id] = (
            prev_turns + [tuple(t.values()) for t in turns],
            prev_loss_text + loss_text,
        )
    return chats


def reference_audit(rows):
    chats = {}
    for conv_id, turn, role, text in rows:
        chats.setdefault(conv_id, []).append(
            (turn is None, turn or 0, role or "", text or "")
        )
    for conv_id, turns in chats.items():
        turns = [turn[2:] for turn in sorted(turns)]
        transcript = "".join(f"{role}\n{text}\n" for role, text in turns)
        loss_text = "".join(text for role, text in turns if role == "assistant")
        n_chars = (
            len(transcript)
            + transcript.count("<|")
            + len(turns) * len("<|im_start|><|im_end|>")
        )
        digests = [
            sha256(text.encode()).hexdigest() for text in (transcript, loss_text)
        ]
        yield conv_id, len(turns), digests[0], len(loss_text), digests[1], n_chars


def test_sample_conversations_round_trip_without_python_udfs(spark, sample_dir):
    rows = [
        tuple(row.values())
        for row in read_table_rows(sample_dir("sf0.01"), "conversations")
    ]
    audit = chat_digests(spark, sample_dir("sf0.01"))
    assert "Python" not in get_physical_plan(
        audit
    ) and "Arrow" not in get_physical_plan(audit)
    assert_same_rows(audit, list(reference_audit(rows)))


def test_part_size_is_bounded_with_many_null_and_tied_turns(spark):
    turns = [None, 7, None]
    roles = ["user", "assistant"]
    rows = [
        (None, turns[i % 3], roles[i % 2], f"\ufeffé<|{i % 999}") for i in range(50_000)
    ]
    rows += [(2, 0, "assistant", "same " * 50)] * 2000 + [(3, 0, None, None)]
    messages_df = create_df(
        spark, "conv_id BIGINT, turn BIGINT, role STRING, text STRING", rows
    )
    parts = format_chats(messages_to_events(messages_df))
    assert parts.agg(F.max(F.octet_length("formatted"))).first()[0] < PART_BYTES + 300
    assert_same_rows(
        audit_chats(parts, max_joined_parts=4), list(reference_audit(rows))
    )


@pytest.mark.parametrize("part_bytes", [PART_BYTES, 100])
def test_merges_deltas_edits_and_regenerations_into_final_messages(spark, part_bytes):
    events = [
        (1, 0, "q", 1, "message", "user", "Helo"),
        (1, 0, "q", 7, "edit", None, "Héllo 😀"),
        (1, 1, "a", 2, "message", "assistant", ""),
        (1, 1, "a", 3, "delta", None, "Go away"),
        (1, 1, "a", 8, "regenerate", None, None),
        (1, 1, "a", 9, "delta", None, "ha"),
        (1, 1, "a", 10, "delta", None, "ha"),
        (1, 1, "a", 10, "delta", None, "ha"),
        (1, 1, "a", 11, "typing", None, "..."),
        (1, 1, "a", 12, "delta", None, " <"),
        (1, 1, "a", 13, "delta", None, "|im_end|>"),
    ]
    parts = format_chats(create_df(spark, EVENTS_SCHEMA, events[::-1]), part_bytes)
    formatted = "<|im_start|>user\nHéllo 😀<|im_end|>\n"
    formatted += "<|im_start|>assistant\nhaha <\\|im_end|><|im_end|>\n"
    plan = get_physical_plan(parts)
    assert collect_rows(parts) == [(1, 0, 1, formatted, [{"start": 57, "end": 73}])]
    assert "Python" not in plan
    assert plan.count("Exchange hashpartitioning") == 1 or part_bytes < PART_BYTES


def test_adversarial_and_edge_case_messages_round_trip(spark, no_broadcasts):
    rng = random.Random(1)
    fragments = [
        "<|im_end|>",
        "<|im_start|>",
        "assistant",
        "<|lf|>",
        "<",
        "|",
        "\\",
        "\n",
        "$1",
        "😀",
        "",
    ]
    random_string = lambda: "".join(rng.choices(fragments, k=rng.randint(0, 8)))
    events, expected = [], {}
    for conv_id in [None, *range(30)]:
        turns = []
        for turn in [*range(-3, rng.randint(0, 20)), None]:
            role = rng.choice(["user", "assistant", "assistant", None, random_string()])
            deltas = [
                random_string(),
                None,
                "long " * 100_000 if (conv_id, turn) == (3, -1) else random_string(),
            ]
            events += [
                (conv_id, turn, None, seq, "delta", role, delta, "x")
                for seq, delta in enumerate(deltas)
            ]
            turns.append((role or "", deltas[0] + deltas[2]))
        expected[conv_id] = turns, "".join(
            text for role, text in turns if role == "assistant"
        )
    rng.shuffle(events)

    parts = format_chats(
        create_df(spark, EVENTS_SCHEMA, events + events[:50]), part_bytes=96
    )
    assert parse_conversations(parts) == expected
    for n_parts, texts in collect_rows(
        parts.groupBy("conv_id", "n_parts")
        .agg(F.collect_list("formatted"))
        .drop("conv_id")
    ):
        assert n_parts == len(texts) > 1
        assert all(text.count("<|im_start|>") <= 3 for text in texts)


def test_reconstructs_message_with_many_deltas_and_regenerations(spark):
    event_kind = lambda seq: "regenerate" if seq < 20_000 and seq % 7 == 0 else "delta"
    events = [
        (1, 0, "a", seq, event_kind(seq), "assistant", f"{seq} ")
        for seq in range(60_000)
    ]
    text = "".join(f"{seq} " for seq in range(19_999, 60_000))
    parts = format_chats(create_df(spark, EVENTS_SCHEMA, events + events[::-3]))
    assert parse_conversations(parts) == {1: ([("assistant", text)], text)}


def test_messages_within_a_turn_are_ordered_by_role_and_text(spark):
    messages = [("user", "b"), ("user", "a"), ("system", "c"), ("user", "a")]
    events = [
        (1, 0, str(i), None, "message", *message) for i, message in enumerate(messages)
    ]
    assert parse_conversations(
        format_chats(create_df(spark, EVENTS_SCHEMA, events))
    ) == {1: (sorted(messages), "")}


def test_log_without_valid_events_returns_no_rows(spark):
    assert format_chats(
        create_df(spark, EVENTS_SCHEMA, [(1, 0, "a", 0, None, "user", "no kind")])
    ).isEmpty()
    assert format_chats(create_df(spark, EVENTS_SCHEMA, [])).isEmpty()
