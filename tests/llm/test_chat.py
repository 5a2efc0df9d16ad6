"""Tests for chat formatting. All conversations are synthetic."""

import hashlib
import random

from gridwright.llm import chat
from gridwright.llm.chat_template import END, START, escape, parse_turns, render_turn
from gridwright.plans.shaping import create_local_table
from tests.helpers import plan_of, collect_sorted_tuples
from tests.llm.corpus import with_conflicting_columns

EVENT_SCHEMA = "conv_id bigint, turn int, message_id int, seq int, kind string, role string, text string"
TURN_SCHEMA = "conv_id bigint, turn bigint, role string, text string"


def final_turns(parts):
    sorted_rows = sorted(
        parts.collect(),
        key=lambda row: (row.turn_range is None, row.turn_range, row.part),
    )
    return [turn for row in sorted_rows for turn in parse_turns(row.text)]


def fingerprint(conv_id, turns):
    transcript = "".join(f"{role}\n{text}\n" for role, text in turns)
    assistant_text = "".join(text for role, text in turns if role == "assistant")
    digests = [
        hashlib.sha256(text.encode()).hexdigest()
        for text in (transcript, assistant_text)
    ]
    return conv_id, len(turns), digests[0], len(assistant_text), digests[1]


def test_escaping_prevents_turn_injection():
    rng = random.Random(0)
    fragments = [START, END, "<", "|", "\\", ">", "\n", "assistant", "%0A", "é"]
    for _ in range(3000):
        turns = [
            tuple("".join(rng.choices(fragments, k=rng.randrange(7))) for _ in range(2))
            for _ in range(2)
        ]
        rendered = "".join("".join(render_turn(*turn)) for turn in turns)
        assert list(parse_turns(rendered)) == turns
        assert rendered.count(START) == rendered.count(END) == 2 and "<|" not in escape(
            turns[0][1]
        )


def test_events_are_applied_in_sequence_order(spark):
    event_log = [
        (0, 0, 1, "message", "user", "What is 2+3?"),
        (0, 0, 9, "edit", None, "What is 2+2?"),
        (1, 0, 2, "delta", "assistant", "Five"),
        (1, 0, 10, "regenerate", None, None),
        (1, 0, 11, "delta", None, "Fo"),
        (1, 0, 11, "delta", None, "Fo"),
        (1, 0, 12, "delta", None, "ur"),
        (1, 0, 13, "delta", None, "."),
        (1, 0, 14, "delta", None, "."),
        (1, 0, 15, "typing", None, "ignored"),
        (1, 0, 16, None, None, "ignored"),
        (2, 0, 17, "message", "user", "Never mind"),
        (2, 0, 18, "delete", None, None),
        (2, 0, 19, "delta", None, "late"),
        (3, None, None, "message", None, None),
    ]
    events = create_local_table(
        spark,
        [(7, *event) for event in random.Random(0).sample(event_log, len(event_log))],
        EVENT_SCHEMA,
    )
    parts = chat.format_conversations(
        with_conflicting_columns(events), train_on_end=True
    )
    assert final_turns(parts) == [
        ("user", "What is 2+2?"),
        ("assistant", "Four.."),
        ("", ""),
    ]
    [row] = parts.collect()
    assert [row.text[start:stop] for start, stop in row.loss_spans] == [f"Four..{END}"]


def test_long_conversation_is_split_into_bounded_parts(spark):
    turns = [
        (["user", "assistant"][n % 2], f"😀 {n} <|" * (n % 7)) for n in range(3000)
    ]
    events = chat.events_from_turns(
        create_local_table(
            spark, [(1, n - 20, *turn) for n, turn in enumerate(turns)], TURN_SCHEMA
        )
    )
    parts = chat.format_conversations(events, range_turns=100, part_chars=2000)
    assert final_turns(parts) == turns
    assert (
        parts.filter("length(text) > 2000").isEmpty()
        and parts.select("turn_range").distinct().count() == 30
    )
    assert [
        row[:5] for row in collect_sorted_tuples(chat.audit_conversations(parts))
    ] == [fingerprint(1, turns)]


def test_formatting_completed_turns_uses_one_shuffle(spark):
    turns_df = spark.range(100).selectExpr(
        "int(id % 7) conv_id", "int(id) turn", "'user' role", "string(id) text"
    )
    assert (
        plan_of(chat.format_conversations(chat.events_from_turns(turns_df))).count(
            ") Exchange"
        )
        == 1
    )


def test_audit_is_consistent_for_split_and_unsplit_conversations(spark, any_size):
    turn_counts = {None: 90, 1: 3, 2: 200, 3: 1}
    turns = {
        conv_id: [
            (["user", "assistant"][n % 2], f"{conv_id} {n}") for n in range(n_turns)
        ]
        for conv_id, n_turns in turn_counts.items()
    }
    turns_df = create_local_table(
        spark,
        [
            (conv_id, n, *turn)
            for conv_id in turns
            for n, turn in enumerate(turns[conv_id])
        ],
        TURN_SCHEMA,
    )
    parts = (
        chat.format_conversations(chat.events_from_turns(turns_df, 4), range_turns=4)
        .repartition(5)
        .checkpoint()
    )
    assert [
        row[:5] for row in collect_sorted_tuples(chat.audit_conversations(parts))
    ] == [fingerprint(*entry) for entry in turns.items()]


def test_edge_case_turns(spark):
    long_text = "z" * 2_000_000
    rows = [
        (1, None, "user", "last"),
        (1, 0, "user", "b"),
        (1, 0, "user", "a"),
        (1, 0, "user", "a"),
    ]
    rows += [
        (1, 1, "assistant", None),
        (1, 2, None, "who"),
        (None, 0, "assistant", long_text),
    ]
    events = chat.events_from_turns(
        with_conflicting_columns(create_local_table(spark, rows, TURN_SCHEMA))
    )
    expected_turns = [
        ("user", "a"),
        ("user", "a"),
        ("user", "b"),
        ("assistant", ""),
        ("", "who"),
        ("user", "last"),
    ]
    audit_rows = collect_sorted_tuples(
        chat.audit_conversations(chat.format_conversations(events))
    )
    assert [row[:5] for row in audit_rows] == [
        fingerprint(None, [("assistant", long_text)]),
        fingerprint(1, expected_turns),
    ]
    assert (
        chat.audit_conversations(chat.format_conversations(events.limit(0))).count()
        == 0
    )
