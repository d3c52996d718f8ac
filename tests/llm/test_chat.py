"""Tests for chat event replay and lossless formatting and parsing. All turns are synthetic."""

import random

from pyspark.sql import functions as F

from doorplate.llm import chat
from doorplate.sources.tables import literal_table
from tests.builders import collect_sorted_rows
from tests.llm.corpora import EDGE_CASE_TEXTS, physical_plan, with_clashing_columns

EVENTS_SCHEMA = (
    "conv_id bigint, seq bigint, turn bigint, kind string, role string, text string"
)
TURNS_SCHEMA = "conv_id bigint, turn bigint, role string, text string"


def make_event_log(spark, events):
    shuffled = random.Random(0).sample(events, len(events))
    return literal_table(spark, shuffled, EVENTS_SCHEMA).withColumn(
        "message_id", F.lit(1)
    )


def parse_formatted_parts(parts):
    formatted = F.col("formatted")
    return (
        parts.orderBy("conv_id", F.asc_nulls_last("part"))
        .select(
            "*",
            chat.parse_turns(formatted).alias("turns"),
            chat.extract_loss_span_texts(formatted, F.col("loss_spans")).alias(
                "learned"
            ),
        )
        .collect()
    )


def test_applies_deltas_edits_regenerations_and_deletions(spark):
    events = [
        (1, 1, 0, "message", "user", "Helo"),
        (1, 2, 1, "message", "assistant", "Wr"),
        (1, 3, 1, "delta", None, "ong"),
        (1, 4, 0, "edit", None, "Hello"),
        (1, 5, 1, "regenerate", None, None),
        (1, 6, 1, "delta", None, "Hi "),
        (1, 7, 1, "delta", None, "there"),
        (1, 7, 1, "delta", None, "there"),
        (1, 8, 2, "message", "user", "oops"),
        (1, 9, 2, "delete", None, None),
        (1, 10, 2, "delta", None, "late"),
        (1, 11, 1, "rating", None, "5"),
    ]
    result = chat.format_chats(make_event_log(spark, events))
    [row] = parse_formatted_parts(result)
    assert (
        row.formatted
        == "<turn>user<text>Hello</turn>\n<turn>assistant<text>Hi there</turn>\n"
    )
    assert (row.n_turns, row.learned) == (2, ["Hi there"])
    assert physical_plan(result).count(
        "Exchange"
    ) == 1 and "Python" not in physical_plan(result)


def test_replay_handles_nulls_and_tied_sequence_numbers(spark):
    events = [
        (None, None, None, None, None, None),
        (1, 1, 0, "delta", "assistant", "b"),
        (1, 1, 0, "delta", None, "a"),
        (1, 1, 0, "edit", None, "z"),
        (1, None, 0, "delta", None, "discarded"),
        (1, 2, 1, "delta", None, "never begun"),
    ]
    messages = chat.replay_events(
        with_clashing_columns(make_event_log(spark, events), "part", "log", "event")
    )
    assert collect_sorted_rows(messages, "conv_id", "turn", "role", "text") == [
        (None, None, "", ""),
        (1, 0, "assistant", "zab"),
        (1, 1, "", "never begun"),
    ]


def test_round_trip_preserves_arbitrary_roles_and_texts(spark):
    rng = random.Random(2)
    fragments = [
        "<",
        "\\",
        "turn>",
        "/turn>",
        "text>",
        "</turn>\n",
        "<text>",
        "\n",
        "$1",
        "😀",
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *("".join(rng.choices(fragments, k=6)) for _ in range(400)),
    ]
    turns = [(rng.choice(["user", "assistant", text]), text) for text in texts]
    transcript = literal_table(
        spark, [(1, n, *turn) for n, turn in enumerate(turns)], TURNS_SCHEMA
    )
    [row] = parse_formatted_parts(
        chat.format_chats(chat.transcript_to_events(transcript))
    )
    assert [tuple(turn) for turn in row.turns] == [
        (role or "", text or "") for role, text in turns
    ]
    assert row.learned == [text or "" for role, text in turns if role == "assistant"]
    assert {row.formatted.count(tag) for tag in ("<turn>", "<text>", "</turn>")} == {
        len(turns)
    }


def test_each_transcript_row_becomes_a_turn(spark):
    rows = [(1, None, "user", "last"), (1, 0, "user", "b"), *[(1, 0, "user", "a")] * 2]
    turns = with_clashing_columns(
        literal_table(spark, rows, TURNS_SCHEMA), "seq", "kind", "message_id"
    )
    parts = parse_formatted_parts(chat.format_chats(chat.transcript_to_events(turns)))
    assert [turn.text for part in parts for turn in part.turns] == [
        "a",
        "a",
        "b",
        "last",
    ]


def test_splits_long_conversation_into_bounded_parts(spark):
    events = make_event_log(
        spark, [(1, n, n, "message", "assistant", str(n)) for n in range(95)]
    )
    parts, [unsplit] = parse_formatted_parts(
        chat.format_chats(events, 10)
    ), parse_formatted_parts(chat.format_chats(events))
    assert [part.n_turns for part in parts] == [10] * 9 + [5]
    assert "".join(part.formatted for part in parts) == unsplit.formatted
    assert [text for part in parts for text in part.learned] == unsplit.learned


def test_empty_input(spark):
    assert chat.format_chats(make_event_log(spark, [])).collect() == []
