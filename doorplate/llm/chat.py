"""Reconstruct conversations from event logs and format them for training.

An event has a ``conv_id``, a sequence number ``seq``, a ``kind``, a ``role`` and a ``text``. It
applies to one message, identified by ``turn`` and ``message_id``. Messages are ordered by turn.

==============  ==========================================================
``message``     starts the message with this text
``delta``       appends a streamed chunk
``edit``        replaces the text
``regenerate``  discards the current response and restarts with this text
``delete``      removes the message until it is restarted
==============  ==========================================================

A turn is rendered as ``<turn>role<text>text</turn>`` followed by a newline. Control tokens inside a
role or text are escaped with a backslash after the ``<``. All other text is unchanged.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from doorplate.llm.arrays import let

TURN_START = "<turn>"
TEXT_START = "<text>"
TURN_END = "</turn>\n"
TURNS_PER_PART = 1024

_CONTROL_TOKEN_LOOKAHEAD = r"(?=\\*+(?:turn|text|/turn)>)"
_RESET_EVENT_TYPES = ("message", "edit", "regenerate", "delete")
_PART_KEYS = ("conv_id", "part")
_MESSAGE_KEYS = ("turn", "message_id")


def escape(text: Column) -> Column:
    """Escape control tokens in the text. Already escaped tokens get another backslash."""
    return F.regexp_replace(text, f"<{_CONTROL_TOKEN_LOOKAHEAD}", r"<\\")


def unescape(text: Column) -> Column:
    """Unescape control tokens. This is the exact inverse of :func:`escape`."""
    return F.regexp_replace(text, rf"<\\{_CONTROL_TOKEN_LOOKAHEAD}", "<")


def transcript_to_events(turns: DataFrame) -> DataFrame:
    """Convert rows of ``conv_id``, ``turn``, ``role`` and ``text`` to ``message`` events.

    Each row becomes a separate message, including duplicates. Requires no shuffle.
    """
    return turns.select("conv_id", "turn", "role", "text").withColumns(
        {
            "message_id": F.monotonically_increasing_id(),
            "seq": F.lit(0),
            "kind": F.lit("message"),
        }
    )


def replay_events(events: DataFrame, turns_per_part: int = TURNS_PER_PART) -> DataFrame:
    """Replay an event log and return the final state of each message.

    The result has ``conv_id``, ``part``, ``turn``, ``message_id``, ``role`` and ``text``. The log
    is partitioned by conversation. To limit skew from very long conversations, each range of
    ``turns_per_part`` turn numbers forms a separate ``part``; null turns go to a null part.

    Redelivered events are deduplicated. Ties on ``seq`` are ordered with resets first, then by
    text; a null ``seq`` sorts first. A null kind defaults to ``message``, unknown kinds are
    ignored, and null text is treated as empty. The role is the latest non-null one, or empty.
    Other columns are ignored.
    """
    kind = F.coalesce("kind", F.lit("message")).alias("kind")
    part = F.expr(f"turn div {turns_per_part}").alias("part")
    is_delta = F.col("kind") == "delta"
    sort_keys = (F.col("seq"), is_delta, F.col("kind"), F.col("text"))
    newest_first = Window.partitionBy(*_PART_KEYS, *_MESSAGE_KEYS).orderBy(
        *map(F.desc, sort_keys)
    )
    later_events = newest_first.rowsBetween(Window.unboundedPreceding, -1)
    # Collect only the last reset and subsequent deltas, regardless of the message's history length.
    active_event = F.when(F.col("later_resets") == 0, F.struct(*sort_keys))
    last_role = F.max(F.when(F.col("role").isNotNull(), F.struct("seq", "role")))[
        "role"
    ]
    return (
        events.select(
            "conv_id",
            part,
            *_MESSAGE_KEYS,
            "seq",
            kind,
            "role",
            _string_or_empty("text"),
        )
        .filter(F.col("kind").isin("delta", *_RESET_EVENT_TYPES))
        .repartition(*_PART_KEYS)
        .withColumn("later_resets", F.count_if(~is_delta).over(later_events))
        .groupBy(*_PART_KEYS, *_MESSAGE_KEYS)
        .agg(
            last_role.alias("role"),
            F.sort_array(F.collect_set(active_event)).alias("standing"),
        )
        .filter(F.col("standing")[0]["kind"] != "delete")
        .withColumn("text", F.array_join("standing.text", ""))
        .select(*_PART_KEYS, *_MESSAGE_KEYS, _string_or_empty("role"), "text")
    )


def render_conversations(
    messages: DataFrame, target_role: str = "assistant"
) -> DataFrame:
    """Render each conversation part as ``n_turns``, ``formatted`` text and ``loss_spans``.

    Each span gives the zero-based ``start`` and the ``length``, in code points, of a text from
    ``target_role``. Messages with the same turn are ordered by role and text. Concatenating the
    parts in ascending order, nulls last, gives the full conversation.
    """
    header = F.concat(F.lit(TURN_START), escape(F.col("role")), F.lit(TEXT_START))
    preceding_turns = Window.partitionBy(*_PART_KEYS).orderBy("turn", "role", "text")
    preceding_turns = preceding_turns.rowsBetween(Window.unboundedPreceding, -1)
    turn_length = F.length("formatted").cast("bigint")
    start = F.col("start")
    span = F.struct(
        (start + F.length(header)).alias("start"),
        (turn_length - F.length(header) - len(TURN_END)).alias("length"),
    )
    return (
        messages.withColumn(
            "formatted", F.concat(header, escape(F.col("text")), F.lit(TURN_END))
        )
        .withColumn("start", F.zeroifnull(F.sum(turn_length).over(preceding_turns)))
        .withColumn("span", F.when(F.col("role") == target_role, span))
        .groupBy(*_PART_KEYS)
        .agg(
            F.sort_array(F.collect_list(F.struct(start, "formatted", "span"))).alias(
                "turns"
            )
        )
        .select(
            *_PART_KEYS,
            F.size("turns").cast("bigint").alias("n_turns"),
            F.array_join("turns.formatted", "").alias("formatted"),
            F.array_compact("turns.span").alias("loss_spans"),
        )
    )


def format_chats(events: DataFrame, turns_per_part: int = TURNS_PER_PART) -> DataFrame:
    """Replay and render an event log with a single shuffle. Empty input returns no rows."""
    return render_conversations(replay_events(events, turns_per_part))


def parse_turns(formatted: Column) -> Column:
    """Parse formatted text into the unescaped ``role`` and ``text`` of each turn."""

    def parse_turn(fields: Column) -> Column:
        role = F.substr(fields[0], F.lit(len(TURN_START) + 1))
        return F.struct(unescape(role).alias("role"), unescape(fields[1]).alias("text"))

    raw_turns = F.array_remove(F.split(formatted, TURN_END), "")
    return F.transform(
        raw_turns, lambda turn: let(F.split(turn, TEXT_START), parse_turn)
    )


def extract_loss_span_texts(formatted: Column, spans: Column) -> Column:
    """Return the unescaped text of each loss span."""
    return F.transform(
        spans, lambda x: unescape(F.substr(formatted, x["start"] + 1, x["length"]))
    )


def _string_or_empty(name: str) -> Column:
    return F.coalesce(F.col(name).cast("string"), F.lit("")).alias(name)
