"""Chat formatting: conversation logs folded into messages and rendered as training text.

A log holds events (conv_id, turn, seq, kind, role, text). In order of turn
and sequence number, a ``message`` event opens a message, a ``delta`` adds to
it, an ``edit`` replaces its text so far, and a ``regenerate`` discards its text
so that the following deltas write it anew. Partitions are sorted by
conversation and read as a stream, so a task holds one message at a time,
however long a conversation is.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TURN_START, TURN_END = "<|im_start|>", "<|im_end|>\n"
#: Strings that chat models read as control marks. Inside a text they get a backslash after their
#: first character; one that has backslashes there already gets one more, so nothing is ambiguous.
CONTROL = r"(?:\|(?:im_start|im_end|endoftext)\|>|/?s>|/?INST\])"
_BARE = re.compile(rf"([<\[])(\\*)(?={CONTROL})")
_ESCAPED = re.compile(rf"([<\[])\\(\\*)(?={CONTROL})")
#: Rows that a task passes on at once.
BATCH_ROWS = 2_000


def escape(text: str) -> str:
    return _BARE.sub(r"\1\\\2", text)


def unescape(text: str) -> str:
    return _ESCAPED.sub(r"\1\2", text)


def render_turn(role: str, text: str) -> tuple[str, int, int]:
    """A turn as it is trained on, and where its own text starts and ends in it."""
    head = TURN_START + escape(role.replace("%", "%25").replace("\n", "%0A")) + "\n"
    body = escape(text)
    return head + body + TURN_END, len(head), len(head) + len(body)


def read_turn(segment: str) -> tuple[str, str]:
    """The role and text of a rendered turn."""
    role, _, text = segment.removeprefix(TURN_START).removesuffix(TURN_END).partition("\n")
    return unescape(role).replace("%0A", "\n").replace("%25", "%"), unescape(text)


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for start in range(0, len(batch), BATCH_ROWS):
            yield from batch.slice(start, BATCH_ROWS).to_pylist()


def _batched(rows: Iterator[dict], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    held: list[dict] = []
    for row in rows:
        held.append(row)
        if len(held) == BATCH_ROWS:
            yield pa.RecordBatch.from_pylist(held, schema)
            held = []
    if held:
        yield pa.RecordBatch.from_pylist(held, schema)


def fold_turn(events: Iterator[dict]) -> Iterator[tuple[str, str]]:
    """The final messages (role, text) that one turn's events, in order, leave."""
    role, parts = None, None
    for event in events:
        kind, text = event["kind"], event["text"] or ""
        if parts is None or kind == "message":
            if parts is not None:
                yield role, "".join(parts)
            role, parts = event["role"] or "", [text]
        elif kind == "delta":
            parts.append(text)
        elif kind in ("edit", "regenerate"):
            parts = [text]
        else:
            raise ValueError(f"unknown kind of event: {kind}")
    if parts is not None:
        yield role, "".join(parts)


def format_conversations(events: DataFrame, trained_roles: tuple[str, ...] = ("assistant",)) -> DataFrame:
    """Renders every conversation, one row per message.

    Returns conv_id, position (from 0), segment (the rendered turn), and start,
    loss_start and loss_end: code point offsets in the conversation's rendered
    text, which is its segments joined in order of position. The loss covers
    the texts of ``trained_roles``; elsewhere loss_start equals loss_end. NULL
    roles and texts count as empty, NULL turns come last, and events with equal
    turn and sequence number are taken in order of kind, role and text. Rows
    leave in the order of conversation and position.
    """
    id_type = events.schema["conv_id"].dataType
    ordered = events.select("conv_id", "turn", "seq", "kind", "role", "text").repartition("conv_id").sortWithinPartitions(
        "conv_id", F.col("turn").asc_nulls_last(), F.col("seq").asc_nulls_last(), F.col("kind").desc(), "role", "text")

    def render(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = next(batches, None)
        if first is None:
            return
        schema = pa.schema([("conv_id", first.schema.field("conv_id").type), ("position", pa.int64()),
                            ("segment", pa.string()), ("start", pa.int64()),
                            ("loss_start", pa.int64()), ("loss_end", pa.int64())])

        def segments() -> Iterator[dict]:
            for conv_id, events in groupby(_rows(_chained(first, batches)), lambda r: r["conv_id"]):
                start = position = 0
                for _, turn in groupby(events, lambda r: r["turn"]):
                    for role, text in fold_turn(turn):
                        segment, a, b = render_turn(role, text)
                        yield {"conv_id": conv_id, "position": position, "segment": segment, "start": start,
                               "loss_start": start + (a if role in trained_roles else b), "loss_end": start + b}
                        start, position = start + len(segment), position + 1

        yield from _batched(segments(), schema)

    return ordered.mapInArrow(
        render, f"conv_id {id_type.simpleString()}, position long, segment string, start long, loss_start long, loss_end long")


def _chained(first: pa.RecordBatch, rest: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    yield first
    yield from rest


def conversation_digests(segments: DataFrame) -> DataFrame:
    """Per conversation, checksums of its turns and trained texts as read back from rendered segments.

    Takes the rows of :func:`format_conversations` as they leave it: the
    segments of a conversation follow each other within a partition.
    """
    id_type = segments.schema["conv_id"].dataType

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = next(batches, None)
        if first is None:
            return
        schema = pa.schema([("conv_id", first.schema.field("conv_id").type), ("n_turns", pa.int64()),
                            ("turns_sha256", pa.string()), ("loss_chars", pa.int64()),
                            ("loss_sha256", pa.string()), ("formatted_chars", pa.int64())])

        def conversations() -> Iterator[dict]:
            for conv_id, rows in groupby(_rows(_chained(first, batches)), lambda r: r["conv_id"]):
                turns, loss = hashlib.sha256(), hashlib.sha256()
                n_turns = loss_chars = chars = 0
                for row in rows:
                    segment, start = row["segment"], row["start"]
                    role, text = read_turn(segment)
                    turns.update(f"{role}\n{text}\n".encode())
                    trained = unescape(segment[row["loss_start"] - start : row["loss_end"] - start])
                    loss.update(trained.encode())
                    n_turns, loss_chars, chars = n_turns + 1, loss_chars + len(trained), chars + len(segment)
                yield {"conv_id": conv_id, "n_turns": n_turns, "turns_sha256": turns.hexdigest(),
                       "loss_chars": loss_chars, "loss_sha256": loss.hexdigest(), "formatted_chars": chars}

        yield from _batched(conversations(), schema)

    return segments.mapInArrow(
        digest, f"conv_id {id_type.simpleString()}, n_turns long, turns_sha256 string, loss_chars long, "
                "loss_sha256 string, formatted_chars long")


def message_events(conversations: DataFrame) -> DataFrame:
    """A table of finished messages (conv_id, turn, role, text) as a log: every row is one message."""
    return conversations.select("conv_id", "turn", F.lit(0).alias("seq"), F.lit("message").alias("kind"), "role", "text")
