r"""Reconstruct conversations from an event log and render them for training.

Each event has a `conv_id`, a `turn`, a log sequence number `seq`, a `kind` and, where applicable,
an `attempt`, a `role` and a `text`:

    message      starts a message with the given attempt (default: 0)
    regenerate   discards the text and starts the given attempt (default: 0)
    delta        appends streamed text; ignored if it specifies a non-current attempt
    edit         replaces the text; ignored if it specifies a non-current attempt
    delete       deletes the message

A `message` event with a null `seq` sorts first in its turn. Other events with a null `seq` sort
last, by kind in the order listed above.

The log is partitioned by conversation, sorted, and replayed as a stream, one message at a time.
Long conversations are split into sections of consecutive turns and rendered in parts of bounded
length, so they need not fit in one task or one row. A typical conversation produces a single row.

A turn is rendered as `<turn><role>user</role>text</turn>` and a line feed. Roles and texts are
escaped by doubling backslashes and adding one after the `<` of a tag: `</turn>` becomes `<\/turn>`.

Null roles and texts are treated as empty. Null turns sort last, and a null `conv_id` is treated as
a regular key. Events in a turn with the same `seq` are ordered by content, and identical ones are
deduplicated as redeliveries; events with a null `seq` are never deduplicated. Multiple messages in
one turn are all kept. An update to a turn with no message creates one, and events of unknown kinds
are skipped. Empty input produces empty output.
"""

import hashlib
import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from itertools import chain, groupby
from operator import attrgetter, itemgetter
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_position, asc_nulls_last, col, expr, lit
from pyspark.sql.pandas.types import from_arrow_schema

from waitscope.llm.batches import SLICE_BYTES

SECTION_TURNS = 1024
PART_CHARS = 1_000_000
TRAINED_ROLE = "assistant"

_EVENT_KINDS = ("message", "regenerate", "delta", "edit", "delete")
# Synthetic event kind added to a conversation's first section when it has other sections.
_CONTINUED = "continued"
_LAST_SECTION = 2**63 - 1
_ESCAPE_PATTERN = re.compile(r"\\|<(?=/?(?:turn|role)>)")
_UNESCAPE_PATTERN = re.compile(r"\\(.)")
_TURN_PATTERN = re.compile(r"<turn><role>(.*?)</role>(.*?)</turn>\n", re.DOTALL)
_PARTS_SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "section": pa.int64(),
        "part": pa.int64(),
        "is_whole": pa.bool_(),
        "text": pa.string(),
        "loss_spans": pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()})),
    }
)
_DIGESTS_SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "n_turns": pa.int64(),
        "turns_sha256": pa.string(),
        "loss_chars": pa.int64(),
        "loss_sha256": pa.string(),
        "formatted_chars": pa.int64(),
    }
)


class _Event(NamedTuple):
    conv_id: int | None
    section: int
    turn: int | None
    seq: int | None
    kind: str
    attempt: int | None
    role: str
    text: str


@dataclass
class _Message:
    role: str
    attempt: int
    chunks: list[str] = field(default_factory=list)
    is_withdrawn: bool = False

    def apply(self, event: _Event) -> None:
        if event.kind == "delete":
            self.is_withdrawn = True
        elif event.kind == "regenerate":
            self.chunks, self.attempt = [event.text], event.attempt or 0
        elif event.attempt in (None, self.attempt):
            if event.kind == "edit":
                self.chunks = []
            self.chunks.append(event.text)


def events_from_turns(turns: DataFrame) -> DataFrame:
    """Convert completed turns (`conv_id`, `turn`, `role`, `text`) to `message` events."""
    event_columns = ("bigint(NULL) AS seq", "'message' AS kind", "0 AS attempt")
    return turns.selectExpr("conv_id", "turn", *event_columns, "role", "text")


def format_conversations(
    events: DataFrame, section_turns: int = SECTION_TURNS, part_chars: int = PART_CHARS
) -> DataFrame:
    """Render the final `text` of each `conv_id`, as parts whose order is (`section`, `part`).

    `is_whole` flags a part that is known to contain the entire conversation. `loss_spans` are the
    half-open code point ranges in `text` written by the assistant.
    """
    event_log = events.where(col("kind").isin(*_EVENT_KINDS)).selectExpr(
        "bigint(conv_id) AS conv_id",
        f"coalesce(turn DIV {section_turns}, {_LAST_SECTION}) AS section",
        "turn",
        "seq",
        "kind",
        "attempt",
        "coalesce(role, '') AS role",
        "coalesce(text, '') AS text",
    )
    continued_ids = event_log.where("section <> 0").select("conv_id").distinct()
    marker_events = continued_ids.withColumns(
        {"section": lit(0), "kind": lit(_CONTINUED)}
    )
    is_follow_up = expr("seq IS NOT NULL OR kind <> 'message'")
    event_order = (
        is_follow_up,
        "seq",
        array_position(lit([*_EVENT_KINDS]), col("kind")),
    )
    tiebreakers = ("attempt", "role", "text")
    sort_keys = [
        "conv_id",
        "section",
        col("kind") != _CONTINUED,
        "turn",
        *event_order,
        *tiebreakers,
    ]

    def format_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _to_record_batches(
            _iter_parts(map(_Event._make, _iter_rows(batches)), part_chars),
            _PARTS_SCHEMA,
        )

    return (
        event_log.unionByName(marker_events, allowMissingColumns=True)
        .repartition("conv_id", "section")
        .sortWithinPartitions(*map(asc_nulls_last, sort_keys))
        .mapInArrow(format_partition, from_arrow_schema(_PARTS_SCHEMA))
    )


def write_conversations(events: DataFrame, path: str) -> DataFrame:
    """Render the log once to a new Parquet directory and return digests of the written data."""
    formatted = format_conversations(events)
    formatted.write.parquet(path, compression="zstd")
    return compute_conversation_digests(
        events.sparkSession.read.schema(formatted.schema).parquet(path)
    )


def parse_turns(text: str) -> list[tuple[str, str]]:
    """Parse a rendered part into one (role, text) pair per turn."""
    return [
        (_unescape(role), _unescape(content))
        for role, content in _TURN_PATTERN.findall(text)
    ]


def compute_conversation_digests(formatted: DataFrame) -> DataFrame:
    """Parse rendered conversations and compute digests to verify that no data was lost.

    `turns_sha256` covers each turn's role and text, each followed by a line feed. `loss_chars`
    and `loss_sha256` cover the unescaped text in the loss spans. SHA-256 is sequential, so the
    parts of a long conversation are shuffled to a single task and streamed one at a time.
    `formatted` is scanned twice, so pass a materialized DataFrame.
    """

    def digest_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        conversations = groupby(_iter_rows(batches), itemgetter(0))
        return _to_record_batches(
            (((key, *_digest_conversation(parts)), 0) for key, parts in conversations),
            _DIGESTS_SCHEMA,
        )

    def compute_digests(parts: DataFrame) -> DataFrame:
        texts = parts.select("conv_id", "text", "loss_spans")
        return texts.mapInArrow(digest_partition, from_arrow_schema(_DIGESTS_SCHEMA))

    split_parts = formatted.where("NOT is_whole").repartition("conv_id")
    sorted_parts = split_parts.sortWithinPartitions("conv_id", "section", "part")
    return compute_digests(formatted.where("is_whole")).unionByName(
        compute_digests(sorted_parts)
    )


def _iter_parts(
    events: Iterable[_Event], part_chars: int
) -> Iterator[tuple[tuple, int]]:
    """Yield `_PARTS_SCHEMA` rows from sorted events, each paired with its text length."""
    for (conv_id, section), section_events in groupby(
        events, attrgetter("conv_id", "section")
    ):
        first_event = next(section_events)
        is_continued = first_event.kind == _CONTINUED
        messages = _replay_events(
            section_events if is_continued else chain([first_event], section_events)
        )
        for part_index, (text, spans) in enumerate(
            _render_messages(messages, part_chars)
        ):
            is_whole = (
                section == part_index == 0
                and len(text) < part_chars
                and not is_continued
            )
            yield (conv_id, section, part_index, is_whole, text, spans), len(text)


def _replay_events(events: Iterable[_Event]) -> Iterator[_Message]:
    """Replay events sorted by turn and sequence number, yielding each message's final state."""
    for _, turn_events in groupby(events, attrgetter("turn")):
        message = previous_event = None
        for event in turn_events:
            if event == previous_event and event.seq is not None:
                continue
            if message is None or event.kind == "message":
                if message:
                    yield message
                message = _Message(event.role, event.attempt or 0)
            message.apply(event)
            previous_event = event
        yield message


def _render_messages(
    messages: Iterable[_Message], part_chars: int
) -> Iterator[tuple[str, list[tuple]]]:
    """Yield (text, loss spans) for parts of whole turns, flushing once `part_chars` is reached."""
    turns, spans, length = [], [], 0
    for message in messages:
        if message.is_withdrawn:
            continue
        header = f"<turn><role>{_escape(message.role)}</role>"
        body = _escape("".join(message.chunks))
        if message.role == TRAINED_ROLE:
            spans.append((length + len(header), length + len(header) + len(body)))
        turns.append(f"{header}{body}</turn>\n")
        length += len(turns[-1])
        if length >= part_chars:
            yield "".join(turns), spans
            turns, spans, length = [], [], 0
    if turns:
        yield "".join(turns), spans


def _escape(text: str) -> str:
    return _ESCAPE_PATTERN.sub(r"\g<0>\\", text)


def _unescape(text: str) -> str:
    return _UNESCAPE_PATTERN.sub(r"\1", text)


def _digest_conversation(parts: Iterable[tuple]) -> tuple[int, str, int, str, int]:
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    n_turns = loss_chars = formatted_chars = 0
    for _, text, spans in parts:
        for role, content in parse_turns(text):
            turns_hash.update(f"{role}\n{content}\n".encode())
            n_turns += 1
        loss_text = "".join(
            _unescape(text[span["start"] : span["end"]]) for span in spans
        )
        loss_hash.update(loss_text.encode())
        loss_chars += len(loss_text)
        formatted_chars += len(text)
    return (
        n_turns,
        turns_hash.hexdigest(),
        loss_chars,
        loss_hash.hexdigest(),
        formatted_chars,
    )


def _iter_rows(
    batches: Iterator[pa.RecordBatch], chunk_size: int = 256
) -> Iterator[tuple]:
    for batch in batches:
        for start in range(0, len(batch), chunk_size):
            yield from zip(
                *(
                    column.to_pylist()
                    for column in batch.slice(start, chunk_size).columns
                )
            )


def _to_record_batches(
    sized_rows: Iterable[tuple[tuple, int]], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    """Group (row, text length) pairs into record batches of bounded size."""
    rows, size = [], 0
    for row, length in sized_rows:
        rows.append(dict(zip(schema.names, row, strict=True)))
        size += length + 256
        if size >= SLICE_BYTES:
            yield pa.RecordBatch.from_pylist(rows, schema)
            rows, size = [], 0
    yield pa.RecordBatch.from_pylist(rows, schema)
