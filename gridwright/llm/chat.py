"""Convert a chat service's event log into training texts with loss masks.

Each event has a ``conv_id``, the ``turn`` and ``message_id`` of the message it applies to, a sequence number
``seq``, a ``kind``, a ``role`` and a ``text``:

- ``message`` and ``edit`` overwrite the text;
- ``delta`` appends a streamed chunk;
- ``regenerate`` resets the message to the event's text, which is usually empty;
- ``delete`` removes the message. Later deltas do not restore it, but events that overwrite the text do.

Spark partitions the log by conversation and sorts it, and each task replays its events as a stream, holding only
one message and one bounded part of a conversation in memory. Very long conversations are split into turn ranges
that are distributed across tasks.
"""

import hashlib
from collections.abc import Collection, Iterable, Iterator
from functools import partial
from itertools import batched, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array_position,
    asc_nulls_last,
    col,
    expr,
    lit,
    row_number,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from gridwright.llm.chat_template import END, parse_turns, render_turn, unescape
from gridwright.plans.skew import LookupTable

EVENT_KINDS = ("message", "delta", "edit", "regenerate", "delete")
TURNS_PER_RANGE = 1024

PARTS_SCHEMA = """conv_id bigint, turn_range bigint, part int, n_turns bigint, text string,
    loss_spans array<struct<start:bigint, stop:bigint>>"""
AUDIT_SCHEMA = """conv_id bigint, n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string,
    formatted_chars bigint"""

_ROWS_PER_BATCH = 64


def events_from_turns(
    turns: DataFrame, range_turns: int = TURNS_PER_RANGE
) -> DataFrame:
    """Convert completed turns (conv_id, turn, role, text) to an event log with one ``message`` event per row.

    Rows in the same turn, including duplicates, become separate messages ordered by role and text. The output is
    partitioned to match ``format_conversations`` with the same ``range_turns``, so the two share one shuffle.
    """
    partition_keys = "conv_id", _turn_range(range_turns)
    window = Window.partitionBy(*partition_keys, "turn").orderBy(
        asc_nulls_last("role"), asc_nulls_last("text")
    )
    return (
        turns.selectExpr("bigint(conv_id) conv_id", "bigint(turn) turn", "role", "text")
        .repartition(*partition_keys)
        .select(
            "conv_id",
            "turn",
            row_number().over(window).alias("message_id"),
            "role",
            "text",
        )
        .withColumns({"seq": lit(0), "kind": lit("message")})
    )


def format_conversations(
    events: DataFrame,
    trained_roles: Collection[str] = ("assistant",),
    train_on_end: bool = False,
    range_turns: int = TURNS_PER_RANGE,
    part_chars: int = 1 << 20,
) -> DataFrame:
    """Replay events into final messages and render them as ChatML. The result follows ``PARTS_SCHEMA``.

    Each conversation produces one row unless it spans multiple ranges of ``range_turns`` turns or exceeds
    ``part_chars``. To reassemble it, concatenate its rows by turn_range (nulls last) and part; turns are never
    split. ``loss_spans`` holds the half-open code point ranges of the row's text written by ``trained_roles``,
    including their end markers if ``train_on_end`` is set.

    Messages are ordered by turn and message_id (nulls last), and their events by seq (nulls first). Identical
    events are deduplicated; remaining ties are broken by kind, role and text. Each message takes its last non-null
    role. A null text or role defaults to empty, events with a null or unknown kind are ignored, and a null conv_id
    is treated as a regular key. Other columns are ignored. Conversations with no remaining messages are omitted.
    """
    typed_events = events.selectExpr(
        *(
            f"bigint({name}) {name}"
            for name in ("conv_id", "turn", "message_id", "seq")
        ),
        *(f"string({name}) {name}" for name in ("kind", "role", "text")),
    )
    order = [
        asc_nulls_last(name) for name in ("conv_id", "turn_range", "turn", "message_id")
    ]
    sorted_events = (
        typed_events.where(col("kind").isin(*EVENT_KINDS))
        .select(
            "conv_id",
            _turn_range(range_turns).alias("turn_range"),
            *typed_events.columns[1:],
        )
        .repartition("conv_id", "turn_range")
        .sortWithinPartitions(
            *order,
            "seq",
            array_position(lit(list(EVENT_KINDS)), col("kind")),
            "role",
            "text",
        )
    )
    settings = {
        "trained_roles": set(trained_roles),
        "loss_tail": len(END) * train_on_end,
        "part_chars": part_chars,
    }
    return _map_rows(sorted_events, partial(_render_parts, **settings), PARTS_SCHEMA)


def audit_conversations(parts: DataFrame) -> DataFrame:
    """Parse and fingerprint formatted conversations to reconcile a training set with its source.

    The result follows ``AUDIT_SCHEMA``. ``turns_sha256`` hashes each turn's role and text, each followed by a
    newline; the loss columns cover the unescaped text within the loss spans. Single-part conversations are
    processed in place. Only multi-part ones are shuffled: SHA-256 is sequential, so their parts must stream through
    one task in order. ``parts`` is scanned more than once and should be a materialized table.
    """
    # Wrap conv_id in a struct to make the join key null-safe.
    keyed = parts.selectExpr(
        "struct(conv_id) conversation",
        "conv_id",
        "turn_range",
        "part",
        "text",
        "loss_spans",
    )
    multi_part_keys = LookupTable(
        keyed.groupBy("conversation").count().where("count > 1"), ["conversation"]
    )
    single_part, multi_part = (
        multi_part_keys.attach_to(keyed, how) for how in ("left_anti", "left_semi")
    )
    ordered = multi_part.repartition("conv_id").sortWithinPartitions(
        "conv_id", asc_nulls_last("turn_range"), "part"
    )

    def compute_fingerprints(df: DataFrame) -> DataFrame:
        return _map_rows(
            df.select("conv_id", "text", "loss_spans"), _fingerprints, AUDIT_SCHEMA
        )

    return compute_fingerprints(single_part).union(compute_fingerprints(ordered))


def replay_message_events(events: Iterable[tuple]) -> tuple[str, str] | None:
    """Return a message's final role and text from its sorted (seq, kind, role, text) events, or None if deleted."""
    final_role, chunks = "", []
    for (_, kind, role, text), _ in groupby(events):
        final_role = final_role if role is None else role
        if kind == "delete":
            chunks = None
        elif kind != "delta":
            chunks = [text or ""]
        elif chunks is not None:
            chunks.append(text or "")
    return None if chunks is None else (final_role, "".join(chunks))


def _turn_range(range_turns: int) -> Column:
    return expr(f"turn DIV {range_turns}")


def _render_parts(
    events: Iterable[tuple], trained_roles: set[str], loss_tail: int, part_chars: int
) -> Iterator[tuple]:
    for key, group in groupby(events, itemgetter(0, 1)):
        messages = (
            replay_message_events(event[4:] for event in history)
            for _, history in groupby(group, itemgetter(2, 3))
        )
        part_index = 0
        turns = []
        loss_spans = []
        offset = 0
        for role, text in filter(None, messages):
            header, body, footer = render_turn(role, text)
            if turns and offset + len(header + body + footer) > part_chars:
                yield *key, part_index, len(turns), "".join(turns), loss_spans
                part_index = part_index + 1
                turns = []
                loss_spans = []
                offset = 0
            if role in trained_roles:
                loss_spans.append(
                    (offset + len(header), offset + len(header) + len(body) + loss_tail)
                )
            turns.append(header + body + footer)
            offset += len(turns[-1])
        if turns:
            yield *key, part_index, len(turns), "".join(turns), loss_spans


def _fingerprints(parts: Iterable[tuple]) -> Iterator[tuple]:
    for conv_id, conv_parts in groupby(parts, itemgetter(0)):
        turns_hash = hashlib.sha256()
        loss_hash = hashlib.sha256()
        n_turns = 0
        loss_chars = 0
        formatted_chars = 0
        for _, rendered, loss_spans in conv_parts:
            formatted_chars += len(rendered)
            for role, text in parse_turns(rendered):
                turns_hash.update(f"{role}\n{text}\n".encode())
                n_turns += 1
            for span in loss_spans:
                text = unescape(rendered[span["start"] : span["stop"]])
                loss_hash.update(text.encode())
                loss_chars += len(text)
        yield conv_id, n_turns, turns_hash.hexdigest(), loss_chars, loss_hash.hexdigest(), formatted_chars


def _map_rows(df: DataFrame, transform, schema: str) -> DataFrame:
    """Apply the generator ``transform`` to each partition, streaming rows in and out as tuples in order."""
    row_type = pa.struct(to_arrow_schema(StructType.fromDDL(schema)))

    def map_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunk_size = 16 * _ROWS_PER_BATCH
        chunks = (
            batch[start : start + chunk_size]
            for batch in batches
            for start in range(0, len(batch), chunk_size)
        )
        rows = (
            row
            for chunk in chunks
            for row in zip(*(column.to_pylist() for column in chunk.columns))
        )
        for results in batched(transform(rows), _ROWS_PER_BATCH):
            yield pa.RecordBatch.from_struct_array(pa.array(results, row_type))

    return df.mapInArrow(map_partition, schema)
