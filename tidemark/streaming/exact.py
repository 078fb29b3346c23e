"""Exact deduplication jobs that track every seen event in Spark's state store."""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidemark.feeds import Feed
from tidemark.functions.time import timestamp_literal
from tidemark.operators import codec
from tidemark.operators.codec import POSITION_COLUMNS, SENSOR_PAYLOAD, Payload
from tidemark.operators.dedup import Rule, compute_batch_marks, is_after_mark
from tidemark.operators.skew import (
    with_optimizer_barrier,
    first_row_per_group,
    lookup_join,
)
from tidemark.sources.topics import Source
from tidemark.sources.versioned import KeyedTable, VersionedTable
from tidemark.sources.workspace import cached
from tidemark.streaming.marks import StreamWatermarkTracker, latest_per_window
from tidemark.streaming.runner import (
    DEFAULT_TRIGGER,
    Checkpoint,
    MicroBatch,
    start_stream,
)


def track_first_occurrences(
    stream: DataFrame, key_cols: Sequence[str], order_cols: Sequence[str]
) -> DataFrame:
    """Return the first row ever seen for each key in a micro-batch, with an ``is_new`` flag.

    This implements ``dropDuplicates`` as an update-mode aggregation, so the first row by
    ``order_cols`` is kept and partial aggregation reduces heavily duplicated keys before the
    shuffle instead of sending all their rows to one task.
    """
    # In a stream, current_timestamp() is the micro-batch timestamp and is stable across retries.
    timestamped = stream.withColumn("_seen_at", F.current_timestamp())
    last_seen_at = F.max("_seen_at").alias("_last_seen_at")
    earliest = first_row_per_group(
        timestamped, key_cols, ["_seen_at", *order_cols], last_seen_at
    )
    is_new = F.col("_seen_at") == F.col("_last_seen_at")
    # The barrier hides the aggregation's sort order, which makes Spark 4.1 fail to cache a batch.
    return with_optimizer_barrier(
        earliest.select(*stream.columns, is_new.alias("is_new"))
    )


def emit_first_occurrences(
    stream: DataFrame, key_cols: Sequence[str], order_cols: Sequence[str]
) -> DataFrame:
    """Emit one row per deduplication key, in the micro-batch where the key first appears."""
    return (
        track_first_occurrences(stream, key_cols, order_cols)
        .filter("is_new")
        .drop("is_new")
    )


def start_exact_dedup(
    stream: DataFrame,
    feed: Feed,
    output: VersionedTable,
    checkpoint: str,
    *,
    trigger: str = DEFAULT_TRIGGER,
) -> StreamingQuery:
    """Append the first occurrence of each key and event time, even if it arrives out of order."""
    deduplicated = emit_first_occurrences(
        stream.filter(feed.is_complete()), _state_key_columns(feed), feed.order
    )

    def append_batch(batch: MicroBatch) -> None:
        output.append(batch.rows, batch.label)

    return start_stream(
        deduplicated,
        feed,
        append_batch,
        Checkpoint(stream.sparkSession, checkpoint),
        trigger,
    )


def start_loading_once(
    source: Source,
    output: VersionedTable,
    quarantine: KeyedTable,
    checkpoint: str,
    *,
    trigger: str = DEFAULT_TRIGGER,
    payload: Payload = SENSOR_PAYLOAD,
) -> StreamingQuery:
    """Load an at-least-once topic into a table, deduplicating byte-identical messages.

    Sender and event time are not a unique key, since distinct events can share a millisecond.
    """
    is_valid = F.col("reason").isNull()
    records = source.stream().select(*payload.feed.order, "msg_key", "msg_value")
    keyed_records = codec.parse(records, payload).withColumns(
        {
            "_digest": F.when(is_valid, F.unhex(F.sha2("msg_value", 256))),
            "_position": F.when(~is_valid, F.struct(*POSITION_COLUMNS)),
        }
    )
    deduplicated = emit_first_occurrences(
        codec.clear_valid_raw_bytes(keyed_records),
        ["_digest", "_position"],
        payload.feed.order,
    )

    def load_batch(batch: MicroBatch) -> None:
        quarantine.upsert(codec.select_rejected(batch.rows), batch.label)
        output.append(codec.select_valid(batch.rows, payload), batch.label)

    return start_stream(
        deduplicated,
        payload.feed,
        load_batch,
        Checkpoint(source.spark, checkpoint),
        trigger,
    )


def start_routing(
    stream: DataFrame,
    feed: Feed,
    accepted: VersionedTable,
    dropped: KeyedTable,
    checkpoint: str,
    *,
    trigger: str = DEFAULT_TRIGGER,
) -> StreamingQuery:
    """Apply the batched rule and route each row to either ``accepted`` or ``dropped``.

    Copies of the same row are written once. Each row gets the ``mark`` it was compared against
    and a ``verdict``: the first match among 'invalid', 'duplicate', 'unset_clock', 'late' and
    'accepted'. ``dropped`` is a ``quarantine_table``.
    """
    job_checkpoint = Checkpoint(stream.sparkSession, checkpoint)
    tracker = StreamWatermarkTracker(job_checkpoint, feed, Rule.BATCHED)

    # Union the state store results with the input rows so the batch handler receives both.
    events = stream.filter(feed.is_complete()).select(feed.timing)
    first_occurrences = track_first_occurrences(
        events, _state_key_columns(feed), feed.order
    )
    rows_with_state = stream.unionByName(first_occurrences, allowMissingColumns=True)

    def route_batch(batch: MicroBatch) -> None:
        # A new event's state row duplicates an input row, so it cannot advance a watermark.
        filtered_batch = replace(batch, rows=batch.rows.filter("is_new IS NOT TRUE"))
        with cached(latest_per_window(filtered_batch)) as window_maxima:
            window_batch = replace(batch, rows=window_maxima)
            with cached(
                _classify_rows(
                    batch.rows, window_maxima, feed, tracker.saved(window_batch)
                )
            ) as classified:
                is_accepted = F.col("verdict") == "accepted"
                accepted.append(classified.filter(is_accepted), batch.label)
                dropped.upsert(
                    classified.filter(~is_accepted), batch.label, combined=True
                )
            # The state store detects duplicates, so the tracker needs no individual event times.
            tracker.advance(window_batch, combined=True)

    return start_stream(rows_with_state, feed, route_batch, job_checkpoint, trigger)


def _state_key_columns(feed: Feed) -> list[str]:
    """Return the event identity columns, keys first to colocate each key's events on disk."""
    return [*feed.keys, feed.time]


def _classify_rows(
    rows_with_state: DataFrame,
    window_maxima: DataFrame,
    feed: Feed,
    marks: DataFrame | None,
) -> DataFrame:
    """Return each input row once, with its ``mark`` and ``verdict``.

    ``window_maxima`` is the result of ``latest_per_window`` for these rows.
    """
    is_state_row = F.col("is_new").isNotNull()
    windows = window_maxima.withColumn("batch", F.col(feed.arrival))
    batch_marks = compute_batch_marks(windows, feed, marks, combined=True)
    # Only an event's first arrival has a state row. If it isn't new, an earlier batch handled it.
    rows = first_row_per_group(
        rows_with_state, feed.order, [is_state_row], F.max("is_new").alias("is_first")
    )
    batched = rows.filter("is_first IS NOT FALSE").withColumn(
        "batch", feed.batch_start()
    )
    verdict = (
        F.when(~feed.is_complete(), "invalid")
        .when(F.col("is_first").isNull(), "duplicate")
        .when(~feed.is_after_floor(), "unset_clock")
        .when(~is_after_mark(feed), "late")
        .otherwise("accepted")
    )
    mark = F.when(feed.is_complete(), F.greatest("mark", timestamp_literal(feed.floor)))
    return (
        lookup_join(batched, batch_marks, [*feed.keys, "batch"], "left")
        .withColumns({"mark": mark, "verdict": verdict})
        .drop("is_new", "is_first", "batch")
    )
