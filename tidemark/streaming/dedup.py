"""The main streaming job: drop duplicate and late events using per-key watermarks."""

from collections.abc import Callable
from dataclasses import replace
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tidemark.feeds import DEFAULT_BATCH_LENGTH, Feed
from tidemark.operators import codec
from tidemark.operators.codec import POSITION_COLUMNS, SENSOR_PAYLOAD, Payload
from tidemark.operators.dedup import Rule
from tidemark.operators.ordering import sort_by_key_and_time
from tidemark.operators.skew import ensure_parallelism
from tidemark.sources.topics import Sink, Source, StartingOffsets, StoredTopic
from tidemark.sources.versioned import KeyedTable, VersionedTable
from tidemark.sources.workspace import meanwhile
from tidemark.streaming.marks import StreamWatermarkTracker
from tidemark.streaming.replay import (
    Backlog,
    get_quantile_boundaries,
    estimate_micro_batch_count,
)
from tidemark.streaming.runner import (
    AVAILABLE_NOW,
    DEFAULT_TRIGGER,
    Checkpoint,
    MicroBatch,
    start_stream,
)


def start_dedup_job(
    source: Source,
    sink: Sink,
    quarantine: KeyedTable,
    checkpoint: str,
    *,
    starting_offsets: StartingOffsets = "earliest",
    trigger: str = DEFAULT_TRIGGER,
    rule: Rule | str = Rule.BATCHED,
    batch_length: timedelta = DEFAULT_BATCH_LENGTH,
    payload: Payload = SENSOR_PAYLOAD,
    initial_marks: DataFrame | None = None,
) -> StreamingQuery:
    """Read JSON messages, deduplicate them and publish them in event-time order per key.

    Args:
        quarantine: Table for invalid messages, which never fail the job.
        checkpoint: Directory for source offsets and watermarks. If a checkpoint already exists,
            the job resumes from it and ignores ``starting_offsets`` and ``initial_marks``.
        trigger: How often to read new messages. Under the batched rule it only affects latency.
        batch_length: The arrival window within which the batched rule still accepts late events.
        payload: The message schema. Optional fields may be added between runs.
    """
    job_checkpoint = Checkpoint(source.spark, checkpoint)
    watermark_tracker = StreamWatermarkTracker(
        job_checkpoint, payload.feed, rule, initial_marks
    )

    def publish_batch(batch: MicroBatch) -> None:
        batch = replace(batch, feed=replace(batch.feed, batch_length=batch_length))
        with watermark_tracker.advancing(batch) as accepted_df:
            sorted_df = sink.arrange(accepted_df.select(*payload.columns), batch.feed)
            sink.publish(codec.encode(sorted_df, payload), batch.label)

    messages = source.stream(job_checkpoint.starting_offsets(source, starting_offsets))
    return start_decoding(
        messages, payload, quarantine, publish_batch, job_checkpoint, trigger
    )


def replay_backlog(
    source: StoredTopic,
    sink: Sink,
    quarantine: KeyedTable,
    checkpoint: str,
    staging_dir: str,
    **job_options,
) -> None:
    """Replay a stored topic through the dedup job, committing it in chunks of bounded size.

    Each chunk is an arrival-time range stored in ``staging_dir``. Rerunning with the same
    directories resumes the replay. ``job_options`` are passed to ``start_dedup_job``.
    """
    records = source.read()
    feed = job_options.get("payload", SENSOR_PAYLOAD).feed
    backlog = Backlog(records, feed, staging_dir)

    def process_inbox() -> None:
        inbox = StoredTopic(source.spark, backlog.inbox)
        start_dedup_job(
            inbox, sink, quarantine, checkpoint, trigger=AVAILABLE_NOW, **job_options
        ).awaitTermination()

    if backlog.has_begun():
        process_inbox()
    num_batches = estimate_micro_batch_count(source.spark, source.path)
    for _ in backlog.deliveries(
        lambda: get_quantile_boundaries(records, feed, num_batches)
    ):
        process_inbox()


def start_table_dedup(
    stream: DataFrame,
    feed: Feed,
    output: VersionedTable,
    checkpoint: str,
    *,
    trigger: str = DEFAULT_TRIGGER,
    rule: Rule | str = Rule.BATCHED,
    initial_marks: DataFrame | None = None,
    future_quarantine: KeyedTable | None = None,
) -> StreamingQuery:
    """Deduplicate typed rows of any schema and append them in event-time order per key.

    Args:
        future_quarantine: If set, future-dated rows are written here instead of advancing their
            key's watermark, so one bad timestamp cannot block all subsequent valid events.
    """
    job_checkpoint = Checkpoint(stream.sparkSession, checkpoint)
    watermark_tracker = StreamWatermarkTracker(
        job_checkpoint, feed, rule, initial_marks
    )

    def append_batch(batch: MicroBatch) -> None:
        if future_quarantine is not None:
            future_quarantine.upsert(batch.rows.filter(feed.is_future()), batch.label)
            batch = replace(batch, rows=batch.rows.filter(~feed.is_future()))
        with watermark_tracker.advancing(batch) as accepted_df:
            output.append(sort_by_key_and_time(accepted_df, feed), batch.label)

    return start_stream(
        stream.filter(feed.is_complete()), feed, append_batch, job_checkpoint, trigger
    )


def start_decoding(
    messages: DataFrame,
    payload: Payload,
    quarantine: KeyedTable,
    process_batch: Callable[[MicroBatch], None],
    checkpoint: Checkpoint,
    trigger: str,
) -> StreamingQuery:
    """Parse each micro-batch once, quarantine invalid rows and pass the rest to ``process_batch``."""

    def parse_records(records: DataFrame) -> DataFrame:
        return codec.clear_valid_raw_bytes(
            codec.parse(ensure_parallelism(records, *POSITION_COLUMNS), payload)
        )

    def route_batch(batch: MicroBatch) -> None:
        def quarantine_invalid() -> None:
            quarantine.upsert(codec.select_rejected(batch.rows), batch.label)

        # Validation is stateless, so the quarantine write may finish before or after process_batch.
        with meanwhile(batch.rows.sparkSession, quarantine_invalid):
            process_batch(replace(batch, rows=codec.select_valid(batch.rows, payload)))

    records = messages.select(*payload.feed.order, "msg_key", "msg_value")
    return start_stream(
        records, payload.feed, route_batch, checkpoint, trigger, parse_records
    )
