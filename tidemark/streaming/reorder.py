"""Buffer events briefly so that slightly late ones are emitted in order instead of dropped."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidemark.feeds import Feed
from tidemark.functions.time import SECOND, elapsed_micros, to_micros
from tidemark.operators.dedup import first_arrivals, lateness, with_running_mark
from tidemark.operators.marks import high_water_marks
from tidemark.operators.ordering import sort_by_key_and_time
from tidemark.operators.running import (
    MergeableAggregate,
    SlicedOrder,
    with_running_aggregates,
)
from tidemark.operators.skew import lookup_join
from tidemark.sources.versioned import VersionedTable
from tidemark.sources.workspace import cached
from tidemark.streaming.runner import (
    DEFAULT_TRIGGER,
    Checkpoint,
    MicroBatch,
    start_stream,
)

_WRITE_SEQ_COL = "_write_no"


def start_reordering_dedup(
    stream: DataFrame,
    feed: Feed,
    output: VersionedTable,
    checkpoint: str,
    *,
    allowed_lateness: timedelta = 10 * SECOND,
    trigger: str = DEFAULT_TRIGGER,
) -> StreamingQuery:
    """Deduplicate events and emit them in event-time order for each key.

    Events up to ``allowed_lateness`` behind their key's watermark are accepted. Each is buffered
    in the checkpoint until the watermark is more than ``allowed_lateness`` past it, then emitted
    with ``seq_no``, its per-key sequence number.
    """
    job_checkpoint = Checkpoint(stream.sparkSession, checkpoint)

    def emit_ready_events(batch: MicroBatch) -> None:
        state = batch.touching(job_checkpoint.state.read_if_exists())
        buffered = (
            None
            if state is None
            else _filter_latest_writes(state, feed).drop(_WRITE_SEQ_COL)
        )
        pending = _get_pending_events(
            batch.rows, batch.feed, allowed_lateness, buffered
        )
        is_ready = elapsed_micros(feed.time, "_newest") > to_micros(allowed_lateness)
        with cached(pending), cached(
            _assign_sequence_numbers(pending, batch.feed)
        ) as numbered:
            output.append(
                sort_by_key_and_time(numbered.filter(is_ready).drop("_newest"), feed),
                batch.label,
            )
            write_seq = F.lit(job_checkpoint.state.next_number()).cast("bigint")
            still_buffered = (
                numbered.filter(~is_ready)
                .drop("_newest")
                .withColumn(_WRITE_SEQ_COL, write_seq)
            )
            job_checkpoint.state.merge(
                still_buffered,
                batch.label,
                lambda rows: _filter_latest_writes(rows, feed),
            )

    candidates = stream.filter(feed.is_complete() & feed.is_after_floor())
    return start_stream(candidates, feed, emit_ready_events, job_checkpoint, trigger)


def read_buffered_events(spark: SparkSession, checkpoint: str, feed: Feed) -> DataFrame:
    """Read the events buffered in a job's checkpoint, with their provisional sequence numbers."""
    return _filter_latest_writes(Checkpoint(spark, checkpoint).state.read(), feed).drop(
        _WRITE_SEQ_COL
    )


def _filter_latest_writes(state: DataFrame, feed: Feed) -> DataFrame:
    """Keep only each key's latest write, since a batch rewrites the full buffer for its keys."""
    latest_writes = state.groupBy(*feed.keys).agg(
        F.max(_WRITE_SEQ_COL).alias(_WRITE_SEQ_COL)
    )
    return lookup_join(state, latest_writes, [*feed.keys, _WRITE_SEQ_COL], "left_semi")


def _get_pending_events(
    rows: DataFrame, feed: Feed, allowed_lateness: timedelta, buffered: DataFrame | None
) -> DataFrame:
    """Return the union of buffered and newly accepted events.

    A key's latest event is always buffered, so its watermark can be derived from the buffer.
    """
    deduplicated = first_arrivals(rows, feed)
    marks = None
    if buffered is not None:
        deduplicated = deduplicated.join(buffered, feed.identity, "left_anti")
        marks = high_water_marks(buffered, feed)
    accepted = (
        with_running_mark(deduplicated, feed, marks, raw=rows)
        .filter(lateness(feed) <= to_micros(allowed_lateness))
        .select(*rows.columns, F.lit(None).cast("bigint").alias("seq_no"))
    )
    return accepted if buffered is None else accepted.unionByName(buffered)


def _assign_sequence_numbers(pending: DataFrame, feed: Feed) -> DataFrame:
    """Number each key's events by event time, starting at the lowest ``seq_no`` not yet emitted."""
    aggregated = with_running_aggregates(
        pending,
        SlicedOrder(pending, feed.keys, [feed.time]),
        earlier={"_older": MergeableAggregate(F.sum, F.lit(1))},
        overall={
            "_newest": MergeableAggregate(F.max, F.col(feed.time)),
            "_next": MergeableAggregate(F.min, F.col("seq_no")),
        },
    )
    seq_no = F.coalesce("_next", F.lit(1)) + F.coalesce("_older", F.lit(0))
    return aggregated.withColumn("seq_no", seq_no).drop("_older", "_next")
