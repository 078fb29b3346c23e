"""Deduplication with bounded state: entries expire after a period of inactivity.

Inactivity is measured in arrival time, independently of the wall clock and sender clocks.
A batch writes only its own keys; expired state is evicted when its directory is written or merged.
Time advances with the latest arrival across all keys. If one input partition can fall behind the
others, set ``lag`` to at least that delay so that its keys do not expire early.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidemark.feeds import Feed
from tidemark.functions.time import (
    DAY,
    HOUR,
    elapsed_micros,
    timestamp_literal,
    to_micros,
    window_start,
)
from tidemark.operators.dedup import is_after_mark
from tidemark.operators.running import SLICE_COLUMN, SlicedOrder, preceding_frame
from tidemark.operators.skew import first_row_per_group
from tidemark.sources.versioned import VersionedTable
from tidemark.sources.workspace import cached
from tidemark.streaming.runner import (
    DEFAULT_TRIGGER,
    Checkpoint,
    MicroBatch,
    start_stream,
)


def start_horizon_dedup(
    stream: DataFrame,
    feed: Feed,
    output: VersionedTable,
    checkpoint: str,
    *,
    horizon: timedelta = HOUR,
    lag: timedelta = timedelta(0),
    trigger: str = DEFAULT_TRIGGER,
) -> StreamingQuery:
    """Drop a row if its key and event time last arrived at most ``horizon`` earlier."""
    job_checkpoint = Checkpoint(stream.sparkSession, checkpoint)

    def append_batch(batch: MicroBatch) -> None:
        def compact_state(state: DataFrame) -> DataFrame:
            unexpired = state.filter(
                F.col("last_seen") >= timestamp_literal(batch.now - lag - horizon)
            )
            return unexpired.groupBy(*feed.identity).agg(
                F.max("last_seen").alias("last_seen")
            )

        previous_state = batch.touching(job_checkpoint.state.read_if_exists())
        output.append(
            _filter_new_after_gap(batch.rows, feed, horizon, previous_state),
            batch.label,
        )
        state_updates = batch.rows.select(
            *feed.identity, F.col(feed.arrival).alias("last_seen")
        )
        job_checkpoint.state.merge(state_updates, batch.label, compact_state)

    return start_stream(
        stream.filter(feed.is_complete()), feed, append_batch, job_checkpoint, trigger
    )


def start_expiring_dedup(
    stream: DataFrame,
    feed: Feed,
    output: VersionedTable,
    checkpoint: str,
    *,
    idle_timeout: timedelta = DAY,
    lag: timedelta = timedelta(0),
    trigger: str = DEFAULT_TRIGGER,
) -> StreamingQuery:
    """Apply the strict rule, expiring keys that are inactive for longer than ``idle_timeout``.

    The rows between two such gaps form a session. Accepted rows get the session's first arrival
    time as ``spell_start``.
    """
    job_checkpoint = Checkpoint(stream.sparkSession, checkpoint)
    slice_keys = [*feed.keys, "_slice"]

    def append_batch(batch: MicroBatch) -> None:
        def get_active_sessions(sessions: DataFrame) -> DataFrame:
            is_active = F.col("last_seen") >= timestamp_literal(
                batch.now - lag - idle_timeout
            )
            return _get_latest_sessions(sessions, feed).filter(is_active)

        previous_state = batch.touching(job_checkpoint.state.read_if_exists())
        previous_state = (
            None
            if previous_state is None
            else _get_latest_sessions(previous_state, feed)
        )
        # No slice exceeds the idle timeout, so a session can only start at a slice boundary.
        order_sliced = SlicedOrder(batch.rows, feed.keys, feed.order).with_slice(
            batch.rows
        )
        sliced = order_sliced.withColumn(
            "_slice", F.struct(window_start(feed.arrival, idle_timeout), SLICE_COLUMN)
        )
        deduplicated = first_row_per_group(sliced, [feed.time, *slice_keys], feed.order)
        slice_window = preceding_frame(
            Window.partitionBy(*slice_keys).orderBy(*feed.order)
        )
        mark = F.greatest("mark", F.max(feed.time).over(slice_window))
        with cached(
            _assign_slice_sessions(sliced, feed, idle_timeout, previous_state)
        ) as slices:
            accepted = (
                deduplicated.join(slices, slice_keys)
                .withColumn("mark", mark)
                .filter(is_after_mark(feed))
            )
            output.append(
                accepted.select(*batch.rows.columns, "spell_start"), batch.label
            )
            sessions = slices.select(
                *feed.keys,
                F.col("spell_start").alias("first_seen"),
                F.greatest("mark", "latest_time").alias("latest_time"),
                "last_seen",
            )
            job_checkpoint.state.merge(sessions, batch.label, get_active_sessions)

    return start_stream(
        stream.filter(feed.is_complete()), feed, append_batch, job_checkpoint, trigger
    )


def _union_with_state(rows: DataFrame, state: DataFrame | None) -> DataFrame:
    """Union the rows with any saved state. State rows have a null slice, so they sort first."""
    return rows if state is None else rows.unionByName(state, allowMissingColumns=True)


def _filter_new_after_gap(
    rows: DataFrame, feed: Feed, horizon: timedelta, state: DataFrame | None
) -> DataFrame:
    # Slices are one horizon long, so only an event's first arrival in each can follow a longer gap.
    first_per_slice = first_row_per_group(
        rows.withColumn("_slice", window_start(feed.arrival, horizon)),
        [*feed.identity, "_slice"],
        feed.order,
        F.max(feed.arrival).alias("last_seen"),
    )
    preceding_slices = preceding_frame(
        Window.partitionBy(*feed.identity).orderBy("_slice")
    )
    gap_micros = elapsed_micros(F.max("last_seen").over(preceding_slices), feed.arrival)
    return (
        _union_with_state(first_per_slice, state)
        .withColumn(
            "_is_new",
            F.coalesce(gap_micros > to_micros(horizon), F.col("_slice").isNotNull()),
        )
        .filter("_is_new")
        .select(*rows.columns)
    )


def _assign_slice_sessions(
    sliced: DataFrame, feed: Feed, idle_timeout: timedelta, sessions: DataFrame | None
) -> DataFrame:
    """Return the session, last arrival, max event time and prior watermark per key and slice."""
    slices = sliced.groupBy(*feed.keys, "_slice").agg(
        F.min(feed.arrival).alias("first_seen"),
        F.max(feed.arrival).alias("last_seen"),
        F.max(feed.time).alias("latest_time"),
    )
    key_window = Window.partitionBy(*feed.keys).orderBy("_slice")
    gap_micros = elapsed_micros(
        F.max("last_seen").over(preceding_frame(key_window)), "first_seen"
    )
    new_session_start = F.when(gap_micros <= to_micros(idle_timeout), None).otherwise(
        F.col("first_seen")
    )
    session_window = preceding_frame(
        Window.partitionBy(*feed.keys, "spell_start").orderBy("_slice")
    )
    return (
        _union_with_state(slices, sessions)
        .withColumn("spell_start", new_session_start)
        .withColumn("spell_start", F.max("spell_start").over(key_window))
        .withColumn("mark", F.max("latest_time").over(session_window))
    )


def _get_latest_sessions(sessions: DataFrame, feed: Feed) -> DataFrame:
    """Return the latest session for each key, summarized as a single slice."""
    session = F.struct("first_seen", "latest_time")
    return (
        sessions.groupBy(*feed.keys)
        .agg(F.max(session).alias("spell"), F.max("last_seen").alias("last_seen"))
        .select(*feed.keys, "spell.*", "last_seen")
    )
