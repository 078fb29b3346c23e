"""Silence alerts for keys that have had no accepted events within a timeout."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidemark.feeds import Feed
from tidemark.functions.time import DAY, elapsed_micros, timestamp_literal, to_micros
from tidemark.operators.dedup import is_after_mark, distinct_arrivals, with_running_mark
from tidemark.operators.skew import first_row_per_group, lookup_join
from tidemark.sources.versioned import KeyedTable
from tidemark.sources.workspace import cached
from tidemark.streaming.runner import (
    DEFAULT_TRIGGER,
    Checkpoint,
    MicroBatch,
    start_stream,
)


def alerts_table(spark: SparkSession, path: str, feed: Feed) -> KeyedTable:
    """Return a table of one alert per key and ``silent_from``. ``resumed_at`` is null if open."""

    def merge_alert_updates(alerts: DataFrame) -> DataFrame:
        return alerts.groupBy(*feed.keys, "silent_from").agg(
            F.max("resumed_at").alias("resumed_at"), F.max("dropped").alias("dropped")
        )

    return KeyedTable(spark, path, merge_alert_updates)


def start_silence_alerts(
    stream: DataFrame,
    feed: Feed,
    alerts: KeyedTable,
    checkpoint: str,
    *,
    timeout: timedelta = DAY,
    trigger: str = DEFAULT_TRIGGER,
) -> StreamingQuery:
    """Open an alert when the strict rule accepts no rows for a key for longer than ``timeout``.

    Arrivals from any key advance the clock, so an offline sensor is reported without sending again.
    The key's next accepted row closes the alert. ``dropped`` counts its rows in between: zero means
    the sensor was offline, while a high count means its clock or watermark is wrong.
    """
    job_checkpoint = Checkpoint(stream.sparkSession, checkpoint)

    def get_latest_intervals(intervals: DataFrame) -> DataFrame:
        newest_first = [F.desc(name) for name in ("latest_time", "dropped", "reported")]
        return first_row_per_group(intervals, feed.keys, newest_first)

    def load_affected_state(batch: MicroBatch) -> DataFrame | None:
        """Load the open intervals for keys that appear in the batch or may have timed out."""
        state = job_checkpoint.state.read_if_exists()
        if state is None:
            return None
        is_overdue = F.isnull("reported") & (
            F.col("silent_from") < timestamp_literal(batch.now - timeout)
        )
        affected_keys = batch.keys().union(state.filter(is_overdue).select(*feed.keys))
        return get_latest_intervals(
            lookup_join(state, affected_keys, feed.keys, "left_semi")
        )

    def update_alerts(batch: MicroBatch) -> None:
        is_open = F.col("resumed_at").isNull()
        duration_us = elapsed_micros(
            "silent_from", F.coalesce("resumed_at", timestamp_literal(batch.now))
        )
        is_alert = (duration_us > to_micros(timeout)) | F.col("reported").isNotNull()
        has_changed = ~(is_open & F.col("reported").eqNullSafe(F.col("dropped")))
        with cached(
            _compute_silence_intervals(
                batch.rows, batch.feed, load_affected_state(batch)
            )
        ) as intervals:
            alerts.upsert(intervals.filter(is_alert & has_changed), batch.label)
            state = intervals.filter(is_open).withColumn(
                "reported", F.when(is_alert, F.col("dropped"))
            )
            job_checkpoint.state.merge(state, batch.label, get_latest_intervals)

    arrivals = stream.filter(feed.is_complete()).select(feed.timing)
    return start_stream(arrivals, feed, update_alerts, job_checkpoint, trigger)


def _compute_silence_intervals(
    df: DataFrame, feed: Feed, open_intervals: DataFrame | None
) -> DataFrame:
    """Return one row per interval between accepted rows, keyed by its watermark (``latest_time``).

    ``reported`` is the ``dropped`` count last written to the alerts table, or null if never written.
    """
    arrivals = distinct_arrivals(df, feed).withColumn("last_row", F.struct(*feed.order))
    if open_intervals is not None:
        # Duplicates of a row may be split across micro-batches.
        arrivals = arrivals.join(open_intervals, "last_row", "left_anti")

    # Each row belongs to its watermark's interval. An accepted row closes it and opens the next.
    is_accepted = is_after_mark(feed)
    arrival_time = F.col(feed.arrival)
    interval_marks = F.when(is_accepted, F.array("mark", feed.time)).otherwise(
        F.array("mark")
    )
    is_interval_start = F.col("latest_time") == F.col(feed.time)
    updates = (
        with_running_mark(arrivals, feed, open_intervals, raw=df)
        .withColumn("latest_time", F.explode(interval_marks))
        .select(
            *feed.keys,
            "latest_time",
            "last_row",
            F.when(is_accepted & is_interval_start, arrival_time).alias("silent_from"),
            F.when(is_accepted & ~is_interval_start, arrival_time).alias("resumed_at"),
            (~is_accepted).cast("bigint").alias("dropped"),
            F.lit(None).cast("bigint").alias("reported"),
        )
    )
    return (
        (updates if open_intervals is None else updates.unionByName(open_intervals))
        .filter(F.col("latest_time") > timestamp_literal(feed.floor))
        .groupBy(*feed.keys, "latest_time")
        .agg(
            F.sum("dropped").alias("dropped"),
            *(
                F.max(c).alias(c)
                for c in ("silent_from", "resumed_at", "reported", "last_row")
            ),
        )
    )
