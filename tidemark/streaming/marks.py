"""Non-expiring per-key watermarks, stored in a deduplication stream's checkpoint."""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.feeds import Feed
from tidemark.operators.dedup import Rule, dedup
from tidemark.operators.marks import merge_marks
from tidemark.operators.running import SLICE_COLUMN
from tidemark.operators.skew import lookup_join
from tidemark.sources.workspace import cached
from tidemark.streaming.runner import Checkpoint, MicroBatch

_AddLatestBatchFn = Callable[[DataFrame, Sequence[str]], DataFrame]


class StreamWatermarkTracker:
    """Applies a deduplication rule across successive micro-batches as if they were one table.

    The state has one row per key, with the key columns and ``latest_time``. Under the batched
    rule, event times in a key's latest arrival window are stored individually with their
    ``batch`` until the key appears in a later window. A window therefore yields the same events
    even if it spans multiple triggers, and regardless of how far other keys have advanced.

    Args:
        initial: Initial watermarks. Ignored if the checkpoint already contains watermarks.
    """

    def __init__(
        self,
        checkpoint: Checkpoint,
        feed: Feed,
        rule: Rule | str,
        initial: DataFrame | None = None,
    ) -> None:
        self._state = checkpoint.state
        self._rule = Rule(rule)
        if initial is not None and not self._state.exists():
            null_batch = F.lit(None).cast("timestamp")
            self._state.append(
                merge_marks(initial, feed).withColumn("batch", null_batch)
            )

    def saved(self, batch: MicroBatch) -> DataFrame | None:
        """Return the saved state for the micro-batch's keys, usually a small subset of all keys."""
        return batch.touching(self._state.read_if_exists())

    def accepted(self, batch: MicroBatch) -> DataFrame:
        """Return the micro-batch rows that pass the deduplication rule."""
        return dedup(batch.rows, batch.feed, self._rule, self.saved(batch))

    @contextmanager
    def advancing(self, batch: MicroBatch) -> Iterator[DataFrame]:
        """Yield the cached ``accepted`` rows for the caller to write, then save their watermarks.

        Dropped rows never advance a watermark, so keys with no accepted rows write no state.
        """
        if self._rule is Rule.BATCHED:
            # The rule populates this column, so Spark retains the accepted rows' partitioning.
            batch = replace(
                batch, rows=batch.rows.withColumn(SLICE_COLUMN, F.lit(None).cast("int"))
            )
        with cached(self.accepted(batch)) as accepted:
            yield accepted.drop(SLICE_COLUMN)
            self._save(replace(batch, rows=accepted), _with_latest_batch_in_partition)

    def advance(self, batch: MicroBatch, *, combined: bool = False) -> None:
        """Save the micro-batch's watermarks. Call this after all its output is written.

        Args:
            combined: Whether the rows are pre-aggregated by ``latest_per_window``, which avoids a
                join. Such rows produce the same watermarks, but lack the individual event times
                that ``accepted`` uses to detect duplicates.
        """
        self._save(
            batch, _with_latest_batch_in_partition if combined else _with_latest_batch
        )

    def _save(self, batch: MicroBatch, add_latest_batch: _AddLatestBatchFn) -> None:
        feed = batch.feed
        partition_cols = (
            [*feed.keys, SLICE_COLUMN]
            if SLICE_COLUMN in batch.rows.columns
            else feed.keys
        )
        event_times = batch.rows.filter(
            feed.is_complete() & feed.is_after_floor()
        ).select(
            *partition_cols,
            feed.batch_start().alias("batch"),
            F.col(feed.time).alias("latest_time"),
        )
        compact_state = partial(self._condensed, feed.keys, _with_latest_batch)
        compact_updates = partial(self._condensed, partition_cols, add_latest_batch)
        self._state.merge(event_times, batch.label, compact_state, compact_updates)

    def _condensed(
        self,
        keys: Sequence[str],
        add_latest_batch: _AddLatestBatchFn,
        event_times: DataFrame,
    ) -> DataFrame:
        """Keep distinct event times in open windows and reduce the rest to one maximum per key."""
        is_open = F.lit(False)
        if self._rule is Rule.BATCHED:
            event_times = add_latest_batch(event_times, keys)
            is_open = F.col("batch") == F.col("_newest")
        return (
            event_times.groupBy(
                *event_times.drop("batch", "latest_time", "_newest").columns,
                F.when(is_open, F.col("batch")).alias("batch"),
                F.when(is_open, F.col("latest_time")).alias("open_time"),
            )
            .agg(F.max("latest_time").alias("latest_time"))
            .select(*keys, "batch", "latest_time")
        )


def latest_per_window(batch: MicroBatch) -> DataFrame:
    """Return the maximum event time per key and arrival window, partitioned by key."""
    feed = batch.feed
    return (
        batch.rows.filter(feed.is_complete())
        .groupBy(*feed.keys, feed.batch_start().alias(feed.arrival))
        .agg(F.max(feed.time).alias(feed.time))
        .repartition(*feed.keys)
    )


def _with_latest_batch(event_times: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add each key's latest batch across all its slices as ``_newest``."""
    latest_batches = event_times.groupBy(*keys).agg(F.max("batch").alias("_newest"))
    return lookup_join(event_times.drop(SLICE_COLUMN), latest_batches, keys)


def _with_latest_batch_in_partition(
    event_times: DataFrame, part: Sequence[str]
) -> DataFrame:
    """Add the latest batch per ``part`` (key, or key and slice) as ``_newest``.

    The rows are already partitioned by these columns, so no shuffle is needed. A hot key keeps one
    window open per slice until the state is merged; the individually stored event times filter
    out the same rows as their maximum would.
    """
    return event_times.withColumn(
        "_newest", F.max("batch").over(Window.partitionBy(*part))
    )


def read_checkpoint_watermarks(
    spark: SparkSession, checkpoint: str, feed: Feed
) -> DataFrame:
    """Read one watermark per key from a job's checkpoint without modifying it."""
    return merge_marks(Checkpoint(spark, checkpoint).state.read(), feed)
