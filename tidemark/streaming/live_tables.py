"""Keyed tables updated from a stream: high-water marks, latest values and hourly aggregates."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidemark.feeds import Feed
from tidemark.functions.numbers import finite_or_null
from tidemark.functions.time import HOUR, window_start
from tidemark.operators.codec import SENSOR_PAYLOAD, Payload
from tidemark.operators.dedup import Rule
from tidemark.operators.marks import high_water_marks
from tidemark.operators.skew import first_row_per_group
from tidemark.sources.topics import Source
from tidemark.sources.versioned import KeyedTable
from tidemark.streaming.dedup import start_decoding
from tidemark.streaming.marks import StreamWatermarkTracker
from tidemark.streaming.runner import (
    DEFAULT_TRIGGER,
    Checkpoint,
    MicroBatch,
    checkpointed_writer,
    start_stream,
)


def start_high_water_marks(
    stream: DataFrame,
    feed: Feed,
    marks: KeyedTable,
    checkpoint: str,
    *,
    trigger: str = DEFAULT_TRIGGER,
) -> StreamingQuery:
    """Upsert each key's latest event time into a ``marks_table``, regardless of arrival order.

    The table is the only state, and the upsert is idempotent.
    """
    writer = checkpointed_writer(
        stream, Checkpoint(stream.sparkSession, checkpoint), trigger
    )
    return writer.foreachBatch(
        lambda batch_df, _: marks.upsert(high_water_marks(batch_df, feed))
    ).start()


def latest_values_table(spark: SparkSession, path: str, feed: Feed) -> KeyedTable:
    """Return a table of each key's latest row by event time, breaking ties by first arrival."""
    newest_first = [-F.unix_micros(feed.time), *feed.order]
    return KeyedTable(
        spark, path, lambda rows: first_row_per_group(rows, feed.keys, newest_first)
    )


def start_latest_values(
    source: Source,
    latest: KeyedTable,
    quarantine: KeyedTable,
    checkpoint: str,
    *,
    trigger: str = DEFAULT_TRIGGER,
    payload: Payload = SENSOR_PAYLOAD,
) -> StreamingQuery:
    """Upsert a topic's valid messages into a ``latest_values_table``."""

    def upsert_batch(batch: MicroBatch) -> None:
        latest.upsert(batch.rows.filter(batch.feed.is_after_floor()), batch.label)

    job_checkpoint = Checkpoint(source.spark, checkpoint)
    return start_decoding(
        source.stream(), payload, quarantine, upsert_batch, job_checkpoint, trigger
    )


class HourlyAggregates:
    """A table of measurement counts, averages, minimums and maximums per key and event-time hour.

    It stores sums and counts, so any hour can be updated incrementally without a watermark.
    """

    def __init__(
        self, spark: SparkSession, path: str, feed: Feed, measurements: Sequence[str]
    ) -> None:
        self.feed = feed
        self._measurements = measurements
        self._hour = [*feed.keys, "hour_start"]
        self._table = KeyedTable(spark, path, self._add_up)

    def add(self, rows: DataFrame, label: str) -> None:
        """Merge rows into the aggregates, unless this label has already been committed."""
        partial_aggs = {
            "hour_start": window_start(self.feed.time, HOUR),
            "readings": F.lit(1),
        }
        for name in self._measurements:
            partial_aggs |= dict.fromkeys(
                (f"sum_{name}", f"min_{name}", f"max_{name}"), finite_or_null(name)
            )
            partial_aggs[f"count_{name}"] = (
                finite_or_null(name).isNotNull().cast("bigint")
            )
        self._table.upsert(
            rows.withColumns(partial_aggs).select(*self.feed.keys, *partial_aggs), label
        )

    def read(self) -> DataFrame:
        """Return ``readings`` and each measurement's ``avg_``, ``min_`` and ``max_`` columns.

        The measurement statistics include only finite values.
        """
        metric_cols = []
        for name in self._measurements:
            average = F.try_divide(f"sum_{name}", f"count_{name}").alias(f"avg_{name}")
            metric_cols += [average, f"min_{name}", f"max_{name}"]
        return self._table.read().select(*self._hour, "readings", *metric_cols)

    def _add_up(self, partial_aggs: DataFrame) -> DataFrame:
        merge_fns = {"sum": F.sum, "count": F.sum, "min": F.min, "max": F.max}
        return partial_aggs.groupBy(*self._hour).agg(
            F.sum("readings").alias("readings"),
            *(
                merge_fn(f"{stat}_{name}").alias(f"{stat}_{name}")
                for name in self._measurements
                for stat, merge_fn in merge_fns.items()
            ),
        )


def start_hourly_figures(
    stream: DataFrame,
    aggregates: HourlyAggregates,
    checkpoint: str,
    *,
    trigger: str = DEFAULT_TRIGGER,
) -> StreamingQuery:
    """Update the hourly aggregates, applying the strict rule so duplicates don't bias them."""
    job_checkpoint = Checkpoint(stream.sparkSession, checkpoint)
    tracker = StreamWatermarkTracker(job_checkpoint, aggregates.feed, Rule.STRICT)

    def aggregate_batch(batch: MicroBatch) -> None:
        aggregates.add(tracker.accepted(batch), batch.label)
        tracker.advance(batch)

    return start_stream(
        stream, aggregates.feed, aggregate_batch, job_checkpoint, trigger
    )
