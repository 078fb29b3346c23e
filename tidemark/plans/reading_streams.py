"""Streaming jobs on typed rows, run to completion over the stored tables."""

from collections.abc import Callable, Iterable, Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidemark.feeds import FRAMES, MEASUREMENTS, READING_COLUMNS, READINGS, Feed
from tidemark.functions.time import timestamp_literal
from tidemark.jobs.backfill import backfill_then_stream
from tidemark.sources.outputs import marks_table, quarantine_table
from tidemark.sources.tables import SCHEMAS, read_table, stream_files, table_path
from tidemark.sources.versioned import VersionedTable
from tidemark.sources.workspace import new_work_path
from tidemark.streaming.alerts import alerts_table, start_silence_alerts
from tidemark.streaming.dedup import start_table_dedup
from tidemark.streaming.exact import start_exact_dedup, start_routing
from tidemark.streaming.expiry import start_expiring_dedup, start_horizon_dedup
from tidemark.streaming.live_tables import (
    HourlyAggregates,
    start_high_water_marks,
    start_hourly_figures,
)
from tidemark.streaming.reorder import start_reordering_dedup
from tidemark.streaming.replay import (
    get_quantile_boundaries,
    stage_micro_batches,
    stage_chunks,
    get_middle_batch_start,
    estimate_micro_batch_count,
)
from tidemark.streaming.runner import AVAILABLE_NOW


def _run_to_completion(
    start: Callable[..., StreamingQuery], streams: Iterable[DataFrame], *args, **kwargs
) -> None:
    """Run a query to completion on each stream in turn, sharing one new checkpoint."""
    checkpoint = None
    for stream in streams:
        checkpoint = checkpoint or new_work_path(stream.sparkSession, "checkpoint")
        start(
            stream, *args, checkpoint, trigger=AVAILABLE_NOW, **kwargs
        ).awaitTermination()


def _iter_step_streams(
    spark: SparkSession, data_dir: str, name: str, feed: Feed
) -> Iterator[DataFrame]:
    for path in stage_micro_batches(spark, data_dir, name, feed):
        yield stream_files(spark, path, SCHEMAS[name])


def _stream_readings(spark: SparkSession, data_dir: str) -> Iterator[DataFrame]:
    return _iter_step_streams(spark, data_dir, "sensor_readings", READINGS)


def _create_output_table(spark: SparkSession) -> VersionedTable:
    return VersionedTable(spark, new_work_path(spark, "accepted"))


def stream_dedup_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate by sensor and event time, regardless of how late duplicates arrive."""
    output = _create_output_table(spark)
    _run_to_completion(
        start_exact_dedup, _stream_readings(spark, data_dir), READINGS, output
    )
    return output.read().select(*READING_COLUMNS)


def stream_dedup_within_horizon(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate by sensor and event time, expiring each pair an hour after it was last seen."""
    output = _create_output_table(spark)
    _run_to_completion(
        start_horizon_dedup, _stream_readings(spark, data_dir), READINGS, output
    )
    return output.read().select(*READING_COLUMNS)


def stream_dedup_expiring_marks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply strict deduplication, expiring the state of sensors idle for more than a day."""
    output = _create_output_table(spark)
    _run_to_completion(
        start_expiring_dedup, _stream_readings(spark, data_dir), READINGS, output
    )
    return output.read().select(*READING_COLUMNS, "spell_start")


def stream_dedup_reordered(spark: SparkSession, data_dir: str) -> DataFrame:
    """Buffer readings for ten seconds of event time, then emit them deduplicated and in order."""
    output = _create_output_table(spark)
    _run_to_completion(
        start_reordering_dedup, _stream_readings(spark, data_dir), READINGS, output
    )
    return output.read().select(*READING_COLUMNS, "seq_no")


def stream_dedup_frames(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the main job's deduplication to probe frames (composite key, nested payload)."""
    output = _create_output_table(spark)
    _run_to_completion(
        start_table_dedup,
        _iter_step_streams(spark, data_dir, "probe_frames", FRAMES),
        FRAMES,
        output,
    )
    return output.read()


def stream_dedup_future_guard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return accepted readings and quarantined future-dated readings, labelled by status.

    Quarantined readings do not advance the high-water marks.
    """
    output = _create_output_table(spark)
    quarantine = quarantine_table(spark, new_work_path(spark, "future"), READINGS)
    _run_to_completion(
        start_table_dedup,
        _stream_readings(spark, data_dir),
        READINGS,
        output,
        future_quarantine=quarantine,
    )
    return (
        output.read()
        .withColumn("status", F.lit("accepted"))
        .unionByName(quarantine.read().withColumn("status", F.lit("future")))
        .select(*READING_COLUMNS, "status")
    )


def stream_route_dropped(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every reading with its ``verdict``, as the union of the main and side outputs."""
    accepted = _create_output_table(spark)
    dropped = quarantine_table(spark, new_work_path(spark, "dropped"), READINGS)
    _run_to_completion(
        start_routing, _stream_readings(spark, data_dir), READINGS, accepted, dropped
    )
    all_readings = accepted.read().unionByName(dropped.read())
    return all_readings.select(
        "reading_id", "sensor_id", "event_time", "mark", "verdict"
    )


def stream_high_water_marks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain a table of each sensor's latest event time."""
    marks = marks_table(spark, new_work_path(spark, "marks"), READINGS)
    _run_to_completion(
        start_high_water_marks, _stream_readings(spark, data_dir), READINGS, marks
    )
    return marks.read()


def stream_hourly_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain hourly aggregates per sensor, excluding duplicate and late readings."""
    aggregates = HourlyAggregates(
        spark, new_work_path(spark, "hourly"), READINGS, MEASUREMENTS
    )
    _run_to_completion(
        start_hourly_figures, _stream_readings(spark, data_dir), aggregates
    )
    return aggregates.read().drop("min_humidity", "max_humidity")


def stream_silence_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain a table of periods in which a sensor had no accepted readings for over a day."""
    alerts = alerts_table(spark, new_work_path(spark, "alerts"), READINGS)
    _run_to_completion(
        start_silence_alerts, _stream_readings(spark, data_dir), READINGS, alerts
    )
    return alerts.read()


def backfill_stream_handover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the first half of the readings in a batch backfill, then stream the rest."""
    readings = read_table(spark, data_dir, "sensor_readings")
    is_history = F.col(READINGS.arrival) < timestamp_literal(
        get_middle_batch_start(readings, READINGS)
    )
    history = readings.filter(is_history)
    live = readings.filter(~is_history)
    num_batches = estimate_micro_batch_count(
        spark, table_path(data_dir, "sensor_readings")
    )
    output = _create_output_table(spark)
    checkpoint = new_work_path(spark, "checkpoint")
    marks = marks_table(spark, new_work_path(spark, "marks"), READINGS)
    for input_dir in stage_chunks(
        live, READINGS, get_quantile_boundaries(live, READINGS, num_batches)
    ):
        stream = stream_files(spark, input_dir, SCHEMAS["sensor_readings"])
        backfill_then_stream(
            history, stream, READINGS, output, marks, checkpoint, trigger=AVAILABLE_NOW
        ).awaitTermination()
    return output.read().select(*READING_COLUMNS, "phase")
