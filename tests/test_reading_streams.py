"""Tests that typed-row streams match batch results across micro-batches, restarts and failures."""

from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from tests.support import (
    EPOCH_OFFSET_SECONDS,
    assert_same,
    at,
    column,
    failing_write,
    split_into_batches,
    write_input_file,
    losing_cached_data,
    readings,
    run_sql,
    shuffles_of_writes,
    collect_tuples,
)
from tidemark import Rule
from tidemark.feeds import FRAMES, MEASUREMENTS, READING_COLUMNS, READINGS
from tidemark.plans import reading_streams_sql as sql
from tidemark.plans import readings_sql
from tidemark.sources.outputs import marks_table, quarantine_table
from tidemark.sources.tables import SCHEMAS, read_table, stream_files
from tidemark.sources.versioned import VersionedTable
from tidemark.sources.workspace import session_settings
from tidemark.streaming.alerts import alerts_table, start_silence_alerts
from tidemark.streaming.dedup import start_table_dedup
from tidemark.streaming.exact import start_exact_dedup, start_routing
from tidemark.streaming.expiry import start_expiring_dedup, start_horizon_dedup
from tidemark.streaming.live_tables import (
    HourlyAggregates,
    start_high_water_marks,
    start_hourly_figures,
)
from tidemark.streaming.marks import read_checkpoint_watermarks
from tidemark.streaming.reorder import read_buffered_events, start_reordering_dedup
from tidemark.streaming.runner import AVAILABLE_NOW, Checkpoint

DAY = 86400


class ReadingStreamHarness:
    """Test harness that runs a job with an input directory, checkpoint and output table."""

    def __init__(self, spark, folder, tables, name="sensor_readings", feed=READINGS):
        self.spark = spark
        self.folder = folder
        self.tables = tables
        self.name, self.feed = name, feed
        self.inbox = f"{folder}/inbox"
        self.checkpoint = f"{folder}/checkpoint"
        self.output = VersionedTable(spark, f"{folder}/output")

    def run(self, start, *args, **options):
        stream_df = stream_files(
            self.spark, self.inbox, SCHEMAS[self.name], maxFilesPerTrigger="1"
        )
        query = start(
            stream_df, *args, self.checkpoint, trigger=AVAILABLE_NOW, **options
        )
        query.awaitTermination()

    def send(self, *rows):
        write_input_file(readings(self.spark, *rows), self.inbox)

    def replay(self, start, *args, fail_at="state", **options):
        """Replay the table in four micro-batches, with restarts and one injected write failure."""
        source_df = read_table(self.spark, self.tables, self.name)
        first_batch_df, *remaining_batches = split_into_batches(
            source_df, self.feed.order, 4
        )
        write_input_file(first_batch_df, self.inbox)
        self.run(start, *args, **options)
        for batch_df in remaining_batches:
            write_input_file(batch_df, self.inbox)
        with failing_write(fail_at):
            self.run(start, *args, **options)
        self.run(start, *args, **options)

    def expect(self, actual_df, statement):
        expected = run_sql(statement, self.tables)
        assert_same(actual_df.select(expected.column_names), expected)

    def state(self):
        return Checkpoint(self.spark, self.checkpoint).state.read()


@pytest.fixture
def rig(spark, tmp_path, awkward_dir):
    return ReadingStreamHarness(spark, tmp_path, awkward_dir)


@pytest.mark.parametrize(
    "rule, statement",
    [
        (Rule.BATCHED, readings_sql.DEDUP_BATCHED),
        (Rule.STRICT, readings_sql.DEDUP_STRICT),
    ],
    ids=["batched", "strict"],
)
def test_watermark_dedup_matches_reference_sql(spark, rig, rule, statement):
    rig.replay(start_table_dedup, READINGS, rig.output, rule=rule)
    rig.expect(
        rig.output.read().withColumn("batch_start", READINGS.batch_start()), statement
    )
    rig.expect(
        read_checkpoint_watermarks(spark, rig.checkpoint, READINGS),
        readings_sql.HIGH_WATER_MARKS,
    )


@pytest.mark.parametrize(
    "rule, kept", [(Rule.BATCHED, [1, 3]), (Rule.STRICT, [1]), (Rule.PER_RUN, [1])]
)
def test_deduplicates_window_split_across_triggers(rig, rule, kept):
    rig.send((1, 1, 50, 10))
    rig.send((2, 1, 50, 20), (3, 1, 40, 30))
    rig.send((4, 1, 40, 40), (5, 1, 45, 120))
    rig.run(start_table_dedup, READINGS, rig.output, rule=rule)
    assert column(rig.output.read(), "reading_id") == kept


def test_lagging_source_does_not_produce_duplicates(rig):
    rig.send((1, 1, 50, 10), (2, 1, 60, 500))
    rig.send((3, 1, 50, 5), (4, 1, 60, 200), (5, 2, 1, 5))
    rig.run(start_table_dedup, READINGS, rig.output)
    assert column(rig.output.read(), "reading_id") == [1, 2, 5]


def test_window_stays_open_when_another_sensor_advances(rig):
    rig.send((1, 1, 50, 10), (2, 2, 1, 130))
    rig.send((3, 1, 40, 20))
    rig.run(start_table_dedup, READINGS, rig.output)
    assert column(rig.output.read(), "reading_id") == [1, 2, 3]


@pytest.mark.parametrize(
    "start, settings, statement",
    [
        (start_table_dedup, {}, readings_sql.DEDUP_BATCHED),
        (start_horizon_dedup, {"lag": timedelta(30)}, sql.STREAM_DEDUP_WITHIN_HORIZON),
        (start_expiring_dedup, {"lag": timedelta(30)}, sql.STREAM_DEDUP_EXPIRING_MARKS),
    ],
    ids=["batched", "horizon", "expiring"],
)
def test_lagging_partition_causes_no_data_loss(spark, rig, start, settings, statement):
    source_df = read_table(spark, rig.tables, rig.name)
    is_ahead = F.col("sensor_id") % 2 == 0
    lagging_df = source_df.limit(0)
    for batch_df in split_into_batches(source_df, READINGS.order, 3):
        write_input_file(batch_df.filter(is_ahead).union(lagging_df), rig.inbox)
        lagging_df = batch_df.filter(~is_ahead)
    write_input_file(lagging_df, rig.inbox)
    rig.run(start, READINGS, rig.output, **settings)
    rig.expect(
        rig.output.read().withColumn("batch_start", READINGS.batch_start()), statement
    )


@pytest.mark.parametrize(
    "start",
    [
        start_horizon_dedup,
        start_expiring_dedup,
        start_reordering_dedup,
        start_silence_alerts,
    ],
)
def test_writes_state_only_for_keys_in_batch(spark, rig, start):
    alerts = alerts_table(spark, f"{rig.folder}/alerts", READINGS)
    rig.send(*((n, n, 50, 0) for n in range(5)))
    rig.send((9, 3, 60, 1))
    rig.run(start, READINGS, alerts if start is start_silence_alerts else rig.output)
    state = Checkpoint(spark, rig.checkpoint).state
    assert set(column(state.read(state.folders()[-1:]), "sensor_id")) == {3}
    assert set(column(state.read(), "sensor_id")) == set(range(5))


@pytest.mark.parametrize("rule", Rule)
def test_writes_no_state_for_sensor_with_all_rows_dropped(spark, rig, rule):
    rig.send((1, 1, 50, 0), (2, 2, 50, 0))
    rig.send((3, 1, 50, 130), (4, 1, 40, 130), (5, 2, 60, 130))
    rig.run(start_table_dedup, READINGS, rig.output, rule=rule)
    state = Checkpoint(spark, rig.checkpoint).state
    assert column(state.read(state.folders()[-1:]), "sensor_id") == [2]


def test_window_stays_open_for_sensor_spanning_partitions(spark, rig):
    rig.send(*((n, 1, 2 * n, n) for n in range(1, 400)))
    rig.send(
        (400, 1, 730, 400), (401, 1, 731, 400), (402, 1, 717, 400), (403, 1, 797, 480)
    )
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        rig.run(start_table_dedup, READINGS, rig.output)
    assert column(rig.output.read(), "reading_id") == [*range(1, 400), 401]


def test_state_compacts_to_one_watermark_per_sensor_plus_open_window(rig):
    for n in range(9):
        rig.send(*((10 * n + k, k % 2, 120 * n + k, 120 * n + k) for k in range(4)))
    rig.run(start_table_dedup, READINGS, rig.output)
    assert rig.output.read().count() == 36
    assert rig.state().count() == 2 + 4


def test_frame_dedup_matches_reference_sql(spark, tmp_path, awkward_dir):
    harness = ReadingStreamHarness(spark, tmp_path, awkward_dir, "probe_frames", FRAMES)
    harness.replay(start_table_dedup, FRAMES, harness.output, fail_at="output")
    harness.expect(harness.output.read(), sql.STREAM_DEDUP_FRAMES)


def test_quarantines_future_dated_readings(spark, rig):
    future_table = quarantine_table(spark, f"{rig.folder}/future", READINGS)
    rig.replay(start_table_dedup, READINGS, rig.output, future_quarantine=future_table)
    for status, df in (
        ("accepted", rig.output.read()),
        ("future", future_table.read()),
    ):
        statement = (
            f"SELECT * FROM ({sql.STREAM_DEDUP_FUTURE_GUARD}) WHERE status = '{status}'"
        )
        rig.expect(
            df.select(*READING_COLUMNS, F.lit(status).alias("status")), statement
        )


def test_exact_dedup_matches_reference_sql(rig):
    rig.replay(start_exact_dedup, READINGS, rig.output, fail_at="output")
    rig.expect(rig.output.read(), sql.STREAM_DEDUP_EXACT)


def test_exact_dedup_handles_out_of_order_input(rig):
    rig.send((9, 1, 5, 900))
    rig.send((1, 1, 5, 0), (2, 1, 4, 0))
    rig.run(start_exact_dedup, READINGS, rig.output)
    assert column(rig.output.read(), "reading_id") == [2, 9]


def test_routing_separates_accepted_and_dropped_rows(spark, rig):
    dropped_table = quarantine_table(spark, f"{rig.folder}/dropped", READINGS)
    rig.replay(start_routing, READINGS, rig.output, dropped_table, fail_at="dropped")
    rig.expect(rig.output.read().union(dropped_table.read()), sql.STREAM_ROUTE_DROPPED)
    assert set(column(rig.output.read(), "verdict")) == {"accepted"}
    assert "accepted" not in column(dropped_table.read(), "verdict")


def test_routing_is_consistent_when_batch_is_recomputed(spark, rig):
    dropped_table = quarantine_table(spark, f"{rig.folder}/dropped", READINGS)
    rig.send((1, 1, 50, 0), (2, 1, 50, 1))
    rig.send((3, 1, 50, 200), (4, 1, 40, 200), (5, 1, 60, 200))
    with losing_cached_data():
        rig.run(start_routing, READINGS, rig.output, dropped_table)
    assert column(rig.output.read(), "reading_id") == [1, 5]
    drop_reasons = collect_tuples(dropped_table.read(), "reading_id", "verdict")
    assert drop_reasons == [(2, "duplicate"), (3, "duplicate"), (4, "late")]


def test_routing_saves_watermarks_without_extra_shuffle(spark, rig):
    dropped_table = quarantine_table(spark, f"{rig.folder}/dropped", READINGS)
    rig.send((1, 1, 50, 0), (2, 1, 60, 1), (3, 1, 70, 200), (4, 2, 10, 200))
    with shuffles_of_writes("state") as shuffle_counts:
        rig.run(start_routing, READINGS, rig.output, dropped_table)
    assert shuffle_counts == [0]
    assert collect_tuples(rig.state()) == [
        (1, None, at(60)),
        (1, at(120), at(70)),
        (2, at(120), at(10)),
    ]


def test_routing_handles_nulls_duplicates_late_rows_and_empty_batch(spark, rig):
    dropped_table = quarantine_table(spark, f"{rig.folder}/dropped", READINGS)
    duplicate_rows = 2 * [(1, 1, 50, 0), (2, None, 50, 0)]
    rig.send(*duplicate_rows, (3, 1, None, 1), (4, 2, EPOCH_OFFSET_SECONDS, 1))
    rig.send()
    rig.send(*duplicate_rows, (5, 1, 50, 200), (6, 1, 60, 200))
    rig.send((7, 1, 40, 2))
    rig.run(start_routing, READINGS, rig.output, dropped_table)
    assert collect_tuples(
        rig.output.read().union(dropped_table.read()), "reading_id", "mark", "verdict"
    ) == [
        (1, at(EPOCH_OFFSET_SECONDS), "accepted"),
        (2, None, "invalid"),
        (3, None, "invalid"),
        (4, at(EPOCH_OFFSET_SECONDS), "unset_clock"),
        (5, at(50), "duplicate"),
        (6, at(50), "accepted"),
        (7, at(50), "late"),
    ]


def test_horizon_dedup_matches_reference_sql(rig):
    rig.replay(start_horizon_dedup, READINGS, rig.output)
    rig.expect(rig.output.read(), sql.STREAM_DEDUP_WITHIN_HORIZON)


def test_horizon_dedup_evicts_event_one_hour_after_last_seen(rig):
    rig.send((1, 1, 5, 0), (2, 1, 6, 0), (3, 1, 6, 1), (4, 2, 7, 3601))
    rig.run(start_horizon_dedup, READINGS, rig.output)
    assert column(rig.state(), "event_time") == [at(6), at(7)]
    rig.send((5, 1, 5, 3601), (6, 1, 6, 3601))
    rig.run(start_horizon_dedup, READINGS, rig.output)
    assert column(rig.output.read(), "reading_id") == [1, 2, 4, 5]


def test_expiring_dedup_matches_reference_sql(rig):
    rig.replay(start_expiring_dedup, READINGS, rig.output)
    rig.expect(rig.output.read(), sql.STREAM_DEDUP_EXPIRING_MARKS)


def test_sensor_state_expires_only_after_more_than_one_day(rig):
    rig.send((1, 1, 50, 0), (2, 2, 50, 1), (3, 3, 50, DAY + 1))
    rig.run(start_expiring_dedup, READINGS, rig.output)
    assert column(rig.state(), "sensor_id") == [2, 3]
    rig.send((4, 1, 40, DAY + 1), (5, 2, 40, DAY + 1))
    rig.run(start_expiring_dedup, READINGS, rig.output)
    assert column(rig.output.read(), "reading_id") == [1, 2, 3, 4]


def test_reordering_dedup_matches_reference_sql(rig):
    rig.replay(start_reordering_dedup, READINGS, rig.output)
    rig.expect(rig.output.read(), sql.STREAM_DEDUP_REORDERED)


def test_buffered_readings_survive_restart(rig):
    rig.send((1, 1, 20, 0), (2, 1, 10, 1), (3, 1, 9, 2))
    rig.run(start_reordering_dedup, READINGS, rig.output)
    assert rig.output.read().isEmpty()
    rig.send((4, 1, 15, 3), (5, 1, 30, 4))
    rig.run(start_reordering_dedup, READINGS, rig.output)
    assert collect_tuples(rig.output.read(), "seq_no", "reading_id") == [(1, 2), (2, 4)]
    assert column(
        read_buffered_events(rig.spark, rig.checkpoint, READINGS), "reading_id"
    ) == [1, 5]


def test_high_water_marks_match_reference_sql(spark, rig):
    watermarks = marks_table(spark, f"{rig.folder}/marks", READINGS)
    rig.replay(start_high_water_marks, READINGS, watermarks, fail_at="marks")
    rig.expect(watermarks.read(), sql.STREAM_HIGH_WATER_MARKS)


def test_hourly_aggregates_match_reference_sql(spark, rig):
    aggregates = HourlyAggregates(spark, f"{rig.folder}/hourly", READINGS, MEASUREMENTS)
    rig.replay(start_hourly_figures, aggregates)
    rig.expect(aggregates.read(), sql.STREAM_HOURLY_AVERAGES)


def test_silence_alerts_match_reference_sql(spark, rig):
    alerts = alerts_table(spark, f"{rig.folder}/alerts", READINGS)
    rig.replay(start_silence_alerts, READINGS, alerts)
    rig.expect(alerts.read(), sql.STREAM_SILENCE_ALERTS)


def test_alert_opens_for_inactive_sensor_and_closes_on_accepted_reading(spark, rig):
    alerts = alerts_table(spark, f"{rig.folder}/alerts", READINGS)

    def send_and_collect_alerts(*rows):
        rig.send(*rows)
        rig.run(start_silence_alerts, READINGS, alerts)
        return collect_tuples(alerts.read())

    assert send_and_collect_alerts((1, 1, 50, 0), (2, 2, 1, DAY)) == []
    assert send_and_collect_alerts((3, 2, 2, DAY + 1)) == [(1, at(0), None, 0)]
    assert send_and_collect_alerts((4, 1, 50, DAY + 2)) == [(1, at(0), None, 1)]
    assert send_and_collect_alerts((5, 1, 51, DAY + 3)) == [(1, at(0), at(DAY + 3), 1)]
