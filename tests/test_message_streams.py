"""Tests for topic-to-topic streaming jobs across micro-batches, restarts and failures."""

import json
import time
from unittest.mock import patch

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType

from tests.support import (
    assert_same,
    at,
    column,
    data_dir,
    failing_write,
    split_into_batches,
    write_input_file,
    losing_cached_data,
    messages,
    payload,
    run_sql,
    shuffles_of_writes,
    collect_tuples,
)
from tidemark import SENSOR_PAYLOAD
from tidemark.analysis.audits import find_order_violations
from tidemark.functions.time import MINUTE
from tidemark.jobs.history import recover_marks
from tidemark.operators import codec
from tidemark.plans import message_streams
from tidemark.plans import message_streams_sql as sql
from tidemark.plans.messages_sql import QUARANTINE_INVALID_MESSAGES
from tidemark.sources.files import Location
from tidemark.sources.outputs import quarantine_table
from tidemark.sources.tables import read_table, table_path
from tidemark.sources.topics import FolderTopic, StoredTopic
from tidemark.sources.versioned import VersionedTable
from tidemark.sources.workspace import session_settings
from tidemark.streaming.dedup import start_dedup_job
from tidemark.streaming.exact import start_loading_once
from tidemark.streaming.live_tables import latest_values_table, start_latest_values
from tidemark.streaming.marks import read_checkpoint_watermarks
from tidemark.streaming.replay import STEP_BYTES_SETTING, Backlog
from tidemark.streaming.runner import AVAILABLE_NOW, Checkpoint
from tidemark.streaming.transport import read_archive, start_archiving, start_test_load

FEED = SENSOR_PAYLOAD.feed


class MessageStreamHarness:
    """Test harness with a source topic, sink, quarantine table and checkpoint for a job."""

    def __init__(self, spark, folder, tables):
        self.spark = spark
        self.folder = folder
        self.tables = tables
        self.source = StoredTopic(spark, f"{folder}/inbox")
        self.sink = FolderTopic(spark, f"{folder}/sink")
        self.quarantine = quarantine_table(spark, f"{folder}/quarantine", FEED)
        self.checkpoint = f"{folder}/checkpoint"

    def send(self, *rows):
        write_input_file(messages(self.spark, *rows), self.source.path)

    def run(self, start=start_dedup_job, output=None, **options):
        job_args = (output or self.sink, self.quarantine, self.checkpoint)
        query = start(self.source, *job_args, trigger=AVAILABLE_NOW, **options)
        query.awaitTermination()
        return query

    def replay(self, topic, failing_tables, *run_args):
        """Replay a topic in batches, injecting a write failure and restarting in each batch."""
        batches = split_into_batches(
            read_table(self.spark, self.tables, topic), FEED.order, len(failing_tables)
        )
        for batch_df, table_name in zip(batches, failing_tables):
            write_input_file(batch_df, self.source.path)
            with failing_write(table_name):
                self.run(*run_args)
            self.run(*run_args)

    def published(self):
        decoded_df = codec.decode(self.sink.read(), SENSOR_PAYLOAD, keep=["msg_key"])
        return decoded_df.withColumn("msg_key", F.col("msg_key").cast("string"))

    def expect(self, actual_df, statement):
        expected = run_sql(statement, self.tables)
        assert_same(actual_df.select(expected.column_names), expected)


@pytest.fixture
def rig(spark, tmp_path, awkward_dir):
    return MessageStreamHarness(spark, tmp_path, awkward_dir)


def test_dedup_job_is_exactly_once_across_write_failures(spark, rig):
    rig.replay("sensor_messages", ["state", "quarantine", "sink", "state"])
    rig.expect(rig.published(), sql.DEDUP_STREAM_JOB)
    rig.expect(rig.quarantine.read(), QUARANTINE_INVALID_MESSAGES)
    rig.expect(
        read_checkpoint_watermarks(spark, rig.checkpoint, FEED), sql.EXPORT_STREAM_STATE
    )


def test_dedup_job_recovers_from_cache_loss(spark, rig):
    rig.source = StoredTopic(spark, table_path(rig.tables, "sensor_messages"))
    with losing_cached_data():
        rig.run()
    rig.expect(rig.published(), sql.DEDUP_STREAM_JOB)
    rig.expect(rig.quarantine.read(), QUARANTINE_INVALID_MESSAGES)
    rig.expect(
        read_checkpoint_watermarks(spark, rig.checkpoint, FEED), sql.EXPORT_STREAM_STATE
    )


def test_restart_after_state_export_reads_only_new_input(spark, rig):
    rig.send((1, 0, payload(1, 10)), (2, 1, payload(2, 10)))
    rig.run()
    assert collect_tuples(read_checkpoint_watermarks(spark, rig.checkpoint, FEED)) == [
        (1, at(10)),
        (2, at(10)),
    ]
    rig.send((3, 200, payload(1, 9)))
    assert [progress.numInputRows for progress in rig.run().recentProgress] == [1]
    assert rig.published().count() == 2


def test_hot_key_watermarks_are_saved_without_extra_shuffle(spark, rig):
    with shuffles_of_writes("state") as shuffle_counts:
        for offsets in (range(60), range(60, 120)):
            rig.send(*((n, 7 * n, payload(1, n)) for n in offsets))
            rig.run()
    assert shuffle_counts == [0, 0]
    assert collect_tuples(read_checkpoint_watermarks(spark, rig.checkpoint, FEED)) == [
        (1, at(119))
    ]


def test_hot_key_resumes_mid_window_with_duplicates_nulls_and_empty_batch(spark, rig):
    # The malformed messages are synthetic test data.
    malformed_rows = [(100, 0, None), (101, 0, '{"sensor_id":null}')]
    rig.send(
        *2 * [*malformed_rows, *((n, 3 * n, payload(1, 2 * n)) for n in range(60))]
    )
    rig.run()
    rig.send()
    rig.run()
    rig.send(*((200 + n, 200, payload(1, n)) for n in range(120)))
    with patch("tidemark.sources.versioned._MOST_MERGED_FOLDERS", 2):
        rig.run()
    assert column(rig.published(), "event_time") == [
        *map(at, [*range(0, 80, 2), *range(79, 120)])
    ]
    assert column(rig.quarantine.read(), "msg_offset") == [100, 101]
    open_window_rows = [(1, at(120), at(n)) for n in range(79, 120)]
    compacted_state_df = Checkpoint(spark, rig.checkpoint).state.read()
    assert collect_tuples(compacted_state_df) == [(1, None, at(78)), *open_window_rows]


def test_schema_evolution_preserves_watermarks_without_extra_shuffle(rig):
    evolved_payload = SENSOR_PAYLOAD.with_field("battery", IntegerType())
    battery_fields = [',"battery":80', ',"battery":null', ',"battery":"full"', ""]
    with shuffles_of_writes("state") as shuffle_counts:
        rig.send(*((n, n, payload(1, n, battery_fields[0])) for n in range(40)))
        rig.run()
        rig.send(
            *2
            * [(40 + n, 200, payload(1, n, battery_fields[n % 4])) for n in range(80)]
        )
        rig.run(payload=evolved_payload)
    assert collect_tuples(
        codec.decode(rig.sink.read(), evolved_payload), "event_time", "battery"
    ) == [(at(n), 80 if n in range(40, 80, 4) else None) for n in range(80)]
    assert shuffle_counts == [0, 0]


def test_longer_batch_window_keeps_more_late_readings(rig):
    rig.send((1, 0, payload(1, 10)), (2, 599, payload(1, 9)), (3, 600, payload(1, 8)))
    rig.run(batch_length=10 * MINUTE)
    assert column(rig.published(), "event_time") == [at(9), at(10)]


def test_checkpoint_overrides_starting_offsets(rig):
    rig.send(
        (1, 0, payload(1, 90)), (5, 1, payload(1, 10)), (1, 1, payload(2, 10), None, 1)
    )
    rig.run(starting_offsets={0: 5, 2: 8})
    rig.send((6, 200, payload(1, 20)), (7, 200, payload(3, 20), None, 2))
    rig.run(starting_offsets={0: 100})
    assert collect_tuples(rig.published(), "sensor_id", "event_time") == [
        (1, at(10)),
        (1, at(20)),
        (2, at(10)),
    ]


def test_latest_starting_offsets_skip_existing_messages_only_on_first_run(rig):
    rig.send((1, 0, payload(1, 90)))
    rig.run(starting_offsets="latest")
    rig.send((2, 200, payload(1, 20)))
    rig.run(starting_offsets="latest")
    assert column(rig.published(), "event_time") == [at(20)]


def test_new_checkpoint_resumes_existing_sink_from_recovered_watermarks(rig):
    rig.send((1, 0, payload(1, 10.0005)))
    rig.run()
    rig.send((2, 200, payload(1, 10.001)))
    rig.checkpoint = f"{rig.folder}/second-checkpoint"
    rig.run(initial_marks=recover_marks(rig.sink.read()))
    assert column(rig.published(), "event_time") == [at(10), at(10.001)]


def test_publishes_each_sensor_in_event_time_order_across_partitions(spark, rig):
    exact_time_payload = SENSOR_PAYLOAD.with_exact_times()
    rig.source = StoredTopic(spark, table_path(data_dir("sf0.001"), "sensor_messages"))
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        rig.run(payload=exact_time_payload)
    partition_counts_df = (
        rig.published().groupBy("sensor_id").agg(F.count_distinct("msg_partition"))
    )
    assert max(count for _, count in collect_tuples(partition_counts_df)) > 1
    assert find_order_violations(rig.sink.read(), exact_time_payload).isEmpty()


def limit_to_four_steps(harness):
    size_bytes = Location(
        harness.spark, table_path(harness.tables, "sensor_messages")
    ).size()
    return session_settings(
        harness.spark, {STEP_BYTES_SETTING: str(size_bytes // 4 + 1)}
    )


def test_interrupted_replay_resumes_from_failed_step(spark, rig):
    original_publish = FolderTopic.publish
    batch_ids = []

    def fail_on_third_publish(topic, records_df, label):
        batch_ids.append(label.rpartition("-")[2])
        if len(batch_ids) == 3:
            raise OSError("made-up outage")
        original_publish(topic, records_df, label)

    with limit_to_four_steps(rig), patch.object(
        FolderTopic, "publish", fail_on_third_publish
    ):
        with pytest.raises(Exception, match="made-up outage"):
            message_streams.replay_topic_in_steps(spark, rig.tables, str(rig.folder))
        published_df = message_streams.replay_topic_in_steps(
            spark, rig.tables, str(rig.folder)
        )
    assert batch_ids == ["0", "1", "2", "2", "3"]
    rig.expect(published_df, sql.REPLAY_TOPIC_IN_STEPS)


def test_backlog_reads_source_once_and_reuses_original_boundaries(spark, rig):
    records_df = messages(spark, *((n, n, "{}") for n in range(8)))
    initial_steps = Backlog(records_df, FEED, rig.folder).deliveries(
        lambda: [at(2), at(4), at(6)]
    )
    assert [next(initial_steps), next(initial_steps)] == [1, 2]
    resumed_backlog = Backlog(
        records_df.filter(F.raise_error("read again").isNull()), FEED, rig.folder
    )
    assert list(resumed_backlog.deliveries(lambda: [at(1)])) == [3, 4]
    assert column(
        spark.read.parquet(f"{resumed_backlog.inbox}/*"), "msg_offset"
    ) == list(range(8))
    assert column(spark.read.parquet(f"{resumed_backlog.inbox}/3"), "msg_offset") == [
        4,
        5,
    ]


def test_backlog_batch_written_by_one_task_is_read_in_parallel(spark, rig):
    value_col = F.sha2(F.col("id").cast("string"), 512).alias("msg_value")
    arrival_col = F.timestamp_seconds("id").alias("msg_timestamp")
    records_df = spark.range(150_000, numPartitions=1).select(value_col, arrival_col)
    backlog = Backlog(records_df, FEED, rig.folder)
    assert list(backlog.deliveries(list)) == [1]
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "4m"}):
        partition_sizes_df = (
            spark.read.parquet(f"{backlog.inbox}/1")
            .groupBy(F.spark_partition_id())
            .count()
        )
        row_counts = column(partition_sizes_df, "count")
    assert sum(row_counts) == 150_000 and max(row_counts) < 75_000


@pytest.mark.parametrize(
    "name", ["dedup_stream_job_from_offsets", "dedup_stream_job_restart"]
)
def test_multi_batch_backlog_produces_same_output(spark, rig, name):
    with limit_to_four_steps(rig):
        published_df = getattr(message_streams, name)(spark, rig.tables)
    assert (
        len(
            {path.split("table_version=")[1][:10] for path in published_df.inputFiles()}
        )
        >= 4
    )
    rig.expect(published_df, getattr(sql, name.upper()))


def test_live_job_drains_source_with_processing_time_trigger_and_resumes(spark, rig):
    original_publish, run_ids = rig.sink.publish, []

    def send_more_on_first_publish(records_df, label):
        run_ids.extend(query.runId for query in spark.streams.active)
        if len(run_ids) == 1:
            rig.send((2, 200, payload(1, 9)), (3, 201, payload(1, 20)))
        original_publish(records_df, label)

    def run_job():
        job_kwargs = {
            "source": rig.source,
            "sink": rig.sink,
            "checkpoint": rig.checkpoint,
        }
        job = message_streams.dedup_live_broker_job
        return column(
            job(spark, rig.tables, trigger="200 milliseconds", **job_kwargs),
            "event_time",
        )

    rig.sink.publish = send_more_on_first_publish
    rig.send((1, 0, payload(1, 10)))
    assert run_job() == [at(10), at(20)]
    rig.send((4, 400, payload(1, 15)), (5, 401, payload(1, 30)))
    assert run_job() == [at(10), at(20), at(30)]
    assert len(run_ids) == 3 and run_ids[0] == run_ids[1] != run_ids[2]


def test_latest_values_upsert_matches_reference_sql(spark, rig):
    latest_table = latest_values_table(spark, f"{rig.folder}/latest", FEED)
    rig.replay(
        "sensor_messages",
        ["latest", "quarantine", "latest"],
        start_latest_values,
        latest_table,
    )
    rig.expect(latest_table.read(), sql.UPSERT_LATEST_READINGS)
    rig.expect(rig.quarantine.read(), QUARANTINE_INVALID_MESSAGES)


def test_loads_published_messages_exactly_once(spark, rig):
    target_table = VersionedTable(spark, f"{rig.folder}/loaded")
    rig.replay(
        "published_messages",
        ["loaded", "quarantine", "loaded"],
        start_loading_once,
        target_table,
    )
    rig.expect(target_table.read(), sql.CONSUME_PUBLISHED_ONCE)
    quarantine_sql = QUARANTINE_INVALID_MESSAGES.replace(
        "sensor_messages", "published_messages"
    )
    rig.expect(rig.quarantine.read(), quarantine_sql)


def test_incremental_archive_is_complete_and_replayable(spark, rig):
    records_df = read_table(spark, rig.tables, "sensor_messages")
    archive_path = f"{rig.folder}/archive"
    for batch_df in split_into_batches(records_df, FEED.order, 2):
        write_input_file(batch_df, rig.source.path)
        query = start_archiving(
            rig.source, archive_path, f"{rig.folder}/copy", trigger=AVAILABLE_NOW
        )
        query.awaitTermination()
    assert_same(read_archive(spark, archive_path).drop("arrival_date"), records_df)
    rig.source = StoredTopic(spark, archive_path)
    rig.run()
    rig.expect(rig.published(), sql.DEDUP_STREAM_JOB)


def test_load_generator_emits_valid_out_of_order_messages(spark, rig):
    query = start_test_load(
        spark,
        rig.sink,
        rig.checkpoint,
        rows_per_second=500,
        sensors=3,
        trigger="1 second",
    )
    try:
        deadline = time.monotonic() + 120
        while not any(progress.numInputRows for progress in query.recentProgress):
            assert not query.awaitTermination(0.2) and time.monotonic() < deadline
    finally:
        query.stop()
    sent_readings = [
        json.loads(value) for value in column(rig.sink.read(), "msg_value")
    ]
    assert rig.published().count() == len(sent_readings)
    assert {reading["sensor_id"] for reading in sent_readings} == {1, 2, 3}
    assert (
        0.65
        < find_order_violations(rig.sink.read()).count() / len(sent_readings)
        < 0.85
    )
