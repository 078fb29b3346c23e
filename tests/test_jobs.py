"""Tests for idempotency and failure recovery in scheduled jobs."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from tests.support import (
    assert_same,
    at,
    column,
    drain_stream,
    failing_write,
    write_input_file,
    messages,
    payload,
    readings,
    collect_tuples,
)
from tidemark import SENSOR_PAYLOAD, dedup
from tidemark.feeds import READINGS
from tidemark.functions.time import utc_date
from tidemark.jobs.backfill import backfill, backfill_then_stream
from tidemark.jobs.history import insert_missing
from tidemark.jobs.incremental import catch_up, run_day
from tidemark.jobs.retention import MaintainedTopic, expire_and_compact
from tidemark.jobs.rollback import roll_back
from tidemark.jobs.validation import redrive, validate
from tidemark.operators import codec
from tidemark.operators.marks import high_water_marks
from tidemark.sources.outputs import marks_table, quarantine_table
from tidemark.sources.tables import SCHEMAS, stream_files
from tidemark.sources.topics import FolderTopic, StoredTopic
from tidemark.sources.versioned import VersionedTable
from tidemark.streaming.runner import AVAILABLE_NOW

DAY = 86400
SUNDAY, MONDAY, TUESDAY = (date(2025, 3, day) for day in (2, 3, 4))


@pytest.fixture
def output(spark, tmp_path):
    return VersionedTable(spark, tmp_path / "output")


@pytest.fixture
def marks(spark, tmp_path):
    return marks_table(spark, tmp_path / "marks", READINGS)


def test_backfill_overwrites_previous_output(spark, tmp_path):
    topic_path = f"{tmp_path}/topic"
    output_path = f"{tmp_path}/clean"
    write_input_file(
        messages(spark, (5, DAY, payload(1, 10)), (6, DAY, "{}"), (6, DAY, "{}")),
        topic_path,
    )
    backfill(spark, topic_path, output_path)
    write_input_file(messages(spark, (1, 0, payload(1, 20))), topic_path)
    result = backfill(spark, topic_path, output_path)
    assert collect_tuples(result.readings.read(), "msg_offset", "arrival_date") == [
        (1, date(2025, 3, 3))
    ]
    assert collect_tuples(result.quarantine.read(), "msg_offset", "reason") == [
        (6, "bad_sensor_id")
    ]
    assert collect_tuples(result.messages.read()) == [
        ("1", '{"sensor_id":1,"timestamp":"2025-03-03T00:00:20.000Z"}')
    ]


def test_backfill_then_stream_does_not_reread_history_on_restart(
    spark, tmp_path, output, marks
):
    def run_job(history_df, *live_rows):
        write_input_file(readings(spark, *live_rows), tmp_path / "inbox")
        stream_df = stream_files(spark, tmp_path / "inbox", SCHEMAS["sensor_readings"])
        backfill_then_stream(
            history_df,
            stream_df,
            READINGS,
            output,
            marks,
            f"{tmp_path}/job",
            trigger=AVAILABLE_NOW,
        ).awaitTermination()

    history_df = readings(spark, (1, 1, 50, 0))
    run_job(history_df, (2, 1, 50, 120), (3, 1, 60, 121))
    run_job(
        history_df.filter(F.raise_error("read again").isNull()),
        (4, 1, 55, 240),
        (5, 1, 61, 241),
    )
    assert collect_tuples(output.read(), "reading_id", "phase") == [
        (1, "backfill"),
        (3, "stream"),
        (5, "stream"),
    ]


def test_daily_run_recovers_from_failure_between_writes_and_is_idempotent(
    spark, output, marks
):
    monday_df = readings(spark, (1, 1, 50, 0), (2, 1, 40, 9000), (3, 1, 40, 9001))
    with failing_write("marks"):
        run_day(monday_df, date(2025, 3, 3), READINGS, output, marks)
    both_days_df = monday_df.union(readings(spark, (4, 1, 50, DAY), (5, 1, 51, DAY)))
    for _ in range(2):
        catch_up(both_days_df, READINGS, output, marks, through=TUESDAY)
        assert column(output.read(), "reading_id") == [1, 2, 5]
        assert collect_tuples(marks.read()) == [(1, at(51))]


def test_catch_up_skips_open_and_already_processed_days(spark, output, marks):
    morning_df = readings(spark, (1, 1, 10, 100))
    catch_up(morning_df, READINGS, output, marks, through=SUNDAY)
    remaining_df = readings(
        spark, (2, 1, 20, 50_000), (3, 1, 30, 60_000), (4, 1, 40, DAY)
    )
    catch_up(morning_df.union(remaining_df), READINGS, output, marks, through=MONDAY)
    fail_on_reread = F.when(
        F.col("reading_id") < 4, F.raise_error("read again")
    ).otherwise(40.0)
    guarded_df = (
        morning_df.union(remaining_df)
        .repartition(2)
        .withColumn("humidity", fail_on_reread)
    )
    catch_up(guarded_df, READINGS, output, marks, through=TUESDAY)
    assert column(output.read(), "reading_id") == [1, 2, 3, 4]


def test_catch_up_raises_on_new_rows_for_sealed_day(spark, output, marks):
    morning_df = readings(spark, (1, 1, 10, 100))
    catch_up(morning_df, READINGS, output, marks, through=MONDAY)
    updated_df = morning_df.union(readings(spark, (2, 1, 20, 50_000), (4, 1, 40, DAY)))
    with pytest.raises(ValueError, match="2025-03-03 was sealed"):
        catch_up(updated_df, READINGS, output, marks, through=TUESDAY)
    assert column(output.read(), "reading_id") == [1]


@pytest.mark.parametrize("fails", ["marks", "dated"])
def test_rollback_is_idempotent_after_failure_and_allows_reprocessing(
    spark, tmp_path, marks, fails
):
    output = VersionedTable(spark, tmp_path / "dated", partition_by="arrival_date")
    before_cutoff_df = readings(spark, (1, 1, 10, 0), (2, 1, 20, DAY), (3, 3, 5, DAY))
    after_cutoff_df = readings(
        spark, (4, 1, 30, DAY + 120), (5, 2, 9, 2 * DAY), (6, 1, 15, 2 * DAY)
    )
    deduped_df = dedup(before_cutoff_df.union(after_cutoff_df), READINGS)
    output.append(deduped_df.withColumn("arrival_date", utc_date("arrived_at")))
    marks.upsert(high_water_marks(deduped_df, READINGS))
    first_partition = output.partitions()["2025-03-03"]
    with failing_write(fails):
        roll_back(output, marks, READINGS, at(DAY + 120))
    for _ in range(2):
        roll_back(output, marks, READINGS, at(DAY + 120))
        assert column(output.read(), "reading_id") == [1, 2, 3]
        assert collect_tuples(marks.read()) == [(1, at(20)), (3, at(5))]
    assert output.partitions()["2025-03-03"] == first_partition
    assert column(
        dedup(after_cutoff_df, READINGS, marks=marks.read()), "reading_id"
    ) == [4, 5]


def test_upsert_never_decreases_high_water_marks(spark, marks):
    for event_time in (50, 50, 40):
        marks.upsert(high_water_marks(readings(spark, (1, 1, event_time, 0)), READINGS))
        assert collect_tuples(marks.read()) == [(1, at(50))]


def test_insert_missing_is_insert_only_and_idempotent(spark, output):
    insert_missing(readings(spark, (1, 1, 50, 0)), READINGS, output)
    for _ in range(2):
        incoming_df = readings(spark, (2, 1, 50, 5), (3, 1, 7, 6), (4, 1, 7, 7))
        insert_missing(incoming_df, READINGS, output)
        assert collect_tuples(output.read(), "event_time", "temperature") == [
            (at(7), 3.0),
            (at(50), 1.0),
        ]


def test_redrive_publishes_repaired_messages_once_and_retains_unrepairable(
    spark, tmp_path, output
):
    quarantine = quarantine_table(spark, tmp_path / "quarantine", SENSOR_PAYLOAD.feed)
    sink = FolderTopic(spark, tmp_path / "sink")
    # The quoted ID and the malformed payload are synthetic test data.
    messages_df = messages(
        spark, (1, 0, payload(1, 5)), (2, 0, payload('"7"', 5.000001)), (3, 0, "junk")
    )
    validate(messages_df, output, quarantine)
    assert column(output.read(), "msg_offset") == [1]
    for _ in range(2):
        redrive(quarantine, sink)
        republished_df = codec.decode(sink.read(), SENSOR_PAYLOAD)
        assert collect_tuples(republished_df, "sensor_id", "event_time") == [
            (7, at(5.000001))
        ]
        assert collect_tuples(quarantine.read(), "msg_value", "reason") == [
            (b"junk", "not_object")
        ]


def test_redrive_retry_does_not_republish_messages(spark, tmp_path, output):
    quarantine = quarantine_table(spark, tmp_path / "quarantine", SENSOR_PAYLOAD.feed)
    sink = FolderTopic(spark, tmp_path / "sink")
    # The quoted IDs are synthetic test data.
    validate(messages(spark, (1, 0, payload('"7"', 5))), output, quarantine)
    with failing_write("quarantine"):
        redrive(quarantine, sink)
    validate(messages(spark, (2, 0, payload('"8"', 5))), output, quarantine)
    for expected_ids in ([7], [7, 8]):
        redrive(quarantine, sink)
        assert (
            column(codec.decode(sink.read(), SENSOR_PAYLOAD), "sensor_id")
            == expected_ids
        )


@pytest.fixture
def cluttered(spark, tmp_path):
    topic = FolderTopic(spark, tmp_path / "topic")
    topic.store(messages(spark, (1, 0, "a"), (2, DAY + 59, "b"), (3, DAY + 60, "c")))
    topic.store(
        messages(spark, (4, 3 * DAY, "c"), (4, 3 * DAY, "c"), (5, 3 * DAY + 1, None))
    )
    topic.store(messages(spark, (4, 3 * DAY, "c"), (6, 8 * DAY + 60, "d")))
    return topic


def test_compaction_leaves_one_file_per_retained_partition(spark, tmp_path, cluttered):
    assert expire_and_compact(cluttered) == []
    assert column(cluttered.read(), "msg_offset") == [3, 4, 5, 6]
    assert column(spark.read.parquet(cluttered.path), "msg_offset") == [3, 4, 5, 6]
    assert len(list(tmp_path.rglob("part-*"))) == 3


def test_interrupted_compaction_does_not_lose_data(cluttered):
    expected_rows = cluttered.read().toArrow()
    with failing_write("topic"):
        expire_and_compact(cluttered)
    assert_same(cluttered.read(), expected_rows)


def test_compaction_is_idempotent_and_skips_compacted_partitions(cluttered):
    expire_and_compact(cluttered)
    expected_rows = cluttered.read().toArrow()
    expected_partitions = cluttered.table.partitions()
    expire_and_compact(cluttered)
    assert_same(cluttered.read(), expected_rows)
    assert (
        cluttered.table.partitions()["2025-03-06"] == expected_partitions["2025-03-06"]
    )


def test_compaction_reports_files_from_earlier_runs_without_deleting_them(
    spark, cluttered
):
    existing_dirs = cluttered.table.folders()
    reopened_topic = FolderTopic(spark, cluttered.path)
    assert expire_and_compact(reopened_topic) == [
        f"{cluttered.path}/{directory}" for directory in existing_dirs
    ]
    assert reopened_topic.read().filter(F.col("msg_offset") < 3).isEmpty()


def test_maintained_topic_auto_compacts_and_skips_retried_writes(spark, tmp_path):
    topic = MaintainedTopic(spark, tmp_path, writes_per_upkeep=3)
    for offset, day in enumerate([0, 7.5, 7.5, 9]):
        for _ in range(2):
            topic.store(messages(spark, (offset, day * DAY, "a")), f"batch-{offset}")
    assert column(topic.read(), "msg_offset") == [1, 2, 3]
    assert len(list(tmp_path.rglob("part-*"))) == 2


def test_readers_skip_files_superseded_by_compaction_in_another_run(
    spark, tmp_path, cluttered
):
    # Simulate a write that was interrupted before its success marker was created.
    uncommitted_path = (
        f"{cluttered.path}/table_version=0000000001.append.cut/arrival_date=2025-03-11"
    )
    write_input_file(messages(spark, (99, 8 * DAY, "x")), uncommitted_path)
    expire_and_compact(FolderTopic(spark, cluttered.path))
    streamed_df = drain_stream(
        FolderTopic(spark, cluttered.path).stream(), tmp_path / "consumer"
    )
    for records_df in (StoredTopic(spark, cluttered.path).read(), streamed_df):
        assert column(records_df, "msg_offset") == [3, 4, 5, 6]


def test_retention_is_enforced_across_single_write_runs(spark, tmp_path):
    for day in range(0, 30, 3):
        MaintainedTopic(spark, tmp_path).store(messages(spark, (day, day * DAY, "a")))
    assert column(FolderTopic(spark, tmp_path).read(), "msg_offset") == [18, 21, 24, 27]
