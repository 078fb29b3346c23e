"""Test batch deduplication rules against a hand-written trace and a reference implementation."""

from dataclasses import replace
from unittest.mock import patch

import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.support import (
    EPOCH_OFFSET_SECONDS,
    assert_same,
    at,
    column,
    drain_stream,
    readings,
    table,
    collect_tuples,
)
from tidemark import Feed, Rule, dedup, first_arrivals
from tidemark.feeds import READINGS
from tidemark.functions.time import MILLISECOND
from tidemark.operators.dedup import filter_after_marks
from tidemark.operators.marks import high_water_marks, marks_from_published
from tidemark.operators.ordering import read_time_ordered, write_time_ordered
from tidemark.sources.tables import read_table, stream_table
from tidemark.sources.workspace import session_settings

# (id, sensor, event second, arrival second). Batches begin at arrival seconds 0, 120, 240 and 360.
TRACE = [
    (1, 1, 10, 0),
    (2, 1, 10, 1),
    (3, 1, 5, 2),
    (4, 2, 10, 119.999999),
    (5, 1, 10, 120),
    (6, 1, 7, 121),
    (7, 1, 30, 122),
    (8, 1, 20, 122),
    (9, 3, EPOCH_OFFSET_SECONDS, 124),
    (10, 1, 30.000001, 240),
    (11, 2, 9, 241),
    (12, 2, 9, 360),
]
EXPECTED_IDS = {
    Rule.STRICT: [1, 4, 7, 10],
    Rule.BATCHED: [1, 3, 4, 7, 8, 10],
    Rule.PER_RUN: [1, 3, 4, 6, 7, 8, 10, 11],
}
# Expected IDs when sensor 1 starts with a high-water mark at second 20.
EXPECTED_IDS_AFTER_MARK = {
    Rule.STRICT: [4, 7, 10],
    Rule.BATCHED: [4, 7, 10],
    Rule.PER_RUN: [4, 7, 10, 11],
}
MARKS_SCHEMA = "sensor_id bigint, latest_time timestamp"


@pytest.fixture
def trace(spark):
    return readings(spark, *TRACE, *TRACE[:4], (13, None, 50, 400), (14, 1, None, 400))


@pytest.mark.parametrize("rule", Rule)
def test_dedup_preserves_expected_rows_and_is_idempotent(trace, rule):
    deduped_df = dedup(trace, READINGS, rule)
    assert_same(
        deduped_df,
        trace.filter(F.col("reading_id").isin(EXPECTED_IDS[rule])).distinct(),
    )
    assert column(dedup(deduped_df, READINGS, rule), "reading_id") == EXPECTED_IDS[rule]


def test_first_arrivals_keeps_late_rows_and_epoch_timestamps(trace):
    assert column(first_arrivals(trace, READINGS), "reading_id") == [
        1,
        3,
        4,
        6,
        7,
        8,
        9,
        10,
        11,
    ]


def test_high_water_marks_omit_sensor_seen_only_at_floor(trace):
    assert collect_tuples(high_water_marks(trace, READINGS)) == [
        (1, at(30.000001)),
        (2, at(10)),
    ]


@pytest.mark.parametrize("rule", Rule)
def test_dedup_starts_from_max_saved_mark(spark, trace, rule):
    marks_df = table(
        spark, [(1, at(20)), (1, at(3)), (2, None), (9, at(99))], MARKS_SCHEMA
    )
    assert (
        column(dedup(trace, READINGS, rule, marks_df), "reading_id")
        == EXPECTED_IDS_AFTER_MARK[rule]
    )


@pytest.mark.parametrize("rule", Rule)
def test_dedup_accepts_marks_with_wider_key_type(spark, trace, rule):
    int_key_df = trace.withColumn("sensor_id", F.col("sensor_id").cast("int"))
    marks_df = table(spark, [(1, at(20)), (2**40, at(99))], MARKS_SCHEMA)
    deduped_df = dedup(int_key_df, READINGS, rule, marks_df)
    assert column(deduped_df, "reading_id") == EXPECTED_IDS_AFTER_MARK[rule]
    assert deduped_df.dtypes == int_key_df.dtypes


def test_filter_after_marks_does_not_deduplicate(spark):
    readings_df = readings(spark, (1, 1, 6, 0), (1, 1, 6, 0), (2, 1, 5, 0))
    marks_df = table(spark, [(1, at(5)), (1, at(4))], MARKS_SCHEMA)
    assert collect_tuples(
        filter_after_marks(readings_df, READINGS, marks_df), "reading_id", "mark"
    ) == 2 * [(1, at(5))]


def test_streaming_filter_after_marks_matches_batch(spark, awkward_dir, tmp_path):
    marks_df = read_table(spark, awkward_dir, "sensor_marks")
    stream_df = filter_after_marks(
        stream_table(spark, awkward_dir, "sensor_readings"), READINGS, marks_df
    )
    batch_df = filter_after_marks(
        read_table(spark, awkward_dir, "sensor_readings"), READINGS, marks_df
    )
    assert_same(drain_stream(stream_df, tmp_path), batch_df)


def test_event_time_floor_is_configurable(trace):
    assert column(dedup(trace, replace(READINGS, floor=at(10))), "reading_id") == [
        7,
        8,
        10,
    ]


def test_marks_from_truncated_timestamps_cover_full_millisecond(spark):
    marks_df = marks_from_published(
        readings(spark, (1, 1, 1.002, 0)), READINGS, MILLISECOND
    )
    assert collect_tuples(marks_df) == [(1, at(1.002999))]


@pytest.mark.parametrize("rule", Rule)
def test_dedup_preserves_non_orderable_columns(trace, rule):
    tagged_df = trace.withColumn("tags", F.create_map(F.lit("id"), "reading_id"))
    deduped_df = dedup(tagged_df, READINGS, rule).select(
        F.col("tags")["id"].alias("id")
    )
    assert column(deduped_df, "id") == EXPECTED_IDS[rule]


@pytest.mark.parametrize("rule", Rule)
def test_dedup_shuffles_once_without_hot_keys(usual_slices, trace, rule, capsys):
    deduped_df = dedup(trace, READINGS, rule)
    deduped_df.explain()
    assert capsys.readouterr().out.count("Exchange") == 1
    assert column(deduped_df, "reading_id") == EXPECTED_IDS[rule]


def test_dedup_raises_on_column_name_collision(trace):
    with pytest.raises(ValueError, match="mark"):
        dedup(trace.withColumn("mark", F.lit("A")), READINGS)


def test_feed_rejects_bare_string_as_keys():
    with pytest.raises(ValueError, match="keys"):
        Feed("sensor_id", "event_time", "arrived_at", ("reading_id",))


def run_reference_dedup(rows, batch_of):
    """Deduplicate row by row, advancing high-water marks after each batch. Return accepted IDs."""
    marks = {}
    pending_marks = {}
    seen = set()
    accepted_ids = []
    current_batch = None
    for row in sorted(rows, key=lambda row: (row[3], row[0])):
        reading_id, sensor_id, event_time, _ = row
        if batch_of(row) != current_batch:
            marks = dict(pending_marks)
            current_batch = batch_of(row)
        if (sensor_id, event_time) not in seen and event_time > marks.get(
            sensor_id, EPOCH_OFFSET_SECONDS
        ):
            accepted_ids.append(reading_id)
            pending_marks[sensor_id] = max(
                event_time, pending_marks.get(sensor_id, event_time)
            )
        seen.add((sensor_id, event_time))
    return sorted(accepted_ids)


@settings(max_examples=8, deadline=None, derandomize=True)
@given(
    sent=st.lists(
        st.tuples(
            st.integers(1, 3),
            st.integers(0, 25) | st.just(EPOCH_OFFSET_SECONDS),
            st.integers(0, 500),
        ),
        min_size=30,
        max_size=80,
    ),
    per_slice=st.sampled_from([1, 8, 1000]),
)
def test_dedup_matches_reference_across_slice_sizes(spark, sent, per_slice):
    rows = [(n, *row) for n, row in enumerate(sent)]
    readings_df = readings(spark, *rows)
    with patch("tidemark.operators.running._SAMPLES_PER_SLICE", per_slice):
        strict_ids = column(dedup(readings_df, READINGS, Rule.STRICT), "reading_id")
    batched_ids = column(dedup(readings_df, READINGS, Rule.BATCHED), "reading_id")
    assert strict_ids == run_reference_dedup(rows, lambda row: row[0])
    assert batched_ids == run_reference_dedup(rows, lambda row: row[3] // 120)
    assert set(strict_ids) <= set(batched_ids)


@pytest.mark.parametrize(
    "rule, batch_of",
    [(Rule.STRICT, lambda row: row[0]), (Rule.BATCHED, lambda row: row[3] // 120)],
)
def test_hot_key_with_bursts_duplicates_and_saved_mark_matches_reference(
    spark, rule, batch_of
):
    rows = [
        (n, 1 if n % 9 else 2, n // 3 - n % 11, 100 * (n // 70)) for n in range(300)
    ]
    readings_df = readings(spark, *rows, *40 * [rows[110], rows[141], rows[299]])
    marks_df = table(spark, [(1, at(30))], MARKS_SCHEMA)
    _, *expected_ids = run_reference_dedup([(-1, 1, 30, -1), *rows], batch_of)
    assert (
        column(dedup(readings_df, READINGS, rule, marks_df), "reading_id")
        == expected_ids
    )


def test_time_order_and_sequence_numbers_are_consistent_across_files(spark, tmp_path):
    rows = [(n, 1 if n % 5 else 2, (7 * n) % 20, n) for n in range(100)]
    with session_settings(spark, {"spark.sql.files.maxRecordsPerFile": "7"}):
        write_time_ordered(readings(spark, *rows), READINGS, str(tmp_path / "out"))
    expected_ids = [row[0] for row in sorted(rows, key=lambda row: row[1:])]
    files = sorted((tmp_path / "out").glob("part-*"))
    assert len(files) > 10
    assert [
        n for file in files for n in pq.read_table(file)["reading_id"].to_pylist()
    ] == expected_ids
    numbered_df = read_time_ordered(spark, READINGS, str(tmp_path / "out"))
    assert collect_tuples(numbered_df, "sensor_id", "seq_no", "reading_id") == [
        *((1, n + 1, reading_id) for n, reading_id in enumerate(expected_ids[:80])),
        *((2, n + 1, reading_id) for n, reading_id in enumerate(expected_ids[80:])),
    ]
