"""Tests for parallelized sequential operators against plain Python reference implementations."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.support import EPOCH_OFFSET_SECONDS, column, readings, table, collect_tuples
from tidemark.feeds import READINGS
from tidemark.functions.time import MILLISECOND
from tidemark.operators.components import connected_components
from tidemark.operators.ordering import read_time_ordered, write_time_ordered
from tidemark.operators.running import (
    SLICE_COLUMN,
    MergeableAggregate,
    SlicedOrder,
    with_running_aggregates,
)
from tidemark.operators.thinning import downsample
from tidemark.sources.workspace import session_settings


def test_running_aggregates_match_reference(spark):
    rng = random.Random(0)
    positions = rng.sample(range(-(2**62), 2**62, 2**40), 300)
    rows = [
        (rng.choice("aab"), position, rng.choice([None, 1, 5]))
        for position in positions
    ]
    rows += [("quiet", position, 2) for position in positions[:5]]
    input_df = table(spark, rows, "key string, place bigint, n bigint")
    sum_agg = MergeableAggregate(F.sum, F.col("n"))
    sliced_order = SlicedOrder(input_df, ["key"], ["place"])
    result_df = with_running_aggregates(
        sliced_order.with_slice(input_df).withColumnRenamed(SLICE_COLUMN, "part"),
        sliced_order,
        earlier={"before": sum_agg},
        overall={"total": sum_agg},
    )
    assert result_df.select("part").distinct().count() > 20
    assert set(column(result_df.filter("part IS NULL"), "key")) == {"quiet"}
    assert collect_tuples(result_df, "key", "place", "before", "total") == [
        (
            key,
            position,
            sum(n or 0 for k, p, n in rows if k == key and p < position) or None,
            sum(n or 0 for k, _, n in rows if k == key),
        )
        for key, position, _ in sorted(rows)
    ]


def test_seeds_initialize_sliced_and_unsliced_keys_with_string_ordering(spark):
    rows = [("busy", f"é{n:03}") for n in range(100)] + [("quiet", "a"), ("quiet", "b")]
    input_df = table(spark, rows, "key string, place string")
    seed_rows = [
        ("busy", 1000),
        ("busy", 2000),
        ("quiet", 5),
        ("quiet", 10),
        ("absent", 1),
    ]
    sliced_order = SlicedOrder(input_df, ["key"], ["place"])
    result_df = with_running_aggregates(
        input_df,
        sliced_order,
        earlier={"before": MergeableAggregate(F.sum, F.lit(1))},
        seeds=table(spark, seed_rows, "key string, before bigint"),
    )
    assert sliced_order.with_slice(input_df).select(SLICE_COLUMN).distinct().count() > 5
    assert [prefix_sum for *_, prefix_sum in collect_tuples(result_df)] == [
        *range(3000, 3100),
        15,
        16,
    ]


def downsample_reference(rows, min_gap_seconds):
    samples = []
    for reading_id, sensor_id, event_time, _ in sorted(
        set(rows), key=lambda row: (*row[1:], row[0])
    ):
        if (
            samples
            and samples[-1][1] == sensor_id
            and round(event_time - samples[-1][2], 6) < min_gap_seconds
        ):
            samples[-1][3] += 1
        else:
            samples.append([reading_id, sensor_id, event_time, 0])
    return sorted(
        (reading_id, dropped_count) for reading_id, _, _, dropped_count in samples
    )


@pytest.mark.parametrize("gaps_per_slice", [1, 2, 7, 64])
def test_downsample_matches_reference_on_continuous_readings(spark, gaps_per_slice):
    rng = random.Random(gaps_per_slice)
    times_by_sensor = {
        1: [rng.randrange(100_000) / 1000 for _ in range(3000)],
        2: [round(0.3 * n, 1) for n in range(400)],
        3: [EPOCH_OFFSET_SECONDS + rng.randrange(-400, 400) / 8 for _ in range(300)],
        4: [rng.randrange(200_000) / 1000 for _ in range(150)],
    }
    events = [
        (sensor_id, event_time)
        for sensor_id, times in times_by_sensor.items()
        for event_time in times
    ]
    rows = [
        (n, sensor_id, event_time, rng.randrange(3))
        for n, (sensor_id, event_time) in enumerate(events)
    ]
    input_df = readings(spark, *rows, *rows[::9])
    with session_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "5"}):
        downsampled_df = downsample(
            input_df, READINGS, 500 * MILLISECOND, gaps_per_slice
        )
        assert collect_tuples(
            downsampled_df, "reading_id", "absorbed"
        ) == downsample_reference(rows, 0.5)


def make_single_sensor_readings(spark, num_rows, micros_expr):
    """Build readings for one sensor, with event times in microseconds from a SQL expression on id."""
    return spark.range(num_rows).select(
        F.col("id").alias("reading_id"),
        F.lit(1).alias("sensor_id"),
        F.timestamp_micros(F.expr(micros_expr)).alias("event_time"),
        F.timestamp_micros("id").alias("arrived_at"),
    )


def test_downsample_streams_slice_with_millions_of_timestamps(spark):
    ids = np.arange(3_000_000)
    times = 10 * ids + ids * ids % 9
    boundaries = [0]
    while boundaries[-1] < len(times):
        boundaries.append(int(times.searchsorted(times[boundaries[-1]] + 500_000)))
    input_df = make_single_sensor_readings(
        spark, len(ids), "20000000 + 10 * id + id * id % 9"
    )
    samples = collect_tuples(
        downsample(input_df, READINGS, 500 * MILLISECOND), "reading_id", "absorbed"
    )
    assert samples == [
        (start, end - start - 1) for start, end in zip(boundaries, boundaries[1:])
    ]


def test_sequence_numbers_follow_event_time_across_many_files(spark, tmp_path):
    with session_settings(spark, {"spark.sql.files.maxRecordsPerFile": "1"}):
        write_time_ordered(
            make_single_sensor_readings(spark, 1050, "-id"),
            READINGS,
            f"{tmp_path}/ordered",
        )
    numbered_df = read_time_ordered(spark, READINGS, f"{tmp_path}/ordered")
    assert collect_tuples(numbered_df, "reading_id", "seq_no") == [
        (n, 1050 - n) for n in range(1050)
    ]


def test_connected_components_on_chain_star_and_random_graphs(spark):
    rng = random.Random(0)
    chain = rng.sample(range(200), 200)
    edges = [*zip(chain, chain[1:]), *((999, n) for n in range(900, 950)), (5000, 5000)]
    edges += [(rng.randrange(-80, 0), rng.randrange(-80, 0)) for _ in range(60)]

    components = {}
    for src, dst in edges:
        if src != dst:
            merged = components.get(src, {src}) | components.get(dst, {dst})
            components |= dict.fromkeys(merged, merged)
    result_df = connected_components(
        table(spark, edges + edges[:9], "one bigint, other bigint")
    )
    assert collect_tuples(result_df) == sorted(
        (node, min(component)) for node, component in components.items()
    )
