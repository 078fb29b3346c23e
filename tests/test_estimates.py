"""Test that approximate queries and synthetic data stay within their error bounds."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.support import assert_same, data_dir, run_sql
from tidemark.analysis.sketches import (
    daily_sketches,
    estimate_duplicate_rates,
    find_hot_keys,
)
from tidemark.feeds import READINGS
from tidemark.operators import bloom
from tidemark.operators.synthetic import with_synthetic_readings
from tidemark.plans import reading_reports
from tidemark.plans.common_sql import ALL_READINGS
from tidemark.plans.load_tests import synth_readings
from tidemark.plans.messages import approx_unpublished_filter
from tidemark.plans.messages_sql import UNPUBLISHED_READINGS
from tidemark.sources.tables import read_table


@pytest.fixture(params=["typical", "awkward"])
def folder(request, awkward_dir):
    return awkward_dir if request.param == "awkward" else data_dir("sf0.1")


@pytest.fixture
def rows(folder):
    query = f"""
        SELECT arrived_at::DATE AS day, sensor_id, event_time::VARCHAR AS time,
            (epoch_us(arrived_at) - epoch_us(event_time)) / 1e6 AS delay
        FROM {ALL_READINGS} WHERE sensor_id IS NOT NULL
    """
    return run_sql(query, folder).to_pandas()


def test_approx_distinct_counts_are_within_tolerance(spark, folder, rows):
    rows = rows.dropna()
    results = reading_reports.approx_duplicate_rates(spark, folder).collect()
    assert sorted(row.arrival_date for row in results) == sorted(rows.day.unique())
    for row in results:
        daily_pdf, cumulative_pdf = (
            rows[rows.day == row.arrival_date],
            rows[rows.day <= row.arrival_date],
        )
        exact_counts = [
            len(pdf.drop_duplicates(["sensor_id", "time"]))
            for pdf in (daily_pdf, cumulative_pdf)
        ]
        estimates = [row.distinct_readings, row.distinct_to_date, row.distinct_sensors]
        assert row.row_count == len(daily_pdf)
        assert estimates == pytest.approx(
            [*exact_counts, daily_pdf.sensor_id.nunique()], rel=0.03, abs=1
        )


def test_duplicate_daily_sketches_only_affect_row_count(spark, awkward_dir):
    sketches_df = daily_sketches(
        read_table(spark, awkward_dir, "sensor_readings"), READINGS
    )
    expected_df = estimate_duplicate_rates(sketches_df).withColumn(
        "row_count", 2 * F.col("row_count")
    )
    assert_same(estimate_duplicate_rates(sketches_df.union(sketches_df)), expected_df)


def test_approx_delay_quantiles_are_within_rank_tolerance(spark, folder, rows):
    rows = rows.dropna()
    results = reading_reports.approx_delay_quantiles(spark, folder).collect()
    assert len(results) == 5 * rows.day.nunique()
    for row in results:
        delays = rows.delay[rows.day == row.arrival_date]
        min_rank = (delays < row.delay_seconds).sum() + 1
        max_rank = (delays <= row.delay_seconds).sum()
        tolerance = 0.001 * len(delays) + 1
        assert row.row_count == len(delays) and min_rank <= max_rank
        assert (
            min_rank - tolerance <= len(delays) * row.pct / 100 <= max_rank + tolerance
        )


def test_approx_hot_sensors_are_within_tolerance(spark, folder, rows):
    sensor_counts = rows.groupby(["day", "sensor_id"]).size()
    daily_totals = rows.groupby("day").size()
    shares = sensor_counts / daily_totals
    results = reading_reports.approx_hot_sensors(spark, folder).collect()
    reported_keys = {(row.arrival_date, row.sensor_id) for row in results}
    assert (
        set(shares[shares >= 0.01].index)
        <= reported_keys
        <= set(shares[shares >= 0.005].index)
    )
    for day, sensor_id, estimate, daily_total in results:
        assert daily_total == daily_totals[day]
        assert abs(estimate - sensor_counts[day, sensor_id]) <= 0.0025 * daily_total


def test_finds_hot_keys_when_cardinality_far_exceeds_sketch_size(spark):
    id_col = F.col("id")
    key = (
        F.when(id_col % 100 == 0, -1)
        .when(id_col % 250 == 1, -2)
        .when(id_col % 3 == 0, -3)
        .otherwise(id_col)
    )
    df = spark.range(600_000).select(
        key.alias("key"), F.timestamp_seconds(F.lit(0)).alias("at")
    )
    estimates = {
        row.key: row.est_rows for row in find_hot_keys(df, "key", "at").collect()
    }
    assert estimates == pytest.approx({-1: 6000, -3: 197_200}, abs=300)


def test_approx_unpublished_filter_excludes_all_published_readings(spark, folder):
    def extract_keys(arrow_table):
        return list(
            zip(*(values.cast("int64").to_pylist() for values in arrow_table.columns))
        )

    actual_keys = extract_keys(approx_unpublished_filter(spark, folder).toArrow())
    unpublished_keys = set(extract_keys(run_sql(UNPUBLISHED_READINGS, folder)))
    assert (
        len(actual_keys) == len(set(actual_keys))
        and set(actual_keys) <= unpublished_keys
    )
    assert len(unpublished_keys) - len(actual_keys) <= max(
        2, 0.005 * len(unpublished_keys)
    )


def test_bloom_filter_at_capacity_is_compact_with_low_false_positive_rate(spark):
    bloom_df = bloom.build_filter(spark.range(100_000), ["id"], capacity=100_000)
    absent_df = bloom.filter_definitely_absent(spark.range(300_000), ["id"], bloom_df)
    min_id, absent_count = absent_df.agg(F.min("id"), F.count("*")).first()
    assert min_id >= 100_000 and absent_count > 0.998 * 200_000
    assert bloom_df.count() * 64 < 2.01 * 100_000


def test_synthetic_readings_are_uniform_and_independent(spark):
    synthetic_pdf = synth_readings(spark, data_dir("sf0.1")).toArrow().to_pandas()
    source_df = read_table(spark, data_dir("sf0.1"), "sensor_readings")
    assert (
        synthetic_pdf.reading_id.is_unique
        and len(synthetic_pdf) == source_df.select("reading_id").distinct().count()
    )
    ranges = {"sensor_id": (1, 10), "temperature": (20, 30), "humidity": (30, 50)}
    for col_name, bounds in ranges.items():
        bin_shares = np.histogram(synthetic_pdf[col_name], bins=10, range=bounds)[
            0
        ] / len(synthetic_pdf)
        assert (synthetic_pdf[col_name].min(), synthetic_pdf[col_name].max()) == bounds
        assert np.abs(bin_shares - 0.1).max() < 0.002 + 2 / math.sqrt(
            len(synthetic_pdf)
        )
        assert (synthetic_pdf[col_name].round(2) == synthetic_pdf[col_name]).all()
    assert (
        np.abs(synthetic_pdf[list(ranges)].corr().to_numpy() - np.eye(3)).max() < 0.02
    )


def test_synthetic_readings_depend_on_seed_but_not_partitioning(spark):
    def generate_readings(ids_df, seed):
        return set(
            with_synthetic_readings(ids_df, "id", sensors=500, seed=seed).collect()
        )

    ids_df = spark.range(-100, 100)
    assert generate_readings(ids_df, 1) == generate_readings(ids_df.repartition(7), 1)
    assert not generate_readings(ids_df, 1) & generate_readings(ids_df, 2)
