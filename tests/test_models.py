"""Tests for clustering, fault scoring and timestamp restoration, including holdout evaluation."""

import random

import numpy as np
import pytest
from pyspark.ml.classification import LogisticRegressionModel
from pyspark.sql import functions as F

from tests.support import (
    EPOCH_OFFSET_SECONDS,
    START,
    assert_same,
    data_dir,
    readings,
    run_sql,
    table,
    collect_tuples,
)
from tidemark import Rule, dedup
from tidemark.analysis import disorder_types, fault_model
from tidemark.analysis.restoration import restore_times
from tidemark.feeds import MEASUREMENTS, READINGS
from tidemark.plans import models
from tidemark.plans.common_sql import READINGS as DISTINCT_READINGS
from tidemark.plans.models_sql import DISORDER_SHARES
from tidemark.sources.tables import read_table

SHARES_SCHEMA = "sensor_id bigint, repeat_share double, late_share double"


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.1", "awkward"])
def test_finds_four_compact_clusters_ordered_by_repeat_share(spark, awkward_dir, scale):
    input_dir = awkward_dir if scale == "awkward" else data_dir(scale)
    clustered_df = models.cluster_sensor_disorder(spark, input_dir)
    assert_same(clustered_df.drop("cluster_id"), run_sql(DISORDER_SHARES, input_dir))

    sensors_pdf = clustered_df.toArrow().to_pandas()
    points = sensors_pdf[list(disorder_types.FEATURE_COLUMNS)]
    centroids = points.groupby(sensors_pdf.cluster_id).mean()
    sq_distances = ((points.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(
        axis=2
    )
    assigned_sq_distances = sq_distances[np.arange(len(points)), sensors_pdf.cluster_id]
    assert (
        list(centroids.index) == [0, 1, 2, 3]
        and centroids.repeat_share.is_monotonic_increasing
    )
    assert np.mean(assigned_sq_distances <= sq_distances.min(axis=1)) >= 0.98
    assert (
        assigned_sq_distances.sum()
        <= 0.5 * ((points - points.mean()) ** 2).to_numpy().sum()
    )


def test_assigns_one_cluster_per_distinct_point_when_fewer_than_k(spark, tmp_path):
    shares_df = table(
        spark, [(1, 0.5, 0.0), (2, 0.1, 0.2), (3, 0.5, 0.0)], SHARES_SCHEMA
    )
    centroids = disorder_types.fit_centroids(shares_df)
    clustered_df = disorder_types.with_cluster(shares_df, centroids)
    assert collect_tuples(clustered_df, "sensor_id", "cluster_id") == [
        (1, 1),
        (2, 0),
        (3, 1),
    ]
    disorder_types.save_centroids(spark, centroids, f"{tmp_path}/centres.json")
    saved_df = spark.read.json(f"{tmp_path}/centres.json")
    assert collect_tuples(saved_df, "cluster_id", *disorder_types.FEATURE_COLUMNS) == [
        (0, 0.1, 0.2),
        (1, 0.5, 0.0),
    ]


def test_faulty_clocks_score_higher_than_healthy_clocks_on_holdout(spark):
    scores_pdf = (
        models.predict_faulty_clocks(spark, data_dir("sf0.1")).toArrow().to_pandas()
    )
    holdout_pdf = scores_pdf[scores_pdf.split == "test"]
    faulty_scores, healthy_scores = (
        holdout_pdf.score[holdout_pdf.label == label].to_numpy()
        for label in (True, False)
    )
    assert scores_pdf.sensor_id.is_unique and scores_pdf.score.between(0, 1).all()
    assert (holdout_pdf.sensor_id % 5 == 0).all()
    assert np.mean(faulty_scores[:, None] > healthy_scores) >= 0.9


def test_scores_are_unaffected_by_holdout_labels_and_model_reload(spark, tmp_path):
    features_df = fault_model.extract_timing_features(
        read_table(spark, data_dir("sf0.01"), "sensor_readings")
    )
    features_df = spark.createDataFrame(features_df.toArrow())
    inspections_df = read_table(spark, data_dir("sf0.01"), "sensor_inspections")
    labelled_df = fault_model.with_labels(features_df, inspections_df)
    fault_model.train(labelled_df).save(f"{tmp_path}/model")
    scores_df = fault_model.score_sensors(
        labelled_df, LogisticRegressionModel.load(f"{tmp_path}/model")
    )

    flipped_label = F.col("clock_faulty") != (F.col("sensor_id") % 5 == 0)
    flipped_df = fault_model.with_labels(
        features_df, inspections_df.withColumn("clock_faulty", flipped_label)
    )
    flipped_scores_df = fault_model.score_sensors(
        flipped_df, fault_model.train(flipped_df)
    )
    assert_same(flipped_scores_df.drop("label"), scores_df.drop("label"))
    auc_values = [
        fault_model.evaluate_holdout(df)["area_under_roc"]
        for df in (scores_df, flipped_scores_df)
    ]
    assert sum(auc_values) == pytest.approx(1)


def test_uses_latest_inspection_label_and_single_class_gives_constant_scores(spark):
    readings_df = readings(
        spark, (1, 1, 0, 0), (2, 2, 9999, 0), (3, 5, None, 0), (4, 6, 0, 0)
    )
    inspection_results = [
        (1, False),
        (1, True),
        (1, None),
        (2, True),
        (5, False),
        (6, None),
    ]
    inspections_df = table(
        spark,
        [
            (n, sensor_id, START, is_faulty)
            for n, (sensor_id, is_faulty) in enumerate(inspection_results)
        ],
        "inspection_id bigint, sensor_id bigint, inspected_at timestamp, clock_faulty boolean",
    )
    labelled_df = fault_model.with_labels(
        fault_model.extract_timing_features(readings_df), inspections_df
    )
    assert collect_tuples(
        fault_model.score_sensors(labelled_df, fault_model.train(labelled_df))
    ) == [
        (1, True, "train", 0.5),
        (2, True, "train", 0.5),
        (5, False, "test", 0.5),
        (6, None, "unlabelled", 0.5),
    ]


# Simulated clocks: each maps the true time and true burst start to a reported time, in seconds.
CLOCKS = {
    "none": lambda true_time, burst_start: true_time,
    "offset": lambda true_time, burst_start: true_time - 8 * 3600,
    "drift": lambda true_time, burst_start: true_time * 1.001 + 40,
    "stuck": lambda true_time, burst_start: burst_start,
    "reset": lambda true_time, burst_start: EPOCH_OFFSET_SECONDS
    + 1
    + true_time
    - burst_start,
    "unset": lambda true_time, burst_start: EPOCH_OFFSET_SECONDS,
    "jump": lambda true_time, burst_start: true_time
    + 1e9 * (true_time - burst_start == 30),
}


@pytest.fixture(scope="module")
def fleet(spark):
    """Return restored readings for one sensor per fault type.

    The temperature column stores the ground-truth time in seconds.
    """
    rng, rows = random.Random(0), []
    for sensor_id, clock in enumerate(CLOCKS.values()):
        for burst_start in range(1000, 500_000, 60_000):
            for true_time in range(burst_start, burst_start + 240, 30):
                event = (sensor_id, clock(true_time, burst_start))
                rows.append(
                    (len(rows), *event, true_time + rng.uniform(0.1, 0.5), true_time)
                )
                if rng.random() < 0.2:
                    rows.append(
                        (
                            len(rows),
                            *event,
                            true_time + rng.choice([5, 9000, 20_000]),
                            true_time,
                        )
                    )
    restored_df = restore_times(readings(spark, *rows), READINGS, MEASUREMENTS)
    return spark.createDataFrame(restored_df.toArrow())


def test_restored_times_are_within_one_second_of_ground_truth(fleet):
    error_seconds = (
        F.unix_micros("restored_time") / 1e6 - START.timestamp() - F.col("temperature")
    )
    assert fleet.agg(F.max(F.abs(error_seconds))).first()[0] < 1
    detected_faults = collect_tuples(
        fleet.where("fault <> 'none'").select("sensor_id", "fault").distinct()
    )
    assert detected_faults == list(enumerate(CLOCKS))[1:]


def test_dedup_on_restored_times_keeps_each_distinct_reading_once(fleet):
    expected_df = fleet.select("sensor_id", "temperature").distinct()
    assert dedup(fleet, READINGS, Rule.STRICT).count() < 0.6 * expected_df.count()
    deduped_df = dedup(
        fleet.withColumn("event_time", F.col("restored_time")), READINGS, Rule.STRICT
    )
    assert_same(deduped_df.select(expected_df.columns), expected_df)


def test_healthy_clock_with_late_uploads_is_not_corrected(spark):
    on_time_rows = [(n, 1, 5000 * n, 5000 * n + 0.2) for n in range(4)]
    buffered_rows = [
        (10 + n, sensor_id, 30_000 + n, 34_321)
        for n, sensor_id in enumerate([1, 1, 2, 2])
    ]
    restored_df = restore_times(
        readings(spark, *on_time_rows, *buffered_rows), READINGS, MEASUREMENTS
    )
    assert (
        restored_df.where("fault = 'none' AND restored_time = event_time").count() == 8
    )


def test_every_edge_case_reading_gets_one_restored_time(spark, awkward_dir):
    restored_df = models.restore_true_times(spark, awkward_dir)
    expected = run_sql(f"SELECT * FROM {DISTINCT_READINGS}", awkward_dir)
    assert_same(
        restored_df.dropna(subset="restored_time").select(expected.column_names),
        expected,
    )


def test_corrected_clocks_agree_with_inspection_labels(spark):
    input_dir = data_dir("sf0.1")
    is_corrected = F.bool_or(F.col("fault") != "none").alias("corrected")
    sensors_df = (
        models.restore_true_times(spark, input_dir)
        .groupBy("sensor_id")
        .agg(is_corrected)
    )
    labelled_df = fault_model.with_labels(
        sensors_df, read_table(spark, input_dir, "sensor_inspections")
    )
    agreement_rate = F.avg((F.col("corrected") == F.col("label")).cast("int"))
    assert labelled_df.agg(agreement_rate).first()[0] > 0.9
