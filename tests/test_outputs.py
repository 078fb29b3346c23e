"""Tests that the side outputs of the built-in queries can be read back."""

import json

from pyspark.ml.classification import LogisticRegressionModel
from pyspark.sql import functions as F

from tests.support import assert_same, data_dir, collect_tuples
from tidemark import SENSOR_PAYLOAD
from tidemark.analysis import disorder_types, fault_model
from tidemark.feeds import READINGS
from tidemark.functions.time import MILLISECOND, window_start
from tidemark.operators import codec
from tidemark.plans import load_tests, models, readings
from tidemark.sources.outputs import marks_table
from tidemark.sources.tables import read_table
from tidemark.sources.topics import FolderTopic


def test_writes_repaired_watermarks_table(spark, awkward_dir, tmp_path):
    repairs_df = readings.repair_future_marks(spark, awkward_dir, str(tmp_path))
    expected = collect_tuples(
        repairs_df.filter(F.unix_micros("new_time") > 0), "sensor_id", "new_time"
    )
    assert (
        expected
        and collect_tuples(marks_table(spark, tmp_path, READINGS).read()) == expected
    )


def test_publishes_recovered_readings_to_replay_topic(spark, usual_slices, tmp_path):
    recovered_df = readings.replay_silenced_readings(
        spark, data_dir("sf0.01"), str(tmp_path)
    )
    expected = collect_tuples(
        recovered_df.select("sensor_id", window_start("event_time", MILLISECOND))
    )
    published_df = codec.decode(FolderTopic(spark, tmp_path).read(), SENSOR_PAYLOAD)
    assert (
        expected and collect_tuples(published_df, "sensor_id", "event_time") == expected
    )


def test_publishes_synthetic_readings_to_topic(spark, awkward_dir, tmp_path):
    synthetic_df = load_tests.synth_readings(spark, awkward_dir, output=str(tmp_path))
    keyed_df = synthetic_df.withColumn(
        "msg_key", F.col("sensor_id").cast("string").cast("binary")
    )
    published_df = codec.decode(
        FolderTopic(spark, tmp_path).read(), SENSOR_PAYLOAD, keep=["msg_key"]
    )
    columns = ("msg_key", "sensor_id", "event_time", "temperature")
    assert (
        collect_tuples(published_df, *columns)
        == collect_tuples(keyed_df, *columns)
        != []
    )


def test_saved_centroids_reproduce_cluster_assignments(spark, usual_slices, tmp_path):
    clustered_df = models.cluster_sensor_disorder(
        spark, data_dir("sf0.01"), str(tmp_path)
    )
    saved_df = spark.read.json(f"{tmp_path}/centres.json")
    centroids = [
        row[1:]
        for row in collect_tuples(saved_df, "cluster_id", "repeat_share", "late_share")
    ]
    assert_same(
        disorder_types.with_cluster(clustered_df.drop("cluster_id"), centroids),
        clustered_df,
    )


def test_saves_clock_fault_model_and_evaluation_metrics(spark, usual_slices, tmp_path):
    input_dir = data_dir("sf0.01")
    scores_df = models.predict_faulty_clocks(spark, input_dir, str(tmp_path))
    metrics = json.loads((tmp_path / "quality.json").read_text())
    assert metrics == fault_model.evaluate_holdout(scores_df)
    features_df = fault_model.extract_timing_features(
        read_table(spark, input_dir, "sensor_readings")
    )
    labelled_df = fault_model.with_labels(
        features_df, read_table(spark, input_dir, "sensor_inspections")
    )
    model = LogisticRegressionModel.load(f"{tmp_path}/model")
    assert_same(fault_model.score_sensors(labelled_df, model), scores_df)
