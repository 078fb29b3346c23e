"""Plans that fit settings and models to the stored readings."""

import json
import logging

from pyspark.sql import DataFrame, SparkSession

from tidemark.analysis import disorder_types, fault_model
from tidemark.analysis.allowances import fit_allowed_lateness
from tidemark.analysis.restoration import restore_times
from tidemark.feeds import MEASUREMENTS, READINGS
from tidemark.sources.files import Location
from tidemark.sources.tables import read_table, get_time_range
from tidemark.sources.versioned import VersionedTable
from tidemark.sources.workspace import materialize, new_work_path

_log = logging.getLogger(__name__)


def learn_lateness_allowances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit allowed lateness on the first half of the arrival time range and test on the second."""
    readings = read_table(spark, data_dir, "sensor_readings")
    start, end = get_time_range(readings, READINGS.arrival)
    table = VersionedTable(spark, new_work_path(spark, "allowances"))
    table.replace(
        fit_allowed_lateness(readings, READINGS, test_from=end - (end - start) // 2)
    )
    return table.read()


def cluster_sensor_disorder(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Group sensors into four clusters by duplicate and late rates.

    The centroids are saved under ``output``.
    """
    readings = read_table(spark, data_dir, "sensor_readings")
    rates = materialize(
        disorder_types.disorder_shares(readings, READINGS), "disorder-shares"
    )
    centroids = disorder_types.fit_centroids(rates)
    output_dir = output or new_work_path(spark, "disorder")
    disorder_types.save_centroids(spark, centroids, f"{output_dir}/centres.json")
    return disorder_types.with_cluster(rates, centroids)


def predict_faulty_clocks(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Score each sensor for clock faults and save the model and holdout metrics to ``output``."""
    features = fault_model.extract_timing_features(
        read_table(spark, data_dir, "sensor_readings")
    )
    inspections = read_table(spark, data_dir, "sensor_inspections")
    sensors = materialize(
        fault_model.with_labels(features, inspections), "clock-features"
    )
    model = fault_model.train(sensors)
    scores = fault_model.score_sensors(sensors, model)

    output_dir = output or new_work_path(spark, "clock-model")
    if model is not None:
        model.save(f"{output_dir}/model")
    metrics_json = json.dumps(fault_model.evaluate_holdout(scores))
    Location(spark, f"{output_dir}/quality.json").write_text(metrics_json)
    _log.info("clock model in %s has held-out quality %s", output_dir, metrics_json)
    return scores


def restore_true_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each reading with its estimated true event time and clock fault type."""
    return restore_times(
        read_table(spark, data_dir, "sensor_readings"), READINGS, MEASUREMENTS
    )
