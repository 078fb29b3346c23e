"""Reports on the stored readings, for tuning settings and finding faulty sensors."""

from pyspark.sql import DataFrame, SparkSession

from tidemark.analysis import clocks, duplicates, sketches, tuning
from tidemark.feeds import MEASUREMENTS, READINGS
from tidemark.operators.dedup import dedup_batched
from tidemark.sources.tables import read_table
from tidemark.sources.versioned import VersionedTable
from tidemark.sources.workspace import new_work_path


def _load_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "sensor_readings")


def compare_dedup_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the readings kept per sensor by each of the three deduplication rules."""
    return tuning.rule_comparison(_load_readings(spark, data_dir), READINGS)


def trigger_interval_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare dropped reading counts and batch sizes across trigger intervals."""
    return tuning.sweep_trigger_intervals(_load_readings(spark, data_dir), READINGS)


def lateness_allowance_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count dropped readings by allowed lateness, for per-sensor and global high-water marks."""
    return tuning.sweep_allowed_lateness(_load_readings(spark, data_dir), READINGS)


def state_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare hourly state size: all (sensor, event time) pairs versus one mark per sensor."""
    return tuning.compare_state_sizes(_load_readings(spark, data_dir), READINGS)


def conflicting_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find (sensor, event time) pairs whose duplicates have conflicting measurements."""
    conflicts = duplicates.conflicts(
        _load_readings(spark, data_dir), READINGS, MEASUREMENTS
    )
    return conflicts.drop("min_humidity", "max_humidity")


def duplicate_delay_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bin duplicates by their delay after the first arrival, to help choose a state TTL."""
    return duplicates.compute_duplicate_delays(
        _load_readings(spark, data_dir), READINGS
    )


def millisecond_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find accepted readings that look like duplicates at downstream millisecond precision."""
    accepted = dedup_batched(
        _load_readings(spark, data_dir).select(READINGS.timing), READINGS
    )
    return duplicates.find_timestamp_collisions(accepted, READINGS)


def cloned_sensor_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group sensor IDs that share identical readings, for example after a device is renamed."""
    return duplicates.group_cloned_keys(
        _load_readings(spark, data_dir), READINGS, MEASUREMENTS
    )


def clock_drift_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each sensor's clock offset and drift."""
    return clocks.fit_clock_drift(_load_readings(spark, data_dir), READINGS)


def silenced_sensors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sensors whose valid readings are blocked by a future-dated high-water mark."""
    return clocks.find_blocked_keys(_load_readings(spark, data_dir), READINGS)


def stuck_clock_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs of five or more consecutive readings from a sensor with the same event time."""
    runs = clocks.find_stuck_clock_runs(
        _load_readings(spark, data_dir), READINGS, "temperature"
    )
    return runs.withColumnRenamed("distinct_values", "temperatures")


def approx_duplicate_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily and cumulative row and approximate distinct counts from stored sketches."""
    sketch_table = VersionedTable(spark, new_work_path(spark, "daily-sketches"))
    sketch_table.append(
        sketches.daily_sketches(_load_readings(spark, data_dir), READINGS)
    )
    return sketches.estimate_duplicate_rates(sketch_table.read())


def approx_delay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily percentiles of the delay between event time and arrival time."""
    return sketches.estimate_delay_percentiles(
        _load_readings(spark, data_dir), READINGS
    )


def approx_hot_sensors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sensors that account for at least 1% of a day's rows."""
    return sketches.find_hot_keys(
        _load_readings(spark, data_dir), "sensor_id", READINGS.arrival
    )
