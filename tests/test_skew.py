"""Skew tests: hot sensors, stuck clocks and heavy duplication must not overload a single task."""

from uuid import uuid4

import pytest
from pyspark.sql import functions as F

from tests.support import START, at
from tidemark import Rule, dedup
from tidemark.analysis import clocks, duplicates, tuning
from tidemark.analysis.allowances import fit_allowed_lateness
from tidemark.feeds import MEASUREMENTS, READINGS
from tidemark.functions.time import SECOND
from tidemark.operators.dedup import filter_after_marks, find_suppressed_events
from tidemark.operators.marks import high_water_marks
from tidemark.operators.ordering import sort_by_key_and_time
from tidemark.operators.thinning import downsample
from tidemark.sources.workspace import session_settings

ROWS_PER_THIRD = 20_000

# Simulate large tables: scale the AQE thresholds down to the test data and disable broadcast joins.
LARGE_TABLE_CONF = {
    "spark.sql.shuffle.partitions": "16",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "8k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
}


def with_same_arrival_time(df):
    """Set every row's arrival time to the same timestamp."""
    return df.withColumn("arrived_at", F.lit(START))


OPERATORS = {
    "batched": lambda df: sort_by_key_and_time(
        dedup(df, READINGS, Rule.BATCHED), READINGS
    ),
    "one window": lambda df: dedup(with_same_arrival_time(df), READINGS),
    "strict": lambda df: dedup(df, READINGS, Rule.STRICT),
    "strict in one instant": lambda df: dedup(
        with_same_arrival_time(df), READINGS, Rule.STRICT
    ),
    "newer than": lambda df: filter_after_marks(
        df, READINGS, high_water_marks(df, READINGS)
    ),
    "silenced events": lambda df: find_suppressed_events(df, READINGS),
    "thinning": lambda df: downsample(df, READINGS, SECOND),
    "rule comparison": lambda df: tuning.rule_comparison(df, READINGS),
    "funnel in one instant": lambda df: tuning.funnel(
        with_same_arrival_time(df), READINGS
    ),
    "trigger sweep": lambda df: tuning.sweep_trigger_intervals(df, READINGS),
    "conflicts": lambda df: duplicates.conflicts(df, READINGS, MEASUREMENTS),
    "stuck runs": lambda df: clocks.find_stuck_clock_runs(df, READINGS, "temperature"),
    "stuck runs in one instant": lambda df: clocks.find_stuck_clock_runs(
        with_same_arrival_time(df), READINGS, "humidity"
    ),
    "allowances": lambda df: fit_allowed_lateness(df, READINGS, at(ROWS_PER_THIRD)),
}


@pytest.fixture(scope="module")
def skewed(spark):
    """Skewed readings in equal thirds: exact duplicates, a single event time, and a hot sensor."""
    skew_type = F.col("id") % 3
    n = F.when(skew_type == 0, 0).otherwise(F.col("id"))
    event_seconds = F.when(skew_type == 1, 0).when(n == 2, 10**6).otherwise(n - n % 7)
    return spark.range(0, 3 * ROWS_PER_THIRD, numPartitions=8).select(
        n.alias("reading_id"),
        skew_type.alias("sensor_id"),
        F.timestamp_seconds(event_seconds + int(START.timestamp())).alias("event_time"),
        *((n % 999 / 10).alias(name) for name in MEASUREMENTS),
        F.timestamp_seconds(n + int(START.timestamp())).alias("arrived_at"),
    )


def measure_max_task_records(spark, operator, df) -> float:
    """Run an operator and return the maximum number of shuffle records read by any task."""
    sc, job_group = spark.sparkContext, uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    with session_settings(spark, LARGE_TABLE_CONF):
        operator(df).write.format("noop").mode("append").save()
    sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()

    tracker = sc.statusTracker()
    store = sc._jsc.sc().statusStore()
    quantiles = sc._gateway.new_array(sc._jvm.double, 1)
    quantiles[0] = 1.0
    summaries = (
        store.taskSummary(stage_id, 0, quantiles)
        for job_id in tracker.getJobIdsForGroup(job_group)
        for stage_id in tracker.getJobInfo(job_id).stageIds
    )
    read_metrics = (
        summary.get().shuffleReadMetrics()
        for summary in summaries
        if summary.isDefined()
    )
    return max(metrics.readRecords().head() for metrics in read_metrics)


def test_max_task_records_detects_skewed_repartition(spark, skewed):
    assert (
        measure_max_task_records(spark, lambda df: df.repartition("sensor_id"), skewed)
        >= ROWS_PER_THIRD
    )


@pytest.mark.parametrize("name", OPERATORS)
def test_hot_keys_are_split_across_tasks(spark, skewed, name):
    assert measure_max_task_records(spark, OPERATORS[name], skewed) < ROWS_PER_THIRD / 2
