"""Generate load-test data on the cluster at any scale."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.feeds import READING_COLUMNS
from tidemark.operators import codec
from tidemark.operators.codec import SENSOR_PAYLOAD
from tidemark.operators.synthetic import (
    events_as_disordered_readings,
    with_synthetic_readings,
)
from tidemark.sources.tables import read_table
from tidemark.sources.topics import FolderTopic
from tidemark.sources.workspace import new_work_path


def synth_readings(
    spark: SparkSession,
    data_dir: str,
    sensors: int = 10,
    seed: int = 0,
    output: str | None = None,
) -> DataFrame:
    """Generate one synthetic reading per real reading, publish them to ``output`` and return them.

    Each synthetic reading uses the real reading's arrival time as its event time.
    """
    source_df = read_table(spark, data_dir, "sensor_readings")
    arrivals_df = source_df.select(
        "reading_id", F.col("arrived_at").alias("event_time")
    ).distinct()
    readings_df = with_synthetic_readings(
        arrivals_df, "reading_id", sensors, seed
    ).select(*READING_COLUMNS)
    topic = FolderTopic(spark, output or new_work_path(spark, "test-load"))
    topic.publish(codec.encode(readings_df, SENSOR_PAYLOAD.with_exact_times()))
    return readings_df


def inject_disorder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rewrite event timestamps so that about 50% are late, 25% duplicates and 25% on time."""
    disordered_df = events_as_disordered_readings(read_table(spark, data_dir, "events"))
    return disordered_df.select("event_id", "sensor_id", "event_time", "temperature")
