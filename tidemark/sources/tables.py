"""Schemas and batch and streaming readers for the sensor fleet's tables."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.time import EPOCH, from_micros
from tidemark.operators.skew import ensure_parallelism
from tidemark.sources.files import Location, escape_glob

RECORD_SCHEMA = (
    "msg_key binary, msg_value binary, topic string, msg_partition bigint, msg_offset bigint, "
    "msg_timestamp timestamp, msg_timestamp_type int"
)

# Timestamps stored without a time zone are read as UTC, since the columns are declared as instants.
SCHEMAS = {
    "sensor_messages": RECORD_SCHEMA,
    "published_messages": RECORD_SCHEMA,
    "sensor_readings": (
        "reading_id bigint, sensor_id bigint, event_time timestamp, temperature double, "
        "humidity double, arrived_at timestamp"
    ),
    "sensor_marks": "sensor_id bigint, latest_time timestamp, saved_at timestamp",
    "offset_commits": (
        "consumer_group string, msg_partition bigint, next_offset bigint, committed_at timestamp"
    ),
    "probe_frames": (
        "frame_id bigint, site string, device string, taken_at timestamp, arrived_at timestamp, "
        "pulses bigint, samples array<double>, health struct<battery_mv: int, firmware: string>, "
        "note string"
    ),
    "sensor_inspections": (
        "inspection_id bigint, sensor_id bigint, inspected_at timestamp, clock_faulty boolean"
    ),
    "events": "event_id bigint, ts timestamp, user_id bigint, value double",
}


def table_path(data_dir: str, name: str) -> str:
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_messages(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a stored topic with enough partitions to parse on all cores, even from a single file."""
    return ensure_parallelism(
        read_table(spark, data_dir, name), "msg_partition", "msg_offset"
    )


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return stream_files(spark, table_path(data_dir, name), SCHEMAS[name])


def stream_files(
    spark: SparkSession, path: str, schema: str, **options: str
) -> DataFrame:
    """Read a Parquet file or directory as a stream.

    Each micro-batch reads all new files, since files that land together have no defined order.
    Pass ``maxFilesPerTrigger`` or ``maxBytesPerTrigger`` only if the files were written in
    arrival order.
    """
    location = Location(spark, path)
    pattern = location.path
    if location.is_file():
        # The file source rejects a single file path but accepts a glob that matches it.
        parent_dir, separator, filename = escape_glob(location.path).rpartition("/")
        pattern = f"{parent_dir}{separator}{{{filename}}}"
    reader = spark.readStream.schema(schema).options(
        recursiveFileLookup="true", **options
    )
    return reader.parquet(pattern)


def get_time_range(df: DataFrame, column: str) -> tuple[datetime, datetime]:
    """Return the min and max of a timestamp column, or ``(EPOCH, EPOCH)`` if it has no values."""
    min_us, max_us = df.agg(
        F.unix_micros(F.min(column)), F.unix_micros(F.max(column))
    ).first()
    return (
        (EPOCH, EPOCH) if min_us is None else (from_micros(min_us), from_micros(max_us))
    )
