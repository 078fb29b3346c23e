"""Decoding, validating and merging stored messages."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.analysis.topics import summarise_daily_partitions
from tidemark.feeds import READINGS
from tidemark.jobs import validation
from tidemark.jobs.backfill import backfill
from tidemark.jobs.history import insert_missing
from tidemark.jobs.retention import expire_and_compact
from tidemark.operators import bloom, codec
from tidemark.operators.codec import POSITION_COLUMNS, SENSOR_PAYLOAD
from tidemark.operators.dedup import dedup_batched
from tidemark.sources.outputs import quarantine_table
from tidemark.sources.tables import read_messages, read_table, table_path
from tidemark.sources.topics import FolderTopic
from tidemark.sources.versioned import VersionedTable
from tidemark.sources.workspace import materialize, new_work_path

_FEED = SENSOR_PAYLOAD.feed


def message_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return raw messages as text, for inspection and search."""
    return codec.as_text(read_table(spark, data_dir, "sensor_messages"))


def decode_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode valid messages into typed readings, keeping their topic positions."""
    return codec.decode(
        read_messages(spark, data_dir, "sensor_messages"), SENSOR_PAYLOAD
    )


def encode_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode typed readings as keyed JSON messages in the output topic's format."""
    readings_df = read_table(spark, data_dir, "sensor_readings").filter(
        READINGS.is_complete()
    )
    return codec.encode(readings_df, SENSOR_PAYLOAD, keep=["reading_id"])


def preview_published_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run the dedup job, returning the messages it would publish and their source positions."""
    accepted_df = dedup_batched(
        materialize(decode_messages(spark, data_dir), "decoded"), _FEED
    )
    return codec.encode(accepted_df, SENSOR_PAYLOAD, keep=POSITION_COLUMNS)


def quarantine_invalid_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write valid and invalid messages to separate tables, and return the invalid ones."""
    work_dir = new_work_path(spark, "validation")
    quarantine = quarantine_table(spark, f"{work_dir}/quarantine", _FEED)
    readings_table = VersionedTable(spark, f"{work_dir}/readings")
    validation.validate(
        read_messages(spark, data_dir, "sensor_messages"), readings_table, quarantine
    )
    return quarantine.read().select(*POSITION_COLUMNS, "reason", "msg_value")


def redrive_rejected_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair and republish messages rejected only for sensor id or measurement type mismatches."""
    work_dir = new_work_path(spark, "redrive")
    quarantine = quarantine_table(spark, f"{work_dir}/quarantine", _FEED)
    readings_table = VersionedTable(spark, f"{work_dir}/readings")
    validation.validate(
        read_messages(spark, data_dir, "sensor_messages"), readings_table, quarantine
    )
    repaired_df = validation.redrive(
        quarantine, FolderTopic(spark, f"{work_dir}/repaired")
    )
    return validation.with_is_new(
        repaired_df, readings_table.read(), SENSOR_PAYLOAD
    ).drop("msg_timestamp")


def dedup_backfill_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill from the stored topic and return the date-partitioned, deduplicated readings."""
    topic_path = table_path(data_dir, "sensor_messages")
    output = backfill(spark, topic_path, new_work_path(spark, "backfill"))
    return output.readings.read().drop("msg_timestamp")


def merge_into_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a history table from the published readings, then insert any missing raw readings."""
    history_table = VersionedTable(spark, new_work_path(spark, "history"))
    for topic, origin in (
        ("published_messages", "published"),
        ("sensor_messages", "inserted"),
    ):
        readings_df = codec.decode_as_published(
            read_messages(spark, data_dir, topic), SENSOR_PAYLOAD
        )
        insert_missing(
            readings_df.withColumn("origin", F.lit(origin)), _FEED, history_table
        )
    return history_table.read().select(
        "sensor_id", "event_time", "temperature", "humidity", "origin"
    )


def approx_unpublished_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find unpublished readings with a stored Bloom filter. False positives hide about 0.1%."""
    published_df, raw_df = (
        codec.decode_as_published(read_messages(spark, data_dir, topic), SENSOR_PAYLOAD)
        for topic in ("published_messages", "sensor_messages")
    )
    capacity = read_table(spark, data_dir, "published_messages").count()
    filter_table = VersionedTable(spark, new_work_path(spark, "published-filter"))
    filter_table.replace(bloom.build_filter(published_df, _FEED.identity, capacity))
    candidates_df = raw_df.select("sensor_id", "event_time").distinct()
    return bloom.filter_definitely_absent(
        candidates_df, _FEED.identity, filter_table.read()
    )


def expire_and_compact_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply seven-day retention and compaction to a copy of the output topic, then summarise it."""
    topic = FolderTopic(spark, new_work_path(spark, "published"))
    topic.store(read_table(spark, data_dir, "published_messages"))
    expire_and_compact(topic)
    return summarise_daily_partitions(topic.read())
