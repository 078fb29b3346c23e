"""Operational reports on the stored topics."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.analysis import audits, topics, tuning
from tidemark.operators import codec
from tidemark.operators.codec import SENSOR_PAYLOAD
from tidemark.sources.tables import read_messages, read_table
from tidemark.sources.workspace import materialize


def batch_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the received, invalid, duplicate, late and accepted messages in each batch."""
    feed = SENSOR_PAYLOAD.feed
    parsed = codec.parse(
        read_messages(spark, data_dir, "sensor_messages"), SENSOR_PAYLOAD
    )
    time_if_valid = F.when(F.col("reason").isNull(), F.col(feed.time))
    timing = parsed.withColumn(feed.time, time_if_valid).select(feed.timing)
    return tuning.funnel(materialize(timing, "timing"), feed)


def partition_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report offset gaps and the most frequent key for each input partition."""
    return topics.check_partition_health(read_table(spark, data_dir, "sensor_messages"))


def consumer_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each consumer group's lag per partition and whether unread messages have expired."""
    commits = read_table(spark, data_dir, "offset_commits")
    return topics.lag(read_table(spark, data_dir, "sensor_messages"), commits)


def payload_field_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the observed payload fields and types, including fields not in the schema."""
    return audits.audit_schema_drift(read_messages(spark, data_dir, "sensor_messages"))


def key_routing_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sensors whose messages have missing or incorrect keys, or span multiple partitions."""
    return audits.audit_key_routing(read_messages(spark, data_dir, "sensor_messages"))


def published_order_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find published messages that violate strictly increasing event-time order per sensor."""
    return audits.find_order_violations(
        read_messages(spark, data_dir, "published_messages")
    )


def reconcile_source_and_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each sensor's readings found in both topics, only the source or only the sink.

    Source-only readings are not yet published; sink-only ones have no retained source message.
    """
    return audits.reconcile_topics(
        read_messages(spark, data_dir, "sensor_messages"),
        read_messages(spark, data_dir, "published_messages"),
    )
