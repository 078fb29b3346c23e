"""Tests for calls to Spark's Kafka connector, using dummy credentials and no broker."""

import json
from unittest.mock import MagicMock, patch

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tests.support import START, readings, table, collect_tuples
from tidemark import SENSOR_PAYLOAD
from tidemark.feeds import READINGS
from tidemark.operators import codec
from tidemark.sources.kafka import KafkaTopic, sasl_settings
from tidemark.sources.tables import RECORD_SCHEMA

CONNECTOR_SCHEMA = (
    "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp, "
    "timestampType int"
)


def test_stream_uses_starting_offsets_and_record_schema(spark):
    mock_spark = MagicMock()
    record = (b"1", b"{}", "raw", 2, 7, START, 1)
    mock_load = mock_spark.readStream.format.return_value.load
    mock_load.return_value = table(spark, [record], CONNECTOR_SCHEMA)
    topic = KafkaTopic(
        mock_spark, "broker:9092", "raw", partitions=3, maxOffsetsPerTrigger="500"
    )
    records_df = topic.stream({1: 40})

    mock_spark.readStream.format.assert_called_once_with("kafka")
    options = mock_load.call_args.kwargs
    assert json.loads(options.pop("startingOffsets")) == {
        "raw": {"0": -2, "1": 40, "2": -2}
    }
    assert options == {
        "kafka.bootstrap.servers": "broker:9092",
        "subscribe": "raw",
        "maxOffsetsPerTrigger": "500",
    }
    assert (
        records_df.schema.simpleString()
        == StructType.fromDDL(RECORD_SCHEMA).simpleString()
    )
    assert collect_tuples(records_df) == [record]


def test_stream_sets_max_offsets_per_trigger_by_default():
    mock_spark = MagicMock()
    with patch("tidemark.sources.kafka.F"):
        KafkaTopic(mock_spark, "broker:9092", "raw").stream()
    options = mock_spark.readStream.format.return_value.load.call_args.kwargs
    assert int(options["maxOffsetsPerTrigger"]) > 0


def test_publish_writes_key_and_value_with_sasl_options(spark):
    topic = KafkaTopic(
        spark, "broker:9093", "clean", sasl_settings("demo", "not-a-secret")
    )
    with patch.object(DataFrameWriter, "save", autospec=True) as mock_save:
        topic.publish(codec.encode(readings(spark, (1, 7, 0, 0)), SENSOR_PAYLOAD))
    (writer,), options = mock_save.call_args
    assert writer._df.columns == ["key", "value"]
    assert options["topic"] == "clean"
    assert options["kafka.security.protocol"] == "SASL_SSL"
    assert "PlainLoginModule" in options["kafka.sasl.jaas.config"]


def test_arrange_partitions_by_key_and_sorts_by_event_time(spark):
    readings_df = readings(spark, *((n, n % 3, (7 * n) % 50, n) for n in range(50)))
    partitioned_df = KafkaTopic(spark, "broker:9092", "clean").arrange(
        readings_df, READINGS
    )
    rows = partitioned_df.withColumn("task", F.spark_partition_id()).collect()
    for sensor_id in range(3):
        sensor_rows = [row for row in rows if row.sensor_id == sensor_id]
        assert len({row.task for row in sensor_rows}) == 1
        assert [row.event_time for row in sensor_rows] == sorted(
            row.event_time for row in sensor_rows
        )


def test_sasl_settings_escapes_quotes_and_backslashes_in_password():
    jaas_config = sasl_settings("demo", 'a"b\\c', "SCRAM-SHA-512", "SASL_PLAINTEXT")[
        "sasl.jaas.config"
    ]
    assert jaas_config.endswith(
        'ScramLoginModule required username="demo" password="a\\"b\\\\c";'
    )


def test_sasl_settings_rejects_unsupported_mechanism():
    with pytest.raises(ValueError, match="GSSAPI"):
        sasl_settings("demo", "not-a-secret", "GSSAPI")
