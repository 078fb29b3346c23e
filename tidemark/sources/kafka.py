"""Kafka source and sink. Requires Spark's ``spark-sql-kafka-0-10`` package."""

import json
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.feeds import Feed
from tidemark.sources.topics import StartingOffsets

# Kafka login module for each SASL mechanism that uses a username and password.
LOGIN_MODULES = {
    "PLAIN": "org.apache.kafka.common.security.plain.PlainLoginModule",
    "SCRAM-SHA-256": "org.apache.kafka.common.security.scram.ScramLoginModule",
    "SCRAM-SHA-512": "org.apache.kafka.common.security.scram.ScramLoginModule",
}
SASL_PROTOCOLS = ("SASL_SSL", "SASL_PLAINTEXT")

# Sentinel for a partition's earliest offset in Spark's offset JSON.
_EARLIEST_OFFSET = -2
# Limits how much a micro-batch caches after an outage and one task publishes for a hot key.
MAX_OFFSETS_PER_TRIGGER = 50_000_000


def sasl_settings(
    username: str, password: str, mechanism: str = "PLAIN", protocol: str = "SASL_SSL"
) -> dict[str, str]:
    """Build Kafka client settings for SASL authentication, with hostname verification under TLS."""
    if mechanism not in LOGIN_MODULES or protocol not in SASL_PROTOCOLS:
        raise ValueError(f"cannot log in with {mechanism} over {protocol}")
    quoted_user, quoted_password = (
        json.dumps(s, ensure_ascii=False) for s in (username, password)
    )
    jaas_config = f"{LOGIN_MODULES[mechanism]} required username={quoted_user} password={quoted_password};"
    return {
        "security.protocol": protocol,
        "sasl.mechanism": mechanism,
        "sasl.jaas.config": jaas_config,
        "ssl.endpoint.identification.algorithm": "https",
    }


class KafkaTopic:
    """A Kafka topic used as a source or sink. Writes are at-least-once, so retries may duplicate.

    Args:
        client_config: Kafka client settings, such as those returned by ``sasl_settings``.
        partitions: Number of partitions in the topic. Required only when the starting offsets
            omit some partitions.
        options: Options for Spark's Kafka source, such as ``maxOffsetsPerTrigger``.
    """

    def __init__(
        self,
        spark: SparkSession,
        bootstrap_servers: str,
        name: str,
        client_config: Mapping[str, str] | None = None,
        partitions: int = 0,
        **options: str,
    ) -> None:
        self.spark = spark
        self.name = name
        self._partitions = partitions
        self._options = options
        settings = {"bootstrap.servers": bootstrap_servers, **(client_config or {})}
        self._connection = {f"kafka.{key}": value for key, value in settings.items()}

    def read(self) -> DataFrame:
        """Read all records still retained by the broker."""
        return self._load(self.spark.read, "earliest")

    def stream(self, starting_offsets: StartingOffsets = "earliest") -> DataFrame:
        rate_limit = {"maxOffsetsPerTrigger": str(MAX_OFFSETS_PER_TRIGGER)}
        return self._load(self.spark.readStream, starting_offsets, **rate_limit)

    def pin(self, starting_offsets: StartingOffsets) -> StartingOffsets:
        """Return the offsets unchanged, since Spark's Kafka source checkpoints them itself."""
        return starting_offsets

    def arrange(self, df: DataFrame, feed: Feed) -> DataFrame:
        """Partition by key and sort by time. Kafka preserves a key's order only per producer."""
        return df.repartition(*feed.keys).sortWithinPartitions(feed.time)

    def publish(self, messages: DataFrame, label: str | None = None) -> None:
        records = messages.select(
            F.col("msg_key").alias("key"), F.col("msg_value").alias("value")
        )
        records.write.format("kafka").mode("append").save(
            topic=self.name, **self._connection
        )

    def _load(
        self, reader, starting_offsets: StartingOffsets, **defaults: str
    ) -> DataFrame:
        if isinstance(starting_offsets, Mapping):
            offsets = {
                **dict.fromkeys(range(self._partitions), _EARLIEST_OFFSET),
                **starting_offsets,
            }
            starting_offsets = json.dumps({self.name: offsets})
        options = {
            "subscribe": self.name,
            "startingOffsets": starting_offsets,
            **self._options,
        }
        records = reader.format("kafka").load(**(defaults | self._connection | options))
        return records.select(
            F.col("key").alias("msg_key"),
            F.col("value").alias("msg_value"),
            "topic",
            F.col("partition").cast("bigint").alias("msg_partition"),
            F.col("offset").alias("msg_offset"),
            F.col("timestamp").alias("msg_timestamp"),
            F.col("timestampType").alias("msg_timestamp_type"),
        )
