"""Topic sources and sinks. All sources return records that match ``RECORD_SCHEMA``."""

from collections.abc import Mapping
from datetime import datetime, timezone
from typing import Literal, Protocol

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.feeds import Feed
from tidemark.functions.time import timestamp_literal, utc_date
from tidemark.operators.ordering import sort_by_key_and_time
from tidemark.sources.tables import RECORD_SCHEMA, stream_files
from tidemark.sources.versioned import VersionedTable

StartingOffsets = Literal["earliest", "latest"] | Mapping[int, int]
"""Where to begin reading. A mapping gives the first offset to read per partition."""

_LOG_APPEND_TIME = 1
# Number of low bits that monotonically_increasing_id uses for the row number within a partition.
_ROW_NUMBER_BITS = 33
_MAX_BROADCAST_PARTITIONS = 500_000


class Source(Protocol):
    spark: SparkSession

    def stream(self, starting_offsets: StartingOffsets = "earliest") -> DataFrame:
        """Stream records starting from the given offsets."""

    def pin(self, starting_offsets: StartingOffsets) -> StartingOffsets:
        """Resolve the starting offsets to a form that is stable across restarts."""


class Sink(Protocol):
    def arrange(self, df: DataFrame, feed: Feed) -> DataFrame:
        """Partition and sort rows so consumers receive each key's messages in event-time order."""

    def publish(self, messages: DataFrame, label: str | None = None) -> None:
        """Append ``msg_key`` and ``msg_value``. Retries of a write use the same ``label``."""


class StoredTopic:
    """Topic records stored in a Parquet file or directory, such as an archive or landing zone.

    If the path belongs to a ``FolderTopic``, superseded and uncommitted writes are excluded.
    ``options`` are passed to Spark's file source, for example ``maxBytesPerTrigger``.
    """

    def __init__(self, spark: SparkSession, path: str, **options: str) -> None:
        self.spark = spark
        self.path = str(path)
        self.table = VersionedTable(spark, path, partition_by="arrival_date")
        self._options = options

    def read(self) -> DataFrame:
        if self.table.exists():
            return self.table.read()
        return self.spark.read.schema(RECORD_SCHEMA).parquet(self.path)

    def pin(self, starting_offsets: StartingOffsets) -> StartingOffsets:
        if starting_offsets == "earliest" or isinstance(starting_offsets, Mapping):
            return starting_offsets
        if starting_offsets != "latest":
            raise ValueError(f"unknown starting offsets: {starting_offsets!r}")
        return dict(
            self.read().groupBy("msg_partition").agg(F.max("msg_offset") + 1).collect()
        )

    def stream(self, starting_offsets: StartingOffsets = "earliest") -> DataFrame:
        """Stream the records. Partitions without a starting offset are read from the beginning."""
        file_stream = stream_files(
            self.spark, self.path, RECORD_SCHEMA, **self._options
        )
        records = self.table.without_obsolete(file_stream)
        offsets = self.pin(starting_offsets)
        if offsets == "earliest" or not offsets:
            return records
        offsets_df = self.spark.createDataFrame(
            pa.table(
                {"msg_partition": list(offsets), "first_offset": list(offsets.values())}
            )
        )
        if len(offsets) <= _MAX_BROADCAST_PARTITIONS:
            offsets_df = F.broadcast(offsets_df)
        is_before_start = (records.msg_partition == offsets_df.msg_partition) & (
            records.msg_offset < offsets_df.first_offset
        )
        return records.join(offsets_df, is_before_start, "left_anti")


class FolderTopic(StoredTopic):
    """A directory-backed topic partitioned by arrival date.

    ``read`` and a new stream return each message once. A running stream tracks new files, so like
    a broker it is at-least-once: it may redeliver after a partial write or table maintenance.
    """

    def read(self) -> DataFrame:
        return self.table.read()

    def arrange(self, df: DataFrame, feed: Feed) -> DataFrame:
        return sort_by_key_and_time(df, feed)

    def publish(self, messages: DataFrame, label: str | None = None) -> None:
        """Append messages, assigning partitions and new offsets in DataFrame row order."""
        base_offset = self.table.next_number() << _ROW_NUMBER_BITS
        row_number = F.monotonically_increasing_id() % (1 << _ROW_NUMBER_BITS)
        records = messages.select(
            F.col("msg_key").cast("binary"),
            F.col("msg_value").cast("binary"),
            F.lit(self.table.path.rpartition("/")[2]).alias("topic"),
            F.spark_partition_id().cast("bigint").alias("msg_partition"),
            (row_number + base_offset).alias("msg_offset"),
            timestamp_literal(datetime.now(timezone.utc)).alias("msg_timestamp"),
            F.lit(_LOG_APPEND_TIME).alias("msg_timestamp_type"),
        )
        self.store(records, label)

    def store(self, records: DataFrame, label: str | None = None) -> None:
        """Append records that already have a partition, offset and timestamp."""
        self.table.append(
            records.withColumn("arrival_date", utc_date("msg_timestamp")), label
        )
