"""Streaming jobs that publish messages to a topic or archive them from one."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tidemark.functions.time import utc_date
from tidemark.operators import codec
from tidemark.operators.codec import SENSOR_PAYLOAD
from tidemark.operators.synthetic import with_disorder, with_synthetic_readings
from tidemark.sources.tables import RECORD_SCHEMA
from tidemark.sources.topics import Sink, Source
from tidemark.streaming.runner import DEFAULT_TRIGGER, Checkpoint, checkpointed_writer


def start_publishing(
    stream: DataFrame,
    sink: Sink,
    checkpoint: str,
    *,
    trigger: str = DEFAULT_TRIGGER,
    to_messages: Callable[[DataFrame], DataFrame] = lambda batch_df: batch_df,
) -> StreamingQuery:
    """Publish a stream to a topic. ``to_messages`` maps a micro-batch to keys and values."""
    job_checkpoint = Checkpoint(stream.sparkSession, checkpoint)

    def publish_batch(batch_df: DataFrame, batch_id: int) -> None:
        sink.publish(to_messages(batch_df), job_checkpoint.label(batch_id))

    return (
        checkpointed_writer(stream, job_checkpoint, trigger)
        .foreachBatch(publish_batch)
        .start()
    )


def start_test_load(
    spark: SparkSession,
    sink: Sink,
    checkpoint: str,
    *,
    rows_per_second: int = 1,
    sensors: int = 10,
    seed: int = 0,
    trigger: str = DEFAULT_TRIGGER,
) -> StreamingQuery:
    """Continuously publish synthetic sensor readings, many with late or duplicate event times."""

    def generate_messages(batch_df: DataFrame) -> DataFrame:
        readings = with_synthetic_readings(batch_df, "value", sensors, seed)
        out_of_order = with_disorder(readings, ["sensor_id"], "timestamp", "value")
        in_publish_order = out_of_order.repartitionByRange(
            "value"
        ).sortWithinPartitions("value")
        return codec.encode(in_publish_order, SENSOR_PAYLOAD.with_exact_times())

    rate_stream = (
        spark.readStream.format("rate").option("rowsPerSecond", rows_per_second).load()
    )
    return start_publishing(
        rate_stream, sink, checkpoint, trigger=trigger, to_messages=generate_messages
    )


def start_archiving(
    source: Source,
    archive_path: str,
    checkpoint: str,
    *,
    trigger: str = DEFAULT_TRIGGER,
) -> StreamingQuery:
    """Archive each record, valid or not, exactly once as Parquet partitioned by ``arrival_date``."""
    records = source.stream().withColumn("arrival_date", utc_date("msg_timestamp"))
    writer = checkpointed_writer(records, Checkpoint(source.spark, checkpoint), trigger)
    return writer.format("parquet").partitionBy("arrival_date").start(archive_path)


def read_archive(spark: SparkSession, archive_path: str) -> DataFrame:
    return spark.read.schema(f"{RECORD_SCHEMA}, arrival_date date").parquet(
        archive_path
    )
