"""Run the dedup job and related streaming jobs until the stored topics are fully consumed."""

from collections.abc import Callable, Iterator, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import IntegerType

from tidemark.analysis.topics import get_committed_offsets, summarise_daily_partitions
from tidemark.jobs.history import recover_marks
from tidemark.operators import codec
from tidemark.operators.codec import SENSOR_PAYLOAD, Payload
from tidemark.operators.dedup import Rule
from tidemark.sources.kafka import KafkaTopic
from tidemark.sources.outputs import marks_table, quarantine_table
from tidemark.sources.tables import read_messages, read_table, stream_table, table_path
from tidemark.sources.topics import FolderTopic, Source, StoredTopic
from tidemark.sources.versioned import KeyedTable, VersionedTable
from tidemark.sources.workspace import new_work_path
from tidemark.streaming.dedup import replay_backlog, start_dedup_job
from tidemark.streaming.exact import start_loading_once
from tidemark.streaming.live_tables import latest_values_table, start_latest_values
from tidemark.streaming.marks import read_checkpoint_watermarks
from tidemark.streaming.replay import (
    get_quantile_boundaries,
    stage_micro_batches,
    get_equal_duration_boundaries,
    stage_chunks,
    get_middle_batch_start,
    estimate_micro_batch_count,
)
from tidemark.streaming.runner import AVAILABLE_NOW, DEFAULT_TRIGGER, run_until_drained
from tidemark.streaming.transport import read_archive, start_archiving, start_publishing

_FEED = SENSOR_PAYLOAD.feed


class _Deployment:
    """The dedup job on the stored topic, with its sink, quarantine and checkpoint in one folder."""

    def __init__(
        self, spark: SparkSession, data_dir: str, work_dir: str | None = None
    ) -> None:
        self.spark, self.data_dir = spark, data_dir
        self.folder = work_dir or new_work_path(spark, "dedup-job")
        self.topic = StoredTopic(spark, table_path(data_dir, "sensor_messages"))
        self.sink = FolderTopic(spark, f"{self.folder}/published")
        self.quarantine = quarantine_table(spark, f"{self.folder}/quarantine", _FEED)
        self.checkpoint = f"{self.folder}/checkpoint"

    def start(self, source: Source, **options) -> StreamingQuery:
        return start_dedup_job(
            source, self.sink, self.quarantine, self.checkpoint, **options
        )

    def step(self, path: str, **options) -> None:
        """Process all new records at ``path`` as one micro-batch."""
        source = StoredTopic(self.spark, path)
        self.start(source, trigger=AVAILABLE_NOW, **options).awaitTermination()

    def run(self, **options) -> "_Deployment":
        for path in stage_micro_batches(
            self.spark, self.data_dir, "sensor_messages", _FEED
        ):
            self.step(path, **options)
        return self

    def halves(self) -> Iterator[tuple[int, str]]:
        """Yield ``(run_no, path)`` per bounded chunk: run 1 before the middle batch, else run 2."""
        messages_df = self.topic.read()
        num_batches = estimate_micro_batch_count(self.spark, self.topic.path)
        midpoint = get_middle_batch_start(messages_df, _FEED)
        boundaries = sorted(
            {midpoint, *get_quantile_boundaries(messages_df, _FEED, num_batches)}
        )
        for index, path in enumerate(stage_chunks(messages_df, _FEED, boundaries)):
            yield 1 if index <= boundaries.index(midpoint) else 2, path

    def published(
        self, payload: Payload = SENSOR_PAYLOAD, folders: Sequence[str] | None = None
    ) -> DataFrame:
        """Read and decode the sink's messages as a consumer would."""
        records_df = (
            self.sink.read() if folders is None else self.sink.table.read(folders)
        )
        messages_df = codec.decode(records_df, payload, keep=["msg_key"])
        return messages_df.select(F.col("msg_key").cast("string"), *payload.columns)


def _consume_topic(
    spark: SparkSession,
    data_dir: str,
    topic: str,
    start: Callable[..., StreamingQuery],
    output: KeyedTable | VersionedTable,
    work_dir: str,
) -> None:
    """Run a job that decodes a stored topic into a table, until the topic is fully consumed."""
    quarantine_and_checkpoint = (
        quarantine_table(spark, f"{work_dir}/quarantine", _FEED),
        f"{work_dir}/checkpoint",
    )
    for path in stage_micro_batches(spark, data_dir, topic, _FEED):
        start(
            StoredTopic(spark, path),
            output,
            *quarantine_and_checkpoint,
            trigger=AVAILABLE_NOW,
        ).awaitTermination()


def dedup_stream_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the dedup job and return the readings that were newer than their sensor's watermark."""
    return _Deployment(spark, data_dir).run().published()


def dedup_stream_job_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the dedup job, keeping only readings newer than all of their sensor's earlier arrivals."""
    return _Deployment(spark, data_dir).run(rule=Rule.STRICT).published()


def dedup_stream_job_from_offsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the dedup job from the committed offsets of the 'dedup' consumer group."""
    offsets = get_committed_offsets(
        read_table(spark, data_dir, "offset_commits"), "dedup"
    )
    return _Deployment(spark, data_dir).run(starting_offsets=offsets).published()


def recover_lost_checkpoint(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the dedup job with a new checkpoint and watermarks recovered from the output topic."""
    watermarks_df = recover_marks(read_messages(spark, data_dir, "published_messages"))
    return _Deployment(spark, data_dir).run(initial_marks=watermarks_df).published()


def dedup_live_broker_job(
    spark: SparkSession,
    data_dir: str,
    *,
    source: Source | None = None,
    sink: KafkaTopic | FolderTopic | None = None,
    checkpoint: str | None = None,
    trigger: str = DEFAULT_TRIGGER,
) -> DataFrame:
    """Run the dedup job between two topics on a processing-time trigger.

    Resumes from ``checkpoint`` and returns the sink's contents once a trigger finds no new input;
    ``tidemark dedup`` runs the same job indefinitely. The source defaults to the stored topic and
    the sink to a new directory.
    """
    job = _Deployment(spark, data_dir)
    job.sink, job.checkpoint = sink or job.sink, checkpoint or job.checkpoint
    run_until_drained(lambda: job.start(source or job.topic, trigger=trigger))
    return job.published()


def dedup_stream_job_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the dedup job with a restart halfway, tagging each output row with its ``run_no``."""
    job = _Deployment(spark, data_dir)
    folders_by_run = {}
    for run_no, path in job.halves():
        job.step(path)
        folders_by_run[run_no] = set(job.sink.table.folders())
    before_restart_df, after_restart_df = (
        job.published(folders=sorted(folders)).withColumn("run_no", F.lit(run_no))
        for run_no, folders in (
            (1, folders_by_run[1]),
            (2, folders_by_run[2] - folders_by_run[1]),
        )
    )
    return before_restart_df.union(after_restart_df)


def restart_with_wider_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the dedup job, restarting halfway with ``battery`` added to the payload schema."""
    original_payload = SENSOR_PAYLOAD.with_exact_times()
    evolved_payload = original_payload.with_field("battery", IntegerType())
    job = _Deployment(spark, data_dir)
    for run_no, path in job.halves():
        job.step(path, payload=original_payload if run_no == 1 else evolved_payload)
    columns = ["sensor_id", "event_time", "temperature", "humidity", "battery"]
    return job.published(evolved_payload).select(columns)


def replay_topic_in_steps(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Replay the topic through the dedup job, with the number of chunks based on the topic size.

    Pass the ``work_dir`` of an interrupted replay to resume it. Chunk boundaries can split a batch,
    which does not affect the published output.
    """
    job = _Deployment(spark, data_dir, work_dir)
    replay_backlog(
        job.topic, job.sink, job.quarantine, job.checkpoint, f"{job.folder}/steps"
    )
    return job.published()


def dedup_stream_job_per_trigger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the dedup job over three triggers, treating each trigger's input as one batch.

    This lets a scheduled job keep as many late readings as possible without event time decreasing.
    """
    job = _Deployment(spark, data_dir)
    messages_df = job.topic.read()
    for path in stage_chunks(
        messages_df, _FEED, get_equal_duration_boundaries(messages_df, _FEED, 3)
    ):
        job.step(path, rule=Rule.PER_RUN)
    return job.published()


def export_stream_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the dedup job, then export the watermarks from its checkpoint to a table."""
    job = _Deployment(spark, data_dir).run()
    watermark_table = marks_table(spark, new_work_path(spark, "marks"), _FEED)
    watermark_table.upsert(read_checkpoint_watermarks(spark, job.checkpoint, _FEED))
    return watermark_table.read()


def upsert_latest_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert each sensor's latest reading from the raw stream into a table and return its rows."""
    work_dir = new_work_path(spark, "latest-readings")
    latest_table = latest_values_table(spark, f"{work_dir}/latest", _FEED)
    _consume_topic(
        spark, data_dir, "sensor_messages", start_latest_values, latest_table, work_dir
    )
    return latest_table.read().drop("msg_timestamp")


def consume_published_once(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the output topic into a table, deduplicating batches that were published twice."""
    work_dir = new_work_path(spark, "deliveries")
    table = VersionedTable(spark, f"{work_dir}/readings")
    _consume_topic(
        spark, data_dir, "published_messages", start_loading_once, table, work_dir
    )
    return table.read().drop("msg_timestamp")


def archive_topic_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy the raw topic to a date-partitioned archive and return a summary of its contents."""
    work_dir = new_work_path(spark, "archive")
    source = StoredTopic(spark, table_path(data_dir, "sensor_messages"))
    start_archiving(
        source, f"{work_dir}/records", f"{work_dir}/checkpoint", trigger=AVAILABLE_NOW
    ).awaitTermination()
    return summarise_daily_partitions(read_archive(spark, f"{work_dir}/records"))


def lossless_topic_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish probe frames as JSON with one stream, read them back with another and return them."""
    work_dir = new_work_path(spark, "frames-topic")
    frames_df = stream_table(spark, data_dir, "probe_frames")
    topic = FolderTopic(spark, f"{work_dir}/frames")
    start_publishing(
        codec.serialize_records(frames_df, key="site"),
        topic,
        f"{work_dir}/producer",
        trigger=AVAILABLE_NOW,
    ).awaitTermination()
    received_df = codec.deserialize_records(topic.stream(), frames_df.schema)
    received_df.writeStream.trigger(availableNow=True).start(
        f"{work_dir}/received", "parquet", checkpointLocation=f"{work_dir}/consumer"
    ).awaitTermination()
    return spark.read.schema(received_df.schema).parquet(f"{work_dir}/received")
