"""Deduplicate historical data in a batch job, and cut over from backfill to streaming."""

from dataclasses import replace
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidemark.feeds import DEFAULT_BATCH_LENGTH, Feed
from tidemark.functions.time import utc_date
from tidemark.operators import codec
from tidemark.operators.codec import POSITION_COLUMNS, SENSOR_PAYLOAD, Payload
from tidemark.operators.dedup import Rule, dedup
from tidemark.operators.marks import high_water_marks
from tidemark.operators.ordering import sort_by_key_and_time
from tidemark.operators.skew import ensure_parallelism
from tidemark.sources.topics import StoredTopic
from tidemark.sources.versioned import KeyedTable, VersionedTable
from tidemark.sources.workspace import cached
from tidemark.streaming.dedup import start_table_dedup
from tidemark.streaming.runner import DEFAULT_TRIGGER


class BackfillOutput:
    """The three tables that a backfill writes to its output folder."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.readings = VersionedTable(
            spark, f"{path}/readings", partition_by="arrival_date"
        )
        self.messages = VersionedTable(spark, f"{path}/messages")
        self.quarantine = VersionedTable(spark, f"{path}/quarantine")


def backfill(
    spark: SparkSession,
    topic_path: str,
    output_path: str,
    *,
    rule: Rule | str = Rule.BATCHED,
    batch_length: timedelta = DEFAULT_BATCH_LENGTH,
    payload: Payload = SENSOR_PAYLOAD,
) -> BackfillOutput:
    """Write the events the streaming job would accept, as a date-partitioned table and as messages.

    A rerun replaces each table atomically, so readers see either the old rows or the new ones.
    """
    output = BackfillOutput(spark, output_path)
    feed = replace(payload.feed, batch_length=batch_length)
    messages = ensure_parallelism(
        StoredTopic(spark, topic_path).read(), *POSITION_COLUMNS
    )
    with cached(
        codec.clear_valid_raw_bytes(codec.parse(messages, payload))
    ) as parsed_df:
        output.quarantine.replace(codec.select_rejected(parsed_df).distinct())
        deduped_df = dedup(codec.select_valid(parsed_df, payload), feed, rule)
        output.readings.replace(
            deduped_df.withColumn("arrival_date", utc_date("msg_timestamp"))
        )
    sorted_df = sort_by_key_and_time(
        output.readings.read().select(*payload.columns), feed
    )
    output.messages.replace(codec.encode(sorted_df, payload))
    return output


def backfill_then_stream(
    history_df: DataFrame,
    stream_df: DataFrame,
    feed: Feed,
    output: VersionedTable,
    marks_table: KeyedTable,
    checkpoint: str,
    *,
    rule: Rule | str = Rule.BATCHED,
    trigger: str = DEFAULT_TRIGGER,
) -> StreamingQuery:
    """Backfill ``history_df``, then deduplicate ``stream_df`` from the resulting high-water marks.

    Both write to ``output``, with ``phase`` 'backfill' or 'stream'. The result matches a single
    continuous run if the history ends on a batch boundary. A restart skips a completed backfill.
    """
    if not output.has("backfill"):
        output.append(
            dedup(history_df, feed, rule).withColumn("phase", F.lit("backfill")),
            "backfill",
        )
    marks_table.upsert(
        high_water_marks(output.read_labelled("backfill"), feed), "backfill"
    )
    return start_table_dedup(
        stream_df.withColumn("phase", F.lit("stream")),
        feed,
        output,
        checkpoint,
        rule=rule,
        trigger=trigger,
        initial_marks=marks_table.read(),
    )
