"""Run batch operators on a stream's micro-batches, with idempotent writes for safe retries.

Spark's per-key stateful operators send all of a key's rows to one task, and one sensor can account
for a third of a feed. The jobs in this package therefore treat each micro-batch as a table and
store per-key state in a table inside the checkpoint directory. A batch handler writes its outputs
first and its state last, each under the batch's label. When Spark retries a failed batch,
committed writes are skipped and the remaining writes see the same state as before.
"""

import json
import logging
import time
from collections.abc import Callable
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tidemark.feeds import Feed
from tidemark.operators.skew import lookup_join
from tidemark.sources.files import Location
from tidemark.sources.tables import get_time_range
from tidemark.sources.topics import Source, StartingOffsets
from tidemark.sources.versioned import VersionedTable
from tidemark.sources.workspace import cached, session_settings

DEFAULT_TRIGGER = "2 minutes"
AVAILABLE_NOW = "available-now"
"""Trigger that processes all available input and then stops."""

_log = logging.getLogger(__name__)

_POLL_SECONDS = 0.02
_MAX_IDLE_SECONDS = 1.5

# Keep Spark's state on disk in RocksDB and disable row counting, which costs a read per write.
# Session settings take precedence.
_STATE_STORE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


class Checkpoint:
    """A job's checkpoint directory, holding Spark's streaming progress and the state table."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._root = Location(spark, path)
        self.progress = self._root / "progress"
        self.state = VersionedTable(spark, (self._root / "state").path)

    def label(self, batch_id: int) -> str:
        """Return an idempotency key for a micro-batch's writes that is stable across retries.

        It includes the stream ID, so a job with a new checkpoint can write to an existing table.
        """
        stream_id = json.loads((self.progress / "metadata").read_text())["id"]
        return f"{stream_id}-{batch_id}"

    def starting_offsets(
        self, source: Source, requested: StartingOffsets
    ) -> StartingOffsets:
        """Return the starting offsets persisted on the first run. Restarts ignore ``requested``."""
        offsets_file = self._root / "starting_offsets.json"
        if not offsets_file.exists():
            offsets_file.write_text(json.dumps(source.pin(requested)))
        offsets = json.loads(offsets_file.read_text())
        return (
            offsets
            if isinstance(offsets, str)
            else {int(partition): offset for partition, offset in offsets.items()}
        )


@dataclass(frozen=True)
class MicroBatch:
    """The rows and metadata of one micro-batch.

    Attributes:
        rows: The batch's rows, cached while the batch handler runs.
        feed: The feed definition, which assigns roles to the columns.
        label: The idempotency key for the batch's writes.
        now: The latest arrival time. Jobs use it as the current time to keep replays deterministic.
    """

    rows: DataFrame
    feed: Feed
    label: str
    now: datetime

    def touching(self, state: DataFrame | None) -> DataFrame | None:
        """Filter ``state`` to the keys in this batch, or return None if there is no state."""
        return (
            None
            if state is None
            else lookup_join(state, self.keys(), self.feed.keys, "left_semi")
        )

    def keys(self) -> DataFrame:
        return self.rows.select(*self.feed.keys).distinct()


def start_stream(
    stream: DataFrame,
    feed: Feed,
    batch_handler: Callable[[MicroBatch], None],
    checkpoint: Checkpoint,
    trigger: str,
    prepare: Callable[[DataFrame], DataFrame] = lambda batch_df: batch_df,
) -> StreamingQuery:
    """Call ``batch_handler`` on every micro-batch of ``stream``, after ``prepare`` and caching."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Spark disables AQE for stateful streams, but the batch handlers need it to handle skew.
        aqe_enabled = session_settings(
            batch_df.sparkSession, {"spark.sql.adaptive.enabled": "true"}
        )
        with aqe_enabled, cached(prepare(batch_df)) as prepared:
            first, last = get_time_range(prepared, feed.arrival)
            batch_handler(MicroBatch(prepared, feed, checkpoint.label(batch_id), last))
        _log.info(
            "finished micro-batch %d, with arrivals from %s to %s",
            batch_id,
            first,
            last,
        )

    spark = stream.sparkSession
    writer = checkpointed_writer(stream, checkpoint, trigger).outputMode("update")
    state_store_conf = {
        key: spark.conf.get(key, value) for key, value in _STATE_STORE_DEFAULTS.items()
    }
    with session_settings(spark, state_store_conf):
        return writer.foreachBatch(process_batch).start()


def checkpointed_writer(
    stream: DataFrame, checkpoint: Checkpoint, trigger: str
) -> DataStreamWriter:
    """Return a checkpointed writer for an interval trigger ("2 minutes") or ``AVAILABLE_NOW``."""
    writer = stream.writeStream.option("checkpointLocation", checkpoint.progress.path)
    if trigger == AVAILABLE_NOW:
        return writer.trigger(availableNow=True)
    return writer.trigger(processingTime=trigger)


def run_until_drained(start_query: Callable[[], StreamingQuery]) -> None:
    """Run a query on its processing-time trigger until a trigger finds no new input.

    A query triggers immediately on startup, so it is restarted from its checkpoint rather than
    left waiting through a long trigger interval.
    """
    is_drained = False
    while not is_drained:
        query = start_query()
        last_active_at = time.monotonic()
        try:
            while (
                not is_drained and time.monotonic() - last_active_at < _MAX_IDLE_SECONDS
            ):
                if query.awaitTermination(_POLL_SECONDS):
                    return
                status = query.status
                if (
                    status["message"].startswith("Waiting")
                    and not status["isTriggerActive"]
                ):
                    is_drained = not status["isDataAvailable"]
                else:
                    last_active_at = time.monotonic()
        finally:
            query.stop()
