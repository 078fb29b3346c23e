"""Replay stored rows to a streaming job in their original arrival order."""

import json
import math
from collections.abc import Callable, Iterator, Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.feeds import Feed
from tidemark.functions.numbers import bucketize
from tidemark.functions.time import EPOCH, align_to_window, from_micros, to_micros
from tidemark.sources.files import Location
from tidemark.sources.tables import read_table, table_path, get_time_range
from tidemark.sources.versioned import VersionedTable
from tidemark.sources.workspace import scratch_folder, session_settings

STEP_BYTES_SETTING = "spark.tidemark.stepBytes"
# On-disk bytes per core that one micro-batch can comfortably parse and cache.
_STEP_BYTES_PER_CORE = 64 << 20
# Input sorted by arrival yields few files per chunk, and files split across tasks by row group.
_SMALL_ROW_GROUP_OPTIONS = {"parquet.block.size": str(4 << 20)}


def get_middle_batch_start(rows: DataFrame, feed: Feed) -> datetime:
    """Return the start of the batch containing the midpoint of the arrival time range."""
    first, last = get_time_range(rows, feed.arrival)
    return align_to_window(first + (last - first) // 2, feed.batch_length)


def get_equal_duration_boundaries(
    rows: DataFrame, feed: Feed, num_chunks: int
) -> list[datetime]:
    """Return boundaries that split the arrival time range into chunks of equal duration."""
    first, last = get_time_range(rows, feed.arrival)
    return [first + (last - first) * n // num_chunks for n in range(1, num_chunks)]


def estimate_micro_batch_count(spark: SparkSession, path: str) -> int:
    """Estimate the number of micro-batches needed to process a backlog from its size on disk."""
    default_bytes = _STEP_BYTES_PER_CORE * spark.sparkContext.defaultParallelism
    bytes_per_batch = int(spark.conf.get(STEP_BYTES_SETTING, str(default_bytes)))
    return max(math.ceil(Location(spark, path).size() / bytes_per_batch), 1)


def get_quantile_boundaries(
    rows: DataFrame, feed: Feed, num_chunks: int
) -> list[datetime]:
    """Return arrival times that split the rows into chunks with roughly equal row counts."""
    probabilities = [n / num_chunks for n in range(1, num_chunks)]
    arrivals = rows.select(F.unix_micros(feed.arrival).alias("arrival"))
    boundaries = (
        arrivals.approxQuantile("arrival", probabilities, 0.05 / num_chunks)
        if probabilities
        else []
    )
    return [from_micros(int(boundary)) for boundary in sorted(set(boundaries))]


class Backlog:
    """Stages stored rows in ``inbox`` one chunk at a time, tracking progress in a directory."""

    def __init__(self, rows: DataFrame, feed: Feed, staging_dir: str) -> None:
        self._rows, self._feed = rows, feed
        self._root = Location(rows.sparkSession, staging_dir)
        self.inbox = (self._root / "inbox").path

    def has_begun(self) -> bool:
        return (self._root / "inbox").exists()

    def deliveries(
        self, get_boundaries: Callable[[], Sequence[datetime]]
    ) -> Iterator[int]:
        """Stage each remaining chunk in the inbox and yield its 1-based number.

        The first call persists the boundaries and splits the rows in a single pass. A job that
        streams from the inbox and runs to completion after each yield receives each chunk as one
        micro-batch.
        """
        boundaries_file = self._root / "cuts.json"
        if not boundaries_file.exists():
            boundaries_file.write_text(
                json.dumps(
                    [to_micros(boundary - EPOCH) for boundary in get_boundaries()]
                )
            )
        boundaries = json.loads(boundaries_file.read_text())
        pending_table = VersionedTable(
            self._root.spark, (self._root / "waiting").path, "piece"
        )
        with session_settings(self._root.spark, _SMALL_ROW_GROUP_OPTIONS):
            pending_table.append(
                self._rows.withColumn("piece", self._piece(boundaries)), "split"
            )
        partition_dirs = pending_table.partitions()
        for chunk_number in range(1, len(boundaries) + 2):
            chunk_dir = self._root / f"inbox/{chunk_number}"
            if chunk_dir.exists():
                continue
            if str(chunk_number) in partition_dirs:
                (
                    self._root / f"waiting/{partition_dirs[str(chunk_number)][0]}"
                ).move_to(chunk_dir)
            else:
                self._rows.limit(0).write.parquet(chunk_dir.path)
            yield chunk_number

    def _piece(self, boundaries: list[int]) -> Column:
        return bucketize(F.unix_micros(self._feed.arrival), boundaries) + 1


def stage_chunks(
    rows: DataFrame, feed: Feed, boundaries: Sequence[datetime]
) -> Iterator[str]:
    """Stage the rows in a temporary input directory, yielding its path after each chunk."""
    with scratch_folder(rows.sparkSession, "steps") as staging_dir:
        backlog = Backlog(rows, feed, staging_dir)
        for _ in backlog.deliveries(lambda: boundaries):
            yield backlog.inbox


def stage_micro_batches(
    spark: SparkSession, data_dir: str, table_name: str, feed: Feed
) -> Iterator[str]:
    """Yield a table's streaming input path once per micro-batch, splitting the table by size."""
    path = table_path(data_dir, table_name)
    num_batches = estimate_micro_batch_count(spark, path)
    if num_batches == 1:
        yield path
    else:
        rows = read_table(spark, data_dir, table_name)
        yield from stage_chunks(
            rows, feed, get_quantile_boundaries(rows, feed, num_batches)
        )
