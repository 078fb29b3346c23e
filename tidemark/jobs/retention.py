"""Folder topic maintenance: expire old records and compact the small files of frequent batches."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.time import DAY, timestamp_literal
from tidemark.operators.codec import POSITION_COLUMNS
from tidemark.sources.tables import get_time_range
from tidemark.sources.topics import FolderTopic

DEFAULT_RETENTION = 7 * DAY


def expire_and_compact(
    topic: FolderTopic, retention: timedelta = DEFAULT_RETENTION
) -> list[str]:
    """Drop records more than ``retention`` older than the latest, deduplicate and compact files.

    Only the date partitions written to since the last compaction and the partition containing the
    retention cutoff are rewritten. The new files replace the old ones atomically, so an
    interrupted run loses no data.

    Returns the superseded folders that are still on disk because an earlier run wrote them.
    """
    table = topic.table
    partitions = table.partitions()
    if partitions:
        _, latest_timestamp = get_time_range(
            table.read(partitions[max(partitions)]), "msg_timestamp"
        )
        cutoff = latest_timestamp - retention
        stale_folders = [
            folder
            for day, folders in partitions.items()
            if day <= cutoff.date().isoformat() or not table.is_merged(folders)
            for folder in folders
        ]
        retained_df = (
            table.read(stale_folders)
            .filter(F.col("arrival_date") >= cutoff.date())
            .filter(F.col("msg_timestamp") >= timestamp_literal(cutoff))
            .distinct()
            .hint("rebalance", "arrival_date")
            .sortWithinPartitions("arrival_date", *POSITION_COLUMNS)
        )
        table.replace(retained_df, folders=stale_folders)
        table.sweep()
    return [f"{table.path}/{folder}" for folder in table.superseded()]


class MaintainedTopic(FolderTopic):
    """A folder sink that runs its own maintenance, so it can delete its run's superseded files.

    Maintenance is due once a whole date partition has expired, or after ``writes_per_upkeep``
    writes. Both conditions are derived from the table's folders, so they carry over between runs.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        retention: timedelta = DEFAULT_RETENTION,
        writes_per_upkeep: int = 180,
    ) -> None:
        super().__init__(spark, path)
        self._retention = retention
        self._writes_per_upkeep = writes_per_upkeep

    def store(self, records: DataFrame, label: str | None = None) -> None:
        if label is not None and self.table.has(label):
            return
        if self._is_upkeep_due():
            expire_and_compact(self, self._retention)
        super().store(records, label)

    def _is_upkeep_due(self) -> bool:
        partitions = self.table.partitions()
        if not partitions:
            return False
        folders = (
            folder for day_folders in partitions.values() for folder in day_folders
        )
        uncompacted_writes = {
            folder.split("/")[0]
            for folder in folders
            if not self.table.is_merged([folder])
        }
        date_span = date.fromisoformat(max(partitions)) - date.fromisoformat(
            min(partitions)
        )
        return (
            len(uncompacted_writes) >= self._writes_per_upkeep
            or date_span - DAY >= self._retention
        )
