"""Roll back a bad release so that input can be reprocessed from a given timestamp."""

from datetime import datetime, timezone

from pyspark.sql import functions as F

from tidemark.feeds import Feed
from tidemark.functions.time import timestamp_literal
from tidemark.operators.marks import high_water_marks
from tidemark.operators.skew import lookup_join
from tidemark.sources.versioned import KeyedTable, VersionedTable


def roll_back(
    output: VersionedTable, marks: KeyedTable, feed: Feed, cutoff: datetime
) -> None:
    """Delete accepted rows that arrived at or after ``cutoff`` and rewind their high-water marks.

    Each affected key's mark is reset to its latest remaining time in the output, or deleted if no
    rows remain. If the output is partitioned by ``arrival_date``, partitions before the cutoff are
    not rewritten. Use the start of a batch as the cutoff, and reprocess with a new checkpoint
    initialised from ``marks``.

    The marks are written first, while the output still identifies the affected keys. This makes
    the call idempotent, even after a failure between its two writes.
    """
    folders = output.folders()
    if output.partition_by == "arrival_date":
        cutoff_date = str(cutoff.astimezone(timezone.utc).date())
        folders = [
            f
            for day, day_folders in output.partitions().items()
            if day >= cutoff_date
            for f in day_folders
        ]
    recent_df = output.read(folders)
    is_before_cutoff = F.col(feed.arrival) < timestamp_literal(cutoff)
    affected_keys_df = recent_df.filter(~is_before_cutoff).select(*feed.keys).distinct()
    new_marks_df = lookup_join(
        high_water_marks(output.read().filter(is_before_cutoff), feed),
        affected_keys_df,
        feed.keys,
    )
    marks.versions.replace(
        lookup_join(marks.read(), affected_keys_df, feed.keys, "left_anti").unionByName(
            new_marks_df
        )
    )
    output.replace(recent_df.filter(is_before_cutoff), folders=folders)
