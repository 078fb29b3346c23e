"""Keyed output tables shared by several jobs."""

from pyspark.sql import SparkSession

from tidemark.feeds import Feed
from tidemark.operators.marks import merge_marks
from tidemark.sources.versioned import KeyedTable


def marks_table(spark: SparkSession, path: str, feed: Feed) -> KeyedTable:
    """Return a table of per-key watermarks (``latest_time``), which upserts can only advance."""
    return KeyedTable(spark, path, lambda df: merge_marks(df, feed))


def quarantine_table(spark: SparkSession, path: str, feed: Feed) -> KeyedTable:
    """Return a table of quarantined rows that deduplicates redeliveries."""
    return KeyedTable(spark, path, lambda df: df.dropDuplicates(feed.order))
