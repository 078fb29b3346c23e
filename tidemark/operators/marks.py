"""High-water mark state: tables of keys and ``latest_time`` carried over between runs."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.feeds import Feed
from tidemark.functions.time import (
    elapsed_micros,
    timestamp_literal,
    to_micros,
    window_start,
)


def merge_marks(marks: DataFrame, feed: Feed) -> DataFrame:
    """Merge marks to one per key, taking the maximum ``latest_time`` after the feed's floor."""
    return (
        marks.filter(F.col("latest_time") > timestamp_literal(feed.floor))
        .groupBy(*feed.keys)
        .agg(F.max("latest_time").alias("latest_time"))
    )


def high_water_marks(df: DataFrame, feed: Feed) -> DataFrame:
    """Return each key's latest event time after the floor. For streams, use update output mode."""
    times_df = df.filter(feed.is_complete()).select(
        *feed.keys, F.col(feed.time).alias("latest_time")
    )
    return merge_marks(times_df, feed)


def marks_from_published(
    published_df: DataFrame, feed: Feed, precision: timedelta
) -> DataFrame:
    """Rebuild high-water marks from output whose timestamps were truncated to ``precision``.

    Each timestamp is rounded up to the last microsecond of its interval, so that no published
    event is treated as new when the input is replayed.
    """
    upper_bound = F.unix_micros(window_start(feed.time, precision)) + (
        to_micros(precision) - 1
    )
    return high_water_marks(
        published_df.withColumn(feed.time, F.timestamp_micros(upper_bound)), feed
    )


def diff_marks(before_df: DataFrame, after_df: DataFrame, feed: Feed) -> DataFrame:
    """Compare two tables of one mark per key; label each 'inserted', 'advanced' or 'unchanged'."""
    action = (
        F.when(F.col("previous_time").isNull(), "inserted")
        .when(F.col("latest_time") > F.col("previous_time"), "advanced")
        .otherwise("unchanged")
    )
    previous_df = before_df.withColumnRenamed("latest_time", "previous_time")
    return after_df.join(previous_df, list(feed.keys), "left").select(
        *feed.keys, "previous_time", "latest_time", action.alias("action")
    )


def mark_repairs(
    saved_marks_df: DataFrame, events_df: DataFrame, feed: Feed
) -> DataFrame:
    """Determine the repair action per key for marks that were future-dated as of ``saved_at``.

    An affected key is 'reset' to the latest valid time among its saved marks and ``events_df``,
    or 'deleted' if there is none. All other keys are 'kept'.
    """
    is_future = elapsed_micros("saved_at", "latest_time") > to_micros(
        feed.future_tolerance
    )
    is_valid = ~is_future & (F.col("latest_time") > timestamp_literal(feed.floor))
    key_summary_df = (
        saved_marks_df.filter(F.col("latest_time").isNotNull())
        .groupBy(*feed.keys)
        .agg(
            F.max("latest_time").alias("old_time"),
            F.bool_or(is_future).alias("poisoned"),
            F.max(F.when(is_valid, F.col("latest_time"))).alias("believable_time"),
        )
    )
    observed_marks_df = high_water_marks(events_df.filter(~feed.is_future()), feed)
    repaired_time = F.greatest("believable_time", "latest_time")
    is_unaffected = ~F.col("poisoned")
    action = (
        F.when(is_unaffected, "kept")
        .when(repaired_time.isNull(), "deleted")
        .otherwise("reset")
    )
    return key_summary_df.join(observed_marks_df, list(feed.keys), "left").select(
        *feed.keys,
        "old_time",
        F.when(is_unaffected, F.col("old_time"))
        .otherwise(repaired_time)
        .alias("new_time"),
        action.alias("action"),
    )
