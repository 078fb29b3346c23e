"""Profile a feed's duplicates and find those that the deduplication rules cannot detect."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.feeds import Feed
from tidemark.functions.numbers import finite_or_null
from tidemark.functions.time import (
    MILLISECOND,
    SECOND,
    elapsed_micros,
    to_micros,
    window_start,
)
from tidemark.operators.components import connected_components
from tidemark.operators.dedup import distinct_arrivals
from tidemark.operators.skew import lookup_join

DELAY_BOUNDS_SECONDS = (0, 1, 10, 120, 3600, 86400)


def conflicts(df: DataFrame, feed: Feed, measurement_cols: Sequence[str]) -> DataFrame:
    """Find events with conflicting measurements, where keeping only the first arrival loses data.

    Returns the number of ``arrivals`` and ``variants``, ``first_<column>`` for the first arrival's
    tiebreak columns, and ``min_`` and ``max_`` of each measurement's finite values.
    """
    variants_df = (
        _find_duplicated_events(df.select(*feed.timing, *measurement_cols), feed)
        .groupBy(*feed.identity, *measurement_cols)
        .agg(F.count("*").alias("arrivals"), F.min("first").alias("first"))
    )
    return (
        variants_df.groupBy(*feed.keys, feed.time)
        .agg(
            F.sum("arrivals").alias("arrivals"),
            F.count("*").alias("variants"),
            *(F.min("first")[name].alias(f"first_{name}") for name in feed.tiebreak),
            *(
                F.min(finite_or_null(name)).alias(f"min_{name}")
                for name in measurement_cols
            ),
            *(
                F.max(finite_or_null(name)).alias(f"max_{name}")
                for name in measurement_cols
            ),
        )
        .filter(F.col("variants") > 1)
    )


def compute_duplicate_delays(
    df: DataFrame, feed: Feed, bounds: Sequence[int] = DELAY_BOUNDS_SECONDS
) -> DataFrame:
    """Compute a histogram of the delays between an event's first arrival and its duplicates.

    ``bounds`` gives each bin's lower bound in seconds, in ascending order.
    """
    delay_micros = elapsed_micros(F.col("first")[feed.arrival], feed.arrival)
    bin_start = F.coalesce(
        *(
            F.when(delay_micros >= to_micros(bound * SECOND), bound)
            for bound in reversed(bounds)
        )
    )
    key_counts_df = (
        _find_duplicated_events(df.select(feed.timing), feed)
        .filter(F.struct(*feed.order) != F.col("first"))
        .groupBy(*feed.keys, bin_start.alias("bin"))
        .count()
    )

    def count_duplicates(bin_filter: Column) -> Column:
        return F.coalesce(F.sum(F.when(bin_filter, F.col("count"))), F.lit(0))

    bins = [
        F.struct(
            F.lit(bound).alias("from_seconds"),
            count_duplicates(F.col("bin") == bound).alias("repeats"),
            count_duplicates(F.col("bin") >= bound).alias("repeats_at_least"),
            F.count_if(F.col("bin") == bound).alias("sensors"),
        )
        for bound in bounds
    ]
    return key_counts_df.agg(F.array(*bins).alias("bins")).select(F.inline("bins"))


def find_timestamp_collisions(
    accepted_df: DataFrame, feed: Feed, precision: timedelta = MILLISECOND
) -> DataFrame:
    """Find groups of accepted events that share a key and timestamp once truncated to ``precision``."""
    return (
        accepted_df.groupBy(
            *feed.keys, window_start(feed.time, precision).alias("published_time")
        )
        .agg(
            F.count("*").alias("readings"),
            F.min(feed.time).alias("first_time"),
            F.max(feed.time).alias("last_time"),
        )
        .filter(F.col("readings") > 1)
    )


def group_cloned_keys(
    df: DataFrame, feed: Feed, measurement_cols: Sequence[str]
) -> DataFrame:
    """Group keys into connected components, linking keys that sent identical events.

    Events are identical if their event time and all measurements, which must be finite, match.
    ``group_id`` is the component's minimum key. Each key is linked only to the minimum key that
    sent the same event, which yields the same components as linking every pair.
    """
    has_single_key = len(feed.keys) == 1
    key = F.col(*feed.keys) if has_single_key else F.struct(*feed.keys)
    content_cols = [feed.time, *measurement_cols]
    events_df = (
        df.filter(feed.is_complete() & feed.is_after_floor())
        .select(
            key.alias("node"),
            feed.time,
            *(finite_or_null(name).alias(name) for name in measurement_cols),
        )
        .dropna()
    )
    shared_events_df = (
        events_df.groupBy(*content_cols)
        .agg(F.min("node").alias("least"), F.max("node").alias("greatest"))
        .filter(F.col("least") < F.col("greatest"))
    )
    components_df = connected_components(
        lookup_join(events_df, shared_events_df, content_cols).select("node", "least")
    )
    sizes_df = components_df.groupBy("component").agg(F.count("*").alias("group_size"))
    return lookup_join(components_df, sizes_df, ["component"]).select(
        F.col("node").alias(*feed.keys) if has_single_key else "node.*",
        F.col("component").alias("group_id"),
        "group_size",
    )


def _find_duplicated_events(df: DataFrame, feed: Feed) -> DataFrame:
    """Return all arrivals of duplicated events, with the earliest arrival's sort key as ``first``."""
    arrival_order = F.struct(*feed.order)
    duplicated_df = (
        df.filter(feed.is_complete())
        .groupBy(*feed.identity)
        .agg(F.min(arrival_order).alias("first"), F.max(arrival_order).alias("last"))
        .filter(F.col("first") < F.col("last"))
        .drop("last")
    )
    return lookup_join(distinct_arrivals(df, feed), duplicated_df, feed.identity)
