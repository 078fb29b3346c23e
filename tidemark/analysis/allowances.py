"""Estimate the allowed lateness for each key from historical events."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.feeds import Feed
from tidemark.functions.time import SECOND, timestamp_literal, to_micros
from tidemark.operators.dedup import first_arrivals, lateness, with_running_mark
from tidemark.operators.running import (
    MergeableAggregate,
    SlicedOrder,
    with_running_aggregates,
)
from tidemark.sources.workspace import materialize


def fit_allowed_lateness(
    df: DataFrame,
    feed: Feed,
    test_from: datetime,
    percentile: int = 95,
    min_train_events: int = 20,
    fallback: timedelta = 10 * SECOND,
) -> DataFrame:
    """Fit each key's allowed lateness as the given ``percentile`` of its training lateness.

    Events arriving before ``test_from`` form the training set and the rest form the test set.
    ``test_missed`` counts test events that exceed the allowed lateness. Keys with fewer than
    ``min_train_events`` training events use ``fallback``. Unset and future timestamps are excluded.
    The percentile is exact, computed from cumulative counts over each key's lateness histogram.
    """
    valid_df = df.select(feed.timing).filter(feed.is_believable())
    is_test = F.col(feed.arrival) >= timestamp_literal(test_from)
    histogram_df = materialize(
        with_running_mark(first_arrivals(valid_df, feed), feed, raw=valid_df)
        .groupBy(*feed.keys, lateness(feed).alias("lateness"))
        .agg(F.count_if(~is_test).alias("train"), F.count_if(is_test).alias("test")),
        "lateness",
    )
    train_sum = MergeableAggregate(F.sum, F.col("train"))
    test_sum = MergeableAggregate(F.sum, F.col("test"))
    cumulative_df = with_running_aggregates(
        histogram_df,
        SlicedOrder(histogram_df, feed.keys, ["lateness"]),
        earlier={"train_below": train_sum, "test_below": test_sum},
        overall={"train_total": train_sum},
    ).fillna(0, ["train_below", "test_below"])

    reaches_percentile = 100 * (
        F.col("train_below") + F.col("train")
    ) >= percentile * F.col("train_total")
    has_enough_data = F.sum("train") >= min_train_events
    allowed_lateness = F.min(F.when(reaches_percentile, F.col("lateness")))
    test_covered = F.min(
        F.when(reaches_percentile, F.col("test_below") + F.col("test"))
    )
    fallback_misses = F.when(
        F.col("lateness") > to_micros(fallback), F.col("test")
    ).otherwise(0)
    return cumulative_df.groupBy(*feed.keys).agg(
        F.sum("train").alias("train_readings"),
        F.when(has_enough_data, allowed_lateness)
        .otherwise(to_micros(fallback))
        .alias("allowance_micros"),
        F.sum("test").alias("test_readings"),
        F.when(has_enough_data, F.sum("test") - test_covered)
        .otherwise(F.sum(fallback_misses))
        .alias("test_missed"),
    )
