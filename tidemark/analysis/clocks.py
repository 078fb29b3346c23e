"""Detect clock drift, stuck clocks and forward clock jumps."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.feeds import Feed
from tidemark.functions.numbers import finite_or_null
from tidemark.functions.time import (
    DAY,
    HOUR,
    SECOND,
    elapsed_micros,
    timestamp_literal,
    to_micros,
    window_start,
)
from tidemark.operators.dedup import distinct_arrivals
from tidemark.operators.running import (
    MergeableAggregate,
    SlicedOrder,
    with_running_aggregates,
)
from tidemark.operators.skew import (
    with_optimizer_barrier,
    first_row_per_group,
    lookup_join,
)
from tidemark.sources.tables import get_time_range


def compute_hourly_leads(df: DataFrame, feed: Feed) -> DataFrame:
    """Compute the maximum ``lead`` (event minus arrival time, in seconds) per key and arrival ``hour``.

    Delivery delays only reduce the lead, so the maximum is the best estimate of the clock offset.
    ``seen_at`` is that event's arrival time. Leads over one day in either direction are excluded.
    """
    lead_micros = elapsed_micros(feed.arrival, feed.time)
    return (
        df.filter(feed.is_complete() & (F.abs(lead_micros) <= to_micros(DAY)))
        .groupBy(*feed.keys, window_start(feed.arrival, HOUR).alias("hour"))
        .agg(
            (F.max(lead_micros) / to_micros(SECOND)).alias("lead"),
            F.max_by(feed.arrival, F.struct(lead_micros, feed.arrival)).alias(
                "seen_at"
            ),
        )
    )


def fit_clock_drift(df: DataFrame, feed: Feed, min_points: int = 3) -> DataFrame:
    """Estimate each key's mean clock offset and daily drift by least squares on its hourly leads."""
    # Measure days from the key's first hour, because large x values would lose precision.
    elapsed_days = elapsed_micros(
        F.min("hour").over(Window.partitionBy(*feed.keys)), "hour"
    ) / to_micros(DAY)
    return (
        compute_hourly_leads(df, feed)
        .withColumn("day", elapsed_days)
        .groupBy(*feed.keys)
        .agg(
            F.count("*").alias("points"),
            F.avg("lead").alias("offset_seconds"),
            F.regr_slope("lead", "day").alias("drift_seconds_per_day"),
        )
        .filter(F.col("points") >= min_points)
    )


def find_blocked_keys(df: DataFrame, feed: Feed) -> DataFrame:
    """Find keys whose high-water mark is in the future.

    Returns the row that set each mark and the number of rows ``blocked`` since it arrived.
    """
    timing_df = df.select(feed.timing).filter(feed.is_complete())
    _, latest_arrival = get_time_range(timing_df, feed.arrival)
    future_df = timing_df.filter(
        F.col(feed.time) > timestamp_literal(latest_arrival + feed.future_tolerance)
    )
    future_marks_df = first_row_per_group(
        future_df, feed.keys, [-F.unix_micros(feed.time), *feed.order]
    ).select(
        *feed.keys,
        F.col(feed.time).alias("mark"),
        *(F.col(name).alias(f"culprit_{name}") for name in feed.tiebreak),
        F.col(feed.arrival).alias("silenced_since"),
    )
    is_blocked = feed.batch_start() > F.col("silenced_since")
    return (
        lookup_join(timing_df, future_marks_df, feed.keys)
        .distinct()
        .groupBy(*future_marks_df.columns)
        .agg(F.count_if(is_blocked).alias("blocked"))
    )


def find_stuck_clock_runs(
    df: DataFrame, feed: Feed, measurement_col: str, min_length: int = 5
) -> DataFrame:
    """Find runs of consecutive arrivals for a key that share the same event time.

    Runs need at least ``min_length`` arrivals, and never fewer than two. ``distinct_values``
    counts the distinct finite values of ``measurement_col``: many suggest a stuck clock, while
    a single value suggests a retry loop.
    """
    arrival_order = SlicedOrder(df, feed.keys, feed.order)
    row_count = MergeableAggregate(F.sum, F.lit(1))
    previous_row = MergeableAggregate(F.max, F.struct(*feed.order, feed.time, "value"))
    value = finite_or_null(measurement_col).alias("value")
    arrivals_df = distinct_arrivals(df.select(*feed.timing, value), feed)
    numbered_df = with_running_aggregates(
        with_optimizer_barrier(arrivals_df),
        arrival_order,
        {"previous": previous_row, "rows_before": row_count},
    )
    duplicates_df = numbered_df.filter(F.col("previous")[feed.time] == F.col(feed.time))

    # Gaps and islands: both counts increase together within a run, so their difference identifies
    # it. Each duplicate also carries the previous row, so the run's first row is included.
    run_id = F.col("rows_before") - F.coalesce("repeats_before", F.lit(0))
    return (
        with_running_aggregates(
            with_optimizer_barrier(duplicates_df),
            arrival_order,
            {"repeats_before": row_count},
        )
        .withColumn("value", F.explode(F.array("value", "previous.value")))
        .groupBy(*feed.identity, run_id)
        .agg(
            F.min("previous").alias("first"),
            F.max(feed.arrival).alias("ended_at"),
            (F.max("rows_before") - F.min("rows_before") + 2).alias("readings"),
            F.count_distinct("value").alias("distinct_values"),
        )
        .filter(F.col("readings") >= min_length)
        .select(
            *(F.col("first")[name].alias(f"first_{name}") for name in feed.tiebreak),
            *feed.keys,
            feed.time,
            F.col("first")[feed.arrival].alias("started_at"),
            "ended_at",
            "readings",
            "distinct_values",
        )
    )
