"""Drop near-duplicates: retries with slightly later timestamps, which exact deduplication misses."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.feeds import Feed
from tidemark.functions.chains import (
    compute_slice_transitions,
    select_retained_rows,
    resolve_openings,
)
from tidemark.functions.time import to_micros, window_start
from tidemark.operators.dedup import first_arrivals_with_counts


def downsample(
    df: DataFrame, feed: Feed, gap: timedelta, gaps_per_slice: int = 64
) -> DataFrame:
    """Keep each key's earliest event, then every event at least ``gap`` after the last kept one.

    ``absorbed`` counts the rows dropped in favour of a retained row; exact duplicates count once.

    Whether an event is retained depends on all earlier events, and a hot key may never be idle for
    a full gap. To parallelize the work, event time is split into slices. The first pass computes
    each slice's transition from every possible start state to the next slice's start state. These
    small transition tables are chained per key, so the second pass can downsample each slice
    independently. Both passes stream sorted rows and buffer at most one gap of timestamps,
    regardless of slice size.
    """
    if gap <= timedelta(0) or gaps_per_slice < 1:
        raise ValueError("gap and gaps_per_slice must be positive")
    gap_micros = to_micros(gap)
    slice_micros = to_micros(gap) * gaps_per_slice
    events_df = first_arrivals_with_counts(df, feed)
    slice_start = F.unix_micros(window_start(feed.time, gap * gaps_per_slice))
    slice_offset = (F.unix_micros(feed.time) - slice_start).alias("since_start")
    offsets_df = events_df.select(
        *feed.keys, "arrivals", slice_start.alias("start"), slice_offset
    )

    slice_keys = ["start", *feed.keys]
    openings_df = _find_slice_openings(offsets_df, feed, gap_micros, slice_micros)
    joined_df = _with_overlap(offsets_df, feed, gap_micros, slice_micros).join(
        openings_df, slice_keys, "left"
    )
    slice_window = Window.partitionBy(*slice_keys).orderBy("since_start")
    arrivals_through_gap, preceding_arrivals = (
        F.sum("arrivals").over(
            slice_window.rangeBetween(Window.unboundedPreceding, frame_end)
        )
        for frame_end in (gap_micros - 1, -1)
    )
    candidates_df = (
        joined_df.select(
            *slice_keys,
            "since_start",
            F.coalesce("opening", F.lit(0)).alias("opening"),
            preceding_arrivals.isNull().alias("begins"),
            (arrivals_through_gap - F.coalesce(preceding_arrivals, F.lit(0)) - 1).alias(
                "absorbed"
            ),
        )
        .filter(F.col("since_start") < slice_micros)
        .sortWithinPartitions(*slice_keys, "since_start")
    )
    retained_df = candidates_df.mapInArrow(
        lambda batches: select_retained_rows(batches, gap_micros, slice_micros),
        candidates_df.schema,
    )
    event_time = F.timestamp_micros(F.col("start") + F.col("since_start")).alias(
        feed.time
    )
    retained_df = retained_df.select(*feed.keys, event_time, "absorbed")
    return events_df.join(retained_df, feed.identity).select(*df.columns, "absorbed")


def _with_overlap(
    offsets_df: DataFrame, feed: Feed, gap_micros: int, slice_micros: int
) -> DataFrame:
    """Copy events in a slice's first gap to the previous slice, where they may count as absorbed."""
    shifts = F.when(
        F.col("since_start") < gap_micros, F.lit([0, slice_micros])
    ).otherwise(F.lit([0]))
    return offsets_df.withColumn("_shift", F.explode(shifts)).select(
        *feed.keys,
        "arrivals",
        F.expr("start - _shift").alias("start"),
        F.expr("since_start + _shift").alias("since_start"),
    )


def _find_slice_openings(
    offsets_df: DataFrame, feed: Feed, gap_micros: int, slice_micros: int
) -> DataFrame:
    """Compute ``opening``, the earliest offset in a slice at which an event can be retained.

    Covers the slices that may overlap the gap after the previous slice's last retained event.
    """
    slice_keys = ["start", *feed.keys]
    previous_offset = F.lag("since_start").over(
        Window.partitionBy(*slice_keys).orderBy("since_start")
    )
    sorted_df = offsets_df.select(
        *slice_keys,
        "since_start",
        previous_offset.isNull().alias("begins"),
        (previous_offset.isNull() | (previous_offset < gap_micros)).alias("may_open"),
    ).sortWithinPartitions(*slice_keys, "since_start")
    transition = F.lit(None).cast(
        "struct<up_to: array<bigint>, next_opening: array<bigint>>"
    )
    transition_schema = offsets_df.select(
        *slice_keys, transition.alias("handover")
    ).schema
    previous_start = F.lag("start").over(
        Window.partitionBy(*feed.keys).orderBy("start")
    )
    transitions_df = (
        sorted_df.mapInArrow(
            lambda batches: compute_slice_transitions(
                batches, gap_micros, slice_micros
            ),
            transition_schema,
        )
        .withColumn("start", F.col("start") + slice_micros)
        .repartition(*feed.keys)
        .withColumn("continues", previous_start == F.col("start") - slice_micros)
        .sortWithinPartitions(*feed.keys, "start")
    )
    output_schema = offsets_df.select(
        *slice_keys, F.col("start").alias("opening")
    ).schema
    return transitions_df.mapInArrow(resolve_openings, output_schema)
