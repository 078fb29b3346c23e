"""Deduplication rules for batch DataFrames. Streaming jobs apply them to each micro-batch.

A key's high-water mark (*mark*) is its latest accepted event time. The rules differ in when it
advances::

    event times (| separates batches)    first_arrivals     batched     strict
    10, 10, 5                            10, 5              10, 5       10
    10 | 5                               10, 5              10          10

A dropped row's event time never exceeds the mark. The mark is therefore simply the maximum over
all earlier rows, accepted or not, so no rule has to process a key's rows sequentially.
"""

from enum import StrEnum

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.feeds import Feed
from tidemark.functions.time import elapsed_micros, timestamp_literal
from tidemark.operators.running import (
    MergeableAggregate,
    SlicedOrder,
    preceding_frame,
    with_running_aggregates,
)
from tidemark.operators.skew import (
    with_optimizer_barrier,
    first_row_per_group,
    lookup_join,
    align_key_types,
)
from tidemark.sources.workspace import materialize


class Rule(StrEnum):
    """Controls when a key's high-water mark advances."""

    BATCHED = "batched"
    """After each arrival window, so out-of-order events within a window are kept."""

    STRICT = "strict"
    """After each row, so an event must be newer than every earlier arrival."""

    PER_RUN = "per-run"
    """After each run or micro-batch, regardless of how much data it read."""


def distinct_arrivals(df: DataFrame, feed: Feed) -> DataFrame:
    """Return rows that have a key and an event time, dropping duplicates of the same arrival."""
    return df.filter(feed.is_complete()).dropDuplicates(feed.order)


def first_arrivals(df: DataFrame, feed: Feed) -> DataFrame:
    """Return the first arrival for each key and event time, regardless of lateness."""
    return first_row_per_group(df.filter(feed.is_complete()), feed.identity, feed.order)


def first_arrivals_with_counts(df: DataFrame, feed: Feed) -> DataFrame:
    """Return ``first_arrivals`` with ``arrivals``, the number of distinct arrivals per event."""
    arrival_count = F.count("*").alias("arrivals")
    events_df = first_row_per_group(
        distinct_arrivals(df, feed), feed.identity, feed.order, arrival_count
    )
    return with_optimizer_barrier(events_df)


def compute_batch_marks(
    df: DataFrame, feed: Feed, marks: DataFrame | None = None, *, combined: bool = False
) -> DataFrame:
    """Compute ``mark`` per key and ``batch``: the key's maximum event time in earlier batches.

    Saved ``marks`` (keys and ``latest_time``) precede every batch unless they specify their own
    ``batch``. Set ``combined`` if ``df`` is pre-aggregated to one row per key and batch; it is then
    re-aggregated only to merge in saved marks.
    """
    times_df = df.select(*feed.keys, "batch", F.col(feed.time).alias("latest_time"))
    if marks is not None:
        times_df = times_df.unionByName(marks, allowMissingColumns=True)
    if marks is not None or not combined:
        times_df = times_df.groupBy(*feed.keys, "batch").agg(
            F.max("latest_time").alias("latest_time")
        )
    window = preceding_frame(Window.partitionBy(*feed.keys).orderBy("batch"))
    return times_df.select(
        *feed.keys, "batch", F.max("latest_time").over(window).alias("mark")
    )


def first_arrivals_with_batch_mark(df: DataFrame, feed: Feed) -> DataFrame:
    """Return ``first_arrivals`` with each row's ``batch`` and that batch's ``mark``, if any."""
    batch = feed.batch_start()
    batch_marks_df = compute_batch_marks(
        df.filter(feed.is_complete()).withColumn("batch", batch), feed
    )
    events_df = first_arrivals(df, feed).withColumn("batch", batch)
    return lookup_join(events_df, batch_marks_df, [*feed.keys, "batch"])


def with_running_mark(
    df: DataFrame,
    feed: Feed,
    marks: DataFrame | None = None,
    raw: DataFrame | None = None,
) -> DataFrame:
    """Add ``mark``: the maximum event time over the key's earlier arrivals and saved ``marks``.

    ``df`` must not contain duplicate arrivals. Duplicates don't advance a mark, so pass the input
    from before deduplication as ``raw`` to avoid computing the deduplication twice.
    """
    raw = df if raw is None else raw.filter(feed.is_complete())
    return _with_mark(df, feed, SlicedOrder(raw, feed.keys, feed.order), marks, raw)


def with_disorder_flags(df: DataFrame, feed: Feed) -> DataFrame:
    """Return ``distinct_arrivals`` with columns that flag duplicate and out-of-order events.

    ``is_repeat`` is true if the same event arrived earlier. ``overtaken_at`` is when the key's
    first row with an equal or later event time arrived, or null if no earlier arrival had one.
    Together they determine whether a row is kept under any rule and batch length: the batched rule
    drops rows whose ``overtaken_at`` is in an earlier batch, the strict rule all where it is set.
    """
    raw = df.filter(feed.is_complete()).withColumn("_age", _age(feed))
    newest_first = SlicedOrder(raw, feed.keys, ["_age", *feed.order])
    arrivals_df = _dedup_hot_keys(raw, feed, newest_first)
    sort_key = F.struct(*newest_first.order)
    arrival = F.struct(*feed.order)
    aggregates = {
        "_previous": MergeableAggregate(F.max, sort_key),
        "_earliest": MergeableAggregate(F.min, arrival),
    }
    earliest = F.col("_earliest")
    return (
        with_running_aggregates(arrivals_df, newest_first, aggregates, totals_from=raw)
        .filter(~F.equal_null("_previous", sort_key))
        .select(
            *df.columns,
            F.equal_null("_previous._age", "_age").alias("is_repeat"),
            F.when(earliest < arrival, earliest[feed.arrival]).alias("overtaken_at"),
        )
    )


def is_after_mark(feed: Feed, mark: Column | str = "mark") -> Column:
    """Check whether the event time is after both the feed's floor and the nullable ``mark``."""
    return F.col(feed.time) > F.greatest(mark, timestamp_literal(feed.floor))


def lateness(feed: Feed, mark: Column | str = "mark") -> Column:
    """Return how far the event time lags the mark in microseconds; 0 if not late or no mark."""
    return F.greatest(elapsed_micros(feed.time, mark), F.lit(0))


def dedup_batched(
    df: DataFrame,
    feed: Feed,
    marks: DataFrame | None = None,
    batch: Column | None = None,
) -> DataFrame:
    """Keep each event's first arrival if it is newer than all its key's events in earlier batches.

    Each key's rows are scanned in descending event time, so anything that can disqualify a row
    precedes it: an earlier arrival of the event, a newer event in an earlier batch, or a saved mark.

    Args:
        marks: Initial high-water marks, as keys and ``latest_time``. A key may have several. A mark
            with a ``batch`` is treated as an event that already arrived in that batch.
        batch: Each row's batch. Defaults to the feed's arrival windows. Must be non-null and
            non-decreasing in arrival order.
    """
    _check_reserved_columns(df, "batch", "mark")
    event_time = F.col(feed.time)
    raw = _filter_eligible_rows(df, feed).withColumns(
        {"batch": feed.batch_start() if batch is None else batch, "_age": _age(feed)}
    )
    newest_first = SlicedOrder(raw, feed.keys, ["_age", *feed.order])
    candidates_df = _dedup_hot_keys(raw, feed, newest_first)
    aggregates = {
        "_time_before": MergeableAggregate(F.min, event_time),
        "_first_batch": MergeableAggregate(F.min, F.col("batch")),
    }
    is_accepted = ~F.equal_null(event_time, "_time_before") & F.expr(
        "(_first_batch < batch) IS NOT TRUE"
    )
    if marks is not None:
        mark_events_df = _marks_to_events(marks, df, feed).withColumn(
            "_age", _age(feed)
        )
        raw = raw.unionByName(mark_events_df, allowMissingColumns=True)
        candidates_df = candidates_df.unionByName(
            mark_events_df, allowMissingColumns=True
        )
        aggregates["mark"] = MergeableAggregate(
            F.max, F.when(F.isnull("batch"), event_time)
        )
        is_accepted &= F.isnull("mark") & F.isnotnull(feed.arrival)
    annotated_df = with_running_aggregates(
        candidates_df, newest_first, aggregates, totals_from=raw
    )
    return annotated_df.filter(is_accepted).select(*df.columns)


def dedup_strict(
    df: DataFrame, feed: Feed, marks: DataFrame | None = None
) -> DataFrame:
    """Keep rows that are newer than every earlier arrival for their key."""
    _check_reserved_columns(df, "mark")
    raw = _filter_eligible_rows(df, feed)
    arrival_order = SlicedOrder(raw, feed.keys, feed.order)
    marked_df = _with_mark(
        _dedup_hot_keys(raw, feed, arrival_order), feed, arrival_order, marks, raw
    )
    return marked_df.filter(is_after_mark(feed)).drop("mark")


def dedup(
    df: DataFrame,
    feed: Feed,
    rule: Rule | str = Rule.BATCHED,
    marks: DataFrame | None = None,
) -> DataFrame:
    """Drop duplicate and late events according to ``rule``. Remaining rows are unchanged.

    The key and time columns are scanned more than once, so cache or materialize expensive inputs.
    The batched and strict rules eagerly sample the input to detect hot keys.
    """
    rule = Rule(rule)
    if rule is Rule.STRICT:
        return dedup_strict(df, feed, marks)
    if rule is Rule.BATCHED:
        return dedup_batched(df, feed, marks)
    events_df = first_arrivals(df.filter(feed.is_after_floor()), feed)
    return (
        events_df
        if marks is None
        else filter_after_marks(events_df, feed, marks).drop("mark")
    )


def filter_after_marks(df: DataFrame, feed: Feed, marks: DataFrame) -> DataFrame:
    """Return rows newer than their key's saved high-water mark, which is added as ``mark``.

    Does not deduplicate. Also supports streaming DataFrames.
    """
    _check_reserved_columns(df, "mark")
    latest_marks_df = marks.groupBy(*feed.keys).agg(F.max("latest_time").alias("mark"))
    return (
        lookup_join(_filter_eligible_rows(df, feed), latest_marks_df, feed.keys, "left")
        .withColumn("mark", F.greatest("mark", timestamp_literal(feed.floor)))
        .filter(F.col(feed.time) > F.col("mark"))
    )


def find_suppressed_events(df: DataFrame, feed: Feed) -> DataFrame:
    """Find events the batched rule drops only because a future timestamp advanced their mark."""
    affected_keys_df = df.filter(feed.is_future()).select(*feed.keys).distinct()
    affected_df = materialize(
        lookup_join(df, affected_keys_df, feed.keys, "left_semi"), "silenced"
    )
    published_df = dedup_batched(affected_df.select(feed.timing), feed)
    expected_df = dedup_batched(affected_df.filter(~feed.is_future()), feed)
    return expected_df.join(published_df, feed.identity, "left_anti").select(
        *df.columns
    )


def _filter_eligible_rows(df: DataFrame, feed: Feed) -> DataFrame:
    return df.filter(feed.is_complete() & feed.is_after_floor())


def _dedup_hot_keys(df: DataFrame, feed: Feed, sliced_order: SlicedOrder) -> DataFrame:
    """Deduplicate arrivals of hot keys early, so their duplicates don't all land in one slice."""
    if sliced_order.is_flooded is None:
        return df
    deduped_df = first_row_per_group(
        df.filter(sliced_order.is_flooded), feed.order, feed.identity
    )
    return df.filter(~sliced_order.is_flooded).unionByName(deduped_df)


def _age(feed: Feed) -> Column:
    """Return a sort key that orders events newest first."""
    return -F.unix_micros(feed.time)


def _with_mark(
    df: DataFrame,
    feed: Feed,
    arrival_order: SlicedOrder,
    marks: DataFrame | None,
    raw: DataFrame,
) -> DataFrame:
    seeds_df = (
        None
        if marks is None
        else marks.select(*feed.keys, F.col("latest_time").alias("mark"))
    )
    aggregates = {"mark": MergeableAggregate(F.max, F.col(feed.time))}
    return with_running_aggregates(
        df, arrival_order, aggregates, seeds=seeds_df, totals_from=raw
    )


def _marks_to_events(marks: DataFrame, df: DataFrame, feed: Feed) -> DataFrame:
    """Convert saved marks to events with no arrival, which sort before rows with the same time."""
    batch_columns = ["batch"] if "batch" in marks.columns else []
    aligned_df = align_key_types(marks, df, feed.keys)
    return with_optimizer_barrier(
        aligned_df.select(
            *feed.keys, F.col("latest_time").alias(feed.time), *batch_columns
        )
    )


def _check_reserved_columns(df: DataFrame, *reserved_names: str) -> None:
    conflicts = [name for name in df.columns if name.lower() in reserved_names]
    if conflicts:
        raise ValueError(
            f"rename the columns {conflicts}; deduplication uses these names itself"
        )
