"""What each rule and setting would keep and cost, measured on stored history."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.feeds import Feed
from tidemark.functions.time import HOUR, SECOND, to_micros, window_start
from tidemark.operators.dedup import (
    first_arrivals_with_batch_mark,
    lateness,
    with_disorder_flags,
)
from tidemark.operators.running import preceding_frame
from tidemark.operators.skew import lookup_join

TRIGGER_SECONDS = (1, 10, 30, 120, 600, 3600)
ALLOWED_LATENESS_SECONDS = (0, 10, 60, 600, 3600, 86400)


def funnel(rows: DataFrame, feed: Feed) -> DataFrame:
    """Per batch: the rows received, and how many were invalid, repeated, late or accepted.

    A row is invalid if it lacks its key or its time.
    """
    timing = rows.select(feed.timing)
    verdict = (
        F.when(~feed.is_complete(), "invalid")
        .when(F.col("is_repeat"), "duplicates")
        .when(_is_kept(feed, feed.batch_length), "accepted")
        .otherwise("late")
    )
    verdicts = ("invalid", "duplicates", "late", "accepted")
    return (
        with_disorder_flags(timing, feed)
        .unionByName(
            timing.filter(~feed.is_complete()).distinct(), allowMissingColumns=True
        )
        .withColumn("verdict", verdict)
        .groupBy(feed.batch_start().alias("batch_start"), *feed.keys)
        .agg(
            F.count("*").alias("received"),
            *(F.count_if(F.col("verdict") == name).alias(name) for name in verdicts),
        )
        .groupBy("batch_start")
        .agg(
            *(F.sum(name).alias(name) for name in ("received", *verdicts)),
            F.count_if(F.col("accepted") > 0).alias("sensors_advanced"),
        )
    )


def rule_comparison(rows: DataFrame, feed: Feed) -> DataFrame:
    """Per key: its rows, and how many of them each of the three rules keeps."""
    return (
        with_disorder_flags(rows.select(feed.timing), feed)
        .groupBy(*feed.keys)
        .agg(
            F.count("*").alias("readings"),
            F.count_if(~F.col("is_repeat")).alias("kept_distinct"),
            F.count_if(_is_kept(feed, feed.batch_length)).alias("kept_batched"),
            F.count_if(feed.is_after_floor() & F.isnull("overtaken_at")).alias(
                "kept_strict"
            ),
        )
    )


def sweep_trigger_intervals(
    rows: DataFrame, feed: Feed, intervals: Sequence[int] = TRIGGER_SECONDS
) -> DataFrame:
    """Per batch length in seconds: the events accepted and lost, and the batches that result."""
    events = F.count_if(feed.is_after_floor() & ~F.col("is_repeat"))

    def outcome(seconds: int) -> Column:
        accepted = F.count_if(_is_kept(feed, seconds * SECOND))
        return F.struct(
            F.lit(seconds).alias("interval_seconds"),
            accepted.alias("accepted"),
            (events - accepted).alias("lost"),
        )

    totals = [F.sum(name).alias(name) for name in ("accepted", "lost")]
    found = (
        with_disorder_flags(rows.select(feed.timing), feed)
        .groupBy(F.unix_seconds(feed.arrival).alias("second"))
        .agg(
            F.count("*").alias("size"),
            F.array(*map(outcome, intervals)).alias("outcomes"),
        )
        .select("second", "size", F.inline("outcomes"))
        .groupBy(
            "interval_seconds", F.floor(F.col("second") / F.col("interval_seconds"))
        )
        .agg(*totals, F.sum("size").alias("size"))
        .groupBy("interval_seconds")
        .agg(
            *totals, F.count("*").alias("batches"), F.max("size").alias("largest_batch")
        )
    )
    asked = rows.sparkSession.tvf.explode(F.lit(list(intervals))).toDF(
        "interval_seconds"
    )
    return asked.join(found, "interval_seconds", "left").fillna(0)


def sweep_allowed_lateness(
    rows: DataFrame, feed: Feed, allowances: Sequence[int] = ALLOWED_LATENESS_SECONDS
) -> DataFrame:
    """Events lost under each allowance in seconds, with a mark per key or one that all share.

    The shared mark is how a watermark behaves. Unset and future times are left out.
    """
    believable = rows.select(feed.timing).filter(feed.is_believable())
    # This window has no partition, but it sees only one row per batch.
    shared_mark = F.max("latest").over(preceding_frame(Window.orderBy("batch")))
    shared_marks = (
        believable.groupBy(feed.batch_start().alias("batch"))
        .agg(F.max(feed.time).alias("latest"))
        .select("batch", shared_mark.alias("shared_mark"))
    )
    behind = {"sensor": lateness(feed), "shared": lateness(feed, "shared_mark")}
    outcomes = [
        F.struct(
            F.lit(scope).alias("scope"),
            F.lit(seconds).alias("allowance_seconds"),
            F.count("*").alias("readings"),
            F.count_if(F.col(scope) > to_micros(seconds * SECOND)).alias("lost"),
        )
        for scope in behind
        for seconds in allowances
    ]
    return (
        lookup_join(
            first_arrivals_with_batch_mark(believable, feed), shared_marks, ["batch"]
        )
        .select(*(value.alias(scope) for scope, value in behind.items()))
        .agg(F.array(*outcomes).alias("outcomes"))
        .select(F.inline("outcomes"))
    )


def compare_state_sizes(rows: DataFrame, feed: Feed) -> DataFrame:
    """Hour by hour, the state it takes to remember every event, against one mark per key."""
    timed = rows.select(feed.timing).filter(feed.is_complete())

    def first_seen(among: DataFrame, identity: Sequence[str], what: str) -> DataFrame:
        hour = window_start(F.min(feed.arrival), HOUR).alias("hour_start")
        return (
            among.groupBy(*identity)
            .agg(hour)
            .select("hour_start", F.lit(what).alias("what"))
        )

    def count(what: str) -> Column:
        return F.count_if(F.col("what") == what)

    # This window has no partition, but it sees only one row per hour.
    to_date = Window.orderBy("hour_start")
    return (
        first_seen(timed, feed.order, "row")
        .union(first_seen(timed, feed.identity, "event"))
        .union(first_seen(timed.filter(feed.is_after_floor()), feed.keys, "key"))
        .groupBy("hour_start")
        .agg(
            count("row").alias("readings"),
            F.sum(count("event")).over(to_date).alias("seen_pairs"),
            F.sum(count("key")).over(to_date).alias("marks"),
        )
    )


def _is_kept(feed: Feed, batch_length: timedelta) -> Column:
    """Whether the batched rule keeps a row of ``with_disorder_flags``."""
    not_overtaken_before = F.coalesce("overtaken_at", feed.arrival)
    is_in_time = not_overtaken_before >= window_start(feed.arrival, batch_length)
    return feed.is_after_floor() & ~F.col("is_repeat") & is_in_time
