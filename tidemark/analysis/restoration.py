"""Estimate the true event times of readings from faulty clocks."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.analysis.clocks import compute_hourly_leads
from tidemark.feeds import Feed
from tidemark.functions.time import (
    DAY,
    MINUTE,
    SECOND,
    elapsed_micros,
    timestamp_literal,
    to_micros,
    window_start,
)
from tidemark.operators.dedup import distinct_arrivals
from tidemark.operators.skew import lookup_join

# A lead or lag of up to this many seconds is treated as delivery jitter and is not corrected.
NOISE_SECONDS = 15
# Maximum plausible clock drift, as a fraction of elapsed time.
MAX_DRIFT = 0.005
# Time zones differ from UTC by multiples of this many seconds.
ZONE_STEP_SECONDS = 900
# Minimum number of distinct measurements for one event time that indicates a stuck clock.
STUCK_CLOCK_VARIANTS = 5
# Event times within this interval after the feed's floor are treated as uptime since a restart.
MAX_UPTIME = 365 * DAY
# A device is assumed to restart at most once per arrival window of this length.
RESTART_WINDOW = 10 * MINUTE


def restore_times(
    df: DataFrame, feed: Feed, measurement_cols: Sequence[str]
) -> DataFrame:
    """Add ``restored_time`` and the detected clock ``fault`` to each row with a key and event time.

    ======== =========================================== ===================================
    fault    symptom                                     restored time
    ======== =========================================== ===================================
    unset    event time at or before the floor           arrival time
    stuck    same event time with changing measurements  arrival time
    reset    event time shortly after the floor          restart time plus uptime
    jump     event time after the arrival time           arrival time
    offset   constant error, e.g. a clock on local time  event time minus the offset
    drift    linearly growing error                      event time minus error at that time
    none     only normal delivery delay                  original event time
    ======== =========================================== ===================================

    Rows with the same key, event time and measurements get the same restored time, and late events
    stay late, so deduplicating on the restored time still drops the expected rows.
    """
    reading_keys = [*feed.identity, "_variant"]
    hashed_df = df.filter(feed.is_complete()).withColumn(
        "_variant", F.xxhash64(F.to_json(F.struct(*measurement_cols)))
    )
    readings_df = (
        hashed_df.groupBy(*reading_keys)
        .agg(F.min(feed.arrival).alias("sent_at"))
        .withColumn("window", _restart_window(feed, "sent_at"))
    )
    events_df = readings_df.groupBy(*feed.identity, "window").agg(
        F.count("*").alias("variants"), F.min("sent_at").alias("first_sent_at")
    )
    enriched_df = lookup_join(readings_df, events_df, [*feed.identity, "window"])
    enriched_df = lookup_join(
        enriched_df, _estimate_restart_shifts(df, feed), [*feed.keys, "window"], "left"
    )
    enriched_df = lookup_join(
        enriched_df, estimate_clock_errors(df, feed), feed.keys, "left"
    )
    corrections_df = enriched_df.select(
        *reading_keys, F.inline(F.array(_classify_clock_fault(feed)))
    )
    return lookup_join(
        distinct_arrivals(hashed_df, feed), corrections_df, reading_keys
    ).drop("_variant")


def estimate_clock_errors(df: DataFrame, feed: Feed) -> DataFrame:
    """Estimate the offset and drift of each key with a systematic clock error.

    ``error`` is the offset in seconds at epoch second ``at``, and ``drift`` is its rate of change.
    """
    hour_count = F.count("*")
    max_lead = F.max("lead")
    min_lead = F.min("lead")
    is_drifting = max_lead - min_lead > NOISE_SECONDS
    is_timezone_offset = (
        F.abs(max_lead - F.round(max_lead / ZONE_STEP_SECONDS) * ZONE_STEP_SECONDS)
        <= NOISE_SECONDS
    )

    # A clock that is ahead is definitely faulty. An apparent lag may just be delivery delay,
    # unless it matches a time zone offset or recurs over multiple hours.
    is_faulty = (
        (max_lead > NOISE_SECONDS)
        | ((max_lead < -NOISE_SECONDS) & (is_timezone_offset | (hour_count > 1)))
        | ((min_lead < -2 * NOISE_SECONDS) & (hour_count > 2))
    )
    # Delays cannot push a lead above the true trend line, so high outliers are evidence of a bad fit.
    has_enough_inliers = hour_count > 2 * F.max("hours_above")
    return (
        _filter_inlier_hours(compute_hourly_leads(df, feed), feed)
        .groupBy(*feed.keys)
        .agg(
            F.avg("x").alias("at"),
            F.when(is_drifting, F.avg("lead")).otherwise(max_lead).alias("error"),
            F.when(is_drifting, F.regr_slope("lead", "x"))
            .otherwise(0.0)
            .alias("drift"),
            (is_faulty & has_enough_inliers).alias("is_credible"),
        )
        .filter("is_credible")
        .drop("is_credible")
    )


def _filter_inlier_hours(leads_df: DataFrame, feed: Feed) -> DataFrame:
    """Keep each key's hours near a robust trend line and count high outliers in ``hours_above``.

    Hours containing only late events are low outliers that would bias a least-squares fit. The
    line uses the span-weighted median slope between consecutive hours and the upper-quartile
    intercept.
    """
    key_window = Window.partitionBy(*feed.keys)
    lead_delta, time_delta = (
        F.col(name) - F.lag(name).over(key_window.orderBy("x"))
        for name in ("lead", "x")
    )
    slope = F.when(F.abs(lead_delta) <= MAX_DRIFT * time_delta, lead_delta / time_delta)
    median_slope = F.coalesce(
        F.percentile("slope", 0.5, F.col("span")).over(key_window), F.lit(0.0)
    )
    intercept = F.expr("percentile_disc(0.75) WITHIN GROUP (ORDER BY level)").over(
        key_window
    )
    return (
        leads_df.withColumn("x", F.unix_seconds("seen_at"))
        .withColumns({"slope": slope, "span": time_delta})
        .withColumn("level", F.col("lead") - median_slope * F.col("x"))
        .withColumn("excess", F.col("level") - intercept)
        .withColumn(
            "hours_above", F.count_if(F.col("excess") > NOISE_SECONDS).over(key_window)
        )
        .filter(F.abs("excess") <= NOISE_SECONDS)
    )


def _is_uptime(feed: Feed) -> Column:
    return feed.is_after_floor() & (
        F.col(feed.time) < timestamp_literal(feed.floor + MAX_UPTIME)
    )


def _restart_window(feed: Feed, arrival_col: str) -> Column:
    """Return the arrival window that distinguishes equal uptimes from different restarts.

    The window is constant for event times that are not uptimes.
    """
    arrival_window = window_start(arrival_col, RESTART_WINDOW)
    return F.when(_is_uptime(feed), arrival_window).otherwise(
        timestamp_literal(feed.floor)
    )


def _estimate_restart_shifts(df: DataFrame, feed: Feed) -> DataFrame:
    """Estimate the uptime-to-wall-clock ``shift`` per key and arrival window.

    The estimate comes from the least delayed event in the window.
    """
    return (
        df.filter(_is_uptime(feed))
        .groupBy(*feed.keys, _restart_window(feed, feed.arrival).alias("window"))
        .agg(F.min(elapsed_micros(feed.time, feed.arrival)).alias("shift"))
    )


def _classify_clock_fault(feed: Feed) -> Column:
    def build_correction(fault: str, restored_time: Column | str) -> Column:
        restored_time = (
            F.col(restored_time) if isinstance(restored_time, str) else restored_time
        )
        return F.struct(
            restored_time.alias("restored_time"), F.lit(fault).alias("fault")
        )

    event_micros = F.unix_micros(feed.time)
    drift = F.col("drift")
    error_seconds = (
        F.col("error") + drift * (event_micros / to_micros(SECOND) - F.col("at"))
    ) / (1 + drift)
    corrected_time = F.timestamp_micros(
        event_micros - F.coalesce(F.ceil(error_seconds * to_micros(SECOND)), F.lit(0))
    )
    is_stuck = (F.col("variants") >= STUCK_CLOCK_VARIANTS) & (
        F.col("sent_at") > F.col("first_sent_at")
    )
    is_ahead = elapsed_micros("first_sent_at", corrected_time) > to_micros(
        2 * NOISE_SECONDS * SECOND
    )
    return (
        F.when(~feed.is_after_floor(), build_correction("unset", "sent_at"))
        .when(is_stuck, build_correction("stuck", "sent_at"))
        .when(
            _is_uptime(feed),
            build_correction(
                "reset", F.timestamp_micros(event_micros + F.col("shift"))
            ),
        )
        .when(is_ahead, build_correction("jump", "first_sent_at"))
        .when(drift == 0, build_correction("offset", corrected_time))
        .when(drift != 0, build_correction("drift", corrected_time))
        .otherwise(build_correction("none", feed.time))
    )
