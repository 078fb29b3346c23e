"""Approximate daily metrics from bounded-size sketches, using one scan and minimal shuffle."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.feeds import Feed
from tidemark.functions.time import SECOND, elapsed_micros, to_micros, utc_date

PERCENTILES = (50, 75, 90, 95, 99)

# 2^15 HyperLogLog registers: at most 32 KB per sketch, and a standard error below 0.6%.
_LOG_REGISTERS = 15
# The relative rank error of an approximate percentile is at most 1 / _RANK_ACCURACY.
_RANK_ACCURACY = 5000
# With this many top-k counters, a key's count error is below 0.05% of the day's rows.
_KEY_COUNTERS = 10_000


def daily_sketches(df: DataFrame, feed: Feed) -> DataFrame:
    """Compute the row count and HyperLogLog sketches of events and keys per UTC arrival date."""
    return (
        df.filter(feed.is_complete())
        .groupBy(utc_date(feed.arrival).alias("arrival_date"))
        .agg(
            F.count("*").alias("row_count"),
            F.hll_sketch_agg(F.xxhash64(*feed.identity), _LOG_REGISTERS).alias(
                "events"
            ),
            F.hll_sketch_agg(F.xxhash64(*feed.keys), _LOG_REGISTERS).alias("keys"),
        )
    )


def estimate_duplicate_rates(sketches_df: DataFrame) -> DataFrame:
    """Estimate daily and cumulative distinct counts from the output of ``daily_sketches``.

    Multiple sketches for the same date are merged.
    """
    # An unpartitioned window is safe here because there is only one row per day.
    cumulative_events = F.hll_union_agg("events").over(Window.orderBy("arrival_date"))
    return (
        sketches_df.groupBy("arrival_date")
        .agg(
            F.sum("row_count").alias("row_count"),
            F.hll_union_agg("events").alias("events"),
            F.hll_union_agg("keys").alias("keys"),
        )
        .select(
            "arrival_date",
            "row_count",
            F.hll_sketch_estimate("events").alias("distinct_readings"),
            F.hll_sketch_estimate("keys").alias("distinct_sensors"),
            F.hll_sketch_estimate(cumulative_events).alias("distinct_to_date"),
        )
    )


def estimate_delay_percentiles(
    df: DataFrame, feed: Feed, percentiles: Sequence[int] = PERCENTILES
) -> DataFrame:
    """Estimate percentiles of the event-to-arrival delay, in seconds, per UTC arrival date."""
    delay_seconds = elapsed_micros(feed.time, feed.arrival) / to_micros(SECOND)
    delay_percentiles = F.percentile_approx(
        delay_seconds, [pct / 100 for pct in percentiles], _RANK_ACCURACY
    )
    return (
        df.filter(feed.is_complete())
        .groupBy(utc_date(feed.arrival).alias("arrival_date"))
        .agg(F.count("*").alias("row_count"), delay_percentiles.alias("delays"))
        .select("*", F.posexplode(F.lit(list(percentiles))).alias("place", "pct"))
        .select(
            "arrival_date",
            "pct",
            "row_count",
            F.get("delays", "place").alias("delay_seconds"),
        )
    )


def find_hot_keys(
    df: DataFrame, key_col: str, arrival_col: str, min_fraction: float = 0.01
) -> DataFrame:
    """Find keys that account for at least ``min_fraction`` of a UTC day's rows.

    Counts are approximate, so less frequent keys may be included, but none below half that fraction.
    """
    threshold = 0.75 * min_fraction
    k = int(1 / threshold) + 1
    num_counters = max(_KEY_COUNTERS, 50 * k)
    top_k = F.call_function(
        "approx_top_k", F.col(key_col), F.lit(k), F.lit(num_counters)
    )
    return (
        df.filter(F.col(key_col).isNotNull())
        .groupBy(utc_date(arrival_col).alias("arrival_date"))
        .agg(top_k.alias("top"), F.count("*").alias("day_rows"))
        .select("arrival_date", F.inline("top").alias(key_col, "est_rows"), "day_rows")
        .filter(F.col("est_rows") >= threshold * F.col("day_rows"))
    )
