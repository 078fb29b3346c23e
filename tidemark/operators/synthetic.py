"""Deterministic load-test data: realistic sensor readings with late and duplicate events."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.functions.numbers import uniform_integer
from tidemark.functions.time import SECOND, to_micros
from tidemark.operators.running import (
    MergeableAggregate,
    SlicedOrder,
    with_running_aggregates,
)
from tidemark.operators.skew import with_optimizer_barrier, first_row_per_group

# Synthetic measurement ranges (degrees Celsius and percent) and the maximum simulated lateness.
TEMPERATURE_RANGE = (20, 30)
HUMIDITY_RANGE = (30, 50)
MAX_LATENESS_SECONDS = 10

# Constants for Knuth's 32-bit multiplicative hash.
_HASH_MULTIPLIER = 2654435761
_HASH_RANGE = 2**32


def with_synthetic_readings(
    df: DataFrame, id_column: str, sensors: int = 10, seed: int = 0
) -> DataFrame:
    """Add a uniform ``sensor_id``, ``temperature`` and ``humidity`` to a table or stream of ids."""
    if sensors < 1:
        raise ValueError("there must be at least one sensor")
    row_id = F.col(id_column).cast("bigint")

    def generate_measurement(name: str, low: int, high: int) -> Column:
        return uniform_integer(row_id, seed, name, 100 * low, 100 * high) / 100

    return df.withColumns(
        {
            "sensor_id": uniform_integer(row_id, seed, "sensor_id", 1, sensors).cast(
                "int"
            ),
            "temperature": generate_measurement("temperature", *TEMPERATURE_RANGE),
            "humidity": generate_measurement("humidity", *HUMIDITY_RANGE),
        }
    )


def with_disorder(
    df: DataFrame,
    keys: Sequence[str],
    time_column: str,
    id_column: str,
    like: DataFrame | None = None,
) -> DataFrame:
    """Add an ``event_time`` that makes about 50% of rows late, 25% duplicates and 25% on time.

    Each key has a watermark, which its first row and on-time rows advance to their ``time_column``.
    Late rows get a timestamp 1 to 10 seconds before the watermark; all others get the watermark.
    ``id_column`` is a unique integer that orders the rows and determines each row's category.
    ``like`` is a DataFrame with roughly the same keys and ids as ``df`` that is cheaper to sample.
    """
    # Use the multiplier's negative equivalent modulo 2^32 to avoid 64-bit overflow.
    low_bits = F.pmod(F.col(id_column), F.lit(_HASH_RANGE))
    id_hash = F.pmod(low_bits * (_HASH_MULTIPLIER - _HASH_RANGE), F.lit(_HASH_RANGE))
    bucket = F.shiftright(id_hash, 30)
    on_time_ts = F.when(bucket == 3, F.col(time_column))

    running_df = with_running_aggregates(
        with_optimizer_barrier(df),
        SlicedOrder(df if like is None else like, keys, [id_column]),
        {
            "_first": MergeableAggregate(F.min, F.struct(id_column, time_column)),
            "_fresh": MergeableAggregate(F.max, on_time_ts),
        },
    )
    watermark = F.greatest(
        F.coalesce(F.col("_first")[time_column], time_column), "_fresh", on_time_ts
    )
    is_late = (bucket < 2) & F.col("_first").isNotNull()
    seconds_late = F.when(
        is_late, F.shiftright(id_hash, 8) % MAX_LATENESS_SECONDS + 1
    ).otherwise(0)
    event_time = F.timestamp_micros(
        F.unix_micros(watermark) - seconds_late * to_micros(SECOND)
    )
    return running_df.withColumn("event_time", event_time).drop("_first", "_fresh")


def events_as_disordered_readings(events_df: DataFrame) -> DataFrame:
    """Deduplicate an event log and convert it to out-of-order readings, with users as sensors."""
    valid_df = events_df.dropna(subset=["user_id", "ts"]).withColumnsRenamed(
        {"user_id": "sensor_id", "value": "temperature"}
    )
    order_by = ["ts", "sensor_id", F.isnull("temperature"), "temperature"]
    deduplicated_df = first_row_per_group(valid_df, ["event_id"], order_by)
    return with_disorder(
        deduplicated_df, ["sensor_id"], "ts", "event_id", like=valid_df
    )
