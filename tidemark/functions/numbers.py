"""Column expressions for numeric values and deterministic random numbers."""

import json
import math
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def finite_or_null(col_name: str) -> Column:
    """Replace NaN and infinite values with null."""
    # Spark sorts NaN above infinity, so one comparison excludes NaN and both infinities.
    return F.when(F.abs(col_name) < math.inf, F.col(col_name))


def uniform_integer(
    row_id: Column, seed: int, salt: str, low: int, high: int
) -> Column:
    """Hash the row ID, seed and salt to an integer from ``low`` to ``high``, inclusive.

    Unlike ``rand``, the result does not depend on row order or partitioning.
    """
    return (
        F.pmod(F.xxhash64(F.lit(seed), F.lit(salt), row_id), F.lit(high - low + 1))
        + low
    )


def format_scientific(number: Column) -> Column:
    """Format a finite double like ``1.5E22``, using the fewest digits that round-trip."""
    candidates = F.array(
        *(F.format_string(f"%.{digits}E", number) for digits in (14, 15, 16))
    )
    shortest = F.get(
        F.filter(candidates, lambda text: text.try_cast("double") == number), 0
    )
    return F.regexp_replace(shortest, r"(\.\d+?)0*E\+?(-?)0*", "$1E$2")


def bucketize(value: Column, boundaries: Sequence[int]) -> Column:
    """Count the sorted ``boundaries`` at or below ``value`` using binary search."""
    # Serialise as JSON to send thousands of boundaries to the JVM in a single call.
    boundary_array = F.from_json(F.lit(json.dumps(list(boundaries))), "array<bigint>")
    strides = F.lit(
        [1 << bit for bit in reversed(range(len(boundaries).bit_length() + 1))]
    )

    def advance(acc: Column, stride: Column) -> Column:
        return F.when(
            F.get(boundary_array, acc + stride - 1) <= value, acc + stride
        ).otherwise(acc)

    return F.aggregate(strides, F.lit(0), advance)
