"""Per-key running aggregates that handle skew by splitting hot keys evenly across tasks."""

import json
from collections import Counter
from collections.abc import Callable, Mapping, Sequence
from itertools import groupby
from operator import itemgetter
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from tidemark.operators.skew import align_key_types

SLICE_COLUMN = "_slice"
_IS_ROW_COLUMN = "_is_row"

MIN_SLICE_ROWS_SETTING = "spark.tidemark.minSliceRows"
# About 1 MB of shuffle data. Adaptive query execution (AQE) would coalesce smaller slices.
_MIN_SLICE_ROWS = 20_000

# These set the target slice count. A key is hot if it exceeds total rows / slice count.
_SLICES_PER_PARTITION = 4
_MIN_SLICES = 128
_MAX_SLICES = 32_768
_SAMPLES_PER_SLICE = 8


class MergeableAggregate(NamedTuple):
    """An aggregate function that can also merge its own partial results: max, min or sum."""

    aggregate: Callable[[Column | str], Column]
    value: Column


def preceding_frame(window: WindowSpec) -> WindowSpec:
    """Return the window with a frame covering all rows before the current row."""
    return window.rowsBetween(Window.unboundedPreceding, -1)


class SlicedOrder:
    """A per-key sort order that range-partitions hot keys into slices of similar size.

    Slice boundaries come from a bounded sample of ``rows``, which is collected eagerly. They are
    based on row counts rather than time intervals, so a burst at a single timestamp is split too.
    They can be applied to any DataFrame with the same columns, because the sample only affects
    how work is distributed, never the result.

    Attributes:
        is_hot: Whether a row's key is split into slices; None if there are no hot keys.
        is_flooded: Whether a row's key has at least a full slice of rows with equal sort values,
            which cannot be split; None if there are no such keys.
    """

    def __init__(
        self, rows: DataFrame, keys: Sequence[str], order: Sequence[str]
    ) -> None:
        self.keys, self.order = keys, order
        key_hash = F.xxhash64(*keys)
        dtypes = dict(rows.dtypes)
        self._place = [key_hash.alias("_key")]
        self._place += [
            F.unix_micros(c).alias(c) if dtypes[c] == "timestamp" else c for c in order
        ]
        sort_keys_df = rows.select(self._place).dropna()
        self._place_type = sort_keys_df.schema

        sample, samples_per_slice = _sample_rows(sort_keys_df)
        self._cuts, unsplittable_hashes = [], []
        for hash_value, group in groupby(sorted(sample), itemgetter("_key")):
            key_samples = list(group)
            self._cuts += key_samples[samples_per_slice::samples_per_slice]
            if max(Counter(key_samples).values()) >= samples_per_slice:
                unsplittable_hashes.append(hash_value)
        hot_hashes = sorted({boundary["_key"] for boundary in self._cuts})
        self.is_hot = key_hash.isin(hot_hashes) if hot_hashes else None
        self.is_flooded = (
            key_hash.isin(unsplittable_hashes) if unsplittable_hashes else None
        )

    def with_slice(self, rows: DataFrame) -> DataFrame:
        """Add ``SLICE_COLUMN``: the count of boundaries at or before a row, null for non-hot keys."""
        if self.is_hot is None:
            return rows.withColumn(SLICE_COLUMN, F.lit(None).cast("int"))
        # Serialize to JSON so that thousands of boundaries reach the JVM in a single call.
        boundaries_json = json.dumps(
            [boundary.asDict() for boundary in self._cuts], default=str
        )
        rows = rows.withColumns(
            {
                "_cuts": F.from_json(
                    F.lit(boundaries_json), ArrayType(self._place_type)
                ),
                "_place": F.when(self.is_hot, F.struct(self._place)),
                SLICE_COLUMN: F.when(self.is_hot, 0),
            }
        )
        # Binary search, unrolled to one projection per step because lambdas don't support codegen.
        for stride in (
            1 << bit for bit in reversed(range(len(self._cuts).bit_length()))
        ):
            reaches_boundary = f"get(_cuts, {SLICE_COLUMN} | {stride - 1}) <= _place"
            rows = rows.withColumn(
                SLICE_COLUMN,
                F.expr(f"{SLICE_COLUMN} | if({reaches_boundary}, {stride}, 0)"),
            )
        return rows.drop("_cuts", "_place")


def with_running_aggregates(
    rows: DataFrame,
    ordering: SlicedOrder,
    earlier: Mapping[str, MergeableAggregate],
    overall: Mapping[str, MergeableAggregate] | None = None,
    seeds: DataFrame | None = None,
    totals_from: DataFrame | None = None,
) -> DataFrame:
    """Add per-key running aggregates without shuffling all of a hot key's rows to one task.

    Per-slice partial aggregates determine each slice's carryover from the preceding slices. The
    carryover is prepended to the slice as an extra row, so slices can be scanned independently.
    The input rows are shuffled once; without hot keys this is a plain window aggregation. The
    result is partitioned by key and slice. If the input has ``SLICE_COLUMN``, it is populated.

    Args:
        earlier: Columns to add, aggregated over the key's preceding rows (null if there are none).
        overall: Columns to add, aggregated over all of the key's rows.
        seeds: Initial per-key values for the ``earlier`` columns, treated as preceding all ``rows``.
        totals_from: A DataFrame that gives the same totals as ``rows`` and is cheaper to compute.
    """
    overall = overall or {}
    carryover_df = (
        None if seeds is None else align_key_types(seeds, rows, ordering.keys)
    )
    if ordering.is_hot is not None:
        hot_df = (rows if totals_from is None else totals_from).filter(ordering.is_hot)
        carryover_df = _compute_slice_carryover(
            ordering.with_slice(hot_df), ordering.keys, earlier, overall, carryover_df
        )

    # The carryover already holds a hot key's overall aggregates; avoid double-counting its rows.
    values = {
        name: F.when(F.isnull(SLICE_COLUMN), agg.value) for name, agg in overall.items()
    }
    values |= {name: agg.value for name, agg in earlier.items()}
    sliced_df = ordering.with_slice(rows).withColumns(
        {**values, _IS_ROW_COLUMN: F.lit(True)}
    )
    if carryover_df is not None:
        sliced_df = sliced_df.unionByName(carryover_df, allowMissingColumns=True)
    slice_window = Window.partitionBy(*ordering.keys, SLICE_COLUMN)
    return (
        sliced_df.withColumns(
            _build_window_aggregates(
                earlier, overall, slice_window, [_IS_ROW_COLUMN, *ordering.order]
            )
        )
        .filter(_IS_ROW_COLUMN)
        .select(*rows.columns, *earlier, *overall)
    )


def _compute_slice_carryover(
    sliced_df: DataFrame,
    keys: Sequence[str],
    earlier: Mapping[str, MergeableAggregate],
    overall: Mapping[str, MergeableAggregate],
    seeds: DataFrame | None,
) -> DataFrame:
    """Compute each slice's carryover, including seeds. Seeds also pass through for non-hot keys."""
    totals_df = sliced_df.groupBy(*keys, SLICE_COLUMN).agg(
        *(
            agg.aggregate(agg.value).alias(name)
            for name, agg in {**earlier, **overall}.items()
        )
    )
    carryover_exprs = _build_window_aggregates(
        earlier, overall, Window.partitionBy(*keys), [SLICE_COLUMN]
    )
    if seeds is not None:
        totals_df = totals_df.unionByName(seeds, allowMissingColumns=True)
        for name in earlier:
            carryover_exprs[name] = F.when(
                F.isnull(SLICE_COLUMN), F.col(name)
            ).otherwise(carryover_exprs[name])
    return totals_df.withColumns(carryover_exprs)


def _build_window_aggregates(
    earlier: Mapping[str, MergeableAggregate],
    overall: Mapping[str, MergeableAggregate],
    window: WindowSpec,
    order: list[str],
) -> dict[str, Column]:
    preceding_window = preceding_frame(window.orderBy(*order))
    return {
        **{
            name: agg.aggregate(name).over(preceding_window)
            for name, agg in earlier.items()
        },
        **{name: agg.aggregate(name).over(window) for name, agg in overall.items()},
    }


def _sample_rows(rows: DataFrame) -> tuple[list[Row], int]:
    """Return a bounded random sample and the number of sampled rows that represent one slice.

    Each row is assigned to a random bucket and one row is kept per bucket, so sampling takes a
    single pass and needs no upfront count.
    """
    conf = rows.sparkSession.conf
    num_partitions = int(conf.get("spark.sql.shuffle.partitions"))
    num_slices = min(
        max(_SLICES_PER_PARTITION * num_partitions, _MIN_SLICES), _MAX_SLICES
    )
    sampled_row = F.struct(
        *(F.min_by(name, "_draw").alias(name) for name in rows.columns)
    )
    buckets = (
        rows.withColumn("_draw", F.rand(seed=0) * (num_slices * _SAMPLES_PER_SLICE))
        .groupBy(F.floor("_draw"))
        .agg(sampled_row.alias("winner"), F.count("*").alias("entries"))
        .collect()
    )
    sample_fraction = len(buckets) / max(sum(bucket.entries for bucket in buckets), 1)
    min_rows = int(conf.get(MIN_SLICE_ROWS_SETTING, str(_MIN_SLICE_ROWS)))
    return [bucket.winner for bucket in buckets], max(
        _SAMPLES_PER_SLICE, round(min_rows * sample_fraction)
    )
