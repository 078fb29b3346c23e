"""Row selection and join helpers that preserve parallelism on skewed keys."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_ROUTE_COLUMN = "_route"


def first_row_per_group(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[Column | str],
    *extra_aggs: Column
) -> DataFrame:
    """Return each group's first row when sorted by ``order_by``, plus any ``extra_aggs``.

    Each input partition is reduced to one row per group before the shuffle, regardless of group
    size. Spark does this for both top-1 windows (``WindowGroupLimit``) and aggregations. The
    window shuffles fewer bytes, but supports neither extra aggregates nor streaming input.
    """
    if not extra_aggs and not df.isStreaming:
        row_number = F.row_number().over(
            Window.partitionBy(*group_by).orderBy(*order_by)
        )
        return df.withColumn("_place", row_number).filter("_place = 1").drop("_place")
    value_columns = [name for name in df.columns if name not in group_by]
    first_rows_df = df.groupBy(*group_by).agg(
        F.min_by(F.struct(*value_columns), F.struct(*order_by)).alias("_least"),
        *extra_aggs
    )
    extra_columns = first_rows_df.columns[len(group_by) + 1 :]
    return first_rows_df.select("*", "_least.*").select(*df.columns, *extra_columns)


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join to a lookup table with few rows per key, allowing AQE skew join optimization.

    Spark splits a skewed join partition only if both sides come directly from a shuffle and no
    downstream operator depends on the join's partitioning. Grouping by the join key before or
    after the join prevents this. Adding a hash to the join keys forces dedicated shuffles.
    """
    key_hash = F.xxhash64(*on)
    joined_df = df.withColumn(_ROUTE_COLUMN, key_hash).join(
        align_key_types(lookup_df, df, on).withColumn(_ROUTE_COLUMN, key_hash),
        [_ROUTE_COLUMN, *on],
        how,
    )
    return joined_df.select(
        *df.columns, *(c for c in joined_df.columns[1:] if c not in df.columns)
    )


def with_optimizer_barrier(df: DataFrame) -> DataFrame:
    """Pass rows through a no-op generator to block predicate pushdown and column pruning.

    Spark reuses a shuffle exchange across branches only if its plan is identical in each of them.
    """
    return df.select(F.inline(F.array(F.struct("*"))))


def ensure_parallelism(df: DataFrame, *partition_by: str) -> DataFrame:
    """Repartition a scan that would use at most half the cores, before expensive per-row work."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism, *partition_by)
        if 2 * df.rdd.getNumPartitions() <= parallelism
        else df
    )


def align_key_types(
    df: DataFrame, reference_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Cast the key columns of ``df`` to their types in ``reference_df``. Failed casts yield null."""
    for name in keys:
        target_type = reference_df.schema[name].dataType
        if df.schema[name].dataType.simpleString() != target_type.simpleString():
            df = df.withColumn(name, F.col(name).try_cast(target_type))
    return df
