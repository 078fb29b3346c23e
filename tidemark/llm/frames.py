"""DataFrame helpers shared by the corpus operators."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.operators.running import preceding_frame
from tidemark.operators.skew import lookup_join
from tidemark.sources.files import Location
from tidemark.sources.workspace import write_and_reload, new_work_path

ROW = "row"

BROADCAST_ROWS_SETTING = "spark.tidemark.maxBroadcastRows"
_DEFAULT_MAX_BROADCAST_ROWS = 250_000
_MAX_BROADCAST_FILE_BYTES = 8 << 20


def carry(df: DataFrame, **working_cols: Column) -> DataFrame:
    """Pack each input row into a ``ROW`` struct to avoid name clashes, and add working columns."""
    return df.select(
        F.struct("*").alias(ROW),
        *(column.alias(name) for name, column in working_cols.items()),
    )


def unpack_rows(packed_df: DataFrame, *result_cols: str) -> DataFrame:
    """Unpack ``ROW`` and append the result columns, replacing input columns of the same name."""
    replaced_cols = {name.lower() for name in result_cols}
    passthrough_cols = [
        name
        for name in packed_df.schema[ROW].dataType.names
        if name.lower() not in replaced_cols
    ]
    return packed_df.select(
        *(F.col(ROW)[name].alias(name) for name in passthrough_cols), *result_cols
    )


def join_with_auto_broadcast(
    df: DataFrame, lookup_df: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join a narrow ``lookup_df`` to ``df``, avoiding a shuffle if the lookup table is small.

    The lookup table is written and measured first. It is broadcast if it is within the size and
    row limits; otherwise both sides are shuffled with a plan that lets Spark split skewed keys.
    """
    spark = df.sparkSession
    path = new_work_path(spark, "facts")
    lookup_df = write_and_reload(lookup_df, path)
    max_rows = int(
        spark.conf.get(BROADCAST_ROWS_SETTING, str(_DEFAULT_MAX_BROADCAST_ROWS))
    )
    if (
        Location(spark, path).size() <= _MAX_BROADCAST_FILE_BYTES
        and lookup_df.count() <= max_rows
    ):
        return df.join(F.broadcast(lookup_df), list(on), how)
    return lookup_join(df, lookup_df, on, how)


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)`` without lambdas in ``func`` re-evaluating ``value`` per element."""
    return F.transform(F.array(value), func)[0]


def get_shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def hash_range_bucket(df: DataFrame, hash_col: str) -> Column:
    """Map a 64-bit hash to an ordered range bucket, with several buckets per shuffle partition."""
    return F.shiftright(hash_col, 64 - (4 * get_shuffle_partitions(df)).bit_length())


def with_offsets(
    df: DataFrame,
    output_col: str,
    amount: Column,
    group_col: str,
    bucket: Column,
    order_cols: Sequence[str],
) -> DataFrame:
    """Add each group's exclusive prefix sum of ``amount``, ordered by ``bucket`` and ``order_cols``.

    A window partition holds only one bucket of a group, or one total per bucket. The sum of the
    preceding buckets is prepended to each bucket as an extra row.
    """
    bucketed_df = df.withColumns(
        {"_part": bucket, output_col: amount.cast("long"), "_is_row": F.lit(True)}
    )
    preceding_buckets = preceding_frame(Window.partitionBy(group_col).orderBy("_part"))
    bucket_offsets_df = (
        bucketed_df.groupBy(group_col, "_part")
        .agg(F.sum(output_col).alias(output_col))
        .withColumn(output_col, F.sum(output_col).over(preceding_buckets))
    )
    preceding_rows = preceding_frame(
        Window.partitionBy(group_col, "_part").orderBy("_is_row", *order_cols)
    )
    return (
        bucketed_df.unionByName(bucket_offsets_df, allowMissingColumns=True)
        .withColumn(
            output_col, F.coalesce(F.sum(output_col).over(preceding_rows), F.lit(0))
        )
        .filter("_is_row")
        .drop("_part", "_is_row")
    )
