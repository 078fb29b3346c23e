"""Sort each key's rows by event time."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.feeds import Feed
from tidemark.operators.dedup import distinct_arrivals


def sort_by_key_and_time(df: DataFrame, feed: Feed) -> DataFrame:
    """Sort by key, event time and arrival. A hot key may span consecutive partitions."""
    sort_columns = [
        *feed.keys,
        feed.time,
        *(name for name in feed.order if name in df.columns),
    ]
    return df.repartitionByRange(*sort_columns).sortWithinPartitions(*sort_columns)


def write_time_ordered(df: DataFrame, feed: Feed, path: str) -> None:
    """Write Parquet files that, in part-number order, hold each key's rows oldest first."""
    sort_by_key_and_time(distinct_arrivals(df, feed), feed).write.parquet(path)


def read_time_ordered(spark: SparkSession, feed: Feed, path: str) -> DataFrame:
    """Read the output of ``write_time_ordered`` and add ``seq_no``, a 1-based row number per key.

    The number is derived from each row's index within its file. A key's files are ordered by their
    oldest rows, so file names do not affect the result.
    """
    stored_df = spark.read.parquet(path)
    indexed_df = stored_df.select(
        "*",
        F.col("_metadata.file_name").alias("_file"),
        F.col("_metadata.row_index").alias("_row"),
    )
    join_keys = [*feed.keys, "_file"]
    cumulative_rows = F.sum("rows").over(
        Window.partitionBy(*feed.keys).orderBy("oldest")
    )
    oldest = F.min(F.struct(feed.time, *feed.order)).alias("oldest")
    offsets_df = (
        indexed_df.groupBy(*join_keys)
        .agg(F.count("*").alias("rows"), F.max("_row").alias("last_row"), oldest)
        .select(*join_keys, (cumulative_rows - F.col("last_row")).alias("_shift"))
    )
    seq_no = F.col("_row") + F.col("_shift")
    return indexed_df.join(offsets_df, join_keys).select(
        *stored_df.columns, seq_no.alias("seq_no")
    )
