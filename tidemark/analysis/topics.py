"""Partition health and consumer lag metrics for a topic."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.operators.skew import lookup_join

_BITMAP_WORD_KEYS = ["msg_partition", "word"]


def summarise_daily_partitions(records: DataFrame) -> DataFrame:
    """Return the row count, offset range and value bytes per ``arrival_date`` and partition."""
    return records.groupBy("arrival_date", "msg_partition").agg(
        F.count("*").alias("row_count"),
        F.min("msg_offset").alias("first_offset"),
        F.max("msg_offset").alias("last_offset"),
        F.sum(F.coalesce(F.octet_length("msg_value"), F.lit(0))).alias("value_bytes"),
    )


def check_partition_health(records: DataFrame) -> DataFrame:
    """Return each partition's offset range, missing offset and gap counts, and top key."""
    bitmap = _build_offset_bitmap(records)
    carry_bits = bitmap.filter(F.col("bits") < 0).select(
        "msg_partition", (F.col("word") + 1).alias("word"), F.lit(1).alias("carry")
    )
    has_predecessor = F.shiftleft("bits", 1).bitwiseOR(F.coalesce("carry", F.lit(0)))
    run_starts = F.col("bits").bitwiseAND(F.bitwise_not(has_predecessor))
    num_messages = F.sum(F.bit_count("bits"))
    min_offset = F.min("first")
    max_offset = F.max("last")
    offset_stats = (
        bitmap.join(carry_bits, _BITMAP_WORD_KEYS, "left")
        .groupBy("msg_partition")
        .agg(
            num_messages.alias("messages"),
            min_offset.alias("first_offset"),
            max_offset.alias("last_offset"),
            (max_offset - min_offset + (1 - num_messages)).alias("missing_offsets"),
            (F.sum(F.bit_count(run_starts)) - 1).alias("gaps"),
        )
    )
    top_keys = (
        records.filter(F.col("msg_key").isNotNull())
        .groupBy("msg_partition", "msg_key")
        .agg(F.count_distinct("msg_offset").alias("count"))
        .groupBy("msg_partition")
        .agg(
            F.min_by("msg_key", F.struct(-F.col("count"), "msg_key")).alias("top_key"),
            F.max("count").alias("top_key_messages"),
        )
    )
    return offset_stats.join(top_keys, "msg_partition", "left").fillna(
        0, "top_key_messages"
    )


def get_latest_commits(commits: DataFrame) -> DataFrame:
    """Return the last committed ``next_offset`` per group and partition, even after a rewind."""
    return commits.groupBy("consumer_group", "msg_partition").agg(
        F.max_by("next_offset", F.struct("committed_at", "next_offset")).alias(
            "next_offset"
        )
    )


def get_committed_offsets(commits: DataFrame, consumer_group: str) -> dict[int, int]:
    """Return per-partition starting offsets for a job that takes over from a consumer group."""
    latest = get_latest_commits(
        commits.filter(F.col("consumer_group") == consumer_group)
    )
    return {row.msg_partition: row.next_offset for row in latest.collect()}


def lag(records: DataFrame, commits: DataFrame) -> DataFrame:
    """Compute consumer lag per group and partition, flagging offsets expired by retention."""
    consumer_keys = ["consumer_group", "msg_partition"]
    # The result has a row per group and partition, so attach the few group names to each partition.
    group_names = commits.select(F.collect_set("consumer_group")).scalar()
    positions = (
        records.groupBy("msg_partition")
        .agg(F.min("msg_offset").alias("first_offset"))
        .withColumn("groups", group_names)
        .select(
            "msg_partition", "first_offset", F.explode("groups").alias("consumer_group")
        )
        .join(get_latest_commits(commits), consumer_keys, "left")
    )
    start_offsets = positions.select(
        *consumer_keys, F.coalesce("next_offset", "first_offset").alias("start")
    )

    # Only the bitmap word containing a consumer's start offset is counted record by record.
    full_word_counts = (
        lookup_join(_build_offset_bitmap(records), start_offsets, ["msg_partition"])
        .filter(F.col("word") > _bitmap_word_index("start"))
        .select(*consumer_keys, F.bit_count("bits").alias("count"), "oldest")
    )
    partial_word_counts = (
        lookup_join(
            records.withColumn("word", _bitmap_word_index("msg_offset")),
            start_offsets.withColumn("word", _bitmap_word_index("start")),
            _BITMAP_WORD_KEYS,
        )
        .filter(F.col("msg_offset") >= F.col("start"))
        .groupBy(*consumer_keys)
        .agg(
            F.count_distinct("msg_offset").alias("count"),
            F.min("msg_timestamp").alias("oldest"),
        )
    )
    backlog = (
        full_word_counts.unionByName(partial_word_counts)
        .groupBy(*consumer_keys)
        .agg(F.sum("count").alias("unread"), F.min("oldest").alias("oldest_unread"))
    )
    return positions.join(backlog, consumer_keys, "left").select(
        *consumer_keys,
        "next_offset",
        F.coalesce("unread", F.lit(0)).alias("unread"),
        "oldest_unread",
        F.coalesce(F.col("next_offset") < F.col("first_offset"), F.lit(False)).alias(
            "expired"
        ),
    )


def _bitmap_word_index(offset_col: str) -> Column:
    return F.shiftright(offset_col, 6)


def _build_offset_bitmap(records: DataFrame) -> DataFrame:
    """Encode each partition's offsets as one 64-bit word per row. Duplicates set the same bit."""
    return records.groupBy(
        "msg_partition", _bitmap_word_index("msg_offset").alias("word")
    ).agg(
        F.bit_or(F.expr("shiftleft(1L, int(msg_offset & 63))")).alias("bits"),
        F.min("msg_offset").alias("first"),
        F.max("msg_offset").alias("last"),
        F.min("msg_timestamp").alias("oldest"),
    )
