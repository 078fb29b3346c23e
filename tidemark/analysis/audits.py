"""Data quality audits that check a topic's messages against the producer contract."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.functions.text import decode_utf8
from tidemark.operators import codec
from tidemark.operators.codec import POSITION_COLUMNS, SENSOR_PAYLOAD, Payload
from tidemark.operators.dedup import with_running_mark
from tidemark.operators.skew import lookup_join
from tidemark.sources.workspace import materialize

# Maps the first four letters of a Spark type name to its JSON type. Numeric types are omitted.
_JSON_TYPES = {
    "VOID": "null",
    "BOOL": "boolean",
    "STRI": "string",
    "ARRA": "array",
    "OBJE": "object",
}


def audit_schema_drift(
    messages_df: DataFrame, payload: Payload = SENSOR_PAYLOAD
) -> DataFrame:
    """Report the message count and first/last seen time for each top-level field and JSON type."""
    type_map = F.create_map(
        *(F.lit(item) for pair in _JSON_TYPES.items() for item in pair)
    )

    def infer_json_type(_: Column, value: Column) -> Column:
        type_prefix = F.left(F.schema_of_variant(value), F.lit(4))
        return F.coalesce(F.try_element_at(type_map, type_prefix), F.lit("number"))

    field_types = F.array_distinct(
        F.map_entries(F.transform_values(codec.parse_variant_fields(), infer_json_type))
    )
    return (
        messages_df.select(*payload.feed.order, field_types.alias("shape"))
        .distinct()
        .select(
            "msg_timestamp", F.inline_outer("shape").alias("field_name", "json_type")
        )
        .dropna()
        .groupBy("field_name", "json_type")
        .agg(
            F.count("*").alias("messages"),
            F.min("msg_timestamp").alias("first_seen"),
            F.max("msg_timestamp").alias("last_seen"),
        )
        .withColumn("in_schema", F.col("field_name").isin(payload.schema.names))
    )


def audit_key_routing(
    messages_df: DataFrame, payload: Payload = SENSOR_PAYLOAD
) -> DataFrame:
    """Find senders whose messages have missing or mismatched keys, or span multiple partitions."""
    is_missing = F.coalesce(F.octet_length("msg_key"), F.lit(0)) == 0
    is_mismatched = ~is_missing & ~decode_utf8("msg_key").eqNullSafe(
        codec.message_key(payload)
    )
    return (
        codec.decode(messages_df, payload, keep=["msg_key"])
        .select(
            *payload.keys,
            *POSITION_COLUMNS,
            is_missing.alias("missing"),
            is_mismatched.alias("wrong")
        )
        .distinct()
        .groupBy(*payload.keys)
        .agg(
            F.count("*").alias("messages"),
            F.count_if("missing").alias("missing_keys"),
            F.count_if("wrong").alias("wrong_keys"),
            F.count_distinct("msg_partition").alias("partition_count"),
        )
        .filter("missing_keys > 0 OR wrong_keys > 0 OR partition_count > 1")
    )


def find_order_violations(
    messages_df: DataFrame, payload: Payload = SENSOR_PAYLOAD
) -> DataFrame:
    """Find and classify messages whose event time is at or before their key's high-water ``mark``.

    ``kind`` is 'redelivered' if an earlier message had identical bytes, otherwise 'same_time' if
    one had the same key and event time, otherwise 'out_of_order'.
    """
    feed = payload.feed
    arrival_order = F.struct(*feed.order)
    digest = F.unhex(F.sha2("msg_value", 256)).alias("digest")
    decoded_df = codec.decode(messages_df, payload, keep=["msg_value"])
    deliveries_df = materialize(
        decoded_df.select(*feed.timing, digest).distinct(), "deliveries"
    )
    violations_df = with_running_mark(deliveries_df, feed).filter(
        F.col(feed.time) <= F.col("mark")
    )

    for name, join_keys in (("same_bytes", ["digest"]), ("same_event", feed.identity)):
        first_seen_df = deliveries_df.groupBy(*join_keys).agg(
            F.min(arrival_order).alias(name), F.count("*").alias("count")
        )
        violations_df = lookup_join(
            violations_df,
            first_seen_df.filter("count > 1").drop("count"),
            join_keys,
            "left",
        )
    kind = (
        F.when(F.col("same_bytes") < arrival_order, "redelivered")
        .when(F.col("same_event") < arrival_order, "same_time")
        .otherwise("out_of_order")
    )
    return violations_df.select(
        *POSITION_COLUMNS, *feed.keys, feed.time, "mark", kind.alias("kind")
    )


def reconcile_topics(
    source_df: DataFrame, sink_df: DataFrame, payload: Payload = SENSOR_PAYLOAD
) -> DataFrame:
    """Count each key's events found in both topics, only in the source, and only in the sink."""
    feed = payload.feed

    def tag_events(messages_df: DataFrame, side: str) -> DataFrame:
        flags = (F.lit(name == side).alias(name) for name in ("received", "published"))
        return codec.decode_as_published(messages_df, payload).select(
            *feed.identity, *flags
        )

    is_received = F.col("received")
    is_published = F.col("published")
    return (
        tag_events(source_df, "received")
        .union(tag_events(sink_df, "published"))
        .groupBy(*feed.identity)
        .agg(
            F.bool_or(is_received).alias("received"),
            F.bool_or(is_published).alias("published"),
        )
        .groupBy(*feed.keys)
        .agg(
            F.count_if(is_received & is_published).alias("in_both"),
            F.count_if(~is_published).alias("source_only"),
            F.count_if(~is_received).alias("sink_only"),
            F.min(F.when(~is_published, F.col(feed.time))).alias("first_unpublished"),
            F.max(F.when(is_published, F.col(feed.time))).alias("last_published"),
        )
    )
