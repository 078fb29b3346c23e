"""The results of ``messages`` in DuckDB SQL."""

from tidemark.plans.common_sql import (
    ALL_READINGS,
    MESSAGE_ORDER,
    as_published_sql,
    batched,
    firsts,
    parsed_messages_sql,
    records,
    valid_messages_sql,
)

DECODED_COLUMNS = (
    "msg_partition, msg_offset, sensor_id, temperature, humidity, event_time"
)
ACCEPTED_MESSAGES = batched(valid_messages_sql("sensor_messages"), MESSAGE_ORDER)


def _json_number_sql(name: str) -> str:
    """Right for all but sizes below 0.001 or from ten million up, which get an exponent."""
    return f"""CASE WHEN isnan({name}) THEN '"NaN"'
                    WHEN isinf({name}) THEN if({name} < 0, '"-Infinity"', '"Infinity"')
                    ELSE {name}::VARCHAR END"""


_MESSAGE_COLUMNS = f"""
    sensor_id::VARCHAR AS msg_key,
    concat(
        '{{"sensor_id":', sensor_id,
        ',"temperature":' || {_json_number_sql("temperature")},
        ',"humidity":' || {_json_number_sql("humidity")},
        ',"timestamp":"', strftime(event_time, '%Y-%m-%dT%H:%M:%S.%gZ'), '"}}'
    ) AS msg_value
"""


def partition_summary_sql(rows: str) -> str:
    return f"""
SELECT msg_timestamp::DATE AS arrival_date, msg_partition, count(*) AS row_count,
    min(msg_offset) AS first_offset, max(msg_offset) AS last_offset,
    coalesce(sum(octet_length(msg_value)), 0)::BIGINT AS value_bytes
FROM {rows} GROUP BY 1, 2
"""


MESSAGE_TEXT = """
SELECT msg_partition, msg_offset, TRY(decode(msg_key)) AS key_text,
    TRY(decode(msg_value)) AS value_text, octet_length(msg_value)::INTEGER AS value_bytes
FROM sensor_messages
"""

DECODE_MESSAGES = f"""
SELECT {DECODED_COLUMNS}, msg_timestamp FROM {parsed_messages_sql("sensor_messages")} WHERE reason IS NULL
"""

ENCODE_READINGS = f"""
SELECT reading_id, {_MESSAGE_COLUMNS} FROM {ALL_READINGS}
WHERE sensor_id IS NOT NULL AND event_time IS NOT NULL
"""

PREVIEW_PUBLISHED_MESSAGES = (
    f"SELECT msg_partition, msg_offset, {_MESSAGE_COLUMNS} FROM {ACCEPTED_MESSAGES}"
)

QUARANTINE_INVALID_MESSAGES = f"""
SELECT DISTINCT msg_partition, msg_offset, reason, msg_value
FROM {parsed_messages_sql("sensor_messages")} WHERE reason IS NOT NULL
"""

REDRIVE_REJECTED_MESSAGES = rf"""
WITH rejects AS (
    SELECT DISTINCT *, coalesce(object ->> '$.sensor_id', TRY(decode(msg_key))) AS id_text,
        regexp_extract(object ->> '$.temperature', '^-?\d+(\.\d+)?$') AS temperature_text,
        regexp_extract(object ->> '$.humidity', '^-?\d+(\.\d+)?$') AS humidity_text
    FROM {parsed_messages_sql("sensor_messages")} WHERE reason LIKE 'bad%'
), repaired AS (
    SELECT msg_partition, msg_offset,
        coalesce(sensor_id, TRY_CAST(regexp_extract(id_text, '^\d+$') AS INTEGER)) AS sensor_id,
        coalesce(temperature, TRY_CAST(temperature_text AS DOUBLE)) AS temperature,
        coalesce(humidity, TRY_CAST(humidity_text AS FLOAT)::DOUBLE) AS humidity,
        event_time
    FROM rejects WHERE year(event_time) BETWEEN 1 AND 9999
), known AS (
    SELECT DISTINCT sensor_id, event_time, true AS is_known FROM {valid_messages_sql("sensor_messages")}
)
SELECT {DECODED_COLUMNS}, is_known IS NULL AS is_new
FROM repaired LEFT JOIN known USING (sensor_id, event_time) WHERE sensor_id IS NOT NULL
"""

DEDUP_BACKFILL_JOB = f"""
SELECT {DECODED_COLUMNS}, msg_timestamp::DATE AS arrival_date FROM {ACCEPTED_MESSAGES}
"""

_BOTH_TOPICS = f"""(
    SELECT *, 'published' AS origin FROM {as_published_sql("published_messages")}
    UNION ALL
    SELECT *, 'inserted' FROM {as_published_sql("sensor_messages")}
)"""

MERGE_INTO_HISTORY = f"""
SELECT sensor_id, event_time, temperature, humidity, origin
FROM {firsts(_BOTH_TOPICS, "origin DESC, " + MESSAGE_ORDER)}
"""

UNPUBLISHED_READINGS = f"""
SELECT sensor_id, event_time FROM {as_published_sql("sensor_messages")}
EXCEPT
SELECT sensor_id, event_time FROM {as_published_sql("published_messages")}
"""

EXPIRE_AND_COMPACT_SINK = partition_summary_sql(f"""(
    SELECT DISTINCT * FROM {records("published_messages")}
    QUALIFY msg_timestamp >= max(msg_timestamp) OVER () - INTERVAL 168 HOUR
)""")
