"""DuckDB reference queries for the plans in ``topic_reports``."""

from tidemark.plans.common_sql import (
    PRECEDING_FRAME,
    MESSAGE_ORDER,
    as_published_sql,
    window_start_sql,
    firsts,
    parsed_messages_sql,
    records,
    valid_messages_sql,
)
from tidemark.plans.messages_sql import ACCEPTED_MESSAGES

_VALID_MESSAGES = valid_messages_sql("sensor_messages")
_DISTINCT_MESSAGES = f"(SELECT DISTINCT * FROM {records('sensor_messages')})"
_POSITION_COLUMNS = "msg_partition, msg_offset"

BATCH_FUNNEL = f"""
SELECT {window_start_sql("msg_timestamp")} AS batch_start, count(*) AS received,
    count(*) - count(is_valid) AS invalid, count(is_valid) - count(is_first) AS duplicates,
    count(is_first) - count(sensor_id) AS late, count(sensor_id) AS accepted,
    count(DISTINCT sensor_id) AS sensors_advanced
FROM {_DISTINCT_MESSAGES}
LEFT JOIN (SELECT {_POSITION_COLUMNS}, true AS is_valid FROM {_VALID_MESSAGES}) USING ({_POSITION_COLUMNS})
LEFT JOIN (SELECT {_POSITION_COLUMNS}, true AS is_first FROM {firsts(_VALID_MESSAGES, MESSAGE_ORDER)})
    USING ({_POSITION_COLUMNS})
LEFT JOIN (SELECT {_POSITION_COLUMNS}, sensor_id FROM {ACCEPTED_MESSAGES}) USING ({_POSITION_COLUMNS})
GROUP BY 1
"""

PARTITION_HEALTH = f"""
WITH steps AS (
    SELECT *, msg_offset - lag(msg_offset) OVER (
        PARTITION BY msg_partition ORDER BY msg_offset) - 1 AS skipped
    FROM {_DISTINCT_MESSAGES}
), top_keys AS (
    SELECT msg_partition, msg_key AS top_key, count(*) AS uses FROM {_DISTINCT_MESSAGES}
    WHERE msg_key IS NOT NULL GROUP BY 1, 2
    QUALIFY row_number() OVER (PARTITION BY msg_partition ORDER BY count(*) DESC, msg_key) = 1
)
SELECT msg_partition, count(*) AS messages, min(msg_offset) AS first_offset,
    max(msg_offset) AS last_offset, coalesce(sum(skipped), 0)::BIGINT AS missing_offsets,
    count(*) FILTER (skipped > 0) AS gaps, top_key, coalesce(uses, 0) AS top_key_messages
FROM steps LEFT JOIN top_keys USING (msg_partition) GROUP BY msg_partition, top_key, uses
"""

CONSUMER_LAG = f"""
WITH latest AS (
    SELECT DISTINCT ON (consumer_group, msg_partition) consumer_group, msg_partition, next_offset
    FROM offset_commits ORDER BY committed_at DESC, next_offset DESC
), to_read AS (
    SELECT *, unnest((SELECT list(DISTINCT consumer_group) FROM offset_commits)) AS consumer_group
    FROM {_DISTINCT_MESSAGES}
)
SELECT consumer_group, msg_partition, next_offset,
    count(*) FILTER (next_offset IS NULL OR msg_offset >= next_offset) AS unread,
    min(msg_timestamp) FILTER (next_offset IS NULL OR msg_offset >= next_offset) AS oldest_unread,
    coalesce(next_offset < min(msg_offset), false) AS expired
FROM to_read LEFT JOIN latest USING (consumer_group, msg_partition) GROUP BY 1, 2, 3
"""

PAYLOAD_FIELD_DRIFT = f"""
WITH fields AS (
    SELECT msg_timestamp, unnest(json_keys(object)) AS field_name,
        unnest(json_type(object, '$.*')) AS kind
    FROM (SELECT DISTINCT * FROM {parsed_messages_sql("sensor_messages")})
)
SELECT field_name,
    CASE WHEN kind IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
         WHEN kind = 'VARCHAR' THEN 'string'
         ELSE lower(kind) END AS json_type,
    count(*) AS messages, min(msg_timestamp) AS first_seen, max(msg_timestamp) AS last_seen,
    field_name IN ('sensor_id', 'temperature', 'humidity', 'timestamp') AS in_schema
FROM fields GROUP BY 1, 2
"""

KEY_ROUTING_AUDIT = f"""
SELECT sensor_id, count(*) AS messages,
    count(*) FILTER (msg_key IS NULL OR msg_key = ''::BLOB) AS missing_keys,
    count(*) FILTER (msg_key NOT IN (''::BLOB, encode(sensor_id::VARCHAR))) AS wrong_keys,
    count(DISTINCT msg_partition) AS partition_count
FROM {_VALID_MESSAGES} GROUP BY sensor_id HAVING missing_keys > 0 OR wrong_keys > 0 OR partition_count > 1
"""

PUBLISHED_ORDER_AUDIT = f"""
SELECT {_POSITION_COLUMNS}, sensor_id, event_time,
    max(event_time) OVER (PARTITION BY sensor_id ORDER BY {MESSAGE_ORDER} {PRECEDING_FRAME}) AS mark,
    CASE WHEN row_number() OVER (PARTITION BY msg_value ORDER BY {MESSAGE_ORDER}) > 1
            THEN 'redelivered'
         WHEN row_number() OVER (PARTITION BY sensor_id, event_time ORDER BY {MESSAGE_ORDER}) > 1
            THEN 'same_time'
         ELSE 'out_of_order' END AS kind
FROM {valid_messages_sql("published_messages")} QUALIFY event_time <= mark
"""

RECONCILE_SOURCE_AND_SINK = f"""
SELECT sensor_id, count(*) FILTER (received AND published) AS in_both,
    count(*) FILTER (published IS NULL) AS source_only,
    count(*) FILTER (received IS NULL) AS sink_only,
    min(event_time) FILTER (published IS NULL) AS first_unpublished,
    max(event_time) FILTER (published) AS last_published
FROM (
    SELECT DISTINCT sensor_id, event_time, true AS received FROM {as_published_sql("sensor_messages")}
) FULL JOIN (
    SELECT DISTINCT sensor_id, event_time, true AS published
    FROM {as_published_sql("published_messages")}
) USING (sensor_id, event_time)
GROUP BY sensor_id
"""
