"""DuckDB reference SQL for the ``message_streams`` queries."""

from tidemark.plans.common_sql import (
    EPOCH,
    MESSAGE_ORDER,
    batched,
    window_start_sql,
    middle_batch_start_sql,
    records,
    strict,
    utc_column_sql,
    valid_messages_sql,
)
from tidemark.plans.messages_sql import (
    ACCEPTED_MESSAGES,
    DECODED_COLUMNS,
    partition_summary_sql,
)

_VALID = valid_messages_sql("sensor_messages")
_AFTER_RESTART = (
    f"msg_timestamp >= {middle_batch_start_sql('sensor_messages', 'msg_timestamp')}"
)
_PUBLISHED_COLUMNS = f"""
    sensor_id::VARCHAR AS msg_key, sensor_id, temperature, humidity,
    {window_start_sql("event_time", 1000)} AS event_time
"""

DEDUP_STREAM_JOB = f"SELECT {_PUBLISHED_COLUMNS} FROM {ACCEPTED_MESSAGES}"
DEDUP_LIVE_BROKER_JOB = DEDUP_STREAM_JOB
REPLAY_TOPIC_IN_STEPS = DEDUP_STREAM_JOB

DEDUP_STREAM_JOB_STRICT = (
    f"SELECT {_PUBLISHED_COLUMNS} FROM {strict(_VALID, MESSAGE_ORDER)}"
)

_IN_THIRDS = f"""(
    SELECT *, (
        SELECT count(*) FROM (
            SELECT min(epoch_us(msg_timestamp)) AS opening, max(epoch_us(msg_timestamp)) AS closing
            FROM sensor_messages
        ), range(1, 3) AS cuts(n)
        WHERE epoch_us(msg_timestamp) >= opening + (closing - opening) * n // 3
    ) AS third
    FROM {_VALID}
)"""

DEDUP_STREAM_JOB_PER_TRIGGER = f"""
SELECT {_PUBLISHED_COLUMNS} FROM {batched(_IN_THIRDS, MESSAGE_ORDER, batch="third")}
"""

_UNREAD = f"""(
    SELECT * FROM {_VALID} LEFT JOIN (
        SELECT DISTINCT ON (msg_partition) msg_partition, next_offset FROM offset_commits
        WHERE consumer_group = 'dedup' ORDER BY committed_at DESC, next_offset DESC
    ) USING (msg_partition)
    WHERE next_offset IS NULL OR msg_offset >= next_offset
)"""

DEDUP_STREAM_JOB_FROM_OFFSETS = f"""
SELECT {_PUBLISHED_COLUMNS} FROM {batched(_UNREAD, MESSAGE_ORDER)}
"""

RECOVER_LOST_CHECKPOINT = f"""
SELECT job.* FROM ({DEDUP_STREAM_JOB}) AS job LEFT JOIN (
    SELECT sensor_id, max(event_time) AS last_published
    FROM {valid_messages_sql("published_messages")} GROUP BY sensor_id
) USING (sensor_id)
WHERE last_published IS NULL OR event_time > last_published
"""

DEDUP_STREAM_JOB_RESTART = f"""
SELECT {_PUBLISHED_COLUMNS}, if({_AFTER_RESTART}, 2, 1) AS run_no FROM {ACCEPTED_MESSAGES}
"""

RESTART_WITH_WIDER_SCHEMA = f"""
SELECT sensor_id, event_time, temperature, humidity,
    CASE WHEN {_AFTER_RESTART} AND json_type(object, '$.battery') IN ('BIGINT', 'UBIGINT')
         THEN TRY_CAST(object ->> '$.battery' AS INTEGER) END AS battery
FROM {ACCEPTED_MESSAGES}
"""

EXPORT_STREAM_STATE = f"""
SELECT sensor_id, max(event_time) AS latest_time FROM {_VALID}
WHERE event_time > {EPOCH} GROUP BY sensor_id
"""

UPSERT_LATEST_READINGS = f"""
SELECT {DECODED_COLUMNS} FROM {_VALID} WHERE event_time > {EPOCH}
QUALIFY row_number() OVER (PARTITION BY sensor_id ORDER BY event_time DESC, {MESSAGE_ORDER}) = 1
"""

CONSUME_PUBLISHED_ONCE = f"""
SELECT {DECODED_COLUMNS} FROM {valid_messages_sql("published_messages")}
QUALIFY row_number() OVER (PARTITION BY msg_value ORDER BY {MESSAGE_ORDER}) = 1
"""

ARCHIVE_TOPIC_STREAM = partition_summary_sql(records("sensor_messages"))

LOSSLESS_TOPIC_ROUND_TRIP = f"""
SELECT site AS msg_key, * REPLACE ({utc_column_sql("taken_at")}, {utc_column_sql("arrived_at")}) FROM probe_frames
"""
