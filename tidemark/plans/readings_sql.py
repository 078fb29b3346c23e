"""DuckDB reference queries for the plans in ``readings``."""

from tidemark.plans.common_sql import (
    ALL_READINGS,
    EPOCH,
    FRAMES,
    FUTURE_GUARDED_READINGS,
    IS_FUTURE,
    READING_COLUMNS,
    READINGS,
    SAVED_MARKS,
    batched,
    window_start_sql,
    firsts,
    middle_batch_start_sql,
    strict,
)

_MAX_SAVED_MARKS = f"""(
    SELECT sensor_id, max(latest_time) AS saved FROM {SAVED_MARKS}
    WHERE latest_time > {EPOCH} GROUP BY sensor_id
)"""

DEDUP_FIRST_ARRIVAL = f"SELECT {READING_COLUMNS} FROM {firsts(READINGS)}"

DEDUP_BATCHED = f"""
SELECT {READING_COLUMNS}, {window_start_sql("arrived_at")} AS batch_start FROM {batched(READINGS)}
"""

DEDUP_STRICT = f"SELECT {READING_COLUMNS} FROM {strict(READINGS)}"

DEDUP_FRAMES_STRICT = f"""
SELECT * FROM {strict(FRAMES, "arrived_at, frame_id", "site, device", "taken_at")}
"""

ORDER_BY_EVENT_TIME = f"""
SELECT {READING_COLUMNS},
    row_number() OVER (PARTITION BY sensor_id ORDER BY event_time, arrived_at, reading_id) AS seq_no
FROM {READINGS}
"""

THIN_NEAR_DUPLICATES = f"""
WITH RECURSIVE linked AS MATERIALIZED (
    SELECT *, 1 + count(*) OVER (
        PARTITION BY sensor_id ORDER BY epoch_us(event_time)
        RANGE BETWEEN UNBOUNDED PRECEDING AND 499999 FOLLOWING) AS next_no
    FROM ({ORDER_BY_EVENT_TIME})
), kept AS (
    SELECT * FROM linked WHERE seq_no = 1
    UNION ALL
    SELECT linked.* FROM kept JOIN linked
        ON linked.sensor_id = kept.sensor_id AND linked.seq_no = kept.next_no
)
SELECT {READING_COLUMNS}, next_no - seq_no - 1 AS absorbed FROM kept
"""

HIGH_WATER_MARKS = f"""
SELECT sensor_id, max(event_time) AS latest_time FROM {READINGS}
WHERE event_time > {EPOCH} GROUP BY sensor_id
"""

NEWER_THAN_MARKS = f"""
SELECT {READING_COLUMNS}, coalesce(saved, {EPOCH}) AS mark
FROM {ALL_READINGS} LEFT JOIN {_MAX_SAVED_MARKS} USING (sensor_id)
WHERE sensor_id IS NOT NULL AND event_time > mark
"""

ADVANCE_MARKS = f"""
SELECT sensor_id, saved AS previous_time, greatest(saved, seen.latest_time) AS latest_time,
    CASE WHEN saved IS NULL THEN 'inserted'
         WHEN seen.latest_time > saved THEN 'advanced'
         ELSE 'unchanged' END AS action
FROM ({HIGH_WATER_MARKS}) AS seen FULL JOIN {_MAX_SAVED_MARKS} USING (sensor_id)
"""

REPAIR_FUTURE_MARKS = f"""
WITH saved AS (
    SELECT *, latest_time > saved_at + INTERVAL 1 HOUR AS poisoned
    FROM {SAVED_MARKS} WHERE latest_time IS NOT NULL
), believable AS (
    SELECT sensor_id, max(latest_time) AS best FROM (
        SELECT sensor_id, latest_time FROM saved WHERE NOT poisoned
        UNION ALL
        SELECT sensor_id, event_time FROM {READINGS} WHERE NOT {IS_FUTURE}
    ) WHERE latest_time > {EPOCH} GROUP BY sensor_id
)
SELECT sensor_id, max(latest_time) AS old_time,
    CASE WHEN bool_or(poisoned) THEN best ELSE max(latest_time) END AS new_time,
    CASE WHEN NOT bool_or(poisoned) THEN 'kept'
         WHEN best IS NULL THEN 'deleted'
         ELSE 'reset' END AS action
FROM saved LEFT JOIN believable USING (sensor_id) GROUP BY sensor_id, best
"""

REPLAY_SILENCED_READINGS = f"""
SELECT {READING_COLUMNS} FROM {FUTURE_GUARDED_READINGS} ANTI JOIN {batched(READINGS)} USING (sensor_id, event_time)
"""

DEDUP_INCREMENTAL_JOB = f"""
SELECT {READING_COLUMNS}, arrived_at::DATE AS run_date,
    max(event_time) OVER (PARTITION BY sensor_id) AS final_mark
FROM {batched(READINGS, batch="epoch_us(arrived_at::DATE)")}
LEFT JOIN {_MAX_SAVED_MARKS} USING (sensor_id)
WHERE event_time > coalesce(saved, {EPOCH})
"""

ROLL_BACK_OUTPUT = f"""
SELECT sensor_id, count(*) FILTER (is_kept) AS kept, count(*) FILTER (NOT is_kept) AS withdrawn,
    max(event_time) AS old_mark, max(event_time) FILTER (is_kept) AS new_mark
FROM (
    SELECT *, arrived_at < {middle_batch_start_sql("sensor_readings", "arrived_at")} AS is_kept
    FROM {batched(READINGS)}
) GROUP BY sensor_id
"""
