"""DuckDB reference queries for the plans in ``reading_streams``."""

from tidemark.plans.common_sql import (
    ALL_READINGS,
    EPOCH,
    FRAMES,
    FUTURE_GUARDED_READINGS,
    IS_FUTURE,
    READING_COLUMNS,
    READING_ORDER,
    READINGS,
    batched,
    window_start_sql,
    middle_batch_start_sql,
    strict,
)
from tidemark.plans.readings_sql import DEDUP_FIRST_ARRIVAL, HIGH_WATER_MARKS

_SENSOR_WINDOW = f"(PARTITION BY sensor_id ORDER BY {READING_ORDER})"
_EVENT_WINDOW = f"(PARTITION BY sensor_id, event_time ORDER BY {READING_ORDER})"

STREAM_DEDUP_EXACT = DEDUP_FIRST_ARRIVAL
STREAM_HIGH_WATER_MARKS = HIGH_WATER_MARKS

STREAM_DEDUP_WITHIN_HORIZON = f"""
SELECT {READING_COLUMNS} FROM {READINGS}
QUALIFY coalesce(arrived_at > lag(arrived_at) OVER {_EVENT_WINDOW} + INTERVAL 1 HOUR, true)
"""

_SESSIONIZED_READINGS = f"""(
    SELECT *, max(if(goes_on, NULL, arrived_at)) OVER {_SENSOR_WINDOW} AS spell_start FROM (
        SELECT *, arrived_at <= lag(arrived_at) OVER {_SENSOR_WINDOW} + INTERVAL 24 HOUR AS goes_on
        FROM {READINGS}
    )
)"""

STREAM_DEDUP_EXPIRING_MARKS = f"""
SELECT {READING_COLUMNS}, spell_start FROM {strict(_SESSIONIZED_READINGS, keys="sensor_id, spell_start")}
"""

STREAM_DEDUP_REORDERED = f"""
SELECT *, row_number() OVER (PARTITION BY sensor_id ORDER BY event_time) AS seq_no FROM (
    SELECT {READING_COLUMNS} FROM {READINGS}
    QUALIFY row_number() OVER {_EVENT_WINDOW} = 1
        AND event_time > {EPOCH}
        AND event_time >= max(event_time) OVER {_SENSOR_WINDOW} - INTERVAL 10 SECOND
        AND event_time < max(event_time) OVER (PARTITION BY sensor_id) - INTERVAL 10 SECOND
)
"""

STREAM_DEDUP_FRAMES = f"""
SELECT * FROM {batched(FRAMES, "arrived_at, frame_id", "site, device", "taken_at")}
"""

STREAM_DEDUP_FUTURE_GUARD = f"""
SELECT {READING_COLUMNS}, 'accepted' AS status FROM {FUTURE_GUARDED_READINGS}
UNION ALL
SELECT {READING_COLUMNS}, 'future' FROM {READINGS} WHERE {IS_FUTURE}
"""

STREAM_ROUTE_DROPPED = f"""
SELECT reading_id, sensor_id, event_time, if(is_invalid, NULL, in_force) AS mark,
    CASE WHEN is_invalid THEN 'invalid'
         WHEN arrival_no > 1 THEN 'duplicate'
         WHEN event_time <= {EPOCH} THEN 'unset_clock'
         WHEN event_time <= in_force THEN 'late'
         ELSE 'accepted' END AS verdict
FROM (
    SELECT *, sensor_id IS NULL OR event_time IS NULL AS is_invalid,
        row_number() OVER {_EVENT_WINDOW} AS arrival_no,
        greatest({EPOCH}, max(event_time) OVER (
            PARTITION BY sensor_id ORDER BY epoch_us({window_start_sql("arrived_at")})
            RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)) AS in_force
    FROM (SELECT DISTINCT * FROM {ALL_READINGS})
)
"""

STREAM_HOURLY_AVERAGES = f"""
SELECT sensor_id, date_trunc('hour', event_time) AS hour_start, count(*) AS readings,
    avg(temperature) FILTER (isfinite(temperature)) AS avg_temperature,
    min(temperature) FILTER (isfinite(temperature)) AS min_temperature,
    max(temperature) FILTER (isfinite(temperature)) AS max_temperature,
    avg(humidity) FILTER (isfinite(humidity)) AS avg_humidity
FROM {strict(READINGS)} GROUP BY 1, 2
"""

_NUMBERED_ARRIVALS = f"""(
    SELECT *, row_number() OVER {_SENSOR_WINDOW} AS arrival_no,
        count(*) OVER (PARTITION BY sensor_id) AS arrivals, max(arrived_at) OVER () AS last_arrival
    FROM {READINGS}
)"""

STREAM_SILENCE_ALERTS = f"""
SELECT sensor_id, arrived_at AS silent_from, lead(arrived_at) OVER {_SENSOR_WINDOW} AS resumed_at,
    coalesce(lead(arrival_no) OVER {_SENSOR_WINDOW} - 1, arrivals) - arrival_no AS dropped
FROM {strict(_NUMBERED_ARRIVALS)}
QUALIFY coalesce(resumed_at, last_arrival) > arrived_at + INTERVAL 24 HOUR
"""

BACKFILL_STREAM_HANDOVER = f"""
SELECT {READING_COLUMNS},
    if(arrived_at < {middle_batch_start_sql("sensor_readings", "arrived_at")}, 'backfill', 'stream') AS phase
FROM {batched(READINGS)}
"""
