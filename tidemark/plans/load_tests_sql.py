"""DuckDB reference SQL for the ``load_tests`` results that can be compared exactly."""

from tidemark.plans.common_sql import utc_column_sql

DISORDERED_EVENTS = f"""(
    WITH kept AS (
        SELECT event_id, user_id AS sensor_id, {utc_column_sql("ts")}, value AS temperature,
            ((event_id::HUGEINT * 2654435761) & 4294967295)::BIGINT AS draw
        FROM events WHERE user_id IS NOT NULL AND ts IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY ts, user_id, value NULLS LAST) = 1
    ), placed AS (
        SELECT *, draw >> 30 AS quarter,
            event_id = min(event_id) OVER (PARTITION BY sensor_id) AS is_first
        FROM kept
    )
    SELECT *,
        max(if(is_first OR quarter = 3, ts, NULL)) OVER (PARTITION BY sensor_id ORDER BY event_id)
            - to_seconds(if(quarter < 2 AND NOT is_first, (draw >> 8) % 10 + 1, 0)) AS event_time
    FROM placed
)"""

INJECT_DISORDER = (
    f"SELECT event_id, sensor_id, event_time, temperature FROM {DISORDERED_EVENTS}"
)
