"""DuckDB reference queries for the results in ``models`` that can be reproduced exactly."""

from tidemark.plans.common_sql import PLAUSIBLE_FIRST_ARRIVALS, READING_ORDER, READINGS

_RUNNING_MAX_EVENT_TIME = (
    f"max(event_time) OVER (PARTITION BY sensor_id ORDER BY {READING_ORDER})"
)

LEARN_LATENESS_ALLOWANCES = f"""
WITH events AS (
    SELECT sensor_id, epoch_us({_RUNNING_MAX_EVENT_TIME}) - epoch_us(event_time) AS lateness,
        2 * epoch_us(arrived_at) < (
            SELECT epoch_us(min(arrived_at)) + epoch_us(max(arrived_at)) FROM sensor_readings
        ) AS trains
    FROM {PLAUSIBLE_FIRST_ARRIVALS}
), learned AS (
    SELECT sensor_id, min(lateness) AS allowance FROM (
        SELECT * FROM events WHERE trains
        QUALIFY count(*) OVER (PARTITION BY sensor_id) >= 20
            AND 100 * count(*) OVER (PARTITION BY sensor_id ORDER BY lateness)
                >= 95 * count(*) OVER (PARTITION BY sensor_id)
    ) GROUP BY sensor_id
)
SELECT sensor_id, count(*) FILTER (trains) AS train_readings,
    coalesce(allowance, 10000000) AS allowance_micros,
    count(*) FILTER (NOT trains) AS test_readings,
    count(*) FILTER (NOT trains AND lateness > coalesce(allowance, 10000000)) AS test_missed
FROM events LEFT JOIN learned USING (sensor_id) GROUP BY sensor_id, allowance
"""

DISORDER_SHARES = f"""
SELECT sensor_id, avg(is_repeat::INTEGER) AS repeat_share,
    avg((is_behind AND NOT is_repeat)::INTEGER) AS late_share
FROM (
    SELECT sensor_id, event_time < {_RUNNING_MAX_EVENT_TIME} AS is_behind,
        row_number() OVER (PARTITION BY sensor_id, event_time ORDER BY {READING_ORDER}) > 1
            AS is_repeat
    FROM {READINGS}
) GROUP BY sensor_id HAVING count(*) >= 20
"""
