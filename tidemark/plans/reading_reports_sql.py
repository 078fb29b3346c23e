"""DuckDB reference queries for the plans in ``reading_reports``."""

from tidemark.plans.common_sql import (
    PLAUSIBLE_FIRST_ARRIVALS,
    EPOCH,
    READING_ORDER,
    READINGS,
    batched,
    window_start_sql,
    strict,
)

COMPARE_DEDUP_RULES = f"""
SELECT sensor_id, count(*) AS readings, count(DISTINCT event_time) AS kept_distinct,
    count(*) FILTER (reading_id IN (SELECT reading_id FROM {batched(READINGS)})) AS kept_batched,
    count(*) FILTER (reading_id IN (SELECT reading_id FROM {strict(READINGS)})) AS kept_strict
FROM {READINGS} GROUP BY sensor_id
"""

TRIGGER_INTERVAL_SWEEP = f"""
WITH intervals AS (
    SELECT unnest([1, 10, 30, 120, 600, 3600]) AS interval_seconds
), swept AS (
    SELECT *, epoch_us({window_start_sql("arrived_at", "interval_seconds::BIGINT * 1000000")}) AS batch FROM (
        SELECT *, unnest((SELECT list(interval_seconds) FROM intervals)) AS interval_seconds
        FROM {READINGS}
    )
), kept AS (
    SELECT interval_seconds, count(*) AS events
    FROM {batched("swept", keys="interval_seconds, sensor_id", batch="batch")} GROUP BY 1
), sizes AS (
    SELECT interval_seconds, count(*) AS windows, max(size) AS largest
    FROM (SELECT interval_seconds, count(*) AS size FROM swept GROUP BY interval_seconds, batch)
    GROUP BY 1
)
SELECT interval_seconds, coalesce(events, 0) AS accepted,
    (SELECT count(DISTINCT (sensor_id, event_time)) FROM {READINGS} WHERE event_time > {EPOCH})
        - accepted AS lost,
    coalesce(windows, 0) AS batches, coalesce(largest, 0) AS largest_batch
FROM intervals LEFT JOIN kept USING (interval_seconds) LEFT JOIN sizes USING (interval_seconds)
"""

_EARLIER_BATCHES_WINDOW = f"""
    ORDER BY epoch_us({window_start_sql("arrived_at")}) RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
"""

LATENESS_ALLOWANCE_SWEEP = f"""
WITH marked AS (
    SELECT 'sensor' AS scope, event_time,
        max(event_time) OVER (PARTITION BY sensor_id {_EARLIER_BATCHES_WINDOW}) AS mark
    FROM {PLAUSIBLE_FIRST_ARRIVALS}
    UNION ALL
    SELECT 'shared', event_time, max(event_time) OVER ({_EARLIER_BATCHES_WINDOW}) FROM {PLAUSIBLE_FIRST_ARRIVALS}
), settings AS (
    SELECT scope, unnest([0, 10, 60, 600, 3600, 86400]) AS allowance_seconds
    FROM (SELECT unnest(['sensor', 'shared']) AS scope)
)
SELECT scope, allowance_seconds, count(event_time) AS readings,
    count(*) FILTER (event_time < mark - to_seconds(allowance_seconds)) AS lost
FROM settings LEFT JOIN marked USING (scope) GROUP BY 1, 2
"""

STATE_GROWTH = f"""
WITH flagged AS (
    SELECT date_trunc('hour', arrived_at) AS hour_start,
        row_number() OVER (PARTITION BY sensor_id, event_time ORDER BY arrived_at) = 1 AS new_pair,
        row_number() OVER (PARTITION BY sensor_id, event_time > {EPOCH} ORDER BY arrived_at) = 1
            AND event_time > {EPOCH} AS new_mark
    FROM {READINGS}
)
SELECT hour_start, count(*) AS readings,
    (sum(count(*) FILTER (new_pair)) OVER (ORDER BY hour_start))::BIGINT AS seen_pairs,
    (sum(count(*) FILTER (new_mark)) OVER (ORDER BY hour_start))::BIGINT AS marks
FROM flagged GROUP BY hour_start
"""

CONFLICTING_DUPLICATES = f"""
SELECT sensor_id, event_time, count(*) AS arrivals,
    count(DISTINCT [temperature, humidity]) AS variants,
    first(reading_id ORDER BY {READING_ORDER}) AS first_reading_id,
    min(temperature) FILTER (isfinite(temperature)) AS min_temperature,
    max(temperature) FILTER (isfinite(temperature)) AS max_temperature
FROM {READINGS} GROUP BY 1, 2 HAVING variants > 1
"""

DUPLICATE_DELAY_HISTOGRAM = f"""
WITH delays AS (
    SELECT sensor_id, (epoch_us(arrived_at) - epoch_us(min(arrived_at) OVER event)) / 1e6 AS delay
    FROM {READINGS} WINDOW event AS (PARTITION BY sensor_id, event_time ORDER BY {READING_ORDER})
    QUALIFY row_number() OVER event > 1
), bins AS (
    SELECT from_seconds, lead(from_seconds) OVER (ORDER BY from_seconds) AS below
    FROM (SELECT unnest([0, 1, 10, 120, 3600, 86400]) AS from_seconds)
)
SELECT from_seconds, count(delay) FILTER (below IS NULL OR delay < below) AS repeats,
    count(delay) AS repeats_at_least,
    count(DISTINCT sensor_id) FILTER (below IS NULL OR delay < below) AS sensors
FROM bins LEFT JOIN delays ON delay >= from_seconds GROUP BY from_seconds
"""

MILLISECOND_COLLISIONS = f"""
SELECT sensor_id, {window_start_sql("event_time", 1000)} AS published_time, count(*) AS readings,
    min(event_time) AS first_time, max(event_time) AS last_time
FROM {batched(READINGS)} GROUP BY 1, 2 HAVING count(*) > 1
"""

CLONED_SENSOR_GROUPS = f"""
WITH RECURSIVE usable AS (
    SELECT DISTINCT sensor_id, event_time, temperature, humidity FROM {READINGS}
    WHERE event_time > {EPOCH} AND isfinite(temperature) AND isfinite(humidity)
), links AS MATERIALIZED (
    SELECT DISTINCT one.sensor_id, other.sensor_id AS reached
    FROM usable AS one JOIN usable AS other USING (event_time, temperature, humidity)
    WHERE one.sensor_id <> other.sensor_id
), reach AS (
    SELECT * FROM links
    UNION
    SELECT reach.sensor_id, links.reached FROM reach JOIN links ON links.sensor_id = reach.reached
)
SELECT sensor_id, min(reached) AS group_id, count(*) AS group_size FROM reach GROUP BY sensor_id
"""

CLOCK_DRIFT_FIT = f"""
WITH hours AS (
    SELECT sensor_id, epoch(date_trunc('hour', arrived_at)) AS start,
        max(epoch_us(event_time) - epoch_us(arrived_at)) / 1e6 AS y
    FROM {READINGS} WHERE abs(epoch_us(event_time) - epoch_us(arrived_at)) <= 86400e6 GROUP BY 1, 2
)
SELECT sensor_id, count(*) AS points, avg(y) AS offset_seconds,
    regr_slope(y, x) AS drift_seconds_per_day
FROM (SELECT *, (start - min(start) OVER ()) / 86400 AS x FROM hours)
GROUP BY sensor_id HAVING count(*) >= 3
"""

SILENCED_SENSORS = f"""
WITH culprits AS (
    SELECT sensor_id, event_time AS mark, reading_id AS culprit_reading_id,
        arrived_at AS silenced_since
    FROM {READINGS}
    QUALIFY row_number() OVER (PARTITION BY sensor_id ORDER BY event_time DESC, {READING_ORDER}) = 1
        AND event_time > max(arrived_at) OVER () + INTERVAL 1 HOUR
)
SELECT sensor_id, mark, culprit_reading_id, silenced_since,
    count(*) FILTER ({window_start_sql("arrived_at")} > {window_start_sql("silenced_since")}) AS blocked
FROM culprits JOIN {READINGS} USING (sensor_id) GROUP BY 1, 2, 3, 4
"""

STUCK_CLOCK_RUNS = f"""
SELECT first(reading_id ORDER BY {READING_ORDER}) AS first_reading_id, sensor_id, event_time,
    min(arrived_at) AS started_at, max(arrived_at) AS ended_at, count(*) AS readings,
    count(DISTINCT temperature) FILTER (isfinite(temperature)) AS temperatures
FROM (
    SELECT *, row_number() OVER (PARTITION BY sensor_id ORDER BY {READING_ORDER})
        - row_number() OVER (PARTITION BY sensor_id, event_time ORDER BY {READING_ORDER}) AS run
    FROM {READINGS}
) GROUP BY sensor_id, event_time, run HAVING count(*) >= 5
"""
