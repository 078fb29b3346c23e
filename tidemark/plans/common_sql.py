"""DuckDB SQL fragments shared by the other ``_sql`` modules. Timestamps are timezone-naive UTC."""

EPOCH = "TIMESTAMP '1970-01-01'"
READING_COLUMNS = "reading_id, sensor_id, event_time, temperature, humidity"
READING_ORDER = "arrived_at, reading_id"
MESSAGE_ORDER = "msg_timestamp, msg_partition, msg_offset"
PRECEDING_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"


def utc_column_sql(column: str) -> str:
    return f"make_timestamp(epoch_us({column})) AS {column}"


def window_start_sql(timestamp: str, window_micros: int | str = 120_000_000) -> str:
    """Return SQL for the start of the epoch-aligned window containing ``timestamp``."""
    return (
        f"make_timestamp(epoch_us({timestamp}) - "
        f"(epoch_us({timestamp}) % ({window_micros}) + ({window_micros})) % ({window_micros}))"
    )


def middle_batch_start_sql(table: str, arrival_column: str) -> str:
    """Return SQL for the start of the batch at the midpoint of a table's arrival time range."""
    midpoint = f"make_timestamp((epoch_us(min({arrival_column})) + epoch_us(max({arrival_column}))) >> 1)"
    return f"(SELECT {window_start_sql(midpoint)} FROM {table})"


ALL_READINGS = f"(SELECT * REPLACE ({utc_column_sql('event_time')}, {utc_column_sql('arrived_at')}) FROM sensor_readings)"
READINGS = f"""(
    SELECT DISTINCT * FROM {ALL_READINGS} WHERE sensor_id IS NOT NULL AND event_time IS NOT NULL
)"""
IS_FUTURE = "event_time > arrived_at + INTERVAL 1 HOUR"
SAVED_MARKS = f"(SELECT sensor_id, {utc_column_sql('latest_time')}, {utc_column_sql('saved_at')} FROM sensor_marks)"
FRAMES = f"""(
    SELECT DISTINCT ON (frame_id) * REPLACE ({utc_column_sql('taken_at')}, {utc_column_sql('arrived_at')})
    FROM probe_frames WHERE site IS NOT NULL AND device IS NOT NULL AND taken_at IS NOT NULL
)"""


def records(topic: str) -> str:
    return f"(SELECT * REPLACE ({utc_column_sql('msg_timestamp')}) FROM {topic})"


def parsed_messages_sql(topic: str) -> str:
    """Return SQL for a topic's records with their JSON, decoded fields and rejection reason."""
    numeric_types = "('BIGINT', 'UBIGINT', 'DOUBLE')"

    def parse_measurement_sql(name: str, sql_type: str) -> str:
        return f"""CASE WHEN json_type(object, '$.{name}') IN {numeric_types}
                     OR (object ->> '$.{name}') = 'NaN'
                   THEN TRY_CAST(object ->> '$.{name}' AS {sql_type})::DOUBLE END AS {name}"""

    def has_invalid_type_sql(name: str) -> str:
        return f"({name} IS NULL AND json_type(object, '$.{name}') <> 'NULL')"

    return rf"""(
    WITH texts AS (
        SELECT *, TRY(decode(msg_value)) AS text FROM {records(topic)}
    ), objects AS (
        SELECT *, CASE WHEN TRY(json_type(text)) = 'OBJECT' THEN text END AS object FROM texts
    ), fields AS (
        SELECT *, object ->> '$.timestamp' AS stamp,
            CASE WHEN json_type(object, '$.sensor_id') IN ('BIGINT', 'UBIGINT')
                 THEN TRY_CAST(object ->> '$.sensor_id' AS INTEGER) END AS sensor_id,
            {parse_measurement_sql("temperature", "DOUBLE")},
            {parse_measurement_sql("humidity", "FLOAT")}
        FROM objects
    ), timed AS (
        SELECT *, CASE
            WHEN json_type(object, '$.timestamp') IN ('BIGINT', 'UBIGINT')
                THEN TRY(make_timestamp(stamp::BIGINT * 1000000))
            WHEN regexp_full_match(stamp, '\d{{4}}(-\d\d){{2}}T\d\d(:\d\d){{2}}(\.\d{{1,6}})?')
                THEN TRY_CAST(stamp AS TIMESTAMP)
            WHEN regexp_full_match(stamp, '[\d-]{{10}}T[\d:]{{8}}(\.\d{{1,6}})?(Z|[+-]\d\d:\d\d)')
                THEN make_timestamp(epoch_us(TRY_CAST(stamp AS TIMESTAMPTZ)))
            END AS event_time
        FROM fields
    )
    SELECT *, CASE
        WHEN msg_value IS NULL OR regexp_full_match(text, '[ \t\r\n]*') THEN 'empty'
        WHEN object IS NULL THEN 'not_object'
        WHEN sensor_id IS NULL THEN 'bad_sensor_id'
        WHEN event_time IS NULL OR year(event_time) NOT BETWEEN 1 AND 9999 THEN 'bad_timestamp'
        WHEN {has_invalid_type_sql("temperature")} OR {has_invalid_type_sql("humidity")} THEN 'bad_measurement'
        END AS reason
    FROM timed
)"""


def valid_messages_sql(topic: str) -> str:
    return f"(SELECT DISTINCT * FROM {parsed_messages_sql(topic)} WHERE reason IS NULL)"


def as_published_sql(topic: str) -> str:
    """Return SQL for valid messages with event times truncated to milliseconds.

    Messages whose truncated time is at or before the epoch are excluded.
    """
    return f"""(
    SELECT * REPLACE ({window_start_sql("event_time", 1000)} AS event_time) FROM {valid_messages_sql(topic)}
    WHERE epoch_us(event_time) >= 1000
)"""


def firsts(relation: str, order_by: str = READING_ORDER) -> str:
    return f"""(
    SELECT * FROM {relation}
    QUALIFY row_number() OVER (PARTITION BY sensor_id, event_time ORDER BY {order_by}) = 1
)"""


def batched(
    relation: str,
    order_by: str = READING_ORDER,
    keys: str = "sensor_id",
    time_column: str = "event_time",
    batch: str | None = None,
) -> str:
    """Return SQL that applies the batched dedup rule. ``batch`` is an integer expression."""
    batch = batch or f"epoch_us({window_start_sql(order_by.split(',')[0])})"
    return f"""(
    SELECT * FROM {relation}
    QUALIFY row_number() OVER (PARTITION BY {keys}, {time_column} ORDER BY {order_by}) = 1
        AND {time_column} > greatest({EPOCH}, max({time_column}) OVER (
            PARTITION BY {keys} ORDER BY {batch} RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING))
)"""


def strict(
    relation: str,
    order_by: str = READING_ORDER,
    keys: str = "sensor_id",
    time_column: str = "event_time",
) -> str:
    """Return SQL that applies the strict dedup rule."""
    return f"""(
    SELECT * FROM {relation}
    QUALIFY {time_column} > greatest(
        {EPOCH}, max({time_column}) OVER (PARTITION BY {keys} ORDER BY {order_by} {PRECEDING_FRAME}))
)"""


PLAUSIBLE_FIRST_ARRIVALS = firsts(
    f"(SELECT * FROM {READINGS} WHERE event_time > {EPOCH} AND NOT {IS_FUTURE})"
)
FUTURE_GUARDED_READINGS = batched(f"(SELECT * FROM {READINGS} WHERE NOT {IS_FUTURE})")
