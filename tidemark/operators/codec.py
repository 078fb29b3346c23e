"""Convert between JSON messages and typed rows, on both batch and streaming DataFrames."""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass, replace
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    DoubleType,
    FloatType,
    FractionalType,
    IntegerType,
    IntegralType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from tidemark.feeds import Feed
from tidemark.functions.numbers import format_scientific
from tidemark.functions.reuse import built_once
from tidemark.functions.text import (
    cast_if_matches,
    epoch_to_timestamp,
    parse_iso_timestamp,
    valid_timestamp_or_null,
    decode_utf8,
)
from tidemark.functions.time import MICROSECOND, MILLISECOND, window_start

POSITION_COLUMNS = ("msg_partition", "msg_offset")

# Output timestamp format for each supported precision.
TIME_FORMATS = {
    MILLISECOND: "yyyy-MM-dd'T'HH:mm:ss.SSS",
    MICROSECOND: "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}

# The whitespace that JSON allows between tokens.
_JSON_WHITESPACE = r" \t\r\n"

_CORRUPT_RECORD_COLUMN = "_unreadable"
_READ_OPTIONS = {
    "allowSingleQuotes": "false",
    "columnNameOfCorruptRecord": _CORRUPT_RECORD_COLUMN,
    "timeZone": "UTC",
}


@dataclass(frozen=True)
class Payload:
    """Describes the JSON object in a message value.

    Decoding renames the time field to ``event_time`` and widens floats to doubles.

    Attributes:
        schema: The payload fields. A message is invalid if a field has the wrong type, or if a
            key, the event time or a non-nullable field is missing.
        keys: The fields that identify the sender. The message key is not trusted for this.
        time: The event time field, as an ISO 8601 string or integer epoch seconds.
        lenient: Fields that become null on a type mismatch without invalidating the message.
        precision: The unit that timestamps are truncated to on write: millisecond or microsecond.
    """

    schema: StructType
    keys: tuple[str, ...]
    time: str
    lenient: tuple[str, ...] = ()
    precision: timedelta = MILLISECOND

    def __post_init__(self) -> None:
        if not isinstance(self.keys, tuple) or not isinstance(self.lenient, tuple):
            raise ValueError("keys and lenient must be tuples of field names")
        unknown = {*self.keys, self.time, *self.lenient} - set(self.schema.names)
        if unknown:
            raise ValueError(f"the payload schema has no fields {sorted(unknown)}")
        if self.precision not in TIME_FORMATS:
            raise ValueError("precision must be a millisecond or a microsecond")

    @property
    def feed(self) -> Feed:
        """The feed definition for the decoded columns."""
        return Feed(self.keys, "event_time", "msg_timestamp", POSITION_COLUMNS)

    @property
    def columns(self) -> list[str]:
        """Names of the decoded fields."""
        return [self.column(name) for name in self.schema.names]

    @property
    def required(self) -> list[str]:
        return [
            f.name
            for f in self.schema
            if not f.nullable or f.name in (*self.keys, self.time)
        ]

    def column(self, field: str) -> str:
        return "event_time" if field == self.time else field

    def with_field(self, name: str, data_type: DataType) -> "Payload":
        """Add an optional field without changing which messages are valid."""
        schema = StructType([*self.schema, StructField(name, data_type)])
        return replace(self, schema=schema, lenient=(*self.lenient, name))

    def with_exact_times(self) -> "Payload":
        """Use microsecond precision so that distinct events remain distinct when serialized."""
        return replace(self, precision=MICROSECOND)


# Wire format of a sensor reading, with fields in serialization order.
SENSOR_PAYLOAD = Payload(
    StructType(
        [
            StructField("sensor_id", IntegerType()),
            StructField("temperature", DoubleType()),
            StructField("humidity", FloatType()),
            StructField("timestamp", TimestampType()),
        ]
    ),
    keys=("sensor_id",),
    time="timestamp",
)


def as_text(messages_df: DataFrame) -> DataFrame:
    """Return each message's position, its key and value as text, and the value's size in bytes."""
    return messages_df.select(
        *POSITION_COLUMNS,
        decode_utf8("msg_key").alias("key_text"),
        decode_utf8("msg_value").alias("value_text"),
        F.octet_length("msg_value").alias("value_bytes"),
    )


def parse(messages_df: DataFrame, payload: Payload) -> DataFrame:
    """Add the payload fields and a rejection ``reason``, which is null for valid messages.

    The reason is the first match among 'empty', 'not_object', 'bad_<field>' for each required
    field, and 'bad_measurement' for a type mismatch in any other field.
    """
    conflicts = {"reason", *messages_df.columns} & {
        name.lower() for name in payload.columns
    }
    if conflicts:
        raise ValueError(
            f"the payload fields {sorted(conflicts)} clash with the message's columns"
        )
    json, validation_columns, result = _build_parse_projections(payload)
    # The generator blocks predicate pushdown, which would repeat the parsing for each later filter.
    return (
        messages_df.withColumn("_json", json)
        .withColumns(validation_columns)
        .select(*messages_df.columns, F.inline(F.array(result)))
    )


def select_valid(
    parsed_df: DataFrame, payload: Payload, keep: Sequence[str] = ()
) -> DataFrame:
    """Return valid ``parse`` rows: position, decoded fields, arrival time and ``keep`` columns."""
    return parsed_df.filter(F.col("reason").isNull()).select(
        *POSITION_COLUMNS, *payload.columns, "msg_timestamp", *keep
    )


def select_rejected(parsed_df: DataFrame) -> DataFrame:
    """Return invalid ``parse`` rows with the columns needed to repair them later."""
    return parsed_df.filter(F.col("reason").isNotNull()).select(
        *POSITION_COLUMNS, "reason", "msg_value", "msg_key", "msg_timestamp"
    )


def clear_valid_raw_bytes(parsed_df: DataFrame) -> DataFrame:
    """Null out the raw key and value of valid messages, making the rows much cheaper to store."""
    is_invalid = F.col("reason").isNotNull()
    return parsed_df.withColumns(
        {name: F.when(is_invalid, F.col(name)) for name in ("msg_key", "msg_value")}
    )


def decode(
    messages_df: DataFrame, payload: Payload, keep: Sequence[str] = ()
) -> DataFrame:
    """Decode valid messages into typed rows."""
    return select_valid(parse(messages_df, payload), payload, keep)


def decode_as_published(messages_df: DataFrame, payload: Payload) -> DataFrame:
    """Decode and truncate event times to output precision, so input and output are comparable.

    Rows whose truncated time is at or before the feed's floor are dropped.
    """
    feed = payload.feed
    truncated = window_start(feed.time, payload.precision)
    return (
        decode(messages_df, payload)
        .withColumn(feed.time, truncated)
        .filter(feed.is_after_floor())
    )


def parse_variant_fields() -> Column:
    """Parse ``msg_value`` into a map of top-level fields to variants, or null if not an object."""
    text = F.when(_looks_like_json_object(), decode_utf8("msg_value"))
    return F.try_parse_json(text).try_cast("map<string, variant>")


def message_key(payload: Payload) -> Column:
    """Build the string key used to publish a decoded row."""
    return F.concat_ws("/", *(F.col(name).cast("string") for name in payload.keys))


def repair(rejected_df: DataFrame, payload: Payload) -> DataFrame:
    """Reparse rejected messages, tolerating mistyped or missing numeric fields.

    Quoted numbers are cast, a missing integer key falls back to the message key, and other invalid
    optional fields become null. Timestamps are never inferred. ``reason`` is null for repaired
    messages and unchanged for the rest.
    """
    numeric_fields = [
        f
        for f in payload.schema
        if isinstance(f.dataType, (IntegralType, FractionalType))
    ]
    raw_values = _parse_json_object(
        F.when(F.col("reason").startswith("bad_"), decode_utf8("msg_value")),
        [StructField(name, StringType()) for name in payload.schema.names],
    )
    parsed_df = parse(rejected_df.drop("reason"), payload).withColumn(
        "_spelled", raw_values
    )

    def repair_field(field: StructField) -> Column:
        raw_value = F.col("_spelled")[field.name]
        if payload.keys == (field.name,):
            raw_value = F.coalesce(raw_value, decode_utf8("msg_key"))
        pattern = (
            r"\d+" if isinstance(field.dataType, IntegralType) else r"-?\d+(\.\d+)?"
        )
        number = cast_if_matches(raw_value, pattern, field.dataType)
        return F.coalesce(field.name, _widen_float(number, field.dataType))

    null_flags = F.array(
        *(F.col(payload.column(name)).isNull() for name in payload.required)
    )
    return (
        parsed_df.withColumns(
            {field.name: repair_field(field) for field in numeric_fields}
        )
        .withColumn(
            "reason", F.when(F.array_contains(null_flags, True), F.col("reason"))
        )
        .drop("_spelled")
    )


def encode(df: DataFrame, payload: Payload, keep: Sequence[str] = ()) -> DataFrame:
    """Encode rows as a string ``msg_key`` for the sender and a JSON ``msg_value`` without nulls."""
    double_columns = tuple(
        name for name in payload.columns if df.schema[name].dataType == DoubleType()
    )
    return df.select(*keep, *_encode_key_and_value(payload, double_columns))


def serialize_records(df: DataFrame, key: str) -> DataFrame:
    """Serialize rows of any schema to messages that ``deserialize_records`` restores losslessly."""
    value = F.to_json(F.struct("*"), _time_options(MICROSECOND))
    return df.select(
        F.col(key).cast("string").alias("msg_key"), value.alias("msg_value")
    )


def deserialize_records(messages_df: DataFrame, schema: StructType | str) -> DataFrame:
    """Return each message's string key and record. Fails if a message does not match ``schema``."""
    options = {"timeZone": "UTC", "mode": "FAILFAST"}
    record = F.from_json(F.col("msg_value").cast("string"), schema, options)
    return messages_df.select(
        decode_utf8("msg_key").alias("msg_key"), F.inline(F.array(record))
    )


@built_once
def _build_parse_projections(
    payload: Payload,
) -> tuple[Column, dict[str, Column], Column]:
    """Build the projections for ``parse``: ``_json``, validation columns and the result struct."""
    text = decode_utf8("msg_value")
    json = F.col("_json")
    fields = [
        StructField(f.name, StringType()) if f.name == payload.time else f
        for f in payload.schema
    ]

    # Syntax errors and type mismatches share one flag. Only flagged rows are parsed again.
    is_corrupt = json[_CORRUPT_RECORD_COLUMN].isNotNull()

    def fails_to_parse(field_subset: list[StructField]) -> Column:
        return (
            is_corrupt
            & _parse_json_object(text, field_subset)[_CORRUPT_RECORD_COLUMN].isNotNull()
        )

    strict_fields = [field for field in fields if field.name not in payload.lenient]
    validation_columns = {
        "_time": _parse_event_time(text, json[payload.time], payload.time),
        "_malformed": fails_to_parse([StructField(payload.time, StringType())]),
        "_mistyped": fails_to_parse(strict_fields) if payload.lenient else is_corrupt,
    }
    decoded = {f.name: _widen_float(json[f.name], f.dataType) for f in payload.schema}
    decoded[payload.time] = valid_timestamp_or_null(F.col("_time"))

    unparsed_reason = F.when(
        _raw_text().rlike(f"[^{_JSON_WHITESPACE}]"), "not_object"
    ).otherwise("empty")
    reason = F.when(json.isNull(), unparsed_reason).when(
        F.col("_malformed"), "not_object"
    )
    for name in payload.required:
        reason = reason.when(decoded[name].isNull(), f"bad_{name}")
    result = F.struct(
        *(value.alias(payload.column(name)) for name, value in decoded.items()),
        reason.when(F.col("_mistyped"), "bad_measurement").alias("reason"),
    )
    return (
        _parse_json_object(F.when(_looks_like_json_object(), text), fields),
        validation_columns,
        result,
    )


@built_once
def _encode_key_and_value(
    payload: Payload, double_columns: tuple[str, ...]
) -> tuple[Column, Column]:
    fields = F.struct(
        *(F.col(payload.column(name)).alias(name) for name in payload.schema.names)
    )
    value = F.to_json(fields, _time_options(payload.precision))
    for name in double_columns:
        value = _strip_excess_digits(value, name)
    return message_key(payload).alias("msg_key"), value.alias("msg_value")


def _time_options(precision: timedelta) -> dict[str, str]:
    return {
        "timeZone": "UTC",
        "timestampFormat": f"{TIME_FORMATS[precision]}XXX",
        "timestampNTZFormat": TIME_FORMATS[precision],
    }


def _parse_json_object(text: Column, fields: Iterable[StructField]) -> Column:
    schema = StructType([*fields, StructField(_CORRUPT_RECORD_COLUMN, StringType())])
    return F.from_json(text, schema, _READ_OPTIONS)


def _raw_text() -> Column:
    return F.col("msg_value").cast("string")


def _looks_like_json_object() -> Column:
    """Cheaply screen out most malformed input, because JSON parse failures are slow."""
    raw = _raw_text()
    is_padded_object = raw.rlike(
        rf"(?s)\A[{_JSON_WHITESPACE}]*+\{{.*\}}[{_JSON_WHITESPACE}]*+\z"
    )
    return (raw.startswith("{") & raw.endswith("}")) | is_padded_object


def _parse_event_time(text: Column, raw_time: Column, field: str) -> Column:
    """Parse the event time from an ISO 8601 string or epoch seconds.

    Epoch values are reparsed as numbers because ``raw_time`` doesn't show whether they were quoted.
    """
    seconds = _parse_json_object(text, [StructField(field, LongType())])[field]
    return F.when(raw_time.contains("T"), parse_iso_timestamp(raw_time)).when(
        raw_time.isNotNull(), epoch_to_timestamp(seconds)
    )


def _widen_float(value: Column, data_type: DataType) -> Column:
    return value.cast("double") if data_type == FloatType() else value


def _strip_excess_digits(json: Column, name: str) -> Column:
    """Reformat a double that Java 17 writes with excess digits, such as 1.9999999999999998E23."""
    number, prefix = F.col(name), F.lit(f'"{name}":')
    magnitude = F.abs(number)
    needs_reformat = ((magnitude > 0) & (magnitude < 1e-3)) | (
        (magnitude >= 1e15) & (magnitude < float("inf"))
    )
    original = F.when(
        needs_reformat, F.concat(prefix, number.cast("string"))
    ).otherwise("")
    replacement = F.when(
        needs_reformat, F.concat(prefix, format_scientific(number))
    ).otherwise("")
    return F.replace(json, original, replacement)
