"""Column expressions that parse untrusted text, returning null instead of raising errors."""

from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

from tidemark.functions.time import EPOCH, SECOND

_MIN_EPOCH_SECONDS = (datetime.min.replace(tzinfo=timezone.utc) - EPOCH) // SECOND
_MAX_EPOCH_SECONDS = (datetime.max.replace(tzinfo=timezone.utc) - EPOCH) // SECOND
_ISO_TIMESTAMP_PATTERN = (
    r"\A\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(?:\.\d{1,6})?(?:Z|[+-]\d\d:\d\d)?\z"
)


def decode_utf8(col_name: str) -> Column:
    """Decode a binary column as UTF-8, returning null if it is malformed."""
    return F.try_validate_utf8(F.col(col_name).cast("string"))


def parse_iso_timestamp(text: Column) -> Column:
    """Parse ``YYYY-MM-DDThh:mm:ss`` with optional fractional seconds and zone (default UTC)."""
    has_zone = text.endswith("Z") | F.substring(text, -6, 1).isin("+", "-")
    text_with_zone = F.when(has_zone, text).otherwise(F.concat(text, F.lit("Z")))
    return F.when(
        text.rlike(_ISO_TIMESTAMP_PATTERN), text_with_zone.try_cast("timestamp")
    )


def epoch_to_timestamp(seconds: Column) -> Column:
    """Convert epoch seconds to a timestamp.

    Null and out-of-range values are clamped to one second outside the years 1 to 9999.
    """
    clamped = F.least(
        F.greatest(seconds, F.lit(_MIN_EPOCH_SECONDS - 1)),
        F.lit(_MAX_EPOCH_SECONDS + 1),
    )
    return F.timestamp_seconds(clamped)


def valid_timestamp_or_null(timestamp: Column) -> Column:
    """Return the timestamp if it falls in the years 1 to 9999, otherwise null."""
    return F.when(
        F.unix_seconds(timestamp).between(_MIN_EPOCH_SECONDS, _MAX_EPOCH_SECONDS),
        timestamp,
    )


def cast_if_matches(text: Column, pattern: str, data_type) -> Column:
    """Cast the text if it fully matches ``pattern``, otherwise return null."""
    return F.when(text.rlike(rf"\A(?:{pattern})\z"), text.try_cast(data_type))
