"""Timestamp arithmetic in integer microseconds, independent of the session time zone."""

from datetime import datetime, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)
MICROSECOND = timedelta(microseconds=1)
MILLISECOND = timedelta(milliseconds=1)
SECOND = timedelta(seconds=1)
MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)


def to_micros(duration: timedelta) -> int:
    return duration // MICROSECOND


def from_micros(epoch_micros: int) -> datetime:
    return EPOCH + epoch_micros * MICROSECOND


def timestamp_literal(timestamp: datetime) -> Column:
    """Convert a timezone-aware datetime to a timestamp literal."""
    return F.timestamp_micros(F.lit(to_micros(timestamp - EPOCH)))


def elapsed_micros(start: Column | str, end: Column | str) -> Column:
    """Return the microseconds from ``start`` to ``end``, negative if ``end`` is earlier."""
    return F.unix_micros(end) - F.unix_micros(start)


def window_start(timestamp: Column | str, duration: timedelta) -> Column:
    """Return the start of the epoch-aligned tumbling window that contains ``timestamp``."""
    epoch_micros = F.unix_micros(timestamp)
    return F.timestamp_micros(
        epoch_micros - F.pmod(epoch_micros, F.lit(to_micros(duration)))
    )


def align_to_window(timestamp: datetime, duration: timedelta) -> datetime:
    """Round a Python datetime down to the start of its window, like ``window_start``."""
    return timestamp - (timestamp - EPOCH) % duration


def utc_date(timestamp: Column | str) -> Column:
    epoch_days = F.floor(F.unix_seconds(timestamp) / DAY.total_seconds())
    return F.date_from_unix_date(epoch_days.cast("int"))
