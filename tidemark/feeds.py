"""Column roles and settings that describe a table or stream of keyed events to the operators."""

from dataclasses import dataclass
from datetime import datetime, timedelta
from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql import functions as F

from tidemark.functions.reuse import built_once
from tidemark.functions.time import (
    EPOCH,
    HOUR,
    MINUTE,
    elapsed_micros,
    timestamp_literal,
    to_micros,
    window_start,
)

DEFAULT_BATCH_LENGTH = 2 * MINUTE


@dataclass(frozen=True)
class Feed:
    """The roles of a feed's columns. Every other column is payload and passes through unchanged.

    Attributes:
        keys: Columns that together identify a producer, such as a sensor.
        time: Event time column, a TIMESTAMP (an instant) set by the producer's clock.
        arrival: Ingestion time column, a non-null TIMESTAMP.
        tiebreak: Columns that order rows with the same arrival time. Rows with equal
            ``arrival`` and ``tiebreak`` values are exact duplicates.
        batch_length: Length of the epoch-aligned arrival windows that define batches.
        floor: Default high-water mark for a new key. Event times at or before it indicate an
            unset clock.
        future_tolerance: Maximum amount by which a valid event time may exceed its arrival time.
    """

    keys: tuple[str, ...]
    time: str
    arrival: str
    tiebreak: tuple[str, ...]
    batch_length: timedelta = DEFAULT_BATCH_LENGTH
    floor: datetime = EPOCH
    future_tolerance: timedelta = HOUR

    def __post_init__(self) -> None:
        for name in ("keys", "tiebreak"):
            columns = getattr(self, name)
            if not isinstance(columns, tuple) or not columns:
                raise ValueError(f"{name} must be a non-empty tuple of column names")
        if self.batch_length <= timedelta(0):
            raise ValueError("batch_length must be positive")

    @property
    def identity(self) -> list[str]:
        """Columns that form the deduplication key."""
        # Event time comes first because its high cardinality makes Spark's sorts cheaper.
        return [self.time, *self.keys]

    @property
    def order(self) -> list[str]:
        """Columns that define the arrival order."""
        return [self.arrival, *self.tiebreak]

    @property
    def timing(self) -> list[str]:
        """All non-payload columns."""
        return [*self.identity, *self.order]

    @built_once
    def is_complete(self) -> Column:
        """Return whether a row's key columns and event time are all non-null."""
        return reduce(and_, map(F.isnotnull, self.identity))

    @built_once
    def is_after_floor(self) -> Column:
        return F.col(self.time) > timestamp_literal(self.floor)

    def is_future(self) -> Column:
        """Return whether event time exceeds arrival time by more than ``future_tolerance``."""
        return elapsed_micros(self.arrival, self.time) > to_micros(
            self.future_tolerance
        )

    def is_believable(self) -> Column:
        """Return whether a row has a key and an event time that is neither unset nor future."""
        return self.is_complete() & self.is_after_floor() & ~self.is_future()

    @built_once
    def batch_start(self) -> Column:
        return window_start(self.arrival, self.batch_length)


READINGS = Feed(("sensor_id",), "event_time", "arrived_at", ("reading_id",))
FRAMES = Feed(("site", "device"), "taken_at", "arrived_at", ("frame_id",))

MEASUREMENTS = ("temperature", "humidity")
READING_COLUMNS = ("reading_id", "sensor_id", "event_time", *MEASUREMENTS)
