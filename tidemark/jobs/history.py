"""Jobs that compare new messages with what has already been published."""

from pyspark.sql import DataFrame

from tidemark.feeds import Feed
from tidemark.operators import codec
from tidemark.operators.codec import SENSOR_PAYLOAD, Payload
from tidemark.operators.dedup import first_arrivals
from tidemark.operators.marks import marks_from_published
from tidemark.sources.versioned import VersionedTable


def recover_marks(
    published_df: DataFrame, payload: Payload = SENSOR_PAYLOAD
) -> DataFrame:
    """Rebuild a job's high-water marks from its published messages after checkpoint loss."""
    return marks_from_published(
        codec.decode(published_df, payload), payload.feed, payload.precision
    )


def insert_missing(df: DataFrame, feed: Feed, history: VersionedTable) -> None:
    """Append the first arrival of each event not already in ``history``, regardless of its age."""
    new_events = first_arrivals(df, feed)
    if history.exists():
        new_events = new_events.join(history.read(), feed.identity, "left_anti")
    history.append(new_events.select(*df.columns).drop(*feed.order))
