"""Incremental daily deduplication, with high-water marks persisted in a table between runs."""

from datetime import date, datetime, time, timezone

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.feeds import Feed
from tidemark.functions.time import DAY, from_micros, timestamp_literal, utc_date
from tidemark.operators.dedup import Rule, dedup
from tidemark.operators.marks import high_water_marks
from tidemark.sources.files import Location
from tidemark.sources.versioned import KeyedTable, VersionedTable
from tidemark.sources.workspace import scratch_folder


def run_day(
    df: DataFrame,
    day: date,
    feed: Feed,
    output: VersionedTable,
    marks_table: KeyedTable,
) -> None:
    """Append the new events from a full day's rows to ``output`` and advance the high-water marks.

    The marks are derived from the written output, so the run is idempotent. A retry neither loses
    nor duplicates rows, even after a failure between the two writes.
    """
    label = _format_run_label(day)
    deduped_df = dedup(df, feed, Rule.PER_RUN, marks_table.versions.read_if_exists())
    output.append(deduped_df.withColumn("run_date", F.lit(day)), label)
    marks_table.upsert(high_water_marks(output.read_labelled(label), feed), label)


def catch_up(
    df: DataFrame,
    feed: Feed,
    output: VersionedTable,
    marks_table: KeyedTable,
    through: date,
) -> None:
    """Process the pending UTC arrival dates up to and including ``through``, oldest first.

    A run finalises its day, so all rows for ``through`` must have arrived. Only rows after the last
    completed run are read. They are partitioned by date once, and each run reads its own partition.

    Raises:
        ValueError: If the last finalised day has rows later than the last arrival its run saw.
    """
    # Holds an empty marker file for each started run, named after its latest arrival time.
    marker_dir = Location(df.sparkSession, output.path) / "_runs"
    arrivals = sorted(
        int(name.removesuffix(".seen")) for name in marker_dir.glob("*.seen")
    )
    last_seen = {from_micros(arrival).date(): arrival for arrival in arrivals}
    last_completed_day = next(
        (
            day
            for day in reversed(last_seen)
            if marks_table.versions.has(_format_run_label(day))
        ),
        None,
    )

    arrival = F.col(feed.arrival)
    df = df.filter(
        arrival
        < timestamp_literal(datetime.combine(through + DAY, time(), timezone.utc))
    )
    if last_completed_day is not None:
        df = df.filter(
            arrival > timestamp_literal(from_micros(last_seen[last_completed_day]))
        )
    with scratch_folder(df.sparkSession, "days") as staging_path:
        staging = VersionedTable(
            df.sparkSession, staging_path, partition_by="arrival_date"
        )
        staging.append(df.withColumn("arrival_date", utc_date(feed.arrival)))
        partitions = staging.partitions()
        max_arrivals = (
            staging.read().groupBy("arrival_date").agg(F.unix_micros(F.max(arrival)))
        )
        for day, max_arrival in sorted(max_arrivals.collect()):
            if output.has(_format_run_label(day)) and max_arrival > last_seen.get(
                day, max_arrival
            ):
                raise ValueError(
                    f"{day} was sealed before its rows up to {from_micros(max_arrival)} came"
                )
            if max_arrival != last_seen.get(day):
                (marker_dir / f"{max_arrival}.seen").write_text("")
            run_day(
                staging.read(partitions[str(day)]).drop("arrival_date"),
                day,
                feed,
                output,
                marks_table,
            )
    if not output.exists():
        output.append(df.limit(0).withColumn("run_date", utc_date(feed.arrival)))


def _format_run_label(day: date) -> str:
    return f"run-{day.isoformat()}"
