"""Plans that deduplicate and sort stored readings and maintain saved high-water marks."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.feeds import FRAMES, READING_COLUMNS, READINGS
from tidemark.functions.time import MILLISECOND, utc_date
from tidemark.jobs.incremental import catch_up
from tidemark.jobs.rollback import roll_back
from tidemark.operators import codec, dedup, marks, ordering
from tidemark.operators.codec import SENSOR_PAYLOAD
from tidemark.operators.skew import lookup_join
from tidemark.operators.thinning import downsample
from tidemark.sources.outputs import marks_table
from tidemark.sources.tables import read_table, get_time_range
from tidemark.sources.topics import FolderTopic
from tidemark.sources.versioned import VersionedTable
from tidemark.sources.workspace import materialize, new_work_path
from tidemark.streaming.replay import get_middle_batch_start


def dedup_first_arrival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first arrival for each sensor and event time, regardless of lateness."""
    readings = read_table(spark, data_dir, "sensor_readings")
    return dedup.first_arrivals(readings, READINGS).select(*READING_COLUMNS)


def dedup_batched(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate like the streaming job, allowing out-of-order readings only within a batch."""
    accepted = dedup.dedup_batched(
        read_table(spark, data_dir, "sensor_readings"), READINGS
    )
    return accepted.select(
        *READING_COLUMNS, READINGS.batch_start().alias("batch_start")
    )


def dedup_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the readings that are newer than every earlier arrival from the same sensor."""
    readings = read_table(spark, data_dir, "sensor_readings")
    return dedup.dedup_strict(readings, READINGS).select(*READING_COLUMNS)


def dedup_frames_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply strict deduplication to probe frames (composite key, nested payload)."""
    return dedup.dedup_strict(read_table(spark, data_dir, "probe_frames"), FRAMES)


def thin_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Downsample each sensor to at most one reading per 500 ms to drop re-timestamped retries."""
    downsampled = downsample(
        read_table(spark, data_dir, "sensor_readings"), READINGS, 500 * MILLISECOND
    )
    return downsampled.select(*READING_COLUMNS, "absorbed")


def order_by_event_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each sensor's readings in event-time order and return them with sequence numbers."""
    output_dir = new_work_path(spark, "time-ordered")
    ordering.write_time_ordered(
        read_table(spark, data_dir, "sensor_readings"), READINGS, output_dir
    )
    return ordering.read_time_ordered(spark, READINGS, output_dir).select(
        *READING_COLUMNS, "seq_no"
    )


def high_water_marks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sensor's high-water mark after processing all stored readings."""
    return marks.high_water_marks(
        read_table(spark, data_dir, "sensor_readings"), READINGS
    )


def newer_than_marks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return readings newer than their sensor's saved high-water mark, along with that mark."""
    readings = read_table(spark, data_dir, "sensor_readings")
    saved_marks = read_table(spark, data_dir, "sensor_marks")
    return dedup.filter_after_marks(readings, READINGS, saved_marks).select(
        *READING_COLUMNS, "mark"
    )


def advance_marks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert each sensor's latest event time into the saved marks and return the diff."""
    mark_store = marks_table(spark, new_work_path(spark, "marks"), READINGS)
    mark_store.upsert(read_table(spark, data_dir, "sensor_marks"))
    previous_marks = mark_store.read()
    mark_store.upsert(high_water_marks(spark, data_dir))
    return marks.diff_marks(previous_marks, mark_store.read(), READINGS)


def repair_future_marks(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Reset or delete future-dated marks, write the table to ``output`` and return the diff."""
    saved_marks = read_table(spark, data_dir, "sensor_marks")
    readings = read_table(spark, data_dir, "sensor_readings")
    repairs = materialize(
        marks.mark_repairs(saved_marks, readings, READINGS), "mark-repairs"
    )
    repaired_marks = marks.merge_marks(
        repairs.withColumnRenamed("new_time", "latest_time"), READINGS
    )
    VersionedTable(spark, output or new_work_path(spark, "marks")).replace(
        repaired_marks
    )
    return repairs


def replay_silenced_readings(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish valid readings blocked by a future timestamp to the topic at ``output``."""
    readings = read_table(spark, data_dir, "sensor_readings")
    recovered = materialize(
        dedup.find_suppressed_events(readings, READINGS), "recovered"
    )
    topic = FolderTopic(spark, output or new_work_path(spark, "replay"))
    topic.publish(codec.encode(topic.arrange(recovered, READINGS), SENSOR_PAYLOAD))
    return recovered.select(*READING_COLUMNS)


def dedup_incremental_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run incremental deduplication once per arrival date, starting from the saved marks."""
    work_dir = new_work_path(spark, "daily-runs")
    output = VersionedTable(spark, f"{work_dir}/readings")
    mark_store = marks_table(spark, f"{work_dir}/marks", READINGS)
    mark_store.upsert(read_table(spark, data_dir, "sensor_marks"))
    readings = read_table(spark, data_dir, "sensor_readings")
    _, last_arrival = get_time_range(readings, READINGS.arrival)
    catch_up(readings, READINGS, output, mark_store, through=last_arrival.date())
    return lookup_join(output.read(), mark_store.read(), READINGS.keys).select(
        *READING_COLUMNS, "run_date", F.col("latest_time").alias("final_mark")
    )


def roll_back_output(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the accepted readings and their marks, then roll back from the middle batch onward."""
    work_dir = new_work_path(spark, "rollback")
    output = VersionedTable(spark, f"{work_dir}/readings", partition_by="arrival_date")
    mark_store = marks_table(spark, f"{work_dir}/marks", READINGS)
    readings = read_table(spark, data_dir, "sensor_readings")
    accepted = dedup.dedup_batched(readings, READINGS)
    output.append(accepted.withColumn("arrival_date", utc_date(READINGS.arrival)))
    mark_store.upsert(marks.high_water_marks(output.read(), READINGS))

    def get_counts_and_marks(count_col: str, mark_col: str) -> DataFrame:
        counts = (
            output.read().groupBy(*READINGS.keys).agg(F.count("*").alias(count_col))
        )
        return (
            mark_store.read()
            .withColumnRenamed("latest_time", mark_col)
            .join(counts, "sensor_id", "full")
        )

    before = materialize(
        get_counts_and_marks("accepted", "old_mark"), "before-rollback"
    )
    roll_back(output, mark_store, READINGS, get_middle_batch_start(readings, READINGS))
    comparison = before.join(
        get_counts_and_marks("kept", "new_mark"), "sensor_id", "left"
    ).fillna(0, "kept")
    deleted_count = (F.col("accepted") - F.col("kept")).alias("withdrawn")
    return comparison.select("sensor_id", "kept", deleted_count, "old_mark", "new_mark")
