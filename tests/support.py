"""Helpers for building small inputs and comparing results."""

import math
import os
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import datetime, timezone
from itertools import pairwise
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tidemark.functions.time import EPOCH, SECOND
from tidemark.sources.tables import RECORD_SCHEMA, SCHEMAS
from tidemark.sources.versioned import VersionedTable

START = datetime(2025, 3, 3, tzinfo=timezone.utc)
EPOCH_OFFSET_SECONDS = (EPOCH - START).total_seconds()


def data_dir(name: str) -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


def at(seconds: float | None) -> datetime | None:
    """Return the timestamp the given number of seconds after ``START``."""
    return None if seconds is None else START + seconds * SECOND


def readings(spark, *rows) -> DataFrame:
    """Build readings from (id, sensor, event second, arrival second) and optional measurements."""

    def make_reading(
        reading_id, sensor_id, event_time, arrival_time, temperature=None, humidity=40.0
    ):
        temperature = float(reading_id) if temperature is None else temperature
        return (
            reading_id,
            sensor_id,
            at(event_time),
            temperature,
            humidity,
            at(arrival_time),
        )

    return table(
        spark, [make_reading(*row) for row in rows], SCHEMAS["sensor_readings"]
    )


def messages(spark, *rows) -> DataFrame:
    """Build records from (offset, arrival second, value) with an optional key and partition."""

    def make_record(offset, arrival_time, value, key=None, partition=0):
        value = value.encode() if isinstance(value, str) else value
        return key, value, "test", partition, offset, at(arrival_time), 1

    return table(spark, [make_record(*row) for row in rows], RECORD_SCHEMA)


def payload(sensor_id: int, event_time: float, extra: str = "") -> str:
    return (
        f'{{"sensor_id":{sensor_id},"timestamp":"{at(event_time).isoformat()}"{extra}}}'
    )


def table(spark, rows, schema: str) -> DataFrame:
    """Create a small DataFrame via Arrow so that reading it does not start Python workers."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [dict(zip(arrow_schema.names, row)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, arrow_schema))


def write_input_file(df: DataFrame, input_dir) -> None:
    """Append a single Parquet file to a stream's input directory."""
    df.coalesce(1).write.parquet(str(input_dir), mode="append")


def drain_stream(stream: DataFrame, work_dir) -> DataFrame:
    """Run the stream over all available input and return its output."""
    stream.writeStream.trigger(availableNow=True).start(
        f"{work_dir}/out", "parquet", checkpointLocation=f"{work_dir}/checkpoint"
    ).awaitTermination()
    return stream.sparkSession.read.parquet(f"{work_dir}/out")


def split_into_batches(
    df: DataFrame, order_by: list[str], num_batches: int
) -> Iterator[DataFrame]:
    """Yield batches in arrival order, splitting between duplicate rows to test the worst case."""
    ordered = df.toArrow().sort_by([(name, "ascending") for name in order_by])
    sort_keys = ordered.select(order_by).to_pylist()
    dup_indices = [
        n for n in range(1, len(sort_keys)) if sort_keys[n] == sort_keys[n - 1]
    ]
    boundaries = [
        dup_indices[len(dup_indices) * n // num_batches] for n in range(1, num_batches)
    ]
    for start, end in pairwise([0, *boundaries, len(sort_keys)]):
        yield df.sparkSession.createDataFrame(ordered.take(list(range(start, end))))


@contextmanager
def failing_write(dir_name: str) -> Iterator[None]:
    """Inject a write failure for the table in ``dir_name`` and assert that the block raises it."""
    original_write = VersionedTable._write

    def write_or_fail(self, *args):
        if self.path.endswith(f"/{dir_name}"):
            raise OSError("made-up outage")
        original_write(self, *args)

    with patch.object(VersionedTable, "_write", write_or_fail):
        with pytest.raises(Exception, match="made-up outage"):
            yield


@contextmanager
def losing_cached_data() -> Iterator[None]:
    """Simulate executor loss by unpersisting all cached RDDs before each write in the block."""
    original_write = VersionedTable._write
    unpersisted = []

    def unpersist_then_write(self, *args):
        for rdd in list(self.spark.sparkContext._jsc.getPersistentRDDs().values()):
            unpersisted.append(rdd.unpersist(True))
        original_write(self, *args)

    with patch.object(VersionedTable, "_write", unpersist_then_write):
        yield
    assert unpersisted


@contextmanager
def shuffles_of_writes(dir_name: str) -> Iterator[list[int]]:
    """Record the number of shuffles downstream of the cache for each write to ``dir_name``."""
    original_write = VersionedTable._write
    shuffle_counts = []

    def count_then_write(self, df, *args):
        if self.path.endswith(f"/{dir_name}"):
            plan = df._jdf.queryExecution().executedPlan().toString()
            shuffle_counts.append(
                plan.partition("InMemoryTableScan")[0].count("Exchange")
            )
        original_write(self, df, *args)

    with patch.object(VersionedTable, "_write", count_then_write):
        yield shuffle_counts


def column(df: DataFrame, name: str) -> list:
    return sorted(df.select(name).toArrow()[name].to_pylist())


def collect_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as a sorted list of tuples, with timestamps as timezone-aware datetimes."""
    rows = (df.select(*columns) if columns else df).toArrow().to_pylist()
    return sorted((tuple(row.values()) for row in rows), key=_sort_key)


def run_sql(sql: str, input_dir: str) -> pa.Table:
    """Run DuckDB SQL over the Parquet tables in a directory."""
    with duckdb.connect() as connection:
        for path in Path(input_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{files}'")
        return connection.sql(sql).to_arrow_table()


def assert_same(actual: DataFrame | pa.Table, expected: DataFrame | pa.Table) -> None:
    """Assert that columns and rows match, ignoring row order and floating-point rounding error."""
    actual, expected = (
        t if isinstance(t, pa.Table) else t.toArrow() for t in (actual, expected)
    )
    assert actual.column_names == expected.column_names, actual.column_names
    actual_rows = _normalise_rows(actual)
    expected_rows = _normalise_rows(expected)
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert _is_close(actual_row, expected_row), f"{actual_row} != {expected_row}"
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} != {expected.num_rows} rows"


def _normalise_rows(arrow_table: pa.Table) -> list[tuple]:
    columns = (
        c.cast(pa.int64()) if pa.types.is_timestamp(c.type) else c
        for c in arrow_table.columns
    )
    return sorted(zip(*(c.to_pylist() for c in columns)), key=_sort_key)


def _sort_key(row: tuple) -> list[tuple]:
    def null_safe_key(value) -> tuple:
        if value is None or value != value:
            return (0, repr(value))
        return (1, repr(value) if isinstance(value, (list, dict)) else value)

    return [null_safe_key(value) for value in row]


def _is_close(one, other) -> bool:
    if isinstance(one, (list, tuple)) and isinstance(other, (list, tuple)):
        return len(one) == len(other) and all(map(_is_close, one, other))
    if isinstance(one, float) and isinstance(other, float):
        both_nan = math.isnan(one) and math.isnan(other)
        return both_nan or math.isclose(one, other, rel_tol=1e-11, abs_tol=1e-8)
    return one == other
