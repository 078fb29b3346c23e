"""Run Arrow kernels on the executors in chunks of a few megabytes of text."""

import io
import zipfile
from collections.abc import Callable, Iterator
from functools import cache
from importlib.util import find_spec
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema, from_arrow_type

from tidemark.sources.files import Location
from tidemark.sources.workspace import new_work_path

# A kernel's intermediate arrays use about 20 times as much memory as its input text.
CHUNK_BYTES = 4 << 20

_PACKAGE_DIR = Path(__file__).parents[1]


@cache
def ship_library(sc: SparkContext) -> None:
    """Distribute this package to the Python workers unless they can already import it."""
    spark = SparkSession.active()
    package_name = _PACKAGE_DIR.name
    is_importable = F.arrow_udf(
        lambda _: pa.array([find_spec(package_name) is not None]), "boolean"
    )
    if spark.range(1, numPartitions=1).select(is_importable("id")).first()[0]:
        return
    zip_buffer = io.BytesIO()
    with zipfile.ZipFile(zip_buffer, "w") as archive:
        for module in _PACKAGE_DIR.rglob("*.py"):
            archive.writestr(
                str(module.relative_to(_PACKAGE_DIR.parent)), module.read_bytes()
            )
    target = Location(spark, f"{new_work_path(spark, package_name)}.zip")
    target.write_bytes(zip_buffer.getvalue())
    sc.addPyFile(target.path)


def iter_chunks(values: pa.Array) -> Iterator[pa.Array]:
    """Yield consecutive string or binary slices, each about ``CHUNK_BYTES`` or one large value."""
    end_offsets = np.cumsum(
        pc.binary_length(values).fill_null(0).to_numpy(), dtype=np.int64
    )
    boundaries = np.flatnonzero(np.diff(end_offsets // CHUNK_BYTES)) + 1
    for start, end in pairwise([0, *boundaries, len(values)]):
        yield values[start:end]
    # Workers are reused across tasks, and memory they retain counts against the executor's limit.
    pa.default_memory_pool().release_unused()


def make_text_udf(
    spark: SparkSession,
    kernel: Callable[[pa.Array], pa.Array],
    return_type: pa.DataType,
) -> Callable[[Column | str], Column]:
    """Create an Arrow UDF from a kernel that returns one result per text in a chunk."""
    ship_library(spark.sparkContext)

    def apply(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays([kernel(chunk) for chunk in iter_chunks(texts)])

    return F.arrow_udf(apply, from_arrow_type(return_type))


def map_chunks(
    df: DataFrame, kernel: Callable[[pa.Array], list], output_schema: pa.Schema
) -> DataFrame:
    """Map each chunk of a single-column DataFrame to the output columns returned by ``kernel``."""
    ship_library(df.sparkSession.sparkContext)

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in iter_chunks(batch.column(0)):
                yield pa.record_batch(kernel(chunk), schema=output_schema)

    return df.mapInArrow(apply, from_arrow_schema(output_schema))
