"""Storage for intermediate results that tolerates executor loss."""

import logging
import re
import tempfile
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from uuid import uuid4

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from tidemark.sources.files import ManagedFolder

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_log = logging.getLogger(__name__)


def new_work_path(spark: SparkSession, prefix: str) -> str:
    """A path not used before, in the shared folder that ``spark.checkpoint.dir`` names."""
    base_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not base_dir:
        if not re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master):
            raise ValueError(
                f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
            )
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="tidemark-"))
        base_dir = spark.sparkContext.getCheckpointDir()
    path = f"{base_dir.rstrip('/')}/{prefix}-{uuid4().hex}"
    _log.info("writing to %s", path)
    return path


@contextmanager
def scratch_folder(spark: SparkSession, prefix: str) -> Iterator[str]:
    """Create a temporary work directory and delete it on exit."""
    folder = ManagedFolder(spark, new_work_path(spark, prefix))
    try:
        yield folder.path
    finally:
        folder.remove()


def materialize(df: DataFrame, prefix: str) -> DataFrame:
    """Materialize ``df`` in a work directory so it is computed once and survives executor loss."""
    return write_and_reload(df, new_work_path(df.sparkSession, prefix))


def write_and_reload(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` to a new Parquet directory and read it back."""
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Cache ``df`` for reuse within a ``with`` block. Lost partitions are recomputed."""
    # Without this setting, small cached partitions are not coalesced and produce small files.
    coalesce_settings = {
        "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true"
    }
    with session_settings(df.sparkSession, coalesce_settings):
        df.persist()
    try:
        yield df
    finally:
        df.unpersist()


@contextmanager
def meanwhile(spark: SparkSession, action: Callable[[], None]) -> Iterator[None]:
    """Run a small independent job in the background. On exit, wait for it and re-raise errors."""
    with ThreadPoolExecutor(max_workers=1) as pool:
        future = pool.submit(inheritable_thread_target(spark)(action))
        yield
        future.result()


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily override Spark session settings and restore them on exit."""
    original_settings = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
