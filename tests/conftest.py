import pytest
from pyspark.sql import SparkSession

from tests.awkward_tables import write_tables
from tidemark.operators.running import MIN_SLICE_ROWS_SETTING

# The tests run many tiny jobs, so the JVM's optimizing compiler costs more time than it saves.
FAST_STARTUP_JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m"
)


@pytest.fixture(scope="session")
def spark():
    """Provide a local SparkSession shared by all tests.

    The time zone has a half-hour offset and DST to expose any dependence on the session time zone.
    Hot keys are sliced regardless of row count, so small tables exercise the large-table path.
    """
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.driver.memory", "4g")
        .config("spark.driver.extraJavaOptions", FAST_STARTUP_JVM_OPTIONS)
        .config("spark.sql.codegen.cache.maxEntries", "5000")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "America/St_Johns")
        .config(MIN_SLICE_ROWS_SETTING, "1")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def usual_slices(spark):
    """Use the default threshold for slicing hot keys, which the test tables don't reach."""
    original_min_rows = spark.conf.get(MIN_SLICE_ROWS_SETTING)
    spark.conf.unset(MIN_SLICE_ROWS_SETTING)
    yield
    spark.conf.set(MIN_SLICE_ROWS_SETTING, original_min_rows)


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("awkward"))
