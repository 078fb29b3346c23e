"""Tests that each built-in query with an exact result matches its reference SQL."""

from importlib import import_module
from pathlib import Path

import pytest

from tests.support import assert_same, data_dir, run_sql
from tidemark.plans.catalog import named_queries
from tidemark.sources.files import Location
from tidemark.sources.tables import table_path
from tidemark.sources.workspace import session_settings
from tidemark.streaming.replay import STEP_BYTES_SETTING

QUERIES = named_queries()
STATEMENTS = {
    name: sql
    for name, query in QUERIES.items()
    if (sql := getattr(import_module(f"{query.__module__}_sql"), name.upper(), None))
}


def test_every_query_is_documented():
    query_docs = (Path(__file__).parents[1] / "docs" / "queries.md").read_text()
    assert [name for name in QUERIES if f"| `{name}` |" not in query_docs] == []


def test_only_approximate_and_random_queries_lack_reference_sql():
    assert set(QUERIES) - set(STATEMENTS) == {
        "approx_delay_quantiles",
        "approx_duplicate_rates",
        "approx_hot_sensors",
        "approx_unpublished_filter",
        "cluster_sensor_disorder",
        "predict_faulty_clocks",
        "restore_true_times",
        "synth_readings",
    }


@pytest.mark.parametrize("name", STATEMENTS)
def test_matches_reference_sql_on_typical_data(spark, usual_slices, name):
    input_dir = data_dir("sf0.01")
    assert_same(QUERIES[name](spark, input_dir), run_sql(STATEMENTS[name], input_dir))


@pytest.mark.parametrize("name", STATEMENTS)
def test_matches_reference_sql_on_edge_case_data(spark, awkward_dir, name):
    expected = run_sql(STATEMENTS[name], awkward_dir)
    assert expected.num_rows > 0
    assert_same(QUERIES[name](spark, awkward_dir), expected)


@pytest.mark.parametrize(
    "name, table",
    [
        ("stream_dedup_exact", "sensor_readings"),
        ("stream_dedup_frames", "probe_frames"),
        ("backfill_stream_handover", "sensor_readings"),
        ("consume_published_once", "published_messages"),
    ],
)
def test_matches_reference_sql_across_three_micro_batches(
    spark, awkward_dir, name, table
):
    step_bytes = Location(spark, table_path(awkward_dir, table)).size() // 3 + 1
    with session_settings(spark, {STEP_BYTES_SETTING: str(step_bytes)}):
        assert_same(
            QUERIES[name](spark, awkward_dir), run_sql(STATEMENTS[name], awkward_dir)
        )
