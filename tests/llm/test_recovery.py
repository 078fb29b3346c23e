"""Tests that query results can be recomputed after executor loss."""

from collections import Counter

import pytest

from tests.support import data_dir
from tidemark.llm import queries


def simulate_executor_loss(spark) -> None:
    """Drop all shuffle output and cached blocks, as Spark does when an executor is lost."""
    jsc = spark.sparkContext._jsc
    spark_env = jsc.sc().env()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    for rdd_id in jsc.getPersistentRDDs():
        spark_env.blockManager().master().removeRdd(rdd_id, True)


@pytest.mark.parametrize(
    "query",
    [
        queries.document_quality,
        queries.source_mix,
        queries.shard_manifest,
        queries.near_duplicate_groups,
        queries.embedding_neighbours,
        queries.personal_data_report,
        queries.packing_layout,
        queries.secrets_report,
        queries.archived_pages,
    ],
)
def test_recomputes_same_result_after_executor_loss(spark, query):
    result = query(spark, data_dir("sf0.001"))
    expected = Counter(result.collect())
    simulate_executor_loss(spark)
    assert expected and Counter(result.collect()) == expected
