"""Test collision-counting nearest neighbour search against a brute-force scan."""

import math

import numpy as np
import pytest

from tests.llm.support import collect_rows, with_conflicting_columns
from tests.support import data_dir, table, collect_tuples
from tidemark.llm.neighbours import CollisionIndex, find_nearest_neighbours
from tidemark.llm.queries import read_corpus_table, embedding_neighbours

VECTORS_SCHEMA = "vec_id long, embedding array<double>"


def check_and_measure_recall(neighbours, vectors, query_ids, k):
    """Validate ranks and scores, and return recall@k against the exact nearest neighbours."""
    hits = 0
    for query_id in query_ids:
        exact_scores = vectors @ vectors[query_id]
        exact_scores[query_id] = -math.inf
        _, ranks, ids, actual_scores = zip(
            *(row for row in neighbours if row[0] == query_id)
        )
        assert list(ranks) == list(range(1, k + 1))
        assert list(actual_scores) == sorted(actual_scores, reverse=True)
        assert actual_scores == pytest.approx(
            exact_scores[list(ids)], rel=1e-12, abs=1e-12
        )
        hits += len(set(ids) & set(np.argsort(-exact_scores)[:k]))
    return hits / (k * len(query_ids))


def test_recall_on_stored_embeddings(spark):
    sf_dir = data_dir("sf0.1")
    vectors_df = read_corpus_table(spark, sf_dir, "embeddings").orderBy("vec_id")
    vectors = np.array([row["embedding"] for row in collect_rows(vectors_df)])
    neighbours = collect_tuples(embedding_neighbours(spark, sf_dir))
    assert (
        check_and_measure_recall(neighbours, vectors, range(0, len(vectors), 20), 20)
        >= 0.95
    )


@pytest.mark.parametrize("dimensions", [2, 24, 200])
def test_recall_across_segments_with_varying_norms(spark, dimensions):
    rng = np.random.default_rng(dimensions)
    vectors = rng.standard_normal((900, dimensions)) * rng.lognormal(0, 1, (900, 1))
    vectors_df = table(spark, enumerate(vectors.tolist()), VECTORS_SCHEMA)
    queries_df = vectors_df.filter("vec_id % 10 = 0")
    neighbours = collect_tuples(
        find_nearest_neighbours(
            vectors_df, queries_df, 5, segment_rows=250, block_queries=40
        )
    )
    assert check_and_measure_recall(neighbours, vectors, range(0, 900, 10), 5) >= 0.95


def test_verifies_few_candidates_when_clusters_are_well_separated():
    rng = np.random.default_rng(0)
    vectors = np.repeat(rng.standard_normal((200, 32)), 20, axis=0)
    vectors += 0.1 * rng.standard_normal(vectors.shape)
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    ids = np.arange(len(vectors))
    index = CollisionIndex(ids, vectors, 128, 0)
    neighbours = index.search(ids[::40], vectors[::40], 10, 109).to_pylist()
    assert all(row["vec_id"] // 20 == row["query_id"] // 20 for row in neighbours)
    assert len(neighbours) == 1000 and index.verified < 0.02 * 100 * len(vectors)


def test_breaks_ties_between_duplicate_vectors_by_id(spark):
    vectors_df = table(
        spark, [(n, [0.3, 0.7, 0.1]) for n in range(300)], VECTORS_SCHEMA
    )
    neighbours_df = find_nearest_neighbours(
        vectors_df, vectors_df.filter("vec_id IN (1, 200)"), 3, segment_rows=64
    )
    assert [row[2] for row in collect_tuples(neighbours_df)] == [0, 2, 3, 0, 1, 2]


def test_handles_edge_case_rows(spark):
    rows = [
        (1, [1, 0]),
        (1, [1, 0]),
        (2, [-2, 0]),
        (2, [-3, 0]),
        (3, [0, 1e150]),
        (4, [1, 1, 1]),
    ]
    rows += [
        (5, None),
        (6, []),
        (7, [0, 0]),
        (8, [1, None]),
        (9, [1, math.nan]),
        (None, [1, 1]),
    ]
    vectors_df = with_conflicting_columns(
        table(spark, [*rows, (10, [-math.inf, 1])], VECTORS_SCHEMA)
    )
    assert collect_tuples(
        find_nearest_neighbours(vectors_df, vectors_df.filter("vec_id != 3"), 20)
    ) == [
        (1, 1, 3, 0.0),
        (1, 2, 2, -2.0),
        (2, 1, 3, 0.0),
        (2, 2, 1, -2.0),
    ]


def test_empty_input_returns_no_rows(spark):
    empty_df = table(spark, [], VECTORS_SCHEMA)
    single_row_df = table(spark, [(1, [1.0])], VECTORS_SCHEMA)
    assert find_nearest_neighbours(empty_df, single_row_df, 3).count() == 0
    assert find_nearest_neighbours(single_row_df, empty_df, 3).count() == 0
