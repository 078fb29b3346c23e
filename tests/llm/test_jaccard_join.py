"""Test the Jaccard similarity join against a brute-force comparison of all pairs."""

import random
import string
from collections import Counter
from unittest.mock import patch

import pytest

from tests.llm.support import (
    EDGE_CASE_ROWS,
    assert_passed_through,
    documents,
    generate_words,
    make_edge_case_documents,
    collect_rows,
    disable_broadcasts,
    split_on_whitespace,
)
from tests.support import assert_same, data_dir, run_sql, table, collect_tuples
from tidemark.llm import set_join
from tidemark.llm.jaccard_join import drop_near_duplicates, group_by_jaccard
from tidemark.llm.queries import near_duplicate_groups
from tidemark.llm.queries_sql import NEAR_DUPLICATE_GROUPS

LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def groups_by_brute_force(rows, width, percent):
    def build_shingles(text):
        words = split_on_whitespace((text or "").translate(LOWER))
        starts = range(max(len(words) - width + 1, 1)) if words else ()
        return {tuple(words[start : start + width]) for start in starts}

    shingle_sets = [build_shingles(row[1]) for row in rows]
    adjacency = [
        [
            m
            for m, b in enumerate(shingle_sets)
            if a and m != n and 100 * len(a & b) >= percent * len(a | b)
        ]
        for n, a in enumerate(shingle_sets)
    ]
    expected = Counter()
    for n, row in enumerate(rows):
        visited, stack = {n}, [n]
        while stack:
            unvisited = set(adjacency[stack.pop()]) - visited
            visited |= unvisited
            stack += unvisited
        min_doc_id = min(
            (rows[m][0] for m in visited if rows[m][0] is not None), default=None
        )
        expected[row[0], len(shingle_sets[n]), min_doc_id, len(adjacency[n])] += 1
    return expected


def make_near_duplicate_corpus():
    """Generate (doc_id, text) rows for testing near-duplicate detection.

    Covers exact duplicates, transitive matches and groups on both sides of the similarity
    threshold, shared passages and very small shingle sets.
    """
    rng = random.Random(0)
    shared_passage, texts = generate_words(60, 0), []
    for size in (8, 12, 21, 22, 40, 90, 400):
        words = generate_words(size + 12, size)
        texts += [words[shift : shift + size] for shift in (0, 0, 1, 2, 4, 7, 11)]
        texts += [words[: size + extra_words] for extra_words in (1, 2, 3)]
    template = generate_words(110, 1)
    for n in range(120):
        edited = list(template)
        for edit in range(rng.randrange(4)):
            edited[rng.randrange(110)] = rng.choice([f"edit{n}.{edit}", "same"])
        texts.append(edited)
    for size in (10, 30, 70):
        texts += [[*generate_words(size, 2), f"serial{size}.{n}"] for n in range(12)]
    texts += [shared_passage + generate_words(n, 100 + n) for n in range(40)]
    texts += [rng.choices("aAbÉé", k=rng.randrange(9)) for _ in range(80)]
    doc_ids = rng.sample(range(-1000, 1000), len(texts))
    return [(doc_id, " ".join(words)) for doc_id, words in zip(doc_ids, texts)]


@pytest.mark.parametrize("width, percent", [(3, 90), (5, 80), (1, 51)])
def test_groups_and_link_counts_match_brute_force(spark, width, percent):
    rows = make_near_duplicate_corpus()
    groups_df = group_by_jaccard(documents(spark, rows), width, percent, bundle_sets=16)
    assert Counter(collect_tuples(groups_df)) == groups_by_brute_force(
        rows, width, percent
    )


@pytest.mark.parametrize("boundary", [0.0, 20.5, 1e9])
def test_size_boundary_does_not_affect_results(spark, boundary):
    rows = make_near_duplicate_corpus()
    with patch.object(set_join, "_size_boundary", return_value=boundary):
        with disable_broadcasts(spark):
            actual = Counter(
                collect_tuples(
                    group_by_jaccard(documents(spark, rows), 3, 80, bundle_sets=4)
                )
            )
    assert actual == groups_by_brute_force(rows, 3, 80)


def test_size_boundary_separates_small_sets_with_long_posting_lists_from_large_sets(
    spark,
):
    small_sets = [(10, n, [1, 2, n + 3]) for n in range(100)]
    large_sets = [
        (1000, n, list(range(1000 * n, 1000 * n + 102))) for n in range(100, 120)
    ]
    prefixes_df = table(
        spark, small_sets + large_sets, "size long, bundle long, prefix array<long>"
    )
    assert 10 < set_join._size_boundary(prefixes_df) < 1000


def test_dense_near_duplicate_cluster_skips_pairwise_verification(spark):
    rng = random.Random(0)
    words = generate_words(300, 0)
    deletions = [rng.sample(range(300), 2) for _ in range(150)]
    rows = list(
        enumerate(
            " ".join(w for n, w in enumerate(words) if n not in deleted)
            for deleted in deletions
        )
    )
    original_verify = set_join._verify
    candidate_counts = []

    def count_and_verify(*args):
        candidate_counts.append(args[2].count())
        return original_verify(*args)

    with patch.object(set_join, "_verify", count_and_verify):
        groups_df = group_by_jaccard(documents(spark, rows), bundle_sets=2)
    assert Counter(collect_tuples(groups_df)) == groups_by_brute_force(rows, 5, 80)
    assert candidate_counts == [0]


def test_matches_reference_sql_on_stored_documents(spark):
    sf_dir = data_dir("sf0.01")
    assert_same(
        near_duplicate_groups(spark, sf_dir), run_sql(NEAR_DUPLICATE_GROUPS, sf_dir)
    )


def test_handles_edge_case_rows(spark):
    groups_df = group_by_jaccard(make_edge_case_documents(spark))
    assert Counter(collect_tuples(groups_df)) == groups_by_brute_force(
        EDGE_CASE_ROWS, 5, 80
    )


def test_deduplication_keeps_one_row_per_group_and_preserves_columns(spark):
    deduplicated = collect_rows(drop_near_duplicates(make_edge_case_documents(spark)))
    assert_passed_through(deduplicated)
    dropped = Counter(row[:2] for row in EDGE_CASE_ROWS) - Counter(
        (r["doc_id"], r["text"]) for r in deduplicated
    )
    assert dropped == {EDGE_CASE_ROWS[0][:2]: 1, (None, EDGE_CASE_ROWS[0][1]): 1}


def test_empty_input_returns_no_rows(spark):
    assert group_by_jaccard(documents(spark, [])).count() == 0
