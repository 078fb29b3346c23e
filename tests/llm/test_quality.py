"""Tests for the quality classifier and its per-site posteriors."""

import pytest
from pyspark.sql import functions as F

from tests.llm.support import (
    EDGE_CASE_ROWS,
    assert_passed_through,
    collect_by_id,
    documents,
    make_edge_case_documents,
    generate_prose,
    collect_rows,
    disable_broadcasts,
)
from tests.support import column, data_dir, table, collect_tuples
from tidemark.llm.quality import score_quality, url_host, url_section
from tidemark.llm.queries import read_corpus_table, score_by_source

LABELS_SCHEMA = "doc_id long, quality int"


def junk(seed):
    """Generate synthetic low-quality text: upper case with excessive exclamation marks."""
    return generate_prose(80, seed).upper().replace(" ", "!! ")


def test_per_class_recall_on_held_out_documents(spark):
    docs, labels = (
        read_corpus_table(spark, data_dir("sf0.01"), n) for n in ("documents", "labels")
    )
    scored = collect_by_id(score_by_source(docs, labels.filter("doc_id % 3 > 0")))
    held_out = collect_tuples(labels.filter("doc_id % 3 = 0"), "doc_id", "quality")
    for quality in (0, 1):
        correct = [
            scored[doc_id]["keep"] == label
            for doc_id, label in held_out
            if label == quality
        ]
        assert sum(correct) >= 0.93 * len(correct) > 0


def test_site_posteriors_adjust_scores_by_strength_of_evidence(spark):
    sites = {
        "https://good.example/a/": (60, 0),
        "https://www.BAD.example/a/": (0, 60),
        "https://mixed.example/news/": (40, 0),
        "https://mixed.example/ads/": (0, 40),
        "https://sparse.example/a/": (0, 1),
        "https://unknown.example/a/": (0, 0),
    }
    rows, labels = [], []
    for url, (good, bad) in sites.items():
        for is_good in [True] * good + [False] * bad:
            labels.append((len(rows), int(is_good)))
            rows.append(
                (
                    len(rows),
                    generate_prose(80, len(rows)) if is_good else junk(len(rows)),
                    url,
                )
            )
    rows += [(1000 + n, generate_prose(80, 1000), url) for n, url in enumerate(sites)]
    pages = table(spark, rows, "doc_id long, text string, url string")
    site_columns = url_host(F.col("url")), url_section(F.col("url"))
    labels = table(spark, labels, LABELS_SCHEMA)
    with disable_broadcasts(spark):
        scored = collect_by_id(
            score_quality(pages, labels, *site_columns, max_training_rows=50)
        )

    good, bad, news, ads, sparse, unknown = probes = [
        scored[1000 + n] for n in range(len(sites))
    ]
    assert len({probe["text_score"] for probe in probes}) == 1
    assert unknown["path_share"] == pytest.approx(106 / 207, abs=0.03)
    assert (
        news["host_share"]
        == pytest.approx(ads["host_share"])
        == pytest.approx(0.5, abs=0.03)
    )
    assert news["path_share"] > 0.9 > 0.1 > ads["path_share"]
    assert bad["path_share"] < 0.1 < 0.2 < sparse["path_share"] < unknown["path_share"]
    scores = [probe["quality_score"] for probe in (bad, sparse, unknown, good)]
    assert scores == sorted(set(scores))


def test_sites_with_equal_label_rates_fall_back_to_global_prior(spark):
    rows = [
        (n, junk(n) if n % 4 == 0 else generate_prose(80, n), f"host{n // 20}")
        for n in range(200)
    ]
    labels = table(spark, [(n, int(n % 4 > 0)) for n in range(200)], LABELS_SCHEMA)
    shares = column(score_by_source(documents(spark, rows), labels), "path_share")
    assert max(shares) - min(shares) < 1e-6 and shares[0] == pytest.approx(
        0.75, abs=0.01
    )


def test_edge_case_rows_and_labels(spark):
    labels = table(
        spark,
        [(1, 1), (1, 1), (6, 0), (6, 1), (7, 0), (5, None), (None, 0)],
        LABELS_SCHEMA,
    )
    scored = collect_rows(score_by_source(make_edge_case_documents(spark), labels))
    assert len(scored) == len(EDGE_CASE_ROWS)
    assert_passed_through(scored, "keep")
    assert all(0 <= row["quality_score"] <= 1 for row in scored)
    assert {row["doc_id"] for row in scored if row["quality_score"] == 0} == {
        2,
        3,
        4,
        None,
    }
    assert [row["keep"] for row in scored if row["doc_id"] == 1] == [True] * 3


def test_keeps_all_non_blank_documents_when_labels_are_empty(spark):
    docs = documents(
        spark, [(1, generate_prose(9, 1)), (2, junk(2)), (3, None), (4, "a", "other")]
    )
    scored = score_by_source(docs, table(spark, [], LABELS_SCHEMA))
    assert collect_tuples(scored, "doc_id", "keep") == [
        (1, True),
        (2, True),
        (3, False),
        (4, True),
    ]


def test_empty_input(spark):
    assert (
        score_by_source(
            documents(spark, []), table(spark, [(1, 1)], LABELS_SCHEMA)
        ).count()
        == 0
    )
