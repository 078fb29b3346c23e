"""End-to-end tests that each pipeline stage's changes propagate to the next stage."""

from collections import Counter

import pytest

import corpus_pipeline
from tests.llm.support import (
    EDGE_CASE_ROWS,
    collect_by_id,
    documents,
    make_edge_case_documents,
    collect_rows,
    split_on_whitespace,
)
from tests.support import data_dir
from tidemark.llm.queries import read_corpus_table
from tidemark.sources.workspace import materialize

FOLDER = data_dir("sf0.001")


def test_detects_injected_cases_and_preserves_clean_documents(spark):
    source_docs, labels = (
        read_corpus_table(spark, FOLDER, name) for name in ("documents", "labels")
    )
    good_docs = collect_by_id(source_docs.join(labels.filter("quality = 1"), "doc_id"))
    original = max(
        good_docs.values(), key=lambda row: (len(row["text"]), -row["doc_id"])
    )
    words = original["text"].split(" ")
    # The low-quality text and the email address are synthetic.
    injected_rows = [
        (9001, "$$$ ".join(words)),
        (9002, original["text"]),
        (9003, " ".join([*words[:50], "changed", *words[51:]])),
        (9004, " ".join([*words[::-2], "jo@mail.example", "the."])),
    ]
    docs = source_docs.unionByName(documents(spark, injected_rows))
    results = {}
    for name, stage in corpus_pipeline.STAGES:
        docs = materialize(stage(spark, docs, FOLDER), name)
        results[name] = collect_rows(docs)
        assert name == "packing" or docs.dtypes == source_docs.dtypes

    filtered, deduplicated, masked = (
        {row["doc_id"]: row["text"] for row in results[name]}
        for name in ("quality", "near_duplicates", "personal_data")
    )
    assert 9001 not in filtered and {*good_docs, 9002, 9003, 9004} <= set(filtered)
    assert original["doc_id"] in deduplicated and not {9002, 9003} & set(deduplicated)
    assert set(masked) == set(deduplicated) and masked[9004].endswith(" [EMAIL] the.")
    assert all(
        text == deduplicated[doc_id]
        for doc_id, text in masked.items()
        if "[" not in text
    )

    sample_counts = Counter(row["doc_id"] for row in results["mixing"])
    assert set(sample_counts) <= set(masked) and 1 < max(sample_counts.values()) <= 3
    input_word_count = sum(len(split_on_whitespace(text)) for text in masked.values())
    mixed_word_count = sum(
        len(split_on_whitespace(row["text"])) for row in results["mixing"]
    )
    assert mixed_word_count == pytest.approx(input_word_count, abs=11)
    assert (
        Counter(row["doc_id"] for row in results["packing"] if row["start"] == 0)
        == sample_counts
    )


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_every_stage_handles_edge_case_rows(spark, name, stage):
    result = stage(spark, make_edge_case_documents(spark), FOLDER)
    rows = collect_rows(result)
    assert (
        name == "packing" or tuple(result.columns) == corpus_pipeline.DOCUMENT_COLUMNS
    )
    if name in ("quality", "mixing"):
        assert rows and all(split_on_whitespace(row["text"]) for row in rows)
    else:
        doc_starts = [row for row in rows if not row.get("start")]
        assert len(doc_starts) == len(EDGE_CASE_ROWS) - 2 * (name == "near_duplicates")


def test_empty_input(spark, tmp_path):
    for name in ("documents", "labels"):
        read_corpus_table(spark, FOLDER, name).limit(0).write.parquet(
            f"{tmp_path}/{name}.parquet"
        )
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
