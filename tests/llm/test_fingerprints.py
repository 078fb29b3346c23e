"""Test bottom-k sketch estimates against exact values computed from the shingle sets."""

import pytest
from pyspark.sql import functions as F

from tests.llm.support import (
    EDGE_CASE_ROWS,
    assert_passed_through,
    collect_by_id,
    documents,
    generate_words,
    make_edge_case_documents,
    physical_plan,
    collect_rows,
    split_on_whitespace,
)
from tests.support import table, collect_tuples
from tidemark.llm import fingerprints as fp

WORDS = generate_words(6000, 0)


def shingles(words):
    return (
        {tuple(words[n : n + 5]) for n in range(max(len(words) - 4, 1))}
        if words
        else set()
    )


def estimate_overlap(spark, pairs, k):
    rows = [
        (n, " ".join(left), " ".join(right)) for n, (left, right) in enumerate(pairs)
    ]
    pairs_df = table(spark, rows, "n int, one string, other string")
    left, right = (fp.sketch(F.col(name), k) for name in ("one", "other"))
    estimates_df = pairs_df.select(
        "n",
        fp.resemblance(left, right, k).alias("resemblance"),
        fp.containment(left, right, k).alias("containment"),
        fp.estimate_distinct_count(left, k).alias("distinct"),
    )
    return [row[1:] for row in collect_tuples(estimates_df)]


def compute_exact_overlap(left, right):
    left, right = shingles(left), shingles(right)
    return (
        len(left & right) / len(left | right),
        len(left & right) / len(left),
        len(left),
    )


def test_estimates_are_exact_for_short_texts(spark):
    pairs = [(WORDS[:40], WORDS[20:90]), (WORDS[:3], WORDS[:3]), (WORDS[:3], WORDS[:4])]
    pairs.append((WORDS[:10] * 5, WORDS[:60]))
    assert estimate_overlap(spark, pairs, 128) == [
        compute_exact_overlap(*pair) for pair in pairs
    ]


def test_estimates_are_within_sampling_error_for_long_texts(spark):
    pairs = [
        (WORDS[:3000], WORDS[shift : shift + 3000]) for shift in (0, 300, 1500, 3000)
    ]
    pairs += [(WORDS[:1500], WORDS), (WORDS, WORDS[:1500])]
    for (resemblance, containment, distinct_count), pair in zip(
        estimate_overlap(spark, pairs, 512), pairs
    ):
        assert (resemblance, containment) == pytest.approx(
            compute_exact_overlap(*pair)[:2], abs=0.07
        )
        assert distinct_count == pytest.approx(
            compute_exact_overlap(*pair)[2], rel=0.14
        )


def test_merged_sketches_of_overlapping_chunks_match_full_text_sketch(spark):
    rows = [
        (1, " ".join(WORDS[start : start + 1004])) for start in range(0, 6000, 1000)
    ]
    rows += [(2, " ".join(WORDS).upper().replace(" ", "\n ")), (3, None)]
    merged = collect_by_id(
        fp.merge_sketches_by_group(
            fp.with_fingerprints(documents(spark, rows)), ["doc_id"]
        )
    )
    assert merged[1]["sketch"] == merged[2]["sketch"] and merged[3]["sketch"] == []
    chunk_sketches = (
        fp.sketch(F.lit(" ".join(chunk))) for chunk in (WORDS[:3004], WORDS[3000:])
    )
    assert (
        spark.range(1).select(fp.merge(*chunk_sketches)).first()[0]
        == merged[2]["sketch"]
    )


def test_handles_empty_shingle_sets(spark):
    pairs = [([], []), ([], WORDS[:9]), (WORDS[:9], [])]
    assert estimate_overlap(spark, pairs, 128) == [(1, 1, 0), (0, 1, 0), (0, 0, 5)]


def test_edge_case_sketches_round_trip_through_hex_without_python_udfs_or_shuffle(
    spark,
):
    sketches_df = fp.with_fingerprints(make_edge_case_documents(spark))
    rows = collect_rows(
        sketches_df.withColumn(
            "again", fp.sketch_from_hex(fp.sketch_to_hex(F.col("sketch")))
        )
    )
    assert len(rows) == len(EDGE_CASE_ROWS)
    assert_passed_through(rows, "sketch")
    for row in rows:
        assert row["again"] == row["sketch"] == sorted(row["sketch"])
        assert len(row["sketch"]) == min(
            len(shingles(split_on_whitespace(row["text"]))), fp.SKETCH_SIZE
        )
    assert not any(
        node in physical_plan(sketches_df) for node in ("Python", "Exchange")
    )


def test_empty_input_returns_no_rows(spark):
    assert (
        fp.merge_sketches_by_group(
            fp.with_fingerprints(documents(spark, [])), ["source"]
        ).count()
        == 0
    )
