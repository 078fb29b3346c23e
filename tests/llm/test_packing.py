"""Tests for sequence packing: lossless token round trips and BM25 against a reference formula."""

import math
import random
import tracemalloc
from collections import Counter, defaultdict
from unittest.mock import patch

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.support import (
    EDGE_CASE_ROWS,
    documents,
    generate_words,
    make_edge_case_documents,
    generate_prose,
    collect_rows,
    tokenizer_file,
)
from tests.support import table, collect_tuples
from tidemark.llm import retrieval, tokens, windows
from tidemark.llm.bm25 import (
    Bm25Index,
    CorpusStatistics,
    QueryBatch,
    WeightedTerms,
    compute_term_frequencies,
)
from tidemark.llm.grouping import cluster_documents
from tidemark.llm.packing import (
    pack_related_documents,
    pad_sequences,
    assemble_sequences,
)
from tidemark.llm.workers import ship_library

TOKENIZER = Tokenizer.from_file(tokenizer_file())
ENCODER = tokens.CachingTokenizer(TOKENIZER.to_str())
EDGE_CASE_FRAGMENTS = [
    *" \n\x0b\x1c\x85 ́'sΣİ.,7Aaß^",
    "'ll",
    "<|endoftext|>",
    "word",
    "Été",
]


def encode_reference(text, tokenizer=TOKENIZER):
    return tokenizer.encode(text or "", add_special_tokens=False).ids


def encode_texts(encoder, texts):
    ids, offsets = encoder.encode(pa.array(texts, pa.string()))
    return [ids[start:end].tolist() for start, end in zip(offsets, offsets[1:])]


def assert_round_trip(chunks, rows, window):
    """Assert that documents are fully restored and sequences have no gaps; return their lengths."""
    restored = defaultdict(list)
    sequence_lengths = Counter()
    for chunk in sorted(chunks, key=lambda chunk: chunk["start"]):
        ids = restored[chunk["doc_no"], chunk["doc_id"], chunk["doc_tokens"]]
        assert (
            chunk["start"] == len(ids) and len(chunk["ids"]) == 4 * chunk["length"] > 0
        )
        ids += np.frombuffer(chunk["ids"], "<u4").tolist()
    expected = [(row[0], [*encode_reference(row[1]), 1]) for row in rows]
    actual = Counter(
        (doc_id, size, *ids) for (_, doc_id, size), ids in restored.items()
    )
    assert actual == Counter((doc_id, len(ids), *ids) for doc_id, ids in expected)
    for chunk in sorted(chunks, key=lambda chunk: chunk["offset"]):
        assert chunk["offset"] == sequence_lengths[chunk["sequence_id"]]
        sequence_lengths[chunk["sequence_id"]] += chunk["length"]
    assert max(sequence_lengths.values()) <= window
    return list(sequence_lengths.values())


def neighbour_recall(chunks, rows):
    """Return the fraction of neighbours that are their seed's top unused hit by reference BM25."""
    ids = {doc_id: (*encode_reference(text), 1) for doc_id, text in rows}
    term_freqs = {doc_id: Counter(doc) for doc_id, doc in ids.items()}
    doc_freqs = Counter(term for terms in term_freqs.values() for term in terms)
    idf = {
        term: math.log(1 + (len(ids) - n + 0.5) / (n + 0.5))
        for term, n in doc_freqs.items()
    }
    mean_length = sum(map(len, ids.values())) / len(ids)

    def score(seed, doc):
        length_norm = 1.2 * (0.25 + 0.75 * len(ids[doc]) / mean_length)
        shared = (
            (term, n) for term, n in term_freqs[doc].items() if term in term_freqs[seed]
        )
        return sum(idf[term] * n * 2.2 / (n + length_norm) for term, n in shared)

    unused, is_top_hit = set(ids), []
    sorted_chunks = sorted(
        chunks, key=lambda chunk: (chunk["sequence_id"], chunk["offset"])
    )
    for chunk in sorted_chunks:
        doc = chunk["doc_id"]
        if chunk["offset"] == 0:
            seed, in_window = doc, set()
        else:
            scores = {
                n: -1 if ids[n] in in_window else score(seed, n) for n in unused | {doc}
            }
            is_top_hit.append(scores[doc] >= max(scores.values()) - 1e-3)
        unused.discard(doc)
        in_window.add(ids[doc])
    return sum(is_top_hit) / len(is_top_hit)


def build_random_index(spark, num_docs, shards, length=12):
    """Index random documents in order; return the index, token IDs and corpus statistics."""
    docs = list(
        (np.random.default_rng(0).zipf(1.3, (num_docs, length)) % 500).astype("<u2")
    )
    doc_freqs = np.bincount(compute_term_frequencies(docs)[0], minlength=500)
    corpus = CorpusStatistics.of(doc_freqs, num_docs, num_docs * length)
    doc_ids = np.arange(num_docs)
    ids = [doc.tobytes() for doc in docs]
    rows = pa.table(
        {"doc_id": doc_ids, "ids": ids, "shard": doc_ids * shards // num_docs}
    )
    ship_library(spark.sparkContext)
    return (
        retrieval.ShardedIndex(spark.createDataFrame(rows), docs[0].dtype, corpus),
        docs,
        corpus,
    )


def make_skewed_documents(num_docs):
    """Return random documents of widely varying length ending in token 1, and corpus statistics."""
    rng = np.random.default_rng(0)
    docs = [
        np.append(2 + rng.zipf(1.1, n) % 3000, 1)
        for n in rng.integers(0, 900, num_docs)
    ]
    doc_freqs = np.bincount(compute_term_frequencies(docs)[0])
    return docs, CorpusStatistics.of(doc_freqs, num_docs, sum(map(len, docs)))


def build_queries(docs, corpus):
    terms, _, offsets = compute_term_frequencies(docs)
    return QueryBatch(terms, offsets, corpus)


@settings(max_examples=300, deadline=None)
@given(
    st.lists(
        st.none()
        | st.text()
        | st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS)).map("".join)
    )
)
def test_caching_tokenizer_matches_reference(texts):
    with patch.object(tokens, "_REMEMBERED_WORDS", 40):
        assert encode_texts(ENCODER, texts) == [
            encode_reference(text) for text in texts
        ]


def test_whitespace_preserving_tokenizer_encodes_whole_texts():
    tokenizer = Tokenizer.from_file(tokenizer_file("byte_bpe_50k.json"))
    texts = ["Two  words\n", None, generate_prose(30, 0)]
    expected = [encode_reference(text, tokenizer) for text in texts]
    assert encode_texts(tokens.CachingTokenizer(tokenizer.to_str()), texts) == expected


def test_scores_match_bm25_formula():
    rng = np.random.default_rng(0)
    docs = [
        (rng.zipf(1.3, rng.integers(1, 80)) % 500).astype("<u2") for _ in range(100)
    ]
    doc_freqs = np.bincount(
        np.concatenate([np.unique(doc) for doc in docs]), minlength=500
    )
    mean_length = sum(map(len, docs)) / 100

    def term_weight(term, doc):
        tf = (doc == term).sum()
        idf = math.log(1 + (100.5 - doc_freqs[term]) / (doc_freqs[term] + 0.5))
        return idf * tf * 2.2 / (tf + 1.2 * (0.25 + 0.75 * len(doc) / mean_length))

    index = Bm25Index(docs, CorpusStatistics.of(doc_freqs, 100, sum(map(len, docs))))
    for query in (0, 50, 99):
        expected = [
            sum(term_weight(term, doc) for term in set(docs[query])) for doc in docs
        ]
        assert index.scores(query) == pytest.approx(expected, rel=1e-4)


def test_scoring_rare_terms_shared_by_many_queries_uses_bounded_memory():
    terms = np.arange(32_000, dtype="<u2")
    corpus = CorpusStatistics.of(np.ones(len(terms)), 64, len(terms))
    docs = WeightedTerms.of(np.split(terms, np.cumsum(np.arange(470, 533))), corpus)
    index = Bm25Index(docs, corpus)
    queries = QueryBatch(np.tile(terms, 60), np.arange(61) * len(terms), corpus)
    tracemalloc.start()
    try:
        scores = index.score_queries(queries)
        peak_bytes = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    totals = np.add.reduceat(docs.weights, docs.offsets[:-1])
    assert scores == pytest.approx(np.tile(totals, (60, 1)), rel=1e-5)
    assert peak_bytes < 5 << 20


def test_sharded_scores_exactly_match_unsharded_scores():
    docs, corpus = make_skewed_documents(400)
    queries = build_queries(docs[:40], corpus)
    shard_scores = [
        Bm25Index(docs[n : n + 25], corpus).score_queries(queries)
        for n in range(0, 400, 25)
    ]
    assert np.array_equal(
        np.hstack(shard_scores), Bm25Index(docs, corpus).score_queries(queries)
    )


def test_term_present_in_every_document_contributes_to_scores():
    docs, corpus = make_skewed_documents(400)
    weighted = WeightedTerms.of(docs, corpus)
    empty_doc = np.array([1], "<u2")
    [scores] = Bm25Index(docs, corpus).score_queries(build_queries([empty_doc], corpus))
    assert np.array_equal(scores, weighted.weights[weighted.terms == 1])


def test_pruning_drops_exactly_the_queries_with_unreachable_thresholds():
    docs, corpus = make_skewed_documents(400)
    index = Bm25Index(docs, corpus)
    queries = build_queries(docs, corpus)
    doc_indices = np.arange(0, 400, 3)
    scores = index.score_queries(queries)[:, doc_indices]
    thresholds = scores.max(axis=1)
    thresholds[1::4], thresholds[2::4] = (
        np.nextafter(thresholds[1::4], np.inf),
        3 * thresholds[2::4],
    )
    query_indices, actual_scores = index.contenders(queries, thresholds, doc_indices)
    assert query_indices.tolist() == [n for n in range(400) if n % 4 in (0, 3)]
    assert np.array_equal(actual_scores, scores[query_indices])


def test_search_limits_overfetching_from_tasks(spark, monkeypatch):
    index, docs, corpus = build_random_index(spark, 8000, shards=4)
    to_arrow = type(index.shards).toArrow
    collected = []

    def spy_to_arrow(df):
        collected.append(to_arrow(df))
        return collected[-1]

    monkeypatch.setattr(type(index.shards), "toArrow", spy_to_arrow)
    hits = index.search(range(50), 50 * [()], np.ones(8000, bool), 1000)
    assert sum(result.nbytes for result in collected) < 1.5 * 8 * 50 * 1000
    scores = Bm25Index(docs, corpus).score_queries(build_queries(docs[:50], corpus))
    assert np.array_equal(hits, np.argsort(-scores, kind="stable")[:, :1000])


def test_search_loses_no_hits_when_a_task_exceeds_its_quota(spark, monkeypatch):
    monkeypatch.setattr(retrieval, "_SPARE_DEVIATIONS", 0)
    monkeypatch.setattr(retrieval, "_SHARDS_PER_RUN", 1)
    index, docs, corpus = build_random_index(spark, 600, shards=20, length=40)
    hits = index.search(range(100), 100 * [()], np.ones(600, bool), 80)
    scores = Bm25Index(docs, corpus).score_queries(build_queries(docs[:100], corpus))
    assert np.array_equal(hits, np.argsort(-scores, kind="stable")[:, :80])


def test_clustering_assigns_each_document_once_and_separates_vocabularies():
    rng = np.random.default_rng(0)
    docs = [
        rng.integers(0, 30, rng.integers(20, 200)) + 30 * (n % 2) for n in range(240)
    ]
    corpus = CorpusStatistics.of(
        np.bincount(compute_term_frequencies(docs)[0]), 240, sum(map(len, docs))
    )
    clusters = cluster_documents(WeightedTerms.of(docs, corpus), 24)
    assert len(clusters) == 24 and sorted(np.concatenate(clusters)) == [*range(240)]
    assert all(len(set(cluster % 2)) == 1 for cluster in clusters)


def test_windows_are_filled_with_same_topic_documents(spark):
    rng = random.Random(0)
    topics = [generate_words(25, seed) for seed in range(6)]
    rows = [(n, " ".join(rng.choices(topics[n % 6], k=20))) for n in range(240)]
    packed = collect_rows(
        assemble_sequences(
            pack_related_documents(documents(spark, rows), tokenizer_file(), 1, 256)
        )
    )
    mixed = [
        row for row in packed if len({doc_id % 6 for doc_id in row["doc_ids"]}) > 1
    ]
    assert len(packed) > 30 and len(mixed) <= 6
    assert sum(len(row["ids"]) < 4 * 256 for row in packed) <= 1


@pytest.mark.parametrize("collected_tasks", [0, 1000])
def test_neighbours_are_top_ranked_across_shards(spark, monkeypatch, collected_tasks):
    monkeypatch.setattr(retrieval, "_MOST_COLLECTED_TASKS", collected_tasks)
    rows = [(n, generate_prose(10 + n % 30, n)) for n in range(200)]
    docs = documents(spark, rows)
    chunks = collect_rows(
        pack_related_documents(docs, tokenizer_file(), 1, 256, shard_tokens=1024)
    )
    assert len({chunk["doc_no"] >> 32 for chunk in chunks}) > 10
    assert neighbour_recall(chunks, rows) == 1
    assert sum(length < 256 for length in assert_round_trip(chunks, rows, 256)) <= 1


def test_large_search_collects_only_top_hit_indices(spark, monkeypatch):
    index, docs, corpus = build_random_index(spark, 4000, shards=4)
    to_arrow = type(index.shards).toArrow
    collected = []

    def spy_to_arrow(df):
        collected.append(to_arrow(df))
        return collected[-1]

    monkeypatch.setattr(type(index.shards), "toArrow", spy_to_arrow)
    hits = index.search(range(1500), 1500 * [()], np.ones(4000, bool), 800)
    assert max(result.nbytes for result in collected) < 5 * 1500 * 800
    unsharded_index = Bm25Index(docs, corpus)
    for seed in (0, 700, 1499):
        scores = unsharded_index.scores(seed)
        assert scores[hits[seed]] == pytest.approx(
            np.sort(scores)[::-1][:800], abs=1e-4
        )


def test_metadata_for_many_hits_uses_bounded_memory(spark):
    index, _, _ = build_random_index(spark, 20_000, shards=4)
    tracemalloc.start()
    try:
        metadata = index.describe(np.arange(20_000))
        retained_bytes = tracemalloc.get_traced_memory()[0]
    finally:
        tracemalloc.stop()
    assert metadata[19_999][0] == 12 and retained_bytes < 64 * 20_000


def test_arrow_batch_count_does_not_grow_with_requested_documents(spark, monkeypatch):
    index, _, _ = build_random_index(spark, 5000, shards=8)
    to_arrow = type(index.shards).toArrow
    batch_counts = []

    def spy_to_arrow(df):
        collected = to_arrow(df)
        batch_counts.append(len(collected.to_batches()))
        return collected

    monkeypatch.setattr(type(index.shards), "toArrow", spy_to_arrow)
    metadata = index.describe(np.arange(4000)[::-1])
    index.search(range(0, 5000, 100), 50 * [()], np.ones(5000, bool), 10)
    assert metadata.docs.tolist() == [*range(4000)] and set(metadata.sizes) == {12}
    assert max(batch_counts) <= 8


def test_shards_are_balanced_across_search_tasks(spark):
    index, _, _ = build_random_index(spark, 300, shards=30)

    def count_shards(shards, _):
        yield {"shards": [sum(1 for _ in shards)]}

    with index._visit(index._weighted, count_shards, None, "shards long") as counts_df:
        shards_per_task = counts_df.toArrow()["shards"].to_pylist()
    assert len(shards_per_task) == min(spark.sparkContext.defaultParallelism, 30)
    assert (
        sum(shards_per_task) == 30 and max(shards_per_task) - min(shards_per_task) <= 1
    )


def test_subsequent_searches_do_not_reread_tokens(spark):
    index, docs, corpus = build_random_index(spark, 300, shards=30, length=40)
    search_args = [5, 170], [(), ()], np.arange(300) % 3 > 0, 25
    hits = index.search(*search_args)
    index.shards = index.shards.drop("ids")
    assert index.search(*search_args).tolist() == hits.tolist()
    scores = Bm25Index(docs, corpus).scores(170)
    assert scores[hits[1]] == pytest.approx(
        np.sort(scores[search_args[2]])[::-1][:25], abs=1e-4
    )


def test_seed_is_requeried_when_hits_are_exhausted(spark):
    rows = [(n, generate_prose(12, n % 12)) for n in range(20)]
    with patch.object(windows, "_SEEDS_PER_PASS", 1), patch.object(
        windows, "_HITS_PER_PASS", 3
    ):
        packed = pack_related_documents(
            documents(spark, rows), tokenizer_file(), 1, 256, shard_tokens=128
        )
    chunks = collect_rows(packed)
    assert neighbour_recall(chunks, rows) == 1
    assert_round_trip(chunks, rows, 256)


def test_each_token_is_packed_once_when_seeds_share_hits(spark):
    rows = [
        (n, generate_prose(5 + n * n % 70, n) if n % 3 else generate_prose(9, 0))
        for n in range(60)
    ]
    with patch.object(windows, "_HITS_PER_PASS", 10):
        packed = pack_related_documents(
            documents(spark, rows), tokenizer_file(), 1, 128, shard_tokens=512
        )
    assert (
        sum(
            length < 128
            for length in assert_round_trip(collect_rows(packed), rows, 128)
        )
        <= 1
    )


@pytest.mark.parametrize("seeds", [3, 5])
def test_metadata_is_not_refetched_once_remaining_documents_fit_one_pass(
    spark, monkeypatch, seeds
):
    index, _, _ = build_random_index(spark, 40, shards=2)
    describe = index.describe
    packed_tokens = Counter()
    calls = []

    def spy_describe(docs):
        calls.append(
            (set(docs.tolist()), {doc for doc in range(40) if packed_tokens[doc] < 12})
        )
        return describe(docs)

    monkeypatch.setattr(index, "describe", spy_describe)
    monkeypatch.setattr(windows, "_SEEDS_PER_PASS", seeds)
    monkeypatch.setattr(windows, "_HITS_PER_PASS", 8)
    for chunk in windows.WindowPacker(index, 40 * 12, 32).pieces():
        packed_tokens[chunk.doc] += chunk.length
    assert packed_tokens == dict.fromkeys(range(40), 12)
    assert max(len(requested) for requested, _ in calls) <= seeds * (8 + 1)
    assert [
        requested == pending
        for requested, pending in calls
        if len(pending) <= seeds * 8
    ] == [True]


def test_packing_is_independent_of_partitioning(spark):
    docs = documents(spark, 2 * [(n, generate_prose(20 + n, n)) for n in range(60)])
    chunks, repartitioned_chunks = (
        collect_tuples(
            pack_related_documents(df, tokenizer_file(), 1, 128, shard_tokens=2048)
        )
        for df in (docs, docs.repartition(5))
    )
    assert chunks == repartitioned_chunks


def test_duplicate_documents_are_packed_into_different_windows(spark):
    rows = 3 * [(n, generate_prose(20, n)) for n in range(60)]
    packed = collect_rows(
        assemble_sequences(
            pack_related_documents(documents(spark, rows), tokenizer_file(), 1, 256)
        )
    )
    assert (
        sum(len(set(row["doc_ids"])) < len(row["doc_ids"]) for row in packed)
        <= 3
        < len(packed)
    )


def test_heavily_duplicated_rows_do_not_skew_shards(spark):
    rows = [
        (n, generate_prose(10 + n % 90, n)) if n % 3 else (0, generate_prose(50, 0))
        for n in range(600)
    ]
    chunks = pack_related_documents(
        documents(spark, rows), tokenizer_file(), 1, 128, shard_tokens=8192
    )
    lengths = assert_round_trip(collect_rows(chunks), rows, 128)
    assert sum(lengths) > 0.98 * 128 * len(lengths)
    shard_sizes = Counter(
        doc_no >> 32 for doc_no, in collect_tuples(chunks.select("doc_no").distinct())
    )
    assert len(shard_sizes) > 8 and max(shard_sizes.values()) < 120


def test_edge_case_rows(spark):
    chunks = pack_related_documents(
        make_edge_case_documents(spark), tokenizer_file(), 1
    )
    assert_round_trip(collect_rows(chunks), EDGE_CASE_ROWS, 2048)


def test_empty_input(spark):
    assert (
        pack_related_documents(documents(spark, []), tokenizer_file(), 1).count() == 0
    )


def test_sequences_are_padded_unless_their_length_is_a_power_of_two(spark):
    rows = [(np.arange(length, dtype="<u4").tobytes(),) for length in (3, 4, 7, 8)]
    padded = collect_tuples(
        pad_sequences(table(spark, rows, "ids binary"), 70_000, window=8),
        "length",
        "ids",
    )
    assert {length: np.frombuffer(ids, "<u4").tolist() for length, ids in padded} == {
        3: [0, 1, 2, *[70_000] * 5],
        4: [0, 1, 2, 3],
        7: [*range(7), 70_000],
        8: [*range(8)],
    }
