"""Test source mixing against an iterative reference allocation and the original input words."""

import random
import re
import statistics
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from tests.llm.support import (
    EDGE_CASE_ROWS,
    assert_passed_through,
    documents,
    make_edge_case_documents,
    physical_plan,
    collect_rows,
    disable_broadcasts,
    split_on_whitespace,
)
from tests.support import table, collect_tuples
from tidemark.llm.mixing import mix_sources, permute_index
from tidemark.llm.queries import assign_cyclic_weights

WEIGHTS_SCHEMA = "source string, weight double"


def compute_reference_targets(sizes, weights):
    targets = {}
    while True:
        uncapped = [source for source in sizes if source not in targets]
        words_per_weight = (sum(sizes.values()) - sum(targets.values())) / sum(
            weights[s] for s in uncapped
        )
        capped = {
            s: 3 * sizes[s]
            for s in uncapped
            if words_per_weight * weights[s] > 3 * sizes[s]
        }
        if not capped:
            return targets | {
                source: words_per_weight * weights[source] for source in uncapped
            }
        targets |= capped


def assert_on_target(allocations, input_rows):
    sizes, sampled_counts = Counter(), Counter()
    for _, text, source in input_rows:
        sizes[source] += len(split_on_whitespace(text))
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    targets = compute_reference_targets(
        sizes, {source: n % 3 + 1 for n, source in enumerate(sorted_sources)}
    )
    assert len(allocations) == len(input_rows)
    for row in allocations:
        assert row["source_size"] == sizes[row["source"]]
        assert row["target"] == pytest.approx(targets[row["source"]])
        full_epochs = round(row["target"]) // row["source_size"]
        assert (
            full_epochs * row["size"]
            <= row["taken"]
            <= min(full_epochs + 1, 3) * row["size"]
        )
        sampled_counts[row["source"]] += row["taken"]
    assert all(abs(sampled_counts[source] - targets[source]) <= 0.5 for source in sizes)


@pytest.fixture(scope="module")
def numbered_rows():
    """Generate rows in which each word encodes its document id and position.

    The data is skewed towards one source, and two others reach the three-epoch cap.
    """
    rng = random.Random(0)
    sources = (
        ["a"] * 150 + ["B"] * 40 + ["c"] * 2 + ["é"] * 60 + ["d"] * 8 + [None] * 40
    )
    return [
        (
            n,
            " ".join(f"{n}:{position}" for position in range(rng.randrange(90))),
            source,
        )
        for n, source in enumerate(sources)
    ]


@pytest.fixture(scope="module")
def mix(spark, numbered_rows):
    docs = documents(spark, numbered_rows)
    return mix_sources(
        docs, assign_cyclic_weights(docs), block_words=16, shard_blocks=20
    )


def test_each_source_is_sampled_evenly_to_its_target(mix, numbered_rows):
    assert_on_target(collect_rows(mix.taken()), numbered_rows)


def test_shards_are_filled_with_whole_blocks_and_source_counts_are_multinomial(mix):
    blocks = defaultdict(list)
    for shard, slot, *piece in collect_tuples(
        mix.layout(), "shard", "slot", "offset", "length", "source"
    ):
        blocks[shard, slot].append(piece)
    assert list(blocks) == [divmod(n, 20) for n in range(len(blocks))]
    num_partial_blocks, counts = 0, Counter()
    for (shard, _), pieces in blocks.items():
        offsets, lengths, sources = zip(*pieces)
        assert list(offsets) == [sum(lengths[:n]) for n in range(len(pieces))]
        assert sum(lengths) <= 16 and len(set(sources)) == 1
        num_partial_blocks += sum(lengths) < 16
        counts[shard] += sources[0] == "a"
    assert num_partial_blocks <= 3 * 6
    counts_per_shard = list(counts.values())[:-1]
    proportion = statistics.mean(counts_per_shard) / 20
    assert (
        0.5
        < statistics.variance(counts_per_shard) / (20 * proportion * (1 - proportion))
        < 2
    )


def test_texts_match_layout(mix):
    expected = defaultdict(list)
    for doc_id, epoch, start, length in collect_tuples(
        mix.layout(), "doc_id", "epoch", "start", "length"
    ):
        expected[doc_id, epoch] += [
            f"{doc_id}:{position}" for position in range(start, start + length)
        ]
    texts = collect_tuples(mix.texts(), "doc_id", "epoch", "text")
    assert [((doc_id, epoch), text.split()) for doc_id, epoch, text in texts] == list(
        expected.items()
    )


def test_blocks_match_layout_in_order(mix):
    expected = defaultdict(lambda: ([], []))
    columns = "shard", "slot", "offset", "doc_id", "start", "length"
    for shard, slot, _, doc_id, start, length in collect_tuples(mix.layout(), *columns):
        doc_ids, words = expected[shard, slot]
        doc_ids.append(doc_id)
        words += [f"{doc_id}:{position}" for position in range(start, start + length)]
    blocks = collect_rows(mix.blocks())
    assert {
        (b["shard"], b["slot"]): (b["doc_ids"], b["words"]) for b in blocks
    } == expected


def test_mix_is_independent_of_partitioning_and_uses_no_python_udfs(
    spark, mix, numbered_rows
):
    docs = documents(spark, numbered_rows[::-1]).repartition(5)
    with disable_broadcasts(spark):
        repartitioned = mix_sources(
            docs, assign_cyclic_weights(docs), block_words=16, shard_blocks=20
        )
        assert collect_tuples(repartitioned.layout()) == collect_tuples(mix.layout())
    plans = "".join(
        map(
            physical_plan,
            (repartitioned.taken(), repartitioned.texts(), repartitioned.blocks()),
        )
    )
    assert not re.search("Python|Pandas|InArrow|Cartesian|NestedLoop", plans)


@pytest.mark.parametrize("size", [1, 2, 97, 1000])
def test_permute_index_produces_a_permutation(spark, size):
    permuted_columns = [
        permute_index(F.col("id"), F.lit(size), F.lit(key)).alias(key) for key in "ab"
    ]
    _, permutation_a, permutation_b = zip(
        *collect_tuples(spark.range(size).select("id", *permuted_columns))
    )
    assert sorted(permutation_a) == sorted(permutation_b) == list(range(size))
    assert sum(a == b for a, b in zip(permutation_a, permutation_b)) <= 5


def test_handles_edge_case_rows(spark):
    docs = make_edge_case_documents(spark)
    result = mix_sources(docs, assign_cyclic_weights(docs))
    allocations = collect_rows(result.taken())
    texts = collect_rows(result.texts())
    assert_on_target(allocations, EDGE_CASE_ROWS)
    assert sum(len(split_on_whitespace(row["text"])) for row in texts) == sum(
        row["taken"] for row in allocations
    )
    assert_passed_through(texts, "epoch")
    block_word_counts = Counter(
        word for block in collect_rows(result.blocks()) for word in block["words"]
    )
    assert block_word_counts == Counter(
        word for row in texts for word in split_on_whitespace(row["text"])
    )


def test_skips_sources_with_no_words_or_no_positive_weight(spark):
    docs = documents(
        spark, [(1, "a b", "x"), (2, "c " * 20, "y"), (3, "d", "z"), (4, "", "v")]
    )
    weights_df = table(
        spark, [("x", 1.0), ("y", -1.0), ("v", 5.0), ("absent", 9.0)], WEIGHTS_SCHEMA
    )
    allocations = collect_tuples(
        mix_sources(docs, weights_df).taken(), "doc_id", "target", "taken"
    )
    assert allocations == [(1, 6.0, 6), (2, 0.0, 0), (3, 0.0, 0), (4, 0.0, 0)]


def test_empty_input_returns_no_rows(spark):
    result = mix_sources(documents(spark, []), table(spark, [], WEIGHTS_SCHEMA))
    assert (
        result.taken().count() == result.layout().count() == result.texts().count() == 0
    )
    assert result.blocks().count() == 0
