"""Tests that rendezvous hashing respects shard weights and minimises reassignment."""

import zlib
from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.llm.support import (
    EDGE_CASE_ROWS,
    assert_passed_through,
    documents,
    make_edge_case_documents,
    collect_rows,
)
from tests.support import column, collect_tuples
from tidemark.llm.queries import shard_manifest
from tidemark.llm.sharding import (
    assign_shards,
    equal_shard_weights,
    find_reassigned_records,
    shard_for_key,
    write_shards,
)

NUM_RECORDS = 20_000


@pytest.fixture
def records(spark):
    return spark.range(NUM_RECORDS).toDF("doc_id")


def assert_contiguous_positions(assignments):
    counts = Counter(shard for shard, _ in assignments)
    assert sorted(assignments) == [
        (shard, n) for shard in sorted(counts) for n in range(counts[shard])
    ]


def test_shard_sizes_follow_weights_and_slots_are_contiguous(records):
    weights = {0: 1, 5: 2, 9: 5}
    assignments = collect_tuples(assign_shards(records, weights), "shard", "slot")
    assert_contiguous_positions(assignments)
    expected = {
        shard: pytest.approx(NUM_RECORDS * w / 8, rel=0.05)
        for shard, w in weights.items()
    }
    assert Counter(shard for shard, _ in assignments) == expected


def test_assignments_are_independent_of_partitioning_and_key_type(records):
    repartitioned = records.repartition(3).withColumn(
        "doc_id", F.col("doc_id").cast("int")
    )
    weights = equal_shard_weights(4)
    assert collect_tuples(assign_shards(repartitioned, weights)) == collect_tuples(
        assign_shards(records, weights)
    )


def test_resharding_reassigns_only_affected_records(records):
    old_weights = equal_shard_weights(16)
    new_shards = column(
        find_reassigned_records(records, old_weights, equal_shard_weights(17)),
        "new_shard",
    )
    assert set(new_shards) == {16} and len(new_shards) == pytest.approx(
        NUM_RECORDS / 17, rel=0.1
    )
    without_shard_3 = {shard: 1 for shard in old_weights if shard != 3}
    assert set(
        column(find_reassigned_records(records, old_weights, without_shard_3), "shard")
    ) == {3}
    assert set(
        column(
            find_reassigned_records(records, old_weights, old_weights | {7: 3}),
            "new_shard",
        )
    ) == {7}


def test_output_files_contain_contiguous_slot_ranges(records, tmp_path):
    write_shards(
        assign_shards(records, equal_shard_weights(3)),
        f"{tmp_path}/shards",
        rows_per_file=1000,
    )
    file_slots = [
        pq.read_table(path)["slot"].to_pylist() for path in tmp_path.rglob("*.parquet")
    ]
    assert sum(map(len, file_slots)) == NUM_RECORDS
    assert all(
        slots == list(range(slots[0], slots[0] + len(slots))) for slots in file_slots
    )


def test_edge_case_rows(spark, tmp_path):
    sharded = collect_rows(
        assign_shards(make_edge_case_documents(spark), equal_shard_weights(3))
    )
    assert_passed_through(sharded, "shard", "slot")
    assert_contiguous_positions([(row["shard"], row["slot"]) for row in sharded])
    assert len({(row["doc_id"], row["shard"]) for row in sharded}) == len(
        {r[0] for r in EDGE_CASE_ROWS}
    )

    make_edge_case_documents(spark).write.parquet(f"{tmp_path}/documents.parquet")
    contents = [(text or "").encode() for _, text, _ in EDGE_CASE_ROWS]
    manifest = collect_tuples(
        shard_manifest(spark, str(tmp_path)), "size", "text_crc32"
    )
    assert manifest == sorted(
        (len(content) + 1, zlib.crc32(content)) for content in contents
    )


def test_empty_input_and_invalid_weights(spark):
    assert assign_shards(documents(spark, []), equal_shard_weights(2)).count() == 0
    for weights in ({}, {0: 0}, {0: float("nan")}):
        with pytest.raises(ValueError):
            shard_for_key(F.col("doc_id"), weights)
