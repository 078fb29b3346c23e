"""Weighted rendezvous hashing (Thaler and Ravishankar 1998; Schindelhauer and Schomaker 2005).

Each key is assigned to the shard with the highest score, which depends only on the key, the shard
id and the shard weight. Adding a shard therefore only moves records into it, removing a shard only
moves its own records, and each shard holds a share proportional to its weight.
"""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm.frames import carry, hash_range_bucket, unpack_rows, with_offsets

_MANTISSA_BITS = 52


def equal_shard_weights(num_shards: int) -> dict[int, float]:
    return dict.fromkeys(range(num_shards), 1.0)


def shard_for_key(key: Column, weights: Mapping[int, float], seed: int = 0) -> Column:
    """Return the highest-scoring shard for a key, given a mapping of shard id to weight.

    Keys are hashed as strings, so widening their type does not change the assignment. Null is
    treated like any other key.
    """
    if not weights or not all(0 < weight < math.inf for weight in weights.values()):
        raise ValueError(
            "there must be at least one shard, and every weight must be positive"
        )
    shards = F.map_from_arrays(
        F.lit(list(weights)), F.lit([float(w) for w in weights.values()])
    )

    def score_shard(shard: Column) -> Column:
        hashed = F.xxhash64(F.lit(seed), key.cast("string"), shard["key"])
        uniform = (F.shiftrightunsigned(hashed, 64 - _MANTISSA_BITS) + 0.5) / (
            1 << _MANTISSA_BITS
        )
        return F.struct(
            (F.ln(uniform) / shard["value"]).alias("bid"), shard["key"].alias("shard")
        )

    return F.array_max(F.transform(F.map_entries(shards), score_shard))["shard"]


def assign_shards(
    records: DataFrame,
    weights: Mapping[int, float],
    key: str = "doc_id",
    tiebreak: Sequence[str] = (),
    seed: int = 0,
) -> DataFrame:
    """Add each record's ``shard`` and ``slot``, a contiguous zero-based index within the shard.

    Records with the same key, including null, share a shard but get separate slots. Slots are
    ordered pseudorandomly by a hash of the key and the ``tiebreak`` columns; records that tie on
    all of these are adjacent, in arbitrary order. Slots are computed per hash range, so no shard
    goes through a single task. Existing ``shard`` and ``slot`` columns are overwritten and all
    others pass through. Empty input gives empty output.
    """
    assigned = carry(
        records,
        shard=shard_for_key(F.col(key), weights, seed),
        lot=F.xxhash64(F.lit(seed), F.col(key).cast("string"), *tiebreak),
        key=F.col(key),
    )
    bucket = hash_range_bucket(records, "lot")
    numbered = with_offsets(assigned, "slot", F.lit(1), "shard", bucket, ["lot", "key"])
    return unpack_rows(numbered, "shard", "slot")


def find_reassigned_records(
    records: DataFrame,
    old_weights: Mapping[int, float],
    new_weights: Mapping[int, float],
    key: str = "doc_id",
    seed: int = 0,
) -> DataFrame:
    """Return the records moved by a shard or weight change, with ``shard`` and ``new_shard``."""
    weights = {"shard": old_weights, "new_shard": new_weights}
    assigned = records.withColumns(
        {name: shard_for_key(F.col(key), weights[name], seed) for name in weights}
    )
    return assigned.filter("shard != new_shard")


def write_shards(assigned: DataFrame, path: str, rows_per_file: int = 100_000) -> None:
    """Write the output of ``assign_shards`` partitioned by shard, with each file sorted by slot."""
    file_index = F.expr(f"slot div {rows_per_file}")
    ordered = assigned.repartition("shard", file_index).sortWithinPartitions(
        "shard", "slot"
    )
    ordered.write.option("maxRecordsPerFile", rows_per_file).partitionBy(
        "shard"
    ).parquet(path)
