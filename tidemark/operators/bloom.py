"""A distributed Bloom filter, stored as a table so it need not fit on a single machine.

This is a blocked Bloom filter (Putze, Sanders and Singler, 2007): each value hashes to one row and
sets one bit in each of that row's words. It is built with an aggregation and probed with a join.
"""

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.operators.skew import lookup_join

_WORD_COLUMNS = [f"word_{n}" for n in range(8)]
_BITS_PER_BLOCK = 64 * len(_WORD_COLUMNS)


def build_filter(
    df: DataFrame, columns: Sequence[str], capacity: int, bits_per_value: int = 16
) -> DataFrame:
    """Build a filter for up to ``capacity`` values (about 0.1% false positives at 16 bits each)."""
    num_blocks = capacity * bits_per_value // _BITS_PER_BLOCK + 1
    return (
        df.groupBy(_block_index(columns, num_blocks).alias("block"))
        .agg(
            *(F.bit_or(_bit_mask(columns, word)).alias(word) for word in _WORD_COLUMNS)
        )
        .withColumn("blocks", F.lit(num_blocks).cast("bigint"))
    )


def filter_definitely_absent(
    df: DataFrame, columns: Sequence[str], bloom_filter: DataFrame
) -> DataFrame:
    """Return rows absent from the filter. Column types must match those used to build it."""
    first_block = bloom_filter.select("blocks").first()
    if first_block is None:
        return df
    indexed_df = df.withColumn("block", _block_index(columns, first_block.blocks))
    all_bits_set = reduce(
        and_,
        (
            F.col(word).bitwiseAND(_bit_mask(columns, word)) != 0
            for word in _WORD_COLUMNS
        ),
    )
    joined_df = lookup_join(indexed_df, bloom_filter, ["block"], "left")
    return joined_df.filter(~all_bits_set.eqNullSafe(True)).select(*df.columns)


def _block_index(columns: Sequence[str], num_blocks: int) -> Column:
    return F.pmod(F.xxhash64(*columns), F.lit(num_blocks))


def _bit_mask(columns: Sequence[str], word: str) -> Column:
    bit_index = F.xxhash64(F.lit(word), *columns).bitwiseAND(63).cast("int")
    return F.call_function("shiftleft", F.lit(1).cast("bigint"), bit_index)
