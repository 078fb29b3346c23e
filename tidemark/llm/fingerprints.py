"""Bottom-k sketches of word shingles (Broder 1997; Beyer et al. 2007), in built-in functions.

A sketch is the sorted array of the k least distinct 63-bit shingle hashes of a text. Below its
last hash it holds every shingle, so it is a uniform sample that can be compared and merged with
any other sketch of the same k. A text with fewer than k shingles is represented exactly.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm.frames import evaluate_once
from tidemark.llm.words import WORD_PATTERN

SKETCH_SIZE = 128
SHINGLE_WORDS = 5

_HASH_RANGE = float(1 << 63)
_HEX_DIGITS = 16


def sketch(text: Column, k: int = SKETCH_SIZE, width: int = SHINGLE_WORDS) -> Column:
    """The sketch of a whole text of any length, ignoring case and the kind of white space.

    A text of fewer than ``width`` words is one shingle. Null, empty and blank texts have the empty
    sketch. The result depends on the text alone, so copies and repeated rows agree.
    """

    def shingles(words: Column) -> Column:
        def starting_at(start: Column) -> Column:
            hashed = F.xxhash64(
                *(F.get(words, start + place) for place in range(width))
            )
            return F.shiftrightunsigned(hashed, 1)

        starts = F.sequence(F.lit(0), F.greatest(F.size(words) - width, F.lit(0)))
        return F.when(F.size(words) > 0, F.transform(starts, starting_at)).otherwise(
            words
        )

    words = F.regexp_extract_all(
        F.lower(F.coalesce(text, F.lit(""))), F.lit(WORD_PATTERN), 0
    )
    hashed_words = F.transform(words, lambda word: F.xxhash64(word))
    return _least(F.array_distinct(evaluate_once(hashed_words, shingles)), k)


def with_fingerprints(
    docs: DataFrame,
    text: str = "text",
    k: int = SKETCH_SIZE,
    width: int = SHINGLE_WORDS,
) -> DataFrame:
    """Add each row's ``sketch`` and its estimated ``distinct_shingles``, without a shuffle.

    Input columns of these two names are replaced; all others pass through, nulls included.
    """
    sketched = docs.withColumn("sketch", sketch(F.col(text), k, width))
    return sketched.withColumn(
        "distinct_shingles", estimate_distinct_count(F.col("sketch"), k)
    )


def merge(one: Column, other: Column, k: int = SKETCH_SIZE) -> Column:
    """The sketch of the union of two shingle sets.

    Parts of a text merge into the sketch of the whole if they overlap by ``width - 1`` words.
    """
    return _least(F.array_union(one, other), k)


def merge_sketches_by_group(
    sketched: DataFrame, keys: Sequence[str], k: int = SKETCH_SIZE
) -> DataFrame:
    """One merged ``sketch`` per group. A task passes on at most k hashes of any group."""
    group = F.struct(*keys).alias("group")
    hashes = sketched.select(group, F.explode_outer("sketch").alias("hash"))
    place = F.row_number().over(
        Window.partitionBy("group").orderBy(F.asc_nulls_last("hash"))
    )
    least = hashes.distinct().withColumn("place", place).filter(F.col("place") <= k)
    merged = least.groupBy("group").agg(
        F.sort_array(F.collect_list("hash")).alias("sketch")
    )
    return merged.select("group.*", "sketch")


def resemblance(one: Column, other: Column, k: int = SKETCH_SIZE) -> Column:
    """The estimated Jaccard similarity of two shingle sets; 1 if both are empty."""
    sample = merge(one, other, k)
    in_both = F.array_intersect(sample, F.array_intersect(one, other))
    return F.coalesce(F.try_divide(F.size(in_both), F.size(sample)), F.lit(1.0))


def containment(part: Column, whole: Column, k: int = SKETCH_SIZE) -> Column:
    """The estimated share of the shingles of ``part`` that ``whole`` has; 1 if it has none.

    Only hashes up to the last of a full sketch can be looked up in it. The result is null if
    ``whole`` is so much larger that ``part`` has no such hash.
    """
    reach = F.get(whole, k - 1)
    sample = F.filter(part, lambda hashed: reach.isNull() | (hashed <= reach))
    share = F.try_divide(F.size(F.array_intersect(part, whole)), F.size(sample))
    return F.when(F.size(part) == 0, 1.0).otherwise(share)


def estimate_distinct_count(hashes: Column, k: int = SKETCH_SIZE) -> Column:
    """The number of distinct shingles: exact below k, else with a relative error of 1 / sqrt(k)."""
    estimate = F.try_divide(F.lit((k - 1) * _HASH_RANGE), F.get(hashes, k - 1))
    return F.coalesce(estimate, F.size(hashes))


def sketch_to_hex(hashes: Column) -> Column:
    """A sketch as 16 hexadecimal digits per hash."""
    return F.array_join(
        F.transform(hashes, lambda h: F.lpad(F.hex(h), _HEX_DIGITS, "0")), ""
    )


def sketch_from_hex(digits: Column) -> Column:
    hashes = F.regexp_extract_all(digits, F.lit(f".{{{_HEX_DIGITS}}}"), 0)
    return F.transform(hashes, lambda hashed: F.conv(hashed, 16, 10).cast("long"))


def _least(hashes: Column, k: int) -> Column:
    return F.slice(F.sort_array(hashes), 1, k)
