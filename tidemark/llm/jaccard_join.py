"""Exact near-duplicate grouping using a Jaccard similarity join on document shingle sets.

Three steps reduce the input to the size-aware join in ``set_join``:

1. Deduplicate documents with identical shingle sets.
2. Prune sets with too many unique shingles (found in no other set) to reach the similarity
   threshold. For most sets, probing a subrange of the hash space is enough to establish this.
3. Collapse sets of equal size that differ only in unique shingles, such as pages that differ in a
   serial number, into a family. Unique shingles never contribute to an intersection, so each
   family can be joined as a single set.

Shingles are compared by 64-bit hashes, and whole sets by 128-bit digests.
"""

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from tidemark.llm.frames import join_with_auto_broadcast, carry, unpack_rows
from tidemark.llm.set_join import similarity_join, may_lack
from tidemark.llm.words import build_shingle_sets, split_words
from tidemark.llm.workers import make_text_udf
from tidemark.operators.components import connected_components
from tidemark.operators.skew import lookup_join
from tidemark.sources.workspace import materialize, scratch_folder, write_and_reload

_SHINGLES_TYPE = pa.list_(pa.int64())
_PROFILE_TYPE = pa.struct(
    {"size": pa.int64(), "digest": pa.binary(), "probes": _SHINGLES_TYPE}
)

# Extra fraction of shingles probed for uniqueness, on top of the fraction a match may leave unshared.
_PROBE_MARGIN = 0.12


def group_by_jaccard(
    docs: DataFrame, width: int = 5, percent: int = 80, *, bundle_sets: int = 512
) -> DataFrame:
    """Group ``docs`` (doc_id, text) by the Jaccard similarity of their ``width``-word shingles.

    Two documents are linked if their similarity is at least ``percent`` (51 to 100). ASCII letters
    are lower-cased, and a text shorter than ``width`` words is a single shingle. Returns, for each
    input row, ``doc_id``, ``n_shingles``, ``component_id`` (the minimum id in its connected
    component) and ``n_links`` (the number of other rows it is directly linked to).

    Texts are never truncated. Null and blank texts have no shingles and no links. Each row is a
    separate document: duplicate rows link to each other, but a shared id alone creates no link.
    ``component_id`` is null only if all ids in the component are null. Other columns are ignored,
    and empty input gives an empty result. ``bundle_sets`` is the approximate maximum number of
    sets on each side of a task's comparison.
    """
    grouped = _group_rows(docs, width, percent, bundle_sets)
    return grouped.select(
        "key.doc_id",
        F.col("size").alias("n_shingles"),
        F.col("leader.doc_id").alias("component_id"),
        "n_links",
    )


def drop_near_duplicates(
    docs: DataFrame, width: int = 5, percent: int = 80, *, bundle_sets: int = 512
) -> DataFrame:
    """Keep one row per ``group_by_jaccard`` group, choosing the minimum id and retaining all columns."""
    linked_rows = _group_rows(docs, width, percent, bundle_sets).filter("n_links > 0")
    key_counts = linked_rows.groupBy(
        "key", F.expr("key = leader").alias("leads")
    ).count()
    duplicate_keys = key_counts.filter("NOT leads OR count > 1").drop("count")
    flagged = join_with_auto_broadcast(
        carry(docs, key=_row_key()), duplicate_keys, ["key"], "left"
    )
    deduplicated_leaders = flagged.filter("leads").dropDuplicates(["key"])
    return unpack_rows(
        flagged.filter("leads IS NULL").unionByName(deduplicated_leaders)
    )


def _row_key() -> Column:
    """Build a row key from the id and text hash. Keys sort by id, nulls last."""
    content_hash = F.xxhash64("text").alias("content")
    return F.struct(F.isnull("doc_id").alias("no_id"), "doc_id", content_hash)


def _group_rows(
    docs: DataFrame, width: int, percent: int, bundle_sets: int
) -> DataFrame:
    """Return each row's ``key``, ``size``, ``n_links`` and ``leader`` (its group's minimum key)."""
    if width < 1 or not 50 < percent <= 100:
        raise ValueError("width must be positive, and percent from 51 to 100")
    spark = docs.sparkSession
    rows = docs.select(_row_key().alias("key"), "text")
    probe_fraction = 1 - percent / 100 + _PROBE_MARGIN
    profile_udf = make_text_udf(
        spark, partial(_compute_profiles, width, probe_fraction), _PROFILE_TYPE
    )
    with scratch_folder(spark, "profiles") as folder:
        profiles = rows.select("key", profile_udf("text").alias("profile")).select(
            "key", "profile.*"
        )
        profiles = write_and_reload(profiles, f"{folder}/rows")
        members = materialize(profiles.drop("probes"), "members")
        sets = materialize(_deduplicate_sets(profiles, percent), "sets")

    shingles_udf = make_text_udf(
        spark, partial(_compute_shingle_lists, width), _SHINGLES_TYPE
    )
    with scratch_folder(spark, "shingles") as folder:
        candidate_sets = sets.filter("may_link").select("key", "copies")
        texts = join_with_auto_broadcast(rows, candidate_sets, ["key"]).dropDuplicates(
            ["key"]
        )
        shingled = texts.select("key", "copies", shingles_udf("text").alias("shingles"))
        trimmed = _drop_unique_shingles(
            write_and_reload(shingled, f"{folder}/sets"), percent
        )
        trimmed = write_and_reload(trimmed, f"{folder}/trimmed")
        families = trimmed.groupBy("family", "size").agg(
            F.min("key").alias("key"),
            F.sum("copies").alias("copies"),
            F.first("shingles").alias("shingles"),
        )
        families = write_and_reload(families, f"{folder}/families")
        links = similarity_join(families.drop("family"), percent, bundle_sets, folder)
        links = write_and_reload(links, f"{folder}/links")
        linked = materialize(
            _summarise_linked_sets(trimmed, families, links, percent), "linked-sets"
        )

    per_set = sets.join(linked, "key", "left").select(
        "digest",
        F.coalesce("leader", "key").alias("leader"),
        (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"),
    )
    grouped = lookup_join(members, per_set.filter("n_links > 0"), ["digest"], "left")
    return grouped.withColumn("leader", F.coalesce("leader", "key")).fillna(
        0, "n_links"
    )


def _compute_shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    return build_shingle_sets(split_words(pc.ascii_lower(texts)), width)


def _compute_shingle_lists(width: int, texts: pa.Array) -> pa.Array:
    return pa.array(_compute_shingle_sets(texts, width), _SHINGLES_TYPE)


def _compute_profiles(width: int, probe_fraction: float, texts: pa.Array) -> pa.Array:
    """Return each set's size, digest and the shingles that fall in the probed hash range."""
    probe_limit = int((probe_fraction - 0.5) * 2.0**64)
    profiles = [
        (
            len(hashes),
            xxhash.xxh3_128_digest(hashes),
            hashes[: hashes.searchsorted(probe_limit)],
        )
        for hashes in _compute_shingle_sets(texts, width)
    ]
    return pa.array(profiles, _PROFILE_TYPE)


def _deduplicate_sets(profiles: DataFrame, percent: int) -> DataFrame:
    """Return each distinct non-empty set with its minimum key, row count and ``may_link`` flag."""
    owner = F.xxhash64("digest").alias("owner")
    unique_counts = _group_unique_shingles(
        profiles.select(owner, "probes"), "probes"
    ).count()
    sets = profiles.filter("size > 0").groupBy("digest", "size")
    sets = sets.agg(F.min("key").alias("key"), F.count("*").alias("copies")).select(
        "*", owner
    )
    max_overlap = F.col("size") - F.coalesce("count", F.lit(0))
    may_link = (100 * max_overlap >= percent * F.col("size")).alias("may_link")
    return sets.join(unique_counts, "owner", "left").select(
        "digest", "key", "copies", may_link
    )


def _drop_unique_shingles(shingled: DataFrame, percent: int) -> DataFrame:
    """Drop shingles found in only one set, and prune sets that cannot reach the threshold.

    Sets with the same original size and the same remaining shingles share a ``family`` key.
    """
    sets = shingled.withColumn("owner", F.xxhash64("key"))
    unshared = _group_unique_shingles(sets, "shingles").agg(
        F.collect_list("shingle").alias("unshared")
    )
    shared = F.coalesce(F.array_except("shingles", "unshared"), "shingles").alias(
        "shingles"
    )
    family_key = F.struct(
        *(F.xxhash64(F.lit(salt), "size", "shingles") for salt in range(2))
    )
    return (
        sets.join(unshared, "owner", "left")
        .select("key", "copies", F.size("shingles").cast("long").alias("size"), shared)
        .filter(may_lack(percent) >= 0)
        .withColumn("family", family_key)
    )


def _group_unique_shingles(sets: DataFrame, shingles_col: str) -> GroupedData:
    """Find the shingles that have exactly one ``owner`` and group them by that owner."""
    return (
        sets.select("owner", F.explode(shingles_col).alias("shingle"))
        .groupBy("shingle")
        .agg(F.min("owner").alias("owner"), F.max("owner").alias("last_owner"))
        .filter("owner = last_owner")
        .groupBy("owner")
    )


def _summarise_linked_sets(
    trimmed: DataFrame, families: DataFrame, links: DataFrame, percent: int
) -> DataFrame:
    """Return each linked set's group leader and the total row count of the sets it links to."""
    leaders = connected_components(links.select("key", "root")).toDF("key", "leader")
    external_counts = links.groupBy("key").agg(F.sum("links").alias("outside"))
    members_match = (100 + percent) * F.size("shingles").cast(
        "long"
    ) >= 2 * percent * F.col("size")
    per_family = families.join(external_counts, "key", "left").join(
        leaders, "key", "left"
    )
    per_family = per_family.select(
        "family",
        F.coalesce("leader", "key").alias("leader"),
        F.when(members_match, F.col("copies")).alias("inside"),
        "outside",
    )
    link_count = F.expr("coalesce(inside - copies, 0) + coalesce(outside, 0)").alias(
        "links"
    )
    family_members = lookup_join(
        trimmed.select("key", "copies", "family"), per_family, ["family"]
    )
    return family_members.select("key", "leader", link_count).filter("links > 0")
