"""An exact Jaccard self-join that handles small and large sets separately.

Implements the size-aware join of Deng, Tao and Li (SIGMOD 2018), applied to prefixes. Two sets are
linked if their similarity reaches the threshold.

1. Each set's shingles are sorted rarest first. In this order, linked sets share two shingles in
   their prefixes.
2. Small sets are joined on the two-element subsets of their prefixes; large sets scan the inverted
   lists of single shingles. The size boundary is chosen to minimise the combined cost.
3. The lists index bounded bundles of similar sets rather than individual sets, and each candidate
   bundle pair is verified with one matrix product. This yields link counts and a spanning forest,
   so the pairs within a large group of near-duplicates are never materialized as rows.
4. When a group spans several bundles, the sets close enough to its core form a clique by the
   triangle inequality. They are compared with all other sets, but not with one another.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm.frames import join_with_auto_broadcast
from tidemark.llm.workers import ship_library
from tidemark.operators.skew import lookup_join
from tidemark.sources.workspace import write_and_reload

# These tuning constants affect performance only, never the result.
# Shingles that occur in at most this many sets are treated as equally rare.
_RARE_HOLDERS = 8
_BUNDLE_SHINGLES = 1 << 19
_SIZE_CLASSES_PER_DOUBLING = 4
_SLAB_COLUMNS = 4096


def similarity_join(
    sets: DataFrame, percent: int, bundle_sets: int, work_dir: str
) -> DataFrame:
    """Find the links between different ``sets``, as rows of ``key``, ``root`` and ``links``.

    Each input row has a ``key``, a ``size``, a number of ``copies`` and sorted ``shingles``, which
    must include all those shared with any other set. The key-to-root edges have the same connected
    components as the similarity graph, and a key's ``links`` sum to the total copies of its linked
    sets. The result depends on intermediate tables written to ``work_dir``.
    """
    ship_library(sets.sparkSession.sparkContext)
    prefixes = write_and_reload(
        _compute_prefixes(sets, percent), f"{work_dir}/prefixes"
    )
    cores = write_and_reload(
        _find_core_shingles(sets, prefixes, bundle_sets), f"{work_dir}/cores"
    )
    cliques = write_and_reload(
        _find_cliques(sets, prefixes, cores, percent), f"{work_dir}/cliques"
    )
    prefixes = _with_bundles(prefixes.join(cliques, "key", "left"), bundle_sets)
    prefixes = write_and_reload(prefixes, f"{work_dir}/bundles")
    candidate_pairs = _find_candidate_bundle_pairs(
        prefixes, _size_boundary(prefixes), percent
    )
    return _verify(sets, prefixes, candidate_pairs, percent).unionByName(
        _count_clique_links(cliques)
    )


def may_lack(percent: int) -> Column:
    """Return the maximum number of a set's shared shingles that a linked set can be missing."""
    return F.expr(f"size(shingles) - (size * {percent} + 99) div 100").cast("int")


def _compute_prefixes(shingled: DataFrame, percent: int) -> DataFrame:
    """Return each set's size, its rarest shingles as ``prefix``, and an ``anchor``.

    The anchor is the smallest shingle in the set's median frequency tier, which near-duplicates
    tend to share.
    """
    exploded = shingled.select("key", F.explode("shingles").alias("shingle"))
    counts = exploded.groupBy("shingle").agg(F.count("*").alias("holders"))
    tier = F.floor(F.log(4.0, "holders")).alias("tier")
    common = (
        join_with_auto_broadcast(
            exploded, counts.filter(F.col("holders") > _RARE_HOLDERS), ["shingle"]
        )
        .groupBy("key")
        .agg(F.sort_array(F.collect_list(F.struct(tier, "shingle"))).alias("common"))
    )
    sets = shingled.join(common, "key", "left").select(
        "key",
        "size",
        may_lack(percent).alias("may_lack"),
        F.coalesce(F.array_except("shingles", "common.shingle"), "shingles").alias(
            "rare"
        ),
        F.coalesce("common", F.array()).alias("common"),
    )
    median = F.get("common", F.shiftright(F.size("common") - F.size("rare"), 1))
    anchor = F.get(F.filter("common", lambda entry: entry["tier"] == median["tier"]), 0)
    return sets.select(
        "key",
        "size",
        F.coalesce(anchor["shingle"], F.get("rare", 0)).alias("anchor"),
        F.slice(F.concat("rare", "common.shingle"), 1, F.col("may_lack") + 2).alias(
            "prefix"
        ),
    )


def _required_bundle_count(bundle_sets: int) -> Column:
    load = F.greatest(F.lit(1 / bundle_sets), F.col("size") / _BUNDLE_SHINGLES)
    return F.ceil(F.sum(load)).alias("parts")


def _find_core_shingles(
    sets: DataFrame, prefixes: DataFrame, bundle_sets: int
) -> DataFrame:
    """For each anchor spanning several bundles, return the ``core`` shingles in most of its sets."""
    anchor_counts = prefixes.groupBy("anchor").agg(
        _required_bundle_count(bundle_sets), F.count("*").alias("sets")
    )
    anchors = lookup_join(
        prefixes.select("key", "anchor"), anchor_counts.filter("parts > 1"), ["anchor"]
    )
    return (
        join_with_auto_broadcast(sets, anchors, ["key"])
        .select(
            F.col("anchor").alias("clique"),
            "sets",
            F.explode("shingles").alias("shingle"),
        )
        .groupBy("clique", "sets", "shingle")
        .count()
        .filter("2 * count > sets")
        .groupBy("clique", "sets")
        .agg(F.collect_list("shingle").alias("core"))
    )


def _find_cliques(
    sets: DataFrame, prefixes: DataFrame, cores: DataFrame, percent: int
) -> DataFrame:
    """Return the sets that are guaranteed to link with every other member of their ``clique``.

    The overlap of two sets is at least the sum of their overlaps with a core, minus the core's
    size. Each member satisfies its half of that bound. A set is tested against the core with the
    most sets among those that contain its anchor.
    """
    anchor_cliques = cores.withColumn("anchor", F.explode("core")).groupBy("anchor")
    anchor_cliques = anchor_cliques.agg(
        F.max(F.struct("sets", "clique"))["clique"].alias("clique")
    )
    candidates = join_with_auto_broadcast(
        sets,
        lookup_join(prefixes.select("key", "anchor"), anchor_cliques, ["anchor"]),
        ["key"],
    )
    surplus = 2 * F.size(F.array_intersect("shingles", "core")).cast("long") - F.size(
        "core"
    )
    is_member = (100 + percent) * surplus >= 2 * percent * F.col("size")
    return (
        lookup_join(candidates, cores, ["clique"])
        .filter(is_member)
        .select("key", "copies", "clique")
    )


def _count_clique_links(cliques: DataFrame) -> DataFrame:
    totals = cliques.groupBy("clique").agg(
        F.min("key").alias("root"), F.sum("copies").alias("rows")
    )
    links = (F.col("rows") - F.col("copies")).alias("links")
    return lookup_join(cliques, totals, ["clique"]).select("key", "root", links)


def _with_bundles(prefixes: DataFrame, bundle_sets: int) -> DataFrame:
    """Assign each set a ``bundle``, grouping by clique or else anchor and splitting large groups.

    All bundles of a clique share one ``unit``; every other bundle is its own unit.
    """
    group = F.xxhash64(F.coalesce("clique", "anchor"), F.isnull("clique"))
    grouped = prefixes.withColumn("group", group)
    bundle_counts = grouped.groupBy("group").agg(_required_bundle_count(bundle_sets))
    bundle = F.xxhash64("group", F.pmod(F.xxhash64("key"), F.col("parts")))
    return join_with_auto_broadcast(
        grouped, bundle_counts.filter("parts > 1"), ["group"], "left"
    ).select(
        "key",
        "size",
        "prefix",
        bundle.alias("bundle"),
        F.coalesce("clique", bundle).alias("unit"),
    )


def _single_shingle_signatures() -> Column:
    """Return all prefix shingles but the last. Linked sets share at least one of them."""
    return F.slice("prefix", 1, F.size("prefix") - 1)


def _shingle_pair_signatures() -> Column:
    """Return the hashes of all two-element subsets of the prefix."""

    def hash_pairs_ending_at(shingle: Column, index: Column) -> Column:
        return F.transform(
            F.slice("prefix", 1, index), lambda first: F.xxhash64(first, shingle)
        )

    return F.flatten(F.transform("prefix", hash_pairs_ending_at))


def _size_boundary(prefixes: DataFrame) -> float:
    """Return the size threshold for large sets that minimises the rows processed by the join.

    The cost of a small set is its number of subsets. The cost of an inverted list is its number of
    entries and entry pairs, or zero if all of its sets are small.
    """
    size_class = F.floor(_SIZE_CLASSES_PER_DOUBLING * F.log2("size")).alias(
        "size_class"
    )
    length = F.size("prefix").cast("double")
    subset_deltas = prefixes.select(
        size_class, (length * (length - 1) / 2).alias("change")
    )
    num_entries = F.count_distinct("bundle").cast("double")
    list_deltas = (
        prefixes.select(
            "bundle", "size", F.explode(_single_shingle_signatures()).alias("shingle")
        )
        .groupBy("shingle")
        .agg(
            F.max("size").alias("size"),
            (-num_entries * (num_entries + 1) / 2).alias("change"),
        )
        .select(size_class, "change")
    )
    deltas = (
        subset_deltas.unionByName(list_deltas)
        .groupBy("size_class")
        .sum("change")
        .collect()
    )
    boundary, min_cost, cost = 0.0, 0.0, 0.0
    for small_class, delta in sorted(deltas):
        cost += delta
        if cost <= min_cost:
            boundary = 2 ** ((small_class + 1) / _SIZE_CLASSES_PER_DOUBLING)
            min_cost = cost
    return boundary


def _find_candidate_bundle_pairs(
    prefixes: DataFrame, boundary: float, percent: int
) -> DataFrame:
    """Return the bundle pairs (``one``, ``other``) that may contain a link, self-pairs included."""
    size = F.col("size")

    def explode_signatures(
        condition: Column, signatures: Column, min_size: float
    ) -> DataFrame:
        columns = F.explode(signatures).alias("signature"), F.lit(min_size).alias(
            "from_size"
        )
        return prefixes.filter(condition).select("bundle", "unit", "size", *columns)

    # Small sets that could link with a large set are also indexed in the lists large sets scan.
    small_entries = explode_signatures(size < boundary, _shingle_pair_signatures(), 0.0)
    large_entries = explode_signatures(
        100 * size >= percent * boundary, _single_shingle_signatures(), boundary
    )
    join_keys = ["signature", "from_size"]
    entries = small_entries.unionByName(large_entries).groupBy(
        *join_keys, "unit", "bundle"
    )
    entries = entries.agg(
        F.min(size).alias("least"),
        F.max(size).alias("most"),
        F.count("*").alias("sets"),
    )
    entry = F.struct("unit", "bundle", "least", "most", "sets")
    closest_sizes = F.least("one.most", "other.most"), F.greatest(
        "one.least", "other.least"
    )
    # Join entries to units first, so that bundles of the same clique are never paired.
    return (
        entries.select(*join_keys, entry.alias("one"))
        .join(entries.select(*join_keys, "unit").distinct(), join_keys)
        .filter("one.unit < unit OR one.bundle = unit AND one.sets > 1")
        .join(
            entries.select(*join_keys, "unit", entry.alias("other")),
            [*join_keys, "unit"],
        )
        .filter(F.greatest("one.most", "other.most") >= F.col("from_size"))
        .filter(100 * closest_sizes[0] >= percent * closest_sizes[1])
        .select(F.col("one.bundle").alias("one"), F.col("other.bundle").alias("other"))
        .distinct()
    )


def _verify(
    shingled: DataFrame, prefixes: DataFrame, candidate_pairs: DataFrame, percent: int
) -> DataFrame:
    """Return each linked set's link count and smallest reachable key, per candidate bundle pair."""
    bundles = F.explode(F.array_distinct(F.array("one", "other"))).alias("bundle")
    pair_members = prefixes.select("key", "bundle").join(
        candidate_pairs.select("*", bundles), "bundle"
    )
    result = shingled.select(
        "key", F.col("key").alias("root"), F.col("copies").alias("links")
    )

    def compare(sets: pa.Table) -> pa.Table:
        return _find_links(sets.sort_by("key"), percent)

    candidate_sets = join_with_auto_broadcast(shingled, pair_members, ["key"])
    return candidate_sets.groupBy("one", "other").applyInArrow(compare, result.schema)


def _find_links(sets: pa.Table, percent: int) -> pa.Table:
    shingles = sets["shingles"].combine_chunks()
    sizes = sets["size"].to_numpy()
    overlaps = _count_overlaps(shingles.flatten(), shingles.value_lengths().to_numpy())
    adjacency = (100 + percent) * overlaps >= percent * (sizes[:, None] + sizes)
    if sets["one"][0] != sets["other"][0]:
        bundles = sets["bundle"].to_numpy()
        adjacency &= bundles[:, None] != bundles
    np.fill_diagonal(adjacency, False)
    links = adjacency @ sets["copies"].to_numpy()
    result = {
        "key": sets["key"],
        "root": sets["key"].take(_find_component_roots(adjacency)),
        "links": links,
    }
    return pa.table(result).filter(links > 0)


def _count_overlaps(shingles: pa.Array, sizes: np.ndarray) -> np.ndarray:
    """Count the shingles shared by each pair of different sets, in blocks of inverted lists."""
    codes = shingles.dictionary_encode().indices.to_numpy()
    is_shared = np.bincount(codes) > 1
    shared_mask = is_shared[codes]
    rows = np.repeat(np.arange(len(sizes)), sizes)[shared_mask]
    columns = (np.cumsum(is_shared) - 1)[codes[shared_mask]]
    num_shared = int(is_shared.sum())
    overlaps = np.zeros((len(sizes), len(sizes)), np.int64)
    for start in range(0, num_shared, _SLAB_COLUMNS):
        in_block = (columns >= start) & (columns < start + _SLAB_COLUMNS)
        block = np.zeros(
            (len(sizes), min(_SLAB_COLUMNS, num_shared - start)), np.float32
        )
        block[rows[in_block], columns[in_block] - start] = 1
        overlaps += (block @ block.T).astype(np.int64)
    return overlaps


def _find_component_roots(adjacency: np.ndarray) -> np.ndarray:
    """Return the smallest index reachable from each row of a symmetric adjacency matrix."""
    roots = np.arange(len(adjacency))
    unvisited = adjacency.any(axis=1)
    while unvisited.any():
        root = unvisited.argmax()
        frontier = np.array([root])
        while len(frontier):
            roots[frontier], unvisited[frontier] = root, False
            frontier = np.flatnonzero(adjacency[frontier].any(axis=0) & unvisited)
    return roots
