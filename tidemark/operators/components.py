"""Connected components via alternating large-star/small-star steps (Kiveris et al., SoCC 2014)."""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.operators.skew import lookup_join
from tidemark.sources.workspace import materialize, scratch_folder, write_and_reload


def connected_components(df: DataFrame) -> DataFrame:
    """Label each ``node`` of a two-column edge list with its ``component``: its smallest node ID.

    Both steps preserve connectivity and point nodes at smaller ones, until every component is a
    star centred on its smallest node. A path of n nodes takes about log n iterations. High-degree
    nodes only go through aggregations and splittable joins. Self-loops are ignored.
    """
    src, dst = df.columns
    edges_df = df.select(
        F.greatest(src, dst).alias("node"), F.least(src, dst).alias("lesser")
    )
    with scratch_folder(df.sparkSession, "links") as scratch_dir:
        paths = (f"{scratch_dir}/{iteration}" for iteration in count())
        edges_df = write_and_reload(
            edges_df.filter(F.col("node") != F.col("lesser")).distinct(), next(paths)
        )
        while not _is_star_forest(edges_df):
            edges_df = write_and_reload(_small_star(_large_star(edges_df)), next(paths))
        roots_df = edges_df.select(F.col("lesser").alias("node"), "lesser").distinct()
        return materialize(
            edges_df.unionByName(roots_df).toDF("node", "component"), "components"
        )


def _find_min_neighbours(edges_df: DataFrame) -> DataFrame:
    return edges_df.groupBy("node").agg(F.min("lesser").alias("least"))


def _large_star(edges_df: DataFrame) -> DataFrame:
    """Replace each edge's smaller endpoint with that endpoint's minimum neighbour, if smaller."""
    min_neighbours_df = _find_min_neighbours(edges_df).withColumnRenamed(
        "node", "lesser"
    )
    joined_df = lookup_join(edges_df, min_neighbours_df, ["lesser"], "left")
    return joined_df.select(
        "node", F.coalesce("least", "lesser").alias("lesser")
    ).distinct()


def _small_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node and all its smaller neighbours to the smallest of them."""
    member = F.when(F.col("lesser") == F.col("least"), F.col("node")).otherwise(
        F.col("lesser")
    )
    joined_df = lookup_join(edges_df, _find_min_neighbours(edges_df), ["node"])
    return joined_df.select(
        member.alias("node"), F.col("least").alias("lesser")
    ).distinct()


def _is_star_forest(edges_df: DataFrame) -> bool:
    """Return whether every node that points to a smaller node has exactly one edge."""
    endpoints_df = edges_df.select("node", F.lit(True).alias("points")).union(
        edges_df.select("lesser", F.lit(False))
    )
    has_extra_edges = F.bool_or("points") & (F.count("*") > 1)
    return (
        endpoints_df.groupBy("node")
        .agg(has_extra_edges.alias("tangled"))
        .filter("tangled")
        .isEmpty()
    )
