"""Approximate nearest neighbours by LSH collision counting (Gan et al. 2012; Huang et al. 2015).

The index is one sorted array per random projection. A vector collides with a query in each array
where it lies in a window centred on the query. Vectors with enough collisions are scored exactly.
If the top k are not all within the current search radius, the windows are widened (virtual
rehashing) and collisions are recounted.

All rows are indexed in segments of bounded size, and each block of queries searches every segment.
Rows are partitioned by id, so duplicate vectors do not cause skew.
"""

import math
from statistics import NormalDist

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm.workers import ship_library

_RESULT_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
)

# Probability that a vector exactly at the search radius falls within a single window.
_COLLISION_PROBABILITY = 0.9
_HALF_WINDOW = NormalDist().inv_cdf((1 + _COLLISION_PROBABILITY) / 2)
_RADIUS_GROWTH = 1.25
# Keeps windows wider than the rounding errors of the projections.
_MIN_RADIUS = 1e-3
_QUERY_BATCH_SIZE = 32


def find_nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int,
    *,
    recall: float = 0.95,
    projections: int = 128,
    segment_rows: int = 16_384,
    block_queries: int = 1024,
    seed: int = 0,
) -> DataFrame:
    """Return the approximate top ``k`` vectors by inner product for each query.

    Both inputs need ``vec_id`` and ``embedding``; other columns are ignored. Returns ``query_id``,
    a 1-based ``rank``, ``vec_id`` and ``score``, the exact inner product in double precision. Ties
    go to the smaller id, and a query never matches its own id. The collision threshold is set so
    that each true neighbour is found with probability at least ``recall``.

    Rows are dropped if their id is null or their vector is null, empty, all zeros or has a null or
    non-finite component. The remaining rows are deduplicated by id, keeping the lexicographically
    greatest vector. Only vectors of the same dimension are compared. A query with fewer than ``k``
    candidates returns them all, and empty input gives an empty result.
    """
    if k < 1 or not 0 < recall < 1:
        raise ValueError("k must be positive, and recall between 0 and 1")
    ship_library(vectors.sparkSession.sparkContext)
    num_segments = vectors.count() // segment_rows + 1
    num_blocks = queries.count() // block_queries + 1
    stddev = math.sqrt(
        projections * _COLLISION_PROBABILITY * (1 - _COLLISION_PROBABILITY)
    )
    threshold = max(
        int(
            projections * _COLLISION_PROBABILITY - NormalDist().inv_cdf(recall) * stddev
        ),
        0,
    )

    def search_tile(vector_table: pa.Table, query_table: pa.Table) -> pa.Table:
        if not vector_table.num_rows or not query_table.num_rows:
            return _RESULT_SCHEMA.empty_table()
        index = CollisionIndex(*_as_arrays(vector_table), projections, seed)
        return index.search(*_as_arrays(query_table), k, threshold)

    tile_keys = ["dimensions", "segment", "block"]
    vector_df = _partition_and_replicate(
        _clean_vectors(vectors), "segment", num_segments, "block", num_blocks
    )
    query_df = _partition_and_replicate(
        _clean_vectors(queries), "block", num_blocks, "segment", num_segments
    )
    tiles = vector_df.groupBy(*tile_keys).cogroup(query_df.groupBy(*tile_keys))
    matches = tiles.applyInArrow(
        search_tile, "query_id long, vec_id long, score double"
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return matches.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        F.col("rank") <= k
    )


def _clean_vectors(df: DataFrame) -> DataFrame:
    is_finite = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < math.inf))
    is_valid = (
        F.isnotnull("vec_id") & is_finite & F.exists("embedding", lambda x: x != 0)
    )
    by_id = df.filter(is_valid).groupBy(F.col("vec_id").cast("long").alias("vec_id"))
    return by_id.agg(F.max("embedding").alias("embedding"))


def _partition_and_replicate(
    df: DataFrame,
    partition_col: str,
    num_partitions: int,
    replica_col: str,
    num_replicas: int,
) -> DataFrame:
    """Hash-partition rows by id and replicate each row once per partition of the other side."""
    return df.select(
        "*",
        F.size("embedding").alias("dimensions"),
        F.pmod(F.xxhash64("vec_id"), F.lit(num_partitions))
        .cast("int")
        .alias(partition_col),
        F.explode(F.sequence(F.lit(0), F.lit(num_replicas - 1))).alias(replica_col),
    )


def _as_arrays(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    table = table.sort_by("vec_id")
    components = pc.list_flatten(table["embedding"]).cast(pa.float64()).to_numpy()
    return table["vec_id"].to_numpy(), components.reshape(table.num_rows, -1)


class CollisionIndex:
    """An index of sorted random projections for one segment. Ids must be in ascending order.

    An extra coordinate maps all vectors onto the unit sphere, which reduces maximum inner product
    search to nearest-neighbour search for the normalised query (Neyshabur and Srebro 2015).

    Attributes:
        verified: Number of exact scores computed across all searches so far.
    """

    def __init__(
        self, ids: np.ndarray, vectors: np.ndarray, projections: int, seed: int
    ) -> None:
        self.ids = ids
        self.vectors = vectors
        self.verified = 0
        scaled = vectors / np.abs(vectors).max()
        scaled /= np.linalg.norm(scaled, axis=1).max()
        extra_coordinate = np.sqrt(
            np.maximum(1 - np.einsum("ij,ij->i", scaled, scaled), 0)
        )
        self._points = np.column_stack([scaled, extra_coordinate])
        self._directions = _directions(self._points.shape[1], projections, seed)

        projected = self._directions @ self._points.T
        order = np.argsort(projected, axis=1)
        self._sorted = np.take_along_axis(projected, order, axis=1)
        self._places = np.empty(order.shape, np.min_scalar_type(len(ids)))
        np.put_along_axis(self._places, order, np.arange(len(ids)), axis=1)

    def search(
        self, ids: np.ndarray, queries: np.ndarray, k: int, threshold: int
    ) -> pa.Table:
        """Return each query's top ``k`` among the vectors with at least ``threshold`` collisions."""
        scaled = queries / np.abs(queries).max(axis=1, keepdims=True)
        points = np.pad(
            scaled / np.linalg.norm(scaled, axis=1, keepdims=True), ((0, 0), (0, 1))
        )
        radii = self._first_radii(ids, points, k)
        top_k = {}
        pending = list(range(len(ids)))
        while pending:
            batch = pending[:_QUERY_BATCH_SIZE]
            pending = pending[_QUERY_BATCH_SIZE:]
            for query_idx, collisions in zip(
                batch, self._collisions(points[batch], radii[batch])
            ):
                is_other = self.ids != ids[query_idx]
                candidates = np.flatnonzero((collisions >= threshold) & is_other)
                rows, _ = top_k[query_idx] = self._best_of(
                    candidates, queries[query_idx], k
                )
                kth_distance = math.inf
                if len(rows) == k:
                    kth_distance = np.linalg.norm(
                        self._points[rows[-1]] - points[query_idx]
                    )
                if kth_distance > radii[query_idx] and len(candidates) < is_other.sum():
                    radii[query_idx] = min(
                        kth_distance, radii[query_idx] * _RADIUS_GROWTH
                    )
                    pending.append(query_idx)
        rows, scores = zip(*(top_k[query_idx] for query_idx in range(len(ids))))
        query_ids = np.repeat(ids, [len(matches) for matches in rows])
        return pa.table(
            [query_ids, self.ids[np.concatenate(rows)], np.concatenate(scores)],
            _RESULT_SCHEMA,
        )

    def _first_radii(self, ids: np.ndarray, points: np.ndarray, k: int) -> np.ndarray:
        """Estimate each query's k-th neighbour distance as the minimum over every k-th vector."""
        cosines = points @ self._points[::k].T
        cosines[ids[:, None] == self.ids[::k]] = -1
        return np.sqrt(np.maximum(2 - 2 * cosines.max(axis=1), _MIN_RADIUS**2))

    def _collisions(self, points: np.ndarray, radii: np.ndarray) -> np.ndarray:
        """Count the collisions for each (query, vector) pair across all projections."""
        shape = (len(points), len(self.ids))
        rank_dtype = self._places.dtype
        counts = np.zeros(shape, np.min_scalar_type(len(self._directions)))
        window_offsets = np.empty(shape, rank_dtype)
        is_inside = np.empty(shape, bool)
        relative_bounds = _HALF_WINDOW * radii[:, None] * [-1, 1]
        for values, ranks, centres in zip(
            self._sorted, self._places, self._directions @ points.T
        ):
            window = values.searchsorted(centres[:, None] + relative_bounds).astype(
                rank_dtype
            )
            # Unsigned subtraction wraps for ranks below the window, so one check covers both bounds.
            np.subtract(ranks, window[:, :1], out=window_offsets)
            np.less(window_offsets, window[:, 1:] - window[:, :1], out=is_inside)
            counts += is_inside.view(np.uint8)
        return counts

    def _best_of(
        self, candidates: np.ndarray, query: np.ndarray, k: int
    ) -> tuple[np.ndarray, ...]:
        self.verified += len(candidates)
        # Unlike matmul, einsum sums every row in the same order, so equal vectors tie exactly.
        scores = np.einsum("ij,j->i", self.vectors[candidates], query)
        top_k = np.argsort(-scores, kind="stable")[:k]
        return candidates[top_k], scores[top_k]


def _directions(dimensions: int, count: int, seed: int) -> np.ndarray:
    """Generate random directions in orthogonal groups, scaled so unit vectors project with variance 1.

    Orthogonal directions give lower-variance collision counts than independent ones.
    """
    rng = np.random.default_rng(seed)
    groups = [
        np.linalg.qr(rng.standard_normal((dimensions, min(dimensions, count - start))))[
            0
        ].T
        for start in range(0, count, dimensions)
    ]
    return np.concatenate(groups) * math.sqrt(dimensions)
