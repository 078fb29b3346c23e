"""Cluster documents by vocabulary and total weight, so that a search can prune whole groups.

The grouping affects only how much a search can skip, never its results.
"""

import numpy as np

from tidemark.llm.bm25 import WeightedTerms

_GROUPS_PER_CLUSTER = 6
_SKETCH_BITS = 7
_SKETCH_BATCH_SIZE = 512
_ITERATIONS = 8
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)


def cluster_documents(documents: WeightedTerms, num_groups: int) -> list[np.ndarray]:
    """Return up to ``num_groups`` groups of sorted document indices, by descending max weight."""
    total_weights = np.add.reduceat(documents.weights, documents.offsets[:-1])
    num_groups = min(num_groups, len(total_weights))
    labels = _k_means(
        _compute_sketches(documents), max(num_groups // _GROUPS_PER_CLUSTER, 1)
    )
    weight_order = np.argsort(total_weights, kind="stable")
    clusters = [
        weight_order[labels[weight_order] == label] for label in np.unique(labels)
    ]
    cluster_sizes = np.array([len(cluster) for cluster in clusters])
    split_counts = np.ones(len(clusters), int)
    for _ in range(num_groups - len(clusters)):
        split_counts[np.argmax(cluster_sizes / split_counts)] += 1
    groups = [
        np.sort(group)
        for split in map(np.array_split, clusters, split_counts)
        for group in split
    ]
    return sorted(groups, key=lambda group: -total_weights[group].max())


def _compute_sketches(documents: WeightedTerms) -> np.ndarray:
    """Project each document's weights to a short unit vector using signed feature hashing."""
    sketches = np.zeros((len(documents.offsets) - 1, 1 << _SKETCH_BITS), np.float32)
    for start in range(0, len(sketches), _SKETCH_BATCH_SIZE):
        batch = sketches[start : start + _SKETCH_BATCH_SIZE]
        offsets = documents.offsets[start : start + len(batch) + 1]
        entries = slice(offsets[0], offsets[-1])
        flat_indices = np.repeat(
            np.arange(len(batch)) * (2 << _SKETCH_BITS), np.diff(offsets)
        )
        flat_indices += (
            documents.terms[entries].astype(np.uint32) * _HASH_MULTIPLIER
            >> 31 - _SKETCH_BITS
        )
        bucket_sums = np.bincount(
            flat_indices, documents.weights[entries], 2 * batch.size
        )
        batch[:] = (bucket_sums[::2] - bucket_sums[1::2]).reshape(batch.shape)
        batch[:] = _l2_normalise(batch)
    return sketches


def _k_means(points: np.ndarray, num_clusters: int) -> np.ndarray:
    """Return each point's cluster label, using k-means with cosine similarity."""
    centroids = points[
        np.random.default_rng(0).choice(len(points), num_clusters, replace=False)
    ]
    for _ in range(_ITERATIONS):
        labels = (points @ centroids.T).argmax(axis=1)
        membership = (labels == np.arange(num_clusters)[:, None]).astype(np.float32)
        centroids = _l2_normalise(membership @ points)
    return labels


def _l2_normalise(vectors: np.ndarray) -> np.ndarray:
    norms = np.linalg.norm(vectors, axis=1, keepdims=True)
    return vectors / np.where(norms > 0, norms, 1)
