"""Learned vector space partitioning, based on Dong et al., "Learning Space Partitions" (2020).

The k-NN graph of a sample is split into balanced partitions with a small edge cut. A softmax
classifier is then trained to predict the partitions of each sampled vector and its neighbours. This
extends the partitioning to all vectors and routes a query to the partitions likely to hold its neighbours.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from tallyhouse.llm.optimizer import minimise

_GRAPH_NEIGHBOURS = 10
_ROWS_PER_BATCH = 512
_SPECTRAL_STEPS = 60
_REFINING_STEPS = 15
_TRAINING_STEPS = 120


@dataclass(frozen=True)
class PartitionRouter:
    """A linear classifier that routes L2-normalized vectors to partitions."""

    weights: np.ndarray
    bias: np.ndarray

    @property
    def partitions(self) -> int:
        return len(self.bias)

    def ranked(self, vectors: np.ndarray) -> np.ndarray:
        """Return all partition ids for each vector, in descending order of probability."""
        return np.argsort(
            -(normalize_vectors(vectors) @ self.weights + self.bias),
            axis=1,
            kind="stable",
        )


def train_router(
    sample: np.ndarray, n_partitions: int, seed: int = 0
) -> PartitionRouter:
    """Train a router on the deduplicated sample, capping `n_partitions` at the number of distinct vectors."""
    points = np.unique(normalize_vectors(sample).astype(np.float32), axis=0)
    n_partitions = min(n_partitions, len(points))
    if n_partitions < 2:
        return PartitionRouter(np.zeros((sample.shape[1], 1)), np.zeros(1))

    graph = build_knn_graph(points, min(_GRAPH_NEIGHBOURS, len(points) - 1))
    partition_ids = partition_graph(graph, n_partitions, np.random.default_rng(seed))
    neighbourhood_labels = np.column_stack([partition_ids, partition_ids[graph]])
    targets = np.zeros((len(points), n_partitions), np.float32)
    np.add.at(
        targets,
        (np.arange(len(points))[:, None], neighbourhood_labels),
        1 / neighbourhood_labels.shape[1],
    )
    return _fit_classifier(points, targets)


def normalize_vectors(vectors: np.ndarray) -> np.ndarray:
    """L2-normalize vectors, scaling by the largest component first to avoid overflow or underflow when squaring."""
    scaled = vectors / np.abs(vectors).max(
        axis=1, keepdims=True, initial=np.finfo(float).smallest_subnormal
    )
    return scaled / np.maximum(np.linalg.norm(scaled, axis=1, keepdims=True), 1)


def build_knn_graph(points: np.ndarray, k: int) -> np.ndarray:
    """Return the row indices of each unit vector's `k` nearest neighbours, excluding itself."""
    graph = np.empty((len(points), k), np.int64)
    for start in range(0, len(points), _ROWS_PER_BATCH):
        scores = points[start : start + _ROWS_PER_BATCH] @ points.T
        np.fill_diagonal(scores[:, start:], -np.inf)
        graph[start : start + _ROWS_PER_BATCH] = np.argpartition(scores, -k, axis=1)[
            :, -k:
        ]
    return graph


def partition_graph(
    graph: np.ndarray, n_partitions: int, rng: np.random.Generator
) -> np.ndarray:
    """Assign each node a partition id by recursive bisection. Partition sizes differ only by rounding."""
    src = np.repeat(np.arange(len(graph)), graph.shape[1])
    dst = graph.ravel()
    edges = np.stack([np.concatenate([src, dst]), np.concatenate([dst, src])])
    return _partition_recursively(edges, len(graph), n_partitions, rng)


def _partition_recursively(
    edges: np.ndarray, n_nodes: int, n_partitions: int, rng: np.random.Generator
) -> np.ndarray:
    partition_ids = np.zeros(n_nodes, np.int64)
    if n_partitions > 1:
        half = n_partitions // 2
        left_mask = _bisect(edges, n_nodes, n_nodes * half // n_partitions, rng)
        for mask, first_id, count in (
            (left_mask, 0, half),
            (~left_mask, half, n_partitions - half),
        ):
            subgraph_edges = (np.cumsum(mask) - 1)[edges[:, mask[edges].all(axis=0)]]
            partition_ids[mask] = first_id + _partition_recursively(
                subgraph_edges, int(mask.sum()), count, rng
            )
    return partition_ids


def _bisect(
    edges: np.ndarray, n_nodes: int, size: int, rng: np.random.Generator
) -> np.ndarray:
    """Select `size` nodes by spectral bisection, then refine the cut by moving nodes to their neighbours' side."""
    degrees = np.maximum(np.bincount(edges[0], minlength=n_nodes), 1)

    def average_neighbours(values: np.ndarray) -> np.ndarray:
        return np.bincount(edges[0], values[edges[1]], n_nodes) / degrees

    def select_lowest(values: np.ndarray) -> np.ndarray:
        mask = np.zeros(n_nodes, bool)
        mask[np.argsort(values, kind="stable")[:size]] = True
        return mask

    scores = rng.standard_normal(n_nodes)
    for _ in range(_SPECTRAL_STEPS):
        scores = scores + 2 * average_neighbours(scores)
        scores = (scores - scores.mean()) / (scores.std() or 1)
    for _ in range(_REFINING_STEPS):
        scores = scores / 2 + average_neighbours(
            np.where(select_lowest(scores), -1.0, 1.0)
        )
    return select_lowest(scores)


def _fit_classifier(points: np.ndarray, targets: np.ndarray) -> PartitionRouter:
    centroid = points.mean(axis=0)
    scale = np.sqrt(np.square(points - centroid).sum(axis=1).mean()) or 1
    inputs = np.column_stack(
        [(points - centroid) / scale, np.ones(len(points), np.float32)]
    )

    def compute_gradient(weights: np.ndarray) -> np.ndarray:
        logits = inputs @ weights
        exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
        return (
            inputs.T
            @ (exp_logits / exp_logits.sum(axis=1, keepdims=True) - targets)
            / len(points)
            + 1e-6 * weights
        )

    initial_weights = np.zeros((inputs.shape[1], targets.shape[1]), np.float32)
    fitted = minimise(
        compute_gradient, initial_weights, _TRAINING_STEPS, rate=0.2
    ).astype(float)
    weights = fitted[:-1] / scale
    return PartitionRouter(weights, fitted[-1] - centroid @ weights)
