"""Balanced partitioning of the k-nearest-neighbour graph of a sample of unit vectors."""

import math

import numpy as np

MAX_IMBALANCE = 0.1
_PROPAGATION_ITERATIONS = 12
_ROWS_PER_BATCH = 256


def build_knn_graph(points: np.ndarray, degree: int) -> np.ndarray:
    """Return, for each point, the row indices of its `degree` nearest neighbours and of the point itself."""
    n_neighbours = min(degree + 1, len(points))
    graph = np.empty((len(points), n_neighbours), np.intp)
    for start in range(0, len(points), _ROWS_PER_BATCH):
        batch = slice(start, start + _ROWS_PER_BATCH)
        graph[batch] = np.argpartition(points[batch] @ points.T, -n_neighbours, axis=1)[
            :, -n_neighbours:
        ]
    return graph


def neighbour_fractions(
    graph: np.ndarray, assignments: np.ndarray, n_partitions: int
) -> np.ndarray:
    """Return the fraction of each point's neighbours in each partition."""
    fractions = np.zeros((len(graph), n_partitions), np.float32)
    np.add.at(
        fractions,
        (np.arange(len(graph))[:, None], assignments[graph]),
        1 / graph.shape[1],
    )
    return fractions


def partition_graph(
    points: np.ndarray, graph: np.ndarray, n_partitions: int, seed: int = 0
) -> np.ndarray:
    """Assign points to partitions with a small edge cut and sizes at most `MAX_IMBALANCE` above the mean.

    Uses size-constrained label propagation from random seed points. In each iteration, a point prefers the
    partition containing most of its neighbours, with centroid similarity breaking near-ties.
    """
    capacity = math.ceil((1 + MAX_IMBALANCE) * len(points) / n_partitions)
    seed_indices = np.random.default_rng(seed).choice(
        len(points), n_partitions, replace=False
    )
    assignments = _assign_partitions(points @ points[seed_indices].T, capacity)
    for _ in range(_PROPAGATION_ITERATIONS):
        centroids = np.zeros((n_partitions, points.shape[1]), np.float32)
        np.add.at(centroids, assignments, points)
        centroids /= np.maximum(np.linalg.norm(centroids, axis=1, keepdims=True), 1e-9)
        assignments = _assign_partitions(
            neighbour_fractions(graph, assignments, n_partitions)
            + points @ centroids.T,
            capacity,
        )
    return assignments


def _assign_partitions(affinity: np.ndarray, capacity: int) -> np.ndarray:
    """Greedily assign each point to its best partition with spare capacity, prioritizing points by affinity."""
    assignments = np.full(len(affinity), -1)
    remaining_capacity = np.full(affinity.shape[1], capacity)
    while len(unassigned := np.flatnonzero(assignments < 0)):
        affinity[:, remaining_capacity == 0] = -np.inf
        preferred = affinity[unassigned].argmax(axis=1)
        order = np.lexsort((-affinity[unassigned, preferred], preferred))
        unassigned = unassigned[order]
        preferred = preferred[order]
        within_capacity = (
            np.arange(len(preferred)) - np.searchsorted(preferred, preferred)
            < remaining_capacity[preferred]
        )
        assignments[unassigned[within_capacity]] = preferred[within_capacity]
        remaining_capacity -= np.bincount(
            preferred[within_capacity], minlength=len(remaining_capacity)
        )
    return assignments
