"""Brute-force reference implementations of the library's optimized algorithms."""

import numpy as np


def label_connected_components(adjacency: np.ndarray) -> np.ndarray:
    """Label each node of a symmetric adjacency matrix with the smallest node index in its component."""
    labels = np.full(len(adjacency), -1)
    for start in range(len(adjacency)):
        frontier = [start] if labels[start] < 0 else []
        while len(frontier):
            labels[frontier] = start
            frontier = np.flatnonzero(adjacency[frontier].any(axis=0) & (labels < 0))
    return labels


def pairwise_distances(points: np.ndarray, norm: float = 2) -> np.ndarray:
    """Return the pairwise distance matrix, with infinity on the diagonal."""
    distances = np.linalg.norm(points[:, None] - points, norm, axis=2)
    np.fill_diagonal(distances, np.inf)
    return distances


def segmentation_cost(segments) -> float:
    """Return the total squared error plus a penalty of 1 per segment."""
    return sum(len(segment) * np.var(segment) + 1 for segment in segments)


def min_segmentation_cost(prices: np.ndarray) -> float:
    """Return the minimum `segmentation_cost`, trying every start for the last segment of each prefix."""
    min_costs = [0.0]
    for end in range(1, len(prices) + 1):
        reversed_deltas = prices[:end][::-1] - prices[end - 1]
        squared_errors = np.cumsum(reversed_deltas**2) - np.cumsum(
            reversed_deltas
        ) ** 2 / np.arange(1, end + 1)
        min_costs.append((np.array(min_costs) + squared_errors[::-1]).min() + 1)
    return min_costs[-1]


def hodrick_prescott_trend(values: np.ndarray, smoothing: float) -> np.ndarray:
    """Compute the Hodrick-Prescott trend by solving its dense normal equations."""
    second_diff = np.diff(np.eye(len(values)), 2, axis=0)
    return np.linalg.solve(
        np.eye(len(values)) + smoothing * second_diff.T @ second_diff, values
    )
