"""Approximate nearest neighbours for all points, using a forest of random projection trees.

Each tree partitions the points into cells of bounded size and compares them only within a cell, so its cost
is linear. Neighbours separated by one tree are likely to share a cell in another. Trees are added until
the recall, measured against brute force on a sample of the points, reaches the target.
"""

from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, lit, row_number, xxhash64

from priceloom.operators.cells import (
    POINTS_PER_CELL,
    between_two_points,
    chunk_slices,
    partition_into_cells,
    to_matrix,
)
from priceloom.operators.reshape import union_by_name
from priceloom.scratch import materialize

# Number of points sampled to measure recall.
RECALL_SAMPLE = 500

# Distances within this tolerance are treated as equal.
_DISTANCE_TOLERANCE = 1e-9

_CANDIDATE_SCHEMA = "id BIGINT, peer_id BIGINT, distance DOUBLE"


def _find_k_nearest(members: pa.Table, queries: pa.Table, k: int) -> pa.Table:
    """Return each query point's `k` nearest members, excluding itself, with exact distances."""
    members = members.sort_by("id")
    ids = members["id"].to_numpy()
    query_ids = queries["id"].to_numpy()[:, None]
    candidates = to_matrix(members["vector"])
    centre = np.median(candidates, axis=0)
    candidates = candidates - centre
    query_vectors = to_matrix(queries["vector"]) - centre
    k = min(k, len(ids))
    squared_norms = (candidates**2).sum(axis=1)
    nearest_idx = np.empty((len(query_vectors), k), np.int64)
    for chunk in chunk_slices(len(query_vectors), len(ids)):
        scores = squared_norms - 2 * query_vectors[chunk] @ candidates.T
        scores[query_ids[chunk] == ids] = np.inf
        nearest_idx[chunk] = np.argpartition(scores, k - 1, axis=1)[:, :k]
    distances = np.linalg.norm(query_vectors[:, None] - candidates[nearest_idx], axis=2)
    pairs = pa.table(
        {
            "id": query_ids.repeat(k),
            "peer_id": ids[nearest_idx].ravel(),
            "distance": distances.ravel(),
        }
    )
    return pairs.filter((ids[nearest_idx] != query_ids).ravel())


def _select_top_k(candidates: DataFrame, k: int) -> DataFrame:
    pairs = (
        candidates.repartition("id")
        .groupBy("id", "peer_id")
        .agg(F.min("distance").alias("distance"))
    )
    position = row_number().over(
        Window.partitionBy("id").orderBy("distance", "peer_id")
    )
    return pairs.select("id", position.alias("position"), "peer_id", "distance").filter(
        col("position") <= k
    )


def _sample_exact_kth_distances(points: DataFrame, k: int) -> DataFrame:
    """Compute `reach`, the distance to the true k-th nearest neighbour, for `RECALL_SAMPLE` sampled points."""
    sample = points.orderBy(xxhash64("id")).limit(RECALL_SAMPLE).toArrow()

    def search_brute_force(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from _find_k_nearest(pa.table(batch), sample, k).to_batches()

    nearest = _select_top_k(points.mapInArrow(search_brute_force, _CANDIDATE_SCHEMA), k)
    return broadcast(
        materialize(nearest.groupBy("id").agg(F.max("distance").alias("reach")))
    )


def find_nearest_neighbours(
    points: DataFrame,
    k: int,
    points_per_cell: int = POINTS_PER_CELL,
    target_recall: float = 0.95,
) -> DataFrame:
    """Return each point's `k` approximate nearest neighbours as `id`, `position`, `peer_id` and exact `distance`.

    `points` must be materialized, with `id` and `vector` columns. The fraction of neighbours no farther
    than the point's true k-th nearest is approximately `target_recall` or higher.
    """
    n_points, previous_results = points.count(), []
    n_neighbours = min(k, n_points - 1)
    ground_truth = _sample_exact_kth_distances(points, k)
    for tree_idx in count():
        partitioned, _ = partition_into_cells(
            points.withColumn("cell", lit("")),
            points_per_cell,
            between_two_points,
            tree_idx,
        )
        candidates = partitioned.groupBy("cell").applyInArrow(
            lambda cell: _find_k_nearest(cell, cell, k), _CANDIDATE_SCHEMA
        )
        top_k = materialize(
            _select_top_k(union_by_name([candidates, *previous_results]), k)
        )
        hits = (
            top_k.join(ground_truth, "id")
            .filter(col("distance") <= col("reach") + _DISTANCE_TOLERANCE)
            .count()
        )
        if (
            hits >= target_recall * n_neighbours * min(n_points, RECALL_SAMPLE)
            and top_k.count() == n_neighbours * n_points
        ):
            return top_k
        previous_results = [top_k]
