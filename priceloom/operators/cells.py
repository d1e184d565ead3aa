"""Spatial partitioning for distance joins, with a bounded cell size for any number of points.

An oversized cell is divided by a tree of median splits, which an executor fits on a sample of that cell.
This repeats until every cell is within the limit. Cell names are paths such as '7/40/33', so each name
encodes its ancestors. Sampling affects only the cell boundaries, never which points are kept.
"""

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array_size,
    bit_count,
    col,
    concat_ws,
    count,
    element_at,
    lit,
    pmod,
    sequence,
    struct,
    substring_index,
    xxhash64,
    zip_with,
)
from pyspark.sql.pandas.types import from_arrow_schema

from priceloom.operators.skew import skew_join
from priceloom.scratch import materialize

POINTS_PER_CELL = 2_048

# Each pass splits a cell into at most 2 ** _TREE_DEPTH children, with a target occupancy of _FILL_FACTOR.
_TREE_DEPTH = 6
_FILL_FACTOR = 0.75
_SAMPLES_PER_CHILD = 200

# Limits the memory used by one vectorised comparison.
_PAIRS_PER_CHUNK = 2**18

_SPLIT_TYPE = pa.struct(
    {"direction": pa.list_(pa.float64()), "position": pa.float64(), "id": pa.int64()}
)
_TREE_SCHEMA = pa.schema({"cell": pa.string(), "splits": pa.list_(_SPLIT_TYPE)})

# Chooses a tree node's split direction from its sampled points.
SplitDirectionFn = Callable[[np.ndarray, np.random.Generator], np.ndarray]


def to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a non-empty column of equal-length arrays to a matrix with one row per array."""
    return pc.list_flatten(vectors).to_numpy().reshape(len(vectors), -1)


def chunk_slices(n_rows: int, n_candidates: int) -> Iterator[slice]:
    """Return row slices that are each small enough to compare with all candidates at once."""
    chunk_size = max(1, _PAIRS_PER_CHUNK // n_candidates)
    return (slice(start, start + chunk_size) for start in range(0, n_rows, chunk_size))


def widest_axis(points: np.ndarray, _: np.random.Generator) -> np.ndarray:
    """Return the axis with the largest interquartile range. As in a k-d tree, this gives tight bounding boxes."""
    q1, q3 = np.percentile(points, [25, 75], axis=0)
    return np.eye(points.shape[1])[np.argmax(q3 - q1)]


def between_two_points(points: np.ndarray, chance: np.random.Generator) -> np.ndarray:
    """Return the direction between two random points. It tends to follow the data's spread and varies by tree."""
    point_a, point_b = points[chance.choice(len(points), 2, replace=len(points) < 2)]
    return point_a - point_b


def ancestor_cell(cell: Column | str, level: int) -> Column:
    """Return the cell's ancestor after `level` passes, or the cell itself if it was already a leaf."""
    return substring_index(cell, "/", level + 1)


def _fit_tree(
    sample: pa.Table, points_per_cell: int, direction_fn: SplitDirectionFn, seed: int
) -> pa.Table:
    """Fit one cell's split tree. Node n has children 2n and 2n + 1. Ids break ties, so identical points can be split."""
    sample = sample.sort_by("id")
    rng = np.random.default_rng(seed)
    vectors = to_matrix(sample["vector"])
    ids = sample["id"].to_numpy()
    n_children = min(
        2**_TREE_DEPTH,
        2
        ** math.ceil(
            math.log2(sample["size"][0].as_py() / (_FILL_FACTOR * points_per_cell))
        ),
    )
    rows_by_node = {1: np.arange(len(ids))}
    splits = []
    for node in range(1, n_children):
        rows = rows_by_node.pop(node)
        direction = direction_fn(vectors[rows], rng)
        # Sum in the same order as Spark, so that identical points get exactly the same projection there.
        projections = sum(
            coordinates * weight
            for coordinates, weight in zip(vectors[rows].T, direction, strict=True)
        )
        order = np.argsort(projections, kind="stable")
        half = (len(rows) + 1) // 2
        median_idx = order[half - 1]
        splits.append(
            {
                "direction": direction,
                "position": projections[median_idx],
                "id": ids[rows[median_idx]],
            }
        )
        rows_by_node[2 * node], rows_by_node[2 * node + 1] = (
            rows[order[:half]],
            rows[order[min(half, len(rows) - 1) :]],
        )
    return pa.table({"cell": sample["cell"][:1], "splits": [splits]}, _TREE_SCHEMA)


def _find_leaf() -> Column:
    """Return the leaf of the row's `splits` tree that contains its point, or null if the cell isn't split."""

    def descend(node: Column, _: Column) -> Column:
        split = element_at("splits", node)
        terms = zip_with(
            "vector", split["direction"], lambda coordinate, weight: coordinate * weight
        )
        projection = aggregate(terms, lit(0.0), lambda total, term: total + term)
        return 2 * node + (
            struct(projection, "id") > struct(split["position"], split["id"])
        ).cast("int")

    return aggregate(sequence(lit(1), bit_count(array_size("splits"))), lit(1), descend)


def partition_into_cells(
    points: DataFrame,
    points_per_cell: int,
    direction_fn: SplitDirectionFn,
    seed: int = 0,
) -> tuple[DataFrame, int]:
    """Split cells until none has more than `points_per_cell` points.

    `points` must be materialized, with a unique `id`, a `vector` and a string `cell`. Returns the
    reassigned points and the number of passes, which is logarithmic in the largest cell's size.
    """
    n_passes = 0
    while True:
        cell_sizes = points.groupBy("cell").agg(count("*").alias("size"))
        oversized_cells = materialize(cell_sizes.where(col("size") > points_per_cell))
        if oversized_cells.isEmpty():
            return points, n_passes
        is_sampled = (
            pmod(xxhash64("id", "cell", lit(seed)), "size")
            < _SAMPLES_PER_CHILD * 2**_TREE_DEPTH
        )
        samples = (
            skew_join(points, oversized_cells, ["cell"], spread_by=["id"])
            .where(is_sampled)
            .groupBy("cell")
        )
        trees = samples.applyInArrow(
            lambda sample: _fit_tree(sample, points_per_cell, direction_fn, seed),
            from_arrow_schema(_TREE_SCHEMA),
        )
        with_splits = skew_join(
            points, materialize(trees), ["cell"], spread_by=["id"], how="left"
        )
        points = materialize(
            with_splits.withColumn("cell", concat_ws("/", "cell", _find_leaf())).drop(
                "splits"
            )
        )
        n_passes += 1
