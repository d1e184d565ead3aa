"""Exact single-linkage grouping that never lists the linked pairs, of which a dense cloud has too many.

Every point carries a label that stands for a group known to be connected. Labels are merged in three steps:

1. within each cell;
2. by scouting, in which a cell's stragglers and a few of its other points visit their nearest cells, which is
   enough to join up dense regions;
3. by visiting every cell in reach, except where that provably can't reveal anything new.

The idea of the last two is from Sutton, Ben-Nun and Barak, "Optimizing Parallel Graph Connectivity
Computation via Subgraph Sampling" (2018).
"""

from collections.abc import Iterator, Sequence
from functools import reduce
from itertools import pairwise
from operator import and_

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    isnotnull,
    lit,
    max_by,
    pmod,
    row_number,
    when,
    xxhash64,
)

from priceloom.operators.cells import (
    POINTS_PER_CELL,
    ancestor_cell,
    chunk_slices,
    partition_into_cells,
    to_matrix,
    widest_axis,
)
from priceloom.operators.components import connected_components
from priceloom.operators.reshape import union_by_name
from priceloom.operators.skew import skew_join
from priceloom.scratch import materialize

# Besides its stragglers, about this many points of a cell go scouting, each to this many cells.
_PROBES_PER_CELL = 32
_PROBED_CELLS = 8

_MIXED_LABEL = -1


def _find_component_roots(
    members: pa.Table, others: pa.Table | pa.RecordBatch, tolerance: float
) -> tuple[np.ndarray, np.ndarray]:
    """The distinct labels of both sides, and for each the least label that links connect it with."""
    labels, slots = np.unique(
        np.append(members["label"], others["label"]), return_inverse=True
    )
    member_slots = slots[: len(members)]
    other_slots = slots[len(members) :]
    member_axes = to_matrix(members["vector"]).T.copy()
    other_axes = to_matrix(others["vector"]).T
    root = np.arange(len(labels))
    for chunk in chunk_slices(len(others), len(members)):
        linked = root[other_slots[chunk], None] != root[member_slots]
        for theirs, ours in zip(other_axes[:, chunk, None], member_axes, strict=True):
            if linked.any():
                linked &= (ours >= theirs - tolerance) & (ours <= theirs + tolerance)
        rows, columns = np.nonzero(linked)
        left = other_slots[chunk][rows]
        right = member_slots[columns]
        while len(left):
            left, right = root[left], root[right]
            np.minimum.at(root, np.maximum(left, right), np.minimum(left, right))
            while (root != root[root]).any():
                root = root[root]
            apart = root[left] != root[right]
            left, right = left[apart], right[apart]
    return labels, labels[root]


def _merge_within_cells(members: DataFrame, tolerance: float) -> DataFrame:
    def relabel(cell: pa.Table) -> pa.Table:
        labels, roots = _find_component_roots(cell, cell, tolerance)
        return cell.drop_columns("label").append_column(
            "label", [roots[np.searchsorted(labels, cell["label"])]]
        )

    return members.groupBy("cell").applyInArrow(relabel, members.schema)


def _build_bounding_boxes(
    members: DataFrame, levels: int, axes: Sequence[int]
) -> list[DataFrame]:
    """For each level of splitting, every `child` of a `cell` with its bounding box and its `prevailing` label.

    A label prevails if it is the most common one in every final cell inside the box.
    """
    corners = {
        f"{end.__name__}_{axis}": (end, axis) for end in (F.min, F.max) for axis in axes
    }
    enclosing = [end(name).alias(name) for name, (end, _) in corners.items()]
    by_label = members.groupBy("cell", "label").agg(
        count("*").alias("size"),
        *(
            end(col("vector")[axis]).alias(name)
            for name, (end, axis) in corners.items()
        ),
    )
    cells = materialize(
        by_label.groupBy("cell").agg(max_by("label", "size").alias("label"), *enclosing)
    )
    prevailing = (
        when(F.min("label") == F.max("label"), F.min("label"))
        .otherwise(_MIXED_LABEL)
        .alias("prevailing")
    )

    def on_level(level: int) -> DataFrame:
        parent = ancestor_cell("cell", level).alias("cell")
        child = ancestor_cell("cell", level + 1).alias("child")
        return materialize(cells.groupBy(parent, child).agg(prevailing, *enclosing))

    return [on_level(level) for level in range(levels)]


def _descend_to_children(
    visitors: DataFrame, boxes: DataFrame, worth_entering: Column
) -> DataFrame:
    """Move each visitor from its `cell` on to those children that are worth entering, and add their boxes."""
    children = skew_join(visitors, boxes, ["cell"], spread_by=["id"]).filter(
        worth_entering
    )
    return children.withColumn("cell", col("child"))


def _start_traversal(members: DataFrame, boxes: Sequence[DataFrame]) -> DataFrame:
    """The members at the top of their tree, with their `home` cell and the label that prevails `at_home`."""
    homes = boxes[-1].select(
        col("child").alias("cell"), col("prevailing").alias("at_home")
    )
    return members.join(homes, "cell").withColumns(
        {"home": col("cell"), "cell": ancestor_cell("cell", 0)}
    )


def _axis_bounds(axes: Sequence[int]) -> list[tuple[Column, Column, Column]]:
    return [
        (col("vector")[axis], col(f"min_{axis}"), col(f"max_{axis}")) for axis in axes
    ]


def _route_sampled_probes(
    members: DataFrame,
    boxes: Sequence[DataFrame],
    axes: Sequence[int],
    points_per_cell: int,
) -> DataFrame:
    is_drawn = pmod(xxhash64("id"), lit(points_per_cell)) < 2 * _PROBES_PER_CELL
    visitors = _start_traversal(members, boxes).filter(
        is_drawn | (col("label") != col("at_home"))
    )
    off_centre = sum(
        F.abs(2 * value - low - high) for value, low, high in _axis_bounds(axes)
    )
    nearest_first = row_number().over(
        Window.partitionBy("id").orderBy("off_centre", "cell")
    )
    for level in boxes:
        entered = _descend_to_children(visitors, level, lit(True))
        ranked = entered.select(
            *visitors.columns, off_centre.alias("off_centre")
        ).withColumn("pick", nearest_first)
        visitors = materialize(
            ranked.filter(col("pick") <= _PROBED_CELLS).select(visitors.columns)
        )
    return visitors


def _route_exhaustive_probes(
    members: DataFrame,
    boxes: Sequence[DataFrame],
    axes: Sequence[int],
    tolerance: float,
) -> DataFrame:
    """A pair goes unchecked only if both points bear the one label that prevails in both their cells."""
    visitors = _start_traversal(members, boxes)
    in_reach = reduce(
        and_,
        (
            value.between(low - tolerance, high + tolerance)
            for value, low, high in _axis_bounds(axes)
        ),
    )
    may_learn = (
        (col("label") != col("at_home")) | (col("label") != col("prevailing"))
    ) & in_reach
    for level in boxes[:-1]:
        visitors = materialize(
            _descend_to_children(visitors, level, may_learn).select(visitors.columns)
        )
    covered_from_there = (col("child") < col("home")) & (
        col("prevailing") != col("at_home")
    )
    return _descend_to_children(
        visitors, boxes[-1], may_learn & ~covered_from_there
    ).select(visitors.columns)


def _merge_across_cells(
    members: DataFrame, visitors: DataFrame, tolerance: float
) -> DataFrame:
    """A task holds one cell's members, and its visitors stream past them one batch at a time."""

    def merges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hosts, hosting = [], None
        for batch in batches:
            cells, visiting = (
                batch[name].to_numpy(zero_copy_only=False)
                for name in ("cell", "visiting")
            )
            changes = (
                np.flatnonzero(
                    (cells[1:] != cells[:-1]) | (visiting[1:] != visiting[:-1])
                )
                + 1
            )
            for start, end in pairwise([0, *changes, len(batch)]):
                if visiting[start]:
                    labels, roots = _find_component_roots(
                        pa.Table.from_batches(hosts), batch[start:end], tolerance
                    )
                    yield pa.record_batch({"label": labels, "root": roots}).filter(
                        labels != roots
                    )
                elif cells[start] == hosting:
                    hosts.append(batch[start:end])
                else:
                    hosts, hosting = [batch[start:end]], cells[start]

    queue = union_by_name([members, visitors.filter("cell != home")]).withColumn(
        "visiting", isnotnull("home")
    )
    by_cell = queue.select(*members.columns, "visiting").repartition("cell")
    in_turn = by_cell.sortWithinPartitions("cell", "visiting", "id")
    roots = connected_components(
        in_turn.mapInArrow(merges, "label BIGINT, root BIGINT")
    )
    merged = skew_join(
        members,
        roots.withColumnRenamed("node", "label"),
        ["label"],
        spread_by=["id"],
        how="left",
    )
    return materialize(
        merged.withColumn("label", coalesce("root", "label")).drop("root")
    )


def cluster_by_distance(
    points: DataFrame, tolerance: float, points_per_cell: int = POINTS_PER_CELL
) -> DataFrame:
    """Give stored rows of non-negative `id`, `key` and `vector` a `group`: the least id that a chain of links leads to.

    Two points are linked if they have the same integer key and differ by at most `tolerance` in every coordinate.
    A key that fits one cell is settled there.
    """
    keyed = points.select("id", "vector", col("key").cast("string").alias("cell"))
    placed, levels = partition_into_cells(keyed, points_per_cell, widest_axis)
    labelled = _merge_within_cells(placed.withColumn("label", col("id")), tolerance)
    if levels:
        labelled = materialize(labelled)
        was_split = col("cell").contains("/")
        members = labelled.filter(was_split)
        axes = range(len(labelled.first().vector))
        scouts = _route_sampled_probes(
            members, _build_bounding_boxes(members, levels, axes), axes, points_per_cell
        )
        members = _merge_across_cells(members, scouts, tolerance)
        sweepers = _route_exhaustive_probes(
            members, _build_bounding_boxes(members, levels, axes), axes, tolerance
        )
        members = _merge_across_cells(members, sweepers, tolerance)
        labelled = union_by_name([labelled.filter(~was_split), members])
    return labelled.select("id", col("label").alias("group"))
