"""Test the generic operators against plain Python references, with hot keys and many partitions."""

import math
import random
from datetime import date, timedelta
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, desc, expr, lit, spark_partition_id, when

from priceloom.operators import cells
from priceloom.operators.cells import (
    between_two_points,
    partition_into_cells,
    widest_axis,
)
from priceloom.operators.components import connected_components
from priceloom.operators.joins import filter_by_keys, flag_missing_keys
from priceloom.operators.linkage import cluster_by_distance
from priceloom.operators.neighbours import find_nearest_neighbours
from priceloom.operators.numbering import add_global_row_number, add_group_row_number
from priceloom.operators.series import as_of_join
from priceloom.operators.skew import skew_join
from priceloom.operators.versions import (
    get_latest_values,
    get_latest_records,
    build_validity_periods,
)
from tests.brute_force import pairwise_distances, label_connected_components
from tests.tables import parse_utc, tuples

pytestmark = pytest.mark.usefixtures("as_if_large")


def max_group_size(df, column):
    return max(size for _, size in df.groupBy(column).count().collect())


def test_latest_records_order_by_time_then_value_and_keep_null_keys(spark):
    rows = [
        ("a", 1, 9.0),
        ("a", 2, None),
        ("a", 2, -1.0),
        ("a", 2, -1.0),
        (None, 1, 1.0),
        (None, 2, None),
    ]
    latest_df = get_latest_records(
        spark.createDataFrame(rows, "k STRING, t INT, v DOUBLE"), ["k"], ["t"]
    )
    assert tuples(latest_df) == [(None, 2, None), ("a", 2, -1.0)]


def test_latest_values_distinguish_adjacent_doubles_and_microseconds(spark):
    rng = random.Random(5)
    timestamps = [
        parse_utc("1969-12-31T23:59:59.999999"),
        parse_utc("1970-01-01"),
        parse_utc("9999-01-01"),
        parse_utc("9999-01-01T00:00:00.000001"),
    ]
    values = [10.0, math.nextafter(10, 11), math.nextafter(500, 0), 500.0]
    records = [
        (rng.randrange(200), rng.choice(timestamps), rng.choice(values))
        for _ in range(600)
    ]
    records = spark.createDataFrame(records, "k INT, t TIMESTAMP, v DOUBLE")
    assert tuples(get_latest_values(records, ["k"], "t", "v", (10, 500))) == tuples(
        get_latest_records(records, ["k"], ["t"])
    )


@pytest.mark.parametrize(
    "hot_rows", [1, 150, 10_000], ids=["all keys hot", "some keys hot", "no key hot"]
)
def test_validity_periods_merge_across_blocks(spark, hot_rows):
    rng = random.Random(1)
    start = parse_utc("2025-01-01")
    timestamps = [start + timedelta(hours=rng.randrange(900)) for _ in range(400)]
    rows = [
        (rng.choice(["a", "a", "b", None]), timestamp, rng.choice([1, 1, 1, 2]))
        for timestamp in timestamps
    ]
    rows += [
        ("steady", start + timedelta(hours=hour), int(hour >= 700))
        for hour in range(800)
    ]
    expected = []
    for key in (None, "a", "b", "steady"):
        values_by_time = dict(
            sorted(
                (timestamp, value)
                for row_key, timestamp, value in rows
                if row_key == key
            )
        )
        period_starts = [
            next(run)
            for _, run in groupby(values_by_time.items(), key=lambda item: item[1])
        ]
        periods = pairwise([*period_starts, (None, None)])
        expected += [
            (key, version, value, valid_from, valid_to)
            for version, ((valid_from, value), (valid_to, _)) in enumerate(periods, 1)
        ]
    periods_df = build_validity_periods(
        spark.createDataFrame(rows, "k STRING, t TIMESTAMP, v INT"),
        ["k"],
        "t",
        "v",
        hot_rows,
    )
    assert [
        tuple(row.values())
        for row in periods_df.orderBy("k", "version").toArrow().to_pylist()
    ] == expected


def test_global_row_number_is_gapless_across_blocks(spark):
    numbered_df = add_global_row_number(
        spark.range(1_000).repartition(5), [desc("id")], "n", start=11
    )
    assert tuples(numbered_df) == [(value, 1_010 - value) for value in range(1_000)]


def test_group_row_number_is_consecutive_when_group_spans_blocks(spark):
    df = spark.range(1_000).withColumn(
        "g", when(col("id") < 700, 5).otherwise(col("id") % 10)
    )
    expected_df = df.withColumn(
        "n", expr("row_number() OVER (PARTITION BY g ORDER BY id DESC)")
    )
    assert tuples(add_group_row_number(df, ["g"], [desc("id")], "n")) == tuples(
        expected_df
    )


@pytest.mark.parametrize("how", ["inner", "left"])
def test_skew_join_matches_plain_join_and_spreads_hot_key_across_partitions(spark, how):
    join_key = when(col("id") < 2_000, 0).when(col("id") < 2_900, col("id") % 20)
    skewed_df = spark.range(3_000).withColumn("k", join_key)
    lookup_df = spark.range(15).selectExpr("id AS k", "-id AS v")
    joined_df = skew_join(skewed_df, lookup_df, ["k"], ["id"], how, rows_per_salt=50)
    assert tuples(joined_df) == tuples(skewed_df.join(lookup_df, "k", how))
    assert (
        max_group_size(joined_df.withColumn("task", spark_partition_id()), "task")
        < 1_000
    )


def test_key_filters_and_flags(spark):
    df, keys_df = (
        spark.createDataFrame(zip(values), "k INT")
        for values in ([1, 2, None], [1, 1, None])
    )
    assert tuples(filter_by_keys(df, keys_df)) == [(None,), (1,)]
    assert tuples(filter_by_keys(df, keys_df, keep=False)) == [(2,)]
    assert tuples(flag_missing_keys(df, keys_df, ["k"], "missing")) == [
        (None, True),
        (1, False),
        (2, True),
    ]


def test_as_of_join_matches_latest_row_on_or_before_date(spark):
    def make_date(day):
        return date(2024, 1, day)

    left_df = spark.createDataFrame(
        [(1, make_date(1)), (1, make_date(2)), (1, make_date(9)), (2, make_date(9))],
        "s INT, d DATE",
    )
    right_df = spark.createDataFrame(
        [(1, make_date(2), 1), (1, make_date(3), None), (1, make_date(10), 3)],
        "s INT, o DATE, v INT",
    )
    assert tuples(as_of_join(left_df, right_df, ["s"], "d", "o")) == [
        (1, make_date(1), None, None),
        (1, make_date(2), make_date(2), 1),
        (1, make_date(9), make_date(3), None),
        (2, make_date(9), None, None),
    ]


def test_connected_components_of_long_shuffled_chain_and_star_graph(spark):
    chain = random.Random(2).sample(range(200), 200)
    edges = [*pairwise(chain), *((999, node) for node in range(500, 600)), (700, 700)]
    components_df = connected_components(
        spark.createDataFrame(edges, "a BIGINT, b BIGINT")
    )
    assert tuples(components_df) == [
        *((node, 0) for node in range(1, 200)),
        *((node, 500) for node in [*range(501, 600), 999]),
    ]


def make_point_cloud(shape: str) -> np.ndarray:
    """Generate integer-valued points, one random walk per row, with outliers. `shape` selects the edge case."""
    rng = np.random.default_rng(3)
    points = np.rint(rng.normal(0, 60, (900, 5)).cumsum(axis=1))
    points[:10, 2] = 90_000
    if shape == "copies":
        points[300:600] = points[300]
    if shape == "chain":
        points[300:600] = rng.permutation(300)[:, None] * 50
    if shape == "dense":
        points[100:] = np.rint(points[100:] / 6) + 400 * rng.integers(0, 2, (800, 1))
    return points[:3] if shape == "tiny" else points


def make_points_df(spark, points):
    return spark.createDataFrame(
        pa.table({"id": range(len(points)), "vector": points.tolist()})
    )


@pytest.mark.parametrize("direction", [widest_axis, between_two_points])
def test_multi_pass_partitioning_bounds_cell_size_for_large_magnitude_duplicates(
    spark, monkeypatch, direction
):
    monkeypatch.setattr(cells, "_TREE_DEPTH", 3)
    points_df = make_points_df(spark, make_point_cloud("copies") + 1e13).withColumn(
        "cell", lit("")
    )
    partitioned_df, num_passes = partition_into_cells(points_df, 8, direction)
    assert num_passes == 3 and max_group_size(partitioned_df, "cell") <= 8
    assert tuples(partitioned_df, "id") == tuples(points_df, "id")


@pytest.mark.parametrize(
    ("shape", "points_per_cell"), [("plain", 200), ("copies", 200), ("tiny", 8)]
)
def test_nearest_neighbours_have_exact_distances_and_high_recall(
    spark, configure, shape, points_per_cell
):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", "23")
    points = make_point_cloud(shape)
    distances = pairwise_distances(points)
    k = min(5, len(points) - 1)
    neighbours_df = find_nearest_neighbours(
        make_points_df(spark, points), 5, points_per_cell
    )
    actual = np.array(tuples(neighbours_df)).reshape(len(points), k, 4)
    ids, ranks, neighbour_ids = (actual[..., column].astype(int) for column in range(3))
    assert (ranks == np.arange(1, k + 1)).all()
    assert all(len(set(row)) == k for row in neighbour_ids)
    np.testing.assert_allclose(actual[..., 3], distances[ids, neighbour_ids], atol=1e-8)
    assert (np.diff(actual[..., 3]) >= 0).all()
    assert (actual[..., 3] <= np.sort(distances)[:, [k - 1]] + 1e-8).mean() >= 0.9


@pytest.mark.parametrize("shape", ["plain", "copies", "chain", "dense", "tiny"])
def test_cluster_by_distance_matches_brute_force_within_each_key(
    spark, configure, monkeypatch, shape
):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", "23")
    monkeypatch.setattr(cells, "_TREE_DEPTH", 3)
    points = make_point_cloud(shape)
    keys = np.minimum(np.arange(len(points)) // 20, 2) - (np.arange(len(points)) < 8)
    keyed_df = make_points_df(spark, points).withColumn(
        "key", lit(keys)[col("id").cast("int")]
    )
    expected = label_connected_components(
        (pairwise_distances(points, np.inf) <= 50) & (keys[:, None] == keys)
    )
    assert tuples(cluster_by_distance(keyed_df, 50, points_per_cell=19)) == list(
        enumerate(expected)
    )
