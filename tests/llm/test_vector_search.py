"""Tests for learned-partition vector search against a brute-force baseline."""

import math
from collections import defaultdict

import numpy as np
import pytest

from priceloom.llm import queries, vector_search
from priceloom.llm.graph_partition import partition_graph, build_knn_graph
from priceloom.llm.vector_search import build_index, recall_by_probes, search
from tests.llm.helpers import make_df, read_sample_rows, with_clashing_columns

VECTOR_SCHEMA = "vec_id LONG, embedding ARRAY<FLOAT>"


def collect_search_results(results_df):
    results = defaultdict(list)
    for query_id, rank, neighbor_id, score in sorted(results_df.collect()):
        results[query_id].append((neighbor_id, score))
        assert rank == len(results[query_id])
    return results


def check_and_compute_recall(results, matrix, k=20):
    """Check the scores and ordering of each query's neighbors, and return the mean recall@k."""
    matrix, recalls = matrix.astype(float), []
    assert list(results) == list(range(0, len(matrix), 20))
    for query_id, neighbors in results.items():
        scores = (matrix * matrix[query_id]).sum(axis=1)
        ids = [neighbor_id for neighbor_id, _ in neighbors]
        assert len(set(ids) - {query_id}) == k and neighbors == sorted(
            neighbors, key=lambda pair: (-pair[1], pair[0])
        )
        assert [score for _, score in neighbors] == pytest.approx(
            scores[ids], abs=1e-12
        )
        recalls.append(
            len(
                set(ids)
                & set(
                    [i for i in np.argsort(-scores, kind="stable") if i != query_id][:k]
                )
            )
            / k
        )
    return np.mean(recalls)


def make_clustered_vectors(count, dimensions=16):
    rng = np.random.default_rng(6)
    centroids = rng.normal(size=(40, dimensions))
    return (
        centroids[rng.integers(40, size=count)]
        + 0.3 * rng.normal(size=(count, dimensions))
    ).astype(np.float32)


def test_partitions_are_balanced_with_low_edge_cut():
    points = make_clustered_vectors(2000)
    points /= np.linalg.norm(points, axis=1, keepdims=True)
    graph = build_knn_graph(points, 10)
    partition_ids = partition_graph(points, graph, 10)
    assert (
        np.bincount(partition_ids).max() <= 221
        and (partition_ids[graph] == partition_ids[:, None]).mean() > 0.9
    )


def test_duplicate_vectors_are_split_into_blocks_and_ties_break_by_lowest_id(
    spark, monkeypatch
):
    monkeypatch.setattr(vector_search, "BLOCK_ROWS", 40)
    matrix = make_clustered_vectors(3000)
    matrix[::3] = 2 * matrix[0]
    vectors = make_df(spark, enumerate(matrix.tolist()), VECTOR_SCHEMA)
    index = build_index(vectors, sample_size=1500)
    assert index.sizes.sum() == len(matrix)
    results = collect_search_results(
        search(index, vectors.filter("vec_id % 20 = 0"), calibration_queries=75)
    )
    assert check_and_compute_recall(results, matrix) >= 0.9
    assert [neighbor_id for neighbor_id, _ in results[0]] == list(range(3, 63, 3))
    recall_curve = recall_by_probes(
        index, index.rows.filter("id % 20 = 0").toArrow(), 20
    )
    assert recall_curve[len(index.sizes) // 4] >= 0.9 and recall_curve[-1] == 1


def test_excludes_invalid_vectors_and_returns_all_candidates_when_fewer_than_k(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
        [-math.inf, 1.0],
    ]
    rows = [
        (0, [1.0, 2.0]),
        (1, [3.0, 0.0]),
        (1, [3.0, 0.0]),
        (2, [3.0]),
        (3, [-1.0, 0.0, 5.0]),
        (None, [1.0, 1.0]),
    ]
    vectors = with_clashing_columns(
        make_df(spark, rows + list(enumerate(invalid_vectors, 10)), VECTOR_SCHEMA)
    )
    results = collect_search_results(search(build_index(vectors), vectors))
    assert list(results) == [0, 1, 2, 3] and results[0] == [
        (1, 3.0),
        (2, 3.0),
        (3, -1.0),
    ]


def test_empty_index_returns_no_results(spark):
    assert search(
        build_index(make_df(spark, [], VECTOR_SCHEMA)),
        make_df(spark, [(0, [1.0, 2.0])], VECTOR_SCHEMA),
    ).isEmpty()


def test_recall_on_sample_embeddings(spark, medium_dir):
    rows = sorted(
        read_sample_rows(medium_dir, "embeddings"), key=lambda row: row["vec_id"]
    )
    matrix = np.array([row["embedding"] for row in rows])
    assert (
        check_and_compute_recall(
            collect_search_results(queries.nearest_embeddings(spark, medium_dir)),
            matrix,
        )
        >= 0.9
    )
