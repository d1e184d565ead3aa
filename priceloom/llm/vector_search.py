"""Approximate maximum inner product search using learned partitions.

See Dong, Indyk, Razenshteyn and Wagner, "Learning Space Partitions for Nearest Neighbor Search" (2020).
The k-NN graph of a bounded sample is split into balanced partitions, and a small MLP is trained to predict
which partitions contain a vector's neighbours. The model then assigns every row to one partition and routes
each query to its most probable partitions, whose rows are ranked exactly. The number of partitions probed
per query is calibrated by measuring recall against brute-force search.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    desc,
    exists,
    explode,
    forall,
    lit,
    pmod,
    row_number,
    sequence,
    xxhash64,
)

from priceloom.llm.graph_partition import (
    partition_graph,
    build_knn_graph,
    neighbour_fractions,
)
from priceloom.llm.learning import MLPClassifier, fit_mlp
from priceloom.llm.words import expand_ranges
from priceloom.scratch import materialize

# Maximum number of rows, and of queries, that one task compares at a time.
BLOCK_ROWS = 8192

_GRAPH_DEGREE = 15
_SAMPLES_PER_PARTITION = 32
_QUERIES_PER_BATCH = 256
_MATCH_SCHEMA = "query_id LONG, id LONG, score DOUBLE, part INT"


@dataclass(frozen=True)
class PartitionRouter:
    """Classifier that ranks partitions for vectors of length `dimensions`."""

    network: MLPClassifier
    dimensions: int

    def logits(self, vectors: pa.Array) -> np.ndarray:
        """Return each vector's unnormalized log-probabilities over the partitions."""
        return self.network.logits(
            _normalize_rows(_to_padded_matrix(vectors, self.dimensions))
            * math.sqrt(self.dimensions)
        )


@dataclass(frozen=True)
class VectorIndex:
    """The indexed `rows` as (id, vector, part), the router that assigned them, and the row count per partition."""

    rows: DataFrame
    router: PartitionRouter
    sizes: np.ndarray


def _usable(rows: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    vector = col("vector")
    is_finite = forall(
        vector, lambda value: value.isNotNull() & (F.abs(value) < math.inf)
    )
    projected_df = rows.select(
        col(id_col).cast("long").alias("id"), col(vector_col).alias("vector")
    )
    valid_df = projected_df.filter(
        col("id").isNotNull() & is_finite & exists(vector, lambda value: value != 0)
    )
    return materialize(valid_df.groupBy("id").agg(F.max(vector).alias("vector")))


def _sample_by_hash(rows: DataFrame, size: int) -> pa.Table:
    """Return the `size` rows with the smallest id hashes. A pre-filter stops tasks from sending far more than that."""
    hash_fraction = pmod(xxhash64("id"), lit(2**53)) / 2**53
    return (
        rows.filter(hash_fraction * rows.count() < 2 * size + 50)
        .orderBy(hash_fraction, "id")
        .limit(size)
        .toArrow()
    )


def _to_padded_matrix(
    vectors: pa.Array | pa.ChunkedArray, dimensions: int
) -> np.ndarray:
    """Convert vectors to a float64 matrix, zero-padding or truncating each row to `dimensions`."""
    lengths = pc.list_value_length(vectors).to_numpy()
    values = pc.list_flatten(vectors).to_numpy().astype(float)
    if (lengths == dimensions).all():
        return values.reshape(-1, dimensions)
    row_idx, col_idx = expand_ranges(np.zeros_like(lengths), lengths)
    in_bounds = col_idx < dimensions
    matrix = np.zeros((len(lengths), dimensions))
    matrix[row_idx[in_bounds], col_idx[in_bounds]] = values[in_bounds]
    return matrix


def _normalize_rows(matrix: np.ndarray) -> np.ndarray:
    scaled = matrix / np.maximum(
        np.abs(matrix).max(axis=1, keepdims=True), np.finfo(float).tiny
    )
    return (
        scaled / np.maximum(np.linalg.norm(scaled, axis=1, keepdims=True), 1)
    ).astype(np.float32)


def _partition_sizes(rows: DataFrame, n_partitions: int) -> np.ndarray:
    sizes = dict(rows.groupBy("part").count().collect())
    return np.array(
        [sizes.get(partition_id, 0) for partition_id in range(n_partitions)]
    )


def build_index(
    vectors: DataFrame,
    sample_size: int = 16_384,
    seed: int = 0,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> VectorIndex:
    """Index all valid rows, learning the partitions from at most `sample_size` of them.

    Rows are dropped if the id is null, or if the vector is null, empty, all zeros or has a null or non-finite
    component. Rows are deduplicated by id, keeping the greatest vector. Shorter vectors are zero-padded.
    """
    valid_df = _usable(vectors, id_col, vector_col)
    n_rows, dimensions = valid_df.agg(
        F.count("*"), coalesce(F.max(F.size("vector")), lit(1))
    ).first()
    points = np.unique(
        _normalize_rows(
            _to_padded_matrix(
                _sample_by_hash(valid_df, sample_size)["vector"], dimensions
            )
        ),
        axis=0,
    )
    n_partitions = max(
        1, min(math.isqrt(n_rows) // 2, len(points) // _SAMPLES_PER_PARTITION)
    )
    targets = np.ones((len(points), 1))
    if n_partitions > 1:
        graph = build_knn_graph(points, _GRAPH_DEGREE)
        targets = neighbour_fractions(
            graph, partition_graph(points, graph, n_partitions, seed), n_partitions
        )
    network = fit_mlp(
        points * math.sqrt(dimensions),
        targets,
        hidden_units=192,
        steps=800,
        decay=3e-4,
        seed=seed,
    )
    router = PartitionRouter(network, dimensions)

    @arrow_udf("int")
    def predict_partition(batch: pa.Array) -> pa.Array:
        return pa.array(router.logits(batch).argmax(axis=1), pa.int32())

    assigned_df = materialize(valid_df.withColumn("part", predict_partition("vector")))
    return VectorIndex(assigned_df, router, _partition_sizes(assigned_df, n_partitions))


def _rank_in_group(groups: np.ndarray) -> np.ndarray:
    return np.arange(len(groups)) - np.searchsorted(groups, groups)


def _top_k_in_block(
    queries: pa.Table, rows: pa.Table, k: int, dimensions: int
) -> pa.Table:
    """Return each query's top `k` matches within a block of rows.

    Candidates are selected with a matrix product. Its rounding error depends on a row's position in the
    block, so the final scores are recomputed by summing in component order.
    """
    ids, vectors = rows["id"].to_numpy(), _to_padded_matrix(rows["vector"], dimensions)
    # Among duplicate vectors, only the k + 1 smallest ids can appear in any query's results.
    duplicate_groups = np.unique(
        vectors.view(f"V{8 * dimensions}").ravel(), return_inverse=True
    )[1]
    order = np.lexsort((ids, duplicate_groups))
    eligible = order[_rank_in_group(duplicate_groups[order]) <= k]
    ids, vectors, partition_ids = (
        ids[eligible],
        vectors[eligible],
        rows["part"].to_numpy()[eligible],
    )
    query_ids = queries["id"].to_numpy()
    query_vectors = _to_padded_matrix(queries["vector"], dimensions)

    matches = [(np.empty(0, np.intp), np.empty(0, np.intp), np.empty(0))]
    for start in range(0, len(query_ids) if len(ids) else 0, _QUERIES_PER_BATCH):
        query_batch = query_vectors[start : start + _QUERIES_PER_BATCH]
        approx_scores = query_batch @ vectors.T
        n_candidates = min(k + 1, len(ids))
        error_bound = (
            4
            * dimensions
            * np.finfo(float).eps
            * (np.abs(query_batch) @ np.abs(vectors).max(axis=0))
        )
        query_idx, row_idx = np.nonzero(
            approx_scores
            >= (
                np.partition(approx_scores, -n_candidates, axis=1)[:, -n_candidates]
                - error_bound
            )[:, None]
        )
        not_self_match = query_ids[start + query_idx] != ids[row_idx]
        query_idx, row_idx = query_idx[not_self_match], row_idx[not_self_match]
        scores = sum(
            query_batch[query_idx, i] * vectors[row_idx, i] for i in range(dimensions)
        )
        order = np.lexsort((ids[row_idx], -scores, query_idx))
        top_k = order[_rank_in_group(query_idx[order]) < k]
        matches.append((start + query_idx[top_k], row_idx[top_k], scores[top_k]))
    query_idx, row_idx, scores = map(np.concatenate, zip(*matches, strict=True))
    return pa.table(
        {
            "query_id": query_ids[query_idx],
            "id": ids[row_idx],
            "score": scores,
            "part": partition_ids[row_idx],
        }
    )


def _top_k_per_query(matches_df: DataFrame, k: int) -> DataFrame:
    rank_window = Window.partitionBy("query_id").orderBy(desc("score"), "id")
    return matches_df.withColumn("rank", row_number().over(rank_window)).filter(
        col("rank") <= k
    )


def recall_by_probes(index: VectorIndex, queries: pa.Table, k: int) -> np.ndarray:
    """Return recall@`k` against brute-force search for (id, vector) queries probing 1, 2, ... partitions."""
    dimensions = index.router.dimensions

    def brute_force_search(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from _top_k_in_block(
                queries, pa.table(batch), k, dimensions
            ).to_batches()

    ground_truth = _top_k_per_query(
        index.rows.mapInArrow(brute_force_search, _MATCH_SCHEMA), k
    ).toArrow()
    if not ground_truth.num_rows:
        return np.ones(len(index.sizes))
    partition_ranks = np.argsort(
        np.argsort(-index.router.logits(queries["vector"]), axis=1), axis=1
    )
    probe_ranks = partition_ranks[
        pc.index_in(ground_truth["query_id"], queries["id"]).to_numpy(),
        ground_truth["part"].to_numpy(),
    ]
    return np.cumsum(np.bincount(probe_ranks, minlength=len(index.sizes))) / len(
        probe_ranks
    )


def _select_probe_partitions(index: VectorIndex, n_probes: int, k: int) -> Column:
    """Select each query's top `n_probes` partitions, adding more until they hold `k` rows besides a self-match."""
    router, sizes = index.router, index.sizes

    @arrow_udf("array<int>")
    def route_queries(batch: pa.Array) -> pa.Array:
        ranked_partitions = np.argsort(-router.logits(batch), axis=1).astype(np.int32)
        probe_counts = np.maximum(
            n_probes, (np.cumsum(sizes[ranked_partitions], axis=1) <= k).sum(axis=1) + 1
        )
        return pa.array(
            [
                partitions[:count]
                for partitions, count in zip(
                    ranked_partitions, probe_counts, strict=True
                )
            ],
            pa.list_(pa.int32()),
        )

    return route_queries("vector")


def _replicate_across_blocks(
    rows: DataFrame,
    salt_col: str,
    replica_col: str,
    block_counts: dict[str, np.ndarray],
) -> DataFrame:
    """Hash each row into one `salt_col` block of its partition and replicate it across all `replica_col` blocks."""
    n_blocks = {
        block_col: lit(np.ceil(counts).astype(np.int64))[col("part")]
        for block_col, counts in block_counts.items()
    }
    salted_df = rows.filter(n_blocks[replica_col] > 0).withColumn(
        salt_col, pmod(xxhash64("id"), n_blocks[salt_col])
    )
    return salted_df.withColumn(
        replica_col, explode(sequence(lit(0), n_blocks[replica_col] - 1))
    )


def search(
    index: VectorIndex,
    queries: DataFrame,
    k: int = 20,
    recall: float = 0.96,
    calibration_queries: int = 400,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> DataFrame:
    """Return each query's `k` approximate nearest neighbours as query_id, rank, `id_col` and the exact score.

    The number of partitions probed is calibrated to reach `recall` on a sample of `calibration_queries` queries.
    Rows with the query's own id are excluded, and ties are broken by the smaller id. If there are fewer than
    `k` candidates in total, all are returned. Queries are validated the same way as indexed rows.
    Skewed partitions with too many rows or queries are split into blocks.
    """
    valid_queries_df = _usable(queries, id_col, vector_col)
    n_probes = (
        int(
            np.searchsorted(
                recall_by_probes(
                    index, _sample_by_hash(valid_queries_df, calibration_queries), k
                ),
                recall,
            )
        )
        + 1
    )
    routed_df = materialize(
        valid_queries_df.withColumn(
            "parts", _select_probe_partitions(index, n_probes, k)
        )
    )
    probes_df = routed_df.select("id", "vector", explode("parts").alias("part"))
    block_counts = {
        "row_block": index.sizes / np.clip(2 * index.sizes.mean(), 1, BLOCK_ROWS),
        "query_block": _partition_sizes(probes_df, len(index.sizes)) / BLOCK_ROWS,
    }
    grouped_queries = _replicate_across_blocks(
        probes_df, "query_block", "row_block", block_counts
    ).groupBy("part", *block_counts)
    grouped_rows = _replicate_across_blocks(
        index.rows, "row_block", "query_block", block_counts
    ).groupBy("part", *block_counts)
    dimensions = index.router.dimensions
    matches_df = grouped_queries.cogroup(grouped_rows).applyInArrow(
        lambda query_block, row_block: _top_k_in_block(
            query_block, row_block, k, dimensions
        ),
        _MATCH_SCHEMA,
    )
    return _top_k_per_query(matches_df, k).select(
        "query_id", "rank", col("id").alias(id_col), "score"
    )
