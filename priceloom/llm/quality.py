"""Quality classifier: a calibrated two-layer MLP over random-indexing word vectors pooled per document.

In random indexing (Kanerva et al., 2000) every word has a fixed sparse random signature, and its vector
is the sum of its neighbours' signatures across the corpus. A fraction of its own signature is added so that
tokens with the same contexts, such as 'the' and a '|' separator, get similar but distinct vectors. Words are
hashed into a fixed number of buckets, so the vectors have a constant size and can be serialized with each task.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from string import punctuation

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, xxhash64

from priceloom.llm.learning import MLPClassifier, fit_logistic, fit_mlp, sigmoid
from priceloom.llm.words import (
    WHITESPACE,
    TokenizedBatch,
    build_byte_classes,
    splitmix64_mix,
    split_words,
)

NUM_HASH_BUCKETS = 2**14
EMBEDDING_DIM = 64

# Treat runs of punctuation as tokens too, since markup and noise are strong quality signals.
_BYTE_CLASSES = build_byte_classes(WHITESPACE, punctuation.encode())

# The non-zero entries of a signature, and the weight of a word's own signature in its vector.
_SIGNS = (1, -1, 1, -1)
_SELF_WEIGHT = 0.35

# The mean word vector plus three token statistics.
_POOLED_SIZE = EMBEDDING_DIM + 3

_CALIBRATION_FOLDS = 5


@dataclass(frozen=True)
class QualityModel:
    """A fitted quality classifier: word vectors, feature scaling parameters, MLP and calibration temperature."""

    word_vectors: np.ndarray
    centre: np.ndarray
    spread: np.ndarray
    network: MLPClassifier
    temperature: float


def _hash_to_buckets(tokens: TokenizedBatch) -> np.ndarray:
    return (tokens.hashes() % NUM_HASH_BUCKETS).astype(np.intp)


def _build_signatures() -> np.ndarray:
    """Return the indices of `_SIGNS` in each bucket's three signatures: left neighbour, right neighbour and self."""
    entries = np.arange(3 * len(_SIGNS) * NUM_HASH_BUCKETS, dtype=np.uint64)
    return (
        (splitmix64_mix(entries) % EMBEDDING_DIM)
        .astype(np.uint8)
        .reshape(3, len(_SIGNS), NUM_HASH_BUCKETS)
    )


def _sum_signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sum the neighbour signatures for each hash bucket seen in a partition."""
    left_signature, right_signature, _ = _build_signatures()
    sums = np.zeros((NUM_HASH_BUCKETS, EMBEDDING_DIM), np.int64)
    for batch in batches:
        for tokens in split_words(batch[0], _BYTE_CLASSES, lower=False):
            docs = tokens.per_text(_hash_to_buckets(tokens))
            left = np.concatenate([doc[:-1] for doc in docs])
            right = np.concatenate([doc[1:] for doc in docs])
            for targets, neighbours, signature in (
                (right, left, left_signature),
                (left, right, right_signature),
            ):
                row_offsets = targets * EMBEDDING_DIM
                for sign, dimensions in zip(_SIGNS, signature, strict=True):
                    np.add.at(
                        sums.reshape(-1), row_offsets + dimensions[neighbours], sign
                    )
    nonzero_buckets = np.flatnonzero(sums.any(axis=1))
    yield pa.record_batch(
        {
            "slot": nonzero_buckets,
            "sums": pa.array(list(sums[nonzero_buckets]), pa.list_(pa.int64())),
        }
    )


def fit_word_vectors(docs: DataFrame, text_col: str = "text") -> np.ndarray:
    """Fit one vector per hash bucket on unlabelled text. A bucket with no neighbours gets only its own signature."""
    partial_sums = docs.select(text_col).mapInArrow(
        _sum_signatures, "slot LONG, sums ARRAY<LONG>"
    )
    totals = (
        partial_sums.groupBy("slot")
        .agg(*(F.sum(col("sums")[i]) for i in range(EMBEDDING_DIM)))
        .toArrow()
    )
    buckets, *dimension_sums = (column.to_numpy() for column in totals.columns)
    vectors = np.zeros((NUM_HASH_BUCKETS, EMBEDDING_DIM))
    vectors[buckets] = np.column_stack(dimension_sums)
    vectors /= np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1)
    for sign, self_dimensions in zip(_SIGNS, _build_signatures()[-1], strict=True):
        vectors[np.arange(NUM_HASH_BUCKETS), self_dimensions] += sign * _SELF_WEIGHT
    return vectors.astype(np.float32)


def pool_word_vectors(texts: pa.Array, word_vectors: np.ndarray) -> np.ndarray:
    """Return each text's mean word vector, log token count, distinct-token ratio and consecutive-repeat ratio."""
    pooled = np.zeros((len(texts), _POOLED_SIZE), np.float32)
    batches = split_words(texts, _BYTE_CLASSES, lower=False)
    for row, buckets in zip(
        pooled,
        (
            doc
            for tokens in batches
            for doc in tokens.per_text(_hash_to_buckets(tokens))
        ),
        strict=True,
    ):
        if len(buckets):
            distinct, counts = np.unique(buckets.astype(np.int32), return_counts=True)
            row[:EMBEDDING_DIM] = (
                counts.astype(np.float32) @ word_vectors[distinct] / len(buckets)
            )
            n_repeats = np.count_nonzero(buckets[1:] == buckets[:-1])
            row[EMBEDDING_DIM:] = (
                np.log1p(len(buckets)),
                len(distinct) / len(buckets),
                n_repeats / len(buckets),
            )
    return pooled


def _margins(network: MLPClassifier, features: np.ndarray) -> np.ndarray:
    return network.logits(features.astype(float)) @ [-1.0, 1.0]


def fit_quality(
    examples: DataFrame, word_vectors: np.ndarray, hidden_units: int = 32, seed: int = 0
) -> QualityModel:
    """Train the quality classifier on (text, label) rows from `sample_labelled_documents`.

    Pooling runs in Spark, and the sample size limit bounds the training data collected to the driver.
    One example in five is held out for temperature scaling. With no examples, every text scores 0.5.
    """

    @arrow_udf("array<float>")
    def pool_texts(texts: pa.Array) -> pa.Array:
        return pa.array(
            list(pool_word_vectors(texts, word_vectors)), pa.list_(pa.float32())
        )

    table = examples.select(
        xxhash64("text").alias("key"), pool_texts("text").alias("pooled"), "label"
    ).toArrow()
    table = table.sort_by("key")
    features = (
        table["pooled"].combine_chunks().flatten().to_numpy().reshape(-1, _POOLED_SIZE)
    )
    labels = table["label"].to_numpy()
    mean, scale = _fit_scaler(features)
    features = (features - mean) / scale

    held_out = np.arange(len(labels)) % _CALIBRATION_FOLDS == _CALIBRATION_FOLDS - 1
    targets = np.column_stack([1 - labels, labels])
    decay = 1e-4 + 2 / (len(labels) + 100)
    network = fit_mlp(
        features[~held_out],
        targets[~held_out],
        hidden_units,
        steps=3000,
        decay=decay,
        seed=seed,
    )
    temperature = fit_temperature(
        _margins(network, features[held_out]), labels[held_out]
    )
    return QualityModel(word_vectors, mean, scale, network, temperature)


def _fit_scaler(features: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each feature's mean and scale. The embedding dimensions share one scale to preserve their geometry."""
    if not len(features):
        return np.zeros(_POOLED_SIZE), np.ones(_POOLED_SIZE)
    scale = features.std(axis=0)
    scale[:EMBEDDING_DIM] = np.linalg.norm(scale[:EMBEDDING_DIM]) / 2
    return features.mean(axis=0), np.maximum(scale, 0.01)


def fit_temperature(margins: np.ndarray, labels: np.ndarray) -> float:
    """Fit the temperature by maximum likelihood, treating `margins / temperature` as the log-odds of the labels.

    Calibrated pseudo-observations act as a prior that keeps the temperature near 1 on small samples.
    """
    margins = np.append(margins, 2.0)
    labels = np.append(labels, sigmoid(2.0))
    sample_weights = np.append(np.ones(len(labels) - 1), 20)
    return 1 / max(
        float(fit_logistic(margins[:, None], labels, 1e-6, sample_weights)[0]), 0.05
    )


def quality_score(text: Column, model: QualityModel) -> Column:
    """Return the probability that the full text has label 1. Null or empty text is scored as a zero vector."""

    @arrow_udf("double")
    def quality(texts: pa.Array) -> pa.Array:
        features = (
            pool_word_vectors(texts, model.word_vectors) - model.centre
        ) / model.spread
        # Round for reproducibility: floating-point error in a matrix product depends on the row's batch position.
        return pa.array(
            sigmoid(_margins(model.network, features) / model.temperature).round(9)
        )

    return quality(text)
