"""Toxicity classifier: logistic regression on character n-grams, scaled by naive Bayes log-count ratios.

See Wang and Manning, "Baselines and Bigrams" (2012). Features are binary n-gram indicators and weights are
non-negative, so adding benign text cannot dilute toxic content. Only n-grams that are significantly more
frequent in toxic texts are selected as features; noise from the rest would accumulate with text length.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    avg,
    col,
    count_if,
    lit,
    log,
    when,
    xxhash64,
)

from priceloom.llm.learning import optimize_adam, sigmoid

NGRAM_SIZES = range(3, 7)
_HASH_BITS = 23
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_CHARS_PER_CHUNK = 2**16
_L1_PENALTY, _L2_PENALTY = 0.5, 10.0


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted toxicity classifier: selected n-gram hashes, weights premultiplied by log-count ratios, and bias."""

    ngrams: np.ndarray
    weights: np.ndarray
    bias: float


def ngram_hashes(text: str | None) -> Iterator[np.ndarray]:
    """Yield the hashes of all n-grams in the lowercased, space-padded text, in chunks of bounded size."""
    padded = f" {(text or '').lower()} ".replace("\n", " ")
    for start in range(0, len(padded), _CHARS_PER_CHUNK):
        chunk = padded[start : start + _CHARS_PER_CHUNK + NGRAM_SIZES[-1] - 1]
        code_points = np.frombuffer(chunk.encode("utf-32-le"), np.uint32)
        hashes = [code_points * _HASH_MULTIPLIER]
        for size in range(2, NGRAM_SIZES.stop):
            prefix_hashes = hashes[-1][:-1]
            hashes.append(
                (prefix_hashes ^ (prefix_hashes >> 15) ^ code_points[size - 1 :])
                * _HASH_MULTIPLIER
            )
        yield np.concatenate(hashes[NGRAM_SIZES.start - 1 :]) >> (32 - _HASH_BITS)


def _find_ngram_indices(texts: pa.Array, ngrams: np.ndarray) -> Iterator[np.ndarray]:
    """Yield the n-grams present in each text as indices into the sorted `ngrams` array."""
    is_selected = np.zeros(2**_HASH_BITS, bool)
    is_selected[ngrams] = True
    for text in texts:
        matched_hashes = [
            hashes[is_selected.take(hashes)] for hashes in ngram_hashes(text.as_py())
        ]
        yield np.searchsorted(ngrams, np.unique(np.concatenate(matched_hashes)))


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compute each n-gram's document frequency within a partition, overall and among toxic examples."""
    doc_counts = np.zeros(2**_HASH_BITS, np.int32)
    toxic_counts = np.zeros(2**_HASH_BITS, np.int32)
    for batch in batches:
        for text, is_toxic in zip(
            batch["text"], batch["toxic"].to_pylist(), strict=True
        ):
            # NumPy's indexed `+=` increments a repeated index only once, so each n-gram counts once per document.
            hashes = reduce(np.union1d, ngram_hashes(text.as_py()))
            doc_counts[hashes] += 1
            if is_toxic:
                toxic_counts[hashes] += 1
    seen = np.flatnonzero(doc_counts)
    yield pa.record_batch(
        {"ngram": seen, "texts": doc_counts[seen], "toxic": toxic_counts[seen]}
    )


def _g_statistic(n_docs: int, n_toxic: int) -> Column:
    """Compute the G-test (likelihood-ratio) statistic for independence of n-gram presence and the label."""

    def log_likelihood(hits: Column, trials: Column) -> Column:
        return sum(
            when(count > 0, count * log(count / trials)).otherwise(0.0)
            for count in (hits, trials - hits)
        )

    doc_count = col("texts")
    toxic_count = col("toxic")
    alternative_ll = log_likelihood(toxic_count, doc_count) + log_likelihood(
        n_toxic - toxic_count, n_docs - doc_count
    )
    return 2 * (alternative_ll - log_likelihood(lit(n_toxic), lit(n_docs)))


def _log_count_ratios(
    examples: DataFrame, max_features: int, min_g_stat: float
) -> tuple[np.ndarray, np.ndarray]:
    """Select the top toxic n-grams by G statistic and return their sorted hashes and log-count ratios."""
    labelled = examples.select("text", (col("label") > 0.5).alias("toxic"))
    n_docs, n_toxic = labelled.agg(F.count("*"), count_if("toxic")).first()
    counts = labelled.mapInArrow(
        _count_ngrams, "ngram LONG, texts INT, toxic INT"
    ).groupBy("ngram")
    counts = counts.agg(F.sum("texts").alias("texts"), F.sum("toxic").alias("toxic"))
    g_stat = _g_statistic(n_docs, n_toxic)
    significant = counts.filter(
        (g_stat >= min_g_stat) & (col("toxic") * n_docs > col("texts") * n_toxic)
    )
    selected = significant.orderBy(g_stat.desc(), "ngram").limit(max_features)
    ngrams, doc_counts, toxic_counts = (
        np.array(sorted(selected.collect()), np.int64).reshape(-1, 3).T
    )
    return ngrams, np.log(
        (toxic_counts + 1) / (doc_counts - toxic_counts + 1)
    ) - math.log((n_toxic + 2) / (n_docs - n_toxic + 2))


def _fit_non_negative_regression(
    grouped: pa.Table, ratios: np.ndarray
) -> tuple[np.ndarray, float]:
    """Fit non-negative weights for the scaled features, plus a bias, from (features, label, count) rows."""
    labels = grouped["label"].to_numpy()
    counts = grouped["count"].to_numpy()
    rows, cols = pc.list_parent_indices(grouped["features"]), pc.list_flatten(
        grouped["features"]
    )
    rows, cols = rows.to_numpy(), cols.to_numpy()
    weights, bias = np.zeros(len(ratios)), np.zeros(1)

    def compute_gradients() -> list[np.ndarray]:
        np.maximum(weights, 0, out=weights)
        errors = counts * (
            sigmoid(np.bincount(rows, (weights * ratios)[cols], len(labels)) + bias)
            - labels
        )
        weight_gradient = np.bincount(cols, errors[rows], len(ratios)) * ratios
        # A pseudocount of 0.5 per class keeps the bias finite.
        return [
            weight_gradient + _L1_PENALTY + _L2_PENALTY * weights,
            errors.sum() + sigmoid(bias) - 0.5,
        ]

    optimize_adam([weights, bias], compute_gradients, steps=400, rate=0.2)
    return weights.clip(min=0), float(bias[0])


def fit_toxicity(
    examples: DataFrame, max_features: int = 2048, min_g_stat: float = 15.0
) -> ToxicityModel:
    """Train the toxicity classifier on (text, label) rows from `sample_labelled_documents`.

    Spark counts the n-grams and groups the examples by feature set, and the sample size limit bounds the
    training data collected to the driver. `min_g_stat` is the minimum G statistic for selecting an n-gram;
    one in ten thousand reaches 15 by chance. With a single class, every text scores the smoothed class
    prior. With no examples, every text scores 0.5.
    """
    ngrams, ratios = _log_count_ratios(examples, max_features, min_g_stat)

    @arrow_udf("array<short>")
    def extract_features(texts: pa.Array) -> pa.Array:
        return pa.array(
            [
                indices.astype(np.int16)
                for indices in _find_ngram_indices(texts, ngrams)
            ],
            pa.list_(pa.int16()),
        )

    grouped = examples.groupBy(extract_features("text").alias("features")).agg(
        avg("label").alias("label"), F.count("*").alias("count")
    )
    weights, bias = _fit_non_negative_regression(
        grouped.withColumn("key", xxhash64("features")).toArrow().sort_by("key"), ratios
    )
    return ToxicityModel(ngrams[weights > 0], (weights * ratios)[weights > 0], bias)


def toxicity_score(text: Column, model: ToxicityModel) -> Column:
    """Return the probability that the full text is toxic. Null or empty text is scored as having no features."""

    @arrow_udf("double")
    def toxicity(texts: pa.Array) -> pa.Array:
        sums = np.array(
            [
                model.weights[indices].sum()
                for indices in _find_ngram_indices(texts, model.ngrams)
            ],
            float,
        )
        return pa.array(sigmoid(sums + model.bias))

    return toxicity(text)
