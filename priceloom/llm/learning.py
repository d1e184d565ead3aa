"""Shared utilities for model-based operators: bounded training samples, logistic regression and a two-layer MLP."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, broadcast, coalesce, col, lit, xxhash64

from priceloom.scratch import materialize


def sample_labelled_documents(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str,
    max_rows: int,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return (text, label) examples for at most `max_rows` labelled documents, sampled by id hash.

    Only the sampled labels are broadcast, so the corpus is scanned but never shuffled. Duplicate texts
    become one example with their mean label, so a heavily duplicated text can't dominate training.
    Labels other than 0 and 1, and those with a null or unknown id, are ignored.
    """
    valid_labels = labels.select(
        col(id_col).alias("id"), col(label_col).cast("double").alias("label")
    )
    valid_labels = valid_labels.filter(col("id").isNotNull() & col("label").isin(0, 1))
    sampled_labels = valid_labels.orderBy(xxhash64("id"), "id", "label").limit(max_rows)
    texts = docs.select(
        col(id_col).alias("id"), coalesce(col(text_col), lit("")).alias("text")
    )
    return materialize(
        texts.join(broadcast(sampled_labels), "id")
        .groupBy("text")
        .agg(avg("label").alias("label"))
    )


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Compute the logistic function in a form that avoids overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * logits)


def fit_logistic(
    features: np.ndarray,
    labels: np.ndarray,
    penalty: np.ndarray | float,
    sample_weight: np.ndarray | float = 1.0,
) -> np.ndarray:
    """Fit logistic regression weights with a positive L2 `penalty`, using Newton's method with step halving.

    Soft labels between 0 and 1 are allowed. `sample_weight` is the number of examples each row represents.
    """

    def loss(candidate: np.ndarray) -> float:
        logits = features @ candidate
        return np.sum(
            sample_weight * (np.logaddexp(0, logits) - labels * logits)
        ) + 0.5 * np.sum(penalty * candidate**2)

    weights = np.zeros(features.shape[1])
    for _ in range(50):
        probs = sigmoid(features @ weights)
        gradient = features.T @ (sample_weight * (probs - labels)) + penalty * weights
        hessian = (features.T * (sample_weight * probs * (1 - probs))) @ features
        step = np.linalg.solve(hessian + penalty * np.eye(len(weights)), gradient)
        if gradient @ step < 1e-8:
            break
        while loss(weights - step) > loss(weights):
            step /= 2
        weights -= step
    return weights


def optimize_adam(
    parameters: Sequence[np.ndarray],
    gradient_fn: Callable[[], Sequence[np.ndarray]],
    steps: int,
    rate: float,
) -> None:
    """Update the parameters in place with Adam, decaying the learning `rate` linearly to zero."""
    first_moments, second_moments = (
        [np.zeros_like(parameter) for parameter in parameters] for _ in range(2)
    )
    for step in range(1, steps + 1):
        step_size = (
            rate * (1 - step / (steps + 1)) * (1 - 0.999**step) ** 0.5 / (1 - 0.9**step)
        )
        for parameter, gradient, m, v in zip(
            parameters, gradient_fn(), first_moments, second_moments, strict=True
        ):
            m += 0.1 * (gradient - m)
            v += 0.001 * (gradient**2 - v)
            parameter -= step_size * m / (np.sqrt(v) + 1e-8)


@dataclass(frozen=True)
class MLPClassifier:
    """A classifier with one hidden ReLU layer."""

    hidden_weights: np.ndarray
    hidden_bias: np.ndarray
    output_weights: np.ndarray
    output_bias: np.ndarray

    def hidden(self, inputs: np.ndarray) -> np.ndarray:
        """Return the hidden layer's activations."""
        return np.maximum(inputs @ self.hidden_weights + self.hidden_bias, 0)

    def logits(self, inputs: np.ndarray) -> np.ndarray:
        """Return one unnormalised log-probability per input and class."""
        return self.hidden(inputs) @ self.output_weights + self.output_bias


def fit_mlp(
    inputs: np.ndarray,
    targets: np.ndarray,
    hidden_units: int,
    steps: int,
    decay: float,
    seed: int = 0,
) -> MLPClassifier:
    """Train an MLP on class-probability targets, minimizing cross-entropy with L2 weight `decay`."""
    rng = np.random.default_rng(seed)
    inputs, targets = inputs.astype(np.float32), targets.astype(np.float32)
    n_features = inputs.shape[1]
    n_classes = targets.shape[1]
    parameters = [
        rng.normal(0, n_features**-0.5, (n_features, hidden_units)).astype(np.float32),
        np.zeros(hidden_units, np.float32),
        np.zeros((hidden_units, n_classes), np.float32),
        np.zeros(n_classes, np.float32),
    ]
    model = MLPClassifier(*parameters)

    def compute_batch_gradients() -> list[np.ndarray]:
        batch_indices = rng.integers(len(inputs), size=256)
        return _compute_gradients(
            model, inputs[batch_indices], targets[batch_indices], decay
        )

    optimize_adam(
        parameters, compute_batch_gradients, steps if len(inputs) else 0, rate=0.01
    )
    return model


def _compute_gradients(
    model: MLPClassifier, inputs: np.ndarray, targets: np.ndarray, decay: float
) -> list[np.ndarray]:
    hidden = model.hidden(inputs)
    logits = hidden @ model.output_weights + model.output_bias
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    output_error = (exp_logits / exp_logits.sum(axis=1, keepdims=True) - targets) / len(
        inputs
    )
    hidden_error = (output_error @ model.output_weights.T) * (hidden > 0)
    return [
        inputs.T @ hidden_error + decay * model.hidden_weights,
        hidden_error.sum(axis=0),
        hidden.T @ output_error + decay * model.output_weights,
        output_error.sum(axis=0),
    ]
