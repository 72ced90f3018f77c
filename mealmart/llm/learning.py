"""Shared training utilities for the learned scorers: label sampling and logistic regression."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mealmart.llm.workers import prepare_workers
from mealmart.runtime.scratch import materialize

_MAX_NEWTON_STEPS = 50
_STEP_SIZES = 0.5 ** np.arange(12)

# Log loss, gradient and Hessian.
_LossAndDerivatives = tuple[float, np.ndarray, np.ndarray]


def with_labels(
    docs: DataFrame, labels: DataFrame, label_col: str, max_examples: int
) -> DataFrame:
    """Add `label` to `docs` for up to `max_examples` doc_ids sampled by hash; null for the rest.

    Labels other than 0 and 1 are ignored, as are doc_ids with conflicting labels. The limit keeps
    the sample small enough to broadcast, which avoids shuffling the text.
    """
    sampled_labels = (
        labels.select("doc_id", F.col(label_col).cast("int").alias("label"))
        .where(F.col("doc_id").isNotNull() & F.col("label").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.min("label").alias("label"), F.max("label").alias("highest"))
        .where(F.col("label") == F.col("highest"))
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(max_examples)
        .select("doc_id", "label")
    )
    return docs.join(
        F.broadcast(materialize(sampled_labels, "labels")), "doc_id", "left"
    )


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)


def log_loss(logits: np.ndarray, labels: np.ndarray) -> float:
    return np.logaddexp(0, logits).sum() - logits @ labels


def fit_logistic(
    features: np.ndarray, labels: np.ndarray, ridge: float, prior: float = 0.0
) -> tuple[np.ndarray, float]:
    """Fit a logistic regression with Newton's method and return the weights and intercept.

    The ridge penalty shrinks the weights towards `prior` and the intercept towards 0, so a solution
    exists even for separable data, a single class or empty input.
    """
    design_matrix = np.column_stack([features, np.ones(len(features))])
    prior_weights = np.append(np.full(features.shape[1], prior), 0.0)

    def compute_loss(weights: np.ndarray) -> float:
        return (
            log_loss(design_matrix @ weights, labels)
            + ridge / 2 * np.square(weights - prior_weights).sum()
        )

    weights = prior_weights
    for _ in range(_MAX_NEWTON_STEPS):
        probs = sigmoid(design_matrix @ weights)
        gradient = design_matrix.T @ (probs - labels) + ridge * (
            weights - prior_weights
        )
        hessian = (
            design_matrix.T * (probs * (1 - probs))
        ) @ design_matrix + ridge * np.eye(len(prior_weights))
        step, current_loss = np.linalg.solve(hessian, gradient), compute_loss(weights)
        candidates = (weights - step_size * step for step_size in _STEP_SIZES)
        new_weights = next(
            (
                candidate
                for candidate in candidates
                if compute_loss(candidate) < current_loss - 1e-6
            ),
            None,
        )
        if new_weights is None:
            break
        weights = new_weights
    return weights[:-1], float(weights[-1])


def fit_logistic_distributed(
    examples: DataFrame,
    centre: np.ndarray,
    scale: np.ndarray,
    ridge: float,
    initial_weights: np.ndarray,
) -> tuple[np.ndarray, float]:
    """Fit a logistic regression like `fit_logistic` on all `examples` (features, label, weight).

    Features are standardised with `centre` and `scale`. Each step takes one pass over the data, in
    which the tasks aggregate the loss and its derivatives. `initial_weights` is a warm start for
    the weights and intercept, and only affects the number of steps.
    """
    prepare_workers(examples.sparkSession)

    def compute_objective(weights: np.ndarray) -> _LossAndDerivatives:
        loss, gradient, hessian = _aggregate_loss_and_derivatives(
            examples, centre, scale, weights
        )
        loss += ridge / 2 * weights @ weights
        return loss, gradient + ridge * weights, hessian + ridge * np.eye(len(weights))

    weights = _minimise_loss(compute_objective, initial_weights)
    return weights[:-1], float(weights[-1])


def _minimise_loss(
    objective: Callable[[np.ndarray], _LossAndDerivatives], weights: np.ndarray
) -> np.ndarray:
    loss, gradient, hessian = objective(weights)
    for _ in range(_MAX_NEWTON_STEPS):
        step = np.linalg.solve(hessian, gradient)
        if gradient @ step < 1e-4 * (1 + loss):
            return weights - step
        for step_size in _STEP_SIZES:
            evaluation = objective(weights - step_size * step)
            if evaluation[0] < loss:
                break
        else:
            break
        weights, (loss, gradient, hessian) = weights - step_size * step, evaluation
    return weights


def _aggregate_loss_and_derivatives(
    examples: DataFrame, centre: np.ndarray, scale: np.ndarray, weights: np.ndarray
) -> _LossAndDerivatives:
    n_params = len(weights)

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(1 + n_params + n_params**2)
        for batch in batches:
            features = batch["features"].flatten().to_numpy().reshape(-1, n_params - 1)
            design_matrix = np.column_stack(
                [(features - centre) / scale, np.ones(len(features))]
            )
            labels = batch["label"].to_numpy()
            sample_weights = batch["weight"].to_numpy()
            logits = design_matrix @ weights
            probs = sigmoid(logits)
            loss = sample_weights @ (np.logaddexp(0, logits) - logits * labels)
            gradient = design_matrix.T @ (sample_weights * (probs - labels))
            hessian = (
                design_matrix.T * (sample_weights * probs * (1 - probs))
            ) @ design_matrix
            sums += np.concatenate([[loss], gradient, hessian.ravel()])
        yield pa.record_batch({"place": np.arange(len(sums)), "part": sums})

    partial_sums = examples.mapInArrow(aggregate_partition, "place bigint, part double")
    totals = np.zeros(1 + n_params + n_params**2)
    indices, values = partial_sums.groupBy("place").sum("part").toArrow().columns
    totals[indices.to_numpy()] = values.to_numpy()
    return (
        totals[0],
        totals[1 : 1 + n_params],
        totals[1 + n_params :].reshape(n_params, n_params),
    )
