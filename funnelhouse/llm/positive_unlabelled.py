"""Positive-unlabelled (PU) learning: train on trusted positives without negative labels.

With class prior ``p`` and the sigmoid loss, the risk on negatives equals the risk of classifying
all rows as negative minus ``p`` times that risk on the positives. The estimate can go negative,
which leads to overfitting, so it is clamped at zero (non-negative PU risk; Kiryo, Niu, du Plessis
and Sugiyama, NeurIPS 2017):

    risk = p * E_P[1 - s] + max(0, E_U[s] - p * E_P[s])

Training is full-batch. Each step scans all rows once to compute a fixed number of sums.
"""

from collections.abc import Callable
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from funnelhouse.llm.tasks import map_partitions

# Each feature is expanded into ramps that start this many standard deviations from its mean.
RAMP_STARTS = (0.5, 2.0)
RAMP_WIDTH = 2.0
# L2 penalties, each divided by the number of positives, and their lower bound.
RATIO_RIDGE = 1.0
RISK_RIDGE = 0.05
MIN_RIDGE = 2e-4
START_SLOPE = 8.0
TOLERANCE = 1e-4
PRIOR_CUTS = np.linspace(0, 1, 21)
PRIOR_CONFIDENCE_DELTA = 0.1

Summands = Callable[[np.ndarray, np.ndarray], list[np.ndarray]]


@dataclass(frozen=True)
class RampBasis:
    """Basis of bounded ramps on both tails of each feature, so one extreme value can flag a row."""

    mean: np.ndarray
    deviation: np.ndarray

    def expand(self, features: np.ndarray) -> np.ndarray:
        z_scores = (features - self.mean) / self.deviation
        ramps = [sign * z_scores - start for sign in (1, -1) for start in RAMP_STARTS]
        activations = np.tanh(np.maximum(np.hstack(ramps), 0) / RAMP_WIDTH)
        return np.hstack([np.ones((len(features), 1)), activations])


@dataclass(frozen=True)
class Classifier:
    """A fitted model, with its class prior and the training risk after each step."""

    basis: RampBasis
    weights: np.ndarray
    prior: float
    risks: tuple[float, ...]

    def scores(self, features: np.ndarray) -> np.ndarray:
        return _sigmoid((self.basis.expand(features) * self.weights).sum(axis=1))


def fit_classifier(df: DataFrame, width: int, prior: float | None = None) -> Classifier:
    """Fit a PU classifier on ``features`` (an array of ``width`` floats) and the ``trusted`` flag.

    The unlabelled set includes every row. ``df`` is scanned once per step, so it should be
    materialized. ``prior`` is estimated unless given. If no row is trusted, the model scores all
    rows close to 1.
    """
    basis, n_rows, n_trusted = _compute_basis_and_counts(df, width)
    n_weights = basis.expand(np.zeros((1, width))).size
    if not n_trusted:
        return Classifier(basis, START_SLOPE * np.eye(n_weights)[0], 1.0, ())

    def mean_fn(batch_fn: Summands) -> list[np.ndarray]:
        """Sum ``batch_fn`` over expanded rows and their positive and unlabelled mean weights."""

        def compute_weighted_sums(
            features: np.ndarray, trusted: np.ndarray
        ) -> list[np.ndarray]:
            sample_weights = np.array(
                [trusted / n_trusted, np.ones(len(trusted)) / n_rows]
            )
            return batch_fn(basis.expand(features), sample_weights)

        return _sum_over_batches(df, width, compute_weighted_sums)

    return _fit(basis, mean_fn, n_rows, n_trusted, prior)


def _fit(
    basis: RampBasis,
    mean_fn: Callable,
    n_rows: int,
    n_trusted: int,
    prior: float | None,
):
    ratio_weights, mean_ratio = _fit_density_ratio(mean_fn, n_trusted)
    prior = prior or _estimate_prior(
        mean_fn, ratio_weights / mean_ratio, n_rows, n_trusted
    )
    # Initialize from the positive-class posterior, which is the prior times the density ratio.
    weights = START_SLOPE * (prior * ratio_weights - np.eye(len(ratio_weights))[0] / 2)
    ridge = np.full(len(ratio_weights), max(RISK_RIDGE / n_trusted, MIN_RIDGE))
    weights, risks = _minimize_risk(
        lambda w: _evaluate_risk(mean_fn, w, prior, ridge), weights
    )
    return Classifier(basis, weights, prior, tuple(risks))


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(logits / 2)) / 2


def _compute_basis_and_counts(df: DataFrame, width: int) -> tuple[RampBasis, int, int]:
    columns = [F.col("features")[index].cast("double") for index in range(width)]
    mean, stddev, n_rows, n_trusted = df.agg(
        F.array(*(F.coalesce(F.avg(column), F.lit(0.0)) for column in columns)),
        F.array(*(F.greatest(F.stddev_pop(column), F.lit(0.05)) for column in columns)),
        F.count("*"),
        F.count_if("trusted"),
    ).first()
    return RampBasis(np.array(mean), np.array(stddev)), n_rows, n_trusted


def _sum_over_batches(
    df: DataFrame, width: int, batch_fn: Summands
) -> list[np.ndarray]:
    """Apply ``batch_fn(features, trusted)`` to each batch and sum the results element-wise."""
    templates = batch_fn(np.zeros((0, width)), np.zeros(0))

    def sum_partition(batches):
        total = np.concatenate([array.ravel() for array in templates])
        for batch in batches:
            features = batch["features"].flatten().to_numpy().reshape(-1, width)
            batch_sums = batch_fn(
                features, batch["trusted"].to_numpy(zero_copy_only=False)
            )
            total += np.concatenate([array.ravel() for array in batch_sums])
        nonzero = np.flatnonzero(total)
        yield pa.record_batch({"position": nonzero, "value": total[nonzero]})

    partial_sums_df = map_partitions(df, sum_partition, "position long, value double")
    ends = np.cumsum([array.size for array in templates])
    sums = np.zeros(ends[-1])
    for position, value in partial_sums_df.groupBy("position").sum("value").collect():
        sums[position] = value
    return [
        values.reshape(array.shape)
        for values, array in zip(np.split(sums, ends), templates)
    ]


def _fit_density_ratio(mean_fn: Callable, n_trusted: int) -> tuple[np.ndarray, float]:
    """Return least-squares weights for the PU density ratio, and its mean over the positives."""
    positive_mean, gram = mean_fn(lambda x, w: [w[0] @ x, (x.T * w[1]) @ x])
    penalty = np.diag(np.arange(len(positive_mean)) > 0) * max(
        RATIO_RIDGE / n_trusted, MIN_RIDGE
    )
    ratio_weights = np.linalg.solve(gram + penalty, positive_mean)
    return ratio_weights, float(ratio_weights @ positive_mean)


def _estimate_prior(
    mean_fn: Callable, score_weights: np.ndarray, n_rows: int, n_trusted: int
) -> float:
    """Estimate the class prior with Best Bin Estimation.

    Above a threshold that only positives reach, the fraction of all rows equals the prior times
    the fraction of trusted rows. Use the threshold that minimizes the upper confidence bound on
    that ratio (Garg, Wu, Smola, Balakrishnan and Lipton, NeurIPS 2021).
    """
    (rates,) = mean_fn(
        lambda x, w: [w @ np.greater_equal.outer(x @ score_weights, PRIOR_CUTS)]
    )
    trusted_rates, overall_rates = rates[:, rates[0] > 0]
    margin = np.sqrt(np.log(4 / PRIOR_CONFIDENCE_DELTA) / 2) * (
        n_rows**-0.5 + n_trusted**-0.5
    )
    best_idx = np.argmin((overall_rates + margin) / trusted_rates)
    return float(min(overall_rates[best_idx] / trusted_rates[best_idx], 1))


class _RiskEvaluation(NamedTuple):
    risk: float
    step: np.ndarray
    promise: float


def _evaluate_risk(
    mean_fn: Callable, weights: np.ndarray, prior: float, ridge: np.ndarray
) -> _RiskEvaluation:
    """Compute the regularized risk, a Gauss-Newton step and the predicted decrease in risk."""

    def compute_risk_terms(
        x: np.ndarray, sample_weights: np.ndarray
    ) -> list[np.ndarray]:
        scores = _sigmoid(x @ weights)
        derivatives = sample_weights * scores * (1 - scores)
        return [sample_weights @ scores, derivatives @ x, (x.T * derivatives[1]) @ x]

    (positive_mean, overall_mean), (positive_grad, overall_grad), hessian = mean_fn(
        compute_risk_terms
    )
    negative_risk = overall_mean - prior * positive_mean
    risk = prior * (1 - positive_mean) + max(negative_risk, 0) + ridge @ weights**2 / 2

    grad = ridge * weights - prior * positive_grad
    negative_grad = overall_grad - prior * positive_grad
    inv_hessian = np.linalg.inv(hessian + np.diag(ridge))
    # Weight the clamped term's gradient just enough to bring the negative risk to zero.
    excess = negative_risk - negative_grad @ inv_hessian @ grad
    max_correction = max(
        negative_grad @ inv_hessian @ negative_grad, np.finfo(float).tiny
    )
    step = -inv_hessian @ (
        grad + np.clip(excess, 0, max_correction) / max_correction * negative_grad
    )
    next_negative_risk = max(negative_risk + negative_grad @ step, 0)
    return _RiskEvaluation(
        float(risk), step, max(negative_risk, 0) - next_negative_risk - grad @ step
    )


def _minimize_risk(
    risk_fn: Callable, weights: np.ndarray
) -> tuple[np.ndarray, list[float]]:
    """Descend with backtracking line search until the predicted decrease is within tolerance."""
    current, step_size = risk_fn(weights), 1.0
    risks = [current.risk]
    while step_size * current.promise > TOLERANCE:
        trial_weights = weights + step_size * current.step
        trial = risk_fn(trial_weights)
        if trial.risk <= current.risk - step_size * current.promise / 10:
            weights = trial_weights
            current = trial
            step_size = 1.0
            risks.append(current.risk)
        else:
            step_size /= 2
    return weights, risks
