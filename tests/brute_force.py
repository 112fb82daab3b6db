"""Brute-force reference implementations of the library's distributed computations."""

from collections.abc import Sequence

import numpy as np


def pairwise_auc(labels: Sequence[int], scores: Sequence[float]) -> float:
    labels = np.asarray(labels)
    scores = np.asarray(scores)
    return float(
        (np.sign(scores[labels == 1][:, None] - scores[labels == 0]).mean() + 1) / 2
    )


def brute_force_ks(labels: Sequence[int], scores: Sequence[float]) -> float:
    labels, scores = np.asarray(labels), np.asarray(scores)
    return max(
        (scores[labels == 1] >= threshold).mean()
        - (scores[labels == 0] >= threshold).mean()
        for threshold in set(scores)
    )


def assert_approx_quantile(
    values: np.ndarray, probability: float, actual: float
) -> None:
    """Assert that ``actual`` is the quantile of ``values`` at ``probability``, within a relative rank error of 0.001."""
    assert (values < actual).sum() <= (probability + 0.001) * len(values) + 1
    assert (values <= actual).sum() >= (probability - 0.001) * len(values) - 1


def logistic_objective(
    x: np.ndarray, labels: np.ndarray, c: float, weights: np.ndarray
) -> float:
    """Return the summed log loss plus the L2 penalty. The last column of ``x`` is the unpenalised intercept."""
    return (np.logaddexp(0, x @ weights) - labels * (x @ weights)).sum() + (
        weights[:-1] ** 2
    ).sum() / (2 * c)


def fit_logistic_newton(x: np.ndarray, labels: np.ndarray, c: float) -> np.ndarray:
    """Return the weights that minimise ``logistic_objective``, using Newton's method."""
    penalty = np.append(np.full(x.shape[1] - 1, 1 / c), 0)
    weights = np.zeros(x.shape[1])
    for _ in range(25):
        p = 1 / (1 + np.exp(-x @ weights))
        weights -= np.linalg.solve(
            x.T * (p * (1 - p)) @ x + np.diag(penalty),
            x.T @ (p - labels) + penalty * weights,
        )
    return weights
