"""Small logistic regressions on the driver, over a few features of a bounded number of rows."""

from __future__ import annotations

import numpy as np


def fit_logistic(features: np.ndarray, target: np.ndarray, weight: np.ndarray | None = None, penalty: float = 1.0) -> np.ndarray:
    """Coefficients (the constant last) by Newton's method. `target` may be soft, between 0 and 1."""
    x = np.column_stack([features, np.ones(len(target))])
    weight = np.ones(len(target)) if weight is None else weight
    ridge = np.full(x.shape[1], penalty)
    ridge[-1] = 1e-3
    beta = np.zeros(x.shape[1])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ beta, -30, 30)))
        slope = x.T @ (weight * (target - p)) - ridge * beta
        step = np.linalg.solve((x * (weight * np.maximum(p * (1 - p), 1e-6))[:, None]).T @ x + np.diag(ridge), slope)
        beta += np.clip(step, -5, 5)
        if np.abs(step).max() < 1e-8:
            break
    return beta


def fit_mislabelled(features: np.ndarray, label: np.ndarray, penalty: float = 1.0, rounds: int = 100) -> np.ndarray:
    """As `fit_logistic`, for labels of which some are wrong: the curve is that of the true label.

    Expectation-maximisation estimates how often each label is wrong, together with the curve. Without it, a few wrong labels far
    from the boundary flatten the curve and move the boundary.
    """
    wrong = np.full(2, 0.05)  # share of true 0 labelled 1, and of true 1 labelled 0
    beta = fit_logistic(features, label, penalty=penalty)
    for _ in range(rounds):
        p = probability(features, beta)
        one = p * np.where(label == 1, 1 - wrong[1], wrong[1])
        none = (1 - p) * np.where(label == 1, wrong[0], 1 - wrong[0])
        truth = one / (one + none)
        wrong = np.array([((1 - truth) @ label + 1) / ((1 - truth).sum() + 20), (truth @ (1 - label) + 1) / (truth.sum() + 20)])
        before, beta = beta, fit_logistic(features, truth, penalty=penalty)
        if np.abs(beta - before).max() < 1e-6:
            break
    return beta


def probability(features: np.ndarray, beta: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(features @ beta[:-1] + beta[-1], -30, 30)))
