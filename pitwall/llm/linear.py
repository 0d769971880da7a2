"""Logistic regression on a small training matrix."""

from __future__ import annotations

import numpy as np


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(0.5 * np.asarray(x, dtype=float)))


def fit_logistic(features: np.ndarray, target: np.ndarray, ridge: float = 1.0, steps: int = 25) -> np.ndarray:
    """Weights of ``target`` (0 to 1, also soft) on the features, the intercept last, by Newton's method.

    The intercept isn't penalised beyond a trace that keeps it finite when
    there is one class only.
    """
    x = np.column_stack([features, np.ones(len(features))])
    penalty = np.append(np.full(features.shape[1], ridge), 1e-3)
    weights = np.zeros(x.shape[1])
    for _ in range(steps):
        p = sigmoid(x @ weights)
        slope = x.T @ (p - target) + penalty * weights
        curve = (x * (p * (1 - p) + 1e-6)[:, None]).T @ x + np.diag(penalty)
        step = np.linalg.solve(curve, slope)
        largest = np.abs(step).max()
        weights -= step * min(1.0, 5.0 / max(largest, 1e-12))
        if largest < 1e-6:
            break
    return weights
