"""Logistic regression on a driver-side sample, by Newton steps."""

from __future__ import annotations

import numpy as np


def logistic(x: np.ndarray) -> np.ndarray:
    """The chance for log odds ``x``."""
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


def fit_logistic(features: np.ndarray, labels: np.ndarray, ridge: float = 1.0, steps: int = 12) -> np.ndarray:
    """Weights of the features, with the intercept last; ``ridge`` pulls all but the intercept to 0."""
    x = np.column_stack([features, np.ones(len(features))]).astype(np.float64)
    pull = np.full(x.shape[1], ridge)
    pull[-1] = 1e-3
    weights = np.zeros(x.shape[1])
    for _ in range(steps):
        p = logistic(x @ weights)
        slope = x.T @ (labels - p) - pull * weights
        curve = (x * (p * (1 - p) + 1e-6)[:, None]).T @ x + np.diag(pull)
        step = np.linalg.solve(curve, slope)
        weights += step * min(1, 5 / max(1e-9, np.abs(step).max()))
        if np.abs(step).max() < 1e-4:
            break
    return weights
