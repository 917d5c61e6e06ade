"""Logistic regression for small datasets with sample weights."""

from __future__ import annotations

import numpy as np

_MAX_STEPS = 200_000


def sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(values / 2))


def fit_logistic(
    features: np.ndarray,
    targets: np.ndarray,
    counts: np.ndarray,
    lasso: float = 0.0,
    tolerance: float = 1e-5,
) -> tuple[float, np.ndarray]:
    """Return the intercept and weights that minimize the mean log loss plus an L1 penalty of strength ``lasso``.

    Each row represents ``counts`` observations, and ``targets`` is the fraction of them that are positive. Uses
    accelerated proximal gradient descent with restarts, stopping when no gradient component exceeds ``tolerance``.
    Raises ``ArithmeticError`` if the fit does not converge.
    """
    sample_weights = counts / counts.sum()
    feature_means = sample_weights @ features
    design = np.column_stack([np.ones(len(features)), features - feature_means])
    step_size = (
        4 / np.linalg.eigvalsh(design.T @ (design * sample_weights[:, None]))[-1]
    )
    soft_threshold = step_size * lasso * (np.arange(design.shape[1]) > 0)
    weights = lookahead = np.zeros(design.shape[1])
    since_restart = 0
    for _ in range(_MAX_STEPS):
        new_weights = lookahead - step_size * (
            design.T @ (sample_weights * (sigmoid(design @ lookahead) - targets))
        )
        new_weights = np.sign(new_weights) * np.maximum(
            np.abs(new_weights) - soft_threshold, 0
        )
        if np.abs(new_weights - lookahead).max() <= step_size * tolerance:
            return (
                float(new_weights[0] - feature_means @ new_weights[1:]),
                new_weights[1:],
            )
        since_restart = (
            0
            if (lookahead - new_weights) @ (new_weights - weights) > 0
            else since_restart + 1
        )
        weights, lookahead = new_weights, new_weights + since_restart / (
            since_restart + 3
        ) * (new_weights - weights)
    raise ArithmeticError(f"The logistic fit has not converged in {_MAX_STEPS} steps.")
