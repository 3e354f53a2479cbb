"""Solvers for the small linear models used by the filters."""

from collections.abc import Sequence

import numpy as np


def sigmoid(margins: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(margins / 2)) / 2


def fit_logistic(
    features: np.ndarray, targets: np.ndarray, counts: np.ndarray, ridge: float
) -> np.ndarray:
    """Fit ridge logistic regression on soft targets using Newton's method with step halving."""

    def loss(weights: np.ndarray) -> float:
        margins = features @ weights
        penalty = ridge * weights @ weights / 2
        return counts @ (np.logaddexp(0, margins) - targets * margins) + penalty

    weights = np.zeros(features.shape[1])
    while True:
        probabilities = sigmoid(features @ weights)
        gradient = features.T @ (counts * (probabilities - targets)) + ridge * weights
        hessian = (
            features.T * (counts * probabilities * (1 - probabilities))
        ) @ features
        step = np.linalg.solve(hessian + ridge * np.eye(len(weights)), gradient)
        while not loss(weights - step) < loss(weights) * (1 - 1e-10):
            step /= 2
            if np.abs(step).max() < 1e-8:
                return weights
        weights -= step


def fit_hinge(
    rows: Sequence[np.ndarray],
    signs: np.ndarray,
    scale: np.ndarray,
    cost: float,
    max_epochs: int = 30,
    tolerance: float = 0.1,
) -> tuple[np.ndarray, float]:
    """Fit a linear SVM by dual coordinate descent and return its weights and bias.

    Based on Hsieh et al., "A Dual Coordinate Descent Method for Large-scale Linear SVM", 2008. Each
    row lists its feature indices. Values come from `scale`, with each row's L2 norm clipped to 1.
    """
    weights = np.zeros(len(scale))
    bias = 0.0
    duals = np.zeros(len(rows))
    rng = np.random.default_rng(0)
    for _ in range(max_epochs):
        max_violation = 0.0
        for row in rng.permutation(len(rows)):
            indices = rows[row].astype(np.intp)
            sign = signs[row]
            values = scale[indices]
            values /= max(np.sqrt(values @ values), 1)
            gradient = sign * (weights[indices] @ values + bias) - 1
            step = (
                min(max(duals[row] - gradient / (values @ values + 1), 0), cost)
                - duals[row]
            )
            if step:
                max_violation = max(max_violation, abs(gradient))
                duals[row] += step
                weights[indices] += step * sign * values
                bias += step * sign
        if max_violation < tolerance:
            break
    return weights, bias
