"""Logistic regression on a few dense features, used as the final fitting step on a bounded sample."""

import numpy as np

_MAX_NEWTON_STEPS = 50
_CONVERGENCE_TOLERANCE = 1e-6


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    """Convert log odds to probabilities."""
    return np.exp(-np.logaddexp(0, -log_odds))


def fit_logistic(
    features: np.ndarray, labels: np.ndarray, penalty: float = 1.0
) -> tuple[np.ndarray, float]:
    """Fit coefficients and intercept by Newton's method, with an L2 penalty on standardized features."""
    mean = features.mean(axis=0)
    std = features.std(axis=0)
    std[std < _CONVERGENCE_TOLERANCE] = np.inf
    design = np.column_stack([(features - mean) / std, np.ones(len(features))])
    weights = np.zeros(design.shape[1])
    ridge = penalty * np.eye(design.shape[1])

    def loss(candidate: np.ndarray) -> float:
        margins = design @ candidate
        return (
            np.logaddexp(0, margins).sum()
            - margins @ labels
            + candidate @ ridge @ candidate / 2
        )

    for _ in range(_MAX_NEWTON_STEPS):
        predicted = sigmoid(design @ weights)
        hessian = design.T * (predicted * (1 - predicted)) @ design + ridge
        step = np.linalg.solve(
            hessian, design.T @ (labels - predicted) - penalty * weights
        )
        while (
            loss(weights + step) > loss(weights)
            and np.abs(step).max() >= _CONVERGENCE_TOLERANCE
        ):
            step /= 2
        weights += step
        if np.abs(step).max() < _CONVERGENCE_TOLERANCE:
            break
    coefficients = weights[:-1] / std
    return coefficients, float(weights[-1] - coefficients @ mean)
