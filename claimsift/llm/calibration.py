"""Calibrate raw scores to probabilities."""

import numpy as np

_MAX_ITERATIONS = 100


def sigmoid(values: np.ndarray) -> np.ndarray:
    """Compute the logistic function in a form that cannot overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * values)


def fit_sigmoid(
    scores: np.ndarray,
    labels: np.ndarray,
    weights: np.ndarray,
    with_intercept: bool = True,
) -> tuple[float, float]:
    """Fit Platt scaling to scores and binary labels, and return the slope and intercept.

    As in Platt (1999), the labels are smoothed according to class size, which keeps the
    parameters finite when the classes are perfectly separable.
    """
    n_positive = weights @ labels
    n_negative = weights @ (1 - labels)
    targets = np.where(
        labels == 1, (n_positive + 1) / (n_positive + 2), 1 / (n_negative + 2)
    )
    features = np.column_stack([scores, np.full(len(scores), float(with_intercept))])

    def log_loss(params: np.ndarray) -> float:
        logits = features @ params
        return weights @ (np.logaddexp(0, logits) - targets * logits)

    params = np.zeros(2)
    for _ in range(_MAX_ITERATIONS):
        probs = sigmoid(features @ params)
        hessian = (
            features.T * weights * probs * (1 - probs)
        ) @ features + 1e-9 * np.eye(2)
        step = np.linalg.solve(hessian, features.T @ (weights * (probs - targets)))
        while log_loss(params - step) > log_loss(params):
            step /= 2
        params -= step
        if np.abs(step).max() < 1e-9:
            break
    return float(params[0]), float(params[1])
