"""Solvers for linear models on scaled binary features."""

import math
from collections.abc import Callable, Sequence

import numpy as np

# Takes a row's dual variable, margin and squared norm, plus the cost parameter, and returns the optimal dual value.
DualStep = Callable[[float, float, float, float], float]

# Value of the constant intercept feature. A large value keeps regularization of the bias negligible.
_BIAS_FEATURE = 10.0
_MAX_EPOCHS = 30
_MARGIN_TOLERANCE = 0.02


def dual_coordinate_descent(
    rows: Sequence[np.ndarray],
    labels: np.ndarray,
    scales: np.ndarray,
    step: DualStep,
    cost: float,
) -> tuple[np.ndarray, float]:
    """Minimize ``0.5 * ||w||^2 + cost * loss`` by updating one row's dual variable at a time.

    Each row lists its active feature indices, and ``scales`` holds the feature values. Returns ``(weights, bias)``.
    Weights are premultiplied by the scales, so a margin is the bias plus the sum of the active weights.
    """
    squared_scales = scales**2
    norms = [float(squared_scales[row].sum()) + _BIAS_FEATURE**2 for row in rows]
    weights = np.zeros(len(scales))
    bias = 0.0
    duals = [0.0] * len(rows)
    rng = np.random.default_rng(0)
    for _ in range(_MAX_EPOCHS):
        max_margin_change = 0.0
        for index in rng.permutation(len(rows)):
            row, sign = rows[index].astype(np.intp), 1 if labels[index] else -1
            delta = (
                step(
                    duals[index],
                    sign * (float(weights[row].sum()) + bias),
                    norms[index],
                    cost,
                )
                - duals[index]
            )
            if delta:
                duals[index] += delta
                weights[row] += sign * delta * squared_scales[row]
                bias += sign * delta * _BIAS_FEATURE**2
                max_margin_change = max(max_margin_change, abs(delta) * norms[index])
        if max_margin_change < _MARGIN_TOLERANCE:
            break
    return weights, bias


def hinge_step(dual: float, margin: float, norm: float, cost: float) -> float:
    """Compute the hinge loss update: the dual value that gives a margin of 1, clipped to ``[0, cost]``."""
    return min(max(dual + (1 - margin) / norm, 0.0), cost)


def logistic_step(dual: float, margin: float, norm: float, cost: float) -> float:
    """Compute the logistic loss update by bisecting for the margin where the dual value matches the loss gradient."""
    low, high = -30.0, 30.0
    while high - low > 1e-4:
        mid = (low + high) / 2
        new_dual = cost / (1 + math.exp(mid))
        low, high = (
            (mid, high) if margin + (new_dual - dual) * norm > mid else (low, mid)
        )
    return new_dual


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    """Convert log odds to probabilities."""
    return np.exp(-np.logaddexp(0.0, -log_odds))


def platt_slope(margins: np.ndarray, labels: np.ndarray) -> float:
    """Fit the Platt scaling slope (at least 1) that maps held-out margins to log odds, using smoothed targets."""
    positives = labels.sum()
    negatives = len(labels) - labels.sum()
    targets = np.where(labels, (positives + 1) / (positives + 2), 1 / (negatives + 2))
    slopes = np.geomspace(1, 30, 60)
    log_odds = np.outer(slopes, margins)
    return float(
        slopes[(np.logaddexp(0.0, log_odds) - targets * log_odds).sum(axis=1).argmin()]
    )
