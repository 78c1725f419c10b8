"""Calibrate raw model scores into probabilities."""

from __future__ import annotations

import numpy as np


def fit_logistic(
    features: np.ndarray, labels: np.ndarray, l2_penalty: float = 0.1
) -> np.ndarray:
    """Fit Platt scaling with Newton's method. The L2 penalty keeps the weights finite on perfectly separable data."""
    weights = np.zeros(features.shape[1])
    while True:
        probabilities = sigmoid(features @ weights)
        hessian = (
            features.T * probabilities * (1 - probabilities)
        ) @ features + l2_penalty * np.eye(len(weights))
        step = np.linalg.solve(
            hessian, features.T @ (labels - probabilities) - l2_penalty * weights
        )
        weights += step / max(np.abs(features @ step).max(), 1)
        if np.abs(step).max() < 1e-6:
            return weights


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -log_odds))
