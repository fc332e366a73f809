"""Logistic regression on a small number of features, used for score calibration."""

import numpy as np

NEWTON_STEPS = 50


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Convert log-odds to probabilities."""
    return (1 + np.tanh(logits / 2)) / 2


def fit_logistic(
    features: np.ndarray,
    targets: np.ndarray,
    sample_weights: np.ndarray,
    l2_penalty: float,
) -> np.ndarray:
    """Fit a weighted, L2-regularized logistic regression by Newton's method and return its weights."""

    def loss(weights: np.ndarray) -> float:
        logits = features @ weights
        return (
            sample_weights @ (np.logaddexp(0, logits) - targets * logits)
            + l2_penalty * weights @ weights / 2
        )

    weights, penalty_matrix = np.zeros(features.shape[1]), l2_penalty * np.eye(
        features.shape[1]
    )
    for _ in range(NEWTON_STEPS):
        probs = sigmoid(features @ weights)
        hessian = (
            features.T * (sample_weights * probs * (1 - probs)) @ features
            + penalty_matrix
        )
        neg_gradient = (
            features.T @ (sample_weights * (targets - probs)) - penalty_matrix @ weights
        )
        step = np.linalg.solve(hessian, neg_gradient)
        weights = min(
            (weights + step / 4**n_backtracks for n_backtracks in range(4)), key=loss
        )
    return weights
