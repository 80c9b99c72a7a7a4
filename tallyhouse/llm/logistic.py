"""Binary logistic regression on a bounded, in-memory sample."""

from __future__ import annotations

import numpy as np

MAX_STEPS = 50
TOLERANCE = 1e-8


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))


def fit_logistic(
    features: np.ndarray,
    labels: np.ndarray,
    penalty: float,
    prior: np.ndarray | None = None,
) -> np.ndarray:
    """Return the weights that minimize logistic loss plus ``penalty / 2 * ||weights - prior||^2``.

    Uses Newton's method with step halving until the loss decreases, which matters for perfectly separable labels.
    Empty input returns ``prior``, which defaults to zero.
    """
    prior = np.zeros(features.shape[1]) if prior is None else prior

    def loss(weights: np.ndarray) -> float:
        logits = features @ weights
        return np.sum(np.logaddexp(0, logits) - labels * logits) + penalty / 2 * np.sum(
            (weights - prior) ** 2
        )

    weights = prior
    for _ in range(MAX_STEPS):
        probs = sigmoid(features @ weights)
        gradient = features.T @ (probs - labels) + penalty * (weights - prior)
        hessian = (features.T * (probs * (1 - probs))) @ features + penalty * np.eye(
            len(prior)
        )
        step = np.linalg.solve(hessian, gradient)
        current_loss = loss(weights)
        while loss(weights - step) > current_loss and np.abs(step).max() > TOLERANCE:
            step /= 2
        weights = weights - step
        if np.abs(step).max() <= TOLERANCE:
            break
    return weights
