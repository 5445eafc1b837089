"""Logistic regression on a sample that fits in memory."""

import numpy as np


def sigmoid(margins: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * margins)


def minimise_logistic_loss(
    features: np.ndarray, ridge: float, prior: np.ndarray | None = None
) -> np.ndarray:
    """Fit L2-regularised logistic regression weights using the damped Newton method.

    Minimises ``mean(log(1 + exp(-features @ w))) + ridge / 2 * |w - prior|^2``. Each row is treated
    as a positive example; negate a row to make it a negative one. Empty input returns the prior,
    which defaults to zero.
    """
    weights = prior = np.zeros(features.shape[1]) if prior is None else prior
    if not len(features):
        return weights

    def compute_loss(w: np.ndarray) -> float:
        return (
            np.logaddexp(0, -(features @ w)).mean()
            + ridge / 2 * ((w - prior) ** 2).sum()
        )

    for _ in range(50):
        residuals = sigmoid(-(features @ weights))
        gradient = ridge * (weights - prior) - residuals @ features / len(features)
        hessian = (
            (features.T * (residuals * (1 - residuals))) @ features / len(features)
        )
        step = np.linalg.solve(hessian + ridge * np.eye(len(weights)), gradient)
        if gradient @ step < 1e-12:
            break
        current_loss = compute_loss(weights)
        while compute_loss(weights - step) > current_loss:
            step /= 2
        weights = weights - step
    return weights
