"""Linear support vector machine training and probability calibration on a bounded sample."""

from __future__ import annotations

import logging
from collections.abc import Callable

import numpy as np

MAX_STEPS = 100

# Maps model outputs to the per-example loss and its first and second derivatives.
Loss = Callable[[np.ndarray], tuple[np.ndarray, np.ndarray, np.ndarray]]

_log = logging.getLogger(__name__)


def fit_svm(
    features: np.ndarray, labels: np.ndarray, cost: float
) -> tuple[np.ndarray, float]:
    """Fit weights and a bias by minimising squared hinge loss in the primal (Chapelle, 2007)."""
    signs = 2.0 * labels - 1

    def squared_hinge(outputs: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        slack = np.maximum(1 - signs * outputs, 0)
        return cost * slack**2, -2 * cost * signs * slack, 2 * cost * (slack > 0)

    return _fit_linear(features, squared_hinge, penalty=1.0)


def fit_sigmoid(margins: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Fit the Platt scaling slope and intercept that map margins to probabilities (Platt, 1999)."""
    n_positive = np.count_nonzero(labels)
    n_negative = np.count_nonzero(labels == 0)
    targets = np.where(
        labels, (n_positive + 1) / (n_positive + 2), 1 / (n_negative + 2)
    )

    def cross_entropy(logits: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        probs = sigmoid(logits)
        return (
            np.logaddexp(0, logits) - targets * logits,
            probs - targets,
            probs * (1 - probs),
        )

    slope, intercept = _fit_linear(margins[:, None], cross_entropy, penalty=1e-3)
    return float(slope[0]), intercept


def sigmoid(values: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return np.exp(-np.logaddexp(0, -values))


def _fit_linear(
    features: np.ndarray, loss: Loss, penalty: float
) -> tuple[np.ndarray, float]:
    """Fit an L2-regularised linear model using Newton's method with step halving.

    The penalty on the bias is negligible.
    """
    design = np.column_stack([features, np.ones(len(features))])
    penalties = np.append(np.full(features.shape[1], penalty), 1e-6)

    def objective(weights: np.ndarray) -> float:
        return loss(design @ weights)[0].sum() + penalties @ weights**2 / 2

    weights = np.zeros(design.shape[1])
    for _ in range(MAX_STEPS):
        _, derivatives, curvatures = loss(design @ weights)
        gradient = design.T @ derivatives + penalties * weights
        scaled = design[curvatures > 0]
        scaled *= np.sqrt(curvatures[curvatures > 0, None])
        step = np.linalg.solve(scaled.T @ scaled + np.diag(penalties), gradient)
        current_objective = objective(weights)
        if gradient @ step <= 1e-6 * (1 + current_objective):
            break
        while objective(weights - step) > current_objective:
            step /= 2
        weights -= step
    else:
        _log.warning("the linear fit did not converge in %d steps", MAX_STEPS)
    return weights[:-1], float(weights[-1])
