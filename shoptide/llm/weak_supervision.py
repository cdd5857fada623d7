"""Weak supervision from labeler votes. Both models are fitted to counts of distinct patterns, not individual examples."""

import numpy as np

from shoptide.llm.arrays import sigmoid

# The prior accuracy of a labeler, and the strength of that prior as a pseudo-count.
_PRIOR_RELIABILITY, _PRIOR_CASES = 0.85, 20
# Labelers are assumed to be better than chance but not perfect.
_RELIABILITY_RANGE = 0.6, 0.995
_MAX_PASSES, _TOLERANCE = 500, 1e-8


def estimate_reliabilities(
    votes: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Estimate each labeler's accuracy, excluding abstentions, and the probability that each vote pattern is positive.

    Uses expectation-maximization for the model of Dawid and Skene (1979) with one parameter per
    labeler: the more a labeler agrees with the others, the higher its weight.
    """
    reliabilities = np.full(votes.shape[1], _PRIOR_RELIABILITY)
    for _ in range(_MAX_PASSES):
        positive_probs = sigmoid(votes @ np.log(reliabilities / (1 - reliabilities)))
        expected_correct = (counts * positive_probs) @ (votes > 0) + (
            counts * (1 - positive_probs)
        ) @ (votes < 0)
        estimates = (expected_correct + _PRIOR_RELIABILITY * _PRIOR_CASES) / (
            counts @ (votes != 0) + _PRIOR_CASES
        )
        reliabilities, previous = estimates.clip(*_RELIABILITY_RANGE), reliabilities
        if np.abs(reliabilities - previous).max() < _TOLERANCE:
            break
    return reliabilities, positive_probs


def fit_logistic(
    features: np.ndarray, targets: np.ndarray, counts: np.ndarray, prior: np.ndarray
) -> np.ndarray:
    """Fit count-weighted logistic regression coefficients by Newton's method, L2-regularized toward ``prior``."""
    weights = prior.astype(float)
    for _ in range(_MAX_PASSES):
        predicted = sigmoid(features @ weights)
        gradient = features.T @ (counts * (predicted - targets)) + weights - prior
        hessian = features.T * (
            counts * predicted * (1 - predicted)
        ) @ features + np.eye(len(weights))
        step = np.linalg.solve(hessian, gradient)
        weights -= step / max(1, np.abs(features @ step).max(initial=0))
        if np.abs(step).max(initial=0) < _TOLERANCE:
            break
    return weights
