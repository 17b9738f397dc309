"""Weak supervision from labeling function votes (Ratner et al., 2016), using counts pre-aggregated in Spark."""

import numpy as np

# The prior accuracy of each labeling function, and the prior's weight as a pseudo-count of votes.
PRIOR_ACCURACY, PRIOR_VOTES = 0.8, 20
# Assume labeling functions beat chance, which makes the two classes identifiable, but are never perfect.
ACCURACY_RANGE = (0.55, 0.99)
MAX_STEPS, CONVERGED = 200, 1e-7


def compute_posteriors(votes: np.ndarray, accuracies: np.ndarray) -> np.ndarray:
    """Return the positive-class probability for each row of votes (1, -1, or 0 to abstain), with a uniform prior."""
    return _sigmoid(votes @ np.log(accuracies / (1 - accuracies)))


def estimate_accuracies(votes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Estimate labeling function accuracies by expectation-maximisation from distinct vote rows and their counts."""
    accuracies = np.full(votes.shape[1], PRIOR_ACCURACY)
    for _ in range(MAX_STEPS):
        posteriors = compute_posteriors(votes, accuracies)
        expected_correct = (counts * posteriors) @ (votes > 0) + (
            counts * (1 - posteriors)
        ) @ (votes < 0)
        smoothed = (expected_correct + PRIOR_ACCURACY * PRIOR_VOTES) / (
            counts @ (votes != 0) + PRIOR_VOTES
        )
        accuracies, previous_accuracies = np.clip(smoothed, *ACCURACY_RANGE), accuracies
        if np.abs(accuracies - previous_accuracies).max() < CONVERGED:
            break
    return accuracies


def fit_logistic(
    features: np.ndarray,
    targets: np.ndarray,
    counts: np.ndarray,
    l2_penalty: np.ndarray,
) -> np.ndarray:
    """Fit a logistic regression to soft labels using Newton's method, with a per-weight L2 penalty."""
    weights = np.zeros(features.shape[1])
    for _ in range(MAX_STEPS):
        predicted = _sigmoid(features @ weights)
        gradient = features.T @ (counts * (predicted - targets)) + l2_penalty * weights
        hessian = (
            features.T * (counts * predicted * (1 - predicted))
        ) @ features + np.diag(l2_penalty)
        step = np.linalg.solve(hessian, gradient)
        weights -= step / max(1, np.abs(step).max())
        if np.abs(step).max() < CONVERGED:
            break
    return weights


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(logits / 2)) / 2
