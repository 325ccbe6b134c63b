"""Weak supervision label model, fitted to vote pattern counts from noisy labelers without ground truth.

Labeler errors are assumed to be independent (Dawid and Skene, 1979). The aggregated votes are then used to train a
classifier (Ratner et al., "Data Programming", 2016). Inputs have one row per distinct pattern, not per example.
"""

import numpy as np

# Prior on labeler reliability, and its strength as a pseudo-count of votes.
PRIOR_RELIABILITY = 0.8
PRIOR_VOTES = 20

# Clip estimates so that no labeler is treated as perfect or as no better than chance.
_RELIABILITY_RANGE = (0.55, 0.995)
_TOLERANCE = 1e-9


def estimate_reliabilities(
    votes: np.ndarray, counts: np.ndarray, max_iterations: int = 1000
) -> np.ndarray:
    """Estimate each labeler's accuracy, excluding abstentions, by expectation-maximisation.

    ``votes`` has one column per labeler: 1, -1 or 0 (abstain). Single-vote patterns are uninformative and are ignored.
    """
    has_multiple_votes = np.count_nonzero(votes, axis=1) > 1
    votes = votes[has_multiple_votes]
    counts = counts[has_multiple_votes]
    reliabilities = np.full(votes.shape[1], PRIOR_RELIABILITY)
    for _ in range(max_iterations):
        posterior = sigmoid(votes @ log_odds(reliabilities))
        expected_correct = (counts * posterior) @ (votes > 0) + (
            counts * (1 - posterior)
        ) @ (votes < 0)
        estimate = (expected_correct + PRIOR_VOTES * PRIOR_RELIABILITY) / (
            counts @ (votes != 0) + PRIOR_VOTES
        )
        previous = reliabilities
        reliabilities = estimate.clip(*_RELIABILITY_RANGE)
        if np.allclose(previous, reliabilities, rtol=0, atol=_TOLERANCE):
            break
    return reliabilities


def soft_labels(votes: np.ndarray, reliabilities: np.ndarray) -> np.ndarray:
    """Return the positive-class probability of each pattern, or 0 for patterns with no positive vote."""
    return sigmoid(votes @ log_odds(reliabilities)) * (votes > 0).any(axis=1)


def fit_logistic(
    features: np.ndarray, labels: np.ndarray, counts: np.ndarray, prior: np.ndarray
) -> np.ndarray:
    """Fit logistic regression to soft labels by damped Newton steps, with a unit Gaussian prior around ``prior``."""

    def loss(weights: np.ndarray) -> float:
        logits = features @ weights
        return (
            counts @ (np.logaddexp(0, logits) - labels * logits)
            + np.sum((weights - prior) ** 2) / 2
        )

    weights, step = prior, np.inf
    while np.abs(step).max() > _TOLERANCE:
        predictions = sigmoid(features @ weights)
        hessian = features.T * (
            counts * predictions * (1 - predictions)
        ) @ features + np.eye(len(prior))
        step = np.linalg.solve(
            hessian, features.T @ (counts * (predictions - labels)) + weights - prior
        )
        while loss(weights - step) >= loss(weights) and np.abs(step).max() > _TOLERANCE:
            step = step / 2
        weights = weights - step
    return weights


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Convert log-odds to probabilities without overflow."""
    return np.exp(-np.logaddexp(0, -logits))


def log_odds(probabilities: np.ndarray) -> np.ndarray:
    """Convert probabilities to log-odds."""
    return np.log(probabilities / (1 - probabilities))
