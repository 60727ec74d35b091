"""Combine noisy labeling function votes into soft labels and fit a classifier to them (Ratner et al., 2016)."""

from __future__ import annotations

import numpy as np

# Prior on each labeling function's accuracy, equivalent to four correct votes out of five.
PRIOR_RELIABILITY, PRIOR_VOTES = 0.8, 5


def compute_posteriors(votes: np.ndarray, reliabilities: np.ndarray) -> np.ndarray:
    """Return the positive-class probability for each row of votes (1, -1 or 0), assuming independent errors."""
    return _sigmoid(votes @ np.log(reliabilities / (1 - reliabilities)))


def estimate_reliabilities(
    votes: np.ndarray, counts: np.ndarray, max_steps: int = 1000
) -> np.ndarray:
    """Estimate each labeling function's accuracy, excluding abstentions.

    Uses expectation-maximisation over the rows of ``votes``, weighted by ``counts``.
    """
    reliabilities = np.full(votes.shape[1], PRIOR_RELIABILITY)
    total_votes = counts @ (votes != 0) + PRIOR_VOTES
    for _ in range(max_steps):
        posteriors = compute_posteriors(votes, reliabilities)
        expected_correct = (counts * posteriors) @ (votes > 0) + (
            counts * (1 - posteriors)
        ) @ (votes < 0)
        previous = reliabilities
        reliabilities = (
            expected_correct + PRIOR_RELIABILITY * PRIOR_VOTES
        ) / total_votes
        if np.abs(reliabilities - previous).max() < 1e-7:
            break
    return reliabilities


def fit_soft_labels(
    features: np.ndarray,
    targets: np.ndarray,
    prior: np.ndarray,
    l2_penalty: float = 0.1,
    steps: int = 200,
) -> np.ndarray:
    """Fit a logistic regression on rows of feature indices using AdaGrad, regularized towards ``prior``."""
    weights = prior.copy()
    squared_grad_sum = np.ones(len(prior))
    for _ in range(steps):
        errors = _sigmoid(weights[features].sum(axis=1)) - targets
        gradient = l2_penalty * (weights - prior)
        gradient += np.bincount(
            features.ravel(), np.repeat(errors, features.shape[1]), len(prior)
        )
        squared_grad_sum += gradient**2
        weights -= 0.5 * gradient / np.sqrt(squared_grad_sum)
    return weights


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)
