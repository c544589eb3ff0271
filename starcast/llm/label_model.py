"""Estimate labeler accuracy from agreement between labelers, without ground-truth labels.

The model assumes equal class priors, and that each labeler that votes is correct with its own probability,
its *reliability*, independently of the others (Dawid and Skene, "Maximum Likelihood Estimation of Observer
Error-Rates Using the EM Algorithm"; Ratner et al., "Data Programming").
"""

import numpy as np

# Prior reliability of each labeler, and the strength of that prior as a pseudo-count of spans.
PRIOR_RELIABILITY = 0.85
PRIOR_VOTES = 20
# Estimates are clipped so that no labeler is treated as worse than chance or as always correct.
MIN_RELIABILITY = 0.5
MAX_RELIABILITY = 0.999

_MAX_ITERATIONS = 1_000
_TOLERANCE = 1e-8


def estimate_reliabilities(
    votes: np.ndarray, counts: np.ndarray, is_known_positive: np.ndarray
) -> np.ndarray:
    """Compute the MAP estimate of each labeler's reliability by expectation-maximisation.

    Args:
        votes: Matrix of 1, -1 and 0 (abstain), with one row per vote pattern and one column per labeler.
        counts: Number of spans with each pattern.
        is_known_positive: Whether a pattern's spans are known to be positive.
    """
    # A vote with no other vote or known label to compare against carries no information about its labeler.
    weights = counts * (np.count_nonzero(votes, axis=1) + is_known_positive > 1)
    reliabilities = np.full(votes.shape[1], PRIOR_RELIABILITY)
    for _ in range(_MAX_ITERATIONS):
        p_positive = soft_labels(votes, reliabilities, is_known_positive)[:, None]
        n_correct = (
            weights @ ((votes > 0) * p_positive + (votes < 0) * (1 - p_positive))
            + PRIOR_VOTES * PRIOR_RELIABILITY
        )
        previous = reliabilities
        reliabilities = np.clip(
            n_correct / (weights @ np.abs(votes) + PRIOR_VOTES),
            MIN_RELIABILITY,
            MAX_RELIABILITY,
        )
        if np.abs(reliabilities - previous).max(initial=0) < _TOLERANCE:
            break
    return reliabilities


def soft_labels(
    votes: np.ndarray, reliabilities: np.ndarray, is_known_positive: np.ndarray
) -> np.ndarray:
    """Return the probability of the positive class for each row of votes."""
    return np.where(is_known_positive, 1, logistic(votes @ log_odds(reliabilities)))


def log_odds(probabilities: np.ndarray | float) -> np.ndarray:
    """Convert probabilities to log odds, the inverse of :func:`logistic`."""
    return np.log(probabilities / (1 - probabilities))


def logistic(logits: np.ndarray | float) -> np.ndarray:
    """Convert log odds to probabilities."""
    return (1 + np.tanh(logits / 2)) / 2
