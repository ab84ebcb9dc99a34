"""Interpolation weights bucketed by context frequency (Jelinek and Mercer, 1980).

The mixture components are the uniform distribution followed by the maximum-likelihood estimate of
each n-gram order. A token's bucket id has one digit per order, which is 0 for an unseen context.
Otherwise the unigram digit is 1, and each higher-order digit is the number of base-4 digits in
the context count.
"""

from typing import NamedTuple

import numpy as np

BUCKET_RADIX = 32

# Number of log2 bins for a component's probability relative to the token's best component.
BISECTION_STEPS = 16

# Pseudocount added to every component that is defined in a bucket.
PRIOR_TOKENS = 0.5
TOLERANCE = 1e-6


class ComponentEstimates(NamedTuple):
    """Per-token bucket ids and probabilities, with one row of probabilities per component."""

    buckets: np.ndarray
    probabilities: np.ndarray


def bucket_digit(context_counts: np.ndarray) -> np.ndarray:
    """Return the number of base-4 digits in each count: 0 for 0, 1 for 1-3, 2 for 4-15, etc."""
    return (np.frexp(context_counts)[1] + 1) // 2


def aggregate_estimates(
    estimates: ComponentEstimates,
) -> tuple[np.ndarray, np.ndarray, ComponentEstimates]:
    """Group similar tokens into cells and return the cell ids, sizes and summed estimates.

    The fit depends only on the ratios between a token's probabilities. Tokens in the same bucket
    whose ratios fall in the same log2 bins share a cell, which bounds the number of cells
    regardless of corpus size.
    """
    ratios = estimates.probabilities / estimates.probabilities.max(axis=0)
    keys = estimates.buckets
    for component in ratios:
        neg_log_ratios = -np.log2(np.maximum(component, 2.0 ** (1 - BISECTION_STEPS)))
        keys = keys * BISECTION_STEPS + neg_log_ratios.astype(np.int64)
    cells, inverse, sizes = np.unique(keys, return_inverse=True, return_counts=True)
    sums = np.array([np.bincount(inverse, component) for component in ratios])
    return (
        cells,
        sizes,
        ComponentEstimates(cells // BISECTION_STEPS ** len(ratios), sums),
    )


def fit_weights(cells: ComponentEstimates, sizes: np.ndarray) -> np.ndarray:
    """Fit weights per component and bucket by expectation-maximisation on held-out tokens.

    Components with an unseen context get zero weight, so each bucket's mixture remains a valid
    distribution. A bucket with no held-out tokens falls back to the nearest observed bucket with
    the same components, or to uniform weights if there is none.
    """
    order = len(cells.probabilities) - 1
    digits = np.indices((2, *[BUCKET_RADIX] * (order - 1))).reshape(order, -1)
    is_defined = np.vstack([np.ones_like(digits[0]), digits > 0])
    weights = is_defined / is_defined.sum(axis=0)

    observed_buckets, inverse = np.unique(cells.buckets, return_inverse=True)
    prior = PRIOR_TOKENS * is_defined[:, observed_buckets]
    fitted = weights[:, observed_buckets]
    previous = 0
    while np.abs(fitted - previous).max(initial=0) > TOLERANCE:
        responsibilities = fitted[:, inverse] * cells.probabilities
        responsibilities *= sizes / responsibilities.sum(axis=0)
        expected_counts = prior + [
            np.bincount(inverse, component) for component in responsibilities
        ]
        fitted, previous = expected_counts / expected_counts.sum(axis=0), fitted

    min_distances = np.full(digits.shape[1], np.inf)
    for bucket, bucket_weights in zip(observed_buckets, fitted.T):
        distances = np.abs(digits - digits[:, [bucket]]).sum(axis=0)
        is_closer = (distances < min_distances) & (
            is_defined == is_defined[:, [bucket]]
        ).all(axis=0)
        weights[:, is_closer], min_distances[is_closer] = (
            bucket_weights[:, None],
            distances[is_closer],
        )
    return weights


def mix(estimates: ComponentEstimates, weights: np.ndarray) -> np.ndarray:
    """Return the interpolated probability of each token."""
    pairs = zip(weights, estimates.probabilities)
    return sum(weight[estimates.buckets] * probability for weight, probability in pairs)
