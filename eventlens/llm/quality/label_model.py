"""Estimate the accuracy of each rule from the agreement between rules alone.

Uses the Dawid-Skene model (1979): each text has a latent good or bad label, and the rules' votes
are conditionally independent given that label. Abstentions carry no information.
"""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import exp, lit, when

GOOD, ABSTAIN, BAD = 1, 0, -1

# Priors, each weighted as PRIOR_TEXTS pseudo-observations: most texts are good, and a rule rarely
# rejects a good text but detects only one of several kinds of bad text.
PRIOR_GOOD_SHARE = 0.8
PRIOR_ACCURACY_ON_GOOD = 0.98
PRIOR_ACCURACY_ON_BAD = 0.3
PRIOR_TEXTS = 10

TOLERANCE = 1e-9

# Vote patterns are collected to the driver; this limit caps them at about half a million.
MAX_RULES = 12


@dataclass(frozen=True)
class LabelModel:
    """The fraction of good texts and each rule's accuracy on good and bad texts."""

    good_share: float
    accuracy_on_good: np.ndarray
    accuracy_on_bad: np.ndarray

    def _log_odds(self) -> tuple[float, np.ndarray, np.ndarray]:
        """Return the prior log-odds of a good text and per-rule weights for GOOD and BAD votes."""
        prior = np.log(self.good_share / (1 - self.good_share))
        good_weights = np.log(self.accuracy_on_good / (1 - self.accuracy_on_bad))
        return (
            prior,
            good_weights,
            np.log((1 - self.accuracy_on_good) / self.accuracy_on_bad),
        )

    def posteriors(self, patterns: np.ndarray) -> np.ndarray:
        """Return the posterior probability of a good text for each row of votes."""
        prior, good_weights, bad_weights = self._log_odds()
        log_odds = (
            prior + (patterns == GOOD) @ good_weights + (patterns == BAD) @ bad_weights
        )
        return 1 / (1 + np.exp(-log_odds))

    def probability(self, votes: Column) -> Column:
        """Return the posterior probability of a good text from an array column of rule votes."""
        prior, good_weights, bad_weights = self._log_odds()
        log_odds = lit(float(prior))
        for rule_index, (good_weight, bad_weight) in enumerate(
            zip(good_weights.tolist(), bad_weights.tolist())
        ):
            vote = votes[rule_index]
            log_odds += (
                when(vote == GOOD, good_weight)
                .when(vote == BAD, bad_weight)
                .otherwise(0.0)
            )
        return 1 / (1 + exp(-log_odds))


def _maximisation_step(
    patterns: np.ndarray, good_counts: np.ndarray, bad_counts: np.ndarray
) -> LabelModel:
    """Return the MAP model given the expected counts of good and bad texts per vote pattern."""

    def estimate_rate(
        successes: np.ndarray, trials: np.ndarray, prior: float
    ) -> np.ndarray:
        return (successes + prior * PRIOR_TEXTS) / (trials + PRIOR_TEXTS)

    has_vote = patterns != ABSTAIN
    return LabelModel(
        float(
            estimate_rate(
                good_counts.sum(),
                good_counts.sum() + bad_counts.sum(),
                PRIOR_GOOD_SHARE,
            )
        ),
        estimate_rate(
            good_counts @ (patterns == GOOD),
            good_counts @ has_vote,
            PRIOR_ACCURACY_ON_GOOD,
        ),
        estimate_rate(
            bad_counts @ (patterns == BAD), bad_counts @ has_vote, PRIOR_ACCURACY_ON_BAD
        ),
    )


def fit_label_model(votes_df: DataFrame, rules: int) -> LabelModel:
    """Fit the label model to the `votes` column by expectation-maximisation.

    The fit needs only the count of each vote pattern, so the table is scanned once. A rule that
    performs worse than chance gets zero weight; its votes are never inverted.
    """
    if not 0 < rules <= MAX_RULES:
        raise ValueError(f"there must be 1 to {MAX_RULES} rules")
    histogram = sorted(votes_df.groupBy("votes").count().collect())
    patterns = np.array([row["votes"] for row in histogram], int).reshape(-1, rules)
    counts = np.array([row["count"] for row in histogram], float)

    model = _maximisation_step(patterns, 0 * counts, 0 * counts)
    previous_p_good = -1
    while (
        np.abs((p_good := model.posteriors(patterns)) - previous_p_good).max(initial=0)
        > TOLERANCE
    ):
        model = _maximisation_step(patterns, counts * p_good, counts * (1 - p_good))
        previous_p_good = p_good
    clamped_accuracy_on_bad = np.maximum(
        model.accuracy_on_bad, 1 - model.accuracy_on_good
    )
    return LabelModel(model.good_share, model.accuracy_on_good, clamped_accuracy_on_bad)
