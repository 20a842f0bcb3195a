"""Weak-supervision label model that learns the accuracy of rules from their agreement alone.

Implements the model of Dawid and Skene (1979). Each rule votes good, votes bad or abstains, and has
separate accuracies on good and bad rows, because a rule that detects one defect is reliable when it
votes bad but often wrong when it votes good. Spark counts the rows per vote pattern; k rules give
at most 3^k patterns, and expectation-maximisation over these counts equals that over all rows.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import exp, lit, when

GOOD, ABSTAIN, BAD = 1, 0, -1

MAX_RULES = 12
MAX_ITERATIONS = 1_000
CONVERGENCE_TOLERANCE = 1e-7

# Priors for the model parameters, and their weight as a pseudo-count of rows.
PRIOR_GOOD_SHARE = 0.8
PRIOR_ON_GOOD = 0.97
PRIOR_ON_BAD = 0.4
PRIOR_ROWS = 20
# Lower bound on error rates, so that no single rule's vote is treated as certain.
MIN_ERROR_RATE = 0.01

VotePattern = tuple[int, ...]


@dataclass(frozen=True)
class LabelModel:
    """Model parameters: the fraction of good rows and each rule's per-class accuracy when voting."""

    good_share: float
    on_good: Sequence[float]
    on_bad: Sequence[float]

    def probability(self, votes: Column) -> Column:
        """Return the posterior probability that a row is good, given its array of votes."""
        log_odds = lit(self._prior_odds())
        for rule, weights in enumerate(self._vote_weights()):
            vote_weight = when(votes[rule] == GOOD, weights[GOOD]).when(
                votes[rule] == BAD, weights[BAD]
            )
            log_odds += vote_weight.otherwise(0.0)
        return 1 / (1 + exp(-log_odds))

    def posteriors(self, patterns: Sequence[VotePattern]) -> list[float]:
        """Return the posterior probability of the good class for each vote pattern."""
        weights = self._vote_weights()
        prior = self._prior_odds()
        log_odds = (
            prior + sum(w[vote] for w, vote in zip(weights, votes))
            for votes in patterns
        )
        return [1 / (1 + math.exp(-value)) for value in log_odds]

    def _prior_odds(self) -> float:
        return math.log(self.good_share / (1 - self.good_share))

    def _vote_weights(self) -> list[dict[int, float]]:
        return [
            {
                GOOD: math.log(sensitivity / (1 - specificity)),
                ABSTAIN: 0.0,
                BAD: math.log((1 - sensitivity) / specificity),
            }
            for sensitivity, specificity in zip(self.on_good, self.on_bad)
        ]


def fit_label_model(df: DataFrame, n_rules: int) -> LabelModel:
    """Fit the model to the `votes` arrays of all rows. Empty input returns the prior."""
    if n_rules > MAX_RULES:
        raise ValueError(
            f"more than {MAX_RULES} rules have too many patterns of votes to collect"
        )
    count_rows = sorted(df.groupBy("votes").count().collect())
    counts = {tuple(votes): count for votes, count in count_rows}
    # Initialise so that each BAD vote lowers the posterior, which prevents label switching.
    posteriors = [0.4 ** votes.count(BAD) for votes in counts]
    for _ in range(MAX_ITERATIONS):
        model = _maximise_likelihood(counts, posteriors, n_rules)
        posteriors, previous = model.posteriors(list(counts)), posteriors
        if all(
            abs(new - old) < CONVERGENCE_TOLERANCE
            for new, old in zip(posteriors, previous)
        ):
            break
    return model


def _maximise_likelihood(
    counts: Mapping[VotePattern, int], posteriors: Sequence[float], n_rules: int
) -> LabelModel:
    """Run the M-step: estimate the parameters from each pattern's probability of being good."""
    good_counts = {
        votes: count * posterior
        for (votes, count), posterior in zip(counts.items(), posteriors)
    }
    bad_counts = {votes: count - good_counts[votes] for votes, count in counts.items()}

    def estimate_accuracy(
        class_counts: Mapping[VotePattern, float], rule: int, label: int, prior: float
    ) -> float:
        n_correct = sum(
            count for votes, count in class_counts.items() if votes[rule] == label
        )
        n_votes = sum(
            count for votes, count in class_counts.items() if votes[rule] != ABSTAIN
        )
        return _smoothed_rate(n_correct, n_votes, prior)

    sensitivities = [
        estimate_accuracy(good_counts, rule, GOOD, PRIOR_ON_GOOD)
        for rule in range(n_rules)
    ]
    # Clamp at chance level: a rule may be uninformative, but its votes are never inverted.
    specificities = [
        max(
            estimate_accuracy(bad_counts, rule, BAD, PRIOR_ON_BAD),
            1 - sensitivities[rule],
        )
        for rule in range(n_rules)
    ]
    good_share = _smoothed_rate(
        sum(good_counts.values()), sum(counts.values()), PRIOR_GOOD_SHARE
    )
    return LabelModel(good_share, sensitivities, specificities)


def _smoothed_rate(count: float, total: float, prior: float) -> float:
    smoothed = (count + prior * PRIOR_ROWS) / (total + PRIOR_ROWS)
    return min(max(smoothed, MIN_ERROR_RATE), 1 - MIN_ERROR_RATE)
