"""Estimate the accuracy of labeling rules from their agreement alone (Dawid and Skene, 1979).

Each rule labels a document as good or bad, or abstains. Accuracy is estimated per class, because a rule that detects
one kind of low-quality text is nearly always right on good documents and mostly wrong on other kinds of bad ones.
Expectation-maximization (EM) needs only the document count for each combination of votes.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

GOOD, ABSTAIN, BAD = 1, 0, -1

MAX_VOTE_PATTERNS = 200_000

# Priors, weighted by a pseudo-count of _PRIOR_DOCUMENTS. They also break the symmetry between the two classes.
_PRIOR_SHARE_GOOD = 0.8
_PRIOR_ON_GOOD = 0.97
_PRIOR_ON_BAD = 0.5
_PRIOR_DOCUMENTS = 10
_TOLERANCE = 1e-6


@dataclass(frozen=True)
class LabelModel:
    share_good: float
    accuracy_on_good: Sequence[float]
    accuracy_on_bad: Sequence[float]

    @classmethod
    def fit(cls, df: DataFrame, votes: Sequence[Column]) -> LabelModel:
        """Fit on all rows by running EM to convergence. Spark counts the vote patterns (at most 3^rules)."""
        counts_df = df.groupBy(
            *[vote.alias(f"vote_{rule}") for rule, vote in enumerate(votes)]
        ).count()
        pattern_counts = {
            tuple(row[:-1]): row[-1]
            for row in sorted(counts_df.limit(MAX_VOTE_PATTERNS + 1).collect())
        }
        if len(pattern_counts) > MAX_VOTE_PATTERNS:
            raise ValueError(
                f"the rules vote in more than {MAX_VOTE_PATTERNS} combinations; use fewer rules"
            )
        model = cls(
            _PRIOR_SHARE_GOOD,
            [_PRIOR_ON_GOOD] * len(votes),
            [_PRIOR_ON_BAD] * len(votes),
        )
        while True:
            previous_model = model
            model = model._improved(pattern_counts)
            if (
                math.dist(previous_model._parameters(), model._parameters())
                < _TOLERANCE
            ):
                return model

    def probability_good(self, votes: Sequence[Column]) -> Column:
        """Return the posterior probability that a document is good, which is ``share_good`` if all rules abstain."""
        log_likelihood_ratios = [
            F.when(vote == GOOD, self._evidence(rule, GOOD))
            .when(vote == BAD, self._evidence(rule, BAD))
            .otherwise(0)
            for rule, vote in enumerate(votes)
        ]
        return 1 / (
            1 + F.exp(-sum(log_likelihood_ratios, F.lit(self._prior_log_odds())))
        )

    def _improved(self, pattern_counts: Mapping[tuple[int, ...], int]) -> LabelModel:
        good_counts = {
            votes: count * self._posterior(votes)
            for votes, count in pattern_counts.items()
        }
        bad_counts = {
            votes: count - good_counts[votes] for votes, count in pattern_counts.items()
        }
        rules = range(len(self.accuracy_on_good))
        return LabelModel(
            _smoothed_ratio(
                sum(good_counts.values()),
                sum(pattern_counts.values()),
                _PRIOR_SHARE_GOOD,
            ),
            [
                _estimate_accuracy(good_counts, rule, GOOD, _PRIOR_ON_GOOD)
                for rule in rules
            ],
            [
                _estimate_accuracy(bad_counts, rule, BAD, _PRIOR_ON_BAD)
                for rule in rules
            ],
        )

    def _posterior(self, votes: Sequence[int]) -> float:
        log_likelihood_ratio = sum(
            self._evidence(rule, vote)
            for rule, vote in enumerate(votes)
            if vote in (GOOD, BAD)
        )
        return (1 + math.tanh((self._prior_log_odds() + log_likelihood_ratio) / 2)) / 2

    def _evidence(self, rule: int, vote: int) -> float:
        sensitivity = self.accuracy_on_good[rule]
        specificity = self.accuracy_on_bad[rule]
        return math.log(
            sensitivity / (1 - specificity)
            if vote == GOOD
            else (1 - sensitivity) / specificity
        )

    def _prior_log_odds(self) -> float:
        return math.log(self.share_good / (1 - self.share_good))

    def _parameters(self) -> list[float]:
        return [self.share_good, *self.accuracy_on_good, *self.accuracy_on_bad]


def _estimate_accuracy(
    expected_counts: Mapping[tuple[int, ...], float],
    rule: int,
    label: int,
    prior: float,
) -> float:
    correct, incorrect = (
        sum(n for votes, n in expected_counts.items() if votes[rule] == vote)
        for vote in (label, -label)
    )
    return _smoothed_ratio(correct, correct + incorrect, prior)


def _smoothed_ratio(count: float, total: float, prior: float) -> float:
    return (count + _PRIOR_DOCUMENTS * prior) / (total + _PRIOR_DOCUMENTS)
