"""Decision lists of interpretable threshold rules, learned by sequential covering.

Each rule is grown on two thirds of the examples that no earlier rule covers and pruned on the other
third, as in Cohen, "Fast Effective Rule Induction" (1995).
"""

import operator
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Condition:
    """A `>` or `<=` threshold test on one feature. Missing values satisfy neither."""

    statistic: str
    above: bool
    threshold: float

    def __str__(self) -> str:
        return f"{self.statistic} {'>' if self.above else '<='} {self.threshold!r}"

    def holds(self, values: pd.Series | Column) -> pd.Series | Column:
        return values > self.threshold if self.above else values <= self.threshold


@dataclass(frozen=True)
class Rule:
    """A conjunction of conditions. Its string form is a Spark SQL predicate."""

    conditions: tuple[Condition, ...]

    def __str__(self) -> str:
        return " AND ".join(map(str, self.conditions))

    def covers(
        self, features: pd.DataFrame | Mapping[str, Column]
    ) -> pd.Series | Column:
        predicates = (cond.holds(features[cond.statistic]) for cond in self.conditions)
        return reduce(operator.and_, predicates)

    def column(self) -> Column:
        return self.covers(
            {cond.statistic: F.col(cond.statistic) for cond in self.conditions}
        )


@dataclass(frozen=True)
class DecisionList:
    """Ordered rules that predict the positive class. Rows that match no rule are negative."""

    rules: tuple[Rule, ...]

    def first_match(self) -> Column:
        """Build a CASE expression that returns the first matching rule as a string, or null."""
        initial = F.when(F.lit(False), F.lit(None).cast("string"))
        return reduce(
            lambda acc, rule: acc.when(rule.column(), str(rule)), self.rules, initial
        )


def learn_decision_list(
    features: pd.DataFrame,
    labels: Sequence[bool],
    min_precision: float = 0.8,
    min_covered: int = 3,
) -> DecisionList:
    """Learn rules one at a time to cover the rows of `features` with positive `labels`.

    Learning stops at the first rule that covers fewer than `min_covered` additional positives, or
    whose precision is below `min_precision`. Rows should be in random order.
    """
    rules, labels = [], np.asarray(labels, bool)
    while labels.any():
        rank_in_class = np.where(labels, labels.cumsum(), (~labels).cumsum())
        is_holdout = rank_in_class % 3 == 0
        conditions = _grow_rule(features[~is_holdout], labels[~is_holdout])
        if not conditions:
            break
        rule = _prune_rule(conditions, features[is_holdout], labels[is_holdout])
        covered = rule.covers(features).to_numpy()
        if labels[covered].sum() < max(min_covered, min_precision * covered.sum()):
            break
        rules.append(rule)
        features = features[~covered]
        labels = labels[~covered]
    return DecisionList(tuple(rules))


def _grow_rule(features: pd.DataFrame, labels: np.ndarray) -> list[Condition]:
    """Add the highest-gain condition until no negatives are covered or there is no more gain."""
    conditions = []
    while not labels.all():
        splits = (
            split
            for name in features
            for split in _find_best_splits(features[name], labels)
        )
        gain, condition = max(splits, key=operator.itemgetter(0), default=(0, None))
        if gain <= 0:
            break
        conditions.append(condition)
        covered = condition.holds(features[condition.statistic]).to_numpy()
        features, labels = features[covered], labels[covered]
    return conditions


def _find_best_splits(
    feature: pd.Series, labels: np.ndarray
) -> list[tuple[float, Condition]]:
    """Return the highest FOIL gain and its condition for each comparison direction."""
    values, rank = np.unique(feature.to_numpy(), return_inverse=True)
    if len(values) < 2:
        return []
    rows_below = np.bincount(rank).cumsum()[:-1]
    positives_below = np.bincount(rank, labels).cumsum()[:-1]
    counts_by_direction = {
        False: (rows_below, positives_below),
        True: (len(labels) - rows_below, labels.sum() - positives_below),
    }
    splits = []
    for above, (n_rows, n_positives) in counts_by_direction.items():
        gains = n_positives * np.log2(
            np.maximum(n_positives, 1) / n_rows / labels.mean()
        )
        best = gains.argmax()
        threshold = _round_number_between(float(values[best]), float(values[best + 1]))
        splits.append((gains[best], Condition(feature.name, above, threshold)))
    return splits


def _round_number_between(low: float, high: float) -> float:
    """Round the midpoint to the fewest digits that keep it in the middle half of the interval."""
    midpoint = (low + high) / 2
    rounded = (float(f"{midpoint:.{digits}g}") for digits in range(1, 17))
    return next(
        (value for value in rounded if abs(value - midpoint) <= (high - low) / 4), low
    )


def _prune_rule(
    conditions: list[Condition], features: pd.DataFrame, labels: np.ndarray
) -> Rule:
    """Keep the shortest prefix of `conditions` with the best smoothed precision on holdout rows."""

    def smoothed_precision(rule: Rule) -> float:
        covered_labels = labels[rule.covers(features).to_numpy()]
        return (covered_labels.sum() + 1) / (len(covered_labels) + 2)

    prefixes = [Rule(tuple(conditions[:end])) for end in range(1, len(conditions) + 1)]
    return max(prefixes, key=smoothed_precision)
