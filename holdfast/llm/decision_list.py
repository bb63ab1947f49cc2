"""Learn an ordered list of threshold rules by sequential covering, based on Cohen's RIPPER."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql.functions import lit, when

from holdfast.functions.predicates import all_of

_FOLDS = 3


@dataclass(frozen=True)
class Condition:
    """A threshold test on one statistic: ``>`` if ``above`` is true, otherwise ``<=``."""

    statistic: str
    above: bool
    threshold: float

    def holds(self, statistics):
        """Evaluate the condition on a pandas DataFrame or a mapping of names to Spark columns."""
        values = statistics[self.statistic]
        return values > self.threshold if self.above else values <= self.threshold

    def __str__(self) -> str:
        return f"{self.statistic} {'>' if self.above else '<='} {self.threshold:.4g}"


Rule = tuple[Condition, ...]


@dataclass(frozen=True)
class DecisionList:
    """Ordered rules for the positive class. The first matching rule explains the prediction."""

    rules: tuple[Rule, ...]

    @classmethod
    def learn(
        cls,
        statistics: pd.DataFrame,
        labels: Sequence[bool],
        min_precision: float = 0.8,
        min_covered: int = 3,
    ) -> "DecisionList":
        """Learn rules for the uncovered positive rows until no candidate rule qualifies.

        Each candidate is grown on two of three folds and pruned on the holdout fold, rotating
        through all three. The best candidate is kept among those that cover at least
        ``min_covered`` positive rows and reach ``min_precision`` both overall and on the holdout.
        The input rows should be in random order.
        """
        labels, rules = np.asarray(labels, bool), []
        while labels.any():
            folds = np.where(labels, np.cumsum(labels), np.cumsum(~labels)) % _FOLDS
            scores = {}
            for holdout in (folds == fold for fold in range(_FOLDS)):
                unpruned_rule = _grow_rule(statistics[~holdout], labels[~holdout])
                rule = _prune_rule(unpruned_rule, statistics[holdout], labels[holdout])
                covered = _covers(rule, statistics)
                true_positives = labels[covered].sum()
                subsets = labels[covered], labels[covered & holdout]
                meets_precision = all(
                    len(subset) and subset.mean() >= min_precision for subset in subsets
                )
                if rule and meets_precision and true_positives >= min_covered:
                    scores[rule] = 2 * true_positives - covered.sum() - len(rule)
            if not scores:
                break
            # A later condition with the same statistic and direction supersedes the earlier one.
            tightest = {
                (cond.statistic, cond.above): cond
                for cond in max(scores, key=scores.get)
            }
            rules.append(tuple(tightest.values()))
            uncovered = ~_covers(rules[-1], statistics)
            statistics = statistics[uncovered]
            labels = labels[uncovered]
        return cls(tuple(rules))

    def first_match(self, statistics: Mapping[str, Column]) -> Column:
        """Build a CASE expression for the text of the first matching rule, or null if none match."""
        case = when(lit(False), lit(""))
        for rule in self.rules:
            matches = all_of(condition.holds(statistics) for condition in rule)
            case = case.when(matches, " AND ".join(map(str, rule)))
        return case


def _covers(rule: Rule, statistics: pd.DataFrame) -> np.ndarray:
    covered = np.ones(len(statistics), bool)
    for condition in rule:
        covered &= condition.holds(statistics).to_numpy()
    return covered


def _grow_rule(statistics: pd.DataFrame, labels: np.ndarray) -> Rule:
    """Greedily add the highest-gain condition until only positives are covered or gain stops."""
    rule = ()
    while labels.any() and not labels.all():
        splits = [
            _find_best_threshold(name, above, values.to_numpy(), labels)
            for name, values in statistics.items()
            if values.min() < values.max()
            for above in (True, False)
        ]
        gain, _, condition = max(
            splits, key=lambda split: split[:2], default=(0, 0, None)
        )
        if gain <= 0:
            break
        rule += (condition,)
        covered = _covers((condition,), statistics)
        statistics, labels = statistics[covered], labels[covered]
    return rule


def _find_best_threshold(
    name: str, above: bool, values: np.ndarray, labels: np.ndarray
) -> tuple[float, float, Condition]:
    """Return the best threshold's FOIL gain, margin in standard deviations, and condition."""
    levels, codes = np.unique(values, return_inverse=True)
    n_covered = np.cumsum(np.bincount(codes))[:-1]
    n_positive = np.cumsum(np.bincount(codes, labels))[:-1]
    if above:
        n_covered = len(values) - n_covered
        n_positive = labels.sum() - n_positive
    gains = n_positive * np.log2(np.maximum(n_positive, 1) / n_covered / labels.mean())
    best = gains.argmax()
    low, high = levels[best], levels[best + 1]
    return (
        gains[best],
        (high - low) / values.std(),
        Condition(name, above, float(low + high) / 2),
    )


def _prune_rule(rule: Rule, statistics: pd.DataFrame, labels: np.ndarray) -> Rule:
    """Drop trailing conditions that do not improve Laplace-smoothed precision on holdout rows."""

    def smoothed_precision(prefix: Rule) -> float:
        covered = _covers(prefix, statistics)
        return (labels[covered].sum() + 1) / (covered.sum() + 2)

    return max(
        (rule[:count] for count in range(1, len(rule) + 1)),
        key=smoothed_precision,
        default=(),
    )
