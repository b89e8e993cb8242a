"""Learn an interpretable, ordered list of threshold rules by sequential covering.

Following Cohen, "Fast Effective Rule Induction" (1995), each rule is grown on two thirds of the examples using
information gain and pruned on the remaining third. The examples it covers are then removed, and the next rule is
learned from the rest.
"""

import operator
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

Examples = Mapping[str, np.ndarray]


class Threshold(NamedTuple):
    """The condition ``feature > value`` if ``above``, else ``feature <= value``."""

    feature: str
    above: bool
    value: float

    def holds(self, values: np.ndarray | Column) -> np.ndarray | Column:
        """Evaluate the condition on the given feature values."""
        return values > self.value if self.above else values <= self.value

    def __str__(self) -> str:
        return f"{self.feature} {'>' if self.above else '<='} {self.value:.4g}"


Rule = tuple[Threshold, ...]


@dataclass(frozen=True)
class DecisionList:
    """An ordered list of rules. A row is flagged by the first rule whose conditions all hold."""

    rules: tuple[Rule, ...] = ()

    def first_match(self) -> Column:
        """Build a CASE expression over the feature columns that returns the first matching rule as text, or null."""
        if not self.rules:
            return F.lit(None).cast("string")
        branches = [
            (
                reduce(
                    operator.and_, (cond.holds(F.col(cond.feature)) for cond in rule)
                ),
                " AND ".join(map(str, rule)),
            )
            for rule in self.rules
        ]
        return reduce(
            lambda acc, branch: acc.when(*branch), branches[1:], F.when(*branches[0])
        )


def learn_rules(
    examples: Examples, labels: np.ndarray, min_precision: float, min_support: int
) -> DecisionList:
    """Learn rules that cover the positive examples in ``labels``.

    Training stops at the first rule that covers fewer than ``min_support`` positives, or whose precision on the
    held-out pruning set is below ``min_precision``.
    """
    rules, remaining = [], np.arange(len(labels))
    while labels[remaining].any():
        by_label = remaining[np.argsort(labels[remaining], kind="stable")]
        grow_set = np.delete(by_label, slice(2, None, 3))
        prune_set = by_label[2::3]
        rule = _prune_rule(
            _grow_rule(examples, labels, grow_set), examples, labels, prune_set
        )
        covered = _covered_rows(rule, examples, remaining)
        holdout_covered = _covered_rows(rule, examples, prune_set)
        precision = labels[holdout_covered].mean() if len(holdout_covered) else 0
        if not rule or labels[covered].sum() < min_support or precision < min_precision:
            break
        rules.append(rule)
        remaining = np.setdiff1d(remaining, covered)
    return DecisionList(tuple(rules))


def _covered_rows(
    rule: Sequence[Threshold], examples: Examples, indices: np.ndarray
) -> np.ndarray:
    for cond in rule:
        indices = indices[cond.holds(examples[cond.feature][indices])]
    return indices


def _grow_rule(examples: Examples, labels: np.ndarray, indices: np.ndarray) -> Rule:
    """Greedily add the highest-gain condition until the rule has no false positives or no split has positive gain."""
    rule = []
    while labels[indices].any() and not labels[indices].all():
        candidates = [
            _find_best_split(feature, above, values[indices], labels[indices])
            for feature, values in examples.items()
            for above in (True, False)
            if np.ptp(values[indices]) > 0
        ]
        gain, _, cond = max(candidates, default=(0, 0, None))
        if gain <= 0:
            break
        rule.append(cond)
        indices = _covered_rows([cond], examples, indices)
    return tuple(rule)


def _find_best_split(
    feature: str, above: bool, values: np.ndarray, labels: np.ndarray
) -> tuple[float, float, Threshold]:
    """Return the information gain, relative gap width and condition of the best split between adjacent values."""
    distinct, inverse = np.unique(values, return_inverse=True)
    positives = np.cumsum(np.bincount(inverse, labels))[:-1]
    covered = np.cumsum(np.bincount(inverse))[:-1]
    if above:
        positives = labels.sum() - positives
        covered = len(values) - covered
    gains = positives * np.log2(np.maximum(positives, 1) / covered / labels.mean())
    low, high = distinct[gains.argmax() :][:2]
    split_value = min((low + high) / 2, np.nextafter(high, low))
    return (
        gains.max(),
        (high - low) / np.ptp(distinct),
        Threshold(feature, above, float(split_value)),
    )


def _prune_rule(
    rule: Rule, examples: Examples, labels: np.ndarray, indices: np.ndarray
) -> Rule:
    """Return the shortest rule prefix with the best smoothed precision on ``indices``, without redundant conditions."""

    def smoothed_precision(length: int) -> float:
        covered = _covered_rows(rule[:length], examples, indices)
        return (labels[covered].sum() + 1) / (len(covered) + 2)

    best_prefix = rule[
        : max(range(1, len(rule) + 1), key=smoothed_precision, default=0)
    ]
    return tuple({(cond.feature, cond.above): cond for cond in best_prefix}.values())
