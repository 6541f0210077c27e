"""Decision lists by sequential covering with reduced-error pruning (Cohen, 1995)."""

import operator
from collections.abc import Mapping
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql.functions import lit, when

_GROW_SET_FRACTION = 2 / 3
# Stop early after this many consecutive candidate rules are rejected.
_PATIENCE = 3


class Condition(NamedTuple):
    """``feature > threshold`` if ``above``, else ``feature <= threshold``."""

    feature: str
    above: bool
    threshold: float

    def test(self, features: pd.DataFrame | Mapping[str, Column]) -> pd.Series | Column:
        value = features[self.feature]
        return value > self.threshold if self.above else value <= self.threshold

    def __str__(self) -> str:
        return f"{self.feature} {'>' if self.above else '<='} {self.threshold:.4g}"


class Rule(tuple[Condition, ...]):
    """A conjunction of conditions."""

    def test(self, features: pd.DataFrame | Mapping[str, Column]) -> pd.Series | Column:
        return reduce(operator.and_, (condition.test(features) for condition in self))

    def __str__(self) -> str:
        return " AND ".join(map(str, self))


@dataclass(frozen=True)
class RuleLearnerSettings:
    """Hyperparameters for rule learning.

    A rule must cover at least ``min_covered`` positive examples and reach ``min_precision``.
    """

    max_rules: int = 12
    max_conditions: int = 4
    min_covered: int = 2
    min_precision: float = 0.8
    seed: int = 0


def first_matching_rule(rules: list[Rule], features: Mapping[str, Column]) -> Column:
    """Build one CASE expression that returns the text of the first matching rule, or null."""
    if not rules:
        return lit(None).cast("string")
    first, *rest = ((rule.test(features), str(rule)) for rule in rules)
    return reduce(lambda acc, branch: acc.when(*branch), rest, when(*first))


def learn_rules(
    features: pd.DataFrame,
    labels: np.ndarray,
    settings: RuleLearnerSettings = RuleLearnerSettings(),
) -> list[Rule]:
    """Learn ordered rules for the positive class, fitting each on the rows not yet covered."""
    rng = np.random.default_rng(settings.seed)
    rules = []
    failures = 0
    while len(rules) < settings.max_rules and failures < _PATIENCE and labels.any():
        grow_mask = _stratified_split_mask(rng, labels)
        rule = _grow_rule(
            features[grow_mask], labels[grow_mask], settings.max_conditions
        )
        rule = _prune_rule(rule, features[~grow_mask], labels[~grow_mask])
        matches = rule.test(features).to_numpy() if rule else np.zeros_like(labels)
        if _meets_rule_thresholds(
            labels[matches], labels[matches & ~grow_mask], settings
        ):
            rules.append(rule)
            features = features[~matches]
            labels = labels[~matches]
            failures = 0
        else:
            failures += 1
    return rules


def _stratified_split_mask(rng: np.random.Generator, labels: np.ndarray) -> np.ndarray:
    mask = np.zeros_like(labels)
    for class_indices in (np.flatnonzero(labels), np.flatnonzero(~labels)):
        mask[
            rng.permutation(class_indices)[
                : round(len(class_indices) * _GROW_SET_FRACTION)
            ]
        ] = True
    return mask


def _grow_rule(features: pd.DataFrame, labels: np.ndarray, max_conditions: int) -> Rule:
    """Greedily add the condition with the highest FOIL gain until only positives are covered."""
    conditions = []
    while len(conditions) < max_conditions and not labels.all():
        candidates = [
            candidate
            for name, values in features.items()
            for candidate in _find_best_conditions(name, values.to_numpy(), labels)
        ]
        gain, _, best = max(candidates, default=(0, 0, None))
        if gain <= 0:
            break
        conditions.append(best)
        matches = best.test(features).to_numpy()
        features, labels = features[matches], labels[matches]
    return Rule(conditions)


def _find_best_conditions(
    name: str, values: np.ndarray, labels: np.ndarray
) -> list[tuple]:
    """Return (gain, margin, condition) for the best split per direction. The margin breaks ties."""
    order = np.argsort(values, kind="stable")
    values = values[order]
    cum_pos = np.cumsum(labels[order])
    splits = np.flatnonzero(np.diff(values))
    if not len(splits):
        return []
    coverage = {
        False: (cum_pos[splits], splits + 1),
        True: (cum_pos[-1] - cum_pos[splits], len(values) - splits - 1),
    }
    candidates = []
    for above, (num_positives, num_covered) in coverage.items():
        gains = num_positives * np.log2(
            np.maximum(num_positives, 1) / num_covered / labels.mean()
        )
        low, high = values[splits[gains.argmax()] :][:2]
        condition = Condition(name, above, float(low + high) / 2)
        candidates.append(
            (gains.max(), (high - low) / (values[-1] - values[0]), condition)
        )
    return candidates


def _prune_rule(rule: Rule, features: pd.DataFrame, labels: np.ndarray) -> Rule:
    """Return the rule prefix with the fewest errors on the pruning set, preferring the shortest."""

    def count_errors(prefix: Rule) -> int:
        return (prefix.test(features).to_numpy() != labels).sum()

    return min(
        (Rule(rule[: i + 1]) for i in range(len(rule))), key=count_errors, default=rule
    )


def _meets_rule_thresholds(
    covered: np.ndarray, holdout: np.ndarray, settings: RuleLearnerSettings
) -> bool:
    meets_precision = all(
        labels.sum() >= settings.min_precision * len(labels)
        for labels in (covered, holdout)
    )
    return meets_precision and holdout.any() and covered.sum() >= settings.min_covered
