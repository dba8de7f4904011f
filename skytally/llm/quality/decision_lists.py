"""Decision lists of threshold conjunctions, learned by sequential covering with reduced-error pruning.

See Cohen, "Fast Effective Rule Induction" (1995). Sets of examples are stored as integer bitsets, one bit per example.
"""

import math
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import accumulate, pairwise
from operator import and_

from pyspark.sql import Column
from pyspark.sql.functions import lit, when

_NUM_QUANTILES = 64
_PRUNING_SET_STRIDE = 3


@dataclass(frozen=True)
class Condition:
    statistic: str
    is_above: bool
    threshold: float

    def __str__(self) -> str:
        return f"{self.statistic} {'>' if self.is_above else '<='} {self.threshold:g}"

    def holds(self, statistics: Mapping[str, Column]) -> Column:
        value = statistics[self.statistic]
        return value > self.threshold if self.is_above else value <= self.threshold


Rule = tuple[Condition, ...]


def first_matching_rule(
    rules: Sequence[Rule], statistics: Mapping[str, Column]
) -> Column:
    """Build a ``CASE`` expression that returns the description of the first matching rule, or null if none match."""
    case = when(lit(False), lit(None).cast("string"))
    for rule in rules:
        case = case.when(
            reduce(and_, [condition.holds(statistics) for condition in rule]),
            " AND ".join(map(str, rule)),
        )
    return case


def learn_rules(
    statistics: Mapping[str, Sequence[float]],
    is_bad: Sequence[bool],
    min_precision: float = 0.8,
) -> list[Rule]:
    """Learn rules that match bad examples and return them in evaluation order.

    Each iteration grows one candidate per statistic on two thirds of the uncovered examples and prunes it on the
    other third. The best candidate is appended, as long as its length-penalised precision is at least
    ``min_precision``. Returns no rules if the input is empty or has only one class.
    """
    all_examples = _to_bitset([True] * len(is_bad))
    bad_mask = _to_bitset(is_bad)
    if bad_mask in (0, all_examples):
        return []
    matches = {}
    for name, values in statistics.items():
        for threshold in _candidate_thresholds(values, is_bad):
            above_mask = _to_bitset(value > threshold for value in values)
            matches[Condition(name, True, threshold)] = above_mask
            matches[Condition(name, False, threshold)] = all_examples & ~above_mask

    rules, uncovered = [], all_examples
    pruning_mask = _to_bitset(i % _PRUNING_SET_STRIDE == 0 for i in range(len(is_bad)))
    while True:
        grown = (
            _grow_rule(name, matches, uncovered & ~pruning_mask, bad_mask)
            for name in statistics
        )
        pruned = (
            _prune_rule(rule, matches, uncovered & pruning_mask, bad_mask)
            for rule in grown
            if rule
        )
        coverage = {
            rule: reduce(and_, map(matches.get, rule), uncovered) for rule in pruned
        }
        # Count each condition as a false positive to favour the shorter, more general of two error-free rules.
        precision = {
            rule: (mask & bad_mask).bit_count() / (mask.bit_count() + len(rule))
            for rule, mask in coverage.items()
        }
        if max(precision.values(), default=-1) < min_precision:
            return rules
        rules.append(max(precision, key=precision.get))
        uncovered &= ~coverage[rules[-1]]


def _grow_rule(
    statistic: str, matches: Mapping[Condition, int], examples: int, bad_mask: int
) -> Rule:
    """Start with a condition on ``statistic`` and greedily add conditions while the information gain is positive."""

    def information_gain(condition: Condition) -> float:
        covered = examples & matches[condition]
        if not (num_bad := (covered & bad_mask).bit_count()):
            return 0.0
        return num_bad * math.log(
            num_bad
            * examples.bit_count()
            / (covered.bit_count() * (examples & bad_mask).bit_count())
        )

    rule = []
    candidates = [
        condition for condition in matches if condition.statistic == statistic
    ]
    while (
        candidates
        and information_gain(best := max(candidates, key=information_gain)) > 0
    ):
        rule.append(best)
        examples, candidates = examples & matches[best], matches
    return tuple(rule)


def _prune_rule(
    rule: Rule, matches: Mapping[Condition, int], examples: int, bad_mask: int
) -> Rule:
    """Return the shortest prefix of the rule that scores best on the held-out pruning set."""
    prefix_coverage = list(accumulate(map(matches.get, rule), and_, initial=examples))[
        1:
    ]
    scores = [
        (covered & bad_mask).bit_count() - (covered & ~bad_mask).bit_count()
        for covered in prefix_coverage
    ]
    return rule[: scores.index(max(scores)) + 1]


def _candidate_thresholds(
    values: Sequence[float], is_bad: Sequence[bool]
) -> list[float]:
    """Return the midpoints between the pooled per-class quantiles, widest gap first so that wider gaps win ties."""
    quantiles = set()
    for target_label in (False, True):
        if ordered := sorted(
            value for value, label in zip(values, is_bad) if label == target_label
        ):
            quantiles.update(
                ordered[i * (len(ordered) - 1) // _NUM_QUANTILES]
                for i in range(_NUM_QUANTILES + 1)
            )
    gaps = sorted(pairwise(sorted(quantiles)), key=lambda gap: gap[0] - gap[1])
    return [float(f"{(low + high) / 2:.4g}") for low, high in gaps]


def _to_bitset(flags: Iterable[bool]) -> int:
    return int("".join(["0", *("1" if flag else "0" for flag in flags)]), 2)
