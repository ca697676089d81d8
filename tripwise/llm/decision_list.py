"""Decision lists of threshold rules, learned by sequential covering.

Each rule is grown on two thirds of the examples, adding one condition at a time by FOIL information
gain, and pruned on the other third (Fürnkranz and Widmer, 1994; Cohen, 1995). The examples it
covers are removed, and the next rule is learned from the rest. All counting runs in Spark; only
histograms, with a few hundred bins per feature, are collected to the driver.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import groupby, pairwise
from operator import attrgetter

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count_if, expr, floor, log2, sign

from tripwise.functions.draws import uniform
from tripwise.sources.storage import materialize

_GROW_SET_FRACTION = 2 / 3
_BINS_PER_OCTAVE = 32


@dataclass(frozen=True)
class Condition:
    """A predicate that compares a feature to a threshold using ``>`` or ``<=``."""

    feature: str
    comparison: str
    threshold: float

    def __str__(self) -> str:
        return f"{self.feature} {self.comparison} {self.threshold!r}"


@dataclass(frozen=True)
class Rule:
    """A conjunction of conditions, with the counts of bad and good examples it covered during training."""

    conditions: tuple[Condition, ...]
    n_bad: int
    n_good: int


@dataclass(frozen=True)
class DecisionList:
    """Rules for rejecting rows, in evaluation order."""

    rules: tuple[Rule, ...] = ()

    def sql(self) -> str:
        """Return a Spark SQL expression for the 1-based index of the first matching rule (null if none match)."""
        cases = [
            f"WHEN {_conjunction_sql(rule.conditions)} THEN {index}"
            for index, rule in enumerate(self.rules, start=1)
        ]
        return f"CASE {' '.join(cases)} END" if cases else "CAST(NULL AS INT)"

    def first_match(self) -> Column:
        """Return the ``sql`` expression as a column."""
        return expr(self.sql())


def learn_decision_list(
    examples: DataFrame,
    features: Sequence[str],
    is_bad: Column,
    min_support: int = 3,
    min_precision: float = 0.8,
    max_rules: int = 20,
    seed: int = 42,
) -> DecisionList:
    """Learn rules that match bad examples, stopping when the next rule has too little support or precision.

    Examples with a null label or feature are dropped. The list is empty unless both bad and good
    examples are present. Ties between conditions are broken by the widest margin.

    Args:
        examples: The labelled training data.
        features: Numeric columns whose names are valid unquoted SQL identifiers.
        is_bad: The boolean label.
        min_support: The minimum number of bad examples a rule must cover.
        min_precision: The minimum fraction of a rule's covered examples that must be bad.
        max_rules: The maximum number of rules, to keep the list readable.
        seed: The seed for splitting the examples into grow and prune sets.
    """
    in_grow_set = uniform("decision list", seed, *features) <= _GROW_SET_FRACTION
    feature_cols = [col(name).cast("double") for name in features]
    remaining = materialize(
        examples.select(
            *feature_cols, is_bad.alias("_bad"), in_grow_set.alias("_growing")
        )
    ).dropna()
    rules: list[Rule] = []
    while len(rules) < max_rules and (
        conditions := _grow_rule(remaining.filter("_growing"), features)
    ):
        rule = _prune_rule(remaining, conditions)
        if rule.n_bad < max(min_support, min_precision * (rule.n_bad + rule.n_good)):
            break
        rules.append(rule)
        remaining = remaining.filter(f"NOT ({_conjunction_sql(rule.conditions)})")
    return DecisionList(tuple(rules))


def _conjunction_sql(conditions: Sequence[Condition]) -> str:
    return " AND ".join(map(str, conditions))


def _grow_rule(covered: DataFrame, features: Sequence[str]) -> list[Condition]:
    """Greedily add the highest-gain condition until no good examples are covered or no condition has positive gain."""
    conditions = []
    while splits := list(_candidate_splits(_compute_histograms(covered, features))):
        _, n_good, condition = max(splits, key=lambda split: split[0])
        conditions.append(condition)
        if not n_good:
            break
        covered = covered.filter(str(condition))
    return conditions


def _compute_histograms(examples: DataFrame, features: Sequence[str]) -> list[Row]:
    """Return the non-empty log-scale bins of each feature, in ascending order."""
    value, is_bad = col("value"), col("_bad")
    bins = (
        examples.unpivot("_bad", list(features), "feature", "value")
        .groupBy("feature", sign(value), floor(_BINS_PER_OCTAVE * log2(F.abs(value))))
        .agg(
            F.min(value).alias("low"),
            F.max(value).alias("high"),
            count_if(is_bad).alias("n_bad"),
            count_if(~is_bad).alias("n_good"),
        )
    )
    return sorted(bins.collect(), key=attrgetter("feature", "low"))


def _candidate_splits(
    histograms: Sequence[Row],
) -> Iterator[tuple[tuple[float, float], int, Condition]]:
    """Yield ``((gain, margin), n_good, condition)`` for each split with positive information gain.

    ``n_good`` is the number of good examples the condition still covers.
    """
    for feature, rows in groupby(histograms, attrgetter("feature")):
        bins = list(rows)
        total_bad = sum(row.n_bad for row in bins)
        total_good = sum(row.n_good for row in bins)
        bad_below = good_below = 0
        for lower, upper in pairwise(bins):
            bad_below = bad_below + lower.n_bad
            good_below = good_below + lower.n_good
            margin = (upper.low - lower.high) / (abs(upper.low) + abs(lower.high))
            branches = ("<=", bad_below, good_below), (
                ">",
                total_bad - bad_below,
                total_good - good_below,
            )
            for comparison, n_bad, n_good in branches:
                if n_bad * total_good > n_good * total_bad:
                    gain = n_bad * math.log2(
                        n_bad / (n_bad + n_good) * (total_bad + total_good) / total_bad
                    )
                    yield (gain, margin), n_good, Condition(
                        feature, comparison, _round_between(lower.high, upper.low)
                    )


def _round_between(low: float, high: float) -> float:
    """Return the number with the fewest significant digits in the middle half of the interval, else ``low``."""
    midpoint = (low + high) / 2
    tolerance = (high - low) / 4
    candidates = (float(f"{midpoint:.{digits}g}") for digits in range(1, 17))
    return next(
        (
            value
            for value in candidates
            if abs(value - midpoint) <= tolerance and value < high
        ),
        low,
    )


def _prune_rule(examples: DataFrame, conditions: Sequence[Condition]) -> Rule:
    """Keep the shortest prefix of conditions within one standard error of the best holdout precision."""
    prefixes = [tuple(conditions[:length]) for length in range(1, len(conditions) + 1)]
    count_exprs = [count_if(expr(_conjunction_sql(prefix))) for prefix in prefixes]
    coverage = examples.groupBy("_growing", "_bad").agg(array(*count_exprs)).collect()

    def count_covered(prefix: Sequence[Condition], is_bad: bool, *splits: bool) -> int:
        return sum(
            counts[len(prefix) - 1]
            for split, label, counts in coverage
            if label == is_bad and split in splits
        )

    def score_holdout(prefix: Sequence[Condition]) -> tuple[float, float]:
        n_bad = count_covered(prefix, True, False) + 1
        n_good = count_covered(prefix, False, False) + 1
        return n_bad / (n_bad + n_good), math.sqrt(
            n_bad * n_good / (n_bad + n_good) ** 3
        )

    best_precision, std_error = max(map(score_holdout, prefixes))
    best = next(
        prefix
        for prefix in prefixes
        if score_holdout(prefix)[0] >= best_precision - std_error
    )
    return Rule(
        best,
        n_bad=count_covered(best, True, True, False),
        n_good=count_covered(best, False, True, False),
    )
