"""Learn a decision list of threshold rules by sequential covering, using Spark aggregations.

Follows incremental reduced-error pruning (Fürnkranz and Widmer, 1994; Cohen, 1995): grow a
conjunction on two thirds of the examples, prune it on the remaining third, remove the examples it
covers, and repeat. The data is not sampled. Only histograms are collected to the driver, and their
size depends only on the number of features.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import groupby, pairwise
from math import log2
from operator import and_

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from tallyhouse.llm.corpus import stored

# Approximate description length of a feature, comparison and coarse threshold. A rule's gain must exceed its cost.
_BITS_PER_CONDITION = 6


@dataclass(frozen=True)
class Condition:
    feature: str
    at_least: bool
    threshold: int

    def holds(self) -> Column:
        value = F.col(self.feature)
        return value >= self.threshold if self.at_least else value < self.threshold

    def __str__(self) -> str:
        return f"{self.feature} {'>=' if self.at_least else '<'} {self.threshold}"


@dataclass(frozen=True)
class Rule:
    conditions: tuple[Condition, ...] = ()

    def covers(self) -> Column:
        return reduce(
            and_, (condition.holds() for condition in self.conditions), F.lit(True)
        )

    def __str__(self) -> str:
        return " AND ".join(map(str, self.conditions))


def first_matching_rule(rules: Sequence[Rule]) -> Column:
    """Build a CASE expression that returns the text of the first matching rule, or null if none match."""
    case_expr = F.when(F.lit(False), F.lit(""))
    for rule in rules:
        case_expr = case_expr.when(rule.covers(), str(rule))
    return case_expr


def learn_rules(
    examples: DataFrame,
    features: Sequence[str],
    target: Column,
    max_rules: int = 20,
    max_conditions: int = 4,
) -> list[Rule]:
    """Learn rules that cover the examples where `target` is true, and return them in evaluation order.

    Features must be non-negative integers. Examples with a null feature or target are dropped.
    Returns no rules unless both classes are present. The result does not depend on row order or
    partitioning.

    Args:
        max_rules: maximum number of rules, which keeps the list readable.
        max_conditions: maximum number of threshold conditions per rule.
    """
    held_out = F.pmod(F.xxhash64(*features), F.lit(3)) == 0
    uncovered = stored(
        examples.select(
            *features, target.alias("hit"), held_out.alias("held_out")
        ).dropna(),
        "examples",
    )
    rules: list[Rule] = []
    while len(rules) < max_rules:
        candidate = _grow_rule(
            uncovered.where("NOT held_out"), features, max_conditions
        )
        rule = _prune_rule(candidate, uncovered) if candidate.conditions else None
        if rule is None:
            break
        rules.append(rule)
        uncovered = uncovered.where(~rule.covers())
    return rules


def _grow_rule(
    examples: DataFrame, features: Sequence[str], max_conditions: int
) -> Rule:
    """Greedily add the condition with the highest information gain until the rule covers no negative examples."""
    rule, n_neg = Rule(), 1
    while n_neg and len(rule.conditions) < max_conditions:
        histograms = groupby(
            _compute_histograms(examples.where(rule.covers()), features),
            lambda row: row.feature,
        )
        splits = [
            split
            for index, bins in histograms
            for split in _candidate_splits(features[index], list(bins))
        ]
        if not splits:
            break
        _, condition, n_neg = max(splits, key=lambda split: split[0])
        rule = Rule((*rule.conditions, condition))
    return rule


def _compute_histograms(examples: DataFrame, features: Sequence[str]) -> list[Row]:
    """Collect class counts per feature, binned by the two leading digits (at most 90 bins per power of ten)."""
    values_df = examples.select(
        "hit", F.posexplode(F.array(*features)).alias("feature", "value")
    )
    digits = F.col("value").cast("string")
    bins_df = values_df.groupBy(
        "feature", F.length(digits), F.substring(digits, 1, 2)
    ).agg(
        F.min("value").alias("low"),
        F.max("value").alias("high"),
        F.count_if("hit").alias("hits"),
        F.count_if(~F.col("hit")).alias("misses"),
    )
    return sorted(bins_df.select("feature", "low", "high", "hits", "misses").collect())


def _candidate_splits(
    feature: str, bins: list[Row]
) -> Iterator[tuple[tuple[float, float], Condition, int]]:
    """Yield (score, condition, negatives covered) for each split with positive gain. Ties favor wider bin gaps."""
    n_pos = sum(row.hits for row in bins)
    n_neg = sum(row.misses for row in bins)
    pos_below = neg_below = 0
    for lower, upper in pairwise(bins):
        pos_below = pos_below + lower.hits
        neg_below = neg_below + lower.misses
        threshold = (lower.high + upper.low + 1) // 2
        gap = (upper.low - lower.high - 1) / upper.low
        counts_by_side = {
            False: (pos_below, neg_below),
            True: (n_pos - pos_below, n_neg - neg_below),
        }
        for at_least, counts in counts_by_side.items():
            if (gain := _information_gain(*counts, n_pos, n_neg)) > 0:
                yield (gain, gap), Condition(feature, at_least, threshold), counts[1]


def _prune_rule(rule: Rule, examples: DataFrame) -> Rule | None:
    """Return the shortest rule prefix with the best held-out score, or None if its precision or gain is too low."""
    prefixes = [
        Rule(rule.conditions[:length]) for length in range(len(rule.conditions) + 1)
    ]
    covered = F.array(*(F.count_if(prefix.covers()) for prefix in prefixes)).alias(
        "covered"
    )
    counts = examples.groupBy("held_out", "hit").agg(covered).collect()

    def count(length: int, label: bool) -> int:
        return sum(row.covered[length] for row in counts if row.hit == label)

    def score_prefix(length: int) -> tuple[int, int]:
        held_out_score = sum(
            row.covered[length] * (1 if row.hit else -1)
            for row in counts
            if row.held_out
        )
        return held_out_score, count(length, True) > count(length, False)

    best = max(range(1, len(prefixes)), key=score_prefix)
    held_out_score, majority_positive = score_prefix(best)
    gain = _information_gain(
        count(best, True), count(best, False), count(0, True), count(0, False)
    )
    return (
        prefixes[best]
        if held_out_score >= 0
        and majority_positive
        and gain > best * _BITS_PER_CONDITION
        else None
    )


def _information_gain(
    n_pos: int, n_neg: int, n_pos_before: int, n_neg_before: int
) -> float:
    """Return the FOIL information gain: the bits saved in encoding the positives a refined rule still covers."""
    return n_pos and n_pos * log2(
        n_pos * (n_pos_before + n_neg_before) / ((n_pos + n_neg) * n_pos_before)
    )
