"""Interpretable quality rules: a decision list learned by sequential covering (Cohen, 1995).

A rule is a conjunction of thresholds on text statistics that rejects a document. It is *grown* on two thirds of the
examples by greedily adding the condition with the highest information gain, then *pruned* on the other third. The
examples it covers are removed, and the next rule is learned from the rest. Everything runs as Spark expressions and
aggregations; each step collects only the best condition and a few counts to the driver.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    desc,
    expr,
    floor,
    lead,
    lit,
    log10,
    pmod,
    xxhash64,
)

from nudgeworks.llm.scratch import materialize
from nudgeworks.llm.text_statistics import RATIOS

STATISTICS = ("n_words", *RATIOS)
# Texts that are too short or have over 20% of their words in repeated windows fail regardless of the learned rules.
BASE_FAILURE_PREDICATE = "n_words < 10 OR 100 * n_repeat_words > 20 * n_words"
_BINS_PER_DECADE = 32


@dataclass(frozen=True)
class Condition:
    """A comparison of a statistic against a threshold, using ``<`` or ``>=``."""

    statistic: str
    comparison: str
    threshold: float

    def __str__(self) -> str:
        return f"{self.statistic} {self.comparison} {self.threshold!r}"


@dataclass(frozen=True)
class Rule:
    """A conjunction of conditions that rejects a document. Its string form is a SQL predicate."""

    conditions: tuple[Condition, ...] = ()

    def __str__(self) -> str:
        return " AND ".join(map(str, self.conditions)) or "true"


def learn_rules(
    examples: DataFrame,
    label_col: str = "quality",
    statistics: Sequence[str] = STATISTICS,
    min_gain: float = 8.0,
    seed: int = 42,
) -> list[Rule]:
    """Learn rules that reject label 0 and keep label 1, ignoring rows with any other label or a null statistic.

    Statistics must be non-negative. A condition must gain at least ``min_gain`` bits, and training stops at the first
    rule with at most 50% precision on the pruning set. Examples with identical statistics fall on the same side of the
    grow/prune split, and ties are broken by statistic name. Returns no rules unless both labels are present.
    """
    remaining = materialize(
        examples.filter(col(label_col).isin(0, 1))
        .select(
            *(col(name).cast("double") for name in statistics),
            (col(label_col) == 0).alias("is_poor"),
        )
        .dropna()
        .withColumn("grows", pmod(xxhash64(*statistics, lit(seed)), lit(3)) > 0),
        "rule-examples",
    )
    rules = []
    while rule := _prune_rule(
        _grow_rule(remaining.filter("grows"), statistics, min_gain),
        remaining.filter("NOT grows"),
    ):
        rules.append(rule)
        remaining = remaining.filter(f"NOT ({rule})")
    return rules


def first_match(rules: Sequence[Rule]) -> Column:
    """Build a CASE expression that returns the text of the first matching rule, or null if none matches."""
    branches = " ".join(f"WHEN {rule} THEN '{rule}'" for rule in rules)
    return expr(f"CASE {branches} END" if rules else "string(NULL)")


def with_rule_results(stats_df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Add ``base_failed``, ``failed_rule`` (the first rule that rejects the row, or null) and ``kept`` (passed both).

    The input must contain the text statistics. Null and empty texts have no words, so they fail the base check.
    """
    flagged_df = stats_df.withColumns(
        {"base_failed": expr(BASE_FAILURE_PREDICATE), "failed_rule": first_match(rules)}
    )
    return flagged_df.withColumn(
        "kept", expr("NOT base_failed AND failed_rule IS NULL")
    )


def _grow_rule(examples: DataFrame, statistics: Sequence[str], min_gain: float) -> Rule:
    """Greedily add conditions until the rule covers no good examples or no condition reaches ``min_gain``."""
    rule = Rule()
    while True:
        splits = (
            _candidate_splits(examples.filter(str(rule)), statistics)
            .filter(col("gain") >= min_gain)
            .filter("gain > 0")
        )
        best = splits.orderBy(desc("gain"), "statistic", "below", "comparison").first()
        if best is None:
            return rule
        rule = Rule(
            (
                *rule.conditions,
                Condition(
                    best.statistic,
                    best.comparison,
                    _pick_threshold(best.below, best.above),
                ),
            )
        )
        if not best.n_good:
            return rule


def _candidate_splits(examples: DataFrame, statistics: Sequence[str]) -> DataFrame:
    """Compute the information gain of both sides of every split between adjacent non-empty bins of a statistic.

    Bins are logarithmic, so their number is bounded regardless of the number of examples.
    """
    bins = (
        examples.unpivot("is_poor", list(statistics), "statistic", "value")
        .groupBy("statistic", floor(log10("value") * _BINS_PER_DECADE))
        .agg(
            F.min("value").alias("least"),
            F.max("value").alias("below"),
            count_if("is_poor").alias("poor"),
            count_if(~col("is_poor")).alias("good"),
        )
    )
    statistic_window = Window.partitionBy("statistic")
    cumulative_window = statistic_window.orderBy("below")
    splits = bins.select(
        "statistic",
        "below",
        lead("least").over(cumulative_window).alias("above"),
        *(
            F.sum(name).over(cumulative_window).alias(f"{name}_below")
            for name in ("poor", "good")
        ),
        *(
            F.sum(name).over(statistic_window).alias(f"all_{name}")
            for name in ("poor", "good")
        ),
    )
    sides_expr = "stack(2, '<', poor_below, good_below, '>=', all_poor - poor_below, all_good - good_below)"
    gain_expr = "n_poor * (log2(try_divide(n_poor, n_poor + n_good)) - log2(try_divide(all_poor, all_poor + all_good)))"
    return (
        splits.filter("above IS NOT NULL")
        .selectExpr("*", f"{sides_expr} AS (comparison, n_poor, n_good)")
        .withColumn("gain", expr(gain_expr))
    )


def _pick_threshold(lower: float, upper: float) -> float:
    """Pick a threshold with few significant digits near the midpoint of ``lower`` and ``upper``."""
    midpoint = (lower + upper) / 2
    tolerance = (upper - lower) / 4
    candidates = (
        round(midpoint, digits) for digits in range(-math.ceil(math.log10(upper)), 18)
    )
    return next(
        (
            value
            for value in candidates
            if lower < value and abs(value - midpoint) <= tolerance
        ),
        upper,
    )


def _prune_rule(rule: Rule, examples: DataFrame) -> Rule | None:
    """Return the shortest rule prefix maximising poor minus good examples covered, or None if no score is positive."""
    prefixes = [
        Rule(rule.conditions[:length]) for length in range(1, len(rule.conditions) + 1)
    ]
    if not prefixes:
        return None
    scores = examples.selectExpr(
        *(
            f"count_if({prefix} AND is_poor) - count_if({prefix} AND NOT is_poor)"
            for prefix in prefixes
        )
    ).first()
    return prefixes[list(scores).index(max(scores))] if max(scores) > 0 else None
