"""Learn text quality rules as a decision list, using only built-in Spark functions.

Uses sequential covering with reduced-error pruning (Fürnkranz and Widmer 1994; Cohen 1995): grow a
conjunction of thresholds on two thirds of the examples, prune it on the remaining third, remove the
examples it covers, and repeat. Every step is an aggregation over all labelled rows.
"""

import math
from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, count, count_if, expr, floor, log

from riskloom.llm.labels import binary_labels
from riskloom.llm.text_statistics import FEATURES
from riskloom.sources.storage import materialize_as_parquet

BASE_RULE = "n_words < 20 OR 100 * n_repeat_words > 30 * n_words"

# Histogram bins per natural-log unit. The total depends on the feature range, not the row count.
_N_BINS = 32


class Condition(NamedTuple):
    feature: str
    operator: str
    threshold: float

    def __str__(self) -> str:
        return f"{self.feature} {self.operator} {self.threshold!r}"


class Rule(NamedTuple):
    """Rejects texts that meet all conditions. Counts cover the examples this rule matched first."""

    conditions: tuple[Condition, ...]
    n_bad: int
    n_good: int

    def __str__(self) -> str:
        return _conjunction(self.conditions)


@dataclass(frozen=True)
class DecisionList:
    """Ordered rules. The first matching rule rejects a text; texts that match none are kept."""

    rules: tuple[Rule, ...] = ()

    def sql(self) -> str:
        """Build a CASE expression over the statistics returning the first matching rule or null."""
        cases = []
        for rule in self.rules:
            expanded_conditions = [
                c._replace(feature=FEATURES[c.feature]) for c in rule.conditions
            ]
            cases.append(f"WHEN {_conjunction(expanded_conditions)} THEN '{rule}'")
        return f"CASE {' '.join(cases)} END" if cases else "string(NULL)"

    def apply(self, statistics: DataFrame) -> DataFrame:
        """Add ``base_failed``, ``rejected_by`` and ``kept`` to the output of ``with_statistics``.

        ``BASE_RULE`` precedes the learned rules, so null, empty and very short texts are always
        rejected. Rows are evaluated independently. Existing columns with the same names are
        overwritten.
        """
        rule_cols = {"base_failed": expr(BASE_RULE), "rejected_by": expr(self.sql())}
        passes_rules = expr("NOT base_failed AND rejected_by IS NULL")
        return statistics.withColumns(rule_cols).withColumn("kept", passes_rules)


def learn_decision_list(
    statistics: DataFrame,
    labels: DataFrame,
    label_column: str = "quality",
    min_precision: float = 0.8,
    min_recall: float = 0.005,
) -> DecisionList:
    """Learn rules that reject texts labelled 0, training on the rows that pass ``BASE_RULE``.

    Training stops at the first rule whose precision is below ``min_precision``, on the pruning set
    or overall, or that covers fewer than two bad examples or less than ``min_recall`` of them.
    The list is empty unless both classes are present. Ties between conditions are broken by the
    widest relative gap between the values on either side of the threshold.
    """
    # Assign duplicate texts to the same fold to prevent leakage from the growing to the pruning set.
    fold_sql = f"pmod(xxhash64({', '.join(FEATURES)}), 3)"
    examples = materialize_as_parquet(
        statistics.where(f"NOT ({BASE_RULE})")
        .selectExpr("doc_id", *[f"{sql} AS {name}" for name, sql in FEATURES.items()])
        .join(binary_labels(labels, label_column), "doc_id")
        .selectExpr(*FEATURES, "label = 0 AS bad", f"{fold_sql} > 0 AS growing")
    )
    rules: list[Rule] = []
    min_bad_count = max(2, min_recall * examples.where("bad").count())
    while conditions := _grow_rule(examples.where("growing")):
        rule = _prune_rule(conditions, examples, min_precision)
        if rule is None or rule.n_bad < min_bad_count:
            break
        rules.append(rule)
        examples = examples.where(f"NOT ({rule})")
    return DecisionList(tuple(rules))


class _Split(NamedTuple):
    gain: float
    gap: float
    condition: Condition
    n_good: int


def _grow_rule(examples: DataFrame) -> list[Condition]:
    """Greedily add the highest-gain condition until none has gain or no good example is covered."""
    conditions = []
    while (
        best_split := max(_candidate_splits(examples), default=None)
    ) and best_split.gain > 0:
        conditions.append(best_split.condition)
        if not best_split.n_good:
            break
        examples = examples.where(str(best_split.condition))
    return conditions


def _candidate_splits(examples: DataFrame) -> Iterator[_Split]:
    """Yield the ``<=`` and ``>`` splits between each feature's adjacent bins, with FOIL gain."""
    bins = (
        examples.unpivot("bad", list(FEATURES), "feature", "value")
        .groupBy("feature", floor(_N_BINS * log("value")))
        .agg(F.min("value"), F.max("value"), count_if("bad"), count("*"))
        .coalesce(1)
    )
    histograms = defaultdict(list)
    for feature, _, *bin_stats in bins.collect():
        histograms[feature].append(bin_stats)
    for feature, histogram in histograms.items():
        histogram.sort()
        total_bad, total_rows = (
            sum(bin_stats[field] for bin_stats in histogram) for field in (2, 3)
        )
        bad_below = rows_below = 0
        for (_, low, n_bad, n_rows), (high, *_) in zip(histogram, histogram[1:]):
            bad_below = bad_below + n_bad
            rows_below = rows_below + n_rows
            threshold = _round_number_between(low, high)
            below = (bad_below, rows_below)
            above = (total_bad - bad_below, total_rows - rows_below)
            for operator, (covered_bad, covered_rows) in (("<=", below), (">", above)):
                if covered_bad:
                    gain = covered_bad * math.log(
                        covered_bad * total_rows / (covered_rows * total_bad)
                    )
                    condition = Condition(feature, operator, threshold)
                    yield _Split(
                        gain, 1 - low / high, condition, covered_rows - covered_bad
                    )


def _round_number_between(low: float, high: float) -> float:
    """Round the midpoint to the fewest digits that keep it in the central half of the interval."""
    midpoint = (low + high) / 2
    candidates = (float(f"{midpoint:.{digits}g}") for digits in range(1, 16))
    return next(
        (value for value in candidates if abs(value - midpoint) <= (high - low) / 4),
        low,
    )


def _prune_rule(
    conditions: list[Condition], examples: DataFrame, min_precision: float
) -> Rule | None:
    """Prune the rule to the shortest prefix of ``conditions`` that scores best on the pruning set.

    Only prefixes that meet ``min_precision`` are considered. Returns None if there are none.
    """
    prefixes = [tuple(conditions[:n]) for n in range(1, len(conditions) + 1)]
    filters = ["bad AND NOT growing", "NOT bad AND NOT growing", "bad", "NOT bad"]
    prefix_counts = examples.select(
        [
            array([count_if(expr(f"{_conjunction(p)} AND {f}")) for f in filters])
            for p in prefixes
        ]
    ).first()

    def precision_margin(n_bad: int, n_good: int) -> float:
        return n_bad - min_precision * (n_bad + n_good)

    candidates = [
        (precision_margin(*counts[:2]), Rule(prefix, *counts[2:]))
        for prefix, counts in zip(prefixes, prefix_counts)
        if min(precision_margin(*counts[:2]), precision_margin(*counts[2:])) >= 0
    ]
    return (
        max(candidates, key=lambda candidate: candidate[0])[1] if candidates else None
    )


def _conjunction(conditions: Sequence[Condition]) -> str:
    return " AND ".join(map(str, conditions))
