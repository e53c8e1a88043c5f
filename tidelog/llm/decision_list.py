"""Interpretable quality rules that are learned from labels and can be reviewed and run as SQL.

Rules are learned by sequential covering with reduced-error pruning (Fuernkranz and Widmer, 1994;
Cohen, "Fast effective rule induction", 1995): grow a conjunction of thresholds on two thirds of
the examples, prune it on the held-out third, remove the examples it covers, and repeat.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, broadcast, col, expr

from tidelog.llm.batches import as_matrix
from tidelog.llm.rows import resolve_quality_labels, sample, deterministic_uniform
from tidelog.llm.text_statistics import RATIO_NAMES, compute_ratios, compute_text_counts

FEATURES = RATIO_NAMES

# Documents with fewer words or more repetition than this fail regardless of the learned rules.
MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50


@dataclass(frozen=True)
class Threshold:
    feature: str
    above: bool
    value: float

    def __str__(self) -> str:
        return f"{self.feature} {'>' if self.above else '<='} {self.value!r}"

    def holds(self, examples: np.ndarray) -> np.ndarray:
        return (examples[:, FEATURES.index(self.feature)] > self.value) == self.above


Rule = tuple[Threshold, ...]


@dataclass(frozen=True)
class DecisionList:
    """Ordered rules. A text is rejected by the first rule it fully matches, and otherwise kept."""

    rules: tuple[Rule, ...]

    def sql(self) -> str:
        """Build a CASE expression over `FEATURES` returning the rejecting rule's text, or null."""
        conditions = [" AND ".join(map(str, rule)) for rule in self.rules]
        branches = "".join(
            f"  WHEN {condition} THEN '{condition}'\n" for condition in conditions
        )
        return f"CASE\n{branches}END" if branches else "CAST(NULL AS STRING)"

    def rejecting_rule(self) -> Column:
        return expr(self.sql())


def learn_rules(
    documents: DataFrame,
    labels: DataFrame,
    max_labelled: int = 20_000,
    max_thresholds: int = 3,
    min_support: float = 0.002,
) -> DecisionList:
    """Learn rules that reject documents labelled bad. Without bad labels, the list is empty.

    Args:
        documents: DataFrame with `doc_id` and `text`.
        labels: DataFrame with `doc_id` and `quality` (1 for good, 0 for bad).
        max_labelled: Maximum number of labelled documents to train on, sampled by hash.
        max_thresholds: Maximum number of thresholds per rule.
        min_support: Minimum net gain per threshold in a rule, as a fraction of the examples and
            never below two examples. Prevents overfitting to label noise.
    """
    matched_labels = resolve_quality_labels(labels).join(
        documents.select("doc_id").distinct(), "doc_id"
    )
    sampled_labels = sample(
        matched_labels, max_labelled, deterministic_uniform("doc_id")
    )
    labelled = documents.select("doc_id", "text").join(
        broadcast(sampled_labels), "doc_id"
    )
    features = array(*compute_ratios(col("counts")).values()).alias("features")
    features_df = labelled.withColumn("counts", compute_text_counts("text")).select(
        "doc_id", "good", features
    )
    shuffled = features_df.distinct().orderBy(
        deterministic_uniform("doc_id"), "features"
    )
    table = shuffled.limit(max_labelled).toArrow()
    examples = as_matrix(table["features"], len(FEATURES))
    is_bad = ~table["good"].to_numpy()
    return fit_sequential_covering(
        examples, is_bad, max_thresholds, max(2, math.ceil(min_support * len(is_bad)))
    )


def apply_rules(documents: DataFrame, rules: DecisionList) -> DataFrame:
    """Evaluate each document against the fixed limits and the learned rules, without a shuffle.

    Returns `doc_id`, five counts, `base_failed` for the fixed limits, `kept`, and the learned
    `rule` that rejects the text, if any. Null and empty texts fail the minimum word count. There
    is one row per input row, including duplicates and null ids. Extra columns are ignored.
    """
    counts_df = documents.select("doc_id", compute_text_counts("text").alias("counts"))
    features_df = counts_df.withColumns(compute_ratios(col("counts"))).select(
        "*", "counts.*"
    )
    is_repetitive = 100 * col("n_repeat_words") > MAX_REPEAT_PERCENT * col("n_words")
    base_failed = (col("n_words") < MIN_WORDS) | is_repetitive
    return features_df.select(
        *(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        ),
        base_failed.alias("base_failed"),
        (~base_failed & rules.rejecting_rule().isNull()).alias("kept"),
        rules.rejecting_rule().alias("rule"),
    )


def fit_sequential_covering(
    examples: np.ndarray, is_bad: np.ndarray, max_thresholds: int, min_gain: int
) -> DecisionList:
    """Fit a decision list by sequential covering. The examples must already be shuffled."""
    rules = []
    while is_bad.any():
        # Try each fold as the pruning set, so that one unlucky split doesn't stop training early.
        for fold in range(3):
            held_out = np.arange(len(is_bad)) % 3 == fold
            unpruned_rule = _grow_rule(
                examples[~held_out], is_bad[~held_out], max_thresholds
            )
            rule = _prune_rule(unpruned_rule, examples[held_out], is_bad[held_out])
            if rule and _net_gain(rule, examples, is_bad) >= min_gain * len(rule):
                break
        else:
            break
        rules.append(rule)
        uncovered = ~_coverage_mask(rule, examples)
        examples = examples[uncovered]
        is_bad = is_bad[uncovered]
    return DecisionList(tuple(rules))


def _grow_rule(examples: np.ndarray, is_bad: np.ndarray, max_thresholds: int) -> Rule:
    rule = ()
    while (
        len(rule) < max_thresholds
        and is_bad.any()
        and (best := _find_best_threshold(examples, is_bad))
    ):
        rule += (best,)
        covered = best.holds(examples)
        examples = examples[covered]
        is_bad = is_bad[covered]
    return rule


def _find_best_threshold(examples: np.ndarray, is_bad: np.ndarray) -> Threshold | None:
    """Find the threshold with the highest information gain, breaking ties by the widest margin."""
    best, best_score = None, (1e-9, 0.0)
    for feature, column in zip(FEATURES, examples.T):
        values, inverse = np.unique(column, return_inverse=True)
        if len(values) < 2:
            continue
        n_below, n_bad_below = (
            np.cumsum(np.bincount(inverse, weights))[:-1] for weights in (None, is_bad)
        )
        sides = {
            True: (len(is_bad) - n_below, is_bad.sum() - n_bad_below),
            False: (n_below, n_bad_below),
        }
        for above, (n_covered, n_bad) in sides.items():
            gains = n_bad * np.log(np.maximum(n_bad, 1) / n_covered / is_bad.mean())
            split_index = gains.argmax()
            low, high = values[split_index : split_index + 2]
            if (
                score := (gains[split_index], (high - low) / column.std())
            ) > best_score:
                best = Threshold(feature, above, _rounded_midpoint(low, high))
                best_score = score
    return best


def _rounded_midpoint(low: float, high: float) -> float:
    """Return a value near the midpoint of `low` and `high`, rounded to few decimal places."""
    midpoint = float(low + high) / 2
    candidates = (round(midpoint, digits) for digits in range(17))
    return next(
        (value for value in candidates if abs(value - midpoint) < (high - low) / 4),
        float(low),
    )


def _prune_rule(rule: Rule, examples: np.ndarray, is_bad: np.ndarray) -> Rule:
    """Return the shortest prefix with the best held-out gain, or () if no gain is positive."""
    prefixes = [rule[:length] for length in range(1, len(rule) + 1)]
    best = max(
        prefixes, key=lambda prefix: _net_gain(prefix, examples, is_bad), default=()
    )
    return best if best and _net_gain(best, examples, is_bad) > 0 else ()


def _net_gain(rule: Rule, examples: np.ndarray, is_bad: np.ndarray) -> int:
    covered_labels = is_bad[_coverage_mask(rule, examples)]
    return 2 * int(covered_labels.sum()) - len(covered_labels)


def _coverage_mask(rule: Sequence[Threshold], examples: np.ndarray) -> np.ndarray:
    return np.logical_and.reduce([threshold.holds(examples) for threshold in rule])
