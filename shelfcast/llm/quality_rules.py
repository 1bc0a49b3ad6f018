"""Learn interpretable quality rules from labelled documents.

Sequential covering, based on Cohen's RIPPER (1995), learns one rule at a time. It grows a conjunction
of thresholds on two thirds of the examples, prunes it on the held-out third, and removes the examples it
covers. The rules compile to one ``CASE WHEN`` expression, so applying them is a scan with no shuffle.
"""

import operator
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.functions.arrays import evaluate_once
from shelfcast.llm.rows import MAX_LABELLED, sample_labelled_docs
from shelfcast.llm.text_statistics import text_counts, text_ratios

# Texts shorter or more repetitive than these limits are rejected before any learned rule is evaluated.
MIN_WORDS = 50
MAX_REPEAT_PCT = 50

# A rule must cover at least this many more bad examples than good ones, so one wrong label cannot create a rule.
MIN_SUPPORT = 3

Examples = Mapping[str, np.ndarray]


@dataclass(frozen=True)
class Threshold:
    figure: str
    above: bool
    value: float

    def holds(self, features: Mapping) -> np.ndarray | Column:
        return (
            features[self.figure] > self.value
            if self.above
            else features[self.figure] <= self.value
        )

    def __str__(self) -> str:
        return f"{self.figure} {'>' if self.above else '<='} {self.value}"


@dataclass(frozen=True)
class Rule:
    """Rejects a text that meets all the thresholds. Works on both NumPy arrays and Spark columns."""

    thresholds: tuple[Threshold, ...]

    def holds(self, features: Mapping) -> np.ndarray | Column:
        return reduce(
            operator.and_, [threshold.holds(features) for threshold in self.thresholds]
        )

    def __str__(self) -> str:
        return " and ".join(map(str, self.thresholds))


def _roundest_number_between(low: float, high: float) -> float:
    """Return the number with the fewest significant digits in the middle half of the interval."""
    midpoint = (low + high) / 2
    candidates = (float(f"{midpoint:.{digits}g}") for digits in range(1, 17))
    return next(
        (
            value
            for value in candidates
            if abs(value - midpoint) <= (high - low) / 4 and value < high
        ),
        float(low),
    )


def _find_best_threshold(
    examples: Examples, is_bad: np.ndarray, mask: np.ndarray
) -> Threshold | None:
    """Return the threshold with the highest FOIL gain on the rows in ``mask``, breaking ties by widest margin."""
    best_threshold, best_score = None, (0.0, np.inf)
    for feature, column in examples.items():
        values, codes = np.unique(column[mask], return_inverse=True)
        if len(values) < 2:
            continue
        n_below = np.cumsum(np.bincount(codes))
        n_bad_below = np.cumsum(np.bincount(codes, is_bad[mask]))
        counts_by_side = {
            False: (n_bad_below, n_below),
            True: (n_bad_below[-1] - n_bad_below, n_below[-1] - n_below),
        }
        for above, (true_positives, n_covered) in counts_by_side.items():
            precision = np.maximum(true_positives[:-1], 1) / n_covered[:-1]
            gains = true_positives[:-1] * np.log2(
                precision * n_below[-1] / n_bad_below[-1]
            )
            split_idx = gains.argmax()
            score = (
                round(gains[split_idx], 9),
                (values[split_idx + 1] - values[split_idx]) / (values[-1] - values[0]),
            )
            if score > best_score:
                best_threshold = Threshold(
                    feature,
                    above,
                    _roundest_number_between(*values[split_idx : split_idx + 2]),
                )
                best_score = score
    return best_threshold


def _grow_rule(
    examples: Examples, is_bad: np.ndarray, mask: np.ndarray
) -> list[Threshold]:
    thresholds = []
    while is_bad[mask].any() and (
        threshold := _find_best_threshold(examples, is_bad, mask)
    ):
        thresholds.append(threshold)
        mask = mask & threshold.holds(examples)
    return thresholds


def _net_coverage(
    rule: Rule, examples: Examples, is_bad: np.ndarray, mask: np.ndarray
) -> int:
    """Return the number of bad examples minus good examples that ``rule`` rejects within ``mask``."""
    rejected_labels = is_bad[mask & rule.holds(examples)]
    return 2 * int(rejected_labels.sum()) - len(rejected_labels)


def run_sequential_covering(
    examples: Examples, is_bad: np.ndarray, seed: int = 0
) -> list[Rule]:
    """Learn rules that reject the examples flagged in ``is_bad``, and return them in the order found.

    Stops when none of the three folds of the remaining examples validates a rule grown on the other two.
    """
    rules, remaining = [], np.ones(len(is_bad), bool)
    rng = np.random.default_rng(seed)
    while True:
        # Assign folds round-robin within each class, so they are stratified by label.
        folds = np.empty(len(is_bad), int)
        folds[np.lexsort((rng.random(len(is_bad)), is_bad, remaining))] = (
            np.arange(len(is_bad)) % 3
        )
        for held_out in [folds == fold for fold in range(3)]:
            thresholds = _grow_rule(examples, is_bad, remaining & ~held_out)
            prefixes = [
                Rule(tuple(thresholds[:length]))
                for length in range(1, len(thresholds) + 1)
            ]
            holdout_scores = {
                rule: _net_coverage(rule, examples, is_bad, remaining & held_out)
                for rule in prefixes
            }
            pruned_rule = max(holdout_scores, key=holdout_scores.get, default=None)
            if (
                pruned_rule
                and holdout_scores[pruned_rule] > 0
                and _net_coverage(pruned_rule, examples, is_bad, remaining)
                >= MIN_SUPPORT
            ):
                break
        else:
            return rules
        rules.append(pruned_rule)
        remaining &= ~pruned_rule.holds(examples)


def _base_rules(counts: Column) -> dict[str, Column]:
    return {
        f"n_words < {MIN_WORDS}": counts.n_words < MIN_WORDS,
        f"repeat_share > {MAX_REPEAT_PCT / 100}": 100 * counts.n_repeat_words
        > MAX_REPEAT_PCT * counts.n_words,
    }


def _fails_base_rules(counts: Column) -> Column:
    return reduce(operator.or_, _base_rules(counts).values())


def learn_rules(
    docs: DataFrame,
    labels: DataFrame,
    max_labelled: int = MAX_LABELLED,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> list[Rule]:
    """Learn rules from ``labels``, which has the id column and a Boolean ``bad`` column.

    Features for at most ``max_labelled`` documents are computed in Spark and collected to the driver.
    Documents with a null label, and those the base rules already reject, are excluded from training.
    Returns no rules unless there are both good and bad examples.
    """
    sample = sample_labelled_docs(
        docs, labels.select(id_col, "bad"), max_labelled, id_col, text_col
    )
    counts = F.col("counts")
    features = text_ratios(counts)
    training_df = sample.withColumn(
        "counts", evaluate_once(text_counts("text"))
    ).filter(~_fails_base_rules(counts))
    rows = sorted(training_df.select(F.col("flags")[0], *features.values()).collect())
    label_values, *feature_values = (
        np.array(rows, float).reshape(-1, 1 + len(features)).T
    )
    return run_sequential_covering(
        dict(zip(features, feature_values, strict=True)), label_values > 0
    )


def apply_rules(
    docs: DataFrame,
    rules: Sequence[Rule],
    output_col: str = "quality",
    text_col: str = "text",
) -> DataFrame:
    """Add a struct column ``output_col`` with the ``text_counts`` fields, ``base_failed``, ``kept`` and ``reason``.

    The base rules are evaluated first, then ``rules`` in order. ``reason`` is the first rule that rejects
    the text, or null if it is kept. Each row, including duplicates, is evaluated independently on its full
    text. Null or empty text has no words and is rejected, and empty input gives empty output. An existing
    ``output_col`` column is replaced; other columns are preserved.
    """
    counts = F.col(output_col)
    features = text_ratios(counts)
    reason = F.when(F.lit(False), None)
    for name, condition in (
        _base_rules(counts) | {str(rule): rule.holds(features) for rule in rules}
    ).items():
        reason = reason.when(condition, name)
    result = counts.withField("base_failed", _fails_base_rules(counts)).withField(
        "kept", reason.isNull()
    )
    return docs.withColumn(output_col, evaluate_once(text_counts(text_col))).withColumn(
        output_col, result.withField("reason", reason)
    )
