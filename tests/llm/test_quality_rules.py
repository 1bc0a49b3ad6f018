"""Test text metrics against a pure Python reference, and rule learning on synthetic and held-out examples."""

from collections import Counter

import numpy as np
import pyarrow as pa

from shelfcast.llm import jobs
from shelfcast.llm.corpus import Corpus
from shelfcast.llm.quality_rules import (
    Rule,
    Threshold,
    apply_rules,
    run_sequential_covering,
    learn_rules,
)
from tests.compare import values
from tests.llm.samples import (
    documents,
    make_edge_case_documents,
    sort_rows,
    make_random_text,
    read_rows,
    split_words,
    table,
)

METRIC_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def brute_force_quality_metrics(text: str | None) -> tuple:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:], strict=False))
    trigram_counts = Counter(trigrams)
    n_repeat_words = len(
        {
            i + offset
            for i, trigram in enumerate(trigrams)
            if trigram_counts[trigram] > 1
            for offset in range(3)
        }
    )
    n_symbols = sum(char in "#*$%&|<>" for char in text or "")
    base_failed = len(words) < 50 or 2 * n_repeat_words > len(words)
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        base_failed,
    )


def test_metrics_match_brute_force(spark):
    texts = [
        "a a a",
        "a a a a",
        "x\nx\n \n \nx \n#*$%&|<>@",
        make_random_text(6, 49),
        make_random_text(6, 50),
        make_random_text(7, 200_000),
    ]
    texts += [
        f"{make_random_text(8, 25)} {make_random_text(9, n_filler)} {make_random_text(8, 25)}"
        for n_filler in (49, 50)
    ]
    rows = [
        *make_edge_case_documents(),
        *enumerate(
            [*texts, *[make_random_text(seed, 70, 5) for seed in range(20)]], 100
        ),
    ]
    evaluated_df = apply_rules(documents(spark, rows), [])
    actual = values(
        evaluated_df,
        "doc_id",
        *[f"quality.{name}" for name in (*METRIC_COLUMNS, "kept")],
    )
    assert actual == sort_rows(
        (doc_id, *(metrics := brute_force_quality_metrics(text)), not metrics[-1])
        for doc_id, text in rows
    )


def test_sequential_covering_recovers_true_rules_despite_label_noise():
    rng = np.random.default_rng(0)
    train_features, test_features = (
        {name: rng.random(4000) for name in "abcd"} for _ in range(2)
    )

    def compute_true_labels(features: dict) -> np.ndarray:
        return (features["a"] > 0.8) | (features["b"] <= 0.3) & (features["c"] > 0.6)

    rules = run_sequential_covering(
        train_features, compute_true_labels(train_features) ^ (rng.random(4000) < 0.03)
    )
    features_per_rule = [
        sorted({threshold.figure for threshold in rule.thresholds})
        for rule in rules[:2]
    ]
    assert sorted(features_per_rule) == [["a"], ["b", "c"]]
    assert (
        np.any([rule.holds(test_features) for rule in rules], axis=0)
        == compute_true_labels(test_features)
    ).mean() > 0.99


def test_rejection_reason_is_first_matching_rule(spark):
    mostly_uppercase = Threshold("capital_share", True, 0.5)
    many_words = Threshold("n_words", True, 70)
    texts = [
        make_random_text(1, 60),
        make_random_text(1, 60).upper(),
        make_random_text(1, 80).upper(),
        make_random_text(1, 20).upper(),
    ]
    evaluated_df = apply_rules(
        documents(spark, list(enumerate(texts))),
        [Rule((mostly_uppercase, many_words)), Rule((mostly_uppercase,))],
    )
    expected_reasons = [
        None,
        "capital_share > 0.5",
        "capital_share > 0.5 and n_words > 70",
        "n_words < 50",
    ]
    assert values(evaluated_df, "doc_id", "quality.reason") == list(
        enumerate(expected_reasons)
    )


def test_learned_rules_generalize_to_held_out_labels(spark, sample_dir):
    corpus = Corpus(spark, sample_dir)
    labels_df = corpus.labels.selectExpr(
        "doc_id", "quality = 0 AS bad", "pmod(hash(doc_id), 2) = 0 AS held_out"
    )
    evaluated_df = apply_rules(
        corpus.documents,
        learn_rules(corpus.documents, labels_df.filter("NOT held_out")),
    )
    passed_base_df = evaluated_df.filter("NOT quality.base_failed").join(
        labels_df.filter("held_out"), "doc_id"
    )
    is_bad, is_kept = np.array(values(passed_base_df, "bad", "quality.kept")).T
    assert is_kept[~is_bad].mean() > 0.98 and is_kept[is_bad].mean() < 0.1


def test_job_matches_brute_force_on_sample_data(spark, sample_dir):
    expected = sorted(
        (row["doc_id"], *brute_force_quality_metrics(row["text"]))
        for row in read_rows(sample_dir, "documents")
    )
    result_df = jobs.quality_rules(spark, sample_dir).filter(
        "NOT (base_failed AND kept)"
    )
    assert values(result_df, "doc_id", *METRIC_COLUMNS) == expected


def test_learns_no_rules_without_usable_training_data(spark):
    unusable_labels = [(None, True), (10, None), (11, False), (11, False)]
    labels_df = table(spark, {"doc_id": pa.int64(), "bad": pa.bool_()}, unusable_labels)
    assert (
        learn_rules(documents(spark, make_edge_case_documents()), labels_df)
        == learn_rules(documents(spark, []), labels_df)
        == []
    )
    assert apply_rules(documents(spark, []), []).isEmpty()
