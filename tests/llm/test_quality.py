"""Tests for text statistics, learned quality rules and the kernel classifier."""

import random

import numpy as np
import pyarrow as pa
import pytest

from riskloom.llm.labels import binary_labels, class_sizes, sample_per_class
from riskloom.llm.quality_classifier import (
    FourierFeatures,
    fit_quality_classifier,
    isotonic_fit,
)
from riskloom.llm.quality_rules import learn_decision_list
from riskloom.llm.text_statistics import COUNTS, with_statistics
from riskloom.sources.tables import create_local_table
from tests.llm.made_up_corpus import collect_sorted_by_id, documents
from tests.support import assert_same_rows, physical_plan, stored_plans


def make_labelled_statistics(spark, label_fn, n_rows: int, noise: float):
    """Build counts for 1,000-word texts; ``quality`` is ``label_fn`` flipped at rate ``noise``."""
    rng, rows = random.Random(6), []
    for doc_id in range(n_rows):
        counts = dict.fromkeys(COUNTS, 0) | {
            "n_words": 1000,
            "word_chars": 5000,
            "n_lines": 10,
        }
        counts |= {
            name: rng.randrange(1000) for name in ("n_symbols", "n_exclamations")
        }
        counts["n_capitals"] = rng.randrange(5000)
        truth = label_fn(**counts)
        rows.append(
            (doc_id, *counts.values(), int(truth), int(truth != (rng.random() < noise)))
        )
    columns = ["doc_id", *COUNTS, "truth", "quality"]
    return create_local_table(
        spark, rows, ", ".join(f"{name} long" for name in columns)
    )


def test_text_statistics_match_expected_counts(spark):
    text = "a b c d e f g h X\n \nÉ🙂 #1! #1!\n\na b c d e f g h X\na b c d e f g h y"
    (row,) = with_statistics(documents(spark, [text])).select(*COUNTS).collect()
    assert row.asDict() == {
        **{"n_words": 30, "word_chars": 35, "n_symbols": 2, "n_dup_lines": 1},
        **{"n_repeat_words": 26, "n_lines": 4, "n_echo_words": 1, "n_capitals": 3},
        **{"n_digits": 2, "n_exclamations": 2},
    }


def test_text_statistics_do_not_truncate_long_texts(spark):
    half = " ".join(f"w{i}" for i in range(100_000))
    rows = collect_sorted_by_id(
        with_statistics(documents(spark, [f"{half} gap {half}", "a\n" * 200_000]))
    )
    actual = [(row.n_words, row.n_repeat_words, row.n_dup_lines) for row in rows]
    assert actual == [(200_001, 200_000, 0), (200_000, 200_000, 199_999)]


def test_binary_labels_drops_conflicting_and_invalid_labels(spark):
    rows = [(1, 1), (1, 1), (2, 0), (2, None), (3, 0), (3, 1), (4, 7), (None, 1)]
    labels_df = binary_labels(
        create_local_table(spark, rows, "doc_id long, good int"), "good"
    )
    assert_same_rows(labels_df, [(1, 1), (2, 0)])


def test_stratified_sample_is_capped_and_independent_of_partitioning(spark):
    df = spark.range(5000).selectExpr("id", "int(id < 20) AS label")
    sample_df, resampled_df = (
        sample_per_class(df.repartition(n), class_sizes(df), 100) for n in (1, 5)
    )
    assert class_sizes(sample_df) == {0: 100, 1: 20}
    assert_same_rows(sample_df, resampled_df)


def test_recovers_rules_from_noisy_labels_without_python_udfs(spark):
    def is_good(n_symbols, n_exclamations, n_capitals, **_):
        return not (n_symbols > 800 or (n_exclamations > 500 and n_capitals <= 1500))

    stats_df = make_labelled_statistics(spark, is_good, 4000, noise=0.02)
    with stored_plans(spark) as plans:
        model = learn_decision_list(stats_df, stats_df.where("doc_id < 3000"))
    rule_features = [
        {condition.feature for condition in rule.conditions} for rule in model.rules
    ]
    assert 2 <= len(rule_features) <= 4
    assert {"symbols_per_word"} in rule_features and {
        "exclamations_per_word",
        "capital_share",
    } in rule_features
    predictions_df = model.apply(stats_df.where("doc_id >= 3000"))
    assert predictions_df.selectExpr("avg(int(int(kept) = truth))").first()[0] > 0.97
    plans.append(physical_plan(model.apply(with_statistics(documents(spark, ["a"])))))
    assert not any(
        keyword in plan for plan in plans for keyword in ("Python", "Arrow", "Pandas")
    )


def test_decision_list_rejects_few_documents_on_random_labels(spark):
    stats_df = make_labelled_statistics(spark, lambda **_: True, 3000, noise=0.2)
    predictions_df = learn_decision_list(stats_df, stats_df).apply(stats_df)
    assert predictions_df.where("NOT kept").count() < 30


def test_fourier_features_approximate_gaussian_kernel():
    points = np.random.default_rng(7).standard_normal((30, 4))
    feature_map = FourierFeatures.draw(
        np.zeros(4), np.ones(4), 20_000, bandwidth=2, seed=0
    )
    features = feature_map(pa.array(points.tolist()))[:, :-1]
    kernel = np.exp(-((points[:, None] - points) ** 2).sum(axis=2) / 8)
    assert np.abs(features @ features.T - kernel).max() < 0.03


def test_isotonic_fit_pools_violators_by_weight():
    scores, probs = isotonic_fit([(0.4, 1, 4), (0.0, 0, 2), (0.1, 1, 2), (0.9, 3, 3)])
    assert scores == pytest.approx([0, 0.3, 0.9]) and probs == pytest.approx(
        [0, 1 / 3, 1]
    )


def test_classifier_learns_circular_boundary_and_is_calibrated_and_partition_invariant(
    spark,
):
    def is_good(n_symbols, n_exclamations, **_):
        return (n_symbols - 500) ** 2 + (n_exclamations - 500) ** 2 < 380**2

    stats_df = make_labelled_statistics(spark, is_good, 6000, noise=0.1)
    train_df = stats_df.where("doc_id < 4000")
    test_df = stats_df.where("doc_id >= 4000")
    model, partitioned_model = (
        fit_quality_classifier(train_df.repartition(n), train_df) for n in (1, 5)
    )
    assert partitioned_model.weights == pytest.approx(model.weights, abs=1e-6)
    scored_df = model.score(test_df, threshold=0.5).select(
        "score", "predicted", "truth", "quality"
    )
    score, predicted, truth, label = np.array(scored_df.collect()).T
    assert np.mean(predicted == truth) > 0.93
    for mask in (score < 0.3, score > 0.7):
        assert score[mask].mean() == pytest.approx(label[mask].mean(), abs=0.04)
