"""Tests for language identification on synthetic languages."""

import random

import numpy as np
import pyarrow as pa
import pytest

from riskloom.llm import language_id
from riskloom.llm.language_id import (
    OneVsOneClassifier,
    fit_language_identifier,
    fit_svm,
    ngram_features,
)
from riskloom.sources.tables import create_local_table
from tests.llm.made_up_corpus import (
    SYLLABLES,
    collect_sorted_by_id,
    documents,
    generate_text,
)


def make_labelled_texts(spark, seed: int, n_per_lang: int):
    rng = random.Random(seed)
    rows = [
        (generate_text(rng, rng.randint(5, 60), lang), lang)
        for lang in [*SYLLABLES] * n_per_lang
    ]
    return create_local_table(spark, rows, "text string, lang string")


@pytest.fixture(scope="module")
def identifier(spark):
    return fit_language_identifier(make_labelled_texts(spark, 1, 80), max_examples=60)


def test_languages_are_compared_only_within_their_family(identifier):
    assert identifier.families.classes == ("germanic", "romance")
    actual = [
        (classifier.classes, len(classifier.weights))
        for classifier in identifier.languages
    ]
    assert actual == [(("de", "en", "nl"), 3), (("es", "fr"), 1)]


def test_unseen_texts_are_identified(spark, identifier):
    rows = identifier.predict(make_labelled_texts(spark, 2, 100)).collect()
    assert np.mean([row.lang == row.lang_pred for row in rows]) >= 0.99
    assert all(0 < row.score <= 1 for row in rows)


def test_prediction_uses_full_text_and_is_undetermined_without_letters(
    spark, identifier
):
    rng = random.Random(3)
    mostly_spanish = (
        f"{generate_text(rng, 3000, 'de')} {generate_text(rng, 90_000, 'es')}"
    )
    texts = [mostly_spanish, "язык текста не известен", None, "", "12 !? 🙂"]
    spanish, unknown_lang, *undetermined = collect_sorted_by_id(
        identifier.predict(documents(spark, texts))
    )
    assert (spanish.family, spanish.lang_pred) == ("romance", "es")
    assert unknown_lang.lang_pred in SYLLABLES and unknown_lang.score < 0.5
    assert {row[2:] for row in undetermined} == {("und", "und", 0.0)}


def test_fit_ignores_row_order_and_duplicates(spark, identifier):
    docs = make_labelled_texts(spark, 1, 80)
    refitted = fit_language_identifier(
        docs.union(docs).union(docs).repartition(5), max_examples=60
    )
    assert np.array_equal(refitted.families.weights, identifier.families.weights)


def test_single_training_language_is_always_predicted(spark):
    docs = create_local_table(
        spark, [("abc", "xx-YY"), ("cab", None)], "text string, lang string"
    )
    predictions = fit_language_identifier(docs).predict(docs)
    assert {row[2:] for row in predictions.collect()} == {("xx", "xx-YY", 1.0)}


def test_features_are_independent_of_batching_and_chunk_size(monkeypatch):
    texts = ["Über alles", "", "zzz, Q"]
    unbatched = np.vstack([next(ngram_features(pa.array([text]))) for text in texts])
    monkeypatch.setattr(language_id, "_CHARACTERS_AT_ONCE", 4)
    assert np.array_equal(next(ngram_features(pa.array(texts))), unbatched)
    assert np.linalg.norm(unbatched, axis=1) == pytest.approx([1, 0, 1])


def test_svm_converges_to_optimum_on_overlapping_classes():
    rng = np.random.default_rng(8)
    labels = rng.choice([-1, 1], 200)
    features = (rng.standard_normal((200, 5)) + labels[:, None] / 2) / 3

    def objective(weights: np.ndarray) -> float:
        return (
            weights @ weights / 2
            + (np.maximum(1 - labels * (features @ weights), 0) ** 2).sum()
        )

    fitted_weights = fit_svm(features, labels, cost=1)
    perturbed_weights = fitted_weights + rng.standard_normal((100, 5)) / 10
    assert objective(fitted_weights) < min(map(objective, perturbed_weights))


def test_one_vs_one_tie_is_broken_by_smallest_losing_margin():
    classifier = OneVsOneClassifier(("a", "b", "c"), np.array([[0.2], [-0.9], [0.8]]))
    predictions, scores = classifier.decide(np.ones((1, 1)))
    assert (predictions[0], scores[0]) == (1, pytest.approx(0.4))
