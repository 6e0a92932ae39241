"""Obfuscation-resistant toxicity scoring: deobfuscate each text, then apply logistic regression.

Each feature (``cue`` in column and field names) is a whole word or a word prefix, so that a stem
covers its inflections. Features are learned from labelled documents; there is no fixed word list.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    desc,
    lit,
    log,
    struct,
    try_divide,
)

from riskloom.llm.arrays import (
    Ragged,
    find,
    lengths_to_offsets,
    concat_ranges,
    run_starts,
    struct_of,
    text_slices,
)
from riskloom.llm.columns import with_fields
from riskloom.llm.deobfuscation import CharacterModel, fit_character_model, restore
from riskloom.llm.labels import binary_labels, class_sizes, sample_per_class
from riskloom.llm.words import split_normalized_words, hash_spans
from riskloom.llm.workers import apply_text_udf
from riskloom.sources.storage import materialize_as_parquet

_STEM_BYTES = np.array([4, 5, 6, 7, 8, 10, 12])

# A feature's value rises from 0 towards 1, reaching 0.5 at one occurrence per this many words.
_SATURATION_WORDS = 1000

# Every sliding window of this many words (about a paragraph) is also scored independently.
_PASSAGE_WORDS = 200

_SLICE_BYTES = 2 << 20
_TOLERANCE = 0.01
_LOGIT_RESOLUTION = 2.0**-40


class _FeatureMatrix(NamedTuple):
    """A sparse text-by-feature matrix in coordinate (COO) format, sorted by row."""

    texts: np.ndarray
    cues: np.ndarray
    values: np.ndarray


@dataclass(frozen=True)
class ToxicityModel:
    """A character language model and a logistic regression over sorted feature hashes (``cues``)."""

    characters: CharacterModel
    cues: np.ndarray
    weights: np.ndarray
    intercept: float

    def score(self, docs: DataFrame, threshold: float = 0.5) -> DataFrame:
        """Add ``score`` (0 to 1) and ``predicted`` (1 if the score is at least ``threshold``).

        The score is the maximum over the full ``text`` and every 200-word window, so a toxic
        passage isn't diluted in a long text. Null or empty text scores the same as any text with no
        features. Rows are scored independently. Existing columns with the same names are replaced.
        """
        score = apply_text_udf(docs.sparkSession, _score, self, "double", _SLICE_BYTES)
        scored = with_fields(docs, struct(score.alias("score")))
        return scored.withColumn("predicted", (col("score") >= threshold).cast("int"))


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    label_column: str = "toxic",
    max_examples: int = 10_000,
    max_features: int = 1000,
    penalty: float = 1.5,
) -> ToxicityModel:
    """Fit the character language model on all texts and the classifier on the labelled ones.

    The classifier trains on at most ``max_examples`` documents per class, reweighted to the true
    class proportions. The ``max_features`` features most strongly associated with label 1 are used
    in a logistic regression with non-negative weights, so harmless words never offset an insult,
    although they dilute it within its passage. Each feature's L1 penalty is ``penalty`` divided by
    its log-likelihood ratio (adaptive lasso), so a highly significant feature is sufficient on its
    own even if it only ever co-occurred with others. With a single class, every text scores close
    to that label; with no labels, every text scores about 0.25.

    Every passage of a clean text is also clean. After an initial fit on full texts, the model is
    therefore refit with each clean text represented by its highest-scoring passage, as at inference
    time (hard negative mining).
    """
    character_model = fit_character_model(docs)
    class_labels = binary_labels(labels, label_column)
    class_counts = class_sizes(class_labels)
    sample = broadcast(sample_per_class(class_labels, class_counts, max_examples))
    # Keep one text per sampled label row so that duplicate ids can't exceed the sample limit.
    labelled = (
        docs.select("doc_id", "text")
        .join(sample, "doc_id")
        .groupBy("label", "rank")
        .agg(F.max("text").alias("text"))
    )
    deobfuscated = character_model.restore(labelled).selectExpr(
        "label", "rank", "restored AS text"
    )
    examples = materialize_as_parquet(deobfuscated)
    feature_hashes, significance = _select_features(examples, max_features)

    def collect_feature_rows(label: int, weights: np.ndarray) -> pa.Table:
        return_type = "struct<cues array<int>, strengths array<float>>"
        features = apply_text_udf(
            docs.sparkSession, _cue_rows, (feature_hashes, weights), return_type
        )
        class_examples = with_fields(examples.where(col("label") == label), features)
        return class_examples.drop("text").toArrow().sort_by("rank")

    class_weights = np.array(
        [max(1, class_counts.get(label, 0) / max_examples) for label in (0, 1)]
    )
    clean, toxic = (
        collect_feature_rows(label, np.zeros(len(feature_hashes))) for label in (0, 1)
    )
    weights, _ = _fit_rows(clean, toxic, class_weights, penalty / significance)
    weights, intercept = _fit_rows(
        collect_feature_rows(0, weights), toxic, class_weights, penalty / significance
    )
    return ToxicityModel(character_model, feature_hashes, weights, intercept)


def _fit_rows(
    clean: pa.Table,
    toxic: pa.Table,
    class_weights: np.ndarray,
    l1_penalties: np.ndarray,
) -> tuple[np.ndarray, float]:
    table = pa.concat_tables([clean, toxic])
    columns, values = (Ragged.from_arrow(table[name]) for name in ("cues", "strengths"))
    matrix = _FeatureMatrix(
        columns.owners(), columns.values.astype(np.int64), values.values
    )
    targets = table["label"].to_numpy()
    sample_weights = (class_weights / class_weights.min())[targets]
    return _fit_non_negative_lasso(matrix, targets, sample_weights, l1_penalties)


def _extract_word_features(
    texts: pa.StringArray, feature_hashes: np.ndarray | None
) -> tuple[np.ndarray, Ragged, np.ndarray]:
    """Return the feature hashes, each word's feature indices, and each text's word offset.

    If ``feature_hashes`` is None, all features that occur in the texts are used.
    """
    words = split_normalized_words(texts)
    word_hashes = words.hashes()
    encoded = pa.array(word_hashes.values).dictionary_encode()
    word_ids = encoded.indices.to_numpy()
    representatives = np.empty(len(encoded.dictionary), np.int64)
    representatives[word_ids] = np.arange(len(word_ids))

    starts = words.starts[representatives]
    lengths = (words.ends - words.starts)[representatives]
    n_features = 1 + np.searchsorted(_STEM_BYTES, lengths, "right")
    stem_starts = np.repeat(starts, n_features)
    stem_ends = stem_starts + np.append(0, _STEM_BYTES)[concat_ranges(0, n_features)]
    stem_hashes = hash_spans(words.data, stem_starts, stem_ends)
    # The first feature is the whole word. Invert its hash to distinguish it from an identical stem.
    stem_hashes[lengths_to_offsets(n_features)[:-1]] = ~encoded.dictionary.to_numpy()
    stem_hashes = stem_hashes.view(np.int64)
    feature_hashes = (
        np.unique(stem_hashes) if feature_hashes is None else feature_hashes
    )
    feature_indices = find(feature_hashes, stem_hashes)

    word_features = (
        Ragged.from_lengths(feature_indices, n_features)
        .where(feature_indices >= 0)
        .take(word_ids)
    )
    return feature_hashes, word_features, word_hashes.offsets


def _saturated_frequency(counts: np.ndarray, n_words: np.ndarray | int) -> np.ndarray:
    return counts / (counts + n_words / _SATURATION_WORDS)


def _build_feature_matrix(
    word_features: Ragged, starts: np.ndarray, ends: np.ndarray
) -> _FeatureMatrix:
    """Compute the saturated feature frequencies for each span of words."""
    n_occurrences = word_features.offsets[ends] - word_features.offsets[starts]
    span_features = Ragged.from_lengths(
        word_features.values[
            concat_ranges(word_features.offsets[starts], n_occurrences)
        ],
        n_occurrences,
    )
    cell_keys, counts = np.unique(
        span_features.owners() << 32 | span_features.values, return_counts=True
    )
    values = _saturated_frequency(counts, (ends - starts)[cell_keys >> 32])
    return _FeatureMatrix(cell_keys >> 32, cell_keys & 0xFFFFFFFF, values)


def _most_toxic_span_features(
    texts: pa.StringArray, feature_hashes: np.ndarray, weights: np.ndarray
) -> _FeatureMatrix:
    """Return the features of each full text, or of its most toxic passage if that scores higher."""
    _, word_features, offsets = _extract_word_features(texts, feature_hashes)
    starts = offsets[:-1].copy()
    ends = offsets[1:].copy()
    text_scores = _linear_scores(
        _build_feature_matrix(word_features, starts, ends), weights, len(texts)
    )
    text_indices, last_words, passage_scores = _find_most_toxic_passages(
        word_features, offsets, weights
    )
    use_passage = (passage_scores > text_scores[text_indices]) & (
        (ends - starts)[text_indices] > _PASSAGE_WORDS
    )
    text_indices = text_indices[use_passage]
    starts[text_indices] = np.maximum(
        starts[text_indices], last_words[use_passage] + 1 - _PASSAGE_WORDS
    )
    ends[text_indices] = starts[text_indices] + _PASSAGE_WORDS
    return _build_feature_matrix(word_features, starts, ends)


def _find_most_toxic_passages(
    word_features: Ragged, offsets: np.ndarray, weights: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the text index, last word index and score of each text's highest-scoring passage.

    Texts with no features are omitted. A sliding window's score changes only when a feature enters
    or leaves it. The deltas are summed as fixed-point integers so that the running total returns to
    exactly zero between texts.
    """
    positions = word_features.owners()
    text_indices = np.searchsorted(offsets, positions, "right") - 1
    # At the same position, exit events sort before entry events.
    event_keys = np.concatenate(
        [
            text_indices << 32 | (positions + _PASSAGE_WORDS),
            text_indices << 32 | positions,
        ]
    )
    order = np.argsort(event_keys, kind="stable")
    features = np.tile(word_features.values, 2)[order]
    deltas = np.repeat([-1, 1], len(positions))[order]
    counts = np.empty_like(deltas)
    feature_order = np.argsort(features, kind="stable")
    counts[feature_order] = deltas[feature_order].cumsum()
    before, after = (
        np.round(
            weights[features]
            * _saturated_frequency(n, _PASSAGE_WORDS)
            / _LOGIT_RESOLUTION
        ).astype(np.int64)
        for n in (counts - deltas, counts)
    )
    event_keys = event_keys[order]
    scores = (after - before).cumsum()
    top_events = np.lexsort((-scores, event_keys >> 32))[run_starts(event_keys >> 32)]
    return (
        event_keys[top_events] >> 32,
        event_keys[top_events] & 0xFFFFFFFF,
        scores[top_events] * _LOGIT_RESOLUTION,
    )


def _linear_scores(
    matrix: _FeatureMatrix, weights: np.ndarray, n_texts: int
) -> np.ndarray:
    return np.bincount(matrix.texts, matrix.values * weights[matrix.cues], n_texts)


def _sum_features_by_label(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Sum each feature's values by label, in integer thousandths so sums are order-independent."""
    for batch in batches:
        labels = batch["label"].to_numpy()
        for texts in text_slices(batch["text"], _SLICE_BYTES):
            feature_hashes, word_features, offsets = _extract_word_features(texts, None)
            matrix = _build_feature_matrix(word_features, offsets[:-1], offsets[1:])
            group_keys = 2 * matrix.cues + labels[matrix.texts]
            sums = np.bincount(
                group_keys, np.round(1000 * matrix.values), 2 * len(feature_hashes)
            )
            clean, toxic = sums.astype(np.int64).reshape(-1, 2).T
            yield pa.record_batch(
                {"cue": feature_hashes, "clean": clean, "toxic": toxic}
            )
            labels = labels[len(texts) :]


def _select_features(
    examples: DataFrame, max_features: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes and log-likelihood ratios of the most significant features.

    Only features whose mean in toxic texts exceeds four times their mean in clean texts qualify.
    """
    class_counts = class_sizes(examples)
    if len(class_counts) < 2:
        return np.empty(0, np.int64), np.empty(0)
    toxic_share = class_counts[1] / (class_counts[0] + class_counts[1])
    toxic = F.sum("toxic") / 1000
    clean = F.sum("clean") / 1000

    def log_likelihood_term(observed: Column, expected_share: float) -> Column:
        ratio = try_divide(observed, expected_share * (toxic + clean))
        return coalesce(observed * log(ratio), lit(0))

    ranked = (
        examples.mapInArrow(_sum_features_by_label, "cue long, clean long, toxic long")
        .groupBy("cue")
        .agg(
            (toxic * (1 - toxic_share) > 4 * clean * toxic_share).alias("leans"),
            (
                log_likelihood_term(toxic, toxic_share)
                + log_likelihood_term(clean, 1 - toxic_share)
            ).alias("log_likelihood_ratio"),
        )
        .where("leans")
        .orderBy(desc("log_likelihood_ratio"), "cue")
    )
    top_features = ranked.limit(max_features).toArrow().sort_by("cue")
    return (
        top_features["cue"].to_numpy(),
        top_features["log_likelihood_ratio"].to_numpy(),
    )


def _cue_rows(
    scorer: tuple[np.ndarray, np.ndarray], texts: pa.StringArray
) -> pa.StructArray:
    matrix = _most_toxic_span_features(texts, *scorer)
    offsets = np.searchsorted(matrix.texts, np.arange(len(texts) + 1))
    return struct_of(
        cues=Ragged(matrix.cues.astype(np.int32), offsets).to_lists(),
        strengths=Ragged(matrix.values.astype(np.float32), offsets).to_lists(),
    )


def _fit_non_negative_lasso(
    matrix: _FeatureMatrix,
    targets: np.ndarray,
    sample_weights: np.ndarray,
    l1_penalties: np.ndarray,
) -> tuple[np.ndarray, float]:
    """Fit non-negative lasso weights and an intercept by coordinate descent with Newton steps."""
    # A pseudo-observation with no features keeps the intercept finite for any label distribution.
    targets = np.append(targets, 0.25)
    sample_weights = np.append(sample_weights, 1)
    n_features = len(l1_penalties)
    order = np.argsort(matrix.cues, kind="stable")
    n_texts = np.append(np.bincount(matrix.cues, minlength=n_features), len(targets))
    rows = Ragged.from_lengths(
        np.append(matrix.texts[order], np.arange(len(targets))), n_texts
    )
    values = Ragged(
        np.append(matrix.values[order], np.ones(len(targets))), rows.offsets
    )
    l1_penalties = np.append(l1_penalties, 0)
    lower_bounds = np.append(np.zeros(n_features), -np.inf)

    weights = np.zeros(n_features + 1)
    log_odds = np.zeros(len(targets))
    columns = rows.owners()
    while True:
        residuals = sample_weights * (_logistic(log_odds) - targets)
        gradients = (
            np.bincount(columns, values.values * residuals[rows.values]) + l1_penalties
        )
        unconverged = np.flatnonzero(
            np.where(weights > lower_bounds, abs(gradients), -gradients) > _TOLERANCE
        )
        if not len(unconverged):
            return weights[:-1], float(weights[-1])
        for feature in unconverged[
            np.argsort(-abs(gradients[unconverged]), kind="stable")
        ]:
            row_indices = rows.row(feature)
            feature_values = values.row(feature)
            probabilities = _logistic(log_odds[row_indices])
            weighted_values = sample_weights[row_indices] * feature_values
            gradient = (
                weighted_values * (probabilities - targets[row_indices])
            ).sum() + l1_penalties[feature]
            curvature = (
                weighted_values * feature_values * probabilities * (1 - probabilities)
            ).sum()
            # Cap the step size at 1; in that range the curvature changes too little to overshoot.
            step = max(
                -gradient / max(curvature, abs(gradient), 1e-12),
                lower_bounds[feature] - weights[feature],
            )
            weights[feature] += step
            log_odds[row_indices] += step * feature_values


def _logistic(log_odds: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(log_odds / 2)) / 2


def _score(model: ToxicityModel, texts: pa.StringArray) -> pa.Array:
    matrix = _most_toxic_span_features(
        restore(model.characters, texts), model.cues, model.weights
    )
    return pa.array(
        _logistic(model.intercept + _linear_scores(matrix, model.weights, len(texts)))
    )
