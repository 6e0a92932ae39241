"""Text quality classifier using random Fourier features, ridge regression and isotonic calibration.

The features approximate a Gaussian kernel over the text statistics (Rahimi and Recht 2007). This
reduces kernel regression to a linear model whose normal equations can be summed across partitions.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    avg,
    col,
    count,
    expr,
    log1p,
    stddev_pop,
)

from riskloom.llm.labels import binary_labels
from riskloom.llm.text_statistics import FEATURES
from riskloom.llm.workers import ship_library
from riskloom.sources.storage import materialize_as_parquet

# Ridge scores are binned on this grid for calibration, so the driver collects at most 3,001 rows.
_SCORE_RANGE = (-1.0, 2.0)
_SCORE_DIGITS = 3


@dataclass(frozen=True)
class FourierFeatures:
    """Feature map whose dot products approximate ``exp(-|x - y|^2 / (2 * bandwidth^2))``.

    Distances are measured in standard deviations. The last feature is a constant intercept term.
    """

    centre: np.ndarray
    frequencies: np.ndarray

    @classmethod
    def draw(
        cls,
        centre: np.ndarray,
        scale: np.ndarray,
        n_features: int,
        bandwidth: float,
        seed: int,
    ) -> "FourierFeatures":
        samples = np.random.default_rng(seed).standard_normal(
            (len(centre), n_features // 2)
        )
        return cls(centre, samples / (bandwidth * scale[:, None]))

    @property
    def size(self) -> int:
        return 2 * self.frequencies.shape[1] + 1

    def __call__(self, vectors: pa.ListArray) -> np.ndarray:
        matrix = vectors.flatten().to_numpy().reshape(-1, len(self.centre))
        phases = (matrix - self.centre) @ self.frequencies
        features = np.hstack([np.cos(phases), np.sin(phases)]) / np.sqrt(
            phases.shape[1]
        )
        return np.hstack([features, np.ones((len(matrix), 1))])


@dataclass(frozen=True)
class QualityClassifier:
    """Ridge model with an isotonic mapping from ``raw_scores`` to probabilities (``chances``)."""

    features: FourierFeatures
    weights: np.ndarray
    raw_scores: np.ndarray
    chances: np.ndarray

    def score(self, statistics: DataFrame, threshold: float = 0.7) -> DataFrame:
        """Add ``score`` (probability of label 1) and ``predicted`` to ``with_statistics`` output.

        Rows are scored independently. Null and empty texts are scored as an all-zero vector of
        statistics. Existing columns with the same names are overwritten.
        """
        ship_library(statistics.sparkSession)

        @arrow_udf("double")
        def predict_probability(vectors: pa.Array) -> pa.Array:
            ridge_scores = self.features(vectors) @ self.weights
            return pa.array(
                np.interp(ridge_scores, self.raw_scores, self.chances).round(9)
            )

        scored = statistics.withColumn(
            "score", predict_probability(_log_feature_vector())
        )
        return scored.withColumn("predicted", (col("score") >= threshold).cast("int"))


def fit_quality_classifier(
    statistics: DataFrame,
    labels: DataFrame,
    label_column: str = "quality",
    n_features: int = 256,
    bandwidth: float = 3.0,
    l2_penalty: float = 0.1,
    seed: int = 0,
) -> QualityClassifier:
    """Fit the classifier on all labelled rows of the ``with_statistics`` output.

    Calibration uses exact leave-one-out scores, which avoids label leakage without a holdout set.
    With no training examples, every score is 0.5. With a single class, every score equals that
    class's label.
    """
    ship_library(statistics.sparkSession)
    vectors = statistics.select("doc_id", _log_feature_vector().alias("point"))
    labelled = vectors.join(binary_labels(labels, label_column), "doc_id")
    examples = materialize_as_parquet(labelled.select("point", "label"))
    feature_map = FourierFeatures.draw(
        *_centre_and_scale(examples), n_features, bandwidth, seed
    )
    gram, moments = _normal_equations(examples, feature_map)
    # Avoid ``inv``: in some OpenBLAS builds, it deadlocks in a process that has started a JVM.
    eigenvalues, eigenvectors = np.linalg.eigh(gram)
    inverse = eigenvectors / (eigenvalues + l2_penalty) @ eigenvectors.T
    weights = inverse @ moments
    score_counts = _leave_one_out_counts(examples, feature_map, weights, inverse)
    return QualityClassifier(
        feature_map, weights, *isotonic_fit(score_counts or [(0.0, 1, 2)])
    )


def isotonic_fit(
    score_counts: list[tuple[float, int, int]],
) -> tuple[np.ndarray, np.ndarray]:
    """Fit an isotonic regression to (score, positives, total) tuples by pooling adjacent violators.

    Returns each pool's mean score and positive rate.
    """
    pools: list[np.ndarray] = []
    for score, n_positive, n_total in sorted(score_counts):
        pool = np.array([score * n_total, n_positive, n_total], float)
        while pools and pools[-1][1] * pool[2] > pool[1] * pools[-1][2]:
            pool += pools.pop()
        pools.append(pool)
    score_sums, positives, sizes = np.transpose(pools)
    return score_sums / sizes, positives / sizes


def _log_feature_vector() -> Column:
    """Log-transform the features so long-tailed lengths and rates don't dominate distances."""
    return array([log1p(expr(sql)) for sql in FEATURES.values()])


def _centre_and_scale(examples: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    feature_cols = [col("point")[i] for i in range(len(FEATURES))]
    agg_exprs = [
        array([agg_fn(c) for c in feature_cols]) for agg_fn in (avg, stddev_pop)
    ]
    mean, stddev = np.nan_to_num(np.array(examples.select(agg_exprs).first(), float))
    # Floor the scale so a near-constant training feature doesn't inflate distances to unseen texts.
    return mean, np.maximum(stddev, 0.05)


def _normal_equations(
    examples: DataFrame, feature_map: FourierFeatures
) -> tuple[np.ndarray, ...]:
    """Compute Z^T Z and Z^T y by summing one partial result per partition element-wise."""
    size = feature_map.size + 1
    upper = np.triu_indices(size)

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((size, size))
        for batch in batches:
            augmented = np.column_stack([feature_map(batch["point"]), batch["label"]])
            sums += augmented.T @ augmented
        values = sums[np.triu_indices(size)]
        yield pa.record_batch(
            {"cell": np.flatnonzero(values), "value": values[values != 0]}
        )

    partial_sums = examples.mapInArrow(compute_partial_sums, "cell long, value double")
    indices, totals = map(
        np.asarray, partial_sums.groupBy("cell").sum("value").toArrow().columns
    )
    sums = np.zeros((size, size))
    sums[upper[0][indices], upper[1][indices]] = sums[
        upper[1][indices], upper[0][indices]
    ] = totals
    return sums[:-1, :-1], sums[:-1, -1]


def _leave_one_out_counts(
    examples: DataFrame,
    feature_map: FourierFeatures,
    weights: np.ndarray,
    inverse: np.ndarray,
) -> list[tuple[float, int, int]]:
    """Count positive and total examples, grouped by leave-one-out score."""

    @arrow_udf("double")
    def leave_one_out_score(vectors: pa.Array, labels: pa.Array) -> pa.Array:
        design_matrix = feature_map(vectors)
        leverage = ((design_matrix @ inverse) * design_matrix).sum(axis=1)
        scores = (design_matrix @ weights - leverage * labels.to_numpy()) / (
            1 - leverage
        )
        return pa.array(scores.clip(*_SCORE_RANGE).round(_SCORE_DIGITS))

    scores = examples.select(
        leave_one_out_score("point", "label").alias("score"), "label"
    )
    return scores.groupBy("score").agg(F.sum("label"), count("*")).collect()
