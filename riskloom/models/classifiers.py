"""Train risk classifiers, each bundled with its preprocessing in a single ``PipelineModel``."""

import logging
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, replace
from functools import partial
from itertools import accumulate

from pyspark.ml import Estimator, PipelineModel, Transformer, feature
from pyspark.ml.classification import (
    GBTClassifier,
    LogisticRegression,
    RandomForestClassifier,
)
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit

from riskloom.features.base import FeatureModel, param
from riskloom.features.one_hot import OneHotEncoder, OneHotModel
from riskloom.features.preprocessors import ParallelPipeline
from riskloom.features.scaling import SignedLog, Standardizer
from riskloom.functions.columns import quote
from riskloom.functions.evidence import count_classes, is_labelled
from riskloom.models.layout import repartition_deterministically
from riskloom.schema import (
    CUSTOMER,
    PROFILE_CATEGORICAL_FEATURES,
    PROFILE_NUMERIC_FEATURES,
    RISK_LABEL,
)
from riskloom.session import cached, run_concurrently

log = logging.getLogger(__name__)

# An effectively unlimited ``maxIter``, so the solver stops on its convergence tolerance.
UNTIL_CONVERGED = 2**31 - 1

# Estimator class and default hyperparameters for each classifier.
CLASSIFIERS = {
    "logistic_regression": (
        LogisticRegression,
        {"regParam": 0.01, "maxIter": UNTIL_CONVERGED, "tol": 1e-4},
    ),
    "random_forest": (
        RandomForestClassifier,
        {"numTrees": 40, "maxDepth": 7, "minInstancesPerNode": 10, "seed": 42},
    ),
    "gradient_boosting": (
        GBTClassifier,
        {
            "maxIter": 15,
            "maxDepth": 3,
            "stepSize": 0.3,
            "minInstancesPerNode": 20,
            "seed": 42,
        },
    ),
}

DECISION_THRESHOLD = 0.5


@dataclass(frozen=True)
class Problem:
    """The label, feature, row key and sample weight columns of a classification task."""

    label: str
    numeric: Sequence[str]
    categorical: Sequence[str]
    keys: Sequence[str]
    heavy_tailed: Sequence[str] = ()
    weight: str | None = None

    def without(self, *features: str) -> "Problem":
        """Return a copy that excludes the given features."""
        attrs = ("numeric", "categorical", "heavy_tailed")
        remaining = {
            attr: [c for c in getattr(self, attr) if c not in features]
            for attr in attrs
        }
        return replace(self, **remaining)


CUSTOMER_RISK = Problem(
    label=RISK_LABEL,
    numeric=PROFILE_NUMERIC_FEATURES,
    categorical=PROFILE_CATEGORICAL_FEATURES,
    keys=[CUSTOMER],
    heavy_tailed=["value_sum", "value_mean", "value_std", "value_max", "frequency"],
)


class Vectorizer(OneHotModel):
    """Adds ``features``: a sparse vector of ``numericCols`` followed by one-hot indicators."""

    numericCols = param(
        "numericCols", "the centred columns that come first; null is their mean"
    )

    def sources(self) -> list[str]:
        """Return the source column of each element of the feature vector."""
        widths = zip(self.getInputCols(), self.getOrDefault("widths"))
        return [
            *self.getOrDefault("numericCols"),
            *(c for c, n in widths for _ in range(n)),
        ]

    def _apply(self, df: DataFrame) -> DataFrame:
        numeric = self.getOrDefault("numericCols")
        widths = self.getOrDefault("widths")
        imputed = {
            f"_x{i}": expr(f"coalesce({quote(c)}, 0D)") for i, c in enumerate(numeric)
        }
        # Unseen categories get the index after the last level, which MLlib's encoder drops.
        indices = {
            f"_code{offset}": expr(
                f"coalesce({quote(slot)} - {offset}, {width})"
            ).alias(
                f"_code{offset}",
                metadata={"ml_attr": {"type": "nominal", "num_vals": width + 1}},
            )
            for slot, width, offset in zip(
                self.slot_columns, widths, accumulate([0, *widths])
            )
            if width
        }
        indicators = [f"{name}_vector" for name in indices]
        encoded_df = (
            super()._apply(df).withColumns(imputed).select("*", *indices.values())
        )
        if indices:
            # fit() takes the category sizes from the column metadata and does not scan the data.
            encoder = feature.OneHotEncoder(
                inputCols=list(indices), outputCols=indicators
            )
            encoded_df = encoder.fit(encoded_df).transform(encoded_df)
        assembler = feature.VectorAssembler(
            inputCols=[*imputed, *indicators], outputCol="_vector"
        )
        size_metadata = {"ml_attr": {"num_attrs": len(imputed) + self.n_slots}}
        vector = col("_vector").alias("features", metadata=size_metadata)
        return assembler.transform(encoded_df).select(*map(quote, df.columns), vector)


class BaseRateModel(FeatureModel):
    """Predicts a constant probability. Used as a fallback when the training data lacks a class."""

    rate = param("rate", "the probability of label 1")

    def _apply(self, df: DataFrame) -> DataFrame:
        rate = self.getOrDefault("rate")
        return df.withColumn("probability", array_to_vector(lit([1 - rate, rate])))


@dataclass(frozen=True)
class TrainingSet:
    """Cached training rows (keys, ``features``, ``label``, ``weight``) and their preprocessing."""

    rows: DataFrame
    preprocessing: PipelineModel
    goods: int
    bads: int

    @property
    def has_both_classes(self) -> bool:
        return self.goods > 0 and self.bads > 0

    def fit(self, estimator: Estimator) -> PipelineModel:
        """Train the classifier and return it in a pipeline with the fitted preprocessing."""
        if self.has_both_classes:
            return self.package(estimator.fit(self.rows))
        log.warning(
            "%d goods and %d bads: only a base rate can be fitted",
            self.goods,
            self.bads,
        )
        rate = (self.bads + 0.5) / (self.goods + self.bads + 1)
        return self.package(BaseRateModel(inputCols=[], rate=rate))

    def package(self, classifier: Transformer) -> PipelineModel:
        """Prepend the preprocessing stages so the model accepts raw features."""
        return PipelineModel([*self.preprocessing.stages, classifier])


def new_classifier(name: str, **params) -> Estimator:
    """Create the named estimator from ``CLASSIFIERS``, with ``params`` overriding its defaults."""
    estimator_cls, defaults = CLASSIFIERS[name]
    return estimator_cls(weightCol="weight", **(defaults | params))


@contextmanager
def training_set(
    examples: DataFrame, problem: Problem = CUSTOMER_RISK
) -> Iterator[TrainingSet]:
    """Fit the preprocessing once for reuse across classifiers. Materialize ``examples`` first."""
    examples = examples.where(is_labelled(problem.label))
    pipeline = ParallelPipeline(
        [SignedLog(inputCols=problem.heavy_tailed), Standardizer(problem.numeric)],
        [OneHotEncoder(problem.categorical)],
    )
    pipeline_model, (goods, bads) = run_concurrently(
        examples.sparkSession,
        lambda: pipeline.fit(examples),
        examples.select(count_classes(problem.label)).first,
    )
    *scaling_stages, one_hot_model = pipeline_model.stages
    vectorizer = Vectorizer(
        one_hot_model.table,
        inputCols=problem.categorical,
        widths=one_hot_model.getOrDefault("widths"),
        numericCols=list(problem.numeric),
    )
    preprocessing = PipelineModel([*scaling_stages, vectorizer])
    label_metadata = {"ml_attr": {"type": "nominal", "num_vals": 2}}
    train_df = preprocessing.transform(
        repartition_deterministically(examples, problem.keys, goods + bads)
    ).select(
        *map(quote, problem.keys),
        "features",
        expr(f"double({quote(problem.label)})").alias("label", metadata=label_metadata),
        expr(f"double({quote(problem.weight) if problem.weight else 1}) AS weight"),
    )
    with cached(train_df):
        yield TrainingSet(train_df, preprocessing, goods, bads)


def train(
    examples: DataFrame,
    names: Sequence[str] = tuple(CLASSIFIERS),
    problem: Problem = CUSTOMER_RISK,
) -> dict[str, PipelineModel]:
    """Train the named classifiers concurrently on the same examples."""
    with training_set(examples, problem) as dataset:
        fit_tasks = [partial(dataset.fit, new_classifier(name)) for name in names]
        return dict(zip(names, run_concurrently(examples.sparkSession, *fit_tasks)))


def get_vectorizer(model: PipelineModel) -> Vectorizer:
    """Return the ``Vectorizer`` stage, which defines the model's input columns."""
    return model.stages[-2]


def score(model: PipelineModel, df: DataFrame) -> DataFrame:
    """Add ``probability`` (of label 1) and ``predicted``, leaving the input columns unchanged."""
    transformed = model.transform(df.selectExpr("*", "struct(*) AS _input"))
    scored = transformed.select(
        "_input.*", vector_to_array("probability")[1].alias("probability")
    )
    return scored.selectExpr(
        "*", f"bigint(probability >= {DECISION_THRESHOLD}D) AS predicted"
    )
