"""Hyperparameter tuning for classifiers using cross-validated grid search."""

from collections.abc import Mapping, Sequence
from functools import partial
from typing import NamedTuple

from pyspark.ml import PipelineModel
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.tuning import CrossValidator, ParamGridBuilder
from pyspark.sql import DataFrame

from riskloom.functions.evidence import count_classes
from riskloom.models.classifiers import TrainingSet, new_classifier, training_set
from riskloom.operators.splitting import assign_fold
from riskloom.schema import CUSTOMER
from riskloom.session import run_concurrently

Grid = Mapping[str, Sequence]

DEFAULT_GRIDS = {
    "logistic_regression": {"regParam": [0.001, 0.01, 0.1]},
    "random_forest": {"maxDepth": [5, 7]},
    "gradient_boosting": {"maxDepth": [2, 3]},
}


class Trial(NamedTuple):
    """One hyperparameter combination, with its ROC-AUC mean and standard deviation across folds."""

    settings: str
    cv_roc_auc: float | None
    cv_deviation: float | None
    is_chosen: bool


class Search(NamedTuple):
    """All trials for one classifier, and the best model refitted on the full training set."""

    trials: list[Trial]
    model: PipelineModel


def tune_classifiers(
    train_df: DataFrame, grids: Mapping[str, Grid] = DEFAULT_GRIDS, n_folds: int = 3
) -> dict[str, Search]:
    """Run a grid search for each classifier on the same folds.

    Preprocessing does not use the label, so it is fitted once rather than per fold. If any fold
    lacks a class, ROC-AUC is undefined and the default hyperparameters are used.
    """
    with training_set(train_df) as data:
        rows = data.rows.withColumn("fold", assign_fold(CUSTOMER, n_folds))
        fold_counts = rows.groupBy("fold").agg(*count_classes("label"))
        if fold_counts.where("goods > 0 AND bads > 0").count() < n_folds:
            default_trials = [Trial("", None, None, is_chosen=True)]
            return {
                name: Search(default_trials, data.fit(new_classifier(name)))
                for name in grids
            }
        searches = [
            partial(_search, data, rows, n_folds, *entry) for entry in grids.items()
        ]
        return dict(zip(grids, run_concurrently(train_df.sparkSession, *searches)))


def _search(
    data: TrainingSet, rows: DataFrame, n_folds: int, name: str, grid: Grid
) -> Search:
    classifier = new_classifier(name)
    builder = ParamGridBuilder()
    for param_name, values in grid.items():
        builder.addGrid(classifier.getParam(param_name), values)
    param_maps = builder.build()
    cv_model = CrossValidator(
        estimator=classifier,
        estimatorParamMaps=param_maps,
        evaluator=BinaryClassificationEvaluator(numBins=0),
        numFolds=n_folds,
        foldCol="fold",
        parallelism=len(param_maps),
    ).fit(rows)
    mean_aucs = [float(auc) for auc in cv_model.avgMetrics]
    trials = [
        Trial(
            ",".join(f"{param.name}={value}" for param, value in param_map.items()),
            mean_aucs[i],
            float(cv_model.stdMetrics[i]),
            i == mean_aucs.index(max(mean_aucs)),
        )
        for i, param_map in enumerate(param_maps)
    ]
    return Search(trials, data.package(cv_model.bestModel))
