"""Model comparison on a holdout set of customers, and experiment tracking."""

import uuid
from collections.abc import Mapping
from functools import partial

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql.functions import current_timestamp, lit

from riskloom.models.classifiers import CLASSIFIERS, DECISION_THRESHOLD, score
from riskloom.operators.evaluation import (
    confusion_counts,
    roc_auc,
    with_classification_metrics,
)
from riskloom.operators.reshape import union_by_name
from riskloom.schema import CUSTOMER, RISK_LABEL
from riskloom.session import run_concurrently
from riskloom.sources.storage import OutputFolder
from riskloom.sources.tables import create_local_table


def score_holdout(
    models: Mapping[str, PipelineModel], examples: DataFrame
) -> DataFrame:
    """Return ``model_name``, ``customer_id``, ``score`` and ``outcome`` per model and example."""
    columns = [CUSTOMER, "probability AS score", f"{RISK_LABEL} AS outcome"]
    prediction_dfs = [
        score(model, examples)
        .selectExpr(*columns)
        .select(lit(name).alias("model_name"), "*")
        for name, model in models.items()
    ]
    return union_by_name(*prediction_dfs)


def compare_models(predictions: DataFrame, names: list[str]) -> DataFrame:
    """Compute each model's confusion matrix, classification metrics and ROC-AUC.

    ``is_best`` flags the model with the highest ROC-AUC, breaking ties by name.
    """
    count_rows, aucs = run_concurrently(
        predictions.sparkSession,
        predictions.groupBy("model_name")
        .agg(*confusion_counts(DECISION_THRESHOLD))
        .collect,
        lambda: dict(
            roc_auc(predictions, ["model_name"])
            .select("model_name", "roc_auc")
            .collect()
        ),
    )
    confusion = {name: counts for name, *counts in count_rows}
    best = max(sorted(names), key=lambda name: aucs.get(name) or 0.0)
    metrics = create_local_table(
        predictions.sparkSession,
        [
            (name, *confusion.get(name, [0] * 4), aucs.get(name), name == best)
            for name in names
        ],
        "model_name string, tp long, fp long, tn long, fn long, roc_auc double, is_best boolean",
    )
    return with_classification_metrics(metrics).selectExpr(
        "* EXCEPT (roc_auc, is_best)", "roc_auc", "is_best"
    )


def record_run(
    models: Mapping[str, PipelineModel], test_df: DataFrame, output: OutputFolder
) -> DataFrame:
    """Save the models and test predictions, and append hyperparameters and metrics to ``runs``.

    Each run writes to its own folder, so the paths logged by earlier runs stay valid. Returns the
    records for this run.
    """
    run_id = uuid.uuid4().hex
    run_folder = OutputFolder(output.spark, output.path(f"run-{run_id}"))
    predictions = score_holdout(models, test_df)
    metrics, *paths = run_concurrently(
        output.spark,
        lambda: compare_models(
            run_folder.write("test_predictions", predictions), list(models)
        ),
        *[
            partial(run_folder.save_model, name, model)
            for name, model in models.items()
        ],
    )
    run_metadata = create_local_table(
        output.spark,
        [
            (name, run_id, _get_hyperparameters(name, models[name]), path)
            for name, path in zip(models, paths)
        ],
        "model_name string, run_id string, params array<struct<param: string, setting: string>>, "
        "model_path string",
    )
    run_records = run_metadata.join(metrics, "model_name")
    output.append("runs", run_records.withColumn("logged_at", current_timestamp()))
    return run_records


def _get_hyperparameters(name: str, model: PipelineModel) -> list[dict[str, str]]:
    classifier = model.stages[-1]
    return [
        {"param": key, "setting": str(classifier.getOrDefault(key))}
        for key in CLASSIFIERS[name][1]
        if classifier.hasParam(key)
    ]
