"""Backtesting of the dormancy model, which predicts low engagement as a proxy for risk."""

import logging
from collections.abc import Sequence
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from riskloom.models.dormancy import CUTOFF, DORMANCY, build_examples_as_of, predict_at
from riskloom.operators.evaluation import classification_metrics, roc_auc
from riskloom.operators.reshape import union_by_name
from riskloom.schema import CUSTOMER
from riskloom.session import run_concurrently
from riskloom.sources.storage import OutputFolder
from riskloom.sources.tables import read_table

log = logging.getLogger(__name__)


def backtest_dormancy_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoffs: Sequence[str] = ("2024-01-01", "2024-04-01", "2024-07-01"),
    inactivity_days: int = 90,
    classifier: str = "logistic_regression",
) -> DataFrame:
    """Run a walk-forward backtest of the model that predicts which customers will go dormant.

    For each cutoff after the first, a separate model is trained on all earlier cutoffs. Keep
    cutoffs at least ``inactivity_days`` apart to avoid leakage from label windows that are still
    open. Writes the examples, the predictions and the metrics for each cutoff.
    """
    cutoff_times = [
        str(time) for time in sorted(set(map(datetime.fromisoformat, cutoffs)))
    ]
    if len(cutoff_times) < 2:
        raise ValueError(
            "A backtest needs two cutoffs or more: one to learn from, one to test"
        )
    output = OutputFolder(spark, output_dir)
    payments = read_table(spark, data_dir, "payments")
    examples = output.write(
        "dormancy_examples",
        union_by_name(
            *[
                build_examples_as_of(payments, time, inactivity_days)
                for time in cutoff_times
            ]
        ),
    )
    scored = run_concurrently(
        spark, *[partial(predict_at, examples, t, classifier) for t in cutoff_times[1:]]
    )
    output_cols = [
        CUTOFF,
        CUSTOMER,
        "recency",
        "frequency",
        "value_sum",
        DORMANCY.label,
        "probability",
    ]
    predictions = output.write(
        "dormancy_predictions", union_by_name(*scored).select(output_cols)
    )

    labeled_scores = predictions.selectExpr(
        CUTOFF, "probability AS score", f"{DORMANCY.label} AS outcome"
    )
    metrics = classification_metrics(labeled_scores, [CUTOFF]).join(
        roc_auc(labeled_scores, [CUTOFF]), CUTOFF
    )
    for row in output.write("dormancy_metrics", metrics).collect():
        log.info("%s", row.asDict())
    return predictions
