"""Evaluation jobs for the logged predictions of earlier model runs.

A prediction is valid if its score is in [0, 1] and its outcome is known. Duplicates count once.
"""

from pyspark.sql import DataFrame, SparkSession

from riskloom.functions.temporal import period_start
from riskloom.models.calibration import calibrate, fit_calibration
from riskloom.operators import evaluation
from riskloom.operators.splitting import (
    IS_TRAIN,
    SPLIT,
    TRAINING_CUTOFF,
    split_by_arrival,
)
from riskloom.sources.storage import OutputFolder, materialize_as_parquet
from riskloom.sources.tables import read_table


def classification_metrics(
    spark: SparkSession, data_dir: str, threshold: float = 0.5
) -> DataFrame:
    """Return each run's confusion matrix counts, accuracy, precision, recall and F1."""
    return evaluation.classification_metrics(
        _read_valid_predictions(spark, data_dir), threshold=threshold
    )


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each run's exact ROC-AUC and Kolmogorov-Smirnov (KS) statistic."""
    return evaluation.roc_auc(_read_valid_predictions(spark, data_dir))


def approx_roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each run's ROC-AUC per quarter to monitor model degradation."""
    quarter = period_start("scored_at", "quarter").alias("quarter_start")
    predictions = evaluation.valid_predictions(
        read_table(spark, data_dir, "prediction_log"), [quarter]
    )
    return evaluation.approx_roc_auc(predictions, ["run_id", "quarter_start"])


def approval_cutoffs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each run's approval rate and bad rate among approvals at every score cutoff."""
    return evaluation.approval_cutoffs(_read_valid_predictions(spark, data_dir))


def score_deciles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bin each run's predictions into score deciles and compare predicted with observed risk."""
    return evaluation.score_bands(_read_valid_predictions(spark, data_dir))


def run_leaderboard(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write each run's parameters and ROC-AUC, flagging the best finished run per experiment."""
    runs = read_table(spark, data_dir, "model_runs")
    leaderboard = evaluation.leaderboard(runs, _read_valid_predictions(spark, data_dir))
    return OutputFolder(spark, output_dir).write("run_leaderboard", leaderboard)


def calibrate_scores(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoff: str = TRAINING_CUTOFF,
    calibration: DataFrame | None = None,
) -> DataFrame:
    """Calibrate each run's scores against the outcomes of its predictions before ``cutoff``.

    Every prediction with a valid score gets a calibrated probability, even if its outcome is
    unknown. The probability is null only if the run had no training data. The mapping is written
    as ``calibration``; pass that table to a later call to apply it without refitting.
    """
    prediction_log = read_table(spark, data_dir, "prediction_log").where(
        "score BETWEEN 0 AND 1"
    )
    with_split = split_by_arrival(prediction_log, cutoff, "scored_at")
    predictions = with_split.select(
        "prediction_id", "run_id", "score", "outcome", SPLIT
    ).distinct()
    if calibration is None:
        predictions = materialize_as_parquet(predictions)
        fitted_calibration = fit_calibration(predictions.where(IS_TRAIN))
        calibration = OutputFolder(spark, output_dir).write(
            "calibration", fitted_calibration
        )
    return calibrate(predictions, calibration)


def _read_valid_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluation.valid_predictions(read_table(spark, data_dir, "prediction_log"))
