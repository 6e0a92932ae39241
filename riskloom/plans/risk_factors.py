"""Risk driver analysis and drift detection for customer features."""

from pyspark.sql import DataFrame, SparkSession

from riskloom.features.selection import select_features
from riskloom.models.classifiers import train
from riskloom.models.interpretation import feature_importance, logistic_coefficients
from riskloom.operators import customers, evidence, portfolio, significance
from riskloom.operators.splitting import SPLIT
from riskloom.plans.customers import current_profile
from riskloom.plans.evidence import fit_woe_preprocessor
from riskloom.plans.training import labelled_profiles
from riskloom.schema import (
    PROFILE_CATEGORICAL_FEATURES,
    PROFILE_NUMERIC_FEATURES,
    RISK_LABEL,
)
from riskloom.sources.storage import OutputFolder, materialize
from riskloom.sources.tables import read_table


def information_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each customer feature's information value (IV) against the risk label."""
    examples = labelled_profiles(spark, data_dir)
    return evidence.information_value(
        examples, PROFILE_NUMERIC_FEATURES, PROFILE_CATEGORICAL_FEATURES, RISK_LABEL
    )


def select_risk_features(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    min_iv: float = 0.02,
    max_correlation: float = 0.7,
) -> DataFrame:
    """Select risk features, dropping those with low IV or high correlation with a stronger one.

    Returns the selection report, and writes each customer's label and Weight of Evidence (WoE)
    values for the selected features.
    """
    examples = labelled_profiles(spark, data_dir).drop(SPLIT)
    report, selected = select_features(
        examples,
        PROFILE_NUMERIC_FEATURES,
        PROFILE_CATEGORICAL_FEATURES,
        RISK_LABEL,
        min_iv,
        max_correlation,
    )
    output = OutputFolder(spark, output_dir)
    return output.write_all(feature_verdicts=report, training_table=selected)[0]


def risk_driver_chi_square(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a chi-square test of each categorical feature's per-customer mode against risk."""
    modes = customers.category_modes(read_table(spark, data_dir, "payments"))
    examples = customers.labelled_customers(
        modes, read_table(spark, data_dir, "risk_labels")
    )
    results = significance.chi_square_tests(
        examples, PROFILE_CATEGORICAL_FEATURES, RISK_LABEL
    )
    return results.withColumnRenamed("n_rows", "n_customers")


def risk_driver_welch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare numeric feature means of high-risk and low-risk customers with Welch's t-test."""
    profile = customers.numeric_profile(read_table(spark, data_dir, "payments"))
    examples = customers.labelled_customers(
        profile, read_table(spark, data_dir, "risk_labels")
    )
    return significance.welch_tests(examples, PROFILE_NUMERIC_FEATURES, RISK_LABEL)


def risk_driver_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a logistic regression on standardised and WoE features, and return its coefficients."""
    profile, preprocessor = fit_woe_preprocessor(spark, data_dir)
    features = preprocessor.stages[-1].getInputCols()
    coefficients = logistic_coefficients(
        preprocessor.transform(profile), features, RISK_LABEL
    )
    return coefficients.withColumnRenamed("n_rows", "n_customers")


def risk_driver_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank customer features by importance in the random forest and gradient boosting models."""
    examples = materialize(labelled_profiles(spark, data_dir))
    return feature_importance(
        spark, train(examples, ["random_forest", "gradient_boosting"])
    )


def risk_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report customer count, spend and high-risk rate by most frequent category and channel."""
    payments = read_table(spark, data_dir, "payments")
    return portfolio.risk_by_segment(
        payments, read_table(spark, data_dir, "risk_labels")
    )


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the population stability index (PSI) of scoring requests vs. existing customers."""
    profile = current_profile(spark, data_dir)
    requests = read_table(spark, data_dir, "score_requests").distinct()
    return evidence.stability_index(
        profile, requests, PROFILE_NUMERIC_FEATURES, PROFILE_CATEGORICAL_FEATURES
    )
