"""Jobs that fit the credit scorecard and score requests with reason codes."""

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession

from riskloom.models.scorecard import fit_scorecard, points_table
from riskloom.models.serving import REQUEST_ID, with_request_status
from riskloom.plans.training import labelled_profiles
from riskloom.schema import (
    CUSTOMER,
    PROFILE_CATEGORICAL_FEATURES,
    PROFILE_NUMERIC_FEATURES,
    RISK_LABEL,
)
from riskloom.sources.storage import OutputFolder, materialize
from riskloom.sources.tables import read_table

_FEATURES = (*PROFILE_NUMERIC_FEATURES, *PROFILE_CATEGORICAL_FEATURES)


def credit_scorecard(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit and save a scorecard on the labelled customers, and return the points for each bin."""
    output = OutputFolder(spark, output_dir)
    return output.write(
        "scorecard_points", points_table(_fit_and_save(data_dir, output))
    )


def score_reason_codes(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_path: str | None = None,
) -> DataFrame:
    """Return each valid request's credit score and the three features that lowered it most.

    Loads a model saved by ``credit_scorecard`` from ``model_path``, or fits one if none is given.
    """
    output = OutputFolder(spark, output_dir)
    scorecard = (
        PipelineModel.load(model_path)
        if model_path
        else _fit_and_save(data_dir, output)
    )
    requests = with_request_status(
        read_table(spark, data_dir, "score_requests").distinct(), _FEATURES
    )
    scores = scorecard.transform(requests.where("verdict = 'scored'")).select(
        REQUEST_ID,
        CUSTOMER,
        "credit_score",
        "probability",
        "reason_1",
        "reason_2",
        "reason_3",
    )
    return output.write("explained_scores", scores)


def _fit_and_save(data_dir: str, output: OutputFolder) -> PipelineModel:
    examples = materialize(labelled_profiles(output.spark, data_dir))
    scorecard = fit_scorecard(examples, _FEATURES, RISK_LABEL)
    output.save_model("scorecard", scorecard)
    return scorecard
