"""An interpretable points-based credit scorecard with reason codes for each decision.

Scaling follows Siddiqi, Credit Risk Scorecards (2006): an anchor score corresponds to fixed
good-to-bad odds, and a fixed number of additional points doubles those odds.
"""

import math
from collections.abc import Sequence

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, exp, expr, get

from riskloom.features.base import FeatureModel, param
from riskloom.features.woe import AutoWoeEncoder
from riskloom.functions.columns import array_literal, double_sql, quote
from riskloom.models.interpretation import INTERCEPT, logistic_coefficients
from riskloom.sources.tables import create_local_table

ANCHOR_SCORE = 600
ANCHOR_ODDS = 10
POINTS_TO_DOUBLE_ODDS = 20

_POINTS_PER_LOG_ODDS = POINTS_TO_DOUBLE_ODDS / math.log(2)
_SCORE_AT_EVEN_ODDS = ANCHOR_SCORE - _POINTS_PER_LOG_ODDS * math.log(ANCHOR_ODDS)
_N_REASONS = 3


class ScorecardModel(FeatureModel):
    """Adds ``credit_score``, the implied ``probability`` of high risk, and reason codes.

    ``reason_1`` to ``reason_3`` name the features that lower the score most relative to an
    average-risk customer. If fewer features lower the score, the remaining reasons are null.
    """

    basePoints = param("basePoints", "the score of a customer whose weights are all 0")
    slopes = param(
        "slopes", "for each column of weights, the points per unit of weight"
    )

    @property
    def features(self) -> list[str]:
        return [name.removesuffix("_woe") for name in self.getInputCols()]

    def _apply(self, df: DataFrame) -> DataFrame:
        slopes = zip(self.getInputCols(), self.getOrDefault("slopes"))
        points = [f"{quote(name)} * {double_sql(slope)}" for name, slope in slopes]
        total = " + ".join([double_sql(self.getOrDefault("basePoints")), *points])
        structs = ", ".join(
            f"struct({p} AS points, {i} AS i)" for i, p in enumerate(points)
        )
        log_odds = (col("credit_score") - _SCORE_AT_EVEN_ODDS) / _POINTS_PER_LOG_ODDS
        names = array_literal(self.features, "string")
        index_sql = "if(get(_worst, {0}).points < 0, get(_worst, {0}).i, NULL)"
        reasons = {
            f"reason_{n + 1}": get(names, expr(index_sql.format(n)))
            for n in range(_N_REASONS)
        }
        return (
            df.selectExpr(
                "*", f"{total} AS credit_score", f"sort_array(array({structs})) _worst"
            )
            .withColumns({"probability": 1 / (1 + exp(log_odds)), **reasons})
            .drop("_worst")
        )


def fit_scorecard(
    examples: DataFrame, features: Sequence[str], label: str
) -> PipelineModel:
    """Fit a logistic regression on binned, WoE-encoded features. Materialize ``examples`` first.

    Coefficients are constrained to be non-negative. With correlated features an unconstrained fit
    flips some signs, which would reward riskier bins and report low-risk attributes as reasons.
    """
    encoder = AutoWoeEncoder(features, label).fit(examples)
    woe_cols = [f"{name}_woe" for name in features]
    encoded_df = encoder.transform(examples)
    coef_df = logistic_coefficients(
        encoded_df, woe_cols, label, tolerance=1e-4, non_negative=True
    )
    points = {
        row.feature: -_POINTS_PER_LOG_ODDS * row.coefficient
        for row in coef_df.collect()
    }
    scorer = ScorecardModel(
        inputCols=woe_cols,
        basePoints=_SCORE_AT_EVEN_ODDS + points.get(INTERCEPT, 0.0),
        slopes=[points.get(name, 0.0) for name in woe_cols],
    )
    return PipelineModel([encoder, scorer])


def points_table(scorecard: PipelineModel) -> DataFrame:
    """Return the points per bin. A score is ``base_points`` plus the matching bins' points."""
    encoder, scorer = scorecard.stages
    bins = encoder.bin_table()
    slopes = zip(scorer.features, scorer.getOrDefault("slopes"))
    return bins.join(
        create_local_table(bins.sparkSession, slopes, "feature string, slope double"),
        "feature",
    ).selectExpr(
        *["feature", "bin_no", "lo", "hi", "category", "goods", "bads", "woe"],
        "slope * woe AS points",
        f"{double_sql(scorer.getOrDefault('basePoints'))} AS base_points",
    )
