"""Scaling transforms for numeric features."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from riskloom.features.base import FeatureEstimator, FeatureModel, param
from riskloom.functions.columns import (
    double_sql,
    numeric_columns,
    quote,
    replace_columns,
)


class Standardizer(FeatureEstimator):
    """Fits the mean and population standard deviation of ``inputCols`` (default: all numeric).

    MLlib's scaler requires vectors without missing values and uses the sample standard deviation.
    """

    def __init__(self, inputCols: Sequence[str] | None = None):
        super().__init__(inputCols=inputCols)

    def _learn(self, df: DataFrame) -> "StandardizerModel":
        columns = (
            numeric_columns(df) if self.getInputCols() is None else self.getInputCols()
        )
        # Rounding error can give a constant column a tiny stddev; dividing would amplify the error.
        moment_exprs = [
            f"if(min({x}) = max({x}), array(min({x}), 0D), array(avg({x}), stddev_pop({x})))"
            for x in (f"double({quote(name)})" for name in columns)
        ]
        moments = df.selectExpr(*moment_exprs).first() if columns else []
        return StandardizerModel(
            inputCols=columns,
            means=[mean for mean, _ in moments],
            deviations=[stddev for _, stddev in moments],
        )


class StandardizerModel(FeatureModel):
    """Subtracts the mean and divides by the standard deviation (1 if it is 0). Preserves nulls."""

    means = param("means", "the mean of each input column; None if it had no values")
    deviations = param("deviations", "the population deviation of each input column")

    def _apply(self, df: DataFrame) -> DataFrame:
        means = self.getOrDefault("means")
        stddevs = self.getOrDefault("deviations")
        return replace_columns(
            df,
            {
                name: f"({quote(name)} - {double_sql(mean)}) / {double_sql(stddev or 1)}"
                for name, mean, stddev in zip(self.getInputCols(), means, stddevs)
            },
        )


class SignedLog(FeatureModel):
    """Applies ``sign(x) * ln(1 + |x|)`` to compress heavy tails in ``inputCols``. Needs no fit."""

    def _apply(self, df: DataFrame) -> DataFrame:
        return replace_columns(
            df,
            {
                c: f"signum({quote(c)}) * log1p(abs({quote(c)}))"
                for c in self.getInputCols()
            },
        )
