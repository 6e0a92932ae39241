"""Payment-level fraud classifier."""

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql.functions import count

from riskloom.features.base import FeatureModel
from riskloom.functions.columns import replace_columns
from riskloom.models.classifiers import Problem, train
from riskloom.schema import EVENT_TIME, FRAUD_LABEL, BEHAVIOUR_CATEGORIES, MONEY_COLUMNS
from riskloom.sources.storage import materialize

# ``size`` is the log amount rounded to the nearest 0.25, enough resolution to capture risk.
_FEATURE_EXPRS = {
    "size": "round(4 * log1p(abs(coalesce(amount, abs_value)))) / 4",
    "is_credit": "int(amount < 0)",
    "part_of_day": f"hour({EVENT_TIME}) DIV 3",
}
_NUMERIC = ("size", "is_credit")
_CATEGORICAL = ("part_of_day", *BEHAVIOUR_CATEGORIES, "pricing_strategy")

_PROBLEM = Problem(
    label=FRAUD_LABEL,
    numeric=_NUMERIC,
    categorical=_CATEGORICAL,
    keys=(*_NUMERIC, *_CATEGORICAL, FRAUD_LABEL),
    weight="n_payments",
)


class PaymentFeaturizer(FeatureModel):
    """Derives a payment's size, direction and time-of-day features. Requires no fitting."""

    def _apply(self, df: DataFrame) -> DataFrame:
        return replace_columns(df, _FEATURE_EXPRS)


def train_fraud_model(
    payments: DataFrame, name: str = "logistic_regression"
) -> PipelineModel:
    """Train a fraud classifier on all payments labelled 0 or 1.

    Payments with identical features and label are aggregated into one weighted example, so the
    payment log is scanned once and training iterates over a table of bounded size.
    """
    featurizer = PaymentFeaturizer(inputCols=[*MONEY_COLUMNS, EVENT_TIME])
    grouped = featurizer.transform(payments).groupBy(*_PROBLEM.keys)
    examples = materialize(grouped.agg(count("*").alias(_PROBLEM.weight)))
    return PipelineModel([featurizer, *train(examples, [name], _PROBLEM)[name].stages])
