"""Model interpretation: logistic regression coefficients and feature importances."""

from collections import Counter
from collections.abc import Mapping, Sequence

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.ml.linalg import DenseMatrix
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from riskloom.functions.columns import quote
from riskloom.functions.evidence import count_classes, is_labelled
from riskloom.models.classifiers import UNTIL_CONVERGED, get_vectorizer
from riskloom.sources.tables import create_local_table

INTERCEPT = "intercept"


def logistic_coefficients(
    df: DataFrame,
    features: Sequence[str],
    label: str,
    l2_penalty: float = 0.005,
    tolerance: float = 1e-7,
    non_negative: bool = False,
) -> DataFrame:
    """Fit an L2-regularised logistic regression and return its coefficients.

    Minimises mean log loss plus ``l2_penalty`` times the sum of squared coefficients. Features are
    not rescaled and nulls become 0, so coefficients of standardised inputs are directly comparable.
    The intercept is neither penalised nor constrained by ``non_negative``. If either class is
    missing there is no optimum, and the result is empty.
    """
    feature_array = expr(
        f"array({', '.join(f'coalesce({quote(c)}, 0D)' for c in features)})"
    )
    examples = df.where(is_labelled(label)).select(
        array_to_vector(feature_array).alias("features"),
        expr(f"double({quote(label)}) AS label"),
    )
    goods, bads = examples.select(count_classes("label")).first()
    rows = []
    if goods and bads:
        # MLlib's penalty is regParam / 2 times the squared norm.
        lr = LogisticRegression(
            regParam=2 * l2_penalty,
            standardization=False,
            maxIter=UNTIL_CONVERGED,
            tol=tolerance,
        )
        if non_negative:
            lr.setLowerBoundsOnCoefficients(
                DenseMatrix(1, len(features), [0] * len(features))
            )
        model = lr.fit(examples)
        objective = model.summary.objectiveHistory[-1]
        coefficients = zip(
            [*features, INTERCEPT], [*model.coefficients.toArray(), model.intercept]
        )
        rows = [
            (name, float(value), goods + bads, objective)
            for name, value in coefficients
        ]
    return create_local_table(
        df.sparkSession,
        rows,
        "feature string, coefficient double, n_rows bigint, objective double",
    )


def feature_importance(
    spark: SparkSession, models: Mapping[str, PipelineModel]
) -> DataFrame:
    """Return each tree ensemble's impurity-based feature importances, ranked in ``place``.

    One-hot indicators are summed per source column, so each categorical feature is ranked as a
    single feature alongside the numeric ones.
    """
    rows = []
    for name, model in models.items():
        source_cols = get_vectorizer(model).sources()
        totals = Counter(dict.fromkeys(source_cols, 0.0))
        if (
            importances := getattr(model.stages[-1], "featureImportances", None)
        ) is not None:
            for source_col, importance in zip(source_cols, importances.toArray()):
                totals[source_col] += float(importance)
        rows += [
            (name, *entry, rank) for rank, entry in enumerate(totals.most_common(), 1)
        ]
    return create_local_table(
        spark,
        rows,
        "model_name string, feature string, importance double, place bigint",
    )
