"""Batch and streaming inference with a saved model."""

from collections.abc import Collection

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame

from riskloom.functions.columns import (
    SchemaError,
    numeric_columns,
    quote,
    replace_columns,
    require_columns,
)
from riskloom.models.classifiers import score, get_vectorizer

REQUEST_ID = "request_id"


def check_request_schema(model: PipelineModel, requests: DataFrame) -> None:
    """Raise if a model feature is missing from the requests or has an incompatible data type."""
    vectorizer = get_vectorizer(model)
    numeric = vectorizer.getOrDefault("numericCols")
    categorical = vectorizer.getInputCols()
    require_columns(requests, [*numeric, *categorical], "The model")
    dtypes = dict(requests.dtypes)
    # A floating-point category code such as 2.0 would silently fail to match the level 2.
    invalid_cols = [
        name for name in numeric if name not in numeric_columns(requests)
    ] + [name for name in categorical if not dtypes[name].endswith(("string", "int"))]
    if invalid_cols:
        details = ", ".join(f"{name} ({dtypes[name]})" for name in invalid_cols)
        raise SchemaError(f"The model cannot take these request columns: {details}")


def with_request_status(requests: DataFrame, features: Collection[str]) -> DataFrame:
    """Add ``verdict``: 'rejected' if any feature is negative (never valid), otherwise 'scored'."""
    conditions = [
        f"{quote(name)} < 0" for name in numeric_columns(requests) if name in features
    ]
    is_invalid = " OR ".join(conditions or ["false"])
    return requests.selectExpr(
        "*", f"if({is_invalid}, 'rejected', 'scored') AS verdict"
    )


def score_requests(model: PipelineModel, requests: DataFrame) -> DataFrame:
    """Add ``verdict``, ``probability`` and ``predicted`` to every request.

    Only rejected requests get null predictions. Requests with missing values or unseen categories
    are still scored.
    """
    check_request_schema(model, requests)
    vectorizer = get_vectorizer(model)
    features = {*vectorizer.getOrDefault("numericCols"), *vectorizer.getInputCols()}
    return replace_columns(
        score(model, with_request_status(requests, features)),
        {
            name: f"if(verdict = 'scored', {name}, NULL)"
            for name in ("probability", "predicted")
        },
    )
