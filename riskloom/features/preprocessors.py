"""Prebuilt preprocessing pipelines that turn customer features into model input."""

from collections.abc import Iterable, Sequence
from functools import partial

from pyspark.ml import Estimator, Pipeline, PipelineModel, Transformer
from pyspark.sql import DataFrame

from riskloom.features.base import FeatureModel, param
from riskloom.features.imputation import Imputer
from riskloom.features.one_hot import OneHotEncoder
from riskloom.features.scaling import Standardizer
from riskloom.features.woe import WoeEncoder
from riskloom.functions.columns import infer_column_roles, quote
from riskloom.schema import CUSTOMER, RISK_LABEL
from riskloom.session import run_concurrently


class ColumnSelector(FeatureModel):
    """Selects ``inputCols``, followed by the remaining columns if ``keepRest`` is set."""

    keepRest = param("keepRest", "whether the other columns pass through")

    def _apply(self, df: DataFrame) -> DataFrame:
        passthrough_cols = df.columns if self.getOrDefault("keepRest") else []
        return df.selectExpr(
            *map(quote, dict.fromkeys([*self.getInputCols(), *passthrough_cols]))
        )


class ParallelPipeline(Estimator):
    """Fits chains of stages concurrently and concatenates them in order into a ``PipelineModel``.

    Every chain is fitted on the original input, so chains should operate on disjoint columns. The
    transformers in ``then`` need no fitting and are appended last.
    """

    def __init__(
        self,
        *chains: Sequence[Estimator | Transformer],
        then: Sequence[Transformer] = (),
    ):
        super().__init__()
        self.chains, self.then = chains, then

    def _fit(self, dataset: DataFrame) -> PipelineModel:
        fit_tasks = [
            partial(Pipeline(stages=list(chain)).fit, dataset) for chain in self.chains
        ]
        models = run_concurrently(dataset.sparkSession, *fit_tasks)
        return PipelineModel(
            [*(stage for model in models for stage in model.stages), *self.then]
        )


def one_hot_preprocessor(
    numeric: Sequence[str], categorical: Sequence[str], keep: Sequence[str] = ()
) -> ParallelPipeline:
    """Build a pipeline that standardizes numeric columns and one-hot encodes categorical ones.

    Nulls are first imputed with the median (numeric) or mode (categorical). Unlisted columns are
    dropped. The last fitted stage is the ``OneHotModel``, whose methods convert the result to
    wide, long, sparse or array format.
    """
    return ParallelPipeline(
        [ColumnSelector(inputCols=[*keep, *numeric, *categorical], keepRest=False)],
        [Imputer(numeric, "median"), Standardizer(numeric)],
        [
            Imputer(categorical, "most_frequent"),
            OneHotEncoder(categorical, nullLevel=False),
        ],
    )


def mixed_preprocessor(
    numeric_cols: Sequence[str],
    woe_cols: Sequence[str],
    one_hot_cols: Sequence[str],
    label: str,
) -> ParallelPipeline:
    """Build a pipeline like ``one_hot_preprocessor``, with Weight of Evidence for ``woe_cols``.

    A column may appear in only one of the lists. Unlisted columns pass through.
    """
    columns = [*numeric_cols, *woe_cols, *one_hot_cols, label]
    if duplicates := sorted({name for name in columns if columns.count(name) > 1}):
        raise ValueError(
            f"These columns have more than one role: {', '.join(duplicates)}"
        )
    return ParallelPipeline(
        [Imputer(numeric_cols, "median"), Standardizer(numeric_cols)],
        [WoeEncoder(woe_cols, label)],
        [
            Imputer(one_hot_cols, "most_frequent"),
            OneHotEncoder(one_hot_cols, nullLevel=False),
        ],
    )


def woe_preprocessor(
    df: DataFrame,
    label: str = RISK_LABEL,
    key: str = CUSTOMER,
    categorical: Iterable[str] = (),
) -> ParallelPipeline:
    """Build a pipeline that median-imputes and standardizes numerics, and WoE-encodes strings.

    Roles are inferred from the schema of ``df``; ``categorical`` lists numeric columns to treat as
    categorical. The output has numeric columns first, then WoE columns, then passthrough columns.
    """
    roles = infer_column_roles(df, key, label, categorical)
    num_cols = [name for name, role in roles.items() if role == "numeric"]
    cat_cols = [name for name, role in roles.items() if role == "categorical"]
    return ParallelPipeline(
        [Imputer(num_cols, "median"), Standardizer(num_cols)],
        [WoeEncoder(cat_cols, label)],
        then=[
            ColumnSelector(
                inputCols=[*num_cols, *[f"{c}_woe" for c in cat_cols]], keepRest=True
            )
        ],
    )
