"""Weight of Evidence (WoE) encoding against a binary label."""

import statistics
from collections.abc import Mapping, Sequence

from pyspark.ml.param.shared import HasLabelCol
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, log, when

from riskloom.features.base import FeatureEstimator, FeatureModel, param
from riskloom.features.category_table import CategoryTable
from riskloom.functions.columns import double_sql, numeric_columns, quote
from riskloom.functions.evidence import (
    DEFAULT_SMOOTHING,
    as_category,
    as_filled_category,
    information_value_term,
    is_labelled,
    risk_weight,
    smoothed_share,
)
from riskloom.operators.binning import NULL_BIN, bin_table, monotonic_bins
from riskloom.operators.evidence import (
    class_counts,
    sum_iv_by_feature,
    with_class_totals,
    woe_table,
)
from riskloom.operators.order_statistics import medians
from riskloom.operators.reshape import union_by_name
from riskloom.schema import RISK_LABEL
from riskloom.session import run_concurrently
from riskloom.sources.storage import materialize
from riskloom.sources.tables import create_local_table

_BIN_SCHEMA = (
    "feature string, bin_no bigint, lo double, hi double, goods bigint, bads bigint, "
    "woe double, iv_part double"
)


class WoeEncoder(FeatureEstimator, HasLabelCol):
    """Fits a smoothed WoE for every category of ``inputCols``; positive values mean lower risk.

    Nulls map to the 'MISSING' category. The WoE table stays distributed, so high-cardinality
    columns such as per-customer identifiers can be encoded too.
    """

    smoothing = param(
        "smoothing", "what is added to each count and total; must be positive"
    )

    def __init__(
        self,
        inputCols: Sequence[str],
        labelCol: str = RISK_LABEL,
        smoothing: float = DEFAULT_SMOOTHING,
    ):
        if smoothing <= 0:
            raise ValueError(
                "Without smoothing, a category that lacks a class has no weight"
            )
        super().__init__(inputCols=inputCols, labelCol=labelCol, smoothing=smoothing)

    def _learn(self, df: DataFrame) -> "WoeModel":
        columns = self.getInputCols()
        weights = woe_table(
            df, columns, self.getLabelCol(), self.getOrDefault("smoothing")
        )
        table = CategoryTable(materialize(weights))
        return WoeModel(
            table, inputCols=columns, fallbacks=_median_weights(table, columns)
        )


class WoeModel(FeatureModel):
    """Replaces each input column with ``<column>_woe``, preserving column order."""

    fallbacks = param(
        "fallbacks", "each column's median weight, given to unseen categories"
    )

    def _apply(self, df: DataFrame) -> DataFrame:
        columns = self.getInputCols()
        tmp_cols = {name: f"_weight_{i}" for i, name in enumerate(columns)}
        woe_exprs = {
            name: f"coalesce({tmp_cols[name]}, {double_sql(fallback)})"
            for name, fallback in zip(columns, self.getOrDefault("fallbacks"))
        }
        with_woe = self.table.look_up(df, "woe", tmp_cols, as_filled_category)
        return _replace_with_woe(with_woe, df.columns, woe_exprs)


class AutoWoeEncoder(FeatureEstimator, HasLabelCol):
    """Fits WoE values for ``inputCols``, which defaults to every column except the label.

    Numeric columns are binned monotonically, other columns get one bin per value, and nulls get a
    separate bin. By default the WoE is unsmoothed and positive values mean higher risk, as on a
    risk scorecard.
    """

    smoothed = param(
        "smoothed", "whether bins are weighed as by WoeEncoder, with positive safer"
    )

    def __init__(
        self,
        inputCols: Sequence[str] | None = None,
        labelCol: str = RISK_LABEL,
        smoothed: bool = False,
    ):
        super().__init__(inputCols=inputCols, labelCol=labelCol, smoothed=smoothed)

    def _learn(self, df: DataFrame) -> "AutoWoeModel":
        spark, label = df.sparkSession, self.getLabelCol()
        columns = self.getInputCols() or [name for name in df.columns if name != label]
        numeric = [name for name in numeric_columns(df) if name in columns]
        categorical = [name for name in columns if name not in numeric]
        counts = class_counts(
            df.where(is_labelled(label)), categorical, label, as_category
        )
        binnings, category_weights = run_concurrently(
            spark,
            lambda: monotonic_bins(df, numeric, label),
            lambda: materialize(self._with_weights(with_class_totals(counts))),
        )
        bins = self._with_weights(bin_table(spark, binnings)).collect()
        return AutoWoeModel(
            CategoryTable(category_weights),
            inputCols=columns,
            bins=[row.asDict() for row in bins],
            byValue={name: binning.by_value for name, binning in binnings.items()},
        )

    def _with_weights(self, counts: DataFrame) -> DataFrame:
        log_ratio = log(
            smoothed_share("goods", "all_goods") / smoothed_share("bads", "all_bads")
        )
        woe = log_ratio if self.getOrDefault("smoothed") else risk_weight()
        with_woe = counts.withColumns({"woe": woe, "iv_part": information_value_term()})
        return with_woe.drop("all_goods", "all_bads")


class AutoWoeModel(FeatureModel):
    """Replaces each input column with ``<column>_woe``; values without a fitted bin get 0."""

    bins = param("bins", "the bins of the numeric columns, in order")
    byValue = param(
        "byValue", "for each numeric column, whether its bins are single values"
    )

    def bin_table(self) -> DataFrame:
        """Return every bin and category with its counts, WoE and Information Value contribution."""
        bin_rows = [bin_.values() for bin_ in self.getOrDefault("bins")]
        numeric_bins = create_local_table(
            self.table.rows.sparkSession, bin_rows, _BIN_SCHEMA
        )
        return union_by_name(numeric_bins, self.table.rows)

    def information_values(self) -> DataFrame:
        """Return each feature's bin count and Information Value."""
        return sum_iv_by_feature(self.bin_table(), self.getInputCols(), "iv")

    def _apply(self, df: DataFrame) -> DataFrame:
        numeric = self.getOrDefault("byValue")
        tmp_cols = {
            c: f"_weight_{i}"
            for i, c in enumerate(self.getInputCols())
            if c not in numeric
        }
        woe_exprs = {
            name: f"coalesce({tmp_col}, 0D)" for name, tmp_col in tmp_cols.items()
        }
        woe_exprs |= {name: self._numeric_weight(name) for name in numeric}
        with_woe = self.table.look_up(df, "woe", tmp_cols, as_category)
        return _replace_with_woe(with_woe, df.columns, woe_exprs)

    def _numeric_weight(self, name: str) -> str:
        bins = [bin_ for bin_ in self.getOrDefault("bins") if bin_["feature"] == name]
        branches = []
        for bin_ in bins:
            if bin_["bin_no"] == NULL_BIN:
                cond = "IS NULL"
            elif self.getOrDefault("byValue")[name]:
                cond = f"= {double_sql(bin_['hi'])}"
            else:
                cond = (
                    "IS NOT NULL"
                    if bin_ is bins[-1]
                    else f"<= {double_sql(bin_['hi'])}"
                )
            branches.append(
                f"WHEN double({quote(name)}) {cond} THEN {double_sql(bin_['woe'])}"
            )
        return f"CASE {' '.join(branches)} ELSE 0D END" if bins else "0D"


def _median_weights(table: CategoryTable, columns: Sequence[str]) -> list[float | None]:
    if table.inline_rows is not None:
        weights = [
            [row.woe for row in table.inline_rows if row.feature == c] for c in columns
        ]
        return [statistics.median(values) if values else None for values in weights]
    wide_weights = table.rows.select(
        [when(col("feature") == name, col("woe")).alias(name) for name in columns]
    )
    return list(medians(wide_weights, columns).values())


def _replace_with_woe(
    df: DataFrame, columns: Sequence[str], woe_exprs: Mapping[str, str]
) -> DataFrame:
    return df.selectExpr(
        *[
            f"{woe_exprs[c]} AS {quote(f'{c}_woe')}" if c in woe_exprs else quote(c)
            for c in columns
        ]
    )
