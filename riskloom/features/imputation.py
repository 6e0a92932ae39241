"""Missing-value imputation with a fitted fill value per column."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from riskloom.features.base import FeatureEstimator, FeatureModel, param
from riskloom.functions.columns import (
    double_sql,
    numeric_columns,
    quote,
    replace_columns,
)
from riskloom.operators.modes import compute_modes
from riskloom.operators.order_statistics import medians
from riskloom.schema import MISSING

STRATEGIES = ("mean", "median", "most_frequent", "constant")


class Imputer(FeatureEstimator):
    """Fits a fill value for each of ``inputCols``, which defaults to all numeric columns.

    Unlike MLlib's imputer, it computes exact medians, supports strings, breaks ties by smallest
    value and leaves all-null columns unfilled. The 'constant' strategy uses ``fillValue``, which
    defaults to 0 for numeric columns and 'MISSING' for string columns.
    """

    strategy = param("strategy", f"one of {', '.join(STRATEGIES)}")
    fillValue = param("fillValue", "what the constant strategy fills with")

    def __init__(
        self,
        inputCols: Sequence[str] | None = None,
        strategy: str = "mean",
        fillValue: float | str | None = None,
    ):
        if strategy not in STRATEGIES:
            raise ValueError(
                f"Unknown strategy {strategy!r}; choose from {', '.join(STRATEGIES)}"
            )
        super().__init__(inputCols=inputCols, strategy=strategy, fillValue=fillValue)

    def _learn(self, df: DataFrame) -> "ImputerModel":
        columns = (
            numeric_columns(df) if self.getInputCols() is None else self.getInputCols()
        )
        fill_values = self._fills(df, columns) if columns else []
        return ImputerModel(
            inputCols=columns,
            fills=[
                v if isinstance(v, int | str | None) else float(v) for v in fill_values
            ],
            toDouble=self.getOrDefault("strategy") in ("mean", "median"),
        )

    def _fills(self, df: DataFrame, columns: list[str]) -> Sequence:
        strategy = self.getOrDefault("strategy")
        fill_value = self.getOrDefault("fillValue")
        if strategy == "mean":
            return df.selectExpr(*[f"avg({quote(name)})" for name in columns]).first()
        if strategy == "median":
            return list(medians(df, columns).values())
        if strategy == "most_frequent":
            return compute_modes(df, columns).first()
        if fill_value is None:
            return [0 if name in numeric_columns(df) else MISSING for name in columns]
        return [fill_value] * len(columns)


class ImputerModel(FeatureModel):
    """Fills nulls in place. A string fill value casts its column to string, a float to double."""

    fills = param(
        "fills", "the fill value of each input column; None if it had no values"
    )
    toDouble = param("toDouble", "whether every input column becomes double")

    def fillable_columns(self) -> list[str]:
        """Return the input columns that have a fill value."""
        column_fills = zip(self.getInputCols(), self.getOrDefault("fills"))
        return [name for name, fill_value in column_fills if fill_value is not None]

    def _apply(self, df: DataFrame) -> DataFrame:
        exprs, string_fills = {}, {}
        for name, fill_value in zip(self.getInputCols(), self.getOrDefault("fills")):
            if isinstance(fill_value, str):
                exprs[name], string_fills[quote(name)] = (
                    f"string({quote(name)})",
                    fill_value,
                )
            elif isinstance(fill_value, float) or self.getOrDefault("toDouble"):
                exprs[name] = (
                    f"coalesce(double({quote(name)}), {double_sql(fill_value)})"
                )
            elif fill_value is not None:
                exprs[name] = f"coalesce({quote(name)}, {fill_value})"
        df = replace_columns(df, exprs)
        return df.fillna(string_fills) if string_fills else df
