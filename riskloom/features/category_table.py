"""Lookup table of fitted per-category values, for features of any cardinality."""

from collections.abc import Callable, Mapping
from functools import cached_property

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import col, map_from_arrays, try_element_at, when

from riskloom.functions.columns import array_literal
from riskloom.operators.joins import Lookup, join_lookups

MAX_INLINE_ROWS = 300


class CategoryTable:
    """Wraps a stored or materialized DataFrame of ``feature``, ``category`` and fitted values."""

    def __init__(self, rows: DataFrame):
        self.rows = rows

    @cached_property
    def inline_rows(self) -> list[Row] | None:
        """The collected rows, or None if there are too many to inline as query plan literals."""
        rows = self.rows.take(MAX_INLINE_ROWS + 1)
        return rows if len(rows) <= MAX_INLINE_ROWS else None

    def look_up(
        self,
        df: DataFrame,
        value_col: str,
        output_cols: Mapping[str, str],
        key_fn: Callable[[str], Column],
    ) -> DataFrame:
        """Look up ``value_col`` by category and add it as ``output_cols[feature]``.

        Unseen categories yield null. Small tables are inlined into a projection. Larger tables are
        joined, and broadcast only if their measured size allows it.
        """
        if self.inline_rows is not None:
            return df.withColumns(
                {
                    name: self._inline(f, value_col, key_fn(f))
                    for f, name in output_cols.items()
                }
            )
        lookups = [
            Lookup(key_fn(feature), self._entries(feature, col(value_col).alias(name)))
            for feature, name in output_cols.items()
        ]
        return join_lookups(df, lookups)

    def _entries(self, feature: str, value: Column) -> DataFrame:
        return self.rows.where(col("feature") == feature).select("category", value)

    def _inline(self, feature: str, value_col: str, key: Column) -> Column:
        value_type = dict(self.rows.dtypes)[value_col]
        entries = {
            r.category: r[value_col] for r in self.inline_rows if r.feature == feature
        }
        null_value = entries.pop(None, None)
        lookup_map = map_from_arrays(
            array_literal(entries.keys(), "string"),
            array_literal(entries.values(), value_type),
        )
        value = try_element_at(lookup_map, key)
        return (
            value
            if null_value is None
            else when(key.isNull(), null_value).otherwise(value)
        )
