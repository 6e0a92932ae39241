"""One-hot encoding with sorted levels, for features of any cardinality."""

from collections import Counter
from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, concat_ws, get, lit, stack

from riskloom.features.base import FeatureEstimator, FeatureModel, param
from riskloom.features.category_table import MAX_INLINE_ROWS, CategoryTable
from riskloom.functions.columns import array_literal, quote
from riskloom.functions.evidence import as_category
from riskloom.operators.reshape import stack_sparse, sparse_value_as_text
from riskloom.operators.running_totals import running_totals
from riskloom.sources.storage import materialize
from riskloom.sources.tables import create_local_table

# "wide" has one column per level. "sparse" lists each row's active slots, for high cardinality.
LAYOUTS = ("wide", "sparse")

# Suffix for the null level in indicator names.
_NULL_LEVEL_NAME = "nan"


class OneHotEncoder(FeatureEstimator):
    """Assigns each level of ``inputCols`` a slot: a zero-based index across all input columns.

    Levels are sorted ascending in their native type, nulls last. Unlike with MLlib's indexer, the
    indices don't depend on frequency or row order.
    """

    dropFirst = param(
        "dropFirst", "whether each column's first level goes without a slot"
    )
    nullLevel = param("nullLevel", "whether null, where it occurs, is a level")

    def __init__(
        self, inputCols: Sequence[str], dropFirst: bool = False, nullLevel: bool = True
    ):
        super().__init__(inputCols=inputCols, dropFirst=dropFirst, nullLevel=nullLevel)

    def _learn(self, df: DataFrame) -> "OneHotModel":
        return self.fit_staggered(stack_sparse(df, self.getInputCols()))

    def fit_staggered(self, stacked: DataFrame) -> "OneHotModel":
        """Fit on data in the ``stack_sparse`` format, such as precomputed value counts."""
        columns = self.getInputCols()
        ranked, level_counts = _rank_levels(self._levels(stacked), columns)
        n_dropped = int(self.getOrDefault("dropFirst"))
        widths = [
            max(level_counts.get(i, 0) - n_dropped, 0) for i in range(len(columns))
        ]
        slot_offsets = array_literal(accumulate(widths, initial=-n_dropped), "bigint")
        slots = ranked.where(f"rank >= {n_dropped}").select(
            get(array_literal(columns, "string"), "_position").alias("feature"),
            "category",
            (get(slot_offsets, "_position") + col("rank")).alias("slot"),
        )
        return OneHotModel(CategoryTable(slots), inputCols=columns, widths=widths)

    def _levels(self, stacked: DataFrame) -> DataFrame:
        columns = self.getInputCols()
        levels = (
            stacked.select("_position", *map(quote, columns))
            .distinct()
            .withColumn("_category", sparse_value_as_text(columns))
            .selectExpr("*", "_category IS NULL AS _is_null", "1L AS _level")
        )
        return (
            levels if self.getOrDefault("nullLevel") else levels.where("NOT _is_null")
        )


class OneHotModel(FeatureModel):
    """Adds ``<column>_slot``: the active indicator's index, or null for a dropped or unseen level.

    Slots are the compact form of the encoding. The other methods expand them as needed.
    """

    widths = param("widths", "how many slots each input column has")

    @property
    def n_slots(self) -> int:
        return sum(self.getOrDefault("widths"))

    @property
    def slot_columns(self) -> list[str]:
        return [f"{name}_slot" for name in self.getInputCols()]

    def _apply(self, df: DataFrame) -> DataFrame:
        output_cols = dict(zip(self.getInputCols(), self.slot_columns))
        return self.table.look_up(df, "slot", output_cols, as_category)

    def slot_names(self, numeric: Sequence[str] = ()) -> DataFrame:
        """Return each ``slot`` and its ``name`` (``<column>_<level>``), with ``numeric`` first."""
        levels = self.table.rows
        name = _indicator_name(col("feature"), col("category"))
        numeric_slots = create_local_table(
            levels.sparkSession, enumerate(numeric), "slot bigint, name string"
        )
        return numeric_slots.union(levels.select(col("slot") + len(numeric), name))

    def as_array(self, numeric: Sequence[str] = ()) -> Column:
        """Build an array of the ``numeric`` columns (null as 0) and indicators for encoded rows."""
        numeric_sql = ", ".join(f"coalesce({quote(name)}, 0D)" for name in numeric)
        parts = [f"CAST(array({numeric_sql}) AS ARRAY<DOUBLE>)"]
        widths = self.getOrDefault("widths")
        for name, width, end in zip(
            map(quote, self.slot_columns), widths, accumulate(widths)
        ):
            # Each one-hot vector is a slice of one constant array; the first slice is all zeros.
            template = f"concat(array_repeat(0D, {width}), array(1D), array_repeat(0D, {width}))"
            parts.append(
                f"slice({template}, int(coalesce({end + 1} - {name}, 1)), {width})"
            )
        return F.expr(f"concat({', '.join(parts)})")

    def to_tables(
        self, name: str, encoded: DataFrame, layout: str
    ) -> dict[str, DataFrame]:
        """Return encoded rows as table ``name`` in ``layout``, plus ``<name>_slots`` if sparse."""
        if layout not in LAYOUTS:
            raise ValueError(
                f"Unknown layout {layout!r}; choose from {', '.join(LAYOUTS)}"
            )
        if layout == "wide":
            return {name: self.to_wide(encoded)}
        return {name: self.to_sparse(encoded), f"{name}_slots": self.slot_names()}

    def to_sparse(self, encoded: DataFrame) -> DataFrame:
        """Replace the input and slot columns with ``active_slots`` and ``n_slots``."""
        arrays = [
            f"if({s} IS NULL, array(), array({s}))"
            for s in map(quote, self.slot_columns)
        ]
        active = f"concat({', '.join(arrays)})"
        sparse = encoded.selectExpr(
            "*", f"{active} AS active_slots", f"{self.n_slots}L AS n_slots"
        )
        return sparse.drop(*self.getInputCols(), *self.slot_columns)

    def to_wide(self, encoded: DataFrame) -> DataFrame:
        """Replace the input and slot columns with one 0/1 indicator column per slot.

        Spark column names are case-insensitive, so a name that collides with another, ignoring
        case, gets its slot appended.
        """
        replaced = {*self.getInputCols(), *self.slot_columns}
        names = [name for name in encoded.columns if name not in replaced]
        exprs = list(map(quote, names))
        used_names = {name.casefold() for name in names}
        levels = self.table.inline_rows or self.table.rows.collect()
        for feature, category, slot in sorted(levels, key=lambda level: level.slot):
            name = f"{feature}_{_NULL_LEVEL_NAME if category is None else category}"
            while name.casefold() in used_names:
                name = f"{name}__{slot}"
            used_names.add(name.casefold())
            names.append(name)
            exprs.append(f"double({quote(f'{feature}_slot')} <=> {slot})")
        return encoded.selectExpr(*exprs).toDF(*names)

    def to_long(
        self, encoded: DataFrame, key: str, numeric: Sequence[str] = ()
    ) -> DataFrame:
        """Unpivot encoded rows to one row per ``numeric`` column and per active indicator."""
        entries = [
            (F.expr(f"{slot}L"), lit(name), F.expr(f"double({quote(name)})"))
            for slot, name in enumerate(numeric)
        ] + [
            (
                F.expr(f"{quote(slot)} + {len(numeric)}"),
                _indicator_name(lit(name), as_category(name)),
                lit(1.0),
            )
            for name, slot in zip(self.getInputCols(), self.slot_columns)
        ]
        stacked = stack(
            lit(len(entries)), *[expr for entry in entries for expr in entry]
        )
        unpivoted = encoded.select(
            quote(key), stacked.alias("slot", "feature", "feature_value")
        )
        return unpivoted.where("slot IS NOT NULL")


def _rank_levels(
    levels: DataFrame, columns: Sequence[str]
) -> tuple[DataFrame, dict[int, int]]:
    """Return each level's ``rank`` within its column, and the number of levels per column."""
    sort_cols = ["_is_null", *columns]
    ordered = levels.orderBy("_position", *map(quote, sort_cols)).select(
        "_position", "_category"
    )
    first_levels = ordered.take(MAX_INLINE_ROWS + 1)
    if len(first_levels) > MAX_INLINE_ROWS:
        ranked = materialize(
            running_totals(levels, ["_position"], sort_cols, ["_level"]).selectExpr(
                "_position", "_category AS category", "_level_before AS rank"
            )
        )
        return ranked, dict(ranked.groupBy("_position").count().collect())
    level_counts, rows = Counter(), []
    for position, category in first_levels:
        rows.append((position, category, level_counts[position]))
        level_counts[position] += 1
    schema = "_position int, category string, rank bigint"
    return create_local_table(levels.sparkSession, rows, schema), level_counts


def _indicator_name(feature: Column, category: Column) -> Column:
    return concat_ws("_", feature, coalesce(category, lit(_NULL_LEVEL_NAME)))
