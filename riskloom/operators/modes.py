"""Compute modes in two stages: count the values, then select the most frequent.

Spark's ``mode`` keeps all of a group's values in one in-memory map. Counting by group and value
instead spreads a skewed group over many tasks, can spill, and supports incremental loads.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from riskloom.functions.columns import quote
from riskloom.operators.reshape import stack_sparse


def count_values(
    df: DataFrame, columns: Sequence[str], group_cols: Sequence[str] = ()
) -> DataFrame:
    """Count ``n_rows`` per group, column and value; the other value columns are null in each row."""
    keys = map(quote, [*group_cols, *columns])
    return (
        stack_sparse(df, columns, group_cols)
        .groupBy(*keys)
        .agg(expr("count(*) AS n_rows"))
    )


def modes_from_counts(
    counts: DataFrame, columns: Sequence[str], group_cols: Sequence[str] = ()
) -> DataFrame:
    """Return each column's mode per group, ignoring nulls. Ties go to the smallest value."""
    mode_exprs = [
        expr(
            f"min(if({name} IS NULL, NULL, struct(-n_rows, {name} AS value))).value AS {name}"
        )
        for name in map(quote, columns)
    ]
    return counts.groupBy(*map(quote, group_cols)).agg(*mode_exprs)


def compute_modes(
    df: DataFrame, columns: Sequence[str], group_cols: Sequence[str] = ()
) -> DataFrame:
    """Compute modes from unaggregated rows. Without ``group_cols`` the result is a single row."""
    return modes_from_counts(count_values(df, columns, group_cols), columns, group_cols)
