"""Reshape to long format, so one scan and one shuffle cover any number of columns or inputs."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import explode, expr, lit

from riskloom.functions.columns import quote


def stack(
    df: DataFrame,
    values: Mapping[str, Column],
    keep: Sequence[str] = (),
    names: tuple[str, str] = ("feature", "category"),
) -> DataFrame:
    """Unpivot ``values`` into name and value columns, with one row per input row and entry."""
    stack_args = [arg for name, value in values.items() for arg in (lit(name), value)]
    unpivot_expr = (
        F.stack(lit(len(values)), *stack_args)
        if values
        else explode(_null_string_map())
    )
    return df.select(*map(quote, keep), unpivot_expr.alias(*names))


def stack_numbers(
    df: DataFrame, columns: Sequence[str], keep: Sequence[str] = ()
) -> DataFrame:
    """Unpivot numeric columns into ``position`` (index in ``columns``) and a double ``value``."""
    doubles_sql = ", ".join(f"double({quote(name)})" for name in columns)
    return df.selectExpr(
        *map(quote, keep),
        f"posexplode(CAST(array({doubles_sql}) AS ARRAY<DOUBLE>)) AS (position, value)",
    )


def stack_sparse(
    df: DataFrame, columns: Sequence[str], keep: Sequence[str] = ()
) -> DataFrame:
    """Emit a row per input row and column, nulling all ``columns`` except the one at ``_position``.

    Unlike ``stack``, this preserves each column's type, so integers still sort numerically.
    """
    positions = ", ".join(map(str, range(len(columns))))
    sparse_exprs = [
        f"if(_position = {i}, {c}, NULL) AS {c}"
        for i, c in enumerate(map(quote, columns))
    ]
    exploded_df = df.selectExpr(
        "*", f"explode(CAST(array({positions}) AS ARRAY<INT>)) AS _position"
    )
    return exploded_df.selectExpr(*map(quote, keep), "_position", *sparse_exprs)


def sparse_value_as_text(columns: Sequence[str]) -> Column:
    """Return the single value of a ``stack_sparse`` row, cast to string."""
    string_exprs = [f"string({quote(name)})" for name in columns]
    return expr(f"coalesce({', '.join([*string_exprs, 'string(NULL)'])})")


def union_by_name(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def _null_string_map() -> Column:
    return lit(None).cast("map<string,string>")
