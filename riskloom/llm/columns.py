"""Helpers for building column expressions and adding operator results to document DataFrames."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    inline,
    lit,
    sequence,
    transform,
    when,
)

from riskloom.functions.columns import column


def with_fields(docs: DataFrame, struct_col: Column) -> DataFrame:
    """Expand a struct into top-level columns, replacing input columns with the same names.

    The struct is evaluated once per row, even if a downstream filter references several fields.
    """
    names = docs.select(struct_col).schema[0].dataType.names
    return docs.select(
        *map(column, docs.drop(*names).columns), inline(array(struct_col))
    )


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once.

    Spark would otherwise re-evaluate it for each array element when a lambda references it.
    """
    return transform(array(value), body)[0]


def positions(length: Column) -> Column:
    """Return the array 0, 1, ..., ``length`` - 1, which is empty unless ``length`` is positive."""
    return when(length > 0, sequence(lit(0), length - 1)).otherwise(array())


def text_or_empty() -> Column:
    return coalesce(col("text").cast("string"), lit(""))
