"""Helpers to select, validate and reference columns, including names with special characters."""

import json
import re
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, from_json, lit
from pyspark.sql.types import (
    DataType,
    DateType,
    NumericType,
    StringType,
    TimestampNTZType,
    TimestampType,
)

_TIME_TYPES = (DateType, TimestampType, TimestampNTZType)

# Overrides for source headers whose standard name differs from their snake_case form.
_HEADER_ALIASES = {"value": "abs_value"}


class SchemaError(ValueError):
    """Raised when a required input column is missing or has an unsupported type."""


def quote(name: str) -> str:
    """Quote a name as a SQL identifier, so that dots and spaces are treated literally."""
    return "`" + name.replace("`", "``") + "`"


def column(name: str) -> Column:
    """Reference a column by its literal name."""
    return expr(quote(name))


def double_sql(value: float | None) -> str:
    """Format a value as a SQL double expression that round-trips exactly."""
    return "double(NULL)" if value is None else f"double('{float(value)!r}')"


def array_literal(values: Iterable, element_type: str) -> Column:
    """Build an array literal, sent to the JVM as one JSON string and constant-folded there."""
    return from_json(lit(json.dumps(list(values))), f"array<{element_type}>")


def classify_data_type(data_type: DataType) -> str:
    """Classify a type as 'numeric', 'text', 'time' or 'other'."""
    if isinstance(data_type, NumericType):
        return "numeric"
    if isinstance(data_type, StringType):
        return "text"
    return "time" if isinstance(data_type, _TIME_TYPES) else "other"


def numeric_columns(df: DataFrame) -> list[str]:
    """Return the names of the numeric columns, in schema order."""
    return [
        field.name
        for field in df.schema
        if classify_data_type(field.dataType) == "numeric"
    ]


def text_columns(df: DataFrame) -> list[str]:
    """Return the names of the string columns, in schema order."""
    return [
        field.name
        for field in df.schema
        if classify_data_type(field.dataType) == "text"
    ]


def lossless_string_exprs(df: DataFrame) -> dict[str, str]:
    """Return SQL that casts each column to strings that are equal exactly when the values are."""
    numeric = numeric_columns(df)
    # Adding 0 normalizes -0.0 to 0.0; they are numerically equal but cast to different strings.
    return {
        c: f"string({quote(c)}{' + 0' if c in numeric else ''})" for c in df.columns
    }


def infer_column_roles(
    df: DataFrame, key: str, target: str, categorical: Iterable[str] = ()
) -> dict[str, str]:
    """Assign each column a role: 'key', 'target', 'numeric', 'categorical' or 'passthrough'.

    Feature roles are inferred from data types. ``categorical`` lists numeric columns that hold
    category codes rather than quantities.
    """
    role_by_type = {"numeric": "numeric", "text": "categorical"}
    overrides = {
        **dict.fromkeys(categorical, "categorical"),
        key: "key",
        target: "target",
    }
    return {
        field.name: overrides.get(field.name)
        or role_by_type.get(classify_data_type(field.dataType), "passthrough")
        for field in df.schema
    }


def require_columns(df: DataFrame, columns: Iterable[str], required_by: str) -> None:
    """Fail fast with a ``SchemaError`` that lists all missing columns."""
    missing = [name for name in columns if name not in df.columns]
    if missing:
        raise SchemaError(
            f"{required_by} needs columns that the input lacks: {', '.join(missing)}"
        )


def replace_columns(df: DataFrame, expressions: Mapping[str, str]) -> DataFrame:
    """Replace columns with SQL expressions in a single projection, preserving column order."""
    return (
        df.withColumns({c: expr(sql) for c, sql in expressions.items()})
        if expressions
        else df
    )


def nan_to_null(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Replace NaN with null in ``columns`` (default: all), as aggregates skip nulls but not NaN."""
    return replace_columns(
        df,
        {
            name: f"nanvl({quote(name)}, {dtype}(NULL))"
            for name, dtype in df.dtypes
            if dtype in ("float", "double") and (columns is None or name in columns)
        },
    )


def standardize_names(df: DataFrame) -> DataFrame:
    """Rename CamelCase source headers, such as ``CustomerId``, to standard snake_case names."""
    snake_case = [
        re.sub(r"(?<=[a-z0-9])(?=[A-Z])", "_", name).lower() for name in df.columns
    ]
    return df.toDF(*[_HEADER_ALIASES.get(name, name) for name in snake_case])
