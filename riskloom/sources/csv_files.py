"""Read and write standard CSV files with a header row."""

import logging
from collections.abc import Mapping, Sequence

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    assert_true,
    bool_and,
    col,
    format_string,
    from_csv,
    lit,
    regexp_count,
    when,
)
from pyspark.sql.types import StructType

from riskloom.functions.columns import SchemaError, column
from riskloom.functions.csv_text import NULL_TOKENS, nullify_tokens

log = logging.getLogger(__name__)

# Null representations used by spreadsheets, databases and DataFrame libraries.
COMMON_NULL_TOKENS = (*NULL_TOKENS, "#N/A", "<NA>", "None", "n/a", "nan", "null")

# Quotes inside a field are escaped by doubling, and whitespace is preserved.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Tried in this order. Timestamps remain strings until explicitly parsed.
_TYPE_PATTERNS = {
    "bigint": r"\A\s*[+-]?\d{1,18}\s*\z",
    "double": r"\A\s*[+-]?(?:\d+\.?\d*|\.\d+)(?:[eE][+-]?\d+)?\s*\z",
    "boolean": r"\A(?i:true|false)\z",
}


def read_csv(
    spark: SparkSession,
    path: str,
    schema: StructType | str | None = None,
    multi_line: bool = False,
    null_tokens: Sequence[str] = COMMON_NULL_TOKENS,
) -> DataFrame:
    """Read CSV files with ``read_csv_as_strings`` and cast their columns.

    ``schema`` selects and casts columns by header name. Without it, types are inferred in one full
    scan. Spark's own inference supports only one null token and would leave most columns as strings.
    """
    raw_df = read_csv_as_strings(spark, path, multi_line, null_tokens)
    if not schema:
        return cast_columns(raw_df, {})
    fields = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return raw_df.select(
        [column(f.name).cast(f.dataType).alias(f.name) for f in fields]
    )


def read_csv_as_strings(
    spark: SparkSession,
    path: str,
    multi_line: bool = False,
    null_tokens: Sequence[str] = COMMON_NULL_TOKENS,
) -> DataFrame:
    """Read CSV files with all columns as strings. Short rows are padded with nulls.

    Mismatched headers (including column order) and rows with too many fields raise an error. So
    does a line break inside quotes, unless ``multi_line`` is set, which limits parallelism to one
    task per file.
    """
    reader = spark.read.options(**_CSV_OPTIONS, multiLine=multi_line)
    header_schema = reader.csv(path).schema
    if not (names := header_schema.fieldNames()):
        raise SchemaError(f"{path} has no header")
    # Spark validates each header and captures rows with the wrong field count as corrupt records.
    reader.options(
        enforceSchema=False, columnPruning=False, columnNameOfCorruptRecord="_uneven"
    )
    corrupt_record = col("_uneven")
    extended_schema = ", ".join(f"_{index} string" for index in range(len(names) + 1))
    extra_field = from_csv(
        corrupt_record, extended_schema, {"escape": _CSV_OPTIONS["escape"]}
    )[f"_{len(names)}"]
    error = when(extra_field.isNotNull(), "too many fields")
    if not multi_line:
        error = error.when(
            regexp_count(corrupt_record, lit('"')) % 2 == 1, "an unclosed quote"
        )
    message = format_string(
        "%s has %s in the row of %s", lit(path), error, column(names[0])
    )
    return (
        reader.schema(header_schema.add("_uneven", "string"))
        .csv(path)
        .where(assert_true(error.isNull(), message).isNull())
        .select(
            [nullify_tokens(column(name), null_tokens).alias(name) for name in names]
        )
    )


def cast_columns(df: DataFrame, declared_types: Mapping[str, str]) -> DataFrame:
    """Cast string columns to their declared types, inferring the narrowest type for the rest."""
    undeclared_df = df.drop(*declared_types)
    types = {
        **declared_types,
        **(_infer_types(undeclared_df) if undeclared_df.columns else {}),
    }
    return df.select(
        [column(name).cast(types[name]).alias(name) for name in df.columns]
    )


def try_read_csv(
    spark: SparkSession,
    path: str,
    schema: StructType | str | None = None,
    multi_line: bool = False,
) -> DataFrame | None:
    """Like ``read_csv``, but log the error and return None for a missing or unreadable file."""
    try:
        df = read_csv(spark, path, schema, multi_line)
        if schema:
            # The read is lazy. Force parsing now so a malformed row can't fail the caller's job.
            df.write.format("noop").mode("append").save()
    except (PySparkException, Py4JJavaError, SchemaError) as error:
        log.error("Cannot load %s: %s", path, str(error).splitlines()[0])
        return None
    return df


def read_data_dictionary(spark: SparkSession, path: str) -> DataFrame:
    """Read a two-column data dictionary, renaming its columns to ``field_name`` and ``meaning``."""
    return (
        spark.read.options(**_CSV_OPTIONS, multiLine=True)
        .csv(path)
        .toDF("field_name", "meaning")
    )


def write_csv(df: DataFrame, path: str) -> None:
    """Write a new folder of CSV files compatible with ``read_csv``, with microsecond timestamps."""
    df.write.options(
        **_CSV_OPTIONS, timestampNTZFormat="yyyy-MM-dd'T'HH:mm:ss.SSSSSS"
    ).csv(path)


def _infer_types(df: DataFrame) -> dict[str, str]:
    candidates = [(name, dtype) for name in df.columns for dtype in _TYPE_PATTERNS]
    checks = [
        bool_and(column(name).rlike(_TYPE_PATTERNS[dtype]))
        for name, dtype in candidates
    ]
    matches = dict(zip(candidates, df.select(checks).first()))
    return {
        name: next(
            (dtype for dtype in _TYPE_PATTERNS if matches[name, dtype]), "string"
        )
        for name in df.columns
    }
