"""Validation, auditing and parsing of raw CSV exports.

Every operator takes a DataFrame with ``line_no``, ``raw_line`` and a column identifying the file.
Lines are validated independently and file-level results are aggregated, so a file of any size can
be processed across many tasks.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    col,
    count,
    explode,
    expr,
    get,
    when,
)

from riskloom.functions.csv_text import (
    DECIMAL_PATTERN,
    INTEGER_PATTERN,
    NULL_TOKENS,
    nullify_tokens,
    parse_strictly,
    split_fields,
)
from riskloom.schema import PAYMENT_FIELDS

_TYPED_FIELDS = {
    name: dtype for name, dtype in PAYMENT_FIELDS.items() if dtype != "string"
}

# Ordered from narrowest to widest.
_INFERRED_TYPES = ("empty", "integer", "decimal", "text")


def validate_lines(lines: DataFrame) -> DataFrame:
    """Add the typed payment fields, ``reason``, ``field_name`` and ``verdict`` to every line.

    Headers (line 1) and empty lines are 'skipped'. A line is 'rejected' for the first reason that
    applies: 'quoting', 'field_count', or 'bad_value' in the field ``field_name``. The rest are
    'accepted'. Only rejected lines keep their ``raw_line``.
    """
    return skip_headers(parse_lines(lines))


def skip_headers(parsed: DataFrame) -> DataFrame:
    """Mark header lines as 'skipped'. This step of ``validate_lines`` requires ``line_no``."""
    return parsed.withColumn("verdict", expr("if(line_no = 1, 'skipped', verdict)"))


def parse_lines(lines: DataFrame) -> DataFrame:
    """Parse and validate the fields. This step of ``validate_lines`` requires only ``raw_line``."""
    raw_fields = _with_fields(lines).withColumns(
        {
            name: nullify_tokens(get("fields", i))
            for i, name in enumerate(PAYMENT_FIELDS)
        }
    )
    parsed = raw_fields.withColumns(
        {
            name: parse_strictly(col(name), dtype)
            for name, dtype in _TYPED_FIELDS.items()
        }
        | {f"has_{name}": expr(f"{name} IS NOT NULL") for name in _TYPED_FIELDS}
    )
    type_checks = " ".join(
        f"WHEN has_{c} AND {c} IS NULL THEN '{c}'" for c in _TYPED_FIELDS
    )
    validation_sql = f"""CASE WHEN raw_line = '' THEN 'skipped'
                       WHEN fields IS NULL THEN 'quoting'
                       WHEN array_size(fields) <> {len(PAYMENT_FIELDS)} THEN 'field_count'
                       {type_checks} ELSE 'accepted' END"""
    is_valid = "finding IN ('accepted', 'skipped')"
    is_bad_value = f"finding IN {tuple(_TYPED_FIELDS)}"
    return parsed.withColumn(
        "finding", _pushdown_barrier(expr(validation_sql))
    ).selectExpr(
        *lines.drop("raw_line").columns,
        f"if({is_valid}, NULL, raw_line) AS raw_line",
        *PAYMENT_FIELDS,
        f"CASE WHEN {is_bad_value} THEN 'bad_value' WHEN NOT {is_valid} THEN finding END AS reason",
        f"if({is_bad_value}, finding, NULL) AS field_name",
        f"if({is_valid}, finding, 'rejected') AS verdict",
    )


def accepted_records(validated: DataFrame) -> DataFrame:
    """Return the accepted, typed payments with their source file and line number."""
    return validated.where("verdict = 'accepted'").drop(
        "raw_line", "reason", "field_name", "verdict"
    )


def rejected_lines(validated: DataFrame) -> DataFrame:
    """Return the raw lines to quarantine, each with its rejection reason."""
    return validated.where("verdict = 'rejected'").drop(*PAYMENT_FIELDS, "verdict")


def audit_files(
    files: DataFrame, lines: DataFrame, file_key: str = "file_id"
) -> DataFrame:
    """Report each expected file's shape and CSV load status: 'missing', 'unreadable' or 'loaded'.

    This is less strict than ``validate_lines``: the first non-empty line is the header, regardless
    of content, and only malformed quoting or more fields than the header make a file unreadable.
    """
    width_counts = (
        _split_non_empty_lines(lines)
        .groupBy(file_key, "n_fields")
        .agg(count("*").alias("n_lines"), F.min("line_no").alias("first_line"))
    )
    header_width = f"first(n_fields) OVER (PARTITION BY {file_key} ORDER BY first_line)"
    is_malformed = "n_fields IS NULL OR n_fields > header_width"
    file_stats = (
        width_counts.withColumn("header_width", expr(header_width))
        .groupBy(file_key, "header_width")
        .agg(
            expr("sum(n_lines) - 1 AS n_records"),
            expr(f"min(first_line) FILTER (WHERE {is_malformed}) AS first_bad_line"),
        )
    )
    return files.join(file_stats, file_key, "left").selectExpr(
        *files.columns,
        """CASE WHEN n_records IS NULL THEN 'missing' WHEN first_bad_line IS NULL THEN 'loaded'
                ELSE 'unreadable' END AS load_status""",
        "if(first_bad_line IS NULL, n_records, NULL) AS n_records",
        "if(first_bad_line IS NULL, header_width, NULL) AS n_fields",
        "first_bad_line",
    )


def infer_field_types(lines: DataFrame, file_key: str = "file_id") -> DataFrame:
    """Infer the narrowest type that fits all values of each field per file, to detect schema drift.

    Only lines with the same field count as the header are used. Values are counted for every field
    count, headers included, and the header is subtracted afterwards. This avoids joining each line
    to its file's header.
    """
    split_lines = _split_non_empty_lines(lines)
    field_key = [file_key, "n_fields", "field_no"]
    type_counts = (
        _classify_fields(split_lines, file_key)
        .groupBy(field_key)
        .agg(
            *[
                expr(f"count_if(fits = '{dtype}') AS n_{dtype}")
                for dtype in _INFERRED_TYPES
            ]
        )
    )
    headers = (
        lines.where("raw_line <> ''")
        .selectExpr(
            "*",
            f"row_number() OVER (PARTITION BY {file_key} ORDER BY line_no) AS place",
        )
        .where("place = 1")
    )
    type_cases = " ".join(
        f"WHEN n_{dtype} > 0 THEN '{dtype}'" for dtype in reversed(_INFERRED_TYPES)
    )
    return (
        _classify_fields(_split_non_empty_lines(headers), file_key)
        .join(type_counts, field_key)
        .withColumns(
            {f"n_{t}": expr(f"n_{t} - int(fits = '{t}')") for t in _INFERRED_TYPES}
        )
        .selectExpr(
            file_key,
            "field_no",
            "text AS field_name",
            "n_integer + n_decimal + n_text AS n_present",
            "n_empty AS n_missing",
            f"CASE {type_cases} ELSE 'empty' END AS inferred_type",
        )
    )


def check_headers(
    lines: DataFrame, data_dictionary: DataFrame, file_key: str = "file_id"
) -> DataFrame:
    """Classify each file's field names as 'documented', 'undocumented' or 'absent' from line 1.

    Names must match exactly, and a missing or incorrectly quoted header has no names. ``field_no``
    is a name's first position (1-based), and ``n_records`` counts the file's other non-empty lines.
    ``data_dictionary`` (``field_name``, ``meaning``) is deduplicated to one entry per name, about
    the size of a header, and sent to every task as a scalar subquery result.
    """
    descriptions = (
        data_dictionary.where("field_name IS NOT NULL")
        .groupBy("field_name")
        .agg(F.min("meaning").alias("meaning"))
        .selectExpr("map_from_entries(collect_list(struct(field_name, meaning)))")
    )
    n_records = expr("count_if(line_no <> 1 AND raw_line <> '') AS n_records")
    headers = _with_fields(lines.where("line_no = 1")).select(file_key, "fields")
    field_names = (
        "array_union(array_remove(coalesce(fields, array()), ''), map_keys(meanings))"
    )
    return (
        lines.groupBy(file_key)
        .agg(n_records)
        .join(headers, file_key, "left")
        .withColumn("meanings", descriptions.scalar())
        .withColumn("field_name", explode(expr(field_names)))
        .withColumn("field_no", expr("nullif(array_position(fields, field_name), 0)"))
        .selectExpr(
            file_key,
            "field_name",
            """CASE WHEN field_no IS NULL THEN 'absent'
                    WHEN map_contains_key(meanings, field_name) THEN 'documented'
                    ELSE 'undocumented' END AS field_status""",
            "field_no",
            "try_element_at(meanings, field_name) AS meaning",
            "n_records",
        )
    )


def _pushdown_barrier(value: Column) -> Column:
    """Explode a one-element array to stop Catalyst from inlining ``value`` into later filters."""
    return explode(array(value))


def _with_fields(lines: DataFrame) -> DataFrame:
    return lines.withColumn("fields", _pushdown_barrier(split_fields(col("raw_line"))))


def _split_non_empty_lines(lines: DataFrame) -> DataFrame:
    split_lines = _with_fields(lines.where("raw_line <> ''"))
    return split_lines.withColumn("n_fields", array_size("fields").cast("bigint"))


def _classify_fields(split_lines: DataFrame, file_key: str) -> DataFrame:
    text = col("text")
    inferred_type = (
        when(text.isin(*NULL_TOKENS), "empty")
        .when(~text.rlike(DECIMAL_PATTERN), "text")
        .when(text.rlike(INTEGER_PATTERN), "integer")
        .otherwise("decimal")
    )
    return (
        split_lines.selectExpr(
            file_key, "n_fields", "posexplode(fields) AS (position, text)"
        )
        .withColumn("field_no", expr("position + 1L"))
        .withColumn("fits", _pushdown_barrier(inferred_type))
    )
