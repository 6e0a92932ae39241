"""DuckDB reference queries for the export jobs."""

from riskloom.plans.shared_sql import (
    TIME_PATTERN,
    FIELDS,
    parse_local_timestamp_sql,
    each,
)
from riskloom.schema import PAYMENT_FIELDS

_FIELD_PATTERN = '("([^"]|"")*"|[^",]*)'
_NULL_TOKENS = "('', 'NA', 'N/A', 'NaN', 'NULL')"
_NUMBER_PATTERNS = {"bigint": r"-?[0-9]{1,18}", "double": r"-?[0-9]{1,18}(\.[0-9]+)?"}

SPLIT_LINES = f"""
SELECT *, CASE WHEN regexp_full_match(raw_line, '{_FIELD_PATTERN}(,{_FIELD_PATTERN})*') THEN [
    CASE WHEN f LIKE '"%' THEN replace(f[2:-2], '""', '"') ELSE f END
    FOR f IN regexp_extract_all(raw_line || ',', '{_FIELD_PATTERN},', 1)
] END AS fields
FROM export_lines WHERE raw_line <> ''"""


def _cast_field_sql(name: str) -> str:
    dtype = PAYMENT_FIELDS[name]
    text_col = f"{name}_text"
    if dtype == "timestamp_ntz":
        return parse_local_timestamp_sql(text_col, r"\d{4}-\d\d-\d\d" + TIME_PATTERN)
    if dtype in _NUMBER_PATTERNS:
        return f"CASE WHEN regexp_full_match({text_col}, '{_NUMBER_PATTERNS[dtype]}') THEN {text_col}::{dtype} END"
    return text_col


_RAW_TEXT_COLUMNS = each(
    f"if(fields[{{i}} + 1] IN {_NULL_TOKENS}, NULL, fields[{{i}} + 1]) AS {{c}}_text",
    FIELDS,
)
_FIRST_INVALID_FIELD = each(
    "WHEN {c} IS NULL AND {c}_text IS NOT NULL THEN '{c}'", FIELDS, " "
)

VALIDATED_LINES = f"""
SELECT *, CASE WHEN len(fields) = 16 THEN CASE {_FIRST_INVALID_FIELD} END END AS field_name,
       CASE WHEN fields IS NULL THEN 'quoting' WHEN len(fields) <> 16 THEN 'field_count'
            WHEN field_name IS NOT NULL THEN 'bad_value' END AS reason
FROM (
    SELECT *, {", ".join(f"{_cast_field_sql(name)} AS {name}" for name in FIELDS)}
    FROM (SELECT *, {_RAW_TEXT_COLUMNS} FROM ({SPLIT_LINES}) WHERE line_no <> 1)
)"""

EXPORT_REJECTS = f"""
SELECT file_id, line_no, raw_line, reason, field_name FROM ({VALIDATED_LINES})
WHERE reason IS NOT NULL"""

_WITH_HEADER = f"""
SELECT *, first_value(fields) OVER in_file AS header, row_number() OVER in_file = 1 AS is_header
FROM ({SPLIT_LINES}) WINDOW in_file AS (PARTITION BY file_id ORDER BY line_no)"""

EXPORT_LOAD_AUDIT = f"""
SELECT file_id, file_name,
       CASE WHEN n_lines IS NULL THEN 'missing' WHEN first_bad_line IS NOT NULL THEN 'unreadable'
            ELSE 'loaded' END AS load_status,
       CASE WHEN load_status = 'loaded' THEN n_lines - 1 END AS n_records,
       CASE WHEN load_status = 'loaded' THEN width END AS n_fields,
       first_bad_line
FROM export_files LEFT JOIN (
    SELECT file_id, count(*) AS n_lines, max(len(header)) AS width,
           min(line_no) FILTER (fields IS NULL OR len(fields) > len(header)) AS first_bad_line
    FROM ({_WITH_HEADER}) GROUP BY file_id
) USING (file_id)"""

EXPORT_TYPE_INFERENCE = f"""
SELECT file_id, field_no, field_name,
       count(present) AS n_present, count(*) - count(present) - 1 AS n_missing,
       CASE WHEN count(present) = 0 THEN 'empty'
            WHEN bool_and(regexp_full_match(present, '{_NUMBER_PATTERNS["bigint"]}')) THEN 'integer'
            WHEN bool_and(regexp_full_match(present, '{_NUMBER_PATTERNS["double"]}')) THEN 'decimal'
            ELSE 'text' END AS inferred_type
FROM (
    SELECT *, CASE WHEN NOT is_header AND field NOT IN {_NULL_TOKENS} THEN field END AS present
    FROM (
        SELECT file_id, is_header, unnest(range(1, len(header) + 1)) AS field_no,
               unnest(header) AS field_name, unnest(fields) AS field
        FROM ({_WITH_HEADER}) WHERE len(fields) = len(header)
    )
) GROUP BY file_id, field_no, field_name"""
