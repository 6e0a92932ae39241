"""DuckDB SQL fragments shared by the ``*_sql`` modules.

Those modules define reference queries, written for clarity rather than performance, that run
against views named after the source tables.
"""

from collections.abc import Iterable

from riskloom.schema import PAYMENT_FIELDS

FIELDS = tuple(PAYMENT_FIELDS)
ALL_COLUMNS = (*FIELDS, "received_at")
TEXT_FIELDS = tuple(name for name, dtype in PAYMENT_FIELDS.items() if dtype == "string")
NUMERIC_FIELDS = tuple(
    name for name in FIELDS if PAYMENT_FIELDS[name] in ("bigint", "double")
)

# Always use isnan to detect NaN: DuckDB resolves comparisons from Parquet stats, which omit NaN.
PAYMENTS_SQL = (
    "(SELECT * REPLACE (if(isnan(amount), NULL, amount) AS amount) FROM payments)"
)
TRAINING_PAYMENTS = (
    f"(SELECT * FROM {PAYMENTS_SQL} WHERE received_at < TIMESTAMP '2024-07-01')"
)

TIME_PATTERN = (
    r"[T ]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?(Z|[+-]([01]\d|2[0-3]):[0-5]\d)?"
)


def each(template: str, columns: Iterable[str], separator: str = ", ") -> str:
    """Render and join ``template`` per column; ``{c}`` is its name, ``{i}`` its 0-based index."""
    return separator.join(
        template.replace("{c}", column).replace("{i}", str(i))
        for i, column in enumerate(columns)
    )


def union(template: str, columns: Iterable[str]) -> str:
    """Render one query per column, as in ``each``, and combine them with UNION ALL."""
    return each(f"({template})", columns, "\nUNION ALL\n")


def days_between_sql(start: str, end: str) -> str:
    return f"((epoch_us({end}) - epoch_us({start})) // 86400000000)"


def snapshot_time_sql(payments: str) -> str:
    return f"(SELECT max(transaction_start_time) + INTERVAL 1 DAY FROM {payments})"


def most_frequent(column: str, table: str) -> str:
    return f"""(SELECT {column} FROM {table} WHERE {column} IS NOT NULL
                GROUP BY {column} ORDER BY count(*) DESC, {column} LIMIT 1)"""


def parse_local_timestamp_sql(expr: str, pattern: str) -> str:
    """Build SQL to parse ``expr``, ignoring its time zone; NULL if unmatched or an invalid date."""
    return rf"""CASE WHEN regexp_full_match({expr}, '{pattern}') AND {expr} NOT LIKE '0000%' THEN
        try_cast(regexp_replace(replace({expr}, '/', '-'), '(Z|[+-]\d\d:\d\d)$', '') AS TIMESTAMP)
    END"""


def one_hot_levels_sql(
    table: str, columns: Iterable[str], predicate: str = "true"
) -> str:
    """Select ``feature``, ``level`` and ``slot``; ``predicate`` filters on ``level``, ``nth``."""
    levels = union(
        f"""SELECT {{i}} AS column_no, '{{c}}' AS feature, {{c}}::VARCHAR AS level,
                   row_number() OVER (ORDER BY {{c}} NULLS LAST) AS nth
            FROM {table} GROUP BY {{c}}""",
        columns,
    )
    return f"""SELECT feature, level, row_number() OVER (ORDER BY column_no, nth) - 1 AS slot
               FROM ({levels}) WHERE {predicate}"""


def matrix_cells_sql(numeric: tuple[str, ...], categorical: tuple[str, ...]) -> str:
    """Build SQL to unpivot the ``matrix`` CTE, using the one-hot slots in the ``levels`` CTE."""
    numeric_sql = union(
        "SELECT customer_id, {i}::BIGINT AS slot, '{c}' AS feature, {c}::DOUBLE AS feature_value"
        " FROM matrix",
        numeric,
    )
    indicator_sql = union(
        f"""SELECT customer_id, slot + {len(numeric)}, '{{c}}_' || level, 1
            FROM matrix JOIN levels ON feature = '{{c}}' AND level = {{c}}::VARCHAR""",
        categorical,
    )
    return f"{numeric_sql} UNION ALL {indicator_sql}"
