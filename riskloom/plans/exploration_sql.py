"""DuckDB reference queries for the exact exploration jobs."""

from riskloom.plans.shared_sql import (
    ALL_COLUMNS,
    FIELDS,
    NUMERIC_FIELDS,
    PAYMENTS_SQL,
    TEXT_FIELDS,
    each,
    union,
)
from riskloom.schema import PROFILE_CATEGORICAL_FEATURES, PROFILE_NUMERIC_FEATURES

TABLE_SHAPE = """
SELECT count(*) AS n_rows, (SELECT count(*) FROM (DESCRIBE payments)) AS n_fields FROM payments"""

COLUMN_INFO = union(
    """SELECT {i}::BIGINT + 1 AS field_no, '{c}' AS field_name,
              CASE typeof(min({c})) WHEN 'VARCHAR' THEN 'string'
                   WHEN 'TIMESTAMP' THEN 'timestamp_ntz'
                   ELSE lower(typeof(min({c}))) END AS data_type,
              CASE data_type WHEN 'string' THEN 'text' WHEN 'timestamp_ntz' THEN 'time'
                   ELSE 'numeric' END AS kind,
              count(*) AS n_rows, count({c}) AS n_present, count(*) - count({c}) AS n_missing
       FROM """ + PAYMENTS_SQL,
    ALL_COLUMNS,
)

NUMERIC_SUMMARY = union(
    f"""SELECT '{{c}}' AS field_name, count(x) AS n_values, avg(x) AS mean_value,
               stddev_samp(x) AS std_value, min(x) AS min_value, quantile_cont(x, 0.25) AS q25,
               quantile_cont(x, 0.5) AS q50, quantile_cont(x, 0.75) AS q75, max(x) AS max_value
        FROM (SELECT {{c}}::DOUBLE AS x FROM {PAYMENTS_SQL})""",
    NUMERIC_FIELDS,
)

VALUE_COUNTS = union(
    """SELECT '{c}' AS field_name, {c} AS field_value, count(*) AS n_rows,
              count(*) / sum(count(*)) OVER () AS row_share
       FROM payments WHERE {c} IS NOT NULL GROUP BY {c}""",
    TEXT_FIELDS,
)

TOP_CATEGORIES = f"""
SELECT field_name,
       row_number() OVER (PARTITION BY field_name ORDER BY n_rows DESC, field_value) AS place,
       field_value, n_rows
FROM ({VALUE_COUNTS}) QUALIFY place <= 10"""

EXPLORATION_REPORT = f"""
SELECT field_name, kind, info.n_rows, count(*) OVER () AS n_fields, n_present, n_missing,
       mean_value, std_value, min_value, q25, q50, q75, max_value,
       field_value AS top_value, top.n_rows AS top_count
FROM ({COLUMN_INFO}) info
LEFT JOIN ({NUMERIC_SUMMARY}) USING (field_name)
LEFT JOIN (SELECT * FROM ({TOP_CATEGORIES}) WHERE place = 1) top USING (field_name)"""

_FEED_COLUMNS = {
    "payments": ALL_COLUMNS,
    "ledger_entries": ("customer_id", "transaction_amount", "transaction_date"),
    "score_requests": (
        *("request_id", "requested_at", "customer_id"),
        *PROFILE_NUMERIC_FEATURES,
        *PROFILE_CATEGORICAL_FEATURES,
    ),
}

COLUMNS_WITH_MISSING = "\nUNION ALL\n".join(
    union(
        f"""SELECT '{table}' AS source_table, '{{c}}' AS field_name,
                   count(*) FILTER ({{c}} IS NULL
                                    OR typeof({{c}}) = 'DOUBLE' AND {{c}}::VARCHAR LIKE '%nan')
                       AS n_missing,
                   n_missing / count(*) AS missing_share
            FROM {table} HAVING n_missing > 0""",
        columns,
    )
    for table, columns in _FEED_COLUMNS.items()
)

PREVIEW_ROWS = f"""
SELECT row_number() OVER (ORDER BY received_at, {each("{c} NULLS LAST", FIELDS)}) AS row_no, *
FROM {PAYMENTS_SQL} QUALIFY row_no <= 10"""

_VALUES = union(
    f"SELECT '{{c}}' AS field_name, {{c}}::DOUBLE AS x FROM {PAYMENTS_SQL} WHERE {{c}} IS NOT NULL",
    NUMERIC_FIELDS,
)

NUMERIC_HISTOGRAMS = f"""
WITH spans AS (
    SELECT field_name, min(x) - if(min(x) = max(x), 0.5, 0) AS a,
           max(x) + if(min(x) = max(x), 0.5, 0) AS b
    FROM ({_VALUES}) GROUP BY field_name
), binned AS (
    SELECT field_name, x, least(floor(30 * (x - a) / (b - a)), 29)::BIGINT AS bin_no
    FROM ({_VALUES}) JOIN spans USING (field_name)
)
SELECT field_name, bin_no, a + bin_no * (b - a) / 30 AS lo, a + (bin_no + 1) * (b - a) / 30 AS hi,
       count(x) AS n_values
FROM (SELECT *, unnest(range(30)) AS bin_no FROM spans) LEFT JOIN binned USING (field_name, bin_no)
GROUP BY ALL"""

MONEY_OUTLIERS = f"""
SELECT field_name, lower_fence, upper_fence, count(*) AS n_values,
       count(*) FILTER (x < lower_fence) AS n_below, count(*) FILTER (x > upper_fence) AS n_above,
       sum(abs(x) * (x < lower_fence OR x > upper_fence)::INT) / nullif(sum(abs(x)), 0)
           AS outlier_weight
FROM ({_VALUES}) JOIN (
    SELECT field_name, q25 - 1.5 * (q75 - q25) lower_fence, q75 + 1.5 * (q75 - q25) upper_fence
    FROM ({NUMERIC_SUMMARY}) WHERE field_name IN ('amount', 'abs_value')
) USING (field_name) GROUP BY 1, 2, 3"""

CORRELATION_MATRIX = "\nUNION ALL\n".join(
    f"""SELECT '{x}' AS field_x, '{y}' AS field_y, count(*) AS n_pairs,
               CASE WHEN count(DISTINCT {x}) > 1 AND count(DISTINCT {y}) > 1
                    THEN corr({x}, {y}) END AS pearson_r
        FROM {PAYMENTS_SQL} WHERE {x} IS NOT NULL AND {y} IS NOT NULL"""
    for x in NUMERIC_FIELDS
    for y in NUMERIC_FIELDS
)

_DISTINCT_COUNTS = union(
    f"SELECT '{{c}}' AS field_name, count(DISTINCT {{c}}) AS n_distinct FROM {PAYMENTS_SQL}",
    ALL_COLUMNS,
)

DICTIONARY_ROLES = f"""
SELECT field_name, coalesce(entries, 0) AS n_entries, meaning,
       CASE WHEN field_name = 'customer_id' THEN 'key'
            WHEN field_name = 'fraud_result' THEN 'target'
            WHEN kind = 'numeric' THEN 'numeric' WHEN kind = 'text' THEN 'categorical'
            WHEN kind IS NULL THEN 'absent' ELSE 'passthrough' END AS feature_role,
       n_distinct
FROM ({COLUMN_INFO}) JOIN ({_DISTINCT_COUNTS}) USING (field_name)
FULL JOIN (
    SELECT field_name, count(*) AS entries, min(meaning) AS meaning
    FROM field_definitions WHERE field_name IS NOT NULL GROUP BY field_name
) USING (field_name)"""
