"""DuckDB reference queries for the Weight of Evidence (WoE) jobs."""

from collections.abc import Sequence

from riskloom.plans.customers_sql import CUSTOMER_PROFILE
from riskloom.plans.preprocessing_sql import impute_and_standardize_sql
from riskloom.plans.shared_sql import PAYMENTS_SQL, TRAINING_PAYMENTS, each, union
from riskloom.schema import (
    CODED_CATEGORIES,
    BEHAVIOUR_CATEGORIES,
    MONEY_COLUMNS,
    PROFILE_CATEGORICAL_FEATURES,
    PROFILE_NUMERIC_FEATURES,
    TEXT_CATEGORIES,
)

_NUMERIC_FEATURES = (*MONEY_COLUMNS, *CODED_CATEGORIES)

_RISK_WOE = """if(goods = 0 OR bads = 0, 0,
    ln((bads / sum(bads) OVER (PARTITION BY feature))
       / (goods / sum(goods) OVER (PARTITION BY feature))))"""


def class_counts_sql(
    table: str, columns: Sequence[str], label: str, null_as: str = "NULL"
) -> str:
    return union(
        f"""SELECT '{{c}}' AS feature, coalesce({{c}}::VARCHAR, {null_as}) AS category,
                   count(*) FILTER ({label} = 0) AS goods, count(*) FILTER ({label} = 1) AS bads
            FROM {table} GROUP BY 2""",
        columns,
    )


def smoothed_woe_sql(table: str, columns: Sequence[str], label: str) -> str:
    return f"""
    SELECT feature, category, goods, bads, ln(p / q) AS woe, (p - q) * ln(p / q) AS iv_part
    FROM (SELECT *, (goods + 0.5) / (sum(goods) OVER (PARTITION BY feature) + 0.5) AS p,
                    (bads + 0.5) / (sum(bads) OVER (PARTITION BY feature) + 0.5) AS q
          FROM ({class_counts_sql(table, columns, label, "'MISSING'")}))"""


def monotonic_bins_sql(table: str, columns: Sequence[str], label: str) -> str:
    """Build SQL that tries each bin count on all rows and selects the largest monotonic one."""
    values_sql = union(
        f"SELECT '{{c}}' feature, {{c}}::DOUBLE x, {label} y FROM {table} WHERE {label} IN (0, 1)",
        columns,
    )
    return f"""
    WITH examples AS MATERIALIZED ({values_sql}),
    sorted AS (
        SELECT feature, list(x ORDER BY x) AS xs, count(*) AS n,
               count(DISTINCT x) <= 5 AS is_discrete
        FROM examples WHERE x IS NOT NULL GROUP BY feature
    ), candidates AS MATERIALIZED (
        SELECT feature, k,
               list_distinct(if(is_discrete, xs, [xs[(n - 1) * j // k + 1] FOR j IN range(1, k)]))
                   AS cuts
        FROM (SELECT *, unnest(range(3, 21)) AS k FROM sorted)
    ), bins AS MATERIALIZED (
        SELECT feature, k, len([cut FOR cut IN cuts IF cut < x]) AS bin_no, min(x) AS lo,
               max(x) AS hi, count(*) FILTER (y = 0) AS goods, count(*) FILTER (y = 1) AS bads
        FROM examples JOIN candidates USING (feature) WHERE x IS NOT NULL GROUP BY 1, 2, 3
    ), chosen AS (
        SELECT feature, max(k) AS k FROM (
            SELECT feature, k FROM (
                SELECT feature, k, bads / (goods + bads) AS rate,
                       rate - lag(rate, 1, rate) OVER (PARTITION BY feature, k ORDER BY bin_no) step
                FROM bins
            ) GROUP BY feature, k HAVING min(step) >= 0 OR max(step) <= 0 OR k = 3
        ) GROUP BY feature
    )
    SELECT feature, bin_no, lo, hi, goods, bads FROM bins JOIN chosen USING (feature, k)
    UNION ALL
    SELECT feature, -1, NULL, NULL, count(*) FILTER (y = 0), count(*) FILTER (y = 1)
    FROM examples WHERE x IS NULL GROUP BY feature"""


def _weights(columns: Sequence[str]) -> str:
    """Build SELECT expressions that look up each column's WoE in the ``weights`` CTE."""
    return each(
        """coalesce(
            (SELECT woe FROM weights
             WHERE feature = '{c}' AND category = coalesce({c}::VARCHAR, 'MISSING')),
            (SELECT median(woe) FROM weights WHERE feature = '{c}')) AS {c}_woe""",
        columns,
    )


def _training_woe_cte(columns: Sequence[str]) -> str:
    woe_sql = smoothed_woe_sql(TRAINING_PAYMENTS, columns, "fraud_result")
    return f"WITH weights AS MATERIALIZED ({woe_sql})"


WOE_TABLE = smoothed_woe_sql("payments", PROFILE_CATEGORICAL_FEATURES, "fraud_result")

WOE_ENCODE = f"""
{_training_woe_cte(PROFILE_CATEGORICAL_FEATURES)}
SELECT transaction_id, {_weights(PROFILE_CATEGORICAL_FEATURES)}, fraud_result FROM payments"""

WOE_ENCODE_IDENTIFIERS = f"""
{_training_woe_cte(["account_id", "subscription_id"])}
SELECT transaction_id, account_id, subscription_id, {_weights(["account_id", "subscription_id"])}
FROM payments"""

MONOTONIC_BINS = f"""
SELECT *, {_RISK_WOE} AS woe
FROM ({monotonic_bins_sql(PAYMENTS_SQL, _NUMERIC_FEATURES, "fraud_result")})"""

_BIN_WOE = """coalesce((
    SELECT woe FROM bins WHERE feature = '{c}' AND CASE
        WHEN {c} IS NULL OR bin_no = -1 THEN {c} IS NULL AND bin_no = -1
        WHEN (SELECT count(DISTINCT {c}) <= 5 FROM fit) THEN {c} = hi
        ELSE {c} <= hi OR is_last END
    ORDER BY bin_no LIMIT 1), 0) AS {c}_woe"""

_CATEGORY_WOE = """coalesce((
    SELECT woe FROM categories WHERE feature = '{c}' AND category IS NOT DISTINCT FROM {c}
), 0) AS {c}_woe"""

WOE_AUTO_ENCODE = f"""
WITH fit AS MATERIALIZED (SELECT * FROM {PAYMENTS_SQL} WHERE fraud_result IN (0, 1)),
bins AS MATERIALIZED (
    SELECT *, bin_no = max(bin_no) OVER (PARTITION BY feature) AS is_last FROM ({MONOTONIC_BINS})
), categories AS MATERIALIZED (
    SELECT *, {_RISK_WOE} AS woe FROM ({class_counts_sql("fit", TEXT_CATEGORIES, "fraud_result")})
)
SELECT transaction_id, {each(_BIN_WOE, _NUMERIC_FEATURES)},
       {each(_CATEGORY_WOE, TEXT_CATEGORIES)}, fraud_result
FROM {PAYMENTS_SQL}"""

_PROFILE_TEXT_COLUMNS = (*BEHAVIOUR_CATEGORIES, "currency_code")

_FITTED_PROFILE = f"""
WITH profile AS MATERIALIZED (
    SELECT * FROM ({CUSTOMER_PROFILE}) LEFT JOIN risk_labels USING (customer_id)
), weights AS MATERIALIZED ({smoothed_woe_sql("profile", _PROFILE_TEXT_COLUMNS, "is_high_risk")})"""

_MODEL_INPUT = f"""
{impute_and_standardize_sql([*PROFILE_NUMERIC_FEATURES, *CODED_CATEGORIES], "profile")},
{_weights(_PROFILE_TEXT_COLUMNS)}"""

WOE_PREPROCESSOR = f"""
{_FITTED_PROFILE}
SELECT {_MODEL_INPUT}, customer_id, is_high_risk FROM profile"""

PREPROCESS_REQUESTS = f"""
{_FITTED_PROFILE}
SELECT request_id, customer_id, {_MODEL_INPUT} FROM (SELECT DISTINCT * FROM score_requests)"""
