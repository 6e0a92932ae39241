"""DuckDB reference queries for the imputation, scaling and one-hot encoding jobs."""

from collections.abc import Sequence

from riskloom.plans.customers_sql import CUSTOMER_PROFILE
from riskloom.plans.shared_sql import (
    NUMERIC_FIELDS,
    PAYMENTS_SQL,
    TRAINING_PAYMENTS,
    each,
    matrix_cells_sql,
    most_frequent,
    one_hot_levels_sql,
)
from riskloom.schema import (
    CODED_CATEGORIES,
    BEHAVIOUR_CATEGORIES,
    MONEY_COLUMNS,
    PROFILE_CATEGORICAL_FEATURES,
    PROFILE_NUMERIC_FEATURES,
    TEXT_CATEGORIES,
)

LABELLED_PROFILES = f"""
SELECT * FROM ({CUSTOMER_PROFILE}) JOIN risk_labels USING (customer_id)
WHERE is_high_risk IN (0, 1)"""


def _impute_median_sql(train_table: str) -> str:
    return f"coalesce(if(isnan({{c}}), NULL, {{c}}), (SELECT median({{c}}::DOUBLE) FROM {train_table}))"


def _standardize_sql(expr: str, train_table: str) -> str:
    return f"""({expr} - (SELECT avg(x) FROM (SELECT {expr} AS x FROM {train_table})))
        / (SELECT if(min(x) = max(x), 1, stddev_pop(x)) FROM (SELECT {expr} AS x FROM {train_table}))"""


def impute_and_standardize_sql(columns: Sequence[str], train_table: str) -> str:
    """Build SELECT expressions that median-impute and standardise, fitted on ``train_table``."""
    return each(
        _standardize_sql(_impute_median_sql(train_table), train_table) + " AS {c}",
        columns,
    )


def _slots(train_table: str, columns: Sequence[str], predicate: str) -> str:
    slot_template = """(SELECT slot FROM levels
               WHERE feature = '{c}' AND level IS NOT DISTINCT FROM {c}::VARCHAR) AS {c}_slot"""
    return f"""
    WITH levels AS MATERIALIZED ({one_hot_levels_sql(train_table, columns, predicate)})
    SELECT transaction_id, {each(slot_template, columns)}, (SELECT count(*) FROM levels) AS n_slots
    FROM payments"""


IMPUTE_NUMBERS = f"""
SELECT transaction_id, {each("coalesce({c}, avg({c}) OVER ())::DOUBLE AS {c}", NUMERIC_FIELDS)}
FROM {PAYMENTS_SQL}"""

IMPUTE_MEDIAN = f"""
SELECT transaction_id, {each(_impute_median_sql(TRAINING_PAYMENTS) + " AS {c}", MONEY_COLUMNS)},
       {each("p.{c} IS NULL AS {c}_missing", MONEY_COLUMNS)}
FROM {PAYMENTS_SQL} p"""

IMPUTE_MOST_FREQUENT = f"""
SELECT transaction_id,
       {each("coalesce({c}, " + most_frequent("{c}", "payments") + ") AS {c}", PROFILE_CATEGORICAL_FEATURES)}
FROM payments"""

IMPUTE_CONSTANT = f"""
SELECT transaction_id, {each("coalesce({c}, 0) AS {c}", MONEY_COLUMNS)},
       {each("coalesce({c}, 'MISSING') AS {c}", TEXT_CATEGORIES)}
FROM {PAYMENTS_SQL}"""

_Z_SCORE = _standardize_sql("{c}", TRAINING_PAYMENTS) + " AS {c}_z"

STANDARD_SCALE = f"""
SELECT transaction_id, {each(_Z_SCORE, [*MONEY_COLUMNS, *CODED_CATEGORIES])} FROM {PAYMENTS_SQL}"""

ONE_HOT_DROP_FIRST = _slots(
    "payments", [*BEHAVIOUR_CATEGORIES, "pricing_strategy"], "nth > 1"
)

ONE_HOT_IGNORE_UNKNOWN = _slots(
    TRAINING_PAYMENTS,
    ["provider_id", "product_id", "product_category", "channel_id"],
    "true",
)

_MODE_IMPUTED = "coalesce({c}, " + most_frequent("{c}", "profile") + ") AS {c}"

ONEHOT_PREPROCESSOR = f"""
WITH profile AS MATERIALIZED ({CUSTOMER_PROFILE}),
matrix AS MATERIALIZED (
    SELECT customer_id, {impute_and_standardize_sql(PROFILE_NUMERIC_FEATURES, "profile")},
           {each(_MODE_IMPUTED, PROFILE_CATEGORICAL_FEATURES)}
    FROM profile
), levels AS ({one_hot_levels_sql("matrix", PROFILE_CATEGORICAL_FEATURES, "level IS NOT NULL")})
{matrix_cells_sql(PROFILE_NUMERIC_FEATURES, PROFILE_CATEGORICAL_FEATURES)}"""

_CUSTOMER_LEVEL = each(
    "WHEN '{c}' THEN {c}::VARCHAR", PROFILE_CATEGORICAL_FEATURES, " "
)

MODEL_MATRIX = f"""
WITH examples AS MATERIALIZED ({LABELLED_PROFILES}),
levels AS MATERIALIZED ({one_hot_levels_sql("examples", PROFILE_CATEGORICAL_FEATURES)})
SELECT customer_id,
       [{each("coalesce(" + _impute_median_sql("examples") + ", 0)", PROFILE_NUMERIC_FEATURES)}] || (
           SELECT list((level IS NOT DISTINCT FROM CASE feature {_CUSTOMER_LEVEL} END)::DOUBLE
                       ORDER BY slot)
           FROM levels
       ) AS features,
       is_high_risk
FROM examples"""
