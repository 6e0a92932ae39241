"""DuckDB reference queries for the risk factor reports, omitting p-values (not in DuckDB)."""

from riskloom.plans.customers_sql import CUSTOMER_PROFILE
from riskloom.plans.evidence_sql import class_counts_sql, monotonic_bins_sql
from riskloom.plans.preprocessing_sql import LABELLED_PROFILES
from riskloom.plans.shared_sql import each, union
from riskloom.schema import PROFILE_CATEGORICAL_FEATURES, PROFILE_NUMERIC_FEATURES

_ROUNDED = each(
    "round(if(isnan({c}), NULL, {c}::DOUBLE), 6) AS {c}", PROFILE_NUMERIC_FEATURES
)
_FEATURES = f"(SELECT unnest({[*PROFILE_NUMERIC_FEATURES, *PROFILE_CATEGORICAL_FEATURES]}) AS feature)"

INFORMATION_VALUE = f"""
WITH rounded AS MATERIALIZED (SELECT * REPLACE ({_ROUNDED}) FROM ({LABELLED_PROFILES})),
counts AS (
    SELECT feature, goods, bads
    FROM ({monotonic_bins_sql("rounded", PROFILE_NUMERIC_FEATURES, "is_high_risk")})
    UNION ALL
    SELECT feature, goods, bads
    FROM ({class_counts_sql("rounded", PROFILE_CATEGORICAL_FEATURES, "is_high_risk")})
)
SELECT feature, count(goods) AS n_bins,
       sum(if(goods > 0 AND bads > 0, (p - q) * ln(p / q), 0)) AS iv
FROM {_FEATURES} LEFT JOIN (
    SELECT *, goods / sum(goods) OVER (PARTITION BY feature) AS p,
              bads / sum(bads) OVER (PARTITION BY feature) AS q
    FROM counts
) USING (feature) GROUP BY feature"""

_CUSTOMER_BIN = """SELECT customer_id, is_high_risk, feature, bin_no::VARCHAR AS bin
    FROM rounded JOIN bins ON feature = '{c}' AND if({c} IS NULL, bin_no < 0, {c} BETWEEN lo AND hi)
"""
_CUSTOMER_CATEGORY = (
    "SELECT customer_id, is_high_risk, '{c}', {c}::VARCHAR FROM rounded"
)

CUSTOMER_WEIGHTS = f"""
WITH rounded AS MATERIALIZED (SELECT * REPLACE ({_ROUNDED}) FROM ({LABELLED_PROFILES})),
bins AS MATERIALIZED ({monotonic_bins_sql("rounded", PROFILE_NUMERIC_FEATURES, "is_high_risk")})
SELECT customer_id, feature,
       ln((sum(1 - is_high_risk) OVER own + 0.5) / (sum(1 - is_high_risk) OVER whole + 0.5))
       - ln((sum(is_high_risk) OVER own + 0.5) / (sum(is_high_risk) OVER whole + 0.5)) AS woe
FROM ({union(_CUSTOMER_BIN, PROFILE_NUMERIC_FEATURES)} UNION ALL {union(_CUSTOMER_CATEGORY, PROFILE_CATEGORICAL_FEATURES)})
WINDOW own AS (PARTITION BY feature, bin), whole AS (PARTITION BY feature)"""

_DECILE_BINS = union(
    """SELECT '{c}' AS feature, is_request,
              if({c} IS NULL, NULL, len([cut FOR cut IN cuts IF cut < {c}]))::VARCHAR AS bin
       FROM (SELECT *, (SELECT [xs[(len(xs) - 1) * j // 10 + 1] FOR j IN range(1, 10)]
                        FROM (SELECT list({c} ORDER BY {c}) AS xs FROM sides
                              WHERE NOT is_request AND {c} IS NOT NULL)) || [] AS cuts
             FROM sides)""",
    PROFILE_NUMERIC_FEATURES,
)
_CATEGORY_BINS = union(
    "SELECT '{c}', is_request, coalesce({c}::VARCHAR, 'MISSING') FROM sides",
    PROFILE_CATEGORICAL_FEATURES,
)

FEATURE_DRIFT = f"""
WITH sides AS MATERIALIZED (
    SELECT * REPLACE ({_ROUNDED}) FROM (
        SELECT *, false AS is_request FROM ({CUSTOMER_PROFILE})
        UNION ALL BY NAME
        SELECT DISTINCT *, true AS is_request FROM score_requests)
), shares AS (
    SELECT feature,
           (count(*) FILTER (NOT is_request) + 0.5)
               / (SELECT count(*) + 0.5 FROM sides WHERE NOT is_request) AS p,
           (count(*) FILTER (is_request) + 0.5)
               / (SELECT count(*) + 0.5 FROM sides WHERE is_request) AS q
    FROM ({_DECILE_BINS} UNION ALL {_CATEGORY_BINS}) GROUP BY feature, bin
)
SELECT feature, count(p) AS n_bins, coalesce(sum((p - q) * ln(p / q)), 0) AS stability_index
FROM {_FEATURES} LEFT JOIN shares USING (feature) GROUP BY feature"""

_GRAINS = {
    "both": ("product_category", "channel_id"),
    "category": ("product_category", "'ALL'"),
    "channel": ("'ALL'", "channel_id"),
    "total": ("'ALL'", "'ALL'"),
}
_MEMBERS = " UNION ALL ".join(
    f"SELECT '{grain}' grain, {category} product_category, {channel} channel_id, value_sum spend,"
    " is_high_risk FROM customers"
    for grain, (category, channel) in _GRAINS.items()
)

RISK_BY_SEGMENT = f"""
WITH customers AS MATERIALIZED (
    SELECT * FROM ({CUSTOMER_PROFILE}) LEFT JOIN risk_labels USING (customer_id)
)
SELECT grain, product_category, channel_id, count(*) AS n_customers,
       count(*) FILTER (is_high_risk IN (0, 1)) AS n_labelled,
       count(*) FILTER (is_high_risk = 1) AS n_high_risk,
       n_high_risk / nullif(n_labelled, 0) AS high_risk_rate, sum(spend)::BIGINT AS value_sum,
       coalesce(sum(spend) FILTER (is_high_risk = 1), 0)::BIGINT AS high_risk_value
FROM ({_MEMBERS}) GROUP BY grain, product_category, channel_id"""

CHI_SQUARE_STATISTICS = f"""
WITH examples AS MATERIALIZED ({LABELLED_PROFILES}),
cells AS (
    SELECT feature, category, unnest([0, 1]) AS label, unnest([goods, bads]) AS observed
    FROM ({class_counts_sql("examples", PROFILE_CATEGORICAL_FEATURES, "is_high_risk")})
)
SELECT feature, sum(observed)::BIGINT AS n_customers,
       sum(pow(observed - expected, 2) / expected) AS chi_square,
       (count(DISTINCT [category]) - 1) * (count(DISTINCT label) - 1) AS dof,
       sqrt(chi_square / n_customers) AS cramers_v
FROM (
    SELECT *, sum(observed) OVER (PARTITION BY feature, category)
              * sum(observed) OVER (PARTITION BY feature, label)
              / sum(observed) OVER (PARTITION BY feature) AS expected
    FROM cells
) WHERE expected > 0 GROUP BY feature"""

_CLASS_MOMENTS = union(
    """SELECT '{c}' AS feature, count(good) AS n_good, count(bad) AS n_bad, avg(good) AS mean_good,
              avg(bad) AS mean_bad, var_samp(good) / n_good AS u, var_samp(bad) / n_bad AS v
       FROM (SELECT if(is_high_risk = 0, {c}, NULL) AS good, if(is_high_risk = 1, {c}, NULL) AS bad
             FROM examples)""",
    PROFILE_NUMERIC_FEATURES,
)

WELCH_STATISTICS = f"""
WITH examples AS MATERIALIZED ({LABELLED_PROFILES})
SELECT * EXCLUDE (u, v),
       CASE WHEN u + v > 0 THEN (mean_bad - mean_good) / sqrt(u + v) END AS t_stat,
       CASE WHEN u + v > 0 THEN pow(u + v, 2) / (u * u / (n_good - 1) + v * v / (n_bad - 1)) END dof
FROM ({_CLASS_MOMENTS})"""
