"""DuckDB reference queries for the RFM and segmentation jobs with deterministic results."""

from riskloom.plans.shared_sql import (
    TRAINING_PAYMENTS,
    each,
    snapshot_time_sql,
    days_between_sql,
)
from riskloom.schema import RFM_MEASURES


def _rfm_measures_sql(payments: str) -> str:
    return f"""
    SELECT customer_id, {days_between_sql("max(transaction_start_time)", snapshot_time_sql(payments))} AS recency,
           count(transaction_id) AS frequency, coalesce(sum(abs_value), 0)::BIGINT AS monetary
    FROM {payments} WHERE customer_id IS NOT NULL
    GROUP BY customer_id HAVING count(transaction_start_time) > 0"""


def _nearest_centre_sql(points: str, centres: str) -> str:
    distance = each(
        "coalesce(pow((p.{c} - c.{c}) / {c}_deviation, 2), 0)", RFM_MEASURES, " + "
    )
    return f"""SELECT p.*, (SELECT segment FROM {centres} c ORDER BY {distance}, segment LIMIT 1)
                           AS segment
               FROM {points} p"""


def _deterministic_kmeans_ctes(payments: str) -> str:
    """Build CTEs for 20 k-means iterations, up to ``assigned_20``, ``centres_20``, ``riskiest``."""
    iterations = ", ".join(
        f"""assigned_{n} AS MATERIALIZED ({_nearest_centre_sql("points", f"centres_{n - 1}")}),
        centres_{n} AS MATERIALIZED (
            SELECT c.* REPLACE ({each("coalesce(m.{c}, c.{c}) AS {c}", RFM_MEASURES)})
            FROM centres_{n - 1} c LEFT JOIN (
                SELECT segment, {each("avg({c}) AS {c}", RFM_MEASURES)} FROM assigned_{n} GROUP BY 1
            ) m USING (segment))"""
        for n in range(1, 21)
    )
    stddevs = each(
        "(SELECT nullif(stddev_pop({c}), 0) FROM points) {c}_deviation", RFM_MEASURES
    )
    return f"""
    points AS MATERIALIZED ({_rfm_measures_sql(payments)}),
    centres_0 AS MATERIALIZED (
        SELECT segment, {each("{c}::DOUBLE AS {c}", RFM_MEASURES)}, {stddevs}
        FROM (SELECT *, row_number() OVER (ORDER BY recency, frequency, monetary) - 1 AS place,
                     count(*) OVER () AS n FROM points)
        JOIN range(3) starts(segment) ON place = (2 * segment + 1) * n // 6),
    {iterations},
    riskiest AS (
        SELECT segment FROM centres_20 WHERE segment IN (SELECT segment FROM assigned_20)
        ORDER BY {each("coalesce({c} / {c}_deviation, 0)", RFM_MEASURES, " - ")} DESC, segment
        LIMIT 1)"""


RFM_METRICS = _rfm_measures_sql("payments")

RFM_SCORES = f"""
SELECT *, 1 + 5 * (rank() OVER (ORDER BY recency DESC) - 1) // count(*) OVER () AS r_score,
          1 + 5 * (rank() OVER (ORDER BY frequency) - 1) // count(*) OVER () AS f_score,
          1 + 5 * (rank() OVER (ORDER BY monetary) - 1) // count(*) OVER () AS m_score
FROM ({RFM_METRICS})"""

RFM_MONTHLY_SNAPSHOTS = f"""
SELECT snapshot_time, customer_id,
       {days_between_sql("max(transaction_start_time)", "snapshot_time")} AS recency,
       count(transaction_id) AS frequency, coalesce(sum(abs_value), 0)::BIGINT AS monetary
FROM (SELECT DISTINCT date_trunc('month', transaction_start_time) + INTERVAL 1 MONTH snapshot_time
      FROM payments)
JOIN payments ON transaction_start_time < snapshot_time AND received_at < snapshot_time
WHERE customer_id IS NOT NULL GROUP BY snapshot_time, customer_id"""

RFM_CLUSTERS_REPEATABLE = f"""
WITH {_deterministic_kmeans_ctes("payments")}
SELECT *, (segment = (FROM riskiest))::BIGINT AS is_high_risk FROM assigned_20"""

PROXY_LABEL_AGREEMENT = f"""
SELECT segment, proxy.is_high_risk AS proxy_high_risk, count(*) AS n_customers,
       count(*) FILTER (known.is_high_risk IN (0, 1)) AS n_labelled,
       count(*) FILTER (known.is_high_risk = 1) AS n_high_risk,
       n_high_risk / nullif(n_labelled, 0) AS high_risk_rate,
       n_high_risk / nullif(sum(n_high_risk) OVER (), 0) AS high_risk_share
FROM ({RFM_CLUSTERS_REPEATABLE}) proxy LEFT JOIN risk_labels known USING (customer_id)
GROUP BY 1, 2"""

RFM_SEGMENT_MIGRATION = f"""
WITH {_deterministic_kmeans_ctes(TRAINING_PAYMENTS)}
SELECT customer_id,
       past.segment AS old_segment, (past.segment = (FROM riskiest))::BIGINT AS old_high_risk,
       today.segment AS new_segment, (today.segment = (FROM riskiest))::BIGINT AS new_high_risk
FROM ({_nearest_centre_sql(f"({RFM_METRICS})", "centres_20")}) today
LEFT JOIN assigned_20 past USING (customer_id)
WHERE EXISTS (FROM points)"""
