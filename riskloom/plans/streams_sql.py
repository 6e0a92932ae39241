"""DuckDB reference queries for the streaming output tables after all input is processed."""

from riskloom.plans.cleaning_sql import DISTINCT_PAYMENTS
from riskloom.plans.evaluation_sql import CONFUSION_AND_RATES, USABLE_PREDICTIONS
from riskloom.plans.evidence_sql import smoothed_woe_sql
from riskloom.plans.shared_sql import PAYMENTS_SQL, snapshot_time_sql, days_between_sql
from riskloom.schema import BEHAVIOUR_CATEGORIES

STREAM_DEDUPLICATE = DISTINCT_PAYMENTS

STREAM_CUSTOMER_RFM = f"""
SELECT customer_id, count(transaction_id) AS frequency,
       coalesce(sum(abs_value), 0)::BIGINT AS monetary, avg(amount) AS avg_amount,
       stddev_samp(amount) AS std_amount, max(transaction_start_time) AS last_time,
       {days_between_sql("last_time", snapshot_time_sql("payments"))} AS recency
FROM {PAYMENTS_SQL} WHERE customer_id IS NOT NULL GROUP BY customer_id"""

STREAM_DORMANT_CUSTOMERS = f"""
SELECT * FROM (
    SELECT *, {days_between_sql("silent_since", f"coalesce(returned_at, {snapshot_time_sql('payments')})")}
              AS silent_days
    FROM (
        SELECT customer_id, transaction_start_time AS silent_since,
               lead(silent_since) OVER (PARTITION BY customer_id ORDER BY silent_since) returned_at
        FROM payments WHERE customer_id IS NOT NULL AND transaction_start_time IS NOT NULL
    )
) WHERE silent_days >= 90"""

STREAM_HOURLY_ACTIVITY = f"""
SELECT date_trunc('hour', transaction_start_time) AS hour_start,
       coalesce(channel_id, 'MISSING') AS channel_id, count(*) AS n_rows,
       coalesce(sum(abs_value), 0)::BIGINT AS value_sum,
       count(*) FILTER (fraud_result = 1) AS n_fraud,
       count(*) FILTER (amount IS NULL) AS n_missing_amount,
       count(*) FILTER (received_at > transaction_start_time + INTERVAL 24 HOURS) AS n_late
FROM {PAYMENTS_SQL} WHERE transaction_start_time IS NOT NULL GROUP BY 1, 2"""

_LABELLED_PAYMENTS = (
    "(SELECT * FROM payments LEFT JOIN risk_labels USING (customer_id))"
)

STREAM_WOE_TABLE = f"""
SELECT * EXCLUDE (iv_part)
FROM ({smoothed_woe_sql(_LABELLED_PAYMENTS, BEHAVIOUR_CATEGORIES, "is_high_risk")})"""

STREAM_MODEL_METRICS = f"""
SELECT run_id, date_trunc('month', scored_at)::DATE AS month_start, {CONFUSION_AND_RATES},
       avg(score) AS mean_score
FROM {USABLE_PREDICTIONS} GROUP BY run_id, month_start"""
