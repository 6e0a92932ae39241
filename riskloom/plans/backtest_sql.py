"""DuckDB reference query for the backtest's examples and labels.

Probabilities are omitted because they require a fitted model.
"""

from riskloom.plans.shared_sql import union, days_between_sql

TESTED_EXAMPLES = union(
    f"""SELECT TIMESTAMP '{{c}}' AS cutoff_time, customer_id,
               {days_between_sql("max(transaction_start_time)", "TIMESTAMP '{c}'")} AS recency,
               count(transaction_id) AS frequency,
               coalesce(sum(abs_value), 0)::BIGINT AS value_sum,
               (NOT EXISTS (
                   SELECT * FROM payments later
                   WHERE later.customer_id = known.customer_id
                     AND later.transaction_start_time >= TIMESTAMP '{{c}}'
                     AND later.transaction_start_time < TIMESTAMP '{{c}}' + INTERVAL 90 DAY
               ))::BIGINT AS went_dormant
        FROM payments known
        WHERE transaction_start_time < TIMESTAMP '{{c}}' AND received_at < TIMESTAMP '{{c}}'
          AND customer_id IS NOT NULL
        GROUP BY customer_id""",
    ["2024-04-01", "2024-07-01"],
)
