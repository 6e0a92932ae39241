"""DuckDB reference queries that recompute the final incremental tables from the full log."""

from riskloom.plans.customers_sql import CUSTOMER_PROFILE
from riskloom.plans.shared_sql import FIELDS, PAYMENTS_SQL, each

UPSERT_PROCESSED_PAYMENTS = f"""
SELECT *, min(received_at) OVER (PARTITION BY transaction_id) AS first_received_at
FROM {PAYMENTS_SQL} WHERE transaction_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY transaction_id ORDER BY received_at DESC, {each("{c} DESC NULLS LAST", FIELDS)}
) = 1"""

REFRESH_CUSTOMER_PROFILE = f"""
SELECT * FROM ({CUSTOMER_PROFILE}) JOIN (
    SELECT customer_id,
           CASE WHEN min(received_at) >= TIMESTAMP '2024-09-01' THEN 'inserted'
                WHEN max(received_at) >= TIMESTAMP '2024-09-01' THEN 'updated'
                ELSE 'kept' END AS refresh_action
    FROM payments GROUP BY customer_id
) USING (customer_id)"""
