"""DuckDB reference queries for the jobs that combine all feeds."""

from riskloom.plans.customers_sql import CUSTOMER_PROFILE
from riskloom.plans.exports_sql import VALIDATED_LINES
from riskloom.plans.ledger_sql import YEAR_FIRST_TIME
from riskloom.plans.shared_sql import each, days_between_sql
from riskloom.schema import PROFILE_CATEGORICAL_FEATURES, PROFILE_NUMERIC_FEATURES

_DAY_FIRST_TIME = r"""
CASE WHEN regexp_full_match(transaction_date, '\d\d\.\d\d\.\d{4}')
      AND transaction_date NOT LIKE '%0000' THEN try_strptime(transaction_date, '%d.%m.%Y') END"""

_TYPED_FEED_COLUMNS = (
    "customer_id, amount, transaction_start_time, transaction_start_time IS NULL"
)

MERGE_PAYMENT_FEEDS = f"""
SELECT feed, customer_id, if(isnan(amount), NULL, amount) AS amount, paid_at,
       CASE WHEN is_missing THEN 'missing' WHEN paid_at IS NULL THEN 'malformed'
            ELSE 'ok' END AS date_status
FROM (
    SELECT 'payments', {_TYPED_FEED_COLUMNS} FROM payments
    UNION ALL
    SELECT 'exports', {_TYPED_FEED_COLUMNS} FROM ({VALIDATED_LINES}) WHERE reason IS NULL
    UNION ALL
    SELECT 'ledger', customer_id, transaction_amount,
           coalesce({YEAR_FIRST_TIME}, {_DAY_FIRST_TIME}), transaction_date IS NULL
    FROM ledger_entries
) AS feeds(feed, customer_id, amount, paid_at, is_missing)"""

_SNAPSHOT = "(SELECT max(paid_at) + INTERVAL 1 DAY FROM dated)"

PROFILE_WITH_SUPPLIED_RECENCY = f"""
WITH dated AS MATERIALIZED (SELECT * FROM ({MERGE_PAYMENT_FEEDS}) WHERE paid_at IS NOT NULL)
SELECT customer_id, {each("{c}", [*PROFILE_NUMERIC_FEATURES, "last_feed", *PROFILE_CATEGORICAL_FEATURES])}
FROM (SELECT * EXCLUDE (recency) FROM ({CUSTOMER_PROFILE})) LEFT JOIN (
    SELECT customer_id, {days_between_sql("paid_at", _SNAPSHOT)} AS recency, feed AS last_feed FROM dated
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY paid_at DESC, feed) = 1
) USING (customer_id)"""
