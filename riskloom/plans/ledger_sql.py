"""DuckDB reference queries for the ledger jobs."""

from riskloom.plans.customers_sql import CUSTOMER_RECENCY
from riskloom.plans.shared_sql import (
    TIME_PATTERN,
    parse_local_timestamp_sql,
    each,
    snapshot_time_sql,
)

YEAR_FIRST_TIME = parse_local_timestamp_sql(
    "transaction_date", rf"\d{{4}}(-\d\d-|/\d\d/)\d\d({TIME_PATTERN})?"
)
_DATE_PARTS = each(
    "{c}(parsed_time) AS transaction_{c}", ["hour", "day", "month", "year"]
)

STANDARDIZE_LEDGER_DATES = f"""
SELECT customer_id, transaction_date,
       CASE WHEN transaction_date IS NULL THEN 'missing' WHEN parsed_time IS NULL THEN 'malformed'
            ELSE 'ok' END AS date_status,
       parsed_time, {_DATE_PARTS}
FROM (SELECT *, {YEAR_FIRST_TIME} AS parsed_time FROM ledger_entries)"""

LEDGER_AMOUNT_STATS = """
SELECT customer_id, coalesce(sum(amount), 0) AS total_transaction_amount,
       avg(amount) AS avg_transaction_amount, count(amount) AS transaction_count,
       stddev_samp(amount) AS std_transaction_amount
FROM (SELECT *, if(isnan(transaction_amount), NULL, transaction_amount) amount FROM ledger_entries)
WHERE customer_id IS NOT NULL GROUP BY customer_id"""

LEDGER_FEATURES = f"""
SELECT * EXCLUDE (parsed_time), {_DATE_PARTS}
FROM ({LEDGER_AMOUNT_STATS})
JOIN (SELECT customer_id, max({YEAR_FIRST_TIME}) AS parsed_time
      FROM ledger_entries GROUP BY customer_id) USING (customer_id)"""

LEDGER_STATS_WITH_RECENCY = f"""
SELECT customer_id, transaction_count, total_transaction_amount, recency,
       {snapshot_time_sql("payments")} AS snapshot_time
FROM ({LEDGER_AMOUNT_STATS}) LEFT JOIN ({CUSTOMER_RECENCY}) USING (customer_id)"""
