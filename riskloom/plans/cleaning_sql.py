"""DuckDB reference queries for the cleaning jobs."""

from riskloom.plans.shared_sql import (
    FIELDS,
    PAYMENTS_SQL,
    TEXT_FIELDS,
    each,
    most_frequent,
)
from riskloom.schema import CODED_CATEGORIES, MONEY_COLUMNS, TEXT_CATEGORIES

DISTINCT_PAYMENTS = f"SELECT DISTINCT * EXCLUDE (received_at) FROM {PAYMENTS_SQL}"

PAYMENTS_TO_CSV = f"""
SELECT * REPLACE ({each("nullif({c}, '') AS {c}", TEXT_FIELDS)}) FROM ({DISTINCT_PAYMENTS})"""

CLEAN_PAYMENTS = f"""
WITH kept AS MATERIALIZED ({DISTINCT_PAYMENTS})
SELECT * REPLACE (
    {each("coalesce({c}::DOUBLE, (SELECT median({c}::DOUBLE) FROM kept)) AS {c}", MONEY_COLUMNS)},
    {each("coalesce({c}, " + most_frequent("{c}", "kept") + ") AS {c}", CODED_CATEGORIES)},
    {each("coalesce({c}, 'MISSING') AS {c}", TEXT_CATEGORIES)}
), transaction_start_time::DATE AS payment_date
FROM kept"""

_DIFFERING = each("CASE WHEN count(DISTINCT [{c}]) > 1 THEN '{c}' END", FIELDS)

DUPLICATE_PAYMENTS = f"""
SELECT transaction_id, count(*) AS n_rows, count(DISTINCT ({each("{c}", FIELDS)})) AS n_versions,
       concat_ws(',', {_DIFFERING}) AS differing_fields,
       min(received_at) AS first_received_at, max(received_at) AS last_received_at
FROM {PAYMENTS_SQL} WHERE transaction_id IS NOT NULL GROUP BY transaction_id HAVING count(*) > 1"""

_RULES = {
    "missing_key": "transaction_id IS NULL OR customer_id IS NULL",
    "missing_time": "transaction_start_time IS NULL",
    "repeated_id": "(SELECT count(*) FROM payments WHERE transaction_id = p.transaction_id) > 1",
    "value_mismatch": "abs(abs_value - abs(amount)) >= 1",
    "bad_fraud_flag": "fraud_result <> 0 AND fraud_result <> 1",
    "shared_account": """account_id IN (
        SELECT account_id FROM payments GROUP BY 1 HAVING min(customer_id) < max(customer_id))""",
    "odd_category": """product_category <> (
        SELECT product_category FROM payments o
        WHERE o.product_id = p.product_id AND o.product_category IS NOT NULL
        GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1)""",
}

VALIDATE_PAYMENTS = "\nUNION ALL\n".join(
    f"""SELECT '{rule}' AS rule_name, count(*) AS n_failed,
               (SELECT count(*) FROM payments) AS n_rows
        FROM {PAYMENTS_SQL} p WHERE {condition}""" for rule, condition in _RULES.items()
)

PAYMENT_TIME_FEATURES = f"""
SELECT * EXCLUDE (amount), hour(transaction_start_time) AS trans_hour,
       isodow(transaction_start_time) - 1 AS trans_weekday,
       {each("{c}(transaction_start_time) AS trans_{c}", ["day", "month", "year"])}
FROM payments"""
