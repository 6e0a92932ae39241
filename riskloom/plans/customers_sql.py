"""DuckDB reference queries for the customer jobs."""

from riskloom.plans.shared_sql import (
    ALL_COLUMNS,
    PAYMENTS_SQL,
    each,
    matrix_cells_sql,
    one_hot_levels_sql,
    snapshot_time_sql,
    union,
    days_between_sql,
)
from riskloom.schema import (
    CODED_CATEGORIES,
    BEHAVIOUR_CATEGORIES,
    PROFILE_CATEGORICAL_FEATURES,
)

_SUMMARY_COLUMNS = (
    *("total_amount", "avg_amount", "transaction_count", "std_amount"),
    *("trans_hour", "trans_day", "trans_month", "trans_year"),
)
_ENCODED = ("product_category", "channel_id")


def category_modes_sql(payments: str) -> str:
    joins = each(
        f"""LEFT JOIN (
            SELECT customer_id, {{c}} FROM {payments} WHERE {{c}} IS NOT NULL
            GROUP BY customer_id, {{c}}
            QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY count(*) DESC, {{c}}) = 1
        ) USING (customer_id)""",
        PROFILE_CATEGORICAL_FEATURES,
        "\n",
    )
    select_list = ", ".join(
        name if name in CODED_CATEGORIES else f"coalesce({name}, 'MISSING') AS {name}"
        for name in PROFILE_CATEGORICAL_FEATURES
    )
    return f"""SELECT customer_id, {select_list}
        FROM (SELECT DISTINCT customer_id FROM {payments} WHERE customer_id IS NOT NULL) {joins}"""


def profile_sql(payments: str) -> str:
    return f"""
    SELECT * FROM (
        SELECT customer_id,
               coalesce(sum(abs_value), 0)::BIGINT AS value_sum, avg(abs_value) AS value_mean,
               stddev_samp(abs_value) AS value_std, max(abs_value) AS value_max,
               avg(hour(t)) AS hour_mean, stddev_samp(hour(t)) AS hour_std,
               max(hour(t)) AS hour_max,
               avg(isodow(t) - 1) AS weekday_mean, max(isodow(t) - 1) AS weekday_max,
               count(transaction_id) AS frequency,
               {days_between_sql("max(t)", snapshot_time_sql(payments))} AS recency
        FROM (SELECT *, transaction_start_time AS t FROM {payments})
        GROUP BY customer_id
    ) JOIN ({category_modes_sql(payments)}) USING (customer_id)"""


CUSTOMER_PROFILE = profile_sql("payments")

CUSTOMER_CATEGORY_MODES = category_modes_sql("payments")

CUSTOMER_BEHAVIOUR_STATS = f"""
SELECT * EXCLUDE (recency, {each("{c}", PROFILE_CATEGORICAL_FEATURES)}) FROM ({CUSTOMER_PROFILE})"""

CUSTOMER_RECENCY = f"""
SELECT customer_id, recency, {snapshot_time_sql("payments")} AS snapshot_time FROM ({CUSTOMER_PROFILE})"""

CUSTOMER_AMOUNT_STATS = f"""
SELECT customer_id, coalesce(sum(amount), 0) AS total_amount, avg(amount) AS avg_amount,
       count(amount) AS transaction_count, stddev_samp(amount) AS std_amount
FROM {PAYMENTS_SQL} WHERE customer_id IS NOT NULL GROUP BY customer_id"""

LATEST_TRANSACTION = f"""
SELECT * FROM {PAYMENTS_SQL} WHERE customer_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY customer_id
    ORDER BY transaction_start_time DESC NULLS FIRST, {each("{c} DESC NULLS LAST", ALL_COLUMNS)}
) = 1"""

CUSTOMER_SUMMARY = f"""
SELECT customer_id, {each("coalesce({c}, avg({c}) OVER ())::DOUBLE AS {c}", _SUMMARY_COLUMNS)}
FROM ({CUSTOMER_AMOUNT_STATS}) JOIN (
    SELECT customer_id,
           {each("{c}(transaction_start_time) AS trans_{c}", ["hour", "day", "month", "year"])}
    FROM ({LATEST_TRANSACTION})
) USING (customer_id)"""

CUSTOMER_SUMMARY_ENCODED = f"""
WITH matrix AS MATERIALIZED (
    SELECT * FROM ({CUSTOMER_SUMMARY}) JOIN ({CUSTOMER_CATEGORY_MODES}) USING (customer_id)
), levels AS ({one_hot_levels_sql("matrix", _ENCODED, "nth > 1")})
{matrix_cells_sql(_SUMMARY_COLUMNS, _ENCODED)}"""

CUSTOMER_MONTHLY_CASH_FLOW = f"""
SELECT *, sum(debit_total + credit_total) OVER (PARTITION BY customer_id ORDER BY month_start)
          AS running_net
FROM (
    SELECT customer_id, date_trunc('month', transaction_start_time)::DATE AS month_start,
           count(*) FILTER (amount > 0) AS n_debits,
           coalesce(sum(amount) FILTER (amount > 0), 0) AS debit_total,
           count(*) FILTER (amount < 0) AS n_credits,
           coalesce(sum(amount) FILTER (amount < 0), 0) AS credit_total
    FROM {PAYMENTS_SQL}
    WHERE customer_id IS NOT NULL AND transaction_start_time IS NOT NULL AND amount IS NOT NULL
    GROUP BY ALL
)"""

CUSTOMER_CATEGORY_MIX = union(
    """SELECT customer_id, '{c}' AS feature, coalesce({c}, 'MISSING') AS category,
              count(*) AS n_rows,
              count(*) / sum(count(*)) OVER (PARTITION BY customer_id) AS row_share,
              coalesce(sum(abs_value), 0)::BIGINT AS value_sum
       FROM payments WHERE customer_id IS NOT NULL GROUP BY 1, 3""",
    BEHAVIOUR_CATEGORIES,
)

TRAILING_AMOUNT_STATS = f"""
SELECT DISTINCT ON (customer_id, transaction_start_time)
       customer_id, transaction_start_time,
       count(amount) OVER recent AS transaction_count,
       coalesce(sum(amount) OVER recent, 0) AS total_amount,
       avg(amount) OVER recent AS avg_amount,
       max(transaction_start_time) OVER earlier AS previous_time
FROM {PAYMENTS_SQL} WHERE customer_id IS NOT NULL AND transaction_start_time IS NOT NULL
WINDOW recent AS (PARTITION BY customer_id ORDER BY transaction_start_time
                  RANGE BETWEEN INTERVAL 30 DAYS PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING),
       earlier AS (PARTITION BY customer_id ORDER BY transaction_start_time
                   RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING)"""
