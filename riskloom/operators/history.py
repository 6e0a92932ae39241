"""Per-customer payment history: latest payment, monthly cash flow and category mix."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import count, desc, desc_nulls_first, desc_nulls_last, expr

from riskloom.functions.columns import quote
from riskloom.functions.evidence import as_filled_category
from riskloom.functions.moments import total
from riskloom.functions.temporal import period_start
from riskloom.operators.deduplication import deduplicate
from riskloom.operators.reshape import stack
from riskloom.schema import CUSTOMER, EVENT_TIME, BEHAVIOUR_CATEGORIES

_HAS_CUSTOMER = f"{CUSTOMER} IS NOT NULL"


def latest_payments(payments: DataFrame, untimed_is_latest: bool = True) -> DataFrame:
    """Return each customer's latest payment, breaking ties by each column in turn, descending."""
    time_desc = desc_nulls_first if untimed_is_latest else desc_nulls_last
    sort_order = [
        time_desc(EVENT_TIME),
        *[desc(quote(name)) for name in payments.columns],
    ]
    return deduplicate(payments.where(_HAS_CUSTOMER), [CUSTOMER], sort_order)


def monthly_cash_flow(payments: DataFrame) -> DataFrame:
    """Compute monthly debits (positive amounts), credits (negative) and running net per customer.

    The running total is computed after aggregation, over one row per month.
    """
    monthly_df = (
        payments.where(
            f"{_HAS_CUSTOMER} AND {EVENT_TIME} IS NOT NULL AND amount IS NOT NULL"
        )
        .groupBy(CUSTOMER, period_start(EVENT_TIME, "month").alias("month_start"))
        .agg(
            expr("count_if(amount > 0) AS n_debits"),
            expr("sum(greatest(amount, 0)) AS debit_total"),
            expr("count_if(amount < 0) AS n_credits"),
            expr("sum(least(amount, 0)) AS credit_total"),
        )
    )
    running_window = Window.partitionBy(CUSTOMER).orderBy("month_start")
    return monthly_df.withColumn(
        "running_net", expr("sum(debit_total + credit_total)").over(running_window)
    )


def category_mix(
    payments: DataFrame, columns: Sequence[str] = BEHAVIOUR_CATEGORIES
) -> DataFrame:
    """Compute the row count, row share and spend for each category a customer has used.

    Totals are joined, not windowed, because Spark can split a skewed join but not a window.
    """
    valid_df = payments.where(_HAS_CUSTOMER)
    categories = {name: as_filled_category(name) for name in columns}
    return (
        stack(valid_df, categories, keep=[CUSTOMER, "abs_value"])
        .groupBy(CUSTOMER, "feature", "category")
        .agg(count("*").alias("n_rows"), total("abs_value").alias("value_sum"))
        .join(valid_df.groupBy(CUSTOMER).count(), CUSTOMER)
        .withColumn("row_share", expr("n_rows / count"))
        .select(CUSTOMER, "feature", "category", "n_rows", "row_share", "value_sum")
    )
