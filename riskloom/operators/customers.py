"""Aggregation of payments to one row per customer.

Everything here is partially aggregated before the shuffle, so a customer with a large share of all
payments does not cause skew.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, expr, hour, weekday

from riskloom.functions.columns import quote, require_columns, text_columns
from riskloom.functions.evidence import is_labelled
from riskloom.functions.moments import stddev_from_sums, sample_stddev, total
from riskloom.functions.temporal import (
    date_parts,
    days,
    timestamp_literal,
    whole_days_between,
)
from riskloom.operators.modes import modes_from_counts, count_values
from riskloom.operators.time_features import with_typed_time
from riskloom.schema import (
    CUSTOMER,
    EVENT_TIME,
    MISSING,
    PROFILE_CATEGORICAL_FEATURES,
    RISK_LABEL,
    TRANSACTION,
)

# Aggregates used to derive the numeric profile. Merge two sets of moments by adding the sums and
# taking the greater of the maxima.
MOMENT_SUMS = {
    "frequency": f"count({TRANSACTION})",
    "n_values": "count(abs_value)",
    "value_sum": "coalesce(sum(abs_value), 0)",
    "value_squares": "sum(wide_value * wide_value)",
    "n_times": f"count({EVENT_TIME})",
    "hour_sum": "sum(hour)",
    "hour_squares": "sum(hour * hour)",
    "weekday_sum": "sum(weekday)",
}
MOMENT_MAXIMA = {
    "value_max": "max(abs_value)",
    "hour_max": "bigint(max(hour))",
    "weekday_max": "bigint(max(weekday))",
    "last_time": f"max({EVENT_TIME})",
}

_HAS_CUSTOMER = f"{CUSTOMER} IS NOT NULL"


def snapshot_time(
    df: DataFrame, time_col: str = EVENT_TIME, as_of: str | None = None
) -> Column:
    """Return the reference time for recency: ``as_of``, or one day after the latest timestamp.

    Rows with a null customer ID are included. Pass ``as_of`` to compare recency across batches.
    """
    if as_of:
        return timestamp_literal(as_of)
    return with_typed_time(df, time_col).select(F.max(time_col) + days(1)).scalar()


def customer_profile(payments: DataFrame, as_of: str | None = None) -> DataFrame:
    """Compute each customer's spend, timing, frequency, recency and most frequent categories."""
    required_cols = [
        CUSTOMER,
        TRANSACTION,
        "abs_value",
        EVENT_TIME,
        *PROFILE_CATEGORICAL_FEATURES,
    ]
    require_columns(payments, required_cols, "The customer profile")
    return profile_from_counts(
        payment_moments(payments),
        count_categories(payments),
        snapshot_time(payments, as_of=as_of),
    )


def payment_moments(payments: DataFrame, extra: Sequence[Column] = ()) -> DataFrame:
    """Compute counts, sums, maxima and ``extra`` aggregates per customer ID, including null."""
    is_integral = dict(payments.dtypes)["abs_value"].endswith("int")
    enriched = with_typed_time(payments).withColumns(
        {
            "wide_value": col("abs_value").cast(
                "decimal(19, 0)" if is_integral else "double"
            ),
            "hour": hour(EVENT_TIME),
            "weekday": weekday(EVENT_TIME),
        }
    )
    moments = MOMENT_SUMS | MOMENT_MAXIMA
    return enriched.groupBy(CUSTOMER).agg(
        *[expr(f"{aggregate} AS {name}") for name, aggregate in moments.items()], *extra
    )


def count_categories(
    payments: DataFrame, columns: Sequence[str] = PROFILE_CATEGORICAL_FEATURES
) -> DataFrame:
    """Return per-customer value counts for each categorical column."""
    return count_values(payments.where(_HAS_CUSTOMER), columns, [CUSTOMER])


def profile_from_counts(
    moments: DataFrame,
    value_counts: DataFrame,
    snapshot: Column,
    extra: Sequence[Column] = (),
) -> DataFrame:
    """Build the profile from aggregates; ``extra`` adds expressions over the ``moments`` columns.

    Both sides are already partitioned by customer, so the join adds no shuffle.
    """
    stats = _behaviour_from_moments(moments, _recency(snapshot), *extra)
    return stats.join(
        _modes_from_counts(value_counts, PROFILE_CATEGORICAL_FEATURES), CUSTOMER
    )


def behaviour_stats(payments: DataFrame) -> DataFrame:
    """Compute the profile's ten spend, hour, weekday and frequency statistics."""
    return _behaviour_from_moments(payment_moments(payments))


def numeric_profile(payments: DataFrame, as_of: str | None = None) -> DataFrame:
    """Compute ``behaviour_stats`` and recency, avoiding the cost of the categorical features."""
    return _behaviour_from_moments(
        payment_moments(payments), _recency(snapshot_time(payments, as_of=as_of))
    )


def category_modes(
    payments: DataFrame, columns: Sequence[str] = PROFILE_CATEGORICAL_FEATURES
) -> DataFrame:
    """Return the mode of each column per customer, breaking ties by the smallest value.

    If all values are null, the result is 'MISSING' for string columns and null for other types.
    """
    return _modes_from_counts(count_categories(payments, columns), columns)


def recency(payments: DataFrame, as_of: str | None = None) -> DataFrame:
    """Return whole days from each customer's last payment to the snapshot; null if no timestamp."""
    by_customer = with_typed_time(payments).where(_HAS_CUSTOMER).groupBy(CUSTOMER)
    last_payment_times = by_customer.agg(F.max(EVENT_TIME).alias("last_time"))
    return last_payment_times.select(
        CUSTOMER, _recency(snapshot_time(payments, as_of=as_of))
    )


def with_recency(customers: DataFrame, recency_table: DataFrame) -> DataFrame:
    """Left join a separately computed recency table, keeping unmatched customers."""
    return customers.join(recency_table, CUSTOMER, "left")


def customer_features(payments: DataFrame, recency_table: DataFrame) -> DataFrame:
    """Build the profile with recency taken from ``recency_table`` instead of the payments."""
    stats = with_recency(behaviour_stats(payments), recency_table)
    return stats.join(category_modes(payments), CUSTOMER)


def amount_stats(
    df: DataFrame, amount_col: str = "amount", extra: Sequence[Column] = ()
) -> DataFrame:
    """Compute the sum, mean, count and sample stddev of each customer's non-null signed amounts.

    Columns are named after ``amount_col``, as in ``total_amount``; ``extra`` adds aggregates.
    """
    require_columns(df, [CUSTOMER, amount_col], "The amount summary")
    return (
        df.where(_HAS_CUSTOMER)
        .groupBy(CUSTOMER)
        .agg(
            total(amount_col).alias(f"total_{amount_col}"),
            avg(quote(amount_col)).alias(f"avg_{amount_col}"),
            count(quote(amount_col)).alias("transaction_count"),
            sample_stddev(amount_col).alias(f"std_{amount_col}"),
            *extra,
        )
    )


def amount_summary(payments: DataFrame) -> DataFrame:
    """Return ``amount_stats`` with the date parts of each customer's latest payment.

    The date parts are null if any payment has a null timestamp, since it could be the latest.
    """
    require_columns(payments, [CUSTOMER, "amount", EVENT_TIME], "The customer summary")
    latest_time = expr(
        f"if(count({EVENT_TIME}) = count(*), max({EVENT_TIME}), NULL) AS latest"
    )
    stats = amount_stats(with_typed_time(payments), extra=[latest_time])
    return stats.withColumns(date_parts("latest", "trans")).drop("latest")


def with_label(customers: DataFrame, labels: DataFrame) -> DataFrame:
    """Left join the risk label; unlabelled customers get null."""
    return customers.join(labels.select(CUSTOMER, RISK_LABEL), CUSTOMER, "left")


def labelled_customers(customers: DataFrame, labels: DataFrame) -> DataFrame:
    """Return the customers whose risk label is 0 or 1, with that label."""
    valid_labels = labels.where(is_labelled(RISK_LABEL)).select(CUSTOMER, RISK_LABEL)
    return customers.join(valid_labels, CUSTOMER)


def _recency(snapshot: Column) -> Column:
    return whole_days_between(col("last_time"), snapshot).alias("recency")


def _behaviour_from_moments(moments: DataFrame, *extra: Column) -> DataFrame:
    is_integral = dict(moments.dtypes)["value_sum"] == "bigint"
    return moments.where(_HAS_CUSTOMER).select(
        CUSTOMER,
        "value_sum",
        expr("try_divide(value_sum, n_values) AS value_mean"),
        stddev_from_sums("n_values", "value_sum", "value_squares", is_integral).alias(
            "value_std"
        ),
        "value_max",
        expr("try_divide(hour_sum, n_times) AS hour_mean"),
        stddev_from_sums("n_times", "hour_sum", "hour_squares").alias("hour_std"),
        "hour_max",
        expr("try_divide(weekday_sum, n_times) AS weekday_mean"),
        "weekday_max",
        "frequency",
        *extra,
    )


def _modes_from_counts(value_counts: DataFrame, columns: Sequence[str]) -> DataFrame:
    modes = modes_from_counts(value_counts, columns, [CUSTOMER])
    text_cols = [name for name in text_columns(modes) if name in columns]
    return modes.withColumns(
        {c: expr(f"coalesce({quote(c)}, '{MISSING}')") for c in text_cols}
    )
