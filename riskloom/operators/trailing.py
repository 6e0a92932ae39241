"""Trailing-window statistics for point-in-time features that must not leak future data."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, expr

from riskloom.functions.moments import total
from riskloom.functions.temporal import hour_start
from riskloom.operators.joins import Lookup, join_lookups
from riskloom.operators.reshape import union_by_name
from riskloom.schema import CUSTOMER, EVENT_TIME
from riskloom.sources.storage import materialize

# Durations in seconds.
_MICROSECOND, _HOUR, _DAY = 1e-6, 3600, 86400


def trailing_amount_stats(
    payments: DataFrame, window_days: int = 30, heavy_from: int = 2000
) -> DataFrame:
    """Compute trailing-window amount statistics for each customer and payment timestamp.

    The window includes its start and excludes its end. Most customers use a plain window function.
    For a skewed key such as a reseller, that would put a whole year in one task and rescan the
    frame for every row, so customers with at least ``heavy_from`` payments are also partitioned by
    hour. Both paths give the same result.
    """
    valid_payments = payments.where(
        f"{CUSTOMER} IS NOT NULL AND {EVENT_TIME} IS NOT NULL"
    )
    skew_flags = valid_payments.groupBy(CUSTOMER).agg(
        expr(f"count(*) >= {heavy_from:d} AS is_heavy")
    )
    flagged = join_lookups(
        valid_payments,
        [Lookup(col(CUSTOMER), materialize(skew_flags.where("is_heavy")))],
    )
    regular_stats = _trailing_stats_by_customer(
        _aggregate_by_timestamp(flagged.where("is_heavy IS NULL")), window_days
    )
    skewed_stats = _trailing_stats_by_hour(
        _aggregate_by_timestamp(flagged.where("is_heavy")), window_days
    )
    return regular_stats.unionByName(skewed_stats).selectExpr(
        CUSTOMER,
        f"time AS {EVENT_TIME}",
        "transaction_count",
        "total_amount",
        "try_divide(total_amount, transaction_count) AS avg_amount",
        "previous_time",
    )


def _aggregate_by_timestamp(payments: DataFrame) -> DataFrame:
    return payments.groupBy(CUSTOMER, col(EVENT_TIME).alias("time")).agg(
        count("amount").alias("n"), total("amount").alias("amount")
    )


def _trailing_stats_by_customer(
    timestamp_totals: DataFrame, window_days: int
) -> DataFrame:
    customer_window = f"PARTITION BY {CUSTOMER} ORDER BY time"
    trailing_window = _range_window_sql(
        customer_window, window_days * _DAY, _MICROSECOND
    )
    return timestamp_totals.selectExpr(
        CUSTOMER,
        "time",
        f"coalesce(sum(n) OVER ({trailing_window}), 0) AS transaction_count",
        f"coalesce(sum(amount) OVER ({trailing_window}), 0) AS total_amount",
        f"lag(time) OVER ({customer_window}) AS previous_time",
    )


def _trailing_stats_by_hour(timestamp_totals: DataFrame, window_days: int) -> DataFrame:
    """Compute trailing totals from three partial sums, each needing at most one hour of rows.

    - Full hours within the window come from a table of hourly totals.
    - The current hour, up to the payment timestamp, is a running total.
    - The partial hour at the start of the window is a reverse running total over payments shifted
      forward by ``window_days``.

    Nothing is subtracted, so a large amount causes no rounding error after it leaves the window.
    """
    with_hour = timestamp_totals.withColumn("hour", hour_start("time"))
    customer_window = f"PARTITION BY {CUSTOMER} ORDER BY hour"
    full_hours_window = _range_window_sql(
        customer_window, window_days * _DAY - _HOUR, _HOUR
    )
    full_hour_totals = (
        with_hour.groupBy(CUSTOMER, "hour")
        .agg(
            *map(
                expr, ["sum(n) AS n", "sum(amount) AS amount", "max(time) AS last_time"]
            )
        )
        .selectExpr(
            CUSTOMER,
            "hour",
            f"sum(n) OVER ({full_hours_window}) AS n",
            f"sum(amount) OVER ({full_hours_window}) AS amount",
            f"lag(last_time) OVER ({customer_window}) AS seen",
        )
    )
    current = with_hour.selectExpr("*", "time AS seen", "true AS is_payment")
    shifted = with_hour.where("n > 0").selectExpr(
        CUSTOMER,
        *[
            f"{name} + INTERVAL {window_days:d} DAYS AS {name}"
            for name in ("hour", "time")
        ],
        "n AS old_n",
        "amount AS old_amount",
    )
    combined = union_by_name(current, full_hour_totals, shifted)

    # The full-hour totals row has a null time, so it sorts before every payment in its hour.
    hour_window = f"PARTITION BY {CUSTOMER}, hour ORDER BY time"
    preceding_window = f"{hour_window} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"

    def trailing_sum_sql(name: str) -> str:
        first_hour_sum = f"sum(old_{name}) OVER ({hour_window} DESC)"
        return f"coalesce(sum({name}) OVER ({preceding_window}), 0) + coalesce({first_hour_sum}, 0)"

    totals = combined.selectExpr(
        CUSTOMER,
        "time",
        "is_payment",
        f"{trailing_sum_sql('n')} AS transaction_count",
        f"{trailing_sum_sql('amount')} AS total_amount",
        f"max(seen) OVER ({preceding_window}) AS previous_time",
    )
    return totals.where("is_payment").drop("is_payment")


def _range_window_sql(window: str, start_offset: float, end_offset: float) -> str:
    start, end = (
        f"INTERVAL '{seconds:.6f}' SECOND PRECEDING"
        for seconds in (start_offset, end_offset)
    )
    return f"{window} RANGE BETWEEN {start} AND {end}"
