"""Recency, frequency and monetary value (RFM) measures of customer engagement."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    col,
    collect_set,
    count,
    explode,
    expr,
    greatest,
    lead,
)

from riskloom.functions.columns import double_sql
from riskloom.functions.moments import total
from riskloom.functions.temporal import period_start, whole_days_between
from riskloom.operators.customers import snapshot_time
from riskloom.operators.order_statistics import RankedColumns
from riskloom.schema import (
    ARRIVAL_TIME,
    CUSTOMER,
    EVENT_TIME,
    RFM_MEASURES,
    TRANSACTION,
)
from riskloom.sources.storage import materialize


def rfm_aggregates() -> list[Column]:
    """Return the aggregate expressions for ``last_time``, ``frequency`` and ``monetary``."""
    return [
        F.max(EVENT_TIME).alias("last_time"),
        count(TRANSACTION).alias("frequency"),
        total("abs_value").alias("monetary"),
    ]


def rfm_measures(payments: DataFrame, as_of: str | None = None) -> DataFrame:
    """Compute RFM measures for each customer with at least one timestamped payment."""
    snapshot = snapshot_time(payments, as_of=as_of)
    return (
        payments.groupBy(CUSTOMER)
        .agg(*rfm_aggregates())
        .where(f"{CUSTOMER} IS NOT NULL AND last_time IS NOT NULL")
        .withColumn("recency", whole_days_between(col("last_time"), snapshot))
        .select(CUSTOMER, *RFM_MEASURES)
    )


def with_monetary(profile: DataFrame) -> DataFrame:
    """Add ``monetary`` from a customer profile's ``value_sum``, avoiding a second payments scan."""
    return profile.withColumn("monetary", col("value_sum"))


def rfm_scores(measures: DataFrame, n_bins: int = 5) -> DataFrame:
    """Score each measure from 1 to ``n_bins`` by the share of customers who rank strictly worse.

    Computes only the score thresholds, which avoids ranking every customer.
    """
    measures = materialize(measures)
    rank_exprs = {"r_score": "-recency", "f_score": "frequency", "m_score": "monetary"}
    ranked = RankedColumns(
        measures.selectExpr(*rank_exprs.values()).toDF(*rank_exprs), list(rank_exprs)
    )
    n_customers = ranked.count("r_score")
    cutoff_ranks = [
        (n_customers * i - 1) // n_bins for i in range(1, n_bins) if n_customers
    ]
    thresholds = ranked.values_at(dict.fromkeys(rank_exprs, cutoff_ranks))

    def build_score(name: str) -> Column:
        indicators = [
            f"int({rank_exprs[name]} > {double_sql(thresholds[name][r])})"
            for r in cutoff_ranks
        ]
        return expr(" + ".join(["1L", *indicators]))

    return measures.withColumns({name: build_score(name) for name in rank_exprs})


def monthly_snapshots(
    payments: DataFrame, snapshot_dates: Sequence[str] | None = None
) -> DataFrame:
    """Compute point-in-time RFM measures at the end of each month that has payments.

    A payment counts from the later of its event and arrival times. ``snapshot_dates`` restricts the
    result to the given dates, each the first of a month. Payments are pre-aggregated by customer
    and month, so each window partition has at most one row per month.
    """
    timestamped_df = payments.where(col(EVENT_TIME).isNotNull())
    month_ends = timestamped_df.select(
        _next_month(col(EVENT_TIME)).alias("snapshot_date")
    )
    if snapshot_dates is not None:
        month_ends = month_ends.where(
            col("snapshot_date").cast("string").isin(*snapshot_dates)
        )
    calendar = month_ends.select(collect_set("snapshot_date")).scalar()

    running_window = Window.partitionBy(CUSTOMER).orderBy("known_from")
    cumulative_df = (
        timestamped_df.where(col(CUSTOMER).isNotNull())
        .groupBy(
            CUSTOMER,
            _next_month(greatest(EVENT_TIME, ARRIVAL_TIME)).alias("known_from"),
        )
        .agg(*rfm_aggregates())
        .withColumns(
            {
                "last_time": F.max("last_time").over(running_window),
                "frequency": F.sum("frequency").over(running_window),
                "monetary": F.sum("monetary").over(running_window),
                "known_until": lead("known_from").over(running_window),
            }
        )
    )
    valid_dates_sql = "filter(calendar, day -> day >= known_from AND coalesce(day < known_until, true))"
    return (
        cumulative_df.withColumn("calendar", calendar)
        .withColumn("snapshot_date", explode(expr(valid_dates_sql)))
        .withColumn("snapshot_time", col("snapshot_date").cast("timestamp_ntz"))
        .withColumn(
            "recency", whole_days_between(col("last_time"), col("snapshot_time"))
        )
        .select("snapshot_time", CUSTOMER, *RFM_MEASURES, "snapshot_date")
    )


def _next_month(timestamp: Column) -> Column:
    return add_months(period_start(timestamp, "month"), 1)
