"""Streaming jobs that maintain per-customer engagement and inactivity metrics."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, lead
from pyspark.sql.streaming import StreamingQuery

from riskloom.functions.moments import sample_stddev
from riskloom.functions.temporal import whole_days_between
from riskloom.operators.customers import snapshot_time
from riskloom.operators.rfm import rfm_aggregates
from riskloom.schema import CUSTOMER, EVENT_TIME
from riskloom.sources.storage import OutputFolder
from riskloom.streaming.runtime import StreamJob


class CustomerEngagement(StreamJob):
    """Upserts each customer's frequency, spend, amount statistics and last payment time.

    A new payment can change every customer's recency, so it is computed at read time. Payments
    with a null customer id are kept in their own row, because they advance the snapshot time.
    """

    def start(self, stream: DataFrame) -> list[StreamingQuery]:
        customer_metrics = stream.groupBy(CUSTOMER).agg(
            *rfm_aggregates(),
            avg("amount").alias("avg_amount"),
            sample_stddev("amount").alias("std_amount"),
        )
        return [self._upsert(customer_metrics, "customers", [CUSTOMER])]

    def result(self) -> DataFrame:
        stored_df = self.table("customers", [CUSTOMER]).read()
        recency = whole_days_between(
            col("last_time"), snapshot_time(stored_df, "last_time")
        )
        return (
            stored_df.where(col(CUSTOMER).isNotNull())
            .select(
                CUSTOMER,
                "frequency",
                "monetary",
                "avg_amount",
                "std_amount",
                "last_time",
            )
            .withColumn("recency", recency)
        )


class DormantCustomers(StreamJob):
    """Tracks inactivity gaps of at least ``min_days`` between a customer's payments.

    Payments are bucketed into periods of ``min_days``. A qualifying gap cannot fit within one
    period, so only each customer's first and last payment per period are stored, regardless of
    volume. Each row also records the gap that follows it, and is updated by late-arriving payments.
    """

    def __init__(
        self, output: OutputFolder, interval: str | None = None, min_days: int = 90
    ):
        super().__init__(output, interval)
        self.min_days = min_days
        self._silences = self.table("silences", [CUSTOMER])

    def start(self, stream: DataFrame) -> list[StreamingQuery]:
        spans = stream.where(col(EVENT_TIME).isNotNull()).selectExpr(
            CUSTOMER,
            f"floor(unix_date(to_date({EVENT_TIME})) / {self.min_days:d}) AS period",
            f"{EVENT_TIME} AS active_from",
            f"{EVENT_TIME} AS silent_since",
        )
        return [self._each_batch(spans, "silences", self._correct)]

    def result(self) -> DataFrame:
        """Return one row per qualifying gap. Ongoing gaps are measured up to the snapshot time."""
        stored_df = self._silences.read()
        gap_end = coalesce("returned_at", snapshot_time(stored_df, "silent_since"))
        return (
            stored_df.withColumn(
                "silent_days", whole_days_between(col("silent_since"), gap_end)
            )
            .where(f"{CUSTOMER} IS NOT NULL AND silent_days >= {self.min_days:d}")
            .select(CUSTOMER, "silent_since", "returned_at", "silent_days")
        )

    def _correct(self, spans: DataFrame, batch_id: str) -> bool:
        return self._silences.merge(
            _link_activity_spans(spans), batch_id, _link_activity_spans
        )


def _link_activity_spans(spans: DataFrame) -> DataFrame:
    periods = spans.groupBy(CUSTOMER, "period").agg(
        F.min("active_from").alias("active_from"),
        F.max("silent_since").alias("silent_since"),
    )
    customer_window = Window.partitionBy(CUSTOMER).orderBy("period")
    return periods.withColumn("returned_at", lead("active_from").over(customer_window))
