"""Streaming jobs that monitor the payment feed and deployed models."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, count, expr
from pyspark.sql.streaming import StreamingQuery

from riskloom.functions.evidence import as_filled_category
from riskloom.functions.moments import total
from riskloom.functions.temporal import hour_start, period_start
from riskloom.operators.evaluation import (
    confusion_counts,
    is_valid_prediction,
    with_classification_metrics,
)
from riskloom.schema import ARRIVAL_TIME, EVENT_TIME, FRAUD_LABEL
from riskloom.streaming.runtime import StreamJob, deduplicate_stream


class HourlyActivity(StreamJob):
    """Aggregates volume, fraud flags, missing amounts and late arrivals per hour and channel.

    Late rows update the hour of their event time. Rows with a null event time go to ``quarantine``.
    """

    _KEYS = ("hour_start", "channel_id")

    def start(self, stream: DataFrame) -> list[StreamingQuery]:
        has_event_time = col(EVENT_TIME).isNotNull()
        hourly_stats = (
            stream.where(has_event_time)
            .groupBy(
                hour_start(EVENT_TIME).alias("hour_start"),
                as_filled_category("channel_id").alias("channel_id"),
            )
            .agg(
                count("*").alias("n_rows"),
                total("abs_value").alias("value_sum"),
                expr(f"count_if({FRAUD_LABEL} = 1) AS n_fraud"),
                expr("count_if(amount IS NULL) AS n_missing_amount"),
                expr(
                    f"count_if({ARRIVAL_TIME} - {EVENT_TIME} > INTERVAL 24 HOURS) AS n_late"
                ),
            )
        )
        return [
            self._upsert(hourly_stats, "hours", self._KEYS),
            self._append(stream.where(~has_event_time), "quarantine"),
        ]

    def result(self) -> DataFrame:
        return self.table("hours", self._KEYS).read()


class ModelMetrics(StreamJob):
    """Computes monthly confusion counts, rates and mean score per run.

    Predictions are deduplicated by ``prediction_id``.
    """

    _KEYS = ("run_id", "month_start")

    def start(self, stream: DataFrame) -> list[StreamingQuery]:
        monthly_stats = (
            deduplicate_stream(stream.where(is_valid_prediction()), "prediction_id")
            .groupBy("run_id", period_start("scored_at", "month").alias("month_start"))
            .agg(*confusion_counts(), avg("score").alias("mean_score"))
        )
        metrics = with_classification_metrics(monthly_stats).selectExpr(
            "* EXCEPT (mean_score, f1_score)", "mean_score"
        )
        return [self._upsert(metrics, "metrics", self._KEYS)]

    def result(self) -> DataFrame:
        return self.table("metrics", self._KEYS).read()
