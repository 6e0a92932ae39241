"""Merge payment feeds with different column names and date formats into one table."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct

from riskloom.functions.columns import (
    column,
    nan_to_null,
    require_columns,
    text_columns,
)
from riskloom.functions.temporal import YEAR_FIRST, whole_days_between
from riskloom.operators.customers import snapshot_time
from riskloom.operators.reshape import union_by_name
from riskloom.operators.time_features import parse_times
from riskloom.schema import CUSTOMER, EVENT_TIME
from riskloom.sources.storage import materialize_as_parquet


class Feed(NamedTuple):
    """A feed's data and column mapping. String timestamps are parsed with ``date_formats``."""

    name: str
    rows: DataFrame
    customer: str = CUSTOMER
    amount: str = "amount"
    time: str = EVENT_TIME
    date_formats: Sequence[str] = (YEAR_FIRST,)


def merge_feeds(feeds: Sequence[Feed]) -> DataFrame:
    """Union all feeds under a common schema, without deduplicating or shuffling.

    The columns are ``feed``, ``customer_id``, ``amount``, ``paid_at``, ``date_status`` ('ok',
    'missing' or 'malformed') and ``date_text``, which is null for non-string time columns.
    """
    return union_by_name(*map(_standardize_feed, feeds))


def recency_across_feeds(merged_df: DataFrame, as_of: str | None = None) -> DataFrame:
    """Compute each customer's ``recency`` and ``last_feed`` from rows with a non-null ``paid_at``.

    Ties on the latest timestamp go to the alphabetically first feed. The feeds are scanned only
    once, because the snapshot time is derived from the aggregated latest timestamps.
    """
    latest_df = materialize_as_parquet(
        merged_df.groupBy(CUSTOMER, "feed").agg(F.max("paid_at").alias("paid_at"))
    )
    snapshot = snapshot_time(latest_df, "paid_at", as_of)
    paid_at = col("paid_at")
    activity = struct(
        (snapshot - paid_at).alias("silence"),
        col("feed").alias("last_feed"),
        whole_days_between(paid_at, snapshot).alias("recency"),
    )
    return (
        latest_df.dropna()
        .withColumn("activity", activity)
        .groupBy(CUSTOMER)
        .agg(F.min("activity").alias("last"))
        .select(CUSTOMER, "last.recency", "last.last_feed")
    )


def _standardize_feed(feed: Feed) -> DataFrame:
    require_columns(
        feed.rows, [feed.customer, feed.amount, feed.time], f"The feed {feed.name}"
    )
    df = feed.rows.select(
        lit(feed.name).alias("feed"),
        column(feed.customer).cast("string").alias(CUSTOMER),
        column(feed.amount).cast("double").alias("amount"),
        column(feed.time).alias("given"),
    )
    if "given" in text_columns(df):
        df = parse_times(df, "given", date_format=feed.date_formats)
        time_exprs = ["parsed_time AS paid_at", "date_status", "given AS date_text"]
    else:
        time_exprs = [
            "CAST(given AS TIMESTAMP_NTZ) AS paid_at",
            "if(given IS NULL, 'missing', 'ok') AS date_status",
            "string(NULL) AS date_text",
        ]
    return nan_to_null(df).selectExpr("feed", CUSTOMER, "amount", *time_exprs)
