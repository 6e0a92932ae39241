"""Customer-level features aggregated from the payment log."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from riskloom.features.imputation import Imputer
from riskloom.features.one_hot import OneHotEncoder
from riskloom.features.preprocessors import ParallelPipeline
from riskloom.functions.columns import numeric_columns
from riskloom.operators import customers, history, trailing
from riskloom.schema import CUSTOMER
from riskloom.sources.storage import OutputFolder, materialize
from riskloom.sources.tables import has_table, read_table

log = logging.getLogger(__name__)


def customer_profile(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: str | None = None,
    recency: DataFrame | None = None,
) -> DataFrame:
    """Write one row per customer with spend, timing, frequency, recency and category modes.

    If given, the ``recency`` table (columns ``customer_id`` and ``recency``) is used instead of
    computing recency from the payments.
    """
    payments = read_table(spark, data_dir, "payments")
    if recency is None:
        profile = customers.customer_profile(payments, as_of)
    else:
        profile = customers.customer_features(
            payments, recency.select(CUSTOMER, "recency")
        )
    return store_profile(profile, OutputFolder(spark, output_dir))


def current_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``customer_profile`` table if it exists, or build the profile from the payments.

    Every job that starts from profiles calls this, so persisting the table avoids rescanning the
    payment log in each of them.
    """
    if has_table(spark, data_dir, "customer_profile"):
        return read_table(spark, data_dir, "customer_profile")
    return customers.customer_profile(read_table(spark, data_dir, "payments"))


def store_profile(profile: DataFrame, output: OutputFolder) -> DataFrame:
    """Write the profile table and log its customer count."""
    stored = output.write("customer_profile", profile)
    log.info("Profiled %d customers", stored.count())
    return stored


def customer_summary(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write each customer's signed amount statistics and latest payment date parts.

    Missing values are imputed with column means.
    """
    summary = materialize(
        customers.amount_summary(read_table(spark, data_dir, "payments"))
    )
    imputed = Imputer(strategy="mean").fit(summary).transform(summary)
    return OutputFolder(spark, output_dir).write("customer_summary", imputed)


def customer_summary_encoded(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    categorical: Sequence[str] = ("product_category", "channel_id"),
    layout: str = "wide",
) -> DataFrame:
    """Extend the imputed summary with each customer's category modes, one-hot encoded (drop-first).

    Writes the feature matrix with one row per customer, in the 'wide' or 'sparse' layout, and
    returns it in long format.
    """
    payments = read_table(spark, data_dir, "payments")
    amounts = customers.amount_summary(payments)
    numeric_cols = numeric_columns(amounts)
    summary = materialize(
        amounts.join(customers.category_modes(payments, categorical), CUSTOMER)
    )
    branches = [Imputer(numeric_cols, "mean")], [
        OneHotEncoder(categorical, dropFirst=True)
    ]
    pipeline_model = ParallelPipeline(*branches).fit(summary)
    encoder = pipeline_model.stages[-1]
    encoded = pipeline_model.transform(summary)
    tables = encoder.to_tables("encoded_summary", encoded, layout)
    OutputFolder(spark, output_dir).write_all(**tables)
    return encoder.to_long(encoded, CUSTOMER, numeric_cols)


def customer_amount_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sum, mean, count and standard deviation of each customer's signed amounts."""
    return customers.amount_stats(read_table(spark, data_dir, "payments"))


def customer_behaviour_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return spend, hour, weekday and frequency statistics for each customer."""
    return customers.behaviour_stats(read_table(spark, data_dir, "payments"))


def customer_category_modes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's modal provider, category, channel, fee plan, currency and country."""
    return customers.category_modes(read_table(spark, data_dir, "payments"))


def customer_recency(
    spark: SparkSession, data_dir: str, as_of: str | None = None
) -> DataFrame:
    """Return the days since each customer's last payment, along with the snapshot time used."""
    payments = read_table(spark, data_dir, "payments")
    snapshot = customers.snapshot_time(payments, as_of=as_of)
    return customers.recency(payments, as_of).withColumn("snapshot_time", snapshot)


def latest_transaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's latest payment, treating a null timestamp as the latest."""
    return history.latest_payments(read_table(spark, data_dir, "payments"))


def customer_monthly_cash_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's monthly debits and credits, with a running net total."""
    return history.monthly_cash_flow(read_table(spark, data_dir, "payments"))


def customer_category_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distribution of each customer's payments by provider, category and channel."""
    return history.category_mix(read_table(spark, data_dir, "payments"))


def trailing_amount_stats(
    spark: SparkSession, data_dir: str, window_days: int = 30
) -> DataFrame:
    """Return per-customer amount statistics over the ``window_days`` before each payment."""
    return trailing.trailing_amount_stats(
        read_table(spark, data_dir, "payments"), window_days
    )
