"""Streaming jobs that process all available input and return their output tables.

When rerun with the same ``output_dir``, each job resumes from its checkpoint and reads only new
files. To run continuously, use the classes in ``riskloom.streaming`` with a trigger interval.
"""

from pyspark.sql import DataFrame, SparkSession

from riskloom.plans.training import SERVING_MODEL, save_serving_model
from riskloom.sources.export_folder import stream_export_text
from riskloom.sources.storage import OutputFolder
from riskloom.sources.tables import read_table, stream_table
from riskloom.streaming.customers import CustomerEngagement, DormantCustomers
from riskloom.streaming.ingestion import ExportIngestion, PaymentDeduplication
from riskloom.streaming.monitoring import HourlyActivity, ModelMetrics
from riskloom.streaming.scoring import CategoryWeightOfEvidence, RequestScoring


def stream_ingest_folder(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest CSV exports as they land in a folder, and reconcile line counts per file."""
    job = ExportIngestion(OutputFolder(spark, output_dir))
    return job.run(stream_export_text(spark, data_dir))


def stream_deduplicate(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Deduplicate payments, regardless of how late the duplicates arrive."""
    job = PaymentDeduplication(OutputFolder(spark, output_dir))
    return job.run(stream_table(spark, data_dir, "payments"))


def stream_customer_rfm(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally update each customer's RFM metrics and amount statistics."""
    job = CustomerEngagement(OutputFolder(spark, output_dir))
    return job.run(stream_table(spark, data_dir, "payments"))


def stream_dormant_customers(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    min_days: int = 90,
) -> DataFrame:
    """Flag customers inactive for at least ``min_days``, and record when they reactivate."""
    job = DormantCustomers(OutputFolder(spark, output_dir), min_days=min_days)
    return job.run(stream_table(spark, data_dir, "payments"))


def stream_hourly_activity(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Track payment volume, fraud flags, missing amounts and late arrivals per hour and channel."""
    job = HourlyActivity(OutputFolder(spark, output_dir))
    return job.run(stream_table(spark, data_dir, "payments"))


def stream_woe_table(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update the Weight of Evidence of payment categories using stored customer risk labels."""
    labels = read_table(spark, data_dir, "risk_labels")
    job = CategoryWeightOfEvidence(OutputFolder(spark, output_dir), labels)
    return job.run(stream_table(spark, data_dir, "payments"))


def stream_score_requests(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_path: str | None = None,
) -> DataFrame:
    """Score each prediction request once with a saved risk model.

    Without a ``model_path``, the first run trains a model, which is reused on every restart.
    """
    output = OutputFolder(spark, output_dir)
    model_path = (
        model_path
        or output.current(SERVING_MODEL)
        or save_serving_model(data_dir, output)
    )
    return RequestScoring(output, model_path).run(
        stream_table(spark, data_dir, "score_requests")
    )


def stream_model_metrics(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Monitor each model's monthly accuracy, precision and recall as its predictions are logged."""
    job = ModelMetrics(OutputFolder(spark, output_dir))
    return job.run(stream_table(spark, data_dir, "prediction_log"))
