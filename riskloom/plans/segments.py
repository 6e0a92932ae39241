"""Recency, frequency and monetary (RFM) metrics, customer segmentation and proxy risk labels."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from riskloom.models.segmentation import (
    SegmentModel,
    describe_segments,
    fit_deterministic_segments,
    fit_segments,
)
from riskloom.operators import rfm
from riskloom.operators.portfolio import proxy_agreement
from riskloom.operators.splitting import TRAINING_CUTOFF, arrived_before
from riskloom.plans.customers import current_profile
from riskloom.schema import CUSTOMER, RFM_MEASURES, RISK_LABEL
from riskloom.session import run_concurrently
from riskloom.sources.storage import OutputFolder, materialize
from riskloom.sources.tables import read_table

log = logging.getLogger(__name__)


def rfm_metrics(
    spark: SparkSession, data_dir: str, as_of: str | None = None
) -> DataFrame:
    """Compute each customer's recency, frequency and monetary value."""
    return rfm.rfm_measures(read_table(spark, data_dir, "payments"), as_of)


def rfm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each customer's RFM metrics and their quintile scores."""
    return rfm.rfm_scores(rfm_metrics(spark, data_dir))


def rfm_monthly_snapshots(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    only: Sequence[str] | None = None,
) -> DataFrame:
    """Backfill point-in-time RFM metrics at each month end for backtesting.

    Each snapshot is a partition. ``only`` lists the partitions to rebuild, such as '2024-03-01'.
    """
    snapshots = rfm.monthly_snapshots(read_table(spark, data_dir, "payments"), only)
    output = OutputFolder(spark, output_dir)
    return output.write_partitions("rfm_snapshots", snapshots, "snapshot_date")


def proxy_risk_label(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Cluster customers into three RFM segments, and label the least engaged one as high risk."""
    output = OutputFolder(spark, output_dir)
    profile = current_profile(spark, data_dir)
    labelled = output.write("labelled_profile", label_profile(profile, output))
    return labelled.where("segment IS NOT NULL").select(
        CUSTOMER, *RFM_MEASURES, "segment", RISK_LABEL
    )


def label_profile(profile: DataFrame, output: OutputFolder) -> DataFrame:
    """Add the segment and proxy label columns, which are null for customers without recency.

    Saves the scaling parameters and centroids, and reports each segment's size and RFM means.
    """
    rfm_profile = materialize(rfm.with_monetary(profile))
    (model,) = fit_segments(rfm_profile)
    output.save_model("segment_model", model)
    for segment in output.write(
        "segments", describe_segments(rfm_profile, [model])
    ).collect():
        log.info("%s", segment.asDict())
    return model.transform(rfm_profile)


def rfm_clusters_repeatable(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster customers with deterministic initialisation so audits can reproduce proxy labels."""
    metrics = materialize(rfm_metrics(spark, data_dir))
    return fit_deterministic_segments(metrics).assigning.transform(metrics)


def proxy_label_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the proxy label with the reviewed labels for each segment."""
    labels = read_table(spark, data_dir, "risk_labels")
    return proxy_agreement(rfm_clusters_repeatable(spark, data_dir), labels)


def rfm_cluster_count_sweep(
    spark: SparkSession, data_dir: str, ks: Sequence[int] = (2, 3, 4, 5, 6)
) -> DataFrame:
    """Summarise the segments for several cluster counts to validate the choice of k=3."""
    metrics = materialize(rfm_metrics(spark, data_dir))
    models = fit_segments(metrics, ks)
    return describe_segments(
        metrics, [m for k, m in zip(ks, models) if m.n_segments == k]
    )


def rfm_segment_migration(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoff: str = TRAINING_CUTOFF,
) -> DataFrame:
    """Compare each customer's segment at ``cutoff`` and now, using a model fitted at ``cutoff``."""
    payments = read_table(spark, data_dir, "payments")
    baseline_rfm, current_rfm = run_concurrently(
        spark,
        lambda: materialize(rfm.rfm_measures(arrived_before(payments, cutoff))),
        lambda: materialize(rfm.rfm_measures(payments)),
    )
    fit_result = fit_deterministic_segments(baseline_rfm)
    output = OutputFolder(spark, output_dir)
    loaded_model = SegmentModel.load(
        output.save_model("segment_model", fit_result.moved)
    )

    def assign_segments(
        model: SegmentModel, metrics: DataFrame, prefix: str
    ) -> DataFrame:
        columns = [
            CUSTOMER,
            f"segment AS {prefix}_segment",
            f"{RISK_LABEL} AS {prefix}_high_risk",
        ]
        return (
            model.transform(metrics).where("segment IS NOT NULL").selectExpr(*columns)
        )

    return assign_segments(fit_result.assigning, baseline_rfm, "old").join(
        assign_segments(loaded_model, current_rfm, "new"), CUSTOMER, "right"
    )
