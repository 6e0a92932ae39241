"""Tests for training on the proxy label, with and without the RFM features that define it."""

from pyspark.ml import PipelineModel

from riskloom.models.classifiers import CLASSIFIERS, get_vectorizer
from riskloom.plans.segments_sql import RFM_METRICS
from riskloom.plans.training import train_on_proxy_label
from riskloom.schema import (
    PAYMENT_FIELDS,
    PROFILE_CATEGORICAL_FEATURES,
    PROFILE_NUMERIC_FEATURES,
)
from riskloom.sources.tables import read_table
from tests.support import reference_roc_auc, assert_same_rows, sql_rows


def test_both_feature_sets_learn_proxy_label_from_source_columns(
    spark, tables, output, tmp_path
):
    payments_df = read_table(spark, tables("sf0.01"), "payments").select(
        *PAYMENT_FIELDS
    )
    payments_df.write.parquet(f"{tmp_path}/payments.parquet")
    rows = train_on_proxy_label(spark, str(tmp_path), output.root).collect()
    expected_rfm = sql_rows(RFM_METRICS, tables("sf0.01"))
    assert len({(row.customer_id, *row[2:8]) for row in rows}) == len(expected_rfm)
    for name in CLASSIFIERS:
        model_rows = [row for row in rows if row.model_name == name]
        assert_same_rows(
            [(row.customer_id, *row[2:5]) for row in model_rows], expected_rfm
        )
        test_rows = [row for row in model_rows if row.data_split == "test"]
        assert 0.15 <= len(test_rows) / len(model_rows) <= 0.25
        for column, min_auc in [("probability", 0.9), ("probability_without_rfm", 0.7)]:
            assert (
                reference_roc_auc((row[column], row.is_high_risk) for row in test_rows)
                >= min_auc
            )

    exclusions = {
        "all_features": set(),
        "without_rfm": {"recency", "frequency", "value_sum"},
    }
    for feature_set, excluded in exclusions.items():
        runs = output.read_log(f"{feature_set}/runs").collect()
        assert {run.model_name for run in runs} == set(CLASSIFIERS)
        inputs = get_vectorizer(PipelineModel.load(runs[0].model_path)).sources()
        assert {*PROFILE_NUMERIC_FEATURES, *PROFILE_CATEGORICAL_FEATURES} - set(
            inputs
        ) == excluded


def test_reviewed_labels_can_replace_proxy_label(spark, tables):
    rows = train_on_proxy_label(spark, tables("awkward"), labels="reviewed").collect()
    reviewed_labels = dict(
        read_table(spark, tables("awkward"), "risk_labels").collect()
    )
    assert rows
    for row in rows:
        assert (row.segment, row.is_high_risk) == (
            None,
            reviewed_labels[row.customer_id],
        )
        assert 0 <= row.probability <= 1 and 0 <= row.probability_without_rfm <= 1
