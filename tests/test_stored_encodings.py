"""Tests that the outputs written by encoding jobs match the DataFrames they return."""

from functools import partial

import pytest

from riskloom.plans import customers, evidence, preprocessing
from riskloom.plans.evidence_sql import (
    MONOTONIC_BINS,
    PREPROCESS_REQUESTS,
    class_counts_sql,
)
from riskloom.schema import TEXT_CATEGORIES
from tests.support import assert_matches_sql, assert_same_rows


@pytest.fixture
def folder(tables):
    return tables("awkward")


def active_slots(df) -> list[tuple]:
    return [
        (row[0], *(slot for slot in row[1:-1] if slot is not None))
        for row in df.collect()
    ]


def test_indicator_columns_match_returned_slots(spark, folder, output):
    result_df = preprocessing.one_hot_drop_first(spark, folder, output.root)
    n_slots = result_df.first().n_slots
    stored = [
        (row[0], *(slot for slot, flag in enumerate(row[-n_slots:]) if flag == 1))
        for row in output.read("one_hot_payments").collect()
    ]
    assert_same_rows(stored, active_slots(result_df))


def test_one_hot_uses_requested_layout_regardless_of_cardinality(
    spark, tmp_path, output
):
    df = spark.range(1501).selectExpr(
        "string(id) transaction_id", "10000 + id provider_id"
    )
    df.coalesce(1).write.parquet(str(tmp_path / "payments.parquet"))
    io_dirs = str(tmp_path), output.root
    job = partial(preprocessing.one_hot_drop_first, spark, *io_dirs, ["provider_id"])

    job()
    row = (
        output.read("one_hot_payments")
        .where("transaction_id = '1234'")
        .first()
        .asDict()
    )
    assert list(row) == [
        "transaction_id",
        *(f"provider_id_{n}" for n in range(10001, 11501)),
    ]
    assert {name: flag for name, flag in row.items() if flag == 1} == {
        "provider_id_11234": 1
    }

    job(layout="sparse")
    (slot,) = (
        output.read("one_hot_payments")
        .where("transaction_id = '1234'")
        .first()
        .active_slots
    )
    assert (
        dict(output.read("one_hot_payments_slots").collect())[slot]
        == "provider_id_11234"
    )
    with pytest.raises(ValueError, match="layout"):
        job(layout="tall")


def test_sparse_matrix_matches_returned_slots(spark, folder, output):
    result_df = preprocessing.one_hot_ignore_unknown(spark, folder, output.root)
    stored = [
        (row[0], *row.active_slots) for row in output.read("indicator_matrix").collect()
    ]
    assert_same_rows(stored, active_slots(result_df))


@pytest.mark.parametrize(
    ("job", "table"),
    [
        (preprocessing.onehot_preprocessor, "one_hot_profile"),
        (customers.customer_summary_encoded, "encoded_summary"),
    ],
)
def test_wide_matrix_matches_returned_nonzero_entries(
    spark, folder, output, job, table
):
    nonzero_df = (
        job(spark, folder, output.root).where("feature_value <> 0").drop("feature")
    )
    stored = [
        (customer_id, slot, value)
        for customer_id, *values in output.read(table).collect()
        for slot, value in enumerate(values)
        if value
    ]
    assert_same_rows(stored, nonzero_df)


def test_model_matrix_feature_names_align_with_vector(spark, folder, output):
    matrix_df = preprocessing.model_matrix(spark, folder, output.root).where(
        "customer_id = 'hot'"
    )
    feature_names = [name for _, name in sorted(output.read("feature_names").collect())]
    feature_values = dict(zip(feature_names, matrix_df.first().features, strict=True))
    profile = (
        customers.customer_profile(spark, folder).where("customer_id = 'hot'").first()
    )
    assert feature_values["frequency"] == profile.frequency
    assert feature_values[f"channel_id_{profile.channel_id}"] == 1


def test_woe_auto_encode_writes_information_values(spark, folder, output):
    evidence.woe_auto_encode(spark, folder, output.root)
    labelled_sql = "(FROM payments WHERE fraud_result IN (0, 1))"
    category_counts_sql = class_counts_sql(
        labelled_sql, TEXT_CATEGORIES, "fraud_result"
    )
    expected_sql = f"""
        SELECT feature, count(*) AS n_bins, sum(if(p * q > 0, (p - q) * ln(p / q), 0)) AS iv
        FROM (SELECT feature, goods / sum(goods) OVER own AS p, bads / sum(bads) OVER own AS q
              FROM (({MONOTONIC_BINS}) UNION ALL BY NAME ({category_counts_sql}))
              WINDOW own AS (PARTITION BY feature))
        GROUP BY feature"""
    assert_matches_sql(output.read("information_values"), expected_sql, folder)


def test_saved_preprocessor_is_applied_without_refitting(
    spark, folder, output, monkeypatch
):
    evidence.woe_preprocessor(spark, folder, output.root)
    monkeypatch.setattr(
        evidence, "fit_woe_preprocessor", lambda *_: pytest.fail("fitted again")
    )
    model_path = output.current("woe_preprocessor")
    requests_df = evidence.preprocess_requests(spark, folder, model_path=model_path)
    assert_matches_sql(requests_df, PREPROCESS_REQUESTS, folder)
