"""Tests for the dormancy backtest: labels, accuracy and absence of data leakage."""

from datetime import datetime

import pytest

from riskloom.models.dormancy import build_examples_as_of, get_examples_known_before
from riskloom.operators.splitting import arrived_before
from riskloom.plans.backtest import backtest_dormancy_model
from riskloom.plans.backtest_sql import TESTED_EXAMPLES
from riskloom.sources.tables import read_table
from tests.made_up_tables import write_table
from tests.support import reference_roc_auc, assert_matches_sql, assert_same_rows


def test_backtest_examples_match_reference_sql(spark, data_dir):
    result_df = backtest_dormancy_model(spark, data_dir)
    assert_matches_sql(result_df.drop("probability"), TESTED_EXAMPLES, data_dir)
    assert all(0 <= row.probability <= 1 for row in result_df.collect())


def test_payment_affects_dormancy_label_only_after_arrival(spark, tmp_path):
    earlier = datetime(2023, 12, 1)
    cutoff = datetime(2024, 1, 1)
    end = datetime(2024, 1, 11)
    next_payments = {
        "prompt": (cutoff, cutoff),
        "late": (cutoff, datetime(2024, 2, 1)),
        "gone": (end, end),
    }
    rows = [
        {
            "customer_id": customer_id,
            "transaction_start_time": paid_at,
            "received_at": received_at,
        }
        for customer_id, timestamps in next_payments.items()
        for paid_at, received_at in [(earlier, earlier), timestamps]
    ]
    write_table(tmp_path, "payments", rows)
    examples_df = build_examples_as_of(
        read_table(spark, str(tmp_path), "payments"), "2024-01-01", 10
    )

    def get_dormant_ids(df) -> set[str]:
        return {row.customer_id for row in df.collect() if row.went_dormant}

    assert (
        get_dormant_ids(examples_df)
        == get_dormant_ids(get_examples_known_before(examples_df, "2024-02-02"))
        == {"gone"}
    )
    assert get_dormant_ids(get_examples_known_before(examples_df, "2024-02-01")) == {
        "gone",
        "late",
    }


def test_model_predicts_dormancy_without_data_leakage(spark, tables, output, tmp_path):
    result_df = backtest_dormancy_model(spark, tables("sf0.01"), output.root)
    rows = result_df.collect()
    metrics = output.read("dormancy_metrics").collect()
    assert len(metrics) == 2
    for metric_row in metrics:
        cutoff_rows = [row for row in rows if row.cutoff_time == metric_row.cutoff_time]
        auc = reference_roc_auc(
            (row.probability, row.went_dormant) for row in cutoff_rows
        )
        assert auc >= 0.8 and metric_row.roc_auc == pytest.approx(auc)

    history_df = arrived_before(
        read_table(spark, tables("sf0.01"), "payments"), "2024-07-01"
    )
    history_df.write.parquet(f"{tmp_path}/payments.parquet")
    history_result_df = backtest_dormancy_model(spark, str(tmp_path))
    assert_same_rows(
        history_result_df.drop("went_dormant"), result_df.drop("went_dormant")
    )


def test_backtest_requires_two_distinct_cutoffs(spark):
    with pytest.raises(ValueError, match="two cutoffs"):
        backtest_dormancy_model(
            spark, "unread", cutoffs=["2024-01-01", "2024-01-01 00:00:00"]
        )
