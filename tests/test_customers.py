"""Tests for customer aggregations and their physical plans, using a small sample dataset."""

import re
from datetime import datetime

import pytest

from riskloom.functions.columns import SchemaError
from riskloom.operators import customers, history
from riskloom.plans import cleaning, ledger, segments
from riskloom.plans import customers as jobs
from riskloom.sources.tables import read_table
from tests.made_up_tables import START, write_tables
from tests.support import assert_same_rows, physical_plan

_COLUMNS = "transaction_id customer_id channel_id amount abs_value transaction_start_time".split()
_PAYMENTS = [
    ("t1", "a", "web", 100, 100, datetime(2024, 1, 1, 10)),
    ("t2", "a", "ios", -50, 50, datetime(2024, 1, 7, 23)),
    ("t3", "b", None, 20, 20, datetime(2024, 2, 29, 6)),
    ("t4", "c", "web", 10, 10, datetime(2024, 3, 1, 1)),
    ("t5", "c", "web", 40, 40, datetime(2024, 3, 1, 1)),
    ("t6", "c", "ios", None, None, datetime(2023, 12, 31, 12)),
    ("t7", "d", "web", None, None, None),
    ("t8", "d", None, None, None, datetime(2024, 2, 1, 8)),
    ("t9", None, "web", 5, 5, datetime(2024, 3, 2, 0, 30)),
]


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    rows = [dict(zip(_COLUMNS, row), received_at=START) for row in _PAYMENTS]
    return write_tables(tmp_path_factory.mktemp("example"), {"payments": rows})


@pytest.fixture
def payments(spark, folder):
    return read_table(spark, folder, "payments")


def test_customer_profile_matches_expected_values(spark, folder, output, caplog):
    caplog.set_level("INFO", "riskloom")
    jobs.customer_profile(spark, folder, output.root)
    profile_df = output.read("customer_profile")
    columns = "customer_id value_sum value_std hour_mean weekday_max frequency recency channel_id"
    expected = [
        ("a", 150, 35.355339, 16.5, 6, 2, 55, "ios"),
        ("b", 20, None, 6.0, 3, 1, 2, "MISSING"),
        ("c", 50, 21.213203, 4.666667, 6, 3, 1, "web"),
        ("d", 0, None, 8.0, 3, 2, 30, "web"),
    ]
    assert_same_rows(profile_df.select(columns.split()), expected, tolerance=1e-6)
    assert "Profiled 4 customers" in caplog.text


def test_customer_summary_matches_expected_values(spark, folder):
    expected = [
        ("a", 50.0, 25.0, 2.0, 106.066017, 23.0, 7.0, 1.0, 2024.0),
        ("b", 20.0, 20.0, 1.0, 63.639610, 6.0, 29.0, 2.0, 2024.0),
        ("c", 50.0, 25.0, 2.0, 21.213203, 1.0, 1.0, 3.0, 2024.0),
        ("d", 0.0, 23.333333, 0.0, 63.639610, 10.0, 12.333333, 2.0, 2024.0),
    ]
    assert_same_rows(jobs.customer_summary(spark, folder), expected, tolerance=1e-6)


def test_latest_payments_can_skip_null_timestamps(payments):
    def get_latest_ids(**options) -> list[str]:
        return sorted(
            row[0] for row in history.latest_payments(payments, **options).collect()
        )

    assert get_latest_ids() == ["t2", "t3", "t5", "t7"]
    assert get_latest_ids(untimed_is_latest=False) == ["t2", "t3", "t5", "t8"]


def test_recency_supports_as_of_date_or_precomputed_table(payments):
    recency_df = customers.recency(payments, as_of="2024-04-01")
    assert dict(recency_df.collect()) == {"a": 84, "b": 31, "c": 30, "d": 59}
    profile_df = customers.customer_profile(payments, as_of="2024-04-01")
    assert_same_rows(customers.customer_features(payments, recency_df), profile_df)
    partial_df = customers.customer_features(
        payments, recency_df.where("customer_id = 'a'")
    )
    assert partial_df.where("recency IS NULL").count() == 3


def test_profile_accepts_fractional_values_without_amount_column(payments):
    fractional_df = payments.drop("amount").withColumn(
        "abs_value", payments.abs_value / 4
    )
    actual = (
        customers.customer_profile(fractional_df).where("customer_id = 'a'").first()
    )
    assert (actual.value_sum, actual.value_std) == pytest.approx((37.5, 35.355339 / 4))


@pytest.mark.parametrize(
    "roll_up", [customers.customer_profile, customers.amount_summary]
)
def test_schema_error_lists_missing_columns(payments, roll_up):
    with pytest.raises(SchemaError, match="customer_id, transaction_start_time"):
        roll_up(payments.drop("customer_id", "transaction_start_time"))


def test_profile_prunes_columns_and_joins_without_extra_shuffle(payments):
    plan = physical_plan(customers.customer_profile(payments))
    assert not re.search("batch_id|account_id|product_id|received_at|amount", plan)
    assert plan.count("Exchange hashpartitioning") == 3


def test_monthly_snapshot_rerun_overwrites_only_selected_partition(
    spark, folder, output
):
    first_df = segments.rfm_monthly_snapshots(spark, folder, output.root)
    before = output.current_partitions("rfm_snapshots")
    rerun_df = segments.rfm_monthly_snapshots(
        spark, folder, output.root, only=["2024-03-01"]
    )
    after = output.current_partitions("rfm_snapshots")
    assert_same_rows(rerun_df, first_df)
    assert [name for name in before if before[name] != after[name]] == [
        "snapshot_date=2024-03-01"
    ]


def test_cleaning_writes_encoded_payments_and_report(spark, tables, output):
    for _ in range(2):
        cleaned = cleaning.clean_payments(spark, tables("awkward"), output.root)
    encoded = output.read("encoded_payments")
    codes = output.read("category_codes")
    report = dict(output.read("cleaning_report").collect())
    deduped = cleaning.distinct_payments(spark, tables("awkward"))
    assert (
        report["rows_read"] - report["duplicates_removed"]
        == cleaned.count()
        == deduped.count()
    )
    assert report["filled_amount"] == deduped.where("amount IS NULL").count() > 0
    category_by_slot = {row.slot: row.category for row in codes.collect()}
    decoded = [
        (row.transaction_id, category_by_slot[row.channel_id])
        for row in encoded.collect()
    ]
    assert_same_rows(decoded, cleaned.select("transaction_id", "channel_id"))


def test_validation_writes_invalid_rows_with_violated_rules(spark, folder, output):
    cleaning.validate_payments(spark, folder, output.root)
    invalid_df = output.read("failing_payments")
    expected = {"t7": ["missing_time"], "t9": ["missing_key"]}
    assert (
        dict(invalid_df.select("transaction_id", "broken_rules").collect()) == expected
    )


def test_ledger_features_quarantines_malformed_entries(spark, tables, output, caplog):
    ledger.ledger_features(spark, tables("awkward"), output.root)
    assert output.read("dated_entries").count() == 34
    assert output.read("malformed_entries").count() == 24
    assert "24 ledger entries have a malformed date" in caplog.text
