"""End-to-end tests on a single payments CSV file with no arrival timestamps or risk labels.

The payments are synthetic test data.
"""

import random
from datetime import datetime, timedelta

import pytest

from riskloom.operators.time_features import parse_times
from riskloom.plans import (
    customers,
    evidence,
    exploration,
    ledger,
    preprocessing,
    training,
)
from riskloom.sources.tables import CSV_DATE_FORMAT, read_table, create_local_table
from tests.made_up_tables import HEADER, START, make_export_line
from tests.support import reference_roc_auc, assert_same_rows
from tests.test_exports import write_lines


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    rng = random.Random(3)
    path = tmp_path_factory.mktemp("plain")
    lines = [
        make_export_line(
            transaction_id=f"t{customer}-{payment_index}",
            customer_id=f"c{customer}",
            channel_id=channel,
            abs_value=str(rng.randrange(500)),
            transaction_start_time=str(
                START + timedelta(days=last_day - rng.randrange(30))
            ),
            fraud_result=str(int(rng.random() < fraud_rate)),
        )
        for customer in range(240)
        for last_day, n_payments in [[(60, 2), (300, 4), (300, 25)][customer % 3]]
        for payment_index in range(n_payments)
        for channel, fraud_rate in [rng.choice([("web", 0.3), ("till", 0.02)])]
    ]
    write_lines(path / "payments.csv", [HEADER, *lines])
    return str(path)


def test_fits_use_all_rows_without_arrival_times(spark, folder):
    scaled_df = preprocessing.standard_scale(spark, folder)
    moments = scaled_df.selectExpr(
        "avg(abs_value_z)", "stddev_pop(abs_value_z)"
    ).first()
    assert moments == pytest.approx((0, 1), abs=1e-9)
    woe_df = (
        evidence.woe_encode(spark, folder).groupBy("channel_id_woe").avg("fraud_result")
    )
    (high_risk_woe, high_rate), (low_risk_woe, low_rate) = sorted(woe_df.collect())
    assert high_risk_woe < 0 < low_risk_woe and high_rate > low_rate
    for job in (preprocessing.impute_median, preprocessing.one_hot_ignore_unknown):
        assert job(spark, folder).count() == 80 * 31


def test_empty_cutoff_fits_on_all_rows(spark, tables):
    scaled_df = preprocessing.standard_scale(spark, tables("sf0.001"), cutoff="")
    assert scaled_df.selectExpr("avg(amount_z)").first()[0] == pytest.approx(
        0, abs=1e-9
    )


def test_proxy_label_training_requires_only_payments(spark, folder, output):
    rows = training.logistic_regression(
        spark, folder, output.root, labels="proxy"
    ).collect()
    assert all(row.is_high_risk == (int(row.customer_id[1:]) % 3 == 0) for row in rows)
    held_out = [
        (row.probability, row.is_high_risk) for row in rows if row.data_split == "test"
    ]
    assert len(rows) == 240 and reference_roc_auc(held_out) > 0.95
    assert output.current("segment_model")
    with pytest.raises(ValueError, match="labels"):
        training.labelled_profiles(spark, folder, labels="guessed")


def test_customer_profile_accepts_recency_override(spark, folder):
    recency_df = create_local_table(
        spark, [("c1", 77), ("stranger", 1)], "customer_id string, recency long"
    )
    base_df, custom_df = (
        customers.customer_profile(spark, folder, recency=r) for r in (None, recency_df)
    )
    assert custom_df.columns == base_df.columns
    assert_same_rows(custom_df.drop("recency"), base_df.drop("recency"))
    assert custom_df.where("recency > 0").select(
        "customer_id", "recency"
    ).collect() == [("c1", 77)]


def test_downstream_jobs_use_stored_profile_without_payments(spark, folder, tmp_path):
    customers.customer_profile(spark, folder).write.parquet(
        f"{tmp_path}/customer_profile.parquet"
    )
    assert (
        training.labelled_profiles(spark, str(tmp_path), labels="proxy").count() == 240
    )


def test_reads_data_dictionary_from_csv(spark, folder, tmp_path):
    path = write_lines(
        tmp_path / "d.csv", ["Column Name,Definition", 'amount,"Signed, in units"']
    )
    roles_df = exploration.dictionary_roles(spark, folder, path).where(
        "meaning IS NOT NULL"
    )
    assert roles_df.select("field_name", "meaning").collect() == [
        ("amount", "Signed, in units")
    ]


def test_date_format_parses_day_first_timestamps_without_timezone_shift(
    spark, tmp_path
):
    # This timestamp falls in a daylight saving gap in the session time zone.
    text = "10.03.2024 02:30"
    expected = datetime(2024, 3, 10, 2, 30)
    date_format = "dd.MM.yyyy HH:mm"
    df = create_local_table(
        spark, zip([text, "31.02.2024 00:00", "2024-03-10", None]), "t string"
    )
    assert parse_times(df, "t", date_format=date_format).drop("t").collect() == [
        (expected, "ok"),
        (None, "malformed"),
        (None, "malformed"),
        (None, "missing"),
    ]
    write_lines(
        tmp_path / "ledger_entries.csv", ["CustomerId,TransactionDate", f"c,{text}"]
    )
    entries_df = ledger.standardize_ledger_dates(
        spark, str(tmp_path), date_format=date_format
    )
    assert entries_df.first().parsed_time == expected

    write_lines(
        tmp_path / "payments.csv",
        [HEADER, make_export_line(transaction_start_time=text)],
    )
    session = spark.newSession()
    session.conf.set(CSV_DATE_FORMAT, date_format)
    assert (
        read_table(session, str(tmp_path), "payments").first().transaction_start_time
        == expected
    )
