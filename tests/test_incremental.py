"""Tests for incremental tables: out-of-order loads, idempotency, recovery and compaction."""

import random

import pyarrow.parquet as pq
import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

from riskloom.operators import partitioning
from riskloom.operators.splitting import loads_by_arrival
from riskloom.plans import incremental
from riskloom.plans.customers_sql import CUSTOMER_PROFILE
from riskloom.plans.incremental_sql import UPSERT_PROCESSED_PAYMENTS
from riskloom.sources import incremental_table
from riskloom.sources.incremental_table import IncrementalTable
from riskloom.sources.storage import StoragePath
from riskloom.sources.tables import read_table, create_local_table
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    settings,
    shuffle_write_bytes,
)


def stop(*_):
    raise InterruptedError


@pytest.fixture
def loads(spark, tables):
    payments = read_table(spark, tables("awkward"), "payments")
    return list(loads_by_arrival(payments, ["2024-03-01", "2024-07-01"]).items())


def test_table_matches_reference_dict_after_upserts_and_compactions(spark, tmp_path):
    table = IncrementalTable(spark, str(tmp_path), ["k"], max_parts=2)
    rng, expected = random.Random(4), {}
    for load_idx, size in enumerate([40, 3, 2, 0, 30]):
        rows = dict.fromkeys([None, *rng.sample(range(45), size)], load_idx)
        assert table.upsert(
            create_local_table(spark, rows.items(), "k int, v int"), str(load_idx)
        )
        expected |= rows
        assert_same_rows(table.read(), expected.items())
        assert len(table.live_folders()) <= 2
    assert len(table.live_folders()) == 1
    assert not table.upsert(create_local_table(spark, [(1, -1)], "k int, v int"), "2")
    assert_same_rows(table.read(), expected.items())


def test_failed_load_is_not_committed_and_can_be_retried(spark, tmp_path):
    table = IncrementalTable(spark, str(tmp_path), ["id"])
    with pytest.raises(FileNotFoundError):
        table.read()
    table.replace(spark.range(3), "first")
    with pytest.raises((PySparkException, Py4JJavaError)):
        table.replace(
            spark.range(9).selectExpr("if(id < 8, id, raise_error('lost')) id"),
            "second",
        )
    assert (table.read().count(), table.loads()) == (3, ["first"])
    table.replace(spark.range(9), "second")
    assert table.read().count() == 9


def test_payment_upserts_are_atomic_idempotent_and_order_independent(
    spark, tables, loads, output, monkeypatch
):
    table = incremental.processed_payments(output)
    (first_id, first_df), (middle_id, middle_df), (last_id, last_df) = loads
    incremental.upsert_payment_load(last_df, last_id, output)
    rows_before = table.read().collect()
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(StoragePath, "write_json", stop)
        incremental.upsert_payment_load(first_df, first_id, output)
    assert_same_rows(table.read(), rows_before)

    for load_id, load_df in loads:
        incremental.upsert_payment_load(load_df, load_id, output)
    assert table.loads() == [last_id, first_id, middle_id]
    n_null_ids = sum(
        load_df.where("transaction_id IS NULL").count() for _, load_df in loads
    )
    assert incremental.unidentified_payments(output).read().count() == n_null_ids
    incremental.upsert_payment_load(middle_df, "sent again", output)
    assert_matches_sql(table.read(), UPSERT_PROCESSED_PAYMENTS, tables("awkward"))


def test_interrupted_refresh_applies_load_exactly_once_on_retry(
    spark, tables, loads, output, monkeypatch
):
    profile = incremental.profile_table(output)
    (first_id, first_df), (middle_id, middle_df), _ = loads
    incremental.refresh_profile(first_df, first_id, output)
    rows_before = profile.read().collect()
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(IncrementalTable, "replace", stop)
        incremental.refresh_profile(middle_df, middle_id, output)
    assert_same_rows(profile.read(), rows_before)

    unreadable_df = first_df.where("isnull(raise_error('an old load was read again'))")
    for load_id, load_df in [(first_id, unreadable_df), *loads[1:]]:
        incremental.refresh_profile(load_df, load_id, output)
    refreshed_df = profile.read().drop(*incremental.ARRIVAL_AGGREGATES)
    assert_matches_sql(refreshed_df, CUSTOMER_PROFILE, tables("awkward"))


@pytest.mark.parametrize(
    "job", [incremental.upsert_processed_payments, incremental.refresh_customer_profile]
)
def test_incremental_runs_on_appended_data_match_full_refresh(
    spark, tables, tmp_path, output, job
):
    payments = read_table(spark, tables("sf0.001"), "payments")
    for predicate, cutoffs in [
        ("received_at < '2024-09-15'", ["2024-09-01"]),
        ("received_at >= '2024-09-15'", ["2024-09-01"]),
        ("false", ["2024-09-01", "2024-09-15"]),
    ]:
        payments.where(predicate).write.mode("append").parquet(
            str(tmp_path / "payments.parquet")
        )
        full_refresh_df = job(spark, str(tmp_path), cutoffs=cutoffs[-1:])
        assert_same_rows(
            job(spark, str(tmp_path), output.root, cutoffs), full_refresh_df
        )


def test_started_loads_keep_their_boundaries_when_source_grows(spark):
    df = spark.range(1, 10).selectExpr(
        "make_timestamp_ntz(2024, 1, id, 0, 0, 0) received_at"
    )
    started_loads = loads_by_arrival(
        df.where("day(received_at) <= 4"), ["2024-01-03", "2024-02-01"]
    )
    all_loads = loads_by_arrival(df, ["2024-01-02", "2024-01-08"], started_loads)
    assert list(all_loads)[:2] == list(started_loads)
    assert [load_df.count() for load_df in all_loads.values()] == [2, 2, 3, 2]


def test_small_merge_does_not_shuffle_unchanged_rows(spark, tmp_path):
    def sum_by_key(df):
        return df.groupBy("k").sum("v").toDF("k", "v")

    table = IncrementalTable(spark, str(tmp_path), ["k"])
    table.merge(
        spark.range(300_000).selectExpr("md5(string(id)) k", "1L v"), "base", sum_by_key
    )
    updates_df = spark.range(299_990, 300_010).selectExpr("md5(string(id)) k", "1L v")
    bytes_before = shuffle_write_bytes(spark)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        for load_id in ("first", "second"):
            table.merge(updates_df, load_id, sum_by_key)
    assert 0 < shuffle_write_bytes(spark) - bytes_before < 100_000
    assert dict(table.read().groupBy("v").count().collect()) == {
        1: 299_990,
        2: 10,
        3: 10,
    }


def test_large_load_is_sorted_across_multiple_tasks(spark, tmp_path):
    table = IncrementalTable(spark, str(tmp_path), ["id"])
    table.merge(
        spark.range(1_200_000, numPartitions=1), "large", lambda df: df.distinct()
    )
    row_counts = [
        pq.read_metadata(file).num_rows for file in tmp_path.glob("part-*/*.parquet")
    ]
    assert sum(row_counts) == 1_200_000
    assert max(row_counts) <= 500_000


def test_profile_matches_sql_when_state_exceeds_single_task_limit(
    spark, tables, loads, output, monkeypatch
):
    monkeypatch.setattr(partitioning, "fits_one_task", lambda n_rows: False)
    monkeypatch.setattr(incremental_table, "fits_one_task", lambda n_rows: False)
    for (load_id, load_df), can_broadcast in zip(
        loads, [False, True, False], strict=True
    ):
        monkeypatch.setattr(
            incremental_table,
            "fits_broadcast",
            lambda keys, can_broadcast=can_broadcast: can_broadcast,
        )
        incremental.refresh_profile(load_df, load_id, output)
    refreshed_df = (
        incremental.profile_table(output).read().drop(*incremental.ARRIVAL_AGGREGATES)
    )
    assert_matches_sql(refreshed_df, CUSTOMER_PROFILE, tables("awkward"))
