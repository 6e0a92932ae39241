"""Tests for the large-input code paths of operators that avoid single-task bottlenecks."""

import random
from collections import Counter
from datetime import timedelta

import numpy as np
import pytest
from pyspark.sql.functions import col, spark_partition_id

from riskloom.operators.deduplication import deduplicate
from riskloom.operators.joins import Lookup, join_lookups
from riskloom.operators.order_statistics import RankedColumns, quantiles
from riskloom.operators.running_totals import running_totals
from riskloom.operators.trailing import trailing_amount_stats
from riskloom.plans import customers_sql, evaluation, evaluation_sql
from riskloom.sources.tables import read_table, create_local_table
from tests.made_up_tables import START
from tests.support import assert_matches_sql, assert_same_rows, physical_plan, settings

LARGE_DATA_SETTINGS = {
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


def test_order_statistics_are_exact_for_skewed_and_extreme_values(spark):
    rng = np.random.default_rng(1)
    columns = {
        "tailed": rng.standard_cauchy(2000),
        "bunched": 1e9 + rng.random(2000),
        "adjacent": 1 + np.arange(2000) * 2.0**-52,
        "dominated": np.where(rng.random(2000) < 0.7, 500.25, 500 + rng.random(2000)),
        "extreme": rng.choice(
            [-1.7e308, -5e-324, -0.0, 0.0, 5e-324, 1e-300, 1.7e308], 2000
        ),
    }
    df = create_local_table(
        spark, zip(*columns.values()), ", ".join(f"{c} double" for c in columns)
    )
    ranks = [*range(0, 2000, 37), 1999]
    actual = RankedColumns(df, list(columns), fan_out=8).values_at(
        dict.fromkeys(columns, ranks)
    )
    assert actual == {
        name: {r: np.sort(columns[name])[r] for r in ranks} for name in columns
    }


def test_quantiles_interpolate_and_ignore_null_and_nan(spark):
    rows = [(x, None) for x in (1.0, 2.0, 4.0, 10.0, None, float("nan"))]
    df = create_local_table(spark, rows, "value double, none bigint")
    expected = {"value": [1.0, 1.75, 3.0, 5.5, 10.0], "none": [None] * 5}
    assert quantiles(df, df.columns, [0, 0.25, 0.5, 0.75, 1]) == expected


def test_detects_low_cardinality_within_single_bucket(spark):
    rows = [(10**6 + i % 5, 10**6 + i % 6) for i in range(30)]
    ranked = RankedColumns(
        create_local_table(spark, rows, "five long, six long"), ["five", "six"]
    )
    assert ranked.distinct_if_few("five", 5) == [10**6 + i for i in range(5)]
    assert ranked.distinct_if_few("six", 5) is None
    with pytest.raises(IndexError):
        ranked.values_at({"five": [30]})


def test_running_totals_accumulate_across_partitions(spark):
    rows = [
        ("hot" if i % 4 else f"g{i % 3}", i * 7919 % 1000, i % 5) for i in range(600)
    ]
    expected = [
        (
            g,
            x,
            n,
            sum(r[2] for r in group_rows if r[1] < x),
            sum(r[2] for r in group_rows),
        )
        for g, x, n in rows
        for group_rows in [[row for row in rows if row[0] == g]]
    ]
    df = create_local_table(spark, rows, "g string, x int, n long")
    with settings(spark, LARGE_DATA_SETTINGS):
        totals_df = running_totals(df, ["g"], ["x"], ["n"])
        assert_same_rows(totals_df, expected)
        assert "_slice" in physical_plan(totals_df).split("Scan")[0]


@pytest.mark.parametrize("name", ["roc_auc", "score_deciles"])
def test_rank_metrics_are_exact_when_run_spans_partitions(spark, data_dir, name):
    with settings(spark, LARGE_DATA_SETTINGS):
        result_df = getattr(evaluation, name)(spark, data_dir)
        assert_matches_sql(result_df, getattr(evaluation_sql, name.upper()), data_dir)


@pytest.mark.parametrize("hot_key", ["7", "NULL", "-1"])
def test_large_lookup_join_distributes_hot_key_across_partitions(spark, hot_key):
    df = spark.range(0, 9000, 1, 8).selectExpr(
        "id", f"if(id % 2 = 0, {hot_key}, id % 700) key"
    )
    weights = {None: -1.0} | {key: key / 2 for key in range(500)}
    lookup = Lookup(
        col("key"),
        create_local_table(spark, weights.items(), "key long, weight double"),
    )
    with settings(spark, LARGE_DATA_SETTINGS):
        joined_df = join_lookups(df, [lookup], broadcast_bytes=0)
        actual = joined_df.withColumn("task", spark_partition_id()).collect()
        assert "Broadcast" not in physical_plan(joined_df)
        assert "Broadcast" in physical_plan(join_lookups(df, [lookup]))
    assert sorted(row.id for row in actual) == list(range(9000))
    assert all(row.weight == weights.get(row.key) for row in actual)
    assert max(Counter(row.task for row in actual).values()) < 9000 / 3


@pytest.mark.parametrize("heavy_from", [1, 10_000], ids=["by_hour", "by_customer"])
def test_trailing_stats_match_brute_force_for_high_volume_customer(spark, heavy_from):
    rng = random.Random(3)
    payments = [
        (
            START + timedelta(minutes=10 * rng.randrange(600)),
            rng.choice([None, 0.1, -3.0, 7.25]),
        )
        for _ in range(900)
    ]
    payments.append((START, 1e18))
    df = create_local_table(
        spark,
        [("hot", *row) for row in payments],
        "customer_id string, transaction_start_time timestamp_ntz, amount double",
    )
    expected = []
    for as_of in {time for time, _ in payments}:
        amounts = [
            x for time, x in payments if as_of - timedelta(days=2) <= time < as_of and x
        ]
        mean = sum(amounts) / len(amounts) if amounts else None
        previous_time = max(
            (time for time, _ in payments if time < as_of), default=None
        )
        expected.append(
            ("hot", as_of, len(amounts), float(sum(amounts)), mean, previous_time)
        )
    assert_same_rows(
        trailing_amount_stats(df, window_days=2, heavy_from=heavy_from), expected
    )


def test_trailing_stats_match_sql_for_mixed_high_and_low_volume_customers(
    spark, data_dir
):
    stats_df = trailing_amount_stats(
        read_table(spark, data_dir, "payments"), heavy_from=8
    )
    assert_matches_sql(stats_df, customers_sql.TRAILING_AMOUNT_STATS, data_dir)


def test_deduplicate_by_key_is_deterministic_and_limits_before_shuffle(spark):
    df = create_local_table(
        spark, zip([1, 1, 1, None, None], "baazy"), "k int, v string"
    )
    deduplicated_df = deduplicate(df.repartition(3), ["k"])
    assert_same_rows(deduplicated_df, [(1, "a"), (None, "y")])
    assert "Partial" in physical_plan(deduplicated_df)
