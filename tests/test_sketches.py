"""Tests that sketch estimates match exact results within their error bounds."""

import math
from collections import defaultdict

import numpy as np
import pytest

from riskloom.operators import sketches
from riskloom.operators.evaluation import approx_roc_auc, roc_auc
from riskloom.plans import evaluation, evidence, exploration
from riskloom.plans.evaluation_sql import USABLE_PREDICTIONS, roc_auc_sql
from riskloom.plans.exploration_sql import VALUE_COUNTS
from riskloom.plans.shared_sql import NUMERIC_FIELDS, PAYMENTS_SQL, TEXT_FIELDS
from tests.support import sql_rows


def is_near_count(estimate: int, exact: int) -> bool:
    return abs(estimate - exact) <= max(0.05 * exact, 2)


def is_near_quantile(estimate: float, quantile: float, values: np.ndarray) -> bool:
    tolerance = 0.001 * len(values) + 1
    n_below = np.sum(values < estimate)
    n_up_to = np.sum(values <= estimate)
    return (
        n_below < n_up_to
        and n_below - tolerance <= quantile * len(values) <= n_up_to + tolerance
    )


def exact_counts(data_dir: str) -> dict[str, dict[str, int]]:
    counts = {name: {} for name in TEXT_FIELDS}
    for name, value, n_rows, _ in sql_rows(VALUE_COUNTS, data_dir):
        counts[name][value] = n_rows
    return counts


def test_approx_quantiles(spark, data_dir):
    actual = defaultdict(list)
    for row in sorted(exploration.approx_quantiles(spark, data_dir).collect()):
        actual[row.field_name].append(row)
    for name in NUMERIC_FIELDS:
        values = np.ravel(
            sql_rows(
                f"SELECT {name} FROM {PAYMENTS_SQL} WHERE {name} NOTNULL", data_dir
            )
        )
        assert [row.pct for row in actual[name]] == [1, 5, 25, 50, 75, 95, 99] * bool(
            len(values)
        )
        for row in actual[name]:
            assert row.n_values == len(values)
            assert is_near_quantile(row.estimate, row.pct / 100, values)


def test_approx_distinct_counts(spark, data_dir):
    counts = exact_counts(data_dir)
    actual_df = exploration.approx_distinct_counts(spark, data_dir)
    assert actual_df.count() == len(counts)
    for name, n_present, estimate in actual_df.collect():
        assert n_present == sum(counts[name].values())
        assert is_near_count(estimate, len(counts[name]))


def test_approx_frequent_values(spark, data_dir):
    rows = exploration.approx_frequent_values(spark, data_dir).collect()
    for name, counts in exact_counts(data_dir).items():
        n = sum(counts.values())
        actual = {
            row.field_value: row.count_estimate
            for row in rows
            if row.field_name == name
        }
        assert {value for value in counts if counts[value] > 0.005 * n} <= set(actual)
        for value, estimate in actual.items():
            assert counts[value] >= 0.004 * n
            assert abs(estimate - counts[value]) <= 0.001 * n


def test_approx_frequent_values_when_cardinality_exceeds_sketch_capacity(spark):
    expr = "CASE WHEN id % 190 = 0 THEN 'in' WHEN id % 260 = 1 THEN 'out' ELSE string(id) END v"
    (actual,) = sketches.approx_frequent_values(
        spark.range(400_000).selectExpr(expr)
    ).collect()
    assert actual.field_value == "in"
    assert actual.count_estimate == pytest.approx(400_000 / 190, abs=400)


def test_approx_active_customers(spark, data_dir):
    expected = sql_rows(
        """WITH paid AS (SELECT transaction_start_time::DATE AS day, customer_id, count(*) AS n
                         FROM payments WHERE customer_id NOTNULL AND day NOTNULL GROUP BY ALL)
           SELECT d.day, sum(n) FILTER (p.day = d.day), count(*) FILTER (p.day = d.day),
                  count(DISTINCT customer_id) FILTER (p.day > d.day - 30),
                  count(DISTINCT customer_id)
           FROM (SELECT DISTINCT day FROM paid) d JOIN paid p ON p.day BETWEEN d.day - 89 AND d.day
           GROUP BY 1 ORDER BY 1""",
        data_dir,
    )
    actual = sorted(exploration.approx_active_customers(spark, data_dir).collect())
    for actual_row, expected_row in zip(actual, expected, strict=True):
        assert actual_row[:2] == expected_row[:2]
        assert all(map(is_near_count, actual_row[2:], expected_row[2:]))


@pytest.mark.parametrize("name", ["amount", "abs_value"])
def test_approx_woe_by_decile(spark, data_dir, name):
    rows = evidence.approx_quantile_woe(spark, data_dir).collect()
    bins = sorted(row for row in rows if row.feature == name)
    from_sql = f"FROM {PAYMENTS_SQL} WHERE {name} NOTNULL AND fraud_result IN (0, 1)"
    x, y = np.reshape(
        sql_rows(f"SELECT {name}, fraud_result {from_sql}", data_dir), (-1, 2)
    ).T
    assert sum(row.goods + row.bads for row in bins) == len(x)
    edges = [None, *[row.upper_cut for row in bins]]
    for bin_index, row in enumerate(bins):
        assert (row.bin_no, row.lower_cut) == (bin_index, edges[bin_index])
        bin_mask = np.searchsorted(edges[1:-1], x) == bin_index
        assert (row.goods + row.bads, row.bads) == (bin_mask.sum(), y[bin_mask].sum())
        assert (row.all_goods + row.all_bads, row.all_bads) == (len(x), y.sum())
        odds = (
            (row.goods + 0.5)
            / (row.all_goods + 0.5)
            / (row.bads + 0.5)
            * (row.all_bads + 0.5)
        )
        assert bin_mask.any() and row.woe == pytest.approx(math.log(odds))
    for decile in range(1, 10) if bins else ():
        assert any(
            is_near_quantile(edge, decile / 10, x) for edge in [*edges[1:-1], x.max()]
        )


def test_approx_roc_auc_by_quarter(spark, data_dir):
    query = f"(SELECT *, date_trunc('quarter', scored_at)::DATE AS start FROM {USABLE_PREDICTIONS})"
    expected = sorted(sql_rows(roc_auc_sql(query, "run_id, start"), data_dir))
    actual = sorted(evaluation.approx_roc_auc(spark, data_dir).collect())
    for actual_row, expected_row in zip(actual, expected, strict=True):
        assert actual_row[:4] == expected_row[:4]
        assert actual_row[4] == pytest.approx(expected_row[4], abs=0.003)


@pytest.mark.parametrize(
    "score", ["0.5 + x * 1e-9", "round(x / 2, 1)", "pow(x / 2, 40)"]
)
def test_approx_roc_auc_with_concentrated_and_tied_scores(spark, score):
    df = spark.range(60_000).selectExpr(
        "1 AS run_id",
        "int(id % 9 = 0) AS outcome",
        "rand(1) + int(id % 9 = 0) * 0.3 AS x",
    )
    df = df.selectExpr("*", f"{score} AS score")
    exact_auc = roc_auc(df).first().roc_auc
    assert approx_roc_auc(df).first().auc_estimate == pytest.approx(
        exact_auc, abs=0.003
    )
