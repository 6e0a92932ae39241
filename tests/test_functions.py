"""Tests for column expressions and numeric helpers."""

import itertools
import math
import statistics
from datetime import datetime

import numpy as np
import pytest
from hypothesis import example, given
from hypothesis import settings as hypothesis_settings
from hypothesis import strategies as st
from pyspark.errors import PySparkException
from pyspark.sql.functions import col

from riskloom.functions.columns import (
    infer_column_roles,
    nan_to_null,
    standardize_names,
)
from riskloom.functions.csv_text import split_fields
from riskloom.functions.distributions import chi_square_tail, student_two_tails
from riskloom.functions.moments import stddev_from_sums
from riskloom.functions.temporal import hour_start, whole_days_between
from riskloom.operators.time_features import add_date_parts, payment_time_features
from riskloom.sources.tables import create_local_table


def _reference_split_line(line: str) -> list[str] | None:
    fields, field, state = [], "", "start"
    for char in line + ",":
        if state == "quoted":
            field, state = (field, "closed") if char == '"' else (field + char, state)
        elif char == ",":
            fields = [*fields, field]
            field = ""
            state = "start"
        elif char == '"' and state != "bare":
            field = field + '"' * (state == "closed")
            state = "quoted"
        elif char == '"' or state == "closed":
            return None
        else:
            field, state = field + char, "bare"
    return fields if state == "start" else None


def test_split_fields_matches_reference_parser_on_all_short_lines(spark):
    lines = [
        "".join(chars) for n in range(9) for chars in itertools.product('",a', repeat=n)
    ]
    df = create_local_table(spark, zip(lines), "line string")
    actual = dict(df.select("line", split_fields(col("line"))).collect())
    assert actual == {line: _reference_split_line(line) for line in lines}


def test_whole_days_between_counts_24_hour_periods(spark):
    rows = [
        (datetime(2024, 1, 1, 23), datetime(2024, 1, 3, 1)),
        (datetime(2024, 3, 9, 2, 45), datetime(2024, 3, 10, 2, 30)),
    ]
    df = create_local_table(spark, rows, "a timestamp_ntz, b timestamp_ntz")
    actual = df.select(
        whole_days_between(col("a"), col("b")), hour_start("b")
    ).collect()
    assert actual == [(1, datetime(2024, 1, 3, 1)), (0, datetime(2024, 3, 10, 2))]


def test_add_date_parts_parses_strings_and_preserves_local_time(spark):
    df = create_local_table(
        spark, [("2024-01-07T02:00:00+03:00",), (None,)], "`paid.at` string"
    )
    actual = add_date_parts(df, "paid.at", "t", ["hour", "weekday", "day"]).collect()
    assert actual == [(datetime(2024, 1, 7, 2), 2, 6, 7), (None, None, None, None)]


def test_strict_parsing_error_includes_malformed_value(spark):
    df = create_local_table(spark, [("2024-02-30",)], "at string")
    with pytest.raises(PySparkException, match="Malformed time in at: 2024-02-30"):
        add_date_parts(df, "at").collect()


def test_time_features_accept_input_without_amount_or_time(spark):
    assert payment_time_features(
        create_local_table(spark, [], "id int, amount double")
    ).columns == ["id"]
    timestamp_df = create_local_table(spark, [], "transaction_start_time timestamp_ntz")
    assert len(payment_time_features(timestamp_df).columns) == 6


@pytest.mark.parametrize(
    "values",
    [[10**15, 10**15 + 1, 10**15 + 3], [-7, -7, -7], [-5, 2, -9], [10**18 - 1, 0]],
)
def test_stddev_from_sums_preserves_precision(spark, values):
    sums = f"{len(values)}L n, {sum(values)}L s, CAST({sum(x * x for x in values)} AS DEC(38)) q"
    actual = (
        spark.sql(f"SELECT {sums}").select(stddev_from_sums("n", "s", "q")).first()[0]
    )
    assert actual == pytest.approx(statistics.stdev(values), rel=1e-14, abs=0)


def test_nan_to_null_converts_all_floating_point_columns(spark):
    df = create_local_table(
        spark, [(math.nan, math.nan, "NaN")], "`a.b` double, b float, c string"
    )
    assert nan_to_null(df).first() == (None, None, "NaN")
    assert nan_to_null(df).dtypes == df.dtypes


def test_column_roles_are_inferred_from_types_unless_overridden(spark):
    df = create_local_table(
        spark, [], "id string, y int, x float, code int, kind string, day date"
    )
    roles = ["key", "target", "numeric", "categorical", "categorical", "passthrough"]
    assert infer_column_roles(df, "id", "y", ["code"]) == dict(zip(df.columns, roles))


def test_standardizes_source_column_names(spark):
    df = create_local_table(
        spark, [], "TransactionStartTime string, Value int, customer_id string"
    )
    assert standardize_names(df).columns == [
        "transaction_start_time",
        "abs_value",
        "customer_id",
    ]


def _integrate_density(density, upper: float) -> float:
    nodes, weights = np.polynomial.legendre.leggauss(200)
    return float(weights @ density((nodes + 1) * upper / 2)) * upper / 2


@hypothesis_settings(deadline=None, database=None, derandomize=True)
@given(st.floats(0.001, 150), st.integers(1, 80))
def test_chi_square_tail_matches_integrated_density(statistic, dof):
    scale = 2 ** (1 - dof / 2) / math.gamma(dof / 2)
    cdf = _integrate_density(
        lambda x: scale * x ** (dof - 1) * np.exp(-x * x / 2), math.sqrt(statistic)
    )
    assert chi_square_tail(statistic, dof) == pytest.approx(1 - cdf, abs=1e-9)


@hypothesis_settings(deadline=None, database=None, derandomize=True)
@given(st.floats(-15, 15), st.floats(1, 1e5))
@example(1e-4, 47331.0)
def test_student_tails_match_integrated_density(statistic, dof):
    scale = math.exp(math.lgamma((dof + 1) / 2) - math.lgamma(dof / 2)) / math.sqrt(
        dof * math.pi
    )
    integral = _integrate_density(
        lambda t: scale * (1 + t * t / dof) ** (-(dof + 1) / 2), abs(statistic)
    )
    assert student_two_tails(statistic, dof) == pytest.approx(
        1 - 2 * integral, abs=1e-8
    )


def test_tails_are_continuous_at_normal_approximation_threshold():
    dof = 10**7
    assert student_two_tails(1.5, dof - 1) == pytest.approx(
        student_two_tails(1.5, dof), abs=1e-7
    )
    exact = chi_square_tail(dof + 3999, dof - 1)
    approximate = chi_square_tail(dof + 4000, dof)
    assert exact == pytest.approx(approximate, abs=1e-7)
