"""Tests for statistical significance, scorecard coefficients and feature importance."""

import numpy as np
import pytest

from riskloom.functions.distributions import chi_square_tail, student_two_tails
from riskloom.plans import risk_factors
from riskloom.plans.evidence_sql import WOE_PREPROCESSOR
from riskloom.plans.risk_factors_sql import CHI_SQUARE_STATISTICS, WELCH_STATISTICS
from riskloom.schema import PROFILE_CATEGORICAL_FEATURES, PROFILE_NUMERIC_FEATURES
from tests.support import assert_matches_sql, run_sql


def test_chi_square(spark, data_dir):
    df = risk_factors.risk_driver_chi_square(spark, data_dir)
    assert_matches_sql(df.drop("p_value"), CHI_SQUARE_STATISTICS, data_dir)
    assert all(
        row.p_value == chi_square_tail(row.chi_square, row.dof) for row in df.collect()
    )


def test_welch(spark, data_dir):
    df = risk_factors.risk_driver_welch(spark, data_dir)
    assert_matches_sql(df.drop("p_value"), WELCH_STATISTICS, data_dir)
    for row in df.collect():
        assert row.p_value == (row.dof and student_two_tails(row.t_stat, row.dof))


def test_coefficients_match_newtons_method_optimum(spark, data_dir):
    coefficients_df = risk_factors.risk_driver_coefficients(spark, data_dir)
    actual = {row.feature: row for row in coefficients_df.collect()}
    columns, rows = run_sql(
        f"FROM ({WOE_PREPROCESSOR}) WHERE is_high_risk IN (0, 1)", data_dir
    )
    y = np.array([row[-1] for row in rows])
    if len(set(y)) < 2:
        assert not actual
        return
    x = np.array([[*(value or 0 for value in row[:-2]), 1] for row in rows])
    ridge = np.diag([0.01] * 17 + [0])
    beta = np.zeros(18)
    for _ in range(30):
        p = 1 / (1 + np.exp(-x @ beta))
        hessian = (x.T * p * (1 - p)) @ x / len(y) + ridge
        beta -= np.linalg.solve(hessian, x.T @ (p - y) / len(y) + ridge @ beta)
    objective = (
        np.mean(np.logaddexp(0, x @ beta) - y * (x @ beta)) + beta @ ridge @ beta / 2
    )

    names = [name for name, _ in columns[:-2]] + ["intercept"]
    assert [actual[name].coefficient for name in names] == pytest.approx(beta, abs=2e-4)
    assert actual["intercept"][2:] == pytest.approx((len(y), objective), abs=1e-9)


def test_importance_covers_all_features_and_ranks_recency_first(spark, tables):
    rows = (
        risk_factors.risk_driver_importance(spark, tables("sf0.01"))
        .orderBy("place")
        .collect()
    )
    for name in ("random_forest", "gradient_boosting"):
        importances = {
            row.feature: row.importance for row in rows if row.model_name == name
        }
        assert set(importances) == {
            *PROFILE_NUMERIC_FEATURES,
            *PROFILE_CATEGORICAL_FEATURES,
        }
        assert sum(importances.values()) == pytest.approx(1)
        assert list(importances.values()) == sorted(importances.values(), reverse=True)
        assert next(iter(importances)) == "recency"
