"""Tests for feature selection against WoE values from SQL and correlations from pandas."""

import pandas as pd
import pytest

from riskloom.features.selection import select_features
from riskloom.plans.risk_factors import select_risk_features
from riskloom.plans.risk_factors_sql import CUSTOMER_WEIGHTS, INFORMATION_VALUE
from tests.support import assert_same_rows, sql_rows


@pytest.fixture
def examples(spark):
    return spark.range(400).selectExpr(
        "id",
        "id % 2 AS a",
        "1 - id % 2 AS mirror",
        "id DIV 2 % 2 AS b",
        "'x' AS constant",
        "int(id DIV 4 % 10 < 1 + 5 * (id % 2) + 2 * (id DIV 2 % 2)) AS bad",
    )


def test_collinear_feature_is_redundant_and_constant_feature_is_weak(examples):
    report_df, selected_df = select_features(
        examples, ["mirror", "a"], ["constant", "b"], "bad"
    )
    expected = [
        ("a", 1, "kept", None, None),
        ("mirror", 2, "redundant", "a", 1.0),
        ("b", 3, "kept", "a", 0.0),
        ("constant", 4, "weak", None, None),
    ]
    assert_same_rows(report_df.drop("iv"), expected)
    assert selected_df.columns == ["id", "a_woe", "b_woe", "bad"]


def test_thresholds_are_inclusive_and_constant_woe_has_zero_correlation(examples):
    report_df, _ = select_features(examples, ["mirror", "a"], ["constant"], "bad", 0, 1)
    assert report_df.where("verdict = 'kept'").count() == 3
    assert report_df.where("place = 3").first() == ("constant", 3, 0, "kept", "a", 0)


def test_report_is_empty_for_single_class_input(examples):
    assert select_features(
        examples.where("bad = 1"), ["a"], ["b"], "bad"
    ).report.isEmpty()


def test_selection_matches_reference_iv_and_woe_correlations(spark, data_dir, output):
    report = (
        select_risk_features(spark, data_dir, output.root).orderBy("place").collect()
    )
    stored_pdf = output.read("training_table").toPandas().set_index("customer_id")
    if stored_pdf.is_high_risk.nunique() < 2:
        assert not report
        return
    ivs = {feature: iv for feature, _, iv in sql_rows(INFORMATION_VALUE, data_dir)}
    assert [row.feature for row in report] == sorted(
        ivs, key=lambda f: (-round(ivs[f], 9), f)
    )
    long_pdf = pd.DataFrame(
        sql_rows(CUSTOMER_WEIGHTS, data_dir), columns=["id", "feature", "woe"]
    )
    woe_pdf = long_pdf.pivot(index="id", columns="feature", values="woe")
    corr_matrix, selected = woe_pdf.corr().abs().fillna(0), []
    for row in report:
        assert row.iv == pytest.approx(ivs[row.feature])
        if row.iv < 0.02 or not selected:
            assert row[3:] == ("weak" if row.iv < 0.02 else "kept", None, None)
        else:
            corrs = corr_matrix.loc[selected, row.feature]
            verdict = "redundant" if corrs.max() > 0.7 else "kept"
            assert row[3:] == (
                verdict,
                corrs.round(9).idxmax(),
                pytest.approx(corrs.max()),
            )
        selected += [row.feature] * (row.verdict == "kept")
    assert set(stored_pdf.columns) == {
        "is_high_risk",
        *(f"{name}_woe" for name in selected),
    }
    for name in selected:
        assert stored_pdf[f"{name}_woe"].to_dict() == pytest.approx(
            woe_pdf[name].to_dict()
        )
