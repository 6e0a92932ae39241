"""Tests that scorecard scores are reproducible from the points table and predict risk."""

import math
from itertools import pairwise

import pytest

from riskloom.plans import scorecard
from riskloom.schema import PROFILE_CATEGORICAL_FEATURES, PROFILE_NUMERIC_FEATURES
from riskloom.sources.tables import read_table
from tests.support import reference_roc_auc


def reference_points(bins: list, value) -> float:
    ranges = sorted(row for row in bins if row.hi is not None)
    if value is None:
        matches = [row for row in bins if row.hi is None and row.category is None]
    elif len(ranges) <= 5 and all(row.lo == row.hi for row in ranges):
        matches = [row for row in bins if value in (row.hi, row.category)]
    else:
        matches = [row for row in ranges if value <= row.hi] or ranges[-1:]
    return matches[0].points if matches else 0.0


def test_scores_and_reason_codes_match_points_table(spark, tables, output):
    folder = tables("awkward")
    table = scorecard.credit_scorecard(spark, folder, output.root).collect()
    scored_df = scorecard.score_reason_codes(
        spark, folder, model_path=output.current("scorecard")
    )
    requests = {
        row[0]: row for row in read_table(spark, folder, "score_requests").collect()
    }
    assert sorted(row.request_id for row in scored_df.collect()) == list(range(3, 31))
    for request_id, _, score, probability, *reasons in scored_df.collect():
        request = requests[request_id]
        points = {
            name: reference_points(
                [row for row in table if row.feature == name], request[name]
            )
            for name in (*PROFILE_NUMERIC_FEATURES, *PROFILE_CATEGORICAL_FEATURES)
        }
        assert score == pytest.approx(table[0].base_points + sum(points.values()))
        assert score == pytest.approx(
            600 + 20 * math.log2((1 - probability) / probability / 10)
        )
        adverse_features = sorted(
            (name for name in points if points[name] < 0), key=points.get
        )
        assert reasons == [*adverse_features, None, None, None][:3]


def test_points_are_monotonic_in_risk_and_reason_codes_exclude_low_risk_bins(
    spark, tables, output
):
    table = scorecard.credit_scorecard(spark, tables("sf0.1"), output.root).collect()
    bins_by_feature = {
        name: [row for row in table if row.feature == name] for name, *_ in table
    }
    for bins in bins_by_feature.values():
        overall_odds = sum(row.bads for row in bins) / sum(row.goods for row in bins)
        by_odds = sorted(
            (row.bads / row.goods, -row.points) for row in bins if row.goods * row.bads
        )
        assert all(
            safer[1] <= riskier[1] + 1e-9 for safer, riskier in pairwise(by_odds)
        )
        assert all(
            row.points >= 0 for row in bins if row.bads < overall_odds * row.goods
        )

    model_path = output.current("scorecard")
    scored_df = scorecard.score_reason_codes(
        spark, tables("sf0.01"), model_path=model_path
    )
    requests_df = read_table(spark, tables("sf0.01"), "score_requests")
    for row in scored_df.join(requests_df, "request_id").collect():
        for reason in filter(None, (row.reason_1, row.reason_2, row.reason_3)):
            assert reference_points(bins_by_feature[reason], row[reason]) < 0


def test_scores_meet_auc_threshold_on_new_customers(spark, tables):
    scored_df = scorecard.score_reason_codes(spark, tables("sf0.01"))
    eval_df = scored_df.join(
        read_table(spark, tables("sf0.01"), "risk_labels"), "customer_id"
    )
    assert (
        reference_roc_auc(eval_df.selectExpr("-credit_score", "is_high_risk").collect())
        >= 0.8
    )
