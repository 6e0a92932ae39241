"""Test reports against small examples with hand-calculated expected results."""

import math

import pytest

from riskloom.operators import evaluation, evidence, exports, portfolio, rfm
from riskloom.sources.tables import create_local_table
from tests.support import assert_same_rows

PREDICTION_SCHEMA = "run_id long, score double, outcome long"


@pytest.fixture
def cases(spark):
    rows = [(1, 0.9, 1), (1, 0.5, 1), (1, 0.5, 0), (1, 0.29, 0), (1, 0.1, 0)]
    return create_local_table(spark, rows, PREDICTION_SCHEMA)


def test_score_equal_to_cutoff_is_declined(cases):
    metrics_by_cutoff = {
        row.cutoff_percent: row[2:]
        for row in evaluation.approval_cutoffs(cases).collect()
    }
    assert sorted(metrics_by_cutoff) == list(range(1, 101))
    assert metrics_by_cutoff[10] == (0, 0, 0, None, 1)
    assert metrics_by_cutoff[29] == (1, 0, 0.2, 0, 1)
    assert metrics_by_cutoff[50] == (2, 0, 0.4, 0, 1)
    assert metrics_by_cutoff[51] == (4, 1, 0.8, 0.25, 0.5)
    assert metrics_by_cutoff[100] == (5, 2, 1, 0.4, 0)


def test_tied_scores_share_a_band(cases):
    assert_same_rows(
        evaluation.score_bands(cases).drop("run_id"),
        [
            (1, 1, 1, 0.9, 0.9, 0.9, 1.0, 0.5),
            (3, 2, 1, 0.5, 0.5, 0.5, 0.5, 1.0),
            (7, 1, 0, 0.29, 0.29, 0.29, 0.0, 1.0),
            (9, 1, 0, 0.1, 0.1, 0.1, 0.0, 1.0),
        ],
    )


def test_leaderboard_ranks_only_finished_runs_with_both_classes(spark, cases):
    runs_df = create_local_table(
        spark,
        [
            (1, "e", "a", "finished", [("depth", "3"), ("seed", None), ("trees", "9")]),
            (2, "e", "b", "failed", None),
            (3, "e", "c", "finished", []),
            (4, "e", "d", "finished", None),
        ],
        "run_id long, experiment string, model_name string, run_status string, "
        "params array<struct<param string, setting string>>",
    )
    other_predictions_df = create_local_table(
        spark, [(2, 0.9, 1), (2, 0.1, 0), (3, 0.4, 1), (3, 0.4, 0)], PREDICTION_SCHEMA
    )
    leaderboard_df = evaluation.leaderboard(runs_df, cases.union(other_predictions_df))
    assert_same_rows(
        leaderboard_df.drop("experiment", "model_name", "run_status"),
        [
            (1, "depth=3,trees=9", 5, 5.5 / 6, 1, True),
            (2, "", 2, 1.0, None, False),
            (3, "", 2, 0.5, 2, False),
            (4, "", 0, None, None, False),
        ],
    )


def test_stability_index_with_numeric_shift_and_new_category(spark):
    baseline_df = create_local_table(
        spark, [(1, "a"), (1, "a"), (9, "a")], "x long, c string"
    )
    current_df = create_local_table(
        spark, [(1, "a"), (5, "a"), (20, "b")], "x long, c string"
    )
    # The only bin edge for x is 1, giving baseline counts (2, 1) and current counts (1, 2).
    assert_same_rows(
        evidence.stability_index(baseline_df, current_df, ["x"], ["c"]),
        [
            ("x", 2, 2 * math.log(2.5 / 1.5) / 3.5),
            ("c", 2, (math.log(3.5 / 2.5) + math.log(1.5 / 0.5)) / 3.5),
        ],
    )


def test_tied_rfm_values_get_equal_scores(spark):
    rows = [
        ("a", 1, 9, 50),
        ("b", 1, 2, 40),
        ("c", 30, 2, 30),
        ("d", 90, 2, 20),
        ("e", 200, 1, 10),
    ]
    schema = "customer_id string, recency long, frequency long, monetary long"
    scores_df = rfm.rfm_scores(create_local_table(spark, rows, schema))
    assert_same_rows(
        scores_df.select("customer_id", "r_score", "f_score", "m_score"),
        [
            ("a", 4, 5, 5),
            ("b", 4, 2, 4),
            ("c", 3, 2, 3),
            ("d", 2, 2, 2),
            ("e", 1, 1, 1),
        ],
    )


def test_total_customer_spend_is_attributed_to_most_frequent_segment(spark):
    payments_df = create_local_table(
        spark,
        [
            *[
                ("a", "food", "web", 10),
                ("a", "food", "web", 20),
                ("a", "tv", "till", 5),
            ],
            *[("b", "food", "till", 100), ("c", None, "web", None)],
        ],
        "customer_id string, product_category string, channel_id string, abs_value long",
    )
    labels_df = create_local_table(
        spark, [("a", 1), ("b", 0)], "customer_id string, is_high_risk long"
    )
    assert_same_rows(
        portfolio.risk_by_segment(payments_df, labels_df),
        [
            ("both", "food", "web", 1, 1, 1, 1.0, 35, 35),
            ("both", "food", "till", 1, 1, 0, 0.0, 100, 0),
            ("both", "MISSING", "web", 1, 0, 0, None, 0, 0),
            ("category", "food", "ALL", 2, 2, 1, 0.5, 135, 35),
            ("category", "MISSING", "ALL", 1, 0, 0, None, 0, 0),
            ("channel", "ALL", "web", 2, 1, 1, 1.0, 35, 35),
            ("channel", "ALL", "till", 1, 1, 0, 0.0, 100, 0),
            ("total", "ALL", "ALL", 3, 2, 1, 0.5, 135, 35),
        ],
    )


def test_type_inference_ignores_header_and_lines_with_wrong_field_count(spark):
    lines = [
        "",
        "n,x,note,none",
        "1,2,7,NA",
        '-3,2.5,"a,b",',
        "x,cut off",
        "NULL,1, 1,N/A",
    ]
    rows = [(1, *line) for line in enumerate(lines, 1)]
    lines_df = create_local_table(
        spark, rows, "file_id long, line_no long, raw_line string"
    )
    assert_same_rows(
        exports.infer_field_types(lines_df).drop("file_id"),
        [
            (1, "n", 2, 1, "integer"),
            (2, "x", 3, 0, "decimal"),
            (3, "note", 3, 0, "text"),
            (4, "none", 0, 3, "empty"),
        ],
    )
