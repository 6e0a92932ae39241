"""Tests for isotonic calibration against a closed-form reference implementation."""

import random
from collections import defaultdict

import numpy as np
import pytest

from riskloom.models.calibration import calibrate, fit_calibration
from riskloom.plans.evaluation import calibrate_scores
from riskloom.sources.tables import create_local_table
from tests.support import assert_same_rows, settings, sql_rows

PREDICTION_SCHEMA = "run_id long, score double, outcome long"

VALID_PREDICTIONS = """
SELECT DISTINCT prediction_id, run_id, score, outcome,
       if(scored_at < TIMESTAMP '2024-07-01', 'train', 'test')
FROM prediction_log WHERE NOT isnan(score) AND score BETWEEN 0 AND 1"""


def reference_isotonic_regression(rows):
    """Fit isotonic regression per run with the max-min formula and return a predict function."""
    outcomes = defaultdict(lambda: defaultdict(list))
    knots = {}
    for run, score, outcome in rows:
        outcomes[run][score].append(outcome)
    for run, by_score in outcomes.items():
        scores = sorted(by_score)
        n, positives = (
            np.cumsum([0, *(f(by_score[s]) for s in scores)]) for f in (len, sum)
        )
        fitted = np.zeros(len(scores))
        for start in range(len(scores)):
            means = (positives[start + 1 :] - positives[start]) / (
                n[start + 1 :] - n[start]
            )
            fitted[start:] = np.maximum(
                fitted[start:], np.minimum.accumulate(means[::-1])[::-1]
            )
        knots[run] = scores, fitted
    return lambda run, score: (
        float(np.interp(score, *knots[run])) if run in knots else None
    )


def test_calibration_matches_expected_steps_and_scores(spark):
    rows = [
        (1, 0.2, 0),
        (1, 0.4, 1),
        (1, 0.6, 0),
        (1, 0.8, 1),
        (1, 0.9, None),
        (2, 0.5, 7),
    ]
    steps_df = fit_calibration(create_local_table(spark, rows, PREDICTION_SCHEMA))
    assert_same_rows(
        steps_df,
        [(1, 0.2, 0.2, 1, 0, 0.0), (1, 0.4, 0.6, 2, 1, 0.5), (1, 0.8, 0.8, 1, 1, 1.0)],
    )
    expected = [
        (1, 0.0, 0.0),
        (1, 0.3, 0.25),
        (1, 0.5, 0.5),
        (1, 0.75, 0.875),
        (1, 1.0, 1.0),
    ]
    expected += [(1, 1.001, None), (1, -1.0, None), (1, None, None), (2, 0.5, None)]
    test_df = create_local_table(
        spark, [row[:2] for row in expected], "run_id long, score double"
    )
    assert_same_rows(calibrate(test_df, steps_df), expected)


@pytest.mark.parametrize("batch_size", ["1", "50"])
def test_pooling_across_partitions_and_batches_matches_reference(spark, batch_size):
    rng = random.Random(1)
    prob_fns = {
        1: lambda s: s,
        2: lambda s: 1 - s,
        3: lambda s: s * (s < 0.7),
        4: lambda s: 0,
    }
    rows = [
        (run, score, int(rng.random() < prob_fn(score)))
        for run, prob_fn in prob_fns.items()
        for score in (round(rng.random(), 3) for _ in range(600))
    ]
    df = create_local_table(spark, rows, PREDICTION_SCHEMA)
    predict = reference_isotonic_regression(rows)
    spark_conf = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.shuffle.partitions": "11",
        "spark.sql.execution.arrow.maxRecordsPerBatch": batch_size,
    }
    with settings(spark, spark_conf):
        calibrated_df = calibrate(df, fit_calibration(df))
        assert_same_rows(calibrated_df, [(*row, predict(*row[:2])) for row in rows])


def test_job_fits_on_training_split_and_saves_reusable_calibration(
    spark, data_dir, output
):
    rows = sql_rows(VALID_PREDICTIONS, data_dir)
    predict = reference_isotonic_regression(
        row[1:4] for row in rows if row[4] == "train" and row[3] in (0, 1)
    )
    expected = [(*row, predict(*row[1:3])) for row in rows]
    assert_same_rows(calibrate_scores(spark, data_dir, output.root), expected)
    calibration_df = output.read("calibration")
    assert_same_rows(
        calibrate_scores(spark, data_dir, calibration=calibration_df), expected
    )
