"""Tests for classifier test-set performance, data leakage, model persistence and the run log."""

import math
from pathlib import Path

import numpy as np
import pytest
from pyspark.ml import PipelineModel

from riskloom.functions.columns import SchemaError
from riskloom.models.classifiers import (
    CLASSIFIERS,
    Problem,
    score,
    train,
    get_vectorizer,
)
from riskloom.models.serving import score_requests
from riskloom.operators.evaluation import classification_metrics, roc_auc
from riskloom.operators.splitting import split_by_key
from riskloom.plans import training
from riskloom.plans.preprocessing_sql import LABELLED_PROFILES
from riskloom.sources.tables import read_table, create_local_table
from tests.support import reference_roc_auc, assert_same_rows, sql_rows


@pytest.fixture(scope="module")
def folder(tables):
    return tables("sf0.01")


def copy_with_replaced_table(
    source: str, target: Path, table_name: str, replacement_df
) -> str:
    """Symlink the tables in ``source`` into ``target``, replacing one with ``replacement_df``."""
    replacement_df.write.parquet(str(target / f"{table_name}.parquet"))
    for table_path in Path(source).glob("*.parquet"):
        if table_path.stem != table_name:
            (target / table_path.name).symlink_to(table_path)
    return str(target)


def test_metrics_match_worked_example(spark):
    rows = [
        (1, 0.9, 1),
        (1, 0.8, 0),
        (1, 0.6, 1),
        (1, 0.6, 0),
        (1, 0.3, 1),
        (1, 0.1, 0),
    ]
    df = create_local_table(spark, rows, "run_id int, score double, outcome int")
    assert roc_auc(df).first().roc_auc == pytest.approx(11 / 18)
    assert classification_metrics(df).first()[-4:] == pytest.approx(
        (1 / 2, 1 / 2, 2 / 3, 4 / 7)
    )


def test_split_is_deterministic_and_holds_out_20_percent_per_class(
    spark, data_dir, output
):
    split_df = training.train_test_split(spark, data_dir, output.root)
    labelled_rows = sql_rows("FROM risk_labels WHERE is_high_risk IN (0, 1)", data_dir)
    assert_same_rows(split_df.drop("data_split"), labelled_rows)
    test_df = output.read("test")
    for label in (0, 1):
        n = sum(row[1] == label for row in labelled_rows)
        n_test = test_df.where(f"is_high_risk = {label}").count()
        assert abs(n_test - 0.2 * n) <= 2 * math.sqrt(n) + 1
    resplit_df = split_by_key(test_df.select("customer_id").repartition(3))
    assert resplit_df.where("data_split = 'train'").isEmpty()


def test_high_cardinality_feature_keeps_all_categories(spark):
    df = spark.range(12_000).selectExpr(
        "id",
        "string(id % 1000) provider",
        "double(id % 7) noise",
        "pmod(hash(id % 1000), 2) bad",
    )
    problem = Problem("bad", numeric=["noise"], categorical=["provider"], keys=["id"])
    (model,) = train(df.where("id < 10000"), ["logistic_regression"], problem).values()
    assert get_vectorizer(model).sources() == ["noise"] + ["provider"] * 1000
    assert len(model.transform(df).first().features.indices) <= 2
    held_out_df = score(model, df.where("id >= 10000")).select("probability", "bad")
    assert reference_roc_auc(held_out_df.collect()) > 0.99


@pytest.mark.parametrize("name", CLASSIFIERS)
def test_classifier_auc_persistence_and_no_label_leakage(
    spark, folder, output, tmp_path, name
):
    job = getattr(training, name)
    rows = job(spark, folder, output.root).collect()
    expected = sql_rows(
        f"SELECT customer_id, is_high_risk FROM ({LABELLED_PROFILES})", folder
    )
    assert_same_rows([row[:2] for row in rows], expected)
    assert all(0 <= p <= 1 and predicted == (p >= 0.5) for *_, p, predicted in rows)
    held_out = [
        (row.probability, row.is_high_risk) for row in rows if row.data_split == "test"
    ]
    assert reference_roc_auc(held_out) >= 0.8

    probabilities = [(row.customer_id, row.probability) for row in rows]
    loaded_model = PipelineModel.load(output.current(name))
    rescored_df = score(loaded_model, training.labelled_profiles(spark, folder))
    assert_same_rows(rescored_df.select("customer_id", "probability"), probabilities)

    flipped_df = split_by_key(read_table(spark, folder, "risk_labels")).selectExpr(
        "customer_id",
        "if(data_split = 'test', 1 - is_high_risk, is_high_risk) AS is_high_risk",
    )
    new_dir = copy_with_replaced_table(
        folder, tmp_path / "in", "risk_labels", flipped_df.repartition(5)
    )
    assert_same_rows(
        job(spark, new_dir).select("customer_id", "probability"), probabilities
    )


def test_comparison_metrics_match_stored_predictions(spark, folder, output):
    rows = training.train_and_compare_models(spark, folder, output.root).collect()
    preds = output.read(
        f"run-{output.read_log('runs').first().run_id}/test_predictions"
    ).collect()
    assert sorted(row.model_name for row in rows) == sorted(CLASSIFIERS)
    for row in rows:
        scored = [
            (pred.score, pred.outcome)
            for pred in preds
            if pred.model_name == row.model_name
        ]
        assert row.n_test == len(scored) and 0.15 <= row.n_test / row.n_examples <= 0.25
        assert row.tp == sum(p >= 0.5 and label for p, label in scored)
        assert row.accuracy == pytest.approx(
            np.mean([(p >= 0.5) == label for p, label in scored])
        )
        assert row.roc_auc == pytest.approx(reference_roc_auc(scored))
        assert row.is_best == (row.roc_auc == max(other.roc_auc for other in rows))


def test_every_run_is_appended_to_log_even_with_blank_data(spark, tables, output):
    for _ in range(2):
        rows = training.train_and_compare_models(
            spark, tables("blank"), output.root
        ).collect()
    assert [row.model_name for row in rows if row.is_best] == ["gradient_boosting"]
    runs = output.read_log("runs").collect()
    assert (len(runs), len({run.run_id for run in runs})) == (6, 2)
    assert all(Path(run.model_path).is_dir() for run in runs)


def test_tuning_refits_and_evaluates_only_best_trial_per_model(spark, folder, output):
    rows = training.tune_by_cross_validation(
        spark, folder, output.root, n_folds=2
    ).collect()
    assert output.read_log("trials").count() == len(rows) == 7
    for name in CLASSIFIERS:
        trials = [row for row in rows if row.model_name == name]
        (best_trial,) = [trial for trial in trials if trial.is_chosen]
        assert best_trial.cv_roc_auc == max(trial.cv_roc_auc for trial in trials)
        assert [trial for trial in trials if trial.test_roc_auc] == [best_trial]
        assert best_trial.test_roc_auc >= 0.8


def test_fraud_model_out_of_time_auc_and_no_label_leakage(
    spark, folder, output, tmp_path
):
    scored_df = training.fraud_classifier(spark, folder, output.root)
    payments_df = read_table(spark, folder, "payments")
    assert scored_df.where("probability BETWEEN 0 AND 1").count() == payments_df.count()
    test_df = scored_df.where("data_split = 'test' AND fraud_result IN (0, 1)")
    assert (
        reference_roc_auc(test_df.select("probability", "fraud_result").collect())
        >= 0.8
    )

    cols = ["transaction_id", "received_at", "probability"]
    loaded_model = PipelineModel.load(output.current("fraud_model"))
    assert_same_rows(
        score(loaded_model, payments_df).select(cols), scored_df.select(cols)
    )
    relabelled_df = payments_df.selectExpr(
        "* EXCEPT (fraud_result)",
        "if(received_at < '2024-07-01', fraud_result, 1) AS fraud_result",
    )
    new_dir = copy_with_replaced_table(
        folder, tmp_path / "in", "payments", relabelled_df.repartition(3)
    )
    assert_same_rows(
        training.fraud_classifier(spark, new_dir).select(cols), scored_df.select(cols)
    )


def test_batch_scoring_deduplicates_and_quarantines_invalid_requests(
    spark, folder, output
):
    results = training.batch_score_requests(spark, folder, output.root).collect()
    expected_sql = """SELECT DISTINCT request_id, customer_id,
                         if(least(*COLUMNS('value_|hour_|weekday_|ency$|strategy|country')) < 0,
                            'rejected', 'scored')
                  FROM score_requests"""
    assert_same_rows([row[:3] for row in results], sql_rows(expected_sql, folder))
    rejected = [row for row in results if row.verdict == "rejected"]
    assert {row[3:] for row in rejected} == {(None, None)}
    assert output.read("rejected_requests").count() == len(rejected)
    labels = dict(sql_rows("FROM risk_labels", folder))
    scored = [
        (r.probability, labels.get(r.customer_id))
        for r in results
        if r.verdict == "scored"
    ]
    assert reference_roc_auc(scored) >= 0.8

    training.batch_score_requests(
        spark, folder, output.root, output.current("serving_model")
    )
    assert_same_rows(output.read("request_scores"), results)


def test_score_requests_scores_rows_independently_and_validates_schema(spark, tables):
    train_df = training.labelled_profiles(spark, tables("awkward"))
    (model,) = train(train_df, ["random_forest"]).values()
    requests_df = read_table(spark, tables("awkward"), "score_requests")
    scored_df = score_requests(model, requests_df)
    assert {
        row.request_id for row in scored_df.where("probability IS NULL").collect()
    } == {0, 1, 2}
    id_filter = "request_id = 30"
    assert_same_rows(
        score_requests(model, requests_df.where(id_filter)), scored_df.where(id_filter)
    )
    with pytest.raises(SchemaError, match="lacks: recency"):
        score_requests(model, requests_df.drop("recency"))
    with pytest.raises(SchemaError, match=r"recency \(string\)"):
        score_requests(
            model, requests_df.withColumn("recency", requests_df.recency.cast("string"))
        )
