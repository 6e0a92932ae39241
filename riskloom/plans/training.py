"""Train, compare, tune and apply the risk classifiers."""

from functools import partial

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit

from riskloom.functions.evidence import is_labelled
from riskloom.models.classifiers import CUSTOMER_RISK, Problem, score, train
from riskloom.models.comparison import record_run
from riskloom.models.fraud import train_fraud_model
from riskloom.models.serving import REQUEST_ID, score_requests
from riskloom.models.tuning import tune_classifiers
from riskloom.operators.customers import labelled_customers
from riskloom.operators.reshape import union_by_name
from riskloom.operators.rfm import with_monetary
from riskloom.operators.splitting import (
    IS_TEST,
    IS_TRAIN,
    SPLIT,
    TRAINING_CUTOFF,
    split_by_arrival,
    split_by_key,
)
from riskloom.plans.customers import current_profile
from riskloom.plans.segments import label_profile
from riskloom.schema import (
    ARRIVAL_TIME,
    CUSTOMER,
    FRAUD_LABEL,
    RFM_MEASURES,
    RISK_LABEL,
    TRANSACTION,
)
from riskloom.session import run_concurrently
from riskloom.sources.storage import OutputFolder, materialize
from riskloom.sources.tables import read_table, create_local_table

SERVING_MODEL = "serving_model"
LABEL_SOURCES = ("reviewed", "proxy")


def labelled_profiles(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    labels: str = "reviewed",
) -> DataFrame:
    """Return the profile, label and train/test split of every customer labelled 0 or 1.

    ``labels`` selects the label source: 'reviewed' reads ``risk_labels``, while 'proxy' derives
    labels from payments alone using K-Means and also saves the resulting segments.
    """
    return _load_labelled_examples(spark, data_dir, output_dir, labels).drop(
        "monetary", "segment"
    )


def train_test_split(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    test_fraction: float = 0.2,
    seed: int = 42,
) -> DataFrame:
    """Write labelled customers to train and test sets. Assignments are stable as the data grows."""
    labelled_df = read_table(spark, data_dir, "risk_labels").where(
        is_labelled(RISK_LABEL)
    )
    split_df = split_by_key(labelled_df, CUSTOMER, test_fraction, seed)
    train_df, test_df = OutputFolder(spark, output_dir).write_all(
        train=split_df.where(IS_TRAIN), test=split_df.where(IS_TEST)
    )
    return train_df.union(test_df)


def logistic_regression(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    labels: str = "reviewed",
) -> DataFrame:
    """Train and save a logistic regression, and score every labelled customer with it."""
    return _train_and_score("logistic_regression", spark, data_dir, output_dir, labels)


def random_forest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    labels: str = "reviewed",
) -> DataFrame:
    """Train and save a random forest, and score every labelled customer with it."""
    return _train_and_score("random_forest", spark, data_dir, output_dir, labels)


def gradient_boosting(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    labels: str = "reviewed",
) -> DataFrame:
    """Train and save gradient-boosted trees, and score every labelled customer with them."""
    return _train_and_score("gradient_boosting", spark, data_dir, output_dir, labels)


def train_and_compare_models(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    labels: str = "reviewed",
) -> DataFrame:
    """Train the three classifiers on one split, evaluate them, and log models and metrics."""
    examples = materialize(labelled_profiles(spark, data_dir, output_dir, labels))
    models = train(examples.where(IS_TRAIN))
    metrics = record_run(
        models, examples.where(IS_TEST), OutputFolder(spark, output_dir)
    )
    return metrics.selectExpr(
        "model_name",
        f"{examples.count()}L AS n_examples",
        "tp + fp + tn + fn AS n_test",
        "* EXCEPT (model_name, run_id, params, model_path)",
    )


def train_on_proxy_label(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    labels: str = "proxy",
) -> DataFrame:
    """Train the three classifiers on the proxy label, with and without the RFM features.

    The proxy label is derived from payment recency, frequency and spend, so target leakage means
    ``probability`` mostly reproduces it. ``probability_without_rfm`` shows the signal in the other
    features. Models and run logs for the two feature sets are written to the ``all_features`` and
    ``without_rfm`` subfolders. When ``labels`` is 'reviewed', ``segment`` is null.
    """
    output = OutputFolder(spark, output_dir)
    examples = output.write(
        "labelled_profile",
        _load_labelled_examples(spark, data_dir, output.root, labels),
    )

    def train_and_log(folder: str, problem: Problem) -> dict[str, PipelineModel]:
        models = train(examples.where(IS_TRAIN), problem=problem)
        record_run(
            models, examples.where(IS_TEST), OutputFolder(spark, output.path(folder))
        )
        return models

    def score_both_feature_sets(name: str) -> DataFrame:
        no_rfm_df = score(no_rfm_models[name], examples).drop("predicted")
        scored_df = score(
            full_models[name],
            no_rfm_df.withColumnRenamed("probability", "probability_without_rfm"),
        )
        return scored_df.withColumn("model_name", lit(name))

    full_models, no_rfm_models = run_concurrently(
        spark,
        partial(train_and_log, "all_features", CUSTOMER_RISK),
        partial(
            train_and_log,
            "without_rfm",
            CUSTOMER_RISK.without("recency", "frequency", "value_sum"),
        ),
    )
    base_columns = [CUSTOMER, "model_name", *RFM_MEASURES, "segment", RISK_LABEL, SPLIT]
    return union_by_name(*map(score_both_feature_sets, full_models)).select(
        *base_columns, "probability", "probability_without_rfm"
    )


def tune_by_cross_validation(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    n_folds: int = 3,
    labels: str = "reviewed",
) -> DataFrame:
    """Tune each classifier's hyperparameters on the train set, refit the best and log each trial.

    ``test_roc_auc`` is computed only for the selected hyperparameters, on the held-out test set.
    """
    output = OutputFolder(spark, output_dir)
    examples = materialize(labelled_profiles(spark, data_dir, output_dir, labels))
    search_results = tune_classifiers(examples.where(IS_TRAIN), n_folds=n_folds)
    models = {name: result.model for name, result in search_results.items()}
    refit_runs = record_run(models, examples.where(IS_TEST), output).collect()
    trials = create_local_table(
        spark,
        [
            (
                run.run_id,
                run.model_name,
                *trial,
                run.roc_auc if trial.is_chosen else None,
            )
            for run in refit_runs
            for trial in search_results[run.model_name].trials
        ],
        "run_id string, model_name string, settings string, cv_roc_auc double, "
        "cv_deviation double, is_chosen boolean, test_roc_auc double",
    )
    output.append("trials", trials)
    return trials.drop("run_id")


def fraud_classifier(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoff: str = TRAINING_CUTOFF,
) -> DataFrame:
    """Train and save a fraud model on the payments before ``cutoff``, and score all payments."""
    payments = split_by_arrival(read_table(spark, data_dir, "payments"), cutoff)
    model = train_fraud_model(payments.where(IS_TRAIN))
    OutputFolder(spark, output_dir).save_model("fraud_model", model)
    scored_df = score(model, payments)
    return scored_df.select(
        TRANSACTION, ARRIVAL_TIME, FRAUD_LABEL, SPLIT, "probability"
    )


def batch_score_requests(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_path: str | None = None,
) -> DataFrame:
    """Deduplicate requests, score them with a saved risk model, and quarantine invalid ones.

    Without a ``model_path``, a model is first trained on all labelled customers and saved.
    """
    output = OutputFolder(spark, output_dir)
    model = PipelineModel.load(model_path or save_serving_model(data_dir, output))
    requests = read_table(spark, data_dir, "score_requests").distinct()
    scored_df = score_requests(model, requests)
    return output.write_all(
        request_scores=scored_df.select(
            REQUEST_ID, CUSTOMER, "verdict", "probability", "predicted"
        ),
        rejected_requests=scored_df.where("verdict = 'rejected'").select(
            requests.columns
        ),
    )[0]


def save_serving_model(
    data_dir: str, output: OutputFolder, name: str = "logistic_regression"
) -> str:
    """Train one classifier on all labelled customers, save it and return its path."""
    examples = materialize(labelled_profiles(output.spark, data_dir))
    return output.save_model(SERVING_MODEL, train(examples, [name])[name])


def _load_labelled_examples(
    spark: SparkSession, data_dir: str, output_dir: str | None, labels: str
) -> DataFrame:
    if labels not in LABEL_SOURCES:
        raise ValueError(
            f"Unknown labels {labels!r}; choose from {', '.join(LABEL_SOURCES)}"
        )
    profile = current_profile(spark, data_dir)
    if labels == "reviewed":
        unsegmented_df = with_monetary(profile).withColumn(
            "segment", expr("bigint(NULL)")
        )
        return split_by_key(
            labelled_customers(
                unsegmented_df, read_table(spark, data_dir, "risk_labels")
            )
        )
    labelled_df = label_profile(profile, OutputFolder(spark, output_dir))
    return split_by_key(labelled_df.where(is_labelled(RISK_LABEL)))


def _train_and_score(
    name: str, spark: SparkSession, data_dir: str, output_dir: str | None, labels: str
) -> DataFrame:
    examples = materialize(labelled_profiles(spark, data_dir, output_dir, labels))
    model = train(examples.where(IS_TRAIN), [name])[name]
    OutputFolder(spark, output_dir).save_model(name, model)
    return score(model, examples).select(
        CUSTOMER, RISK_LABEL, SPLIT, "probability", "predicted"
    )
