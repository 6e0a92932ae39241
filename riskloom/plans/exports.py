"""Jobs that turn raw CSV exports into typed payments, customer profiles and scores.

The ``*_folder`` jobs read a folder of CSV files. The others read the tables ``export_files`` (the
expected files) and ``export_lines`` (their raw text), for feeds that are archived line by line.
"""

import logging
from collections.abc import Sequence

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, hour, lit, weekday

from riskloom.features.preprocessors import mixed_preprocessor
from riskloom.models.classifiers import score, train
from riskloom.models.comparison import record_run
from riskloom.operators import customers, exports
from riskloom.operators.deduplication import deduplicate
from riskloom.operators.splitting import IS_TEST, IS_TRAIN, SPLIT, split_by_key
from riskloom.plans.customers import store_profile
from riskloom.plans.segments import label_profile
from riskloom.schema import (
    CUSTOMER,
    EVENT_TIME,
    FRAUD_LABEL,
    MONEY_COLUMNS,
    PAYMENT_FIELDS,
    RFM_MEASURES,
    RISK_LABEL,
)
from riskloom.session import run_concurrently
from riskloom.sources.csv_files import read_data_dictionary
from riskloom.sources.export_folder import (
    list_export_files,
    add_line_numbers,
    read_export_text,
)
from riskloom.sources.storage import OutputFolder, ResumableRun
from riskloom.sources.tables import read_table

log = logging.getLogger(__name__)


def ingest_folder(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    manifest: DataFrame | None = None,
) -> DataFrame:
    """Load a folder of CSV exports into a typed payment table and quarantine invalid lines.

    Given a ``manifest`` of ``file_id`` and ``file_name``, only listed files are loaded, and any
    that are not found are reported in ``missing_files``. A rerun overwrites the tables.
    """
    output = OutputFolder(spark, output_dir)
    parsed_df = exports.parse_lines(read_export_text(spark, data_dir))
    validated_df = exports.skip_headers(add_line_numbers(parsed_df, manifest))
    tasks = [
        lambda: output.write("payments", exports.accepted_records(validated_df)),
        lambda: output.write("quarantine", exports.rejected_lines(validated_df)),
    ]
    if manifest is not None:
        tasks.append(lambda: _report_missing_files(manifest, data_dir, output))
    return run_concurrently(spark, *tasks)[0]


def profile_folder(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    manifest: DataFrame | None = None,
) -> DataFrame:
    """Build and write the customer profile from a folder of CSV exports."""
    output = OutputFolder(spark, output_dir)
    payments = ingest_folder(spark, data_dir, output.root, manifest)
    return store_profile(customers.customer_profile(payments), output)


def encode_folder(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    manifest: DataFrame | None = None,
    target: str = FRAUD_LABEL,
    scaled: Sequence[str] = (*MONEY_COLUMNS, "hour", "weekday"),
    weighted: Sequence[str] = ("provider_id", "product_id", "product_category"),
    one_hot: Sequence[str] = ("channel_id", "pricing_strategy"),
    model_path: str | None = None,
) -> DataFrame:
    """Encode a folder of CSV exports as model input, with one row per accepted line.

    Imputation, scaling, Weight of Evidence encoding against ``target`` and one-hot encoding are
    fitted on all records. The column lists may include the derived ``hour`` and ``weekday``. The
    fitted model is saved as ``preprocessor``; pass its ``model_path`` and the same column lists to
    apply it without refitting.
    """
    output = OutputFolder(spark, output_dir)
    payments = ingest_folder(spark, data_dir, output.root, manifest)
    records = payments.withColumns(
        {"hour": hour(EVENT_TIME), "weekday": weekday(EVENT_TIME)}
    )
    if model_path is None:
        model = mixed_preprocessor(scaled, weighted, one_hot, target).fit(records)
        output.save_model("preprocessor", model)
    else:
        model = PipelineModel.load(model_path)
    encoder = model.stages[-1]
    encoded_df = model.transform(records).selectExpr(
        *payments.drop(*PAYMENT_FIELDS).columns,
        *[f"{name} AS {name}_z" for name in scaled],
        *[f"{name}_woe" for name in weighted],
        *encoder.slot_columns,
        target,
    )
    return output.write_all(model_input=encoded_df, slot_names=encoder.slot_names())[0]


def score_folder(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute a risk score per customer from a folder of CSV exports, without external labels.

    The stages clean the payments, build the profile and its proxy label, train the models and
    score with the best one. A rerun with the same ``output_dir`` resumes at the first incomplete
    stage, so new input needs a new output folder. The proxy label is derived from the models' input
    features, so ROC-AUC measures how well they reproduce the segments, not how well they predict
    defaults.
    """
    output = OutputFolder(spark, output_dir)
    run = ResumableRun(output)

    def clean_payments() -> DataFrame:
        return deduplicate(
            ingest_folder(spark, data_dir, output.root).select(*PAYMENT_FIELDS)
        )

    def build_labelled_profile() -> DataFrame:
        return split_by_key(label_profile(customers.customer_profile(payments), output))

    def train_and_evaluate() -> DataFrame:
        return record_run(
            train(labelled_df.where(IS_TRAIN)), labelled_df.where(IS_TEST), output
        )

    def score_with_best_model() -> DataFrame:
        best = metrics.where("is_best").first()
        scored_df = score(PipelineModel.load(best.model_path), labelled_df)
        return scored_df.withColumn("model_name", lit(best.model_name)).select(
            CUSTOMER,
            *RFM_MEASURES,
            "segment",
            RISK_LABEL,
            SPLIT,
            "model_name",
            "probability",
        )

    payments = run.stage("processed_payments", clean_payments)
    labelled_df = run.stage("labelled_profile", build_labelled_profile).where(
        col(RISK_LABEL).isNotNull()
    )
    metrics = run.stage("model_metrics", train_and_evaluate)
    return run.stage("scores", score_with_best_model)


def export_rejects(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Quarantine invalid export lines, with rejection reasons that the sender can act on."""
    validated_df = exports.validate_lines(read_table(spark, data_dir, "export_lines"))
    return OutputFolder(spark, output_dir).write(
        "quarantine", exports.rejected_lines(validated_df)
    )


def export_load_audit(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Report each expected export's shape or load failure; a bad file does not fail the job."""
    files = read_table(spark, data_dir, "export_files").select("file_id", "file_name")
    audit = exports.audit_files(files, read_table(spark, data_dir, "export_lines"))
    stored_audit = OutputFolder(spark, output_dir).write("export_audit", audit)
    for failure in stored_audit.where("load_status <> 'loaded'").toLocalIterator():
        line_suffix = (
            f" from line {failure.first_bad_line}" if failure.first_bad_line else ""
        )
        log.warning(
            "Export %s is %s%s", failure.file_name, failure.load_status, line_suffix
        )
    return stored_audit


def export_type_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each export's column types to detect schema or data drift."""
    return exports.infer_field_types(read_table(spark, data_dir, "export_lines"))


def exports_against_dictionary(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    dictionary_csv: str | None = None,
) -> DataFrame:
    """Check each export's header against the data dictionary for missing and unknown columns.

    The dictionary is a CSV file of field names and descriptions, with any header. It defaults to
    ``field_definitions.csv`` in ``data_dir``. Each finding includes the number of affected records.
    """
    dictionary = read_data_dictionary(
        spark, dictionary_csv or f"{data_dir}/field_definitions.csv"
    )
    findings = exports.check_headers(
        read_table(spark, data_dir, "export_lines"), dictionary
    )
    return OutputFolder(spark, output_dir).write("header_findings", findings)


def _report_missing_files(
    manifest: DataFrame, data_dir: str, output: OutputFolder
) -> None:
    received_df = list_export_files(output.spark, data_dir)
    missing_df = output.write(
        "missing_files", manifest.join(received_df, "file_name", "left_anti")
    )
    if n_missing := missing_df.count():
        log.warning(
            "%d exports are missing; see %s", n_missing, output.path("missing_files")
        )
