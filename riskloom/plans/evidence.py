"""Weight of Evidence (WoE) jobs for payments (fraud label) and customers (risk label)."""

from collections.abc import Sequence

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession

from riskloom.features import preprocessors
from riskloom.features.woe import AutoWoeEncoder, WoeEncoder, WoeModel
from riskloom.functions.evidence import risk_weight
from riskloom.models.serving import REQUEST_ID
from riskloom.operators import binning, evidence
from riskloom.operators.customers import with_label
from riskloom.operators.splitting import TRAINING_CUTOFF, training_rows
from riskloom.plans.customers import current_profile
from riskloom.schema import (
    CODED_CATEGORIES,
    CUSTOMER,
    FRAUD_LABEL,
    MONEY_COLUMNS,
    PROFILE_CATEGORICAL_FEATURES,
    TEXT_CATEGORIES,
    TRANSACTION,
)
from riskloom.session import run_concurrently
from riskloom.sources.storage import OutputFolder, materialize
from riskloom.sources.tables import read_table

_NUMERIC_FEATURES = (*MONEY_COLUMNS, *CODED_CATEGORIES)


def woe_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute good and bad counts and the smoothed WoE for each payment category."""
    payments = read_table(spark, data_dir, "payments")
    return evidence.woe_table(payments, PROFILE_CATEGORICAL_FEATURES, FRAUD_LABEL)


def woe_encode(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoff: str = TRAINING_CUTOFF,
) -> DataFrame:
    """WoE-encode all payments, fitting on the training period only.

    Unseen categories get the feature's median WoE.
    """
    payments = read_table(spark, data_dir, "payments")
    model = WoeEncoder(PROFILE_CATEGORICAL_FEATURES, FRAUD_LABEL).fit(
        training_rows(payments, cutoff)
    )
    loaded_model = WoeModel.load(
        OutputFolder(spark, output_dir).save_model("woe_encoder", model)
    )
    return loaded_model.transform(
        payments.select(TRANSACTION, *PROFILE_CATEGORICAL_FEATURES, FRAUD_LABEL)
    )


def woe_encode_identifiers(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    identifiers: Sequence[str] = ("account_id", "subscription_id"),
    cutoff: str = TRAINING_CUTOFF,
) -> DataFrame:
    """WoE-encode high-cardinality ID columns, whose lookup table grows with the customer base."""
    payments = read_table(spark, data_dir, "payments")
    model = WoeEncoder(identifiers, FRAUD_LABEL).fit(training_rows(payments, cutoff))
    original_ids_expr = f"struct({', '.join([TRANSACTION, *identifiers])}) AS original"
    encoded_df, _ = run_concurrently(
        spark,
        lambda: model.transform(payments.selectExpr(original_ids_expr, *identifiers)),
        lambda: OutputFolder(spark, output_dir).write(
            "identifier_weights", model.table.rows
        ),
    )
    return encoded_df.selectExpr("original.*", "* EXCEPT (original)")


def monotonic_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the finest quantile binning with a monotonic fraud rate for each numeric feature."""
    payments = read_table(spark, data_dir, "payments")
    binnings = binning.monotonic_bins(payments, _NUMERIC_FEATURES, FRAUD_LABEL)
    bins = binning.bin_table(spark, binnings)
    return bins.withColumn("woe", risk_weight()).drop("all_goods", "all_bads")


def approx_quantile_woe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bin the monetary columns by approximate deciles and compute each bin's smoothed WoE."""
    payments = read_table(spark, data_dir, "payments")
    return evidence.approx_quantile_woe(payments, MONEY_COLUMNS, FRAUD_LABEL)


def woe_auto_encode(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    target: str = FRAUD_LABEL,
) -> DataFrame:
    """WoE-encode all payment features against ``target``, binning numeric ones automatically."""
    output = OutputFolder(spark, output_dir)
    features = [
        name for name in (*_NUMERIC_FEATURES, *TEXT_CATEGORIES) if name != target
    ]
    payments = read_table(spark, data_dir, "payments").select(
        TRANSACTION, *features, target
    )
    model = AutoWoeEncoder(features, target).fit(payments)
    return run_concurrently(
        spark,
        lambda: output.write("woe_payments", model.transform(payments)),
        lambda: output.write("information_values", model.information_values()),
        lambda: output.save_model("auto_woe_encoder", model),
    )[0]


def woe_preprocessor(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write customer profiles as model input, with standardised numerics and WoE-encoded text."""
    output = OutputFolder(spark, output_dir)
    profile, model = fit_woe_preprocessor(spark, data_dir)
    return run_concurrently(
        spark,
        lambda: output.write("model_input", model.transform(profile)),
        lambda: output.save_model("woe_preprocessor", model),
    )[0]


def preprocess_requests(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_path: str | None = None,
) -> DataFrame:
    """Apply the saved scaling and WoE encoding to each scoring request without refitting.

    ``model_path`` points to the model from an earlier ``woe_preprocessor`` run. If omitted, the
    preprocessor is fitted and saved first.
    """
    if model_path is None:
        _, model = fit_woe_preprocessor(spark, data_dir)
        model_path = OutputFolder(spark, output_dir).save_model(
            "woe_preprocessor", model
        )
    loaded_model = PipelineModel.load(model_path)
    requests = read_table(spark, data_dir, "score_requests").distinct()
    return loaded_model.transform(requests).select(
        REQUEST_ID, CUSTOMER, *loaded_model.stages[-1].getInputCols()
    )


def fit_woe_preprocessor(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, PipelineModel]:
    """Return the labelled customer profiles and the WoE preprocessor fitted on them."""
    profile = current_profile(spark, data_dir)
    profile = materialize(
        with_label(profile, read_table(spark, data_dir, "risk_labels"))
    )
    return profile, preprocessors.woe_preprocessor(profile).fit(profile)
