"""Imputation, scaling and one-hot encoding jobs for payments and customer profiles."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from riskloom.features.imputation import Imputer, ImputerModel
from riskloom.features.one_hot import OneHotEncoder, OneHotModel
from riskloom.features.preprocessors import ParallelPipeline, one_hot_preprocessor
from riskloom.features.scaling import Standardizer, StandardizerModel
from riskloom.functions.columns import numeric_columns
from riskloom.operators.customers import labelled_customers
from riskloom.operators.splitting import TRAINING_CUTOFF, training_rows
from riskloom.plans.customers import current_profile
from riskloom.schema import (
    CODED_CATEGORIES,
    CUSTOMER,
    BEHAVIOUR_CATEGORIES,
    MONEY_COLUMNS,
    PROFILE_CATEGORICAL_FEATURES,
    PROFILE_NUMERIC_FEATURES,
    RISK_LABEL,
    TEXT_CATEGORIES,
    TRANSACTION,
)
from riskloom.session import run_concurrently
from riskloom.sources.storage import OutputFolder, materialize
from riskloom.sources.tables import read_table


def impute_numbers(
    spark: SparkSession, data_dir: str, strategy: str = "mean"
) -> DataFrame:
    """Impute every numeric payment column with its mean, median, mode or 0."""
    payments = read_table(spark, data_dir, "payments")
    imputed = Imputer(strategy=strategy).fit(payments).transform(payments)
    return imputed.selectExpr(
        TRANSACTION, *[f"double({c}) AS {c}" for c in numeric_columns(imputed)]
    )


def impute_median(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoff: str = TRAINING_CUTOFF,
) -> DataFrame:
    """Impute monetary columns in all payments with training medians, and add missing indicators."""
    payments = read_table(spark, data_dir, "payments")
    model = Imputer(MONEY_COLUMNS, "median").fit(training_rows(payments, cutoff))
    loaded_model = ImputerModel.load(
        OutputFolder(spark, output_dir).save_model("imputer", model)
    )
    missing_flags = [f"{name} IS NULL AS {name}_missing" for name in MONEY_COLUMNS]
    return loaded_model.transform(
        payments.selectExpr(TRANSACTION, *MONEY_COLUMNS, *missing_flags)
    )


def impute_most_frequent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute categorical payment columns with their most frequent values."""
    payments = read_table(spark, data_dir, "payments").select(
        TRANSACTION, *PROFILE_CATEGORICAL_FEATURES
    )
    return (
        Imputer(PROFILE_CATEGORICAL_FEATURES, "most_frequent")
        .fit(payments)
        .transform(payments)
    )


def impute_constant(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute monetary payment columns with 0, and categorical string columns with 'MISSING'."""
    columns = [*MONEY_COLUMNS, *TEXT_CATEGORIES]
    payments = read_table(spark, data_dir, "payments").select(TRANSACTION, *columns)
    return Imputer(columns, "constant").fit(payments).transform(payments)


def standard_scale(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoff: str = TRAINING_CUTOFF,
) -> DataFrame:
    """Standardise numeric features in all payments using training means and standard deviations."""
    features = [*MONEY_COLUMNS, *CODED_CATEGORIES]
    payments = read_table(spark, data_dir, "payments")
    model = Standardizer(features).fit(training_rows(payments, cutoff))
    loaded_model = StandardizerModel.load(
        OutputFolder(spark, output_dir).save_model("scaler", model)
    )
    return loaded_model.transform(payments).selectExpr(
        TRANSACTION, *[f"{c} AS {c}_z" for c in features]
    )


def one_hot_drop_first(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    categorical: Sequence[str] = (*BEHAVIOUR_CATEGORIES, "pricing_strategy"),
    layout: str = "wide",
) -> DataFrame:
    """One-hot encode and write payments, dropping the first level of each categorical column.

    With ``layout='sparse'``, writes a list of slot indices per payment and a table of slot names
    instead of indicator columns. Returns each payment's slot indices in either layout.
    """
    payments = read_table(spark, data_dir, "payments")
    encoder = OneHotEncoder(categorical, dropFirst=True).fit(payments)
    encoded = encoder.transform(payments)
    tables = encoder.to_tables("one_hot_payments", encoded, layout)
    OutputFolder(spark, output_dir).write_all(**tables)
    return _slots(encoder, encoded)


def one_hot_ignore_unknown(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    categorical: Sequence[str] = (
        "provider_id",
        "product_id",
        "product_category",
        "channel_id",
    ),
    cutoff: str = TRAINING_CUTOFF,
) -> DataFrame:
    """One-hot encode all payments using the training period's levels; unseen values get no slot.

    Writes a sparse matrix, since product IDs are too numerous and too long to use as column names.
    """
    output = OutputFolder(spark, output_dir)
    payments = read_table(spark, data_dir, "payments")
    model = OneHotEncoder(categorical).fit(training_rows(payments, cutoff))
    loaded_model = OneHotModel.load(output.save_model("one_hot_encoder", model))
    encoded = loaded_model.transform(payments.select(TRANSACTION, *categorical))
    output.write_all(**loaded_model.to_tables("indicator_matrix", encoded, "sparse"))
    return _slots(loaded_model, encoded)


def onehot_preprocessor(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    numeric: Sequence[str] = PROFILE_NUMERIC_FEATURES,
    categorical: Sequence[str] = PROFILE_CATEGORICAL_FEATURES,
    layout: str = "wide",
) -> DataFrame:
    """Impute customer profiles, standardise numeric features and one-hot encode categorical ones.

    Saves the fitted pipeline and the 'wide' or 'sparse' matrix. Returns the matrix in long format.
    """
    output = OutputFolder(spark, output_dir)
    profile = materialize(current_profile(spark, data_dir))
    model = one_hot_preprocessor(numeric, categorical, keep=[CUSTOMER]).fit(profile)
    encoder = model.stages[-1]
    encoded = model.transform(profile)
    run_concurrently(
        spark,
        lambda: output.save_model("one_hot_preprocessor", model),
        lambda: output.write_all(
            **encoder.to_tables("one_hot_profile", encoded, layout)
        ),
    )
    return encoder.to_long(encoded, CUSTOMER, numeric)


def model_matrix(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the training matrix (a feature array and label per customer) and its feature names."""
    profile = current_profile(spark, data_dir)
    examples = materialize(
        labelled_customers(profile, read_table(spark, data_dir, "risk_labels"))
    )
    branches = [Imputer(PROFILE_NUMERIC_FEATURES, "median")], [
        OneHotEncoder(PROFILE_CATEGORICAL_FEATURES)
    ]
    model = ParallelPipeline(*branches).fit(examples)
    encoder = model.stages[-1]
    matrix = model.transform(examples).select(
        CUSTOMER,
        encoder.as_array(PROFILE_NUMERIC_FEATURES).alias("features"),
        RISK_LABEL,
    )
    names = encoder.slot_names(PROFILE_NUMERIC_FEATURES)
    return OutputFolder(spark, output_dir).write_all(
        model_matrix=matrix, feature_names=names
    )[0]


def _slots(encoder: OneHotModel, encoded: DataFrame) -> DataFrame:
    return encoded.selectExpr(
        TRANSACTION, *encoder.slot_columns, f"{encoder.n_slots}L AS n_slots"
    )
