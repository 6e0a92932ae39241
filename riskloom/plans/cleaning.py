"""Cleaning and validation jobs for the payment log."""

import logging

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession

from riskloom.features.imputation import Imputer, ImputerModel
from riskloom.features.one_hot import OneHotEncoder
from riskloom.operators import deduplication, quality, time_features
from riskloom.operators.modes import modes_from_counts
from riskloom.operators.profiling import column_info
from riskloom.operators.reshape import stack_sparse
from riskloom.schema import (
    CODED_CATEGORIES,
    MONEY_COLUMNS,
    PAYMENT_FIELDS,
    TEXT_CATEGORIES,
)
from riskloom.session import run_concurrently
from riskloom.sources.csv_files import read_csv, write_csv
from riskloom.sources.storage import OutputFolder, materialize_as_parquet
from riskloom.sources.tables import read_table, create_local_table

log = logging.getLogger(__name__)

_CATEGORIES = (*TEXT_CATEGORIES, *CODED_CATEGORIES)


def distinct_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate payments, ignoring arrival time. Corrected versions are kept as separate rows."""
    payments = read_table(spark, data_dir, "payments")
    return deduplication.deduplicate(payments.select(*PAYMENT_FIELDS))


def clean_payments(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Deduplicate payments, impute missing values and write the result for feature engineering.

    Monetary columns are imputed with the median, coded categories with the mode and string
    categories with 'MISSING'. All imputers are fitted after deduplication. Also writes an encoded
    copy and a cleaning report.
    """
    output = OutputFolder(spark, output_dir)
    payments = read_table(spark, data_dir, "payments")
    deduplicated = materialize_as_parquet(
        deduplication.deduplicate(payments.select(*PAYMENT_FIELDS))
    )
    median_imputer, (category_counts, mode_imputer), column_stats, n_read = (
        run_concurrently(
            spark,
            lambda: Imputer(MONEY_COLUMNS, "median").fit(deduplicated),
            lambda: _count_categories(deduplicated),
            column_info(deduplicated.select(*MONEY_COLUMNS, *_CATEGORIES)).collect,
            payments.count,
        )
    )
    imputers = [
        median_imputer,
        mode_imputer,
        Imputer(TEXT_CATEGORIES, "constant").fit(deduplicated),
    ]
    n_distinct = column_stats[0].n_rows
    missing_counts = {c.field_name: c.n_missing for c in column_stats}
    report = {"rows_read": n_read, "duplicates_removed": n_read - n_distinct}
    for imputer in imputers:
        report |= {
            f"filled_{name}": missing_counts[name]
            for name in imputer.fillable_columns()
        }
    log.info("Cleaned the payments: %s", report)

    imputed = PipelineModel(imputers).transform(deduplicated)
    cleaned = imputed.selectExpr("*", "to_date(transaction_start_time) AS payment_date")
    report_df = create_local_table(spark, report.items(), "measure string, n bigint")
    return run_concurrently(
        spark,
        lambda: output.write("processed_payments", cleaned),
        lambda: _store_encoded(
            cleaned, PipelineModel(imputers[1:]).transform(category_counts), output
        ),
        lambda: output.write("cleaning_report", report_df),
    )[0]


def payments_to_csv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export deduplicated payments to a new folder of CSV files and read them back.

    CSV cannot distinguish empty strings from nulls, so both are read back as null.
    """
    payments = distinct_payments(spark, data_dir)
    path = OutputFolder(spark, output_dir).new_version("payments_csv")
    write_csv(payments, path)
    return read_csv(spark, path, payments.schema, multi_line=True, null_tokens=[""])


def duplicate_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate payments, distinguishing exact duplicates from conflicting versions."""
    return deduplication.describe_duplicates(read_table(spark, data_dir, "payments"))


def validate_payments(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count the payments that violate each data dictionary rule and write the failing rows."""
    payments = read_table(spark, data_dir, "payments")
    output = OutputFolder(spark, output_dir)
    invalid_payments = output.write(
        "failing_payments", quality.failing_payments(payments)
    )
    return quality.count_failures(invalid_payments, payments)


def payment_time_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add hour, weekday and date parts to every payment, and drop the signed amount."""
    return time_features.payment_time_features(read_table(spark, data_dir, "payments"))


def _count_categories(payments: DataFrame) -> tuple[DataFrame, ImputerModel]:
    """Return category value counts and a mode imputer built from them.

    The counts are computed once and reused for the encoder's levels.
    """
    counts = (
        stack_sparse(payments, _CATEGORIES).groupBy("_position", *_CATEGORIES).count()
    )
    category_counts = materialize_as_parquet(
        counts.withColumnRenamed("count", "n_rows")
    )
    fill_values = list(modes_from_counts(category_counts, CODED_CATEGORIES).first())
    return category_counts, ImputerModel(
        inputCols=CODED_CATEGORIES, fills=fill_values, toDouble=False
    )


def _store_encoded(
    cleaned: DataFrame, imputed_category_counts: DataFrame, output: OutputFolder
) -> None:
    masked_exprs = [
        f"if(_position = {i}, {c}, NULL) AS {c}" for i, c in enumerate(_CATEGORIES)
    ]
    levels = imputed_category_counts.selectExpr("_position", *masked_exprs)
    encoder = OneHotEncoder(_CATEGORIES).fit_staggered(levels)
    indexed = encoder.transform(cleaned).drop(*_CATEGORIES)
    encoded = indexed.withColumnsRenamed(dict(zip(encoder.slot_columns, _CATEGORIES)))
    output.write_all(
        encoded_payments=encoded.select(cleaned.columns),
        category_codes=encoder.table.rows,
    )
