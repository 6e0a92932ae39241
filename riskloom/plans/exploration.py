"""Data profiling jobs for the input feeds, using sketches where exact results are too expensive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from riskloom.operators import profiling, quality, sketches
from riskloom.operators.reshape import union_by_name
from riskloom.schema import ARRIVAL_TIME, CUSTOMER, FRAUD_LABEL, MONEY_COLUMNS
from riskloom.session import run_concurrently
from riskloom.sources.csv_files import read_data_dictionary
from riskloom.sources.storage import OutputFolder
from riskloom.sources.tables import read_table

_INPUT_FEEDS = ("payments", "ledger_entries", "score_requests")


def exploration_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    table: str = "payments",
) -> DataFrame:
    """Write a table's missing-value counts, statistics, histograms, top values and correlations.

    Returns the summary, with one row per column.
    """
    df = read_table(spark, data_dir, table)
    output = OutputFolder(spark, output_dir)
    stats, quartiles, top_values = run_concurrently(
        spark,
        lambda: spark.createDataFrame(profiling.measure(df).toArrow()),
        lambda: profiling.numeric_quartiles(df),
        lambda: output.write("top_values", profiling.top_values(df)),
    )
    column_stats = profiling.column_info(df, stats)
    numeric_stats = profiling.numeric_summary(df, stats, quartiles)
    text_stats = top_values.where("place = 1").selectExpr(
        "field_name", "field_value AS top_value", "n_rows AS top_count"
    )
    summary = column_stats.selectExpr(
        "field_name",
        "kind",
        "n_rows",
        f"{len(df.columns)}L AS n_fields",
        "n_present",
        "n_missing",
    ).join(
        union_by_name(numeric_stats.drop("n_values"), text_stats), "field_name", "left"
    )
    missing_counts = column_stats.where("n_missing > 0").select(
        "field_name", "n_missing"
    )
    return output.write_all(
        summary=summary,
        column_info=column_stats,
        columns_with_missing=missing_counts,
        numeric_summary=numeric_stats,
        correlations=profiling.correlation_matrix(df, stats),
        histograms=profiling.histograms(df, measured=stats),
    )[0]


def table_shape(
    spark: SparkSession, data_dir: str, table: str = "payments"
) -> DataFrame:
    """Count a table's rows and columns."""
    return profiling.table_shape(read_table(spark, data_dir, table))


def column_info(
    spark: SparkSession, data_dir: str, table: str = "payments"
) -> DataFrame:
    """Return each column's data type and its counts of present and missing values."""
    return profiling.column_info(read_table(spark, data_dir, table))


def numeric_summary(
    spark: SparkSession, data_dir: str, table: str = "payments"
) -> DataFrame:
    """Compute each numeric column's count, mean, stddev, min, max and exact quartiles."""
    return profiling.numeric_summary(read_table(spark, data_dir, table))


def columns_with_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the columns with missing values in the three input feeds, with their missing counts."""
    missing_counts = [
        profiling.columns_with_missing(read_table(spark, data_dir, table)).select(
            lit(table).alias("source_table"), "*"
        )
        for table in _INPUT_FEEDS
    ]
    return union_by_name(*missing_counts)


def preview_rows(spark: SparkSession, data_dir: str, limit: int = 10) -> DataFrame:
    """Return the first ``limit`` rows of the payment log, ordered by arrival time."""
    return profiling.preview(
        read_table(spark, data_dir, "payments"), ARRIVAL_TIME, limit
    )


def numeric_histograms(
    spark: SparkSession, data_dir: str, table: str = "payments", bins: int = 30
) -> DataFrame:
    """Compute an equal-width histogram for each numeric column."""
    return profiling.histograms(read_table(spark, data_dir, table), bins)


def money_outliers(spark: SparkSession, data_dir: str, reach: float = 1.5) -> DataFrame:
    """Count payments outside the IQR fences and compute their share of the total absolute value."""
    return profiling.outliers(
        read_table(spark, data_dir, "payments"), MONEY_COLUMNS, reach
    )


def value_counts(
    spark: SparkSession, data_dir: str, table: str = "payments"
) -> DataFrame:
    """Compute value counts for each text column, including identifiers."""
    return profiling.value_counts(read_table(spark, data_dir, table))


def top_categories(
    spark: SparkSession, data_dir: str, table: str = "payments", limit: int = 10
) -> DataFrame:
    """Return the most frequent values of each text column."""
    return profiling.top_values(read_table(spark, data_dir, table), limit)


def correlation_matrix(
    spark: SparkSession, data_dir: str, table: str = "payments"
) -> DataFrame:
    """Compute the Pearson correlation for each pair of numeric columns."""
    return profiling.correlation_matrix(read_table(spark, data_dir, table))


def dictionary_roles(
    spark: SparkSession, data_dir: str, dictionary_csv: str | None = None
) -> DataFrame:
    """Match the data dictionary to the payment log, adding each column's role and distinct count.

    Reads the two-column file ``dictionary_csv`` if given, otherwise the ``field_definitions`` table.
    """
    payments = read_table(spark, data_dir, "payments")
    if dictionary_csv:
        dictionary = read_data_dictionary(spark, dictionary_csv)
    else:
        dictionary = read_table(spark, data_dir, "field_definitions")
    return quality.match_dictionary(
        payments, dictionary, key=CUSTOMER, target=FRAUD_LABEL
    )


def approx_quantiles(
    spark: SparkSession, data_dir: str, table: str = "payments"
) -> DataFrame:
    """Estimate the median, quartiles and tail quantiles of each numeric column in one scan."""
    return sketches.approx_quantiles(read_table(spark, data_dir, table))


def approx_distinct_counts(
    spark: SparkSession, data_dir: str, table: str = "payments"
) -> DataFrame:
    """Estimate each text column's cardinality to distinguish identifiers from categories."""
    return sketches.approx_distinct_counts(read_table(spark, data_dir, table))


def approx_frequent_values(
    spark: SparkSession, data_dir: str, table: str = "payments"
) -> DataFrame:
    """Find values above roughly 0.5% frequency in each text column, such as hot customer keys."""
    return sketches.approx_frequent_values(read_table(spark, data_dir, table))


def approx_active_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate active customers per day and over trailing 30- and 90-day windows."""
    return sketches.approx_active_customers(read_table(spark, data_dir, "payments"))
