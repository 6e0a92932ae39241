"""Exact profiling statistics for any table, in long format with a row per column, bin or value.

Each profile takes a fixed number of scans, regardless of the number of columns.
"""

from collections import defaultdict
from collections.abc import Sequence
from itertools import combinations_with_replacement

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    avg,
    broadcast,
    col,
    count,
    count_distinct,
    desc,
    explode,
    expr,
    get,
    row_number,
    struct,
)

from riskloom.functions.columns import (
    array_literal,
    column,
    double_sql,
    classify_data_type,
    numeric_columns,
    quote,
    text_columns,
)
from riskloom.functions.moments import sample_stddev
from riskloom.operators.order_statistics import quantiles
from riskloom.operators.reshape import union_by_name, stack, stack_numbers
from riskloom.sources.tables import create_local_table

_FIELD_AND_VALUE = ("field_name", "field_value")
_MOMENTS_SCHEMA = "n_values long, mean_value double, std_value double, min_value double, max_value double"


def table_shape(df: DataFrame) -> DataFrame:
    """Return a single row with ``n_rows`` and ``n_fields``."""
    return df.selectExpr("count(*) AS n_rows", f"{len(df.columns)}L AS n_fields")


def measure(df: DataFrame) -> DataFrame:
    """Compute ``n_rows`` and the ``present``, ``moments`` and ``pairs`` arrays in a single scan.

    Each profiling function computes only the statistics it needs. To share one scan between
    several, materialize this single-row result and pass it to them as ``measured``.
    """
    numeric_exprs = [f"double({quote(name)})" for name in numeric_columns(df)]
    moments = [
        struct(count(x), avg(x), sample_stddev(x), F.min(x), F.max(x))
        for x in map(expr, numeric_exprs)
    ]
    correlations = [
        _correlation(x, y) for x, y in combinations_with_replacement(numeric_exprs, 2)
    ]
    return df.select(
        count("*").alias("n_rows"),
        array([count(column(name)) for name in df.columns]).alias("present"),
        array(moments).cast(f"array<struct<{_MOMENTS_SCHEMA}>>").alias("moments"),
        array(correlations)
        .cast("array<struct<n_pairs bigint, pearson_r double>>")
        .alias("pairs"),
    )


def column_info(df: DataFrame, measured: DataFrame | None = None) -> DataFrame:
    """Return each column's position, data type, kind, and non-null and null counts."""
    counts = (measured or measure(df)).selectExpr(
        "n_rows", "posexplode(present) AS (position, n_present)"
    )
    metadata = {
        "field_name": df.columns,
        "data_type": [data_type for _, data_type in df.dtypes],
        "kind": [classify_data_type(field.dataType) for field in df.schema],
    }
    return counts.select(
        expr("position + 1L AS field_no"),
        *[
            get(array_literal(metadata[name], "string"), "position").alias(name)
            for name in metadata
        ],
        "n_rows",
        "n_present",
        expr("n_rows - n_present AS n_missing"),
    )


def missing_counts(df: DataFrame) -> DataFrame:
    """Return each column's null count and null rate."""
    return column_info(df).selectExpr(
        "field_name", "n_missing", "try_divide(n_missing, n_rows) AS missing_share"
    )


def columns_with_missing(df: DataFrame) -> DataFrame:
    """Return ``missing_counts`` for the columns that contain nulls."""
    return missing_counts(df).where("n_missing > 0")


def numeric_quartiles(df: DataFrame) -> list[list[float | None]]:
    """Compute the exact quartiles of each numeric column."""
    return list(quantiles(df, numeric_columns(df), [0.25, 0.5, 0.75]).values())


def numeric_summary(
    df: DataFrame, measured: DataFrame | None = None, quartiles: Sequence | None = None
) -> DataFrame:
    """Return each numeric column's count, mean, sample stddev, min, max and exact quartiles."""
    columns = numeric_columns(df)
    quartile_array = array_literal(quartiles or numeric_quartiles(df), "array<double>")
    position = col("position")
    return _explode_column_stats(measured or measure(df), "moments").select(
        array_literal(columns, "string")[position].alias("field_name"),
        *["n_values", "mean_value", "std_value", "min_value"],
        *[
            quartile_array[position][i].alias(name)
            for i, name in enumerate(["q25", "q50", "q75"])
        ],
        "max_value",
    )


def outliers(
    df: DataFrame, columns: Sequence[str], iqr_factor: float = 1.5
) -> DataFrame:
    """Count values more than ``iqr_factor`` interquartile ranges outside the exact quartiles.

    ``outlier_weight`` is their share of the sum of absolute values, showing their impact on totals.
    """
    quartiles = quantiles(df, columns, [0.25, 0.75])
    fences = create_local_table(
        df.sparkSession,
        [
            (position, name, q1 - iqr_factor * (q3 - q1), q3 + iqr_factor * (q3 - q1))
            for position, (name, (q1, q3)) in enumerate(quartiles.items())
            if q1 is not None
        ],
        "position int, field_name string, lower_fence double, upper_fence double",
    )
    outlier_sum_sql = (
        "sum(if(value BETWEEN lower_fence AND upper_fence, 0, abs(value)))"
    )
    return (
        stack_numbers(df, columns)
        .join(broadcast(fences), "position")
        .groupBy("field_name", "lower_fence", "upper_fence")
        .agg(
            expr("count(value) AS n_values"),
            expr("count_if(value < lower_fence) AS n_below"),
            expr("count_if(value > upper_fence) AS n_above"),
            expr(f"try_divide({outlier_sum_sql}, sum(abs(value))) AS outlier_weight"),
        )
    )


def histograms(
    df: DataFrame, n_bins: int = 30, measured: DataFrame | None = None
) -> DataFrame:
    """Compute an equal-width histogram over each numeric column's range, including empty bins.

    Bins are left-closed; the last also includes the max. A constant column spans its value +/- 0.5.
    """
    columns = numeric_columns(df)
    values = stack_numbers(df, columns).where("value IS NOT NULL")
    (moments,) = (measured or measure(df)).select("moments").first()
    ranges = {
        position: (
            (min_value, max_value)
            if min_value < max_value
            else (min_value - 0.5, min_value + 0.5)
        )
        for position, (n_values, *_, min_value, max_value) in enumerate(moments)
        if n_values
    }
    bins_df = create_local_table(
        df.sparkSession,
        [
            (
                position,
                columns[position],
                i,
                lo + i * (hi - lo) / n_bins,
                lo + (i + 1) * (hi - lo) / n_bins,
            )
            for position, (lo, hi) in ranges.items()
            for i in range(n_bins)
        ],
        "position int, field_name string, bin_no bigint, lo double, hi double",
    )
    when_clauses = " ".join(
        f"WHEN {position} THEN try_divide({n_bins} * (value - {double_sql(lo)}), {double_sql(hi - lo)})"
        for position, (lo, hi) in ranges.items()
    )
    bin_sql = (
        f"least(floor(CASE position {when_clauses} END), {n_bins - 1})"
        if ranges
        else "0L"
    )
    counts = values.groupBy("position", expr(bin_sql).alias("bin_no")).count()
    return bins_df.join(counts, ["position", "bin_no"], "left").selectExpr(
        "field_name", "bin_no", "lo", "hi", "coalesce(count, 0) AS n_values"
    )


def text_values(df: DataFrame) -> DataFrame:
    """Unpivot string columns into ``field_name`` and ``field_value``, keeping nulls."""
    return stack(
        df, {name: column(name) for name in text_columns(df)}, names=_FIELD_AND_VALUE
    )


def value_counts(df: DataFrame) -> DataFrame:
    """Return the count and share of each non-null value in each string column."""
    counts = _count_values(df)
    # Join the per-column totals instead of using a window: a column can have billions of values.
    totals = counts.groupBy("field_name").agg(F.sum("n_rows").alias("n_present"))
    return counts.join(broadcast(totals), "field_name").selectExpr(
        *counts.columns, "n_rows / n_present AS row_share"
    )


def top_values(df: DataFrame, limit: int = 10) -> DataFrame:
    """Return the most frequent values of each string column, breaking ties by value.

    Spark applies the limit within each partition before shuffling a column's candidates.
    """
    rank_window = Window.partitionBy("field_name").orderBy(
        desc("n_rows"), "field_value"
    )
    return (
        _count_values(df)
        .withColumn("place", row_number().over(rank_window))
        .where(col("place") <= limit)
        .selectExpr("field_name", "bigint(place) AS place", "field_value", "n_rows")
    )


def distinct_counts(df: DataFrame) -> DataFrame:
    """Return each column's exact non-null distinct count. An empty table yields no rows."""
    columns_by_type = defaultdict(dict)
    for name, data_type in df.dtypes:
        columns_by_type[data_type][name] = column(name)
    counts = [
        stack(df, columns, names=_FIELD_AND_VALUE)
        .groupBy("field_name")
        .agg(count_distinct("field_value").alias("n_distinct"))
        for columns in columns_by_type.values()
    ]
    return union_by_name(*counts)


def correlation_matrix(df: DataFrame, measured: DataFrame | None = None) -> DataFrame:
    """Compute Pearson's r for each ordered pair of numeric columns, using pairwise-complete rows.

    The result is null if either column is constant on those rows. This is detected from min and
    max, because floating-point error can turn a zero variance into a tiny positive number.
    """
    pairs = combinations_with_replacement(numeric_columns(df), 2)
    pair_names = array_literal(
        [sorted({pair, pair[::-1]}) for pair in pairs], "array<array<string>>"
    )
    return (
        _explode_column_stats(measured or measure(df), "pairs")
        .withColumn("names", explode(pair_names[col("position")]))
        .selectExpr(
            "names[0] AS field_x", "names[1] AS field_y", "n_pairs", "pearson_r"
        )
    )


def preview(df: DataFrame, sort_col: str, limit: int = 10) -> DataFrame:
    """Return the first rows by ``sort_col``, then by all other columns, numbered in ``row_no``."""
    sort_order = [
        asc_nulls_last(quote(name)) for name in dict.fromkeys([sort_col, *df.columns])
    ]
    first_rows = df.orderBy(sort_order).limit(limit)
    row_no = row_number().over(Window.orderBy(sort_order)).cast("bigint")
    return first_rows.select(row_no.alias("row_no"), "*")


def _correlation(x: str, y: str) -> Column:
    if x == y:
        return expr(f"struct(count({x}), if(min({x}) < max({x}), 1D, NULL))")
    x, y = f"nvl2({y}, {x}, NULL)", f"nvl2({x}, {y}, NULL)"
    pearson_sql = f"try_divide(covar_pop({x}, {y}), stddev_pop({x}) * stddev_pop({y}))"
    non_constant_sql = f"min({x}) < max({x}) AND min({y}) < max({y})"
    return expr(
        f"struct(count({x}), if({non_constant_sql}, greatest(-1, least(1, {pearson_sql})), NULL))"
    )


def _explode_column_stats(measured: DataFrame, array_col: str) -> DataFrame:
    exploded_df = measured.selectExpr(f"posexplode({array_col}) AS (position, entry)")
    return exploded_df.select("position", "entry.*")


def _count_values(df: DataFrame) -> DataFrame:
    non_null_df = text_values(df).where("field_value IS NOT NULL")
    return non_null_df.groupBy(*_FIELD_AND_VALUE).agg(count("*").alias("n_rows"))
