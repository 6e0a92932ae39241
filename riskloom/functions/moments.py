"""Aggregates that stay exact where floating-point error would change the result."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, stddev_samp, when

from riskloom.functions.columns import column, quote


def total(name: str) -> Column:
    """Sum a column, returning 0 instead of null when there are no values."""
    return expr(f"coalesce(sum({quote(name)}), 0)")


def sample_stddev(col: str | Column) -> Column:
    """Return the sample standard deviation, or null for fewer than two values.

    Constant input gives exactly 0, even if merging partial aggregates leaves an error like 1e-13.
    """
    value = column(col) if isinstance(col, str) else col
    return stddev_samp(value) * when(F.min(value) == F.max(value), 0).otherwise(1)


def stddev_from_sums(
    count_col: str, sum_col: str, sum_sq_col: str, is_int: bool = True
) -> Column:
    """Compute the sample standard deviation from a count, sum and sum of squares.

    Integer sums (``is_int``) merge exactly in any order. The sum of squares is re-centred on the
    integer part of the mean in exact arithmetic, which avoids catastrophic cancellation for large
    values with low variance.
    """
    n = quote(count_col)
    s = quote(sum_col)
    sum_sq = quote(sum_sq_col)
    if is_int:
        centred = (
            f"{sum_sq} - ({s} DIV {n}) * (CAST({s} AS DECIMAL(19, 0)) + {s} % {n})"
        )
        sum_sq_deviations = f"double({centred}) - pow({s} % {n}, 2) / {n}"
    else:
        sum_sq_deviations = f"greatest({sum_sq} - pow({s}, 2) / {n}, 0)"
    return expr(f"if({n} > 1, sqrt(({sum_sq_deviations}) / ({n} - 1)), NULL)")
