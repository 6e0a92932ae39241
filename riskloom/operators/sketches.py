"""Approximate statistics with known error bounds, using mergeable sketches.

Each needs a single scan and no shuffle of the input rows.
"""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    date_add,
    get,
    hll_sketch_estimate,
    hll_union_agg,
    to_date,
)

from riskloom.functions.columns import (
    array_literal,
    column,
    numeric_columns,
    quote,
    text_columns,
)
from riskloom.operators.reshape import stack
from riskloom.schema import CUSTOMER, EVENT_TIME

# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 4000

# 2 ** 14 HyperLogLog registers give distinct counts a standard error of 0.8%.
_HLL_BITS = 14

# This many counters bound the frequency error at 0.05% of the row count.
_FREQUENT_COUNTERS = 6000


def quantile_sketch_sql(expr: str, probabilities: Sequence[float]) -> str:
    """Build the SQL aggregate for approximate quantiles, without interpolation."""
    probabilities_sql = ", ".join(f"{probability!r}D" for probability in probabilities)
    return f"approx_percentile(double({expr}), array({probabilities_sql}), {QUANTILE_ACCURACY})"


def approx_quantiles(
    df: DataFrame, percentiles: Sequence[int] = (1, 5, 25, 50, 75, 95, 99)
) -> DataFrame:
    """Estimate percentiles for each numeric column that has non-null values."""
    sketch = quantile_sketch_sql(
        "{0}", [percentile / 100 for percentile in percentiles]
    )
    return (
        _aggregate_per_column(
            df, numeric_columns(df), f"count({{0}}) AS n_values, {sketch} AS estimates"
        )
        .selectExpr(
            "field_name", "n_values", "posexplode(estimates) AS (position, estimate)"
        )
        .withColumn("pct", get(array_literal(percentiles, "bigint"), "position"))
        .select("field_name", "pct", "n_values", "estimate")
    )


def approx_distinct_counts(df: DataFrame) -> DataFrame:
    """Estimate the number of distinct values in each string column."""
    sketch = _distinct_sketch_sql("{0}")
    agg_template = (
        f"count({{0}}) AS n_present, hll_sketch_estimate({sketch}) AS distinct_estimate"
    )
    return _aggregate_per_column(df, text_columns(df), agg_template)


def approx_frequent_values(df: DataFrame, min_share: float = 0.0045) -> DataFrame:
    """Return the values estimated to exceed ``min_share`` of a string column's non-null rows."""
    top_k = f"approx_top_k({{0}}, {math.ceil(2 / min_share)}, {_FREQUENT_COUNTERS})"
    agg_template = (
        f"count({{0}}) AS n_present, {top_k} FILTER (WHERE {{0}} IS NOT NULL) AS top"
    )
    return (
        _aggregate_per_column(df, text_columns(df), agg_template)
        .selectExpr(
            "field_name", "n_present", "inline(top) AS (field_value, count_estimate)"
        )
        .where(col("count_estimate") > col("n_present") * min_share)
        .drop("n_present")
    )


def approx_active_customers(payments: DataFrame) -> DataFrame:
    """Estimate active customers over the trailing 1, 30 and 90 days for each day with payments.

    Payments are aggregated into one sketch per day. Thirty daily sketches are merged into a
    30-day sketch, and three 30-day sketches into a 90-day sketch.
    """
    daily = (
        payments.where(f"{CUSTOMER} IS NOT NULL AND {EVENT_TIME} IS NOT NULL")
        .groupBy(to_date(EVENT_TIME).alias("activity_date"))
        .agg(
            count("*").alias("n_rows"),
            F.expr(_distinct_sketch_sql(CUSTOMER)).alias("sketch"),
        )
        .withColumn("active_1d", hll_sketch_estimate("sketch"))
    )
    monthly = _roll_up_sketches(daily, step=1, span=30)
    return (
        _roll_up_sketches(monthly, step=30, span=90)
        .where("n_rows IS NOT NULL")
        .drop("sketch")
    )


def _roll_up_sketches(sketches: DataFrame, step: int, span: int) -> DataFrame:
    """Merge ``step``-day sketches into ``span``-day sketches, preserving each day's metrics."""
    metric_cols = [
        name for name in sketches.columns if name not in ("activity_date", "sketch")
    ]
    return (
        sketches.selectExpr("*", f"explode(sequence(0, {span - step}, {step})) AS age")
        .groupBy(date_add("activity_date", "age").alias("activity_date"))
        .agg(
            *[
                F.expr(f"max({name}) FILTER (WHERE age = 0) AS {name}")
                for name in metric_cols
            ],
            hll_union_agg("sketch").alias("sketch"),
        )
        .withColumn(f"active_{span}d", hll_sketch_estimate("sketch"))
    )


def _distinct_sketch_sql(expr: str) -> str:
    # Hash the values first because hll_sketch_agg ignores empty strings.
    return f"hll_sketch_agg(if({expr} IS NULL, NULL, xxhash64({expr})), {_HLL_BITS})"


def _aggregate_per_column(
    df: DataFrame, columns: Sequence[str], agg_template: str
) -> DataFrame:
    """Return one row of aggregates per column; ``{0}`` in ``agg_template`` is the column."""
    if not columns:
        return _aggregate_per_column(
            df.selectExpr("string(NULL) AS none"), ["none"], agg_template
        ).limit(0)
    wide = df.selectExpr(
        *[f"struct({agg_template.format(c)}) AS {c}" for c in map(quote, columns)]
    )
    results = {name: column(name) for name in columns}
    return stack(wide, results, names=("field_name", "result")).select(
        "field_name", "result.*"
    )
