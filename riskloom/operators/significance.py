"""Hypothesis tests for association between features and the label.

Spark aggregates the rows to per-feature statistics; p-values are computed on the driver.
"""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import avg, count, expr

from riskloom.functions.columns import quote
from riskloom.functions.distributions import chi_square_tail, student_two_tails
from riskloom.functions.evidence import is_labelled
from riskloom.functions.moments import sample_stddev
from riskloom.operators.evidence import class_counts, with_class_totals
from riskloom.operators.reshape import stack_numbers
from riskloom.sources.tables import create_local_table

_EMPTY_STATS = Row(n=0, mean=None, deviation=None)


def chi_square_tests(
    df: DataFrame, columns: Sequence[str], label_col: str
) -> DataFrame:
    """Compute Pearson's chi-square independence test (no continuity correction) and Cramer's V."""
    counts = with_class_totals(
        class_counts(df.where(is_labelled(label_col)), columns, label_col)
    )
    # A category's chi-square contribution, summed over both classes. Null if a class is absent.
    contribution_sql = """try_divide(pow(double(goods) * all_bads - double(bads) * all_goods, 2),
                               double(goods + bads) * all_goods * all_bads)"""
    statistics = counts.groupBy("feature").agg(
        expr("sum(goods + bads)"),
        expr(f"coalesce(sum({contribution_sql}), 0)"),
        expr("if(sum(goods) > 0 AND sum(bads) > 0, count(*) - 1, 0)"),
    )
    return create_local_table(
        df.sparkSession,
        [
            (
                feature,
                n,
                statistic,
                dof,
                math.sqrt(statistic / n),
                chi_square_tail(statistic, dof),
            )
            for feature, n, statistic, dof in statistics.collect()
        ],
        "feature string, n_rows bigint, chi_square double, dof bigint, cramers_v double, "
        "p_value double",
    )


def welch_tests(df: DataFrame, columns: Sequence[str], label_col: str) -> DataFrame:
    """Run Welch's two-sided t-test; ``t_stat`` is positive if the bad class has the higher mean."""
    class_stats = (
        stack_numbers(df.where(is_labelled(label_col)), columns, keep=[label_col])
        .groupBy("position", expr(f"int({quote(label_col)}) AS label"))
        .agg(
            count("value").alias("n"),
            avg("value").alias("mean"),
            sample_stddev("value").alias("deviation"),
        )
    )
    stats = {(row.position, row.label): row for row in class_stats.collect()}
    rows = []
    for position, feature in enumerate(columns):
        good = stats.get((position, 0), _EMPTY_STATS)
        bad = stats.get((position, 1), _EMPTY_STATS)
        rows.append(
            (feature, good.n, bad.n, good.mean, bad.mean, *_welch_test(good, bad))
        )
    return create_local_table(
        df.sparkSession,
        rows,
        "feature string, n_good bigint, n_bad bigint, mean_good double, mean_bad double, "
        "t_stat double, dof double, p_value double",
    )


def _welch_test(good: Row, bad: Row) -> tuple[float | None, float | None, float | None]:
    if min(good.n, bad.n) < 2 or good.deviation == bad.deviation == 0:
        return None, None, None
    good_se_sq = good.deviation**2 / good.n
    bad_se_sq = bad.deviation**2 / bad.n
    t_stat = (bad.mean - good.mean) / math.sqrt(good_se_sq + bad_se_sq)
    dof = (good_se_sq + bad_se_sq) ** 2 / (
        good_se_sq**2 / (good.n - 1) + bad_se_sq**2 / (bad.n - 1)
    )
    return t_stat, dof, student_two_tails(t_stat, dof)
