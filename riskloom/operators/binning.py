"""Binning of numeric features for scorecards and drift reports."""

from bisect import bisect_left
from collections.abc import Mapping, Sequence
from fractions import Fraction
from itertools import groupby
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, get

from riskloom.functions.columns import array_literal, quote
from riskloom.functions.evidence import count_classes, is_labelled
from riskloom.operators.order_statistics import RankedColumns, cut_ranks
from riskloom.operators.reshape import stack_numbers
from riskloom.sources.tables import create_local_table

NULL_BIN = -1


class Bin(NamedTuple):
    """A non-empty bin with its minimum and maximum values; both are None for the null bin."""

    bin_no: int
    lo: float | None
    hi: float | None
    goods: int
    bads: int


class Binning(NamedTuple):
    """A feature's bins: single values if ``by_value``, otherwise ranges with upper bound ``hi``."""

    bins: list[Bin]
    by_value: bool


def round_features(
    df: DataFrame, columns: Sequence[str], decimals: int = 6
) -> DataFrame:
    """Round half up, so that values that differ only by floating-point error share a bin."""
    double_cols = [
        name for name, dtype in df.dtypes if name in columns and dtype == "double"
    ]
    return df.withColumns(
        {c: expr(f"round({quote(c)}, {decimals})") for c in double_cols}
    )


def count_bins(
    df: DataFrame, cuts: Mapping[str, Sequence[float]], label: str
) -> DataFrame:
    """Return ``feature`` and the ``Bin`` fields for right-closed bins between ascending cut points.

    A value's bin number is the count of cut points below it. The binary search is unrolled into
    projections, so it stays in whole-stage codegen and is cheap even with hundreds of cut points.
    """
    feature_cuts = get(array_literal(list(cuts.values()), "array<double>"), "position")
    binned = stack_numbers(df, list(cuts), keep=[label]).select(
        "*", feature_cuts.alias("cuts"), expr("0 AS bin_no")
    )
    for bit in reversed(range(max(map(len, cuts.values()), default=0).bit_length())):
        candidate_bin = f"bin_no + {1 << bit}"
        search_step = (
            f"if(get(cuts, {candidate_bin} - 1) < value, {candidate_bin}, bin_no)"
        )
        binned = binned.withColumn("bin_no", expr(search_step))
    # Aggregating bin_no blocks predicate pushdown, which would repeat the search in later filters.
    bin_no = f"max(if(value IS NULL, {NULL_BIN}L, bin_no)) AS bin_no"
    return (
        binned.groupBy("position", expr("if(value IS NULL, NULL, bin_no) AS bin"))
        .agg(
            *map(expr, [bin_no, "min(value) AS lo", "max(value) AS hi"]),
            *count_classes(label),
        )
        .withColumn("feature", get(array_literal(list(cuts), "string"), "position"))
        .selectExpr("feature", *Bin._fields)
    )


def quantile_cuts(
    df: DataFrame, columns: Sequence[str], n_bins: int
) -> dict[str, list[float]]:
    """Return each column's exact, distinct cut points for ``n_bins`` equal-frequency bins."""
    ranked = RankedColumns(df, columns)
    values = ranked.values_at(
        {name: cut_ranks(ranked.count(name), n_bins) for name in columns}
    )
    return {name: sorted(set(values[name].values())) for name in columns}


def monotonic_bins(
    df: DataFrame,
    columns: Sequence[str],
    label: str,
    max_bins: int = 20,
    min_bins: int = 3,
    max_discrete: int = 5,
) -> dict[str, Binning]:
    """Return each feature's finest quantile binning with a monotonic bad rate.

    Falls back to ``min_bins`` if none is monotonic. A feature with at most ``max_discrete``
    distinct values gets one bin per value. Rows are counted once, using the union of all candidate
    cut points, and each candidate binning is then built by merging those counts.
    """
    labelled = df.where(is_labelled(label))
    ranked = RankedColumns(labelled, columns)
    discrete_values = {
        name: ranked.distinct_if_few(name, max_discrete) for name in columns
    }
    ranks = {
        name: [
            cut_ranks(ranked.count(name), k) for k in range(max_bins, min_bins - 1, -1)
        ]
        for name in columns
        if discrete_values[name] is None
    }
    values = ranked.values_at({name: set().union(*ranks[name]) for name in ranks})
    candidates = {name: [cuts] for name, cuts in discrete_values.items()} | {
        name: [[values[name][rank] for rank in rank_set] for rank_set in ranks[name]]
        for name in ranks
    }

    all_cuts = {name: sorted(set().union(*candidates[name])) for name in columns}
    fine_bins = {name: [] for name in columns}
    for feature, *fields in sorted(count_bins(labelled, all_cuts, label).collect()):
        fine_bins[feature].append(Bin(*fields))
    return {
        name: Binning(
            _first_monotonic(fine_bins[name], candidates[name]), name not in ranks
        )
        for name in columns
    }


def bin_table(spark: SparkSession, binnings: Mapping[str, Binning]) -> DataFrame:
    """Return one row per bin, with the per-feature totals ``all_goods`` and ``all_bads``."""
    rows = [
        (feature, *feature_bin, sum(b.goods for b in bins), sum(b.bads for b in bins))
        for feature, (bins, _) in binnings.items()
        for feature_bin in bins
    ]
    return create_local_table(
        spark,
        rows,
        "feature string, bin_no bigint, lo double, hi double, goods bigint, bads bigint, "
        "all_goods bigint, all_bads bigint",
    )


def _first_monotonic(fine_bins: list[Bin], candidates: list[list[float]]) -> list[Bin]:
    null_bins = [b for b in fine_bins if b.bin_no == NULL_BIN]
    for cuts in candidates:
        bins = _merge_bins(fine_bins[len(null_bins) :], cuts)
        bad_rates = [Fraction(b.bads, b.goods + b.bads) for b in bins]
        if bad_rates in (sorted(bad_rates), sorted(bad_rates, reverse=True)):
            break
    return null_bins + bins


def _merge_bins(bins: list[Bin], cuts: list[float]) -> list[Bin]:
    groups = [
        list(group) for _, group in groupby(bins, lambda b: bisect_left(cuts, b.hi))
    ]
    return [
        Bin(
            i,
            group[0].lo,
            group[-1].hi,
            sum(b.goods for b in group),
            sum(b.bads for b in group),
        )
        for i, group in enumerate(groups)
    ]
