"""Good/bad counts and Weight of Evidence (WoE) per category or bin."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col, expr, log

from riskloom.functions.columns import quote
from riskloom.functions.evidence import (
    DEFAULT_SMOOTHING,
    as_category,
    as_filled_category,
    count_classes,
    divergence_term,
    information_value_term,
    is_labelled,
    smoothed_share,
)
from riskloom.operators.binning import (
    NULL_BIN,
    bin_table,
    count_bins,
    monotonic_bins,
    quantile_cuts,
    round_features,
)
from riskloom.operators.reshape import union_by_name, stack
from riskloom.operators.sketches import quantile_sketch_sql
from riskloom.sources.storage import materialize
from riskloom.sources.tables import create_local_table


def class_counts(
    df: DataFrame,
    columns: Sequence[str],
    label: str,
    to_category: Callable[[str], Column] = as_filled_category,
) -> DataFrame:
    """Count goods and bads for every observed category, labelled or not, in one aggregation."""
    labelled = df.withColumn("_label", col(quote(label)))
    return (
        stack(labelled, {name: to_category(name) for name in columns}, keep=["_label"])
        .groupBy("feature", "category")
        .agg(*count_classes("_label"))
    )


def with_class_totals(counts: DataFrame) -> DataFrame:
    """Add each feature's ``all_goods`` and ``all_bads``.

    Broadcasts one row per feature. A window would shuffle a feature's categories to one partition.
    """
    totals = counts.groupBy("feature").agg(
        expr("sum(goods) AS all_goods"), expr("sum(bads) AS all_bads")
    )
    return counts.join(broadcast(totals), "feature")


def with_smoothed_woe(
    counts: DataFrame, smoothing: float = DEFAULT_SMOOTHING
) -> DataFrame:
    """Add class totals, ``woe`` (positive means lower risk) and ``iv_part`` to the counts."""
    good_share = smoothed_share("goods", "all_goods", smoothing)
    bad_share = smoothed_share("bads", "all_bads", smoothing)
    return with_class_totals(counts).withColumns(
        {
            "woe": log(good_share / bad_share),
            "iv_part": divergence_term(good_share, bad_share),
        }
    )


def woe_table(
    df: DataFrame,
    columns: Sequence[str],
    label: str,
    smoothing: float = DEFAULT_SMOOTHING,
) -> DataFrame:
    """Compute class counts, smoothed WoE and the Information Value contribution per category."""
    woe_df = with_smoothed_woe(class_counts(df, columns, label), smoothing)
    return woe_df.drop("all_goods", "all_bads")


def approx_quantile_woe(
    df: DataFrame, columns: Sequence[str], label: str, n_bins: int = 10
) -> DataFrame:
    """Compute smoothed WoE for approximate quantile bins; the counts in each bin are exact."""
    labelled = df.where(is_labelled(label))
    # Quantile 1.0 is the exact maximum, which is dropped because it is not a cut point.
    fractions = [step / n_bins for step in range(1, n_bins + 1)]
    sketches = labelled.selectExpr(
        *[quantile_sketch_sql(quote(c), fractions) for c in columns]
    )
    cuts = {
        name: sorted(set(values or ()))[:-1]
        for name, values in zip(columns, sketches.first())
    }
    edges = create_local_table(
        df.sparkSession,
        [
            (name, bin_no, *bounds)
            for name in columns
            for bin_no, bounds in enumerate(
                zip([None, *cuts[name]], [*cuts[name], None])
            )
        ],
        "feature string, bin_no bigint, lower_cut double, upper_cut double",
    )
    counts = count_bins(labelled, cuts, label).where(col("bin_no") != NULL_BIN)
    return edges.join(with_smoothed_woe(counts), ["feature", "bin_no"]).drop(
        "lo", "hi", "iv_part"
    )


def information_value(
    df: DataFrame, numeric: Sequence[str], categorical: Sequence[str], label: str
) -> DataFrame:
    """Compute each feature's Information Value, using monotonic bins for numeric features."""
    labelled = materialize(
        round_features(df.where(is_labelled(label)), numeric).select(
            *map(quote, [*numeric, *categorical, label])
        )
    )
    categories = with_class_totals(
        class_counts(labelled, categorical, label, as_category)
    )
    bins = bin_table(df.sparkSession, monotonic_bins(labelled, numeric, label))
    iv_terms = union_by_name(bins, categories).withColumn(
        "iv_part", information_value_term()
    )
    return sum_iv_by_feature(iv_terms, [*numeric, *categorical], "iv")


def stability_index(
    baseline: DataFrame,
    current: DataFrame,
    numeric: Sequence[str],
    categorical: Sequence[str],
    n_bins: int = 10,
) -> DataFrame:
    """Compute each feature's Population Stability Index (PSI), binning at baseline quantiles.

    PSI is the smoothed Information Value with ``current`` and ``baseline`` as the two classes.
    """
    features = [*numeric, *categorical]

    def prepare_dataset(df: DataFrame, is_current: int) -> DataFrame:
        return round_features(df, numeric).selectExpr(
            *map(quote, features), f"{is_current} _side"
        )

    prepared_baseline = materialize(prepare_dataset(baseline, 0))
    combined = prepared_baseline.unionByName(prepare_dataset(current, 1))
    cuts = quantile_cuts(prepared_baseline, numeric, n_bins)
    counts = union_by_name(
        count_bins(combined, cuts, "_side"),
        class_counts(combined, categorical, "_side"),
    )
    return sum_iv_by_feature(with_smoothed_woe(counts), features, "stability_index")


def sum_iv_by_feature(
    bins: DataFrame, features: Sequence[str], output_col: str
) -> DataFrame:
    """Return ``n_bins`` and the sum of ``iv_part`` per feature, including features with no bins."""
    all_features = create_local_table(
        bins.sparkSession, zip(features), "feature string"
    )
    return (
        union_by_name(bins, all_features)
        .groupBy("feature")
        .agg(
            expr("count(iv_part) AS n_bins"),
            expr(f"coalesce(sum(iv_part), 0) AS {output_col}"),
        )
    )
