"""Evaluation of risk scores against outcomes, for any number of models at once.

The operators take predictions with a ``score`` in [0, 1] and an ``outcome`` of 0 or 1 (bad). The
grouping columns ``by`` identify the model that produced them.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from riskloom.functions.columns import double_sql
from riskloom.functions.evidence import count_classes
from riskloom.operators.running_totals import running_totals
from riskloom.operators.sketches import quantile_sketch_sql

RUN_KEYS = ("run_id",)

_METRIC_EXPRESSIONS = {
    "accuracy": "try_divide(tp + tn, tp + fp + tn + fn)",
    "precision_score": "try_divide(tp, tp + fp)",
    "recall_score": "try_divide(tp, tp + fn)",
    "f1_score": "try_divide(2 * tp, 2 * tp + fp + fn)",
}


def is_valid_prediction() -> Column:
    """Return a predicate matching logged predictions with a valid score and a known outcome."""
    return F.expr("score BETWEEN 0 AND 1 AND outcome IN (0, 1)")


def valid_predictions(log_df: DataFrame, extra: Sequence[Column] = ()) -> DataFrame:
    """Filter to valid predictions and deduplicate; rows sharing an ID are assumed identical."""
    valid_df = log_df.where(is_valid_prediction()).select(
        "prediction_id", "run_id", "score", "outcome", *extra
    )
    return valid_df.distinct()


def confusion_counts(threshold: float = 0.5) -> list[Column]:
    """Return ``tp``, ``fp``, ``tn`` and ``fn`` aggregates; scores >= ``threshold`` predict bad."""
    predicted_bad = f"score >= {double_sql(threshold)}"
    return [
        F.expr(f"count_if({predicted_bad} AND outcome = 1) AS tp"),
        F.expr(f"count_if({predicted_bad} AND outcome = 0) AS fp"),
        F.expr(f"count_if(NOT {predicted_bad} AND outcome = 0) AS tn"),
        F.expr(f"count_if(NOT {predicted_bad} AND outcome = 1) AS fn"),
    ]


def with_classification_metrics(counts: DataFrame) -> DataFrame:
    """Add accuracy, precision, recall and F1 to confusion counts; null on a zero denominator."""
    return counts.selectExpr(
        "*", *[f"{expr} AS {name}" for name, expr in _METRIC_EXPRESSIONS.items()]
    )


def classification_metrics(
    predictions: DataFrame, by: Sequence[str] = RUN_KEYS, threshold: float = 0.5
) -> DataFrame:
    """Compute confusion counts, accuracy, precision, recall and F1."""
    return with_classification_metrics(
        predictions.groupBy(*by).agg(*confusion_counts(threshold))
    )


def roc_auc(predictions: DataFrame, by: Sequence[str] = RUN_KEYS) -> DataFrame:
    """Compute the exact ROC-AUC, counting ties as half, and the Kolmogorov-Smirnov statistic.

    Pairs are counted with exact integer arithmetic, so equally good models get identical AUCs.
    """
    counts = predictions.groupBy(*by, "score").agg(*count_classes("outcome"))
    twice_u_stat = "sum(CAST(bads AS DECIMAL(18, 0)) * (2 * goods_before + goods))"
    cdf_diff = """abs(try_divide(bads_before + bads, bads_total)
                 - try_divide(goods_before + goods, goods_total))"""
    return (
        running_totals(counts, by, ["score"], ["goods", "bads"])
        .groupBy(*by)
        .agg(
            F.expr("sum(bads) AS n_bad"),
            F.expr("sum(goods) AS n_good"),
            F.expr(
                f"try_divide(double({twice_u_stat}), 2D * sum(bads) * sum(goods)) AS roc_auc"
            ),
            F.expr(f"max({cdf_diff}) AS ks_stat"),
        )
    )


def approx_roc_auc(
    predictions: DataFrame, by: Sequence[str] = RUN_KEYS, n_quantiles: int = 400
) -> DataFrame:
    """Estimate ROC-AUC with one aggregation and no large sort, to within 0.003 by default.

    The AUC is computed from ``n_quantiles`` evenly spaced quantiles of each class's scores. Unlike
    fixed-width score buckets, this stays accurate however tightly the scores are clustered.
    """
    fractions = [(i + 0.5) / n_quantiles for i in range(n_quantiles)]
    sketches = [
        quantile_sketch_sql(f"if(outcome = {o}, score, NULL)", fractions)
        for o in (0, 1)
    ]
    group_cols = [*by, "n_bad", "n_good"]
    summaries = predictions.groupBy(*by).agg(
        F.expr("count_if(outcome = 1) AS n_bad"),
        F.expr("count_if(outcome = 0) AS n_good"),
        F.expr(f"array({', '.join(sketches)}) AS by_outcome"),
    )
    counts = (
        summaries.selectExpr(*group_cols, "posexplode(by_outcome) AS (outcome, scores)")
        .selectExpr(*group_cols, "outcome", "explode(scores) AS score")
        .groupBy(*group_cols, "score")
        .agg(*count_classes("outcome"))
    )
    goods_below = (
        F.sum("goods").over(Window.partitionBy(*by).orderBy("score")) - col("goods") / 2
    )
    return (
        counts.withColumn("beaten", goods_below)
        .groupBy(group_cols)
        .agg(
            F.expr(
                "try_divide(sum(bads * beaten), sum(bads) * sum(goods)) AS auc_estimate"
            )
        )
    )


def approval_cutoffs(predictions: DataFrame, by: Sequence[str] = RUN_KEYS) -> DataFrame:
    """Compute approval metrics for each whole-percent cutoff, approving all scores below it."""
    # score * 100 has rounding error, so use it only to find the nearest cutoff to compare against.
    nearest_cutoff = "bigint(rint(score * 100))"
    first_cutoff = F.expr(
        f"{nearest_cutoff} + int(score >= {nearest_cutoff} / 100D) AS first_cutoff"
    )
    # A model has at most 101 steps, since its scores lie in [0, 1].
    model_counts = (
        predictions.groupBy(*by, first_cutoff)
        .agg(F.expr("count(*) AS n"), F.expr("count_if(outcome = 1) AS bads"))
        .groupBy(*by)
        .agg(
            F.expr("collect_list(struct(first_cutoff, n, bads)) AS steps"),
            F.expr("sum(n) AS n_cases"),
            F.expr("sum(bads) AS n_bads"),
        )
    )
    approved_sql = (
        "aggregate(steps, 0L, (sum, s) -> sum + if(s.first_cutoff <= cutoff, s.{}, 0))"
    )
    return (
        model_counts.selectExpr("*", "explode(sequence(1L, 100L)) AS cutoff")
        .withColumn("n_approved", F.expr(approved_sql.format("n")))
        .withColumn("n_approved_bad", F.expr(approved_sql.format("bads")))
        .selectExpr(
            *by,
            "cutoff AS cutoff_percent",
            "n_approved",
            "n_approved_bad",
            "n_approved / n_cases AS approval_rate",
            "try_divide(n_approved_bad, n_approved) AS approved_bad_rate",
            "try_divide(n_bads - n_approved_bad, n_bads) AS bads_declined_share",
        )
    )


def score_bands(
    predictions: DataFrame, by: Sequence[str] = RUN_KEYS, n_bands: int = 10
) -> DataFrame:
    """Compare predicted and observed risk by quantile band, riskiest first; ties share a band."""
    counts = predictions.groupBy(*by, "score").agg(
        F.expr("count(*) AS n"), F.expr("count_if(outcome = 1) AS bads")
    )
    band = F.expr(f"1 + {n_bands} * (n_total - n_before - n) DIV n_total AS band")
    return (
        running_totals(counts, by, ["score"], ["n", "bads"])
        .groupBy(*by, band)
        .agg(
            F.expr("sum(n) AS n_cases"),
            F.expr("sum(bads) AS n_bad"),
            F.expr("min(score) AS min_score"),
            F.expr("max(score) AS max_score"),
            F.expr("sum(score * n) / sum(n) AS mean_score"),
            F.expr("sum(bads) / sum(n) AS bad_rate"),
            F.expr(
                "max(try_divide(bads_total - bads_before, bads_total)) AS bads_captured"
            ),
        )
    )


def leaderboard(runs: DataFrame, predictions: DataFrame) -> DataFrame:
    """List all runs with their parameters and ROC-AUC, ranking finished runs per experiment."""
    params_sql = "array_join(transform(params, entry -> entry.param || '=' || entry.setting), ',')"
    is_eligible = "run_status = 'finished' AND roc_auc IS NOT NULL"
    rank = f"row_number() OVER (PARTITION BY experiment, {is_eligible} ORDER BY roc_auc DESC, run_id)"
    return (
        runs.join(roc_auc(predictions), "run_id", "left")
        .selectExpr(
            "run_id",
            "experiment",
            "model_name",
            "run_status",
            f"coalesce({params_sql}, '') AS settings",
            "coalesce(n_bad + n_good, 0) AS n_usable",
            "roc_auc",
            f"if({is_eligible}, bigint({rank}), NULL) AS place",
        )
        .selectExpr("*", "place <=> 1 AS is_champion")
    )
