"""DuckDB reference queries for the evaluation jobs."""

USABLE_PREDICTIONS = """(
    SELECT DISTINCT * FROM prediction_log
    WHERE NOT isnan(score) AND score BETWEEN 0 AND 1 AND outcome IN (0, 1))"""

CONFUSION_AND_RATES = """
count(*) FILTER (score >= 0.5 AND outcome = 1) AS tp,
count(*) FILTER (score >= 0.5 AND outcome = 0) AS fp,
count(*) FILTER (score < 0.5 AND outcome = 0) AS tn,
count(*) FILTER (score < 0.5 AND outcome = 1) AS fn,
(tp + tn) / count(*) AS accuracy, tp / nullif(tp + fp, 0) AS precision_score,
tp / nullif(tp + fn, 0) AS recall_score"""

CLASSIFICATION_METRICS = f"""
SELECT run_id, {CONFUSION_AND_RATES}, 2 * tp / nullif(2 * tp + fp + fn, 0) AS f1_score
FROM {USABLE_PREDICTIONS} GROUP BY run_id"""


def roc_auc_sql(predictions: str, group_by: str) -> str:
    """Build SQL that computes ROC-AUC from the positive class's mid-ranks (Mann-Whitney U)."""
    return f"""
    SELECT {group_by}, count(*) FILTER (outcome = 1) AS n_bad, count(*) FILTER (outcome = 0) AS n_good,
           (sum(mid_rank * outcome) - n_bad * (n_bad + 1) / 2)
               / nullif(n_bad * n_good, 0) AS roc_auc,
           max(abs(bad_share - good_share)) AS ks_stat
    FROM (
        SELECT *, (rank() OVER up_to + count(*) OVER up_to) / 2 AS mid_rank,
               sum(outcome) OVER up_to / nullif(sum(outcome) OVER whole, 0) AS bad_share,
               sum(1 - outcome) OVER up_to / nullif(sum(1 - outcome) OVER whole, 0) AS good_share
        FROM {predictions}
        WINDOW whole AS (PARTITION BY {group_by}), up_to AS (PARTITION BY {group_by} ORDER BY score)
    ) GROUP BY {group_by}"""


ROC_AUC = roc_auc_sql(USABLE_PREDICTIONS, "run_id")

APPROVAL_CUTOFFS = f"""
SELECT run_id, cutoff_percent, count(*) FILTER (is_approved) AS n_approved,
       count(*) FILTER (is_approved AND outcome = 1) AS n_approved_bad,
       n_approved / count(*) AS approval_rate,
       n_approved_bad / nullif(n_approved, 0) AS approved_bad_rate,
       avg((NOT is_approved)::INT) FILTER (outcome = 1) AS bads_declined_share
FROM (
    SELECT *, score < cutoff_percent / 100 AS is_approved
    FROM (SELECT *, unnest(range(1, 101)) AS cutoff_percent FROM {USABLE_PREDICTIONS})
) GROUP BY run_id, cutoff_percent"""

SCORE_DECILES = f"""
SELECT run_id, band, count(*) AS n_cases, sum(outcome)::BIGINT AS n_bad, min(score) AS min_score,
       max(score) AS max_score, avg(score) AS mean_score, avg(outcome) AS bad_rate,
       sum(sum(outcome)) OVER (PARTITION BY run_id ORDER BY band)
           / nullif(sum(sum(outcome)) OVER (PARTITION BY run_id), 0) AS bads_captured
FROM (
    SELECT *, 1 + 10 * (rank() OVER (PARTITION BY run_id ORDER BY score DESC) - 1)
                  // count(*) OVER (PARTITION BY run_id) AS band
    FROM {USABLE_PREDICTIONS}
) GROUP BY run_id, band"""

RUN_LEADERBOARD = f"""
WITH runs AS MATERIALIZED (SELECT * FROM model_runs LEFT JOIN ({ROC_AUC}) USING (run_id))
SELECT run_id, experiment, model_name, run_status,
       coalesce(array_to_string([p.param || '=' || p.setting FOR p IN params
                                 IF p.param IS NOT NULL AND p.setting IS NOT NULL], ','), '')
           AS settings,
       coalesce(n_bad + n_good, 0) AS n_usable, roc_auc, place,
       coalesce(place = 1, false) AS is_champion
FROM runs LEFT JOIN (
    SELECT run_id,
           row_number() OVER (PARTITION BY experiment ORDER BY roc_auc DESC, run_id) AS place
    FROM runs WHERE run_status = 'finished' AND roc_auc IS NOT NULL
) USING (run_id)"""
