"""DuckDB reference SQL for the exact queries in :mod:`claimsift.queries.evaluation`."""

SCORED_AUDITS_CTE = """
scored AS (
    SELECT *, strftime(scored_at, '%Y-%m') AS scored_month
    FROM audited_claims JOIN (SELECT DISTINCT * FROM screening_scores) USING (claim_id)
    WHERE score IS NOT NULL
), kept AS (
    SELECT * FROM scored WHERE verdict IN (0, 1)
)"""

_CURVE_CTE = f"""
{SCORED_AUDITS_CTE}, ranked AS (
    SELECT score, verdict,
        count(*) FILTER (verdict = 1) OVER (ORDER BY score DESC) AS tp,
        count(*) FILTER (verdict = 0) OVER (ORDER BY score DESC) AS fp,
        count(*) FILTER (verdict = 1) OVER () AS all_fraud,
        rank() OVER (ORDER BY score) + (count(*) OVER (PARTITION BY score) - 1) / 2 AS mid_rank
    FROM kept
), curve AS (
    SELECT DISTINCT score AS threshold, tp, fp, tp + fp AS n_flagged,
        tp / (tp + fp) AS precision_value, coalesce(tp / nullif(all_fraud, 0), 1) AS recall_value,
        2 * precision_value * recall_value / (precision_value + recall_value + 1e-6) AS f1_value
    FROM ranked
), best AS (
    SELECT * FROM curve ORDER BY f1_value DESC, threshold LIMIT 1
), ranking AS (
    SELECT count(*) FILTER (verdict = 1) AS n_fraud, count(*) FILTER (verdict = 0) AS n_not_fraud,
        (sum(mid_rank * verdict) - n_fraud * (n_fraud + 1) / 2) / nullif(n_fraud * n_not_fraud, 0)
            AS roc_auc,
        avg(tp / (tp + fp)) FILTER (verdict = 1) AS average_precision
    FROM ranked
), predictions AS (
    SELECT *, CAST(score > 0.5 AS INT) AS predicted_default,
        CASE WHEN score >= (SELECT threshold FROM best) THEN 1 ELSE 0 END AS predicted_optimal
    FROM scored
)"""


def safe_divide(numerator: str, denominator: str) -> str:
    """Return SQL for ``numerator / denominator`` that yields 0 on division by zero."""
    return f"coalesce(({numerator}) / nullif({denominator}, 0), 0)"


def cells(flag_condition: str) -> str:
    """Return a SELECT list of confusion counts, where ``flag_condition`` predicts fraud."""
    return f"""
        count(*) FILTER (verdict = 0 AND NOT ({flag_condition})) AS tn,
        count(*) FILTER (verdict = 0 AND {flag_condition}) AS fp,
        count(*) FILTER (verdict = 1 AND NOT ({flag_condition})) AS fn,
        count(*) FILTER (verdict = 1 AND {flag_condition}) AS tp"""


FRAUD_F1 = safe_divide("2 * tp", "2 * tp + fp + fn")


def _build_class_report_cte(prediction_column: str) -> str:
    metrics = ("precision_value", "recall_value", "f1_value")
    totals = "CAST(sum(support) AS BIGINT), CAST(sum(n_correct) AS BIGINT) FROM classes"
    return f"""
counts AS (
    SELECT {cells(f"{prediction_column} = 1")} FROM predictions
), sides AS (
    SELECT 'Fraud' AS report_row, tp, fp, fn FROM counts
    UNION ALL SELECT 'Not Fraud', tn, fn, fp FROM counts
), classes AS (
    SELECT report_row, {safe_divide("tp", "tp + fp")} AS precision_value,
        {safe_divide("tp", "tp + fn")} AS recall_value, {FRAUD_F1} AS f1_value,
        tp + fn AS support, tp AS n_correct
    FROM sides
), report AS (
    SELECT * FROM classes
    UNION ALL SELECT 'accuracy', {", ".join([safe_divide("sum(n_correct)", "sum(support)")] * 3)},
        {totals}
    UNION ALL SELECT 'macro avg', {", ".join(f"avg({name})" for name in metrics)}, {totals}
    UNION ALL SELECT 'weighted avg',
        {", ".join(safe_divide(f"sum({name} * support)", "sum(support)") for name in metrics)}, {totals}
)"""


EVALUATION_REPORT = f"""
WITH {_CURVE_CTE}, settings AS (
    SELECT 'default' AS setting, CAST(0.5 AS DOUBLE) AS threshold, {cells("predicted_default = 1")}
    FROM predictions
    UNION ALL
    SELECT 'optimal', (SELECT threshold FROM best), {cells("predicted_optimal = 1")}
    FROM predictions
)
SELECT *, {safe_divide("tp", "tp + fp")} AS fraud_precision, {safe_divide("tp", "tp + fn")} AS fraud_recall,
    {FRAUD_F1} AS fraud_f1, {safe_divide("tp + tn", "tp + tn + fp + fn")} AS accuracy,
    (SELECT roc_auc FROM ranking) AS roc_auc,
    (SELECT average_precision FROM ranking) AS average_precision
FROM settings
"""

REVIEW_LISTS = f"""
WITH {_CURVE_CTE}, listed AS (
    SELECT 'predicted_fraud' AS list_name, * FROM predictions
        WHERE predicted_optimal = 1 AND verdict IN (0, 1)
    UNION ALL SELECT 'false_negatives', * FROM predictions
        WHERE predicted_optimal = 0 AND verdict = 1
    UNION ALL SELECT 'false_positives', * FROM predictions
        WHERE predicted_optimal = 1 AND verdict = 0
)
SELECT list_name,
    CAST(row_number() OVER (PARTITION BY list_name ORDER BY score DESC, claim_id) AS INT)
        AS list_rank,
    claim_id, billed_amount, paid_amount, reason_code, outcome, score,
    predicted_optimal AS predicted, verdict
FROM listed QUALIFY list_rank <= 10
"""

ATTACH_PREDICTIONS = f"""
WITH {_CURVE_CTE}
SELECT claim_id, provider_id, billed_amount, allowed_amount, paid_amount, reason_code, outcome,
    verdict, score, predicted_default, predicted_optimal
FROM predictions
"""

CONFUSION_MATRIX = f"""
WITH {SCORED_AUDITS_CTE}
SELECT cell.verdict, predicted, count(claim_id) AS n_claims
FROM (VALUES (0, 0), (0, 1), (1, 0), (1, 1)) cell(verdict, predicted)
LEFT JOIN kept ON kept.verdict = cell.verdict AND CAST(score > 0.5 AS INT) = predicted
GROUP BY cell.verdict, predicted
"""

CLASSIFICATION_REPORT = f"""
WITH {_CURVE_CTE}, {_build_class_report_cte("predicted_default")}
SELECT * EXCLUDE (n_correct) FROM report
"""

EVALUATE_AT_BEST_THRESHOLD = f"""
WITH {_CURVE_CTE}, {_build_class_report_cte("predicted_optimal")}
SELECT report_row, (SELECT threshold FROM best) AS threshold, * EXCLUDE (report_row) FROM report
"""

ROC_AUC = f"WITH {_CURVE_CTE} SELECT n_fraud, n_not_fraud, roc_auc FROM ranking"

AVERAGE_PRECISION = f"""
WITH {_CURVE_CTE}
SELECT average_precision, n_fraud + n_not_fraud AS n_claims,
    n_fraud / nullif(n_claims, 0) AS fraud_share
FROM ranking
"""

PRECISION_RECALL_CURVE = f"""
WITH {_CURVE_CTE}, points AS (
    SELECT threshold, tp, fp, precision_value, recall_value FROM curve
    UNION ALL SELECT NULL, 0, 0, 1, 0
)
SELECT row_number() OVER (ORDER BY threshold NULLS LAST) AS point_no, * FROM points
"""

BEST_F1_THRESHOLD = f"""
WITH {_CURVE_CTE}
SELECT threshold, precision_value, recall_value, f1_value, n_flagged FROM best WHERE tp > 0
"""

RECALL_AT_MIN_PRECISION = f"""
WITH {_CURVE_CTE}
SELECT min_precision_pct, threshold, precision_value, recall_value, n_flagged
FROM (VALUES (50), (60), (70), (80), (90), (99)) wanted(min_precision_pct)
LEFT JOIN curve ON 100 * tp >= min_precision_pct * n_flagged
QUALIFY row_number() OVER (PARTITION BY min_precision_pct ORDER BY tp DESC, threshold DESC) = 1
"""

THRESHOLD_BACKTEST = f"""
WITH {SCORED_AUDITS_CTE}, earlier AS (
    SELECT months.scored_month, score,
        sum(verdict) OVER from_top AS tp,
        tp / count(*) OVER from_top AS p,
        tp / sum(verdict) OVER (PARTITION BY months.scored_month) AS r
    FROM (SELECT DISTINCT scored_month FROM kept) months
    JOIN kept ON kept.scored_month < months.scored_month
    WINDOW from_top AS (PARTITION BY months.scored_month ORDER BY score DESC)
), tuned AS (
    SELECT scored_month, first(score ORDER BY 2 * p * r / (p + r + 1e-6) DESC, score) AS threshold
    FROM earlier WHERE tp > 0 GROUP BY scored_month
), counts AS (
    SELECT scored_month, threshold, {cells("score >= threshold")}
    FROM kept JOIN tuned USING (scored_month) GROUP BY scored_month, threshold
)
SELECT scored_month, threshold, tp, fp, fn, {FRAUD_F1} AS fraud_f1 FROM counts
"""

THRESHOLD_WORKLOAD = f"""
WITH {SCORED_AUDITS_CTE}, judged AS (
    SELECT CAST(pct AS INT) AS threshold_pct, verdict, paid_amount, score >= pct / 100 AS flagged
    FROM range(101) steps(pct) LEFT JOIN kept ON true
)
SELECT threshold_pct, count(*) FILTER (flagged) AS n_flagged,
    count(*) FILTER (flagged AND verdict = 0) AS n_false_alarms,
    count(*) FILTER (NOT flagged AND verdict = 1) AS n_missed,
    coalesce(sum(paid_amount) FILTER (flagged AND verdict = 1), 0) AS paid_caught,
    coalesce(sum(paid_amount) FILTER (NOT flagged AND verdict = 1), 0) AS paid_missed
FROM judged GROUP BY threshold_pct
"""

METRICS_BY_SEGMENT = f"""
WITH {SCORED_AUDITS_CTE}, members AS (
    SELECT segment_column, segment_value, verdict, score,
        rank() OVER (PARTITION BY segment_column, segment_value ORDER BY score)
            + (count(*) OVER (PARTITION BY segment_column, segment_value, score) - 1) / 2
            AS mid_rank
    FROM kept UNPIVOT (segment_value FOR segment_column IN (plan_type, procedure_code, provider_id))
), counts AS (
    SELECT segment_column, segment_value, sum(mid_rank * verdict) AS fraud_ranks,
        {cells("score > 0.5")}
    FROM members GROUP BY segment_column, segment_value
)
SELECT segment_column, segment_value, tn + fp + fn + tp AS n_claims, tp + fn AS n_fraud,
    {FRAUD_F1} AS fraud_f1,
    (fraud_ranks - n_fraud * (n_fraud + 1) / 2) / nullif(n_fraud * (tn + fp), 0) AS roc_auc
FROM counts
"""
