"""DuckDB reference SQL for the expected final tables of :mod:`claimsift.queries.streams`."""

from claimsift.queries.deliveries_sql import FILE_LINE_COUNTS
from claimsift.queries.evaluation_sql import FRAUD_F1, SCORED_AUDITS_CTE, cells
from claimsift.queries.features_sql import build_features_cte
from claimsift.queries.rules_sql import LABELLING_CTE, build_labelling_cte
from claimsift.queries.updates_sql import LATEST_MESSAGES_CTE, PROVIDER_DAILY_COUNTS

STREAM_INGEST_CSV = FILE_LINE_COUNTS

STREAM_UPSERT_CLAIMS = f"WITH {LATEST_MESSAGES_CTE} SELECT * FROM latest"

STREAM_RULE_ALERTS = f"""
WITH {build_labelling_cte("claim_feed", providers_from="claims")}
SELECT DISTINCT message_id, claim_id, rule_1, rule_2, rule_3, rule_4
FROM labelled WHERE is_fraud = 1
"""

STREAM_SUSPICIOUS_PROVIDERS = f"""
WITH {LABELLING_CTE}, counts AS (
    SELECT provider_id, count(DISTINCT claim_id) AS n_high_cost
    FROM claim_feed JOIN high_cost USING (procedure_code)
    WHERE provider_id IS NOT NULL GROUP BY provider_id
)
SELECT *, CAST(n_high_cost > (SELECT quantile_cont(n_high_cost, 0.95) FROM counts) AS INT)
    AS is_suspicious
FROM counts
"""

STREAM_PROVIDER_CLAIMS = f"WITH {build_features_cte('claims')} {PROVIDER_DAILY_COUNTS}"

STREAM_PATIENT_HISTORY = f"""
WITH {build_features_cte("(SELECT DISTINCT * FROM claims)")}
SELECT claim_id, days_since_last_patient_claim, patient_provider_claims_365d FROM featured
"""

STREAM_BILLED_DEVIATION = """
WITH means AS (
    SELECT provider_id, procedure_code, avg(billed_amount) AS mean FROM claims GROUP BY ALL
)
SELECT DISTINCT message_id, claim_id, mean AS avg_billed_per_proc_by_provider,
    CASE WHEN abs(billed_amount - mean) < 1e-7 THEN 0 ELSE billed_amount - mean END
        AS billed_amt_dev_from_avg_proc_by_provider
FROM claim_feed LEFT JOIN means USING (provider_id, procedure_code)
"""

STREAM_CONFUSION_COUNTS = f"""
WITH {SCORED_AUDITS_CTE}, counts AS (
    SELECT scored_month, {cells("score > 0.5")} FROM kept GROUP BY scored_month
)
SELECT scored_month, tp, fp, fn, tn, {FRAUD_F1} AS fraud_f1 FROM counts
"""

STREAM_REVIEW_QUEUE = """
SELECT strftime(scored_at, '%Y-%m') AS scored_month,
    CAST(row_number() OVER (PARTITION BY scored_month ORDER BY score DESC, claim_id) AS INT)
        AS queue_rank,
    claim_id, score
FROM (SELECT DISTINCT * FROM screening_scores) WHERE score > 0.5 QUALIFY queue_rank <= 10
"""
