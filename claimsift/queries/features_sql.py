"""DuckDB reference SQL for :mod:`claimsift.queries.features`."""

from claimsift.operators.features import ENGINEERED_FEATURES


def build_features_cte(table: str) -> str:
    """Build the ``featured`` CTE, which adds all features and intermediate columns to ``table``."""
    return f"""
featured AS (
    SELECT *,
        CASE WHEN paid_amount = 0 AND outcome = 'Denied' THEN 1 ELSE 0 END AS is_zero_paid_denial,
        billed_amount * is_zero_paid_denial + 0.0 AS billed_amt_if_zero_paid_denial,
        CASE WHEN reason_code IN ('Patient eligibility', 'Pre-existing cond') THEN 1 ELSE 0 END
            AS is_patient_elig_preexist_reason,
        billed_amount * is_patient_elig_preexist_reason + 0.0
            AS billed_amt_if_patient_elig_preexist,
        billed_amount / nullif(allowed_amount + 1e-6, 0) AS billed_to_allowed_ratio,
        allowed_amount / nullif(paid_amount + 1e-6, 0) AS allowed_to_paid_ratio,
        count(patient_id || provider_id) OVER (
            PARTITION BY patient_id, provider_id ORDER BY date_of_service
            RANGE BETWEEN INTERVAL 365 DAYS PRECEDING AND INTERVAL 1 DAY PRECEDING
        ) AS patient_provider_claims_365d,
        count(provider_id) OVER (
            PARTITION BY provider_id ORDER BY date_of_service
            RANGE BETWEEN INTERVAL 30 DAYS PRECEDING AND INTERVAL 1 DAY PRECEDING
        ) AS provider_claims_30d,
        CAST(CASE WHEN patient_id IS NULL THEN 0
            ELSE date_of_service - lag(date_of_service, 1, date_of_service) OVER (
                PARTITION BY patient_id ORDER BY date_of_service, claim_id
            ) END AS INT) AS days_since_last_patient_claim,
        avg(billed_amount) FILTER (provider_id || procedure_code IS NOT NULL) OVER (
            PARTITION BY provider_id, procedure_code
        ) AS avg_billed_per_proc_by_provider,
        CASE WHEN abs(billed_amount - avg_billed_per_proc_by_provider) < 1e-7 THEN 0
            ELSE billed_amount - avg_billed_per_proc_by_provider
        END AS billed_amt_dev_from_avg_proc_by_provider
    FROM {table}
)"""


_FEATURES = build_features_cte("claims")

CLAIM_FEATURES = (
    f"WITH {_FEATURES} SELECT claim_id, {', '.join(ENGINEERED_FEATURES)} FROM featured"
)

INTERACTION_FEATURES = f"""
WITH {_FEATURES}
SELECT claim_id, is_zero_paid_denial, billed_amt_if_zero_paid_denial,
    is_patient_elig_preexist_reason, billed_amt_if_patient_elig_preexist
FROM featured
"""

AMOUNT_RATIOS = f"""
WITH {_FEATURES}
SELECT claim_id, billed_to_allowed_ratio, allowed_to_paid_ratio FROM featured
"""

PATIENT_PROVIDER_CLAIMS = f"""
WITH {_FEATURES}
SELECT claim_id, patient_id, provider_id, date_of_service, patient_provider_claims_365d
FROM featured
"""

PROVIDER_CLAIMS = f"""
WITH {_FEATURES}
SELECT claim_id, provider_id, date_of_service, provider_claims_30d FROM featured
"""

DAYS_SINCE_LAST_CLAIM = f"""
WITH {_FEATURES}
SELECT claim_id, patient_id, date_of_service, days_since_last_patient_claim FROM featured
"""

BILLED_DEVIATION = f"""
WITH {_FEATURES}
SELECT claim_id, avg_billed_per_proc_by_provider, billed_amt_dev_from_avg_proc_by_provider
FROM featured
"""

ATTACH_HISTORY = """
SELECT message_id, claim_id,
    (SELECT count(*) FROM claims c
        WHERE c.patient_id = m.patient_id AND c.provider_id = m.provider_id
            AND m.date_of_service - c.date_of_service BETWEEN 1 AND 365
    ) AS patient_provider_claims_365d,
    (SELECT count(*) FROM claims c
        WHERE c.provider_id = m.provider_id
            AND m.date_of_service - c.date_of_service BETWEEN 1 AND 30
    ) AS provider_claims_30d
FROM (SELECT DISTINCT * FROM claim_feed) m
"""
