"""DuckDB reference SQL for :mod:`claimsift.queries.rules`."""


def build_labelling_cte(table: str, providers_from: str | None = None) -> str:
    """Build CTEs ending in ``labelled``, which adds the rule flags and fraud label to ``table``."""
    reference_table = providers_from or table
    return f"""
ranked_codes AS (
    SELECT procedure_code, avg(billed_amount) AS mean_billed,
        CAST(row_number() OVER (ORDER BY round(avg(billed_amount), 9) DESC, procedure_code) AS INT)
            AS cost_rank,
        (SELECT count(*) FROM (SELECT DISTINCT procedure_code FROM {reference_table})) AS n_distinct_codes
    FROM {reference_table} WHERE procedure_code IS NOT NULL AND billed_amount IS NOT NULL
    GROUP BY procedure_code
), high_cost AS (
    SELECT * FROM ranked_codes WHERE cost_rank <= n_distinct_codes // 10
), provider_counts AS (
    SELECT provider_id, count(*) AS n_high_cost
    FROM {reference_table} JOIN high_cost USING (procedure_code)
    WHERE provider_id IS NOT NULL GROUP BY provider_id
), provider_cutoff AS (
    SELECT quantile_cont(n_high_cost, 0.95) AS cutoff, count(*) AS n_providers FROM provider_counts
), suspicious AS (
    SELECT * FROM provider_counts JOIN provider_cutoff ON n_high_cost > cutoff
), flagged AS (
    SELECT *,
        CASE WHEN reason_code IN ('Duplicate claim', 'Incorrect billing') THEN 1 ELSE 0 END
            AS rule_1,
        CASE WHEN billed_amount > 2 * allowed_amount THEN 1 ELSE 0 END AS rule_2,
        CASE WHEN provider_id IN (SELECT provider_id FROM suspicious) THEN 1 ELSE 0 END AS rule_3,
        CASE WHEN reason_code IN ('Authorization not', 'Patient eligibility') THEN 0
            WHEN paid_amount = 0 AND billed_amount > 50 THEN 1 ELSE 0 END AS rule_4
    FROM {table}
), labelled AS (
    SELECT *, rule_1 | rule_2 | rule_3 | rule_4 AS is_fraud FROM flagged
)"""


LABELLING_CTE = build_labelling_cte("claims")

LABEL_CLAIMS = f"""
WITH {LABELLING_CTE}
SELECT claim_id, rule_1, rule_2, rule_3, rule_4, is_fraud FROM labelled
"""

RULE_REASON_CODE = f"""
WITH {LABELLING_CTE}
SELECT claim_id, provider_id, reason_code, outcome, billed_amount FROM labelled WHERE rule_1 = 1
"""

RULE_OVERBILLING = f"""
WITH {LABELLING_CTE}
SELECT claim_id, provider_id, billed_amount, allowed_amount,
    billed_amount - allowed_amount AS excess_amount
FROM labelled WHERE rule_2 = 1
"""

RULE_ZERO_PAID = f"""
WITH {LABELLING_CTE}
SELECT claim_id, provider_id, billed_amount, reason_code, outcome FROM labelled WHERE rule_4 = 1
"""

PROCEDURE_MEAN_BILLED = """
SELECT procedure_code, count(*) AS n_claims, count(billed_amount) AS n_billed,
    avg(billed_amount) AS mean_billed
FROM claims WHERE procedure_code IS NOT NULL GROUP BY procedure_code
"""

DISTINCT_PROCEDURES = """
SELECT count(*) AS n_distinct_codes FROM (SELECT DISTINCT procedure_code FROM claims)
"""

HIGH_COST_PROCEDURES = f"WITH {LABELLING_CTE} SELECT * FROM high_cost"

HIGH_COST_CLAIMS = f"""
WITH {LABELLING_CTE}
SELECT claim_id, provider_id, procedure_code, date_of_service, billed_amount
FROM claims JOIN high_cost USING (procedure_code)
"""

PROVIDER_HIGH_COST_COUNTS = f"WITH {LABELLING_CTE} SELECT * FROM provider_counts"

PROVIDER_COUNT_QUANTILE = f"WITH {LABELLING_CTE} SELECT * FROM provider_cutoff"

SUSPICIOUS_PROVIDERS = f"WITH {LABELLING_CTE} SELECT * FROM suspicious"

RULE_SUSPICIOUS_PROVIDER = f"""
WITH {LABELLING_CTE}
SELECT claim_id, provider_id, procedure_code, CAST(cost_rank IS NOT NULL AS INT) AS is_high_cost
FROM labelled LEFT JOIN high_cost USING (procedure_code) WHERE rule_3 = 1
"""

CLASS_DISTRIBUTION = f"""
WITH {LABELLING_CTE}
SELECT is_fraud, count(claim_id) AS n_claims,
    100 * count(claim_id) / nullif((SELECT count(*) FROM claims), 0) AS pct_of_claims
FROM (VALUES (0), (1)) classes(is_fraud) LEFT JOIN labelled USING (is_fraud) GROUP BY is_fraud
"""
