"""DuckDB reference SQL for :mod:`claimsift.queries.reports`."""

from claimsift.operators.features import ENGINEERED_FEATURES
from claimsift.queries.evaluation_sql import cells, safe_divide
from claimsift.queries.features_sql import build_features_cte
from claimsift.queries.preparation_sql import scaled
from claimsift.queries.rules_sql import LABELLING_CTE, build_labelling_cte
from claimsift.schema import NUMERIC_FIELDS

RULE_OVERLAP = f"""
WITH {LABELLING_CTE}
SELECT rule_1, rule_2, rule_3, rule_4, count(*) AS n_claims,
    count(DISTINCT provider_id) AS n_providers, coalesce(sum(billed_amount), 0) AS billed_total
FROM labelled GROUP BY rule_1, rule_2, rule_3, rule_4
"""

PROVIDER_RISK_SUMMARY = f"""
WITH {LABELLING_CTE}
SELECT provider_id, count(*) AS n_claims,
    count(*) FILTER (rule_1 = 1) AS n_rule_1, count(*) FILTER (rule_2 = 1) AS n_rule_2,
    count(*) FILTER (rule_3 = 1) AS n_rule_3, count(*) FILTER (rule_4 = 1) AS n_rule_4,
    count(*) FILTER (is_fraud = 1) AS n_fraud,
    round(coalesce(sum(paid_amount) FILTER (is_fraud = 1), 0), 2) AS paid_on_fraud
FROM labelled WHERE provider_id IS NOT NULL GROUP BY provider_id
"""

MONTHLY_FRAUD_RATE = f"""
WITH {LABELLING_CTE}, months AS (
    SELECT date_trunc('month', date_of_service) AS first_day, count(*) AS n_claims,
        count(*) FILTER (is_fraud = 1) AS n_fraud, 100 * n_fraud / n_claims AS fraud_pct
    FROM labelled GROUP BY first_day
)
SELECT strftime(first_day, '%Y-%m') AS service_month, n_claims, n_fraud, fraud_pct,
    (SELECT fraud_pct FROM months p WHERE p.first_day + INTERVAL 1 MONTH = m.first_day)
        AS previous_fraud_pct
FROM months m
"""

PROVIDER_RULE_SENSITIVITY = f"WITH {LABELLING_CTE} " + " UNION ALL ".join(
    f"""(
    WITH chosen AS (
        SELECT * FROM ranked_codes WHERE cost_rank <= n_distinct_codes * {top_pct} // 100
    ), hits AS (
        SELECT provider_id, count(cost_rank) AS n_hits, count(*) AS n_rows
        FROM claims LEFT JOIN chosen USING (procedure_code)
        WHERE provider_id IS NOT NULL GROUP BY provider_id HAVING n_hits > 0
    ), bar AS (
        SELECT quantile_cont(n_hits, {quantile_pct / 100}) AS cutoff FROM hits
    )
    SELECT {top_pct} AS top_pct, {quantile_pct} AS quantile_pct, (SELECT count(*) FROM chosen) AS n_codes,
        (SELECT cutoff FROM bar) AS cutoff, count(*) AS n_providers,
        CAST(coalesce(sum(n_rows), 0) AS BIGINT) AS n_claims
    FROM hits WHERE n_hits > (SELECT cutoff FROM bar))"""
    for top_pct in (5, 10, 20)
    for quantile_pct in (90, 95, 99)
)

RULES_AGAINST_VERDICTS = f"""
WITH {build_labelling_cte("audited_claims")}, firings AS (
    FROM labelled
    UNPIVOT (fired FOR rule_name IN (rule_1, rule_2, rule_3, rule_4, is_fraud AS "any"))
), counts AS (
    SELECT rule_name, {cells("fired = 1")}
    FROM unnest(['rule_1', 'rule_2', 'rule_3', 'rule_4', 'any']) names(rule_name)
    LEFT JOIN firings USING (rule_name) GROUP BY rule_name
)
SELECT rule_name, tp, fp, fn,
    {safe_divide("tp", "tp + fp")} AS fraud_precision, {safe_divide("tp", "tp + fn")} AS fraud_recall
FROM counts
"""

FEATURE_MEANS_BY_LABEL = f"""
WITH {LABELLING_CTE}, {build_features_cte("labelled")}
SELECT feature_name, is_fraud, count(v) AS n_values, count(*) - count(v) AS n_missing,
    avg(v) AS mean_value, stddev_pop(v) AS std_value, min(v) AS min_value, max(v) AS max_value
FROM featured UNPIVOT INCLUDE NULLS (v FOR feature_name IN ({", ".join(ENGINEERED_FEATURES)}))
GROUP BY feature_name, is_fraud
"""

PROVIDER_VOLUME_PEAKS = f"""
WITH {build_features_cte("claims")}, service_days AS (
    SELECT DISTINCT provider_id, date_of_service, provider_claims_30d AS volume
    FROM featured WHERE provider_id IS NOT NULL
)
SELECT provider_id, count(*) AS n_service_days, max(volume) AS peak_claims_30d,
    first(date_of_service ORDER BY volume DESC, date_of_service) AS peak_date,
    median(volume) AS median_claims_30d
FROM service_days GROUP BY provider_id
"""

BILLING_OUTLIERS = f"""
WITH {build_features_cte("claims")}, candidates AS (
    SELECT DISTINCT procedure_code, claim_id, provider_id, billed_amount,
        avg_billed_per_proc_by_provider AS provider_mean, billed_amount - provider_mean AS deviation
    FROM featured WHERE deviation > 1e-6
)
SELECT procedure_code,
    CAST(row_number() OVER (
        PARTITION BY procedure_code ORDER BY round(deviation, 6) DESC, claim_id
    ) AS INT) AS outlier_rank,
    * EXCLUDE (procedure_code)
FROM candidates QUALIFY outlier_rank <= 10
"""

NEW_CLAIM_SHIFT = f"""
WITH messages AS (
    SELECT strftime(received_at, '%Y-%m') AS received_month, {scaled(NUMERIC_FIELDS, "claims")}
    FROM (SELECT DISTINCT * FROM claim_feed) r
)
SELECT received_month, column_name, count(*) AS n_messages, count(*) - count(v) AS n_missing,
    avg(v) AS scaled_mean, stddev_pop(v) AS scaled_std
FROM messages UNPIVOT INCLUDE NULLS (v FOR column_name IN ({", ".join(NUMERIC_FIELDS)}))
GROUP BY received_month, column_name
"""
