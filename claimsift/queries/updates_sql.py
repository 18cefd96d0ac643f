"""DuckDB reference SQL that fully recomputes the results of :mod:`claimsift.queries.updates`."""

from claimsift.queries.features_sql import build_features_cte
from claimsift.queries.rules_sql import build_labelling_cte
from claimsift.schema import CLAIM_FIELDS

LATEST_MESSAGES_CTE = f"""
latest AS (
    SELECT {", ".join(CLAIM_FIELDS)}, message_id,
        count(DISTINCT message_id) OVER (PARTITION BY claim_id) AS n_versions
    FROM claim_feed
    QUALIFY row_number() OVER (PARTITION BY claim_id ORDER BY received_at DESC, message_id DESC) = 1
)"""

_MERGED_CTE = f"""
{LATEST_MESSAGES_CTE}, held AS (
    SELECT DISTINCT * FROM claims
), merged AS (
    SELECT * EXCLUDE (n_versions),
        CASE WHEN claim_id IN (SELECT claim_id FROM held) THEN 'updated' ELSE 'inserted' END
            AS change_kind
    FROM latest
    UNION ALL SELECT *, NULL, 'kept' FROM held ANTI JOIN latest USING (claim_id)
)"""

PROVIDER_DAILY_COUNTS = """
SELECT provider_id, date_of_service, count(*) AS n_claims, provider_claims_30d
FROM featured WHERE provider_id IS NOT NULL GROUP BY ALL
"""

UPSERT_CLAIMS = f"WITH {_MERGED_CTE} SELECT * FROM merged"

RELABEL_AFTER_UPDATES = f"""
WITH {_MERGED_CTE}, old_labels AS (
    WITH {build_labelling_cte("held")} SELECT claim_id, is_fraud AS old_is_fraud FROM labelled
), new_labels AS (
    WITH {build_labelling_cte("merged")}
    SELECT claim_id, is_fraud AS new_is_fraud, CAST(message_id IS NOT NULL AS INT) AS in_feed
    FROM labelled
)
SELECT * FROM old_labels JOIN new_labels USING (claim_id) WHERE old_is_fraud <> new_is_fraud
"""

REFRESH_PROVIDER_HISTORY = (
    f"WITH {_MERGED_CTE}, {build_features_cte('merged')} {PROVIDER_DAILY_COUNTS}"
)
