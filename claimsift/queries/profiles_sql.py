"""DuckDB reference SQL for the exact queries in :mod:`claimsift.queries.profiles`."""

from claimsift.schema import CLAIM_COLUMNS

PROFILE_CLAIMS = " UNION ALL ".join(f"""
    SELECT '{column.name}' AS column_name, {position} AS column_position,
        '{column.data_type}' AS data_type, count({column.name}) AS non_null_count,
        count(*) - count({column.name}) AS null_count, count(*) AS row_count,
        {len(CLAIM_COLUMNS)} AS column_count
    FROM claims""" for position, column in enumerate(CLAIM_COLUMNS, start=1))

PREVIEW_CLAIMS = """
SELECT CAST(row_number() OVER (ORDER BY claim_id) AS INT) AS row_no, *
FROM claims QUALIFY row_no <= 5
"""

REPEATED_CLAIM_IDS = """
SELECT claim_id, count(*) AS n_copies, min(provider_id) AS provider_id,
    min(date_of_service) AS date_of_service, min(billed_amount) AS billed_amount
FROM claims GROUP BY claim_id HAVING count(*) > 1
"""
