"""DuckDB reference SQL for the exact queries in :mod:`claimsift.queries.preparation`."""

from collections.abc import Sequence

from claimsift.operators.features import ENGINEERED_FEATURES
from claimsift.queries.features_sql import build_features_cte
from claimsift.queries.rules_sql import LABELLING_CTE
from claimsift.schema import CLAIM_FIELDS, NUMERIC_FIELDS, TEXT_FIELDS


def scaled(columns: Sequence[str], reference_table: str) -> str:
    """Build a select list that standardizes columns of alias ``r`` against ``reference_table``."""
    select_exprs = []
    for name in columns:
        mean = f"(SELECT avg({name}) FROM {reference_table})"
        std = f"(SELECT coalesce(nullif(stddev_pop({name}), 0), 1) FROM {reference_table})"
        z_score = f"(r.{name} - {mean}) / {std}"
        select_exprs.append(
            f"CASE WHEN abs({z_score}) < 1e-12 THEN 0 ELSE {z_score} END AS {name}"
        )
    return ", ".join(select_exprs)


_INDICATORS = "concat_ws('|', {})".format(
    ", ".join(
        f"""CASE WHEN r.{name} IN (SELECT {name} FROM claims)
            AND r.{name} > (SELECT min({name}) FROM claims) THEN '{name}_' || r.{name} END"""
        for name in TEXT_FIELDS
    )
)
_N_UNSEEN = " + ".join(
    f"""CASE WHEN r.{name} IS NULL OR r.{name} IN (SELECT {name} FROM claims) THEN 0 ELSE 1 END"""
    for name in TEXT_FIELDS
)

_LEVELS_CTE = f"""
cells AS (
    SELECT claim_id, column_name, level_value
    FROM claims UNPIVOT (level_value FOR column_name IN ({", ".join(TEXT_FIELDS)}))
), counted AS (
    SELECT column_name, level_value, count(*) AS n_claims,
        level_value > min(level_value) OVER (PARTITION BY column_name) AS is_kept
    FROM cells GROUP BY column_name, level_value
), levels AS (
    SELECT column_name, level_value, n_claims,
        CASE WHEN is_kept THEN column_name || '_' || level_value END AS indicator_name,
        CAST(CASE WHEN is_kept THEN row_number() OVER (
            PARTITION BY is_kept
            ORDER BY list_position({list(TEXT_FIELDS)}, column_name), level_value
        ) - 1 END AS INT) AS indicator_index
    FROM counted
)"""

MODEL_COLUMNS = f"""
WITH {_LEVELS_CTE}
SELECT column_name,
    CASE WHEN column_name IN {TEXT_FIELDS} THEN 'text'
        WHEN column_name IN {NUMERIC_FIELDS} THEN 'numeric' ELSE 'excluded' END AS role,
    count(indicator_index) + CAST(column_name IN {NUMERIC_FIELDS} AS INT) AS n_features
FROM unnest({list(CLAIM_FIELDS)}) names(column_name) LEFT JOIN levels USING (column_name)
GROUP BY column_name
"""

ONE_HOT_LEVELS = f"WITH {_LEVELS_CTE} SELECT * FROM levels"

ONE_HOT_ENCODE = f"""
WITH {_LEVELS_CTE}
SELECT claim_id, indicator_index, indicator_name
FROM cells JOIN levels USING (column_name, level_value) WHERE indicator_index IS NOT NULL
"""

STANDARDIZE = f"SELECT claim_id, {scaled(NUMERIC_FIELDS, 'claims')} FROM claims r"

FEATURE_MATRIX = f"""
WITH {LABELLING_CTE}, {build_features_cte("labelled")}
SELECT claim_id, is_fraud, {scaled([*NUMERIC_FIELDS, *ENGINEERED_FEATURES], "featured")},
    {_INDICATORS} AS indicators
FROM featured r
"""

TRANSFORM_NEW_CLAIMS = f"""
SELECT message_id, {scaled(NUMERIC_FIELDS, "claims")},
    {_INDICATORS} AS indicators, {_N_UNSEEN} AS n_unseen
FROM (SELECT DISTINCT * FROM claim_feed) r
"""

PREPARE_TRAINING_SET = f"""
WITH {LABELLING_CTE}, classes AS (
    SELECT is_fraud, count(claim_id) AS n_all, greatest(sum(count(claim_id)) OVER (), 1) AS n,
        n - (3 * n + 9) // 10 AS t
    FROM (VALUES (0), (1)) both_labels(is_fraud) LEFT JOIN labelled USING (is_fraud)
    GROUP BY is_fraud
), shared AS (
    SELECT *, t * n_all // n + CASE
        WHEN row_number() OVER (ORDER BY t * n_all % n DESC, is_fraud)
            <= t - sum(t * n_all // n) OVER () THEN 1 ELSE 0 END AS n_train
    FROM classes
), balanced AS (
    SELECT *, sum(n_train) OVER () - n_train AS n_other,
        CASE WHEN n_train >= 6
            THEN greatest(0, floor(CAST(0.7 AS DOUBLE) * n_other - n_train)) ELSE 0 END AS n_new
    FROM shared
), stages AS (
    SELECT is_fraud, n_other / nullif(n_train, 0) AS weight,
        unnest(['all', 'train', 'test', 'resampled']) AS stage,
        CAST(unnest([n_all, n_train, n_all - n_train, n_train + n_new]) AS BIGINT) AS n_rows
    FROM balanced
)
SELECT stage, is_fraud, n_rows,
    100 * n_rows / nullif(sum(n_rows) OVER (PARTITION BY stage), 0) AS pct_of_stage,
    CASE WHEN stage = 'resampled' AND is_fraud = 1 THEN weight ELSE 1 END AS class_weight
FROM stages
"""
