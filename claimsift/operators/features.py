"""The eight engineered features of a claim."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from claimsift.functions.basic import snap_to_zero
from claimsift.functions.features import (
    amount_ratios,
    eligibility_interaction,
    zero_paid_denial,
)
from claimsift.operators.history import (
    PAIR_COUNT,
    PATIENT_GAP,
    PROVIDER_COUNT,
    USUAL_BILL,
    add_group_features,
    add_group_features_with_context,
    aligned_service_time,
)
from claimsift.schema import SERVICE_DATE

BILLED_DEVIATION = "billed_amt_dev_from_avg_proc_by_provider"
RATIO_FEATURES = ("billed_to_allowed_ratio", "allowed_to_paid_ratio")
ENGINEERED_FEATURES = (
    "billed_amt_if_zero_paid_denial",
    "billed_amt_if_patient_elig_preexist",
    *RATIO_FEATURES,
    PAIR_COUNT.name,
    PROVIDER_COUNT.name,
    PATIENT_GAP.name,
    BILLED_DEVIATION,
)
INTERMEDIATE_VALUES = (
    "is_zero_paid_denial",
    "is_patient_elig_preexist_reason",
    USUAL_BILL.name,
)

# Columns needed from a claim to compute the features of other claims.
HISTORY_FIELDS = (
    "claim_id",
    "patient_id",
    "provider_id",
    "procedure_code",
    SERVICE_DATE,
    "billed_amount",
)

# Tolerance for the floating-point error between a constant billed amount and its mean.
_DEVIATION_TOLERANCE = 1e-7


def billed_deviation() -> Column:
    """Return the billed amount minus the provider's average. Requires the ``USUAL_BILL`` column."""
    return snap_to_zero(
        col("billed_amount") - col(USUAL_BILL.name), _DEVIATION_TOLERANCE
    )


def engineer_features(claims: DataFrame, others: DataFrame | None = None) -> DataFrame:
    """Add the eight features to ``claims``, with one shuffle by patient and one by provider.

    ``others`` holds additional claims, such as the stored history for an incoming batch. They
    contribute to the features but are not returned.
    """
    enriched = claims
    for features in ([PATIENT_GAP, PAIR_COUNT], [PROVIDER_COUNT, USUAL_BILL]):
        if others is None:
            enriched = add_group_features(enriched, features, source=claims)
        else:
            context = others.select(
                *HISTORY_FIELDS, *aligned_service_time(others, claims)
            )
            enriched = add_group_features_with_context(
                enriched, context, features, source=claims
            )
    return complete_features(enriched).select(*claims.columns, *ENGINEERED_FEATURES)


def add_history_features(claims: DataFrame) -> DataFrame:
    """Add only the three lookback features."""
    with_patient_features = add_group_features(claims, [PATIENT_GAP, PAIR_COUNT])
    return add_group_features(with_patient_features, [PROVIDER_COUNT], source=claims)


def complete_features(enriched: DataFrame) -> DataFrame:
    """Add the features that depend only on the row and its provider's average billed amount."""
    return enriched.withColumns(
        {
            **zero_paid_denial(),
            **eligibility_interaction(),
            **amount_ratios(),
            BILLED_DEVIATION: billed_deviation(),
        }
    )
