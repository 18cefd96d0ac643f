"""Queries for individual engineered features and the full feature set."""

from pyspark.sql import DataFrame, SparkSession

from claimsift.functions import features as row_features
from claimsift.operators import features, history
from claimsift.operators.history import (
    PAIR_COUNT,
    PATIENT_GAP,
    PROVIDER_COUNT,
    USUAL_BILL,
)
from claimsift.schema import SERVICE_DATE
from claimsift.sources.outputs import OutputFolder
from claimsift.sources.scratch import materialize
from claimsift.sources.tables import CLAIMS, FEED


def claim_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all claims with their eight engineered features and return the features per claim."""
    claims = CLAIMS.read_as_stored(spark, data_dir)
    output = OutputFolder.temporary(spark)
    features_df = output.table(
        "claim_features", lambda: features.engineer_features(claims)
    )
    return features_df.select("claim_id", *features.ENGINEERED_FEATURES)


def interaction_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the zero-paid denial and eligibility flags and their billed amount interactions."""
    columns = {
        **row_features.zero_paid_denial(),
        **row_features.eligibility_interaction(),
    }
    return (
        CLAIMS.read(spark, data_dir).withColumns(columns).select("claim_id", *columns)
    )


def amount_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each claim's billed-to-allowed and allowed-to-paid ratios."""
    columns = row_features.amount_ratios()
    return (
        CLAIMS.read(spark, data_dir).withColumns(columns).select("claim_id", *columns)
    )


def patient_provider_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each claim, count claims with the same patient and provider in the prior 365 days."""
    return _compute_history_feature(spark, data_dir, PAIR_COUNT)


def provider_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each claim, count the provider's claims in the prior 30 days."""
    return _compute_history_feature(spark, data_dir, PROVIDER_COUNT)


def days_since_last_claim(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each claim, compute the days since the patient's previous claim."""
    return _compute_history_feature(spark, data_dir, PATIENT_GAP)


def billed_deviation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the provider-procedure mean billed amount and each claim's deviation from it."""
    claims = CLAIMS.read(spark, data_dir).select(
        "claim_id", *USUAL_BILL.keys, USUAL_BILL.value
    )
    deviation = features.billed_deviation().alias(features.BILLED_DEVIATION)
    claims_with_mean = history.add_group_features(claims, [USUAL_BILL])
    return claims_with_mean.select("claim_id", USUAL_BILL.name, deviation)


def attach_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each feed message with patient-provider and provider counts from stored claims."""
    feed = FEED.read(spark, data_dir)
    messages = feed.select(
        "message_id", "claim_id", *PAIR_COUNT.keys, SERVICE_DATE
    ).distinct()
    enriched = history.add_history_counts(
        materialize(messages), CLAIMS.read(spark, data_dir)
    )
    return enriched.select(
        "message_id", "claim_id", PAIR_COUNT.name, PROVIDER_COUNT.name
    )


def _compute_history_feature(
    spark: SparkSession, data_dir: str, feature: history.GroupFeature
) -> DataFrame:
    claims = CLAIMS.read(spark, data_dir).select(
        "claim_id", *feature.keys, SERVICE_DATE
    )
    return history.add_group_features(claims, [feature])
