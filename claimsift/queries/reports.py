"""Reports on rules, providers, features and incoming claims."""

from pyspark.sql import DataFrame, SparkSession

from claimsift.operators import reports
from claimsift.operators.encoding import Scaler
from claimsift.operators.features import ENGINEERED_FEATURES, engineer_features
from claimsift.operators.labelling import label_claims, suspicious_providers
from claimsift.schema import NUMERIC_FIELDS
from claimsift.sources.tables import AUDITS, CLAIMS, FEED


def rule_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return claim counts and billed totals for each combination of rule flags."""
    return reports.rule_overlap(label_claims(CLAIMS.read(spark, data_dir)))


def provider_risk_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum rule hits and payments on flagged claims per provider, to prioritize investigations."""
    return reports.provider_risk_summary(label_claims(CLAIMS.read(spark, data_dir)))


def monthly_fraud_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the percentage of claims labelled as fraud per month."""
    return reports.monthly_fraud_rate(label_claims(CLAIMS.read(spark, data_dir)))


def provider_rule_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a sensitivity analysis over the provider rule's two parameters."""
    return reports.provider_rule_sensitivity(CLAIMS.read(spark, data_dir))


def rules_against_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute precision and recall of each rule, and of their union, against audit verdicts."""
    return reports.rule_verdict_agreement(label_claims(AUDITS.read(spark, data_dir)))


def feature_means_by_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return summary statistics for each engineered feature, grouped by fraud label."""
    claims = CLAIMS.read(spark, data_dir)
    labelled = label_claims(
        engineer_features(claims), providers=suspicious_providers(claims)
    )
    return reports.feature_means_by_label(labelled, ENGINEERED_FEATURES)


def provider_volume_peaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each provider's peak and median 30-day claim volume, to detect billing spikes."""
    return reports.provider_volume_peaks(CLAIMS.read(spark, data_dir))


def billing_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten claims per procedure by amount billed above the provider's mean."""
    return reports.billing_outliers(CLAIMS.read(spark, data_dir))


def new_claim_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure monthly input drift by standardizing incoming claims against the stored claims."""
    scaler = Scaler.fit(CLAIMS.read(spark, data_dir), NUMERIC_FIELDS)
    messages = FEED.read(spark, data_dir).select(
        "message_id", "received_at", *NUMERIC_FIELDS
    )
    return reports.input_drift(messages.distinct(), scaler)
