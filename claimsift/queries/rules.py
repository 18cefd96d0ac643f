"""Queries for the four labelling rules and the combined fraud label."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from claimsift.functions.rules import (
    DEFAULT_RULES,
    has_suspect_reason,
    is_overbilled,
    is_unpaid_without_reason,
)
from claimsift.operators import labelling
from claimsift.operators.skew import lookup
from claimsift.schema import LABEL, RULE_FLAGS
from claimsift.sources.outputs import OutputFolder
from claimsift.sources.tables import CLAIMS


def label_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the labelled claims and return each claim's rule flags and fraud label."""
    claims = CLAIMS.read_as_stored(spark, data_dir)
    output = OutputFolder.temporary(spark)
    labelled = output.table("labelled_claims", lambda: labelling.label_claims(claims))
    return labelled.select("claim_id", *RULE_FLAGS, LABEL)


def rule_reason_code(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return claims that the insurer marked as duplicate or incorrectly billed."""
    flagged = CLAIMS.read(spark, data_dir).filter(has_suspect_reason())
    return flagged.select(
        "claim_id", "provider_id", "reason_code", "outcome", "billed_amount"
    )


def rule_overbilling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return claims billed at more than twice the allowed amount, with the excess amount."""
    excess = (col("billed_amount") - col("allowed_amount")).alias("excess_amount")
    flagged = CLAIMS.read(spark, data_dir).filter(is_overbilled())
    return flagged.select(
        "claim_id", "provider_id", "billed_amount", "allowed_amount", excess
    )


def rule_zero_paid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return zero-paid claims above the billed amount threshold with no accepted reason code."""
    flagged = CLAIMS.read(spark, data_dir).filter(is_unpaid_without_reason())
    return flagged.select(
        "claim_id", "provider_id", "billed_amount", "reason_code", "outcome"
    )


def procedure_mean_billed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the claim count and mean billed amount per procedure."""
    claims = CLAIMS.read(spark, data_dir)
    return labelling.procedure_costs(claims.filter(col("procedure_code").isNotNull()))


def distinct_procedures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct procedure codes exactly. The provider rule needs at least ten to fire."""
    return labelling.count_distinct_procedures(CLAIMS.read(spark, data_dir))


def high_cost_procedures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10% of procedure codes by mean billed amount."""
    return labelling.high_cost_procedures(CLAIMS.read(spark, data_dir))


def high_cost_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all claims for high-cost procedures."""
    claims = CLAIMS.read(spark, data_dir)
    return labelling.filter_claims_by_procedure(
        claims, labelling.high_cost_procedures(claims)
    ).select(
        "claim_id", "provider_id", "procedure_code", "date_of_service", "billed_amount"
    )


def provider_high_cost_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each provider's claims for high-cost procedures."""
    claims = CLAIMS.read(spark, data_dir)
    return labelling.provider_high_cost_counts(
        claims, labelling.high_cost_procedures(claims)
    )


def provider_count_quantile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the provider rule's high-cost claim count threshold, even if no provider exceeds it."""
    counts = provider_high_cost_counts(spark, data_dir)
    return labelling.provider_count_quantile(counts, DEFAULT_RULES.provider_quantile)


def suspicious_providers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return providers whose high-cost claim count exceeds the 95th percentile."""
    return labelling.suspicious_providers(CLAIMS.read(spark, data_dir))


def rule_suspicious_provider(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all claims from suspicious providers, with an ``is_high_cost`` flag."""
    claims = CLAIMS.read(spark, data_dir)
    procedures = labelling.high_cost_procedures(claims)
    providers = labelling.suspicious_providers(claims, procedures=procedures)
    flagged = lookup(
        claims, providers.select("provider_id"), ["provider_id"], "left_semi"
    )
    high_cost_flags = procedures.select("procedure_code", lit(1).alias("is_high_cost"))
    enriched = lookup(flagged, high_cost_flags, ["procedure_code"]).fillna(
        {"is_high_cost": 0}
    )
    return enriched.select("claim_id", "provider_id", "procedure_code", "is_high_cost")


def class_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and percentage of claims that the rules label as fraud and non-fraud."""
    labelled = labelling.label_claims(CLAIMS.read(spark, data_dir))
    return labelling.class_distribution(labelled).toDF(
        LABEL, "n_claims", "pct_of_claims"
    )
