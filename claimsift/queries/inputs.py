"""Input loaders shared by multiple queries."""

from pyspark.sql import DataFrame, SparkSession

from claimsift.functions.features import amount_ratios
from claimsift.operators import evaluation
from claimsift.schema import NUMERIC_FIELDS
from claimsift.sources.tables import AUDITS, SCORES


def load_decided_audits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load audited claims that have a fraud or non-fraud verdict."""
    return evaluation.filter_decided_claims(AUDITS.read(spark, data_dir))


def load_audit_numeric_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the ID, verdict, numeric columns and amount ratios of decided claims, keeping nulls."""
    numeric_df = load_decided_audits(spark, data_dir).select(
        "claim_id", "verdict", *NUMERIC_FIELDS
    )
    return numeric_df.withColumns(amount_ratios())


def load_complete_audits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the ID, verdict and numeric columns of decided claims, dropping rows with nulls."""
    return (
        load_decided_audits(spark, data_dir)
        .select("claim_id", "verdict", *NUMERIC_FIELDS)
        .dropna()
    )


def load_scored_audits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load decided claims scored by the external service, one row per claim."""
    return evaluation.attach_scores(
        load_decided_audits(spark, data_dir), SCORES.read(spark, data_dir)
    )
