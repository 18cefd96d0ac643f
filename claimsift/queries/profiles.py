"""Data profiling queries for the stored claims."""

from pyspark.sql import DataFrame, SparkSession

from claimsift.operators import profiling
from claimsift.sources.tables import CLAIMS


def profile_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the table's shape and each column's data type, non-null count and null count."""
    return profiling.profile_columns(CLAIMS.read_as_stored(spark, data_dir))


def preview_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five claims with the lowest IDs as a deterministic preview."""
    return profiling.preview(CLAIMS.read(spark, data_dir))


def repeated_claim_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate claim IDs, which would inflate counts and history features."""
    return profiling.repeated_claims(CLAIMS.read(spark, data_dir))


def approx_column_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each string column's cardinality, to assess keys and encoding width."""
    return profiling.text_cardinalities(CLAIMS.read(spark, data_dir))


def approx_ratio_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate upper billed-to-allowed quantiles per procedure, to assess the overbilling factor."""
    return profiling.ratio_quantiles(CLAIMS.read(spark, data_dir))
