"""Inspect, validate and ingest the delivered CSV files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from claimsift.functions.csv_fields import MISSING_TOKENS, CsvFormat
from claimsift.operators import validation
from claimsift.plans.ingest import ingest_claims, recover_quarantine
from claimsift.schema import CLAIM_FIELDS
from claimsift.sources.outputs import OutputFolder
from claimsift.sources.tables import CSV_LINES

# Null tokens and date formats seen in deliveries that are not part of the agreed format.
LENIENT_FORMAT = CsvFormat(
    missing_tokens=(*MISSING_TOKENS, "pending", "see note"),
    date_formats=("d/M/yyyy", "yyyyMMdd", "M/d/yy", "yyyy-MM-dd HH:mm:ss"),
)


def ingest_claims_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the CSV files and return the valid lines as typed claims."""
    ingested = ingest_claims(
        CSV_LINES.locate(spark, data_dir).path, OutputFolder.temporary(spark)
    )
    return ingested.claims().select("line_id", *CLAIM_FIELDS)


def quarantine_csv_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine and return the lines that fail validation so that senders can correct them."""
    rejected_df = validation.rejected_lines(CSV_LINES.read(spark, data_dir))
    return OutputFolder.temporary(spark).table("quarantine", lambda: rejected_df)


def recover_quarantined_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reprocess quarantined lines with additional date formats and null tokens.

    Return each line's old and new reject reason, plus its typed fields if it was recovered.
    """
    output = OutputFolder.temporary(spark)
    before = ingest_claims(CSV_LINES.locate(spark, data_dir).path, output)
    after = recover_quarantine(output, LENIENT_FORMAT)
    old_reasons, new_reasons = (
        ingested.quarantine().select("line_id", col("reject_reason").alias(name))
        for name, ingested in (("old_reason", before), ("new_reason", after))
    )
    claims = after.claims().select("line_id", *CLAIM_FIELDS)
    return old_reasons.join(new_reasons, "line_id", "left").join(
        claims, "line_id", "left"
    )


def check_csv_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each file's header for missing required columns."""
    return validation.check_headers(CSV_LINES.read(spark, data_dir))


def infer_csv_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each column's type and count its missing values, as if reading without a schema."""
    return validation.infer_column_types(CSV_LINES.read(spark, data_dir))


def parse_service_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each raw service date, flagging missing and invalid values."""
    return validation.parse_service_dates(CSV_LINES.read(spark, data_dir))
