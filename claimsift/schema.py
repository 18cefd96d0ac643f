"""Claim column definitions, table schemas and derived column names."""

from typing import NamedTuple


class ClaimColumn(NamedTuple):
    """A claim column's CSV header, table column name and Spark data type."""

    header: str
    name: str
    data_type: str
    required: bool = False


CLAIM_COLUMNS = (
    ClaimColumn("Claim ID", "claim_id", "string", required=True),
    ClaimColumn("Provider ID", "provider_id", "string", required=True),
    ClaimColumn("Patient ID", "patient_id", "string", required=True),
    ClaimColumn("Date of Service", "date_of_service", "date", required=True),
    ClaimColumn("Procedure Code", "procedure_code", "string", required=True),
    ClaimColumn("Billed Amount", "billed_amount", "double", required=True),
    ClaimColumn("Allowed Amount", "allowed_amount", "double", required=True),
    ClaimColumn("Paid Amount", "paid_amount", "double", required=True),
    ClaimColumn("Reason Code", "reason_code", "string", required=True),
    ClaimColumn("Claim Status", "claim_status", "string", required=True),
    ClaimColumn("Outcome", "outcome", "string", required=True),
    ClaimColumn("Follow-up Required", "follow_up_required", "string", required=True),
    ClaimColumn("AR Status", "ar_status", "string", required=True),
    ClaimColumn("Plan Type", "plan_type", "string"),
    ClaimColumn("Diagnosis Code", "diagnosis_code", "string"),
    ClaimColumn("Units", "units", "int"),
    ClaimColumn("Patient Age", "patient_age", "int"),
)
CLAIM_FIELDS = tuple(column.name for column in CLAIM_COLUMNS)

# Raw claim columns that can be used as model features.
NUMERIC_FIELDS = (
    "billed_amount",
    "allowed_amount",
    "paid_amount",
    "units",
    "patient_age",
)
TEXT_FIELDS = ("procedure_code", "plan_type", "diagnosis_code")

CLAIM_SCHEMA = ", ".join(
    f"{column.name} {column.data_type}" for column in CLAIM_COLUMNS
)
FEED_SCHEMA = f"message_id bigint, received_at timestamp_ntz, {CLAIM_SCHEMA}"
AUDIT_SCHEMA = f"{CLAIM_SCHEMA}, verdict int"
SCORE_SCHEMA = "claim_id string, score double, scored_at timestamp_ntz"
LINE_SCHEMA = "line_id bigint, file_name string, line_no int, line_text string"

SERVICE_DATE = "date_of_service"
SERVICE_TIME = "service_time"
LABEL = "is_fraud"
PROBABILITY = "fraud_probability"
WEIGHT = "class_weight"
RULE_FLAGS = ("rule_1", "rule_2", "rule_3", "rule_4")

# Parsed from the same CSV field as the service date when the delivery format requires it.
SERVICE_TIME_COLUMN = ClaimColumn("Date of Service", SERVICE_TIME, "timestamp_ntz")
