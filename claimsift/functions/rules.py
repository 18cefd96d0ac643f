"""Settings for the four labelling rules, and predicates for the three row-level rules.

String matching is exact, and comparisons with null are never true.
"""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import col

# Claim columns used by the rules.
RULE_FIELDS = (
    "provider_id",
    "procedure_code",
    "billed_amount",
    "allowed_amount",
    "paid_amount",
    "reason_code",
)


@dataclass(frozen=True)
class RuleSettings:
    """Thresholds and reason codes for labelling unaudited claims as fraud."""

    # Rule 1: insurer reason codes that indicate fraud.
    suspect_reasons: tuple[str, ...] = ("Duplicate claim", "Incorrect billing")
    # Rule 2: maximum billed amount, as a multiple of the allowed amount.
    overbilling_factor: float = 2.0
    # Rule 3: fraction of procedures treated as high-cost, and quantile cutoff for provider counts.
    high_cost_share: float = 0.1
    provider_quantile: float = 0.95
    # Rule 4: billed amount threshold, and reason codes that justify non-payment.
    sizeable_bill: float = 50.0
    accepted_reasons: tuple[str, ...] = ("Authorization not", "Patient eligibility")


DEFAULT_RULES = RuleSettings()


def has_suspect_reason(rules: RuleSettings = DEFAULT_RULES) -> Column:
    """Rule 1: the insurer marked the claim as duplicate or incorrectly billed."""
    return col("reason_code").isin(*rules.suspect_reasons)


def is_overbilled(rules: RuleSettings = DEFAULT_RULES) -> Column:
    """Rule 2: the billed amount far exceeds the allowed amount, a sign of upcoding."""
    return col("billed_amount") > rules.overbilling_factor * col("allowed_amount")


def is_unpaid_without_reason(rules: RuleSettings = DEFAULT_RULES) -> Column:
    """Rule 4: a bill above the threshold is unpaid and its reason code is null or not accepted."""
    reason = col("reason_code")
    return (
        (col("paid_amount") == 0)
        & (col("billed_amount") > rules.sizeable_bill)
        & (reason.isNull() | ~reason.isin(*rules.accepted_reasons))
    )
