"""Row-level features computed from a single claim."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import col, try_divide

from claimsift.functions.basic import flag

# Added to the denominator so that a zero amount gives a very large ratio instead of null.
RATIO_EPSILON = 1e-6

# Outcome value for denied claims, and reason codes that indicate a patient eligibility issue.
DENIED = "Denied"
ELIGIBILITY_REASONS = ("Patient eligibility", "Pre-existing cond")


def amount_ratios(epsilon: float = RATIO_EPSILON) -> dict[str, Column]:
    """Return the billed-to-allowed and allowed-to-paid ratios, keyed by column name."""
    billed, allowed, paid = map(col, ("billed_amount", "allowed_amount", "paid_amount"))
    return {
        "billed_to_allowed_ratio": try_divide(billed, allowed + epsilon),
        "allowed_to_paid_ratio": try_divide(allowed, paid + epsilon),
    }


def zero_paid_denial() -> dict[str, Column]:
    """Return the zero-paid denial flag and its billed amount interaction, keyed by column name."""
    indicator = flag((col("paid_amount") == 0) & (col("outcome") == DENIED))
    return {
        "is_zero_paid_denial": indicator,
        "billed_amt_if_zero_paid_denial": _billed_amount_interaction(indicator),
    }


def eligibility_interaction(
    reasons: Sequence[str] = ELIGIBILITY_REASONS,
) -> dict[str, Column]:
    """Return the eligibility issue flag and its billed amount interaction, keyed by column name."""
    indicator = flag(col("reason_code").isin(*reasons))
    return {
        "is_patient_elig_preexist_reason": indicator,
        "billed_amt_if_patient_elig_preexist": _billed_amount_interaction(indicator),
    }


def _billed_amount_interaction(indicator: Column) -> Column:
    # Adding 0.0 avoids -0.0 for an unflagged reversal (negative billed amount).
    return col("billed_amount") * indicator + 0.0
