"""Label claims using the four fraud rules. Rule 3 compares providers with each other."""

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    desc_nulls_last,
    greatest,
    lit,
    percentile,
    when,
)

from claimsift.functions.basic import (
    explode_structs,
    flag,
    percentage,
    precise_mean,
    record,
)
from claimsift.functions.rules import (
    DEFAULT_RULES,
    RuleSettings,
    has_suspect_reason,
    is_overbilled,
    is_unpaid_without_reason,
)
from claimsift.operators.ordering import running_totals
from claimsift.operators.skew import lookup
from claimsift.schema import LABEL, RULE_FLAGS
from claimsift.sources.scratch import inline_if_small, materialize

# Equal means (e.g. two procedures with the same flat fee) must tie regardless of summation order.
_MEAN_DECIMALS = 9


def procedure_costs(claims: DataFrame) -> DataFrame:
    """Compute ``n_claims``, ``n_billed`` and ``mean_billed`` per procedure code, including null."""
    return claims.groupBy("procedure_code").agg(
        count("*").alias("n_claims"),
        count("billed_amount").alias("n_billed"),
        precise_mean("billed_amount").alias("mean_billed"),
    )


def count_distinct_procedures(claims: DataFrame) -> DataFrame:
    """Return a single row with ``n_distinct_codes``, counting null as a distinct code."""
    return (
        claims.select("procedure_code")
        .distinct()
        .agg(count("*").alias("n_distinct_codes"))
    )


def rank_procedures_by_cost(claims: DataFrame) -> DataFrame:
    """Rank procedure codes by mean billed amount, with ``cost_rank`` 1 for the most expensive.

    Null codes and means are omitted but count towards ``n_distinct_codes``. Lower codes win ties.
    """
    mean = when(
        col("procedure_code").isNotNull(), F.round("mean_billed", _MEAN_DECIMALS)
    )
    codes = procedure_costs(claims).select(
        "procedure_code", "mean_billed", mean.alias("cost"), lit(1).alias("one")
    )
    order_by = [desc_nulls_last("cost"), "procedure_code"]
    ranked = running_totals(inline_if_small(codes), order_by, {"rank": "one"})
    return ranked.filter(col("cost").isNotNull()).select(
        "procedure_code",
        "mean_billed",
        col("rank").cast("int").alias("cost_rank"),
        col("rank_total").alias("n_distinct_codes"),
    )


def is_high_cost_procedure(top_fraction: float) -> Column:
    """Check whether a procedure ranks in the ``top_fraction`` of all codes, rounded down."""
    exact_fraction = Fraction(str(top_fraction))
    rank = col("cost_rank").cast("bigint")
    return (
        rank * exact_fraction.denominator
        <= col("n_distinct_codes") * exact_fraction.numerator
    )


def high_cost_procedures(
    claims: DataFrame, rules: RuleSettings = DEFAULT_RULES
) -> DataFrame:
    """Return the top procedures by mean billed amount; empty if their count rounds down to zero."""
    return rank_procedures_by_cost(claims).filter(
        is_high_cost_procedure(rules.high_cost_share)
    )


def filter_claims_by_procedure(claims: DataFrame, procedures: DataFrame) -> DataFrame:
    """Return the claims whose procedure code is in ``procedures``."""
    return lookup(
        claims, procedures.select("procedure_code"), ["procedure_code"], "left_semi"
    )


def provider_high_cost_counts(claims: DataFrame, procedures: DataFrame) -> DataFrame:
    """Compute ``n_high_cost`` for each provider that billed at least one of ``procedures``."""
    high_cost_claims = filter_claims_by_procedure(
        claims.filter(col("provider_id").isNotNull()), procedures
    )
    return high_cost_claims.groupBy("provider_id").agg(count("*").alias("n_high_cost"))


def provider_count_quantile(counts: DataFrame, quantile: float) -> DataFrame:
    """Return one row with the exact, interpolated quantile of ``n_high_cost``, and ``n_providers``.

    The aggregation buffer holds one entry per distinct count. For n claims there are fewer than
    sqrt(2n) distinct counts, regardless of the number of providers.
    """
    return counts.agg(
        percentile("n_high_cost", quantile).alias("cutoff"),
        count("*").alias("n_providers"),
    )


def flag_suspicious_providers(
    counts: DataFrame, rules: RuleSettings = DEFAULT_RULES
) -> DataFrame:
    """Add ``cutoff``, ``n_providers`` and ``is_suspicious`` to per-provider high-cost counts."""
    counts = materialize(counts)
    cutoff, n_providers = provider_count_quantile(
        counts, rules.provider_quantile
    ).first()
    return counts.withColumns(
        {
            "cutoff": lit(cutoff).cast("double"),
            "n_providers": lit(n_providers).cast("bigint"),
        }
    ).withColumn("is_suspicious", flag(col("n_high_cost") > col("cutoff")))


def suspicious_providers(
    claims: DataFrame,
    rules: RuleSettings = DEFAULT_RULES,
    procedures: DataFrame | None = None,
) -> DataFrame:
    """Return providers with unusually many high-cost claims, a sign of phantom billing.

    Pass precomputed high-cost ``procedures`` to avoid recomputing them.
    """
    if procedures is None:
        procedures = high_cost_procedures(claims, rules)
    flagged = flag_suspicious_providers(
        provider_high_cost_counts(claims, procedures), rules
    )
    return flagged.filter(col("is_suspicious") == 1).drop("is_suspicious")


def label_claims(
    claims: DataFrame,
    rules: RuleSettings = DEFAULT_RULES,
    providers: DataFrame | None = None,
) -> DataFrame:
    """Add the 0/1 flags ``rule_1`` to ``rule_4``, and ``is_fraud``, which is 1 if any is set.

    Rule 3 flags every claim from the suspicious ``providers``, which are derived from ``claims``
    by default.
    """
    if providers is None:
        providers = suspicious_providers(claims, rules)
    provider_lookup = providers.select("provider_id", lit(True).alias("_listed"))
    conditions = (
        has_suspect_reason(rules),
        is_overbilled(rules),
        col("_listed"),
        is_unpaid_without_reason(rules),
    )
    flags = [
        flag(condition).alias(name) for name, condition in zip(RULE_FLAGS, conditions)
    ]
    flagged = lookup(claims, provider_lookup, ["provider_id"]).select(
        *claims.columns, *flags
    )
    return flagged.withColumn(LABEL, greatest(*RULE_FLAGS))


def class_distribution(df: DataFrame, label_col: str = LABEL) -> DataFrame:
    """Return the count ``n_rows`` and percentage ``pct`` of both classes, even if one is empty."""
    counts = df.agg(
        *(count_if(col(label_col) == value).alias(f"n_{value}") for value in (0, 1))
    )
    total = col("n_0") + col("n_1")
    class_stats = [
        record(**{label_col: value}, n_rows=size, pct=percentage(size, total))
        for value, size in enumerate([col("n_0"), col("n_1")])
    ]
    return counts.select(explode_structs(*class_stats))
