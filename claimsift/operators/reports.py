"""Reports for evaluating the fraud rules and prioritizing investigations."""

from collections.abc import Sequence
from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    avg,
    col,
    count,
    count_distinct,
    count_if,
    inline,
    lit,
    median,
    nullif,
    percentile,
    stddev_pop,
    struct,
    trunc,
    when,
)

from claimsift.functions.basic import year_month, percentage, record, sum_or_zero
from claimsift.functions.metrics import ConfusionMatrix
from claimsift.operators import labelling
from claimsift.operators.encoding import Scaler
from claimsift.operators.history import PROVIDER_COUNT, USUAL_BILL, add_group_features
from claimsift.operators.ordering import top_per_group
from claimsift.operators.skew import lookup
from claimsift.schema import LABEL, RULE_FLAGS, SERVICE_DATE
from claimsift.sources.scratch import inline_if_small, materialize


def rule_overlap(labelled: DataFrame) -> DataFrame:
    """Return claim count, provider count and total billed per observed combination of rule flags."""
    return labelled.groupBy(*RULE_FLAGS).agg(
        count("*").alias("n_claims"),
        count_distinct("provider_id").alias("n_providers"),
        sum_or_zero("billed_amount").alias("billed_total"),
    )


def provider_risk_summary(labelled: DataFrame) -> DataFrame:
    """Return each provider's claim count, hits per rule and amount paid on flagged claims."""
    paid_on_fraud = sum_or_zero(when(col(LABEL) == 1, col("paid_amount")))
    by_provider = labelled.filter(col("provider_id").isNotNull()).groupBy("provider_id")
    return by_provider.agg(
        count("*").alias("n_claims"),
        *(F.sum(rule).alias(f"n_{rule}") for rule in RULE_FLAGS),
        F.sum(LABEL).alias("n_fraud"),
        F.round(paid_on_fraud, 2).alias("paid_on_fraud"),
    )


def monthly_fraud_rate(labelled: DataFrame) -> DataFrame:
    """Return the fraud rate per service month, along with the previous calendar month's rate."""
    monthly_rates = inline_if_small(
        labelled.groupBy(trunc(SERVICE_DATE, "month").alias("month"))
        .agg(count("*").alias("n_claims"), F.sum(LABEL).alias("n_fraud"))
        .withColumn("fraud_pct", percentage(col("n_fraud"), col("n_claims")))
    )
    previous_rates = monthly_rates.select(
        add_months("month", 1).alias("month"),
        col("fraud_pct").alias("previous_fraud_pct"),
    )
    joined = monthly_rates.join(previous_rates, "month", "left")
    return joined.withColumn("month", year_month("month")).withColumnRenamed(
        "month", "service_month"
    )


def rule_verdict_agreement(
    labelled: DataFrame, verdict_col: str = "verdict"
) -> DataFrame:
    """Evaluate each rule, and the combined label (``any``), against the audit verdicts."""
    rule_metrics = []
    for name, column in (*zip(RULE_FLAGS, RULE_FLAGS), ("any", LABEL)):
        matrix = ConfusionMatrix.counting(col(verdict_col), col(column))
        rule_metrics.append(
            record(
                rule_name=name,
                tp=matrix.tp,
                fp=matrix.fp,
                fn=matrix.fn,
                fraud_precision=matrix.precision,
                fraud_recall=matrix.recall,
            )
        )
    return labelled.agg(array(*rule_metrics).alias("rules")).select(inline("rules"))


def provider_rule_sensitivity(
    claims: DataFrame,
    top_percents: Sequence[int] = (5, 10, 20),
    quantile_percents: Sequence[int] = (90, 95, 99),
) -> DataFrame:
    """Count the providers and claims that rule 3 would flag for each parameter combination.

    The claims are scanned twice, regardless of the number of combinations.
    """
    top_cols = {top: f"top_{top}" for top in top_percents}
    codes = labelling.rank_procedures_by_cost(claims).select(
        "procedure_code",
        *(
            labelling.is_high_cost_procedure(top / 100).alias(name)
            for top, name in top_cols.items()
        ),
    )
    count_exprs = [count_if(name).alias(name) for name in top_cols.values()]
    n_codes = codes.agg(*count_exprs).first()
    joined = lookup(
        claims.filter(col("provider_id").isNotNull()), codes, ["procedure_code"]
    )
    n_claims = count("*").alias("n_claims")
    provider_counts = materialize(
        joined.groupBy("provider_id").agg(n_claims, *count_exprs)
    )

    param_grid = list(product(top_percents, quantile_percents))
    cutoffs = provider_counts.agg(
        *(
            percentile(nullif(top_cols[top], lit(0)), pct / 100)
            for top, pct in param_grid
        )
    ).first()
    results = []
    for (top, quantile), cutoff in zip(param_grid, cutoffs):
        exceeds_cutoff = col(top_cols[top]) > lit(cutoff)
        results.append(
            record(
                top_pct=top,
                quantile_pct=quantile,
                n_codes=lit(n_codes[top_cols[top]]).cast("bigint"),
                cutoff=lit(cutoff).cast("double"),
                n_providers=count_if(exceeds_cutoff),
                n_claims=sum_or_zero(when(exceeds_cutoff, col("n_claims"))),
            )
        )
    return provider_counts.agg(array(*results).alias("outcomes")).select(
        inline("outcomes")
    )


def feature_means_by_label(df: DataFrame, feature_cols: Sequence[str]) -> DataFrame:
    """Return count, null count, mean, standard deviation, min and max per feature and class."""
    double_cols = [col(name).cast("double").alias(name) for name in feature_cols]
    unpivoted = df.unpivot(LABEL, double_cols, "feature_name", "value")
    return unpivoted.groupBy("feature_name", LABEL).agg(
        count("value").alias("n_values"),
        count_if(col("value").isNull()).alias("n_missing"),
        avg("value").alias("mean_value"),
        stddev_pop("value").alias("std_value"),
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
    )


def provider_volume_peaks(claims: DataFrame) -> DataFrame:
    """Return each provider's peak and median rolling 30-day claim count over its service dates."""
    volume = col(PROVIDER_COUNT.name)
    peak_sort_key = struct((-volume).alias("order"), SERVICE_DATE)
    by_provider = PROVIDER_COUNT.per_day(claims).groupBy("provider_id")
    return by_provider.agg(
        count("*").alias("n_service_days"),
        F.max(volume).alias("peak_claims_30d"),
        F.min(peak_sort_key)[SERVICE_DATE].alias("peak_date"),
        median(volume).alias("median_claims_30d"),
    )


def billing_outliers(claims: DataFrame, n: int = 10) -> DataFrame:
    """For each procedure, return the ``n`` claims billed furthest above their provider's mean for it."""
    complete_claims = claims.select(
        "claim_id", *USUAL_BILL.keys, "billed_amount"
    ).dropna()
    above_mean = (
        add_group_features(complete_claims, [USUAL_BILL])
        .withColumnRenamed(USUAL_BILL.name, "provider_mean")
        .withColumn("deviation", col("billed_amount") - col("provider_mean"))
        .filter(col("deviation") > 1e-6)
        .distinct()
    )
    # Round so that equal deviations tie regardless of the summation order of their means.
    order_by = [F.round("deviation", 6).desc(), "claim_id"]
    outliers = top_per_group(
        above_mean, ["procedure_code"], order_by, n, "outlier_rank"
    )
    detail_cols = (
        "claim_id",
        "provider_id",
        "billed_amount",
        "provider_mean",
        "deviation",
    )
    return outliers.select("procedure_code", "outlier_rank", *detail_cols)


def input_drift(messages: DataFrame, scaler: Scaler) -> DataFrame:
    """Return the monthly mean and standard deviation of each scaled input (0 and 1 at fit time)."""
    scaled = scaler.transform(messages).withColumn(
        "received_month", year_month("received_at")
    )
    unpivoted = scaled.unpivot(
        "received_month", list(scaler.moments), "column_name", "value"
    )
    return unpivoted.groupBy("received_month", "column_name").agg(
        count("*").alias("n_messages"),
        count_if(col("value").isNull()).alias("n_missing"),
        avg("value").alias("scaled_mean"),
        stddev_pop("value").alias("scaled_std"),
    )
