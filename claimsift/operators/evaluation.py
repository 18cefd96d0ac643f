"""Model evaluation: confusion matrices, classification reports, segment metrics and workload."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    rint,
    sequence,
    when,
)

from claimsift.functions.basic import (
    explode_structs,
    flag,
    record,
    divide_or_zero,
    sum_or_zero,
)
from claimsift.functions.metrics import ConfusionMatrix, predict_at_default_threshold
from claimsift.operators import curves
from claimsift.schema import LABEL, PROBABILITY

CLASS_NAMES = ("Not Fraud", "Fraud")
SEGMENT_COLUMNS = ("plan_type", "procedure_code", "provider_id")


def attach_scores(claims: DataFrame, scores: DataFrame) -> DataFrame:
    """Inner join claims to non-null scores, deduplicated to the max ``score`` and ``scored_at``."""
    claim_scores = scores.filter(col("score").isNotNull()).groupBy("claim_id")
    claim_scores = claim_scores.agg(
        F.max("score").alias("score"), F.max("scored_at").alias("scored_at")
    )
    return claims.join(claim_scores, "claim_id")


def filter_decided_claims(claims: DataFrame, label: str = "verdict") -> DataFrame:
    """Return the claims with a conclusive audit verdict (0 or 1)."""
    return claims.filter(col(label).isin(0, 1))


def confusion_counts(
    scored: DataFrame,
    label: str = LABEL,
    score: str = PROBABILITY,
    by: Sequence[str] = (),
) -> DataFrame:
    """Count ``tn``, ``fp``, ``fn`` and ``tp`` per group at the default threshold."""
    confusion = ConfusionMatrix.counting(
        col(label), predict_at_default_threshold(col(score))
    )
    return scored.groupBy(*by).agg(*confusion.as_columns())


def confusion_matrix(
    counts: DataFrame, label: str = LABEL, keep: Sequence[str] = ()
) -> DataFrame:
    """Unpivot each row of counts into four rows of true class, ``predicted`` and ``n_claims``."""
    cells = [
        record(**{label: index // 2}, predicted=index % 2, n_claims=cell)
        for index, cell in enumerate(ConfusionMatrix.from_columns())
    ]
    return counts.select(*keep, explode_structs(*cells))


def classification_report(counts: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Expand each row of confusion counts to five rows: both classes, accuracy and two averages."""
    fraud = ConfusionMatrix.from_columns()
    clean = fraud.of_other_class()
    clean_metrics, fraud_metrics = (
        [cm.precision, cm.recall, cm.f1] for cm in (clean, fraud)
    )
    macro_avg = [(a + b) / 2 for a, b in zip(clean_metrics, fraud_metrics)]
    weighted_avg = [
        divide_or_zero(a * clean.support + b * fraud.support, fraud.total)
        for a, b in zip(clean_metrics, fraud_metrics)
    ]
    n_correct = fraud.tp + fraud.tn
    rows = (
        _report_row(CLASS_NAMES[0], clean_metrics, clean.support, clean.tp),
        _report_row(CLASS_NAMES[1], fraud_metrics, fraud.support, fraud.tp),
        _report_row("accuracy", [fraud.accuracy] * 3, fraud.total, n_correct),
        _report_row("macro avg", macro_avg, fraud.total, n_correct),
        _report_row("weighted avg", weighted_avg, fraud.total, n_correct),
    )
    return counts.select(*keep, explode_structs(*rows))


def _report_row(
    name: str, metrics: Sequence[Column], support: Column, n_correct: Column
) -> Column:
    metric_fields = dict(zip(("precision_value", "recall_value", "f1_value"), metrics))
    return record(
        report_row=name, **metric_fields, support=support, n_correct=n_correct
    )


def metrics_by_segment(
    scored: DataFrame,
    label: str = LABEL,
    score: str = PROBABILITY,
    columns: Sequence[str] = SEGMENT_COLUMNS,
) -> DataFrame:
    """Compute claim counts, default-threshold F1 and ROC AUC per value of each of ``columns``."""
    segment_keys = ["segment_column", "segment_value"]
    unpivoted = scored.unpivot([label, score], list(columns), *segment_keys).dropna(
        subset=segment_keys
    )
    segments = curves.score_curve(unpivoted, label, score, segment_keys).groupBy(
        *segment_keys
    )
    return segments.agg(
        F.sum(col("n_fraud") + col("n_clean")).alias("n_claims"),
        F.sum("n_fraud").alias("n_fraud"),
        curves.default_confusion().f1.alias("fraud_f1"),
        curves.roc_area().alias("roc_auc"),
    )


def threshold_workload(
    scored: DataFrame, label: str = LABEL, score: str = PROBABILITY
) -> DataFrame:
    """Report review volume and fraud payments caught and missed at each whole-percent threshold."""
    # The product is subject to floating-point error (100 * 0.57 < 57); the comparison is not.
    nearest_pct = rint(100 * least(greatest(score, lit(0.0)), lit(1.0)))
    max_flagged_pct = nearest_pct - flag(col(score) < nearest_pct / 100)
    bins = scored.groupBy(max_flagged_pct.alias("last_flagged"), label).agg(
        count("*").alias("n"), F.sum("paid_amount").alias("paid")
    )
    # Add a zero-count placeholder row so every threshold is reported, even for empty input.
    bins = bins.unionByName(
        scored.sparkSession.range(1).toDF("n"), allowMissingColumns=True
    )
    threshold_bins = bins.withColumn(
        "threshold_pct", explode(sequence(lit(0), lit(100)))
    )

    is_flagged = col("last_flagged") >= col("threshold_pct")
    is_fraud = col(label) == 1
    sums = {
        "n_flagged": when(is_flagged, col("n")),
        "n_false_alarms": when(is_flagged & ~is_fraud, col("n")),
        "n_missed": when(~is_flagged & is_fraud, col("n")),
        "paid_caught": when(is_flagged & is_fraud, col("paid")),
        "paid_missed": when(~is_flagged & is_fraud, col("paid")),
    }
    totals = [sum_or_zero(value).alias(name) for name, value in sums.items()]
    return threshold_bins.groupBy("threshold_pct").agg(*totals)
