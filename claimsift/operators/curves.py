"""Exact ranking metrics and thresholds, computed from a table with one row per distinct score."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    desc,
    inline,
    lit,
    try_divide,
    when,
)

from claimsift.functions.basic import (
    explode_structs,
    record,
    divide_or_zero,
    sum_or_zero,
)
from claimsift.functions.metrics import DEFAULT_THRESHOLD, ConfusionMatrix, tuning_f1
from claimsift.operators.ordering import running_totals
from claimsift.schema import LABEL, PROBABILITY

MIN_PRECISION_PERCENTS = (50, 60, 70, 80, 90, 99)


def count_by_score(
    scored: DataFrame,
    label: str = LABEL,
    score: str = PROBABILITY,
    by: Sequence[str] = (),
) -> DataFrame:
    """Count ``n_fraud`` and ``n_clean`` claims per distinct score, aliased as ``threshold``.

    Scores must not be null, and labels must be 0 or 1.
    """
    return scored.groupBy(*by, col(score).alias("threshold")).agg(
        count_if(col(label) == 1).alias("n_fraud"),
        count_if(col(label) == 0).alias("n_clean"),
    )


def accumulate_counts(counts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Accumulate per-score counts into a curve for each ``by`` group.

    ``tp``, ``fp`` and ``step`` count the fraud claims, clean claims and distinct scores at or above
    ``threshold``. ``tp_total``, ``fp_total`` and ``step_total`` hold the group totals.
    """
    sums = {"tp": "n_fraud", "fp": "n_clean", "step": "one"}
    return running_totals(
        counts.withColumn("one", lit(1)), [desc("threshold")], sums, by
    )


def score_curve(
    scored: DataFrame,
    label: str = LABEL,
    score: str = PROBABILITY,
    by: Sequence[str] = (),
) -> DataFrame:
    """Build the cumulative count curve used by the other functions in this module."""
    return accumulate_counts(count_by_score(scored, label, score, by), by)


def precision() -> Column:
    """Return the precision at a curve point: the fraction of flagged claims that are fraud."""
    return divide_or_zero(col("tp"), col("tp") + col("fp"))


def recall() -> Column:
    """Return the recall at a curve point: the fraction of fraud claims that are flagged."""
    return divide_or_zero(col("tp"), col("tp_total"))


def roc_area() -> Column:
    """Aggregate ROC AUC: the fraction of correctly ranked (fraud, clean) pairs; ties count half."""
    clean_below = col("fp_total") - col("fp") + col("n_clean") / 2
    n_pairs = F.sum("n_fraud").cast("double") * F.sum("n_clean")
    return try_divide(F.sum(col("n_fraud") * clean_below), n_pairs)


def average_precision() -> Column:
    """Return an aggregate averaging the precision at each fraud claim's score."""
    return try_divide(F.sum(col("n_fraud") * precision()), F.sum("n_fraud"))


def best_f1_point() -> Column:
    """Return an aggregate for the point with the highest F1, breaking ties by lowest threshold."""
    f1 = tuning_f1(precision(), recall())
    return F.max(_curve_point(f1_value=f1, lowest_first=-col("threshold")))


def confusion_from_counts(tp: Column, fp: Column) -> ConfusionMatrix:
    """Return confusion matrix aggregates for the given true and false positive counts."""
    tp = coalesce(tp, lit(0))
    fp = coalesce(fp, lit(0))
    return ConfusionMatrix(
        tn=sum_or_zero("n_clean") - fp, fp=fp, fn=sum_or_zero("n_fraud") - tp, tp=tp
    )


def default_confusion() -> ConfusionMatrix:
    """Return confusion matrix aggregates at the default threshold."""
    is_flagged = col("threshold") > DEFAULT_THRESHOLD
    return confusion_from_counts(
        *(F.sum(when(is_flagged, col(n))) for n in ("n_fraud", "n_clean"))
    )


def precision_recall_curve(curve: DataFrame) -> DataFrame:
    """Return precision-recall points numbered by ascending threshold, ending at zero recall."""
    points = curve.select(
        (col("step_total") - col("step") + 1).alias("point_no"),
        "threshold",
        "tp",
        "fp",
        precision().alias("precision_value"),
        when(col("tp_total") > 0, recall()).otherwise(1.0).alias("recall_value"),
    )
    return points.union(curve.agg(count("*") + 1, *map(lit, (None, 0, 0, 1.0, 0.0))))


def best_f1_threshold(curve: DataFrame) -> DataFrame:
    """Return the threshold that maximizes F1 and its metrics, or no rows if there is no fraud."""
    best = (
        curve.agg(best_f1_point().alias("best")).select("best.*").filter(col("tp") > 0)
    )
    return best.select(
        "threshold", "precision_value", "recall_value", "f1_value", "n_flagged"
    )


def tune_threshold(curve: DataFrame) -> float | None:
    """Return the threshold that maximizes F1, or ``None`` if there are no scores."""
    return curve.agg(best_f1_point()["threshold"]).first()[0]


def recall_at_min_precision(
    curve: DataFrame, percents: Sequence[int] = MIN_PRECISION_PERCENTS
) -> DataFrame:
    """Return the highest threshold that maximizes recall per minimum precision, or null if none."""
    point = _curve_point(most_caught=col("tp"), highest_first=col("threshold"))
    n_flagged = col("tp") + col("fp")
    agg_exprs = [
        record(
            min_precision_pct=percent,
            point=F.max(when(100 * col("tp") >= percent * n_flagged, point)),
        )
        for percent in percents
    ]
    output_fields = ("threshold", "precision_value", "recall_value", "n_flagged")
    best_points = curve.agg(array(*agg_exprs).alias("best")).select(inline("best"))
    return best_points.select(
        "min_precision_pct", *(f"point.{name}" for name in output_fields)
    )


def summarize_curve(curve: DataFrame) -> DataFrame:
    """Return confusion counts and fraud metrics at the ``default`` and ``optimal`` thresholds.

    Both rows also include ROC AUC and average precision, which are threshold-independent.
    """
    best = best_f1_point()
    optimal = confusion_from_counts(best["tp"], best["fp"])
    totals = curve.agg(
        record(
            setting="default",
            threshold=DEFAULT_THRESHOLD,
            **default_confusion()._asdict(),
        ),
        record(setting="optimal", threshold=best["threshold"], **optimal._asdict()),
        roc_area(),
        average_precision(),
    ).toDF("default", "optimal", "roc_auc", "average_precision")
    confusion = ConfusionMatrix.from_columns()
    return totals.select(explode_structs(col("default"), col("optimal")), "*").select(
        "setting",
        "threshold",
        *confusion,
        confusion.precision.alias("fraud_precision"),
        confusion.recall.alias("fraud_recall"),
        confusion.f1.alias("fraud_f1"),
        confusion.accuracy.alias("accuracy"),
        "roc_auc",
        "average_precision",
    )


def _curve_point(**sort_keys: Column) -> Column:
    """Build a curve point struct whose leading fields are the given sort keys."""
    return record(
        **sort_keys,
        threshold=col("threshold"),
        tp=col("tp"),
        fp=col("fp"),
        precision_value=precision(),
        recall_value=recall(),
        n_flagged=col("tp") + col("fp"),
    )
