"""Histogram-based metrics and thresholds, for when a full sort of the scores is too expensive.

All scores in a bin are treated as tied at the bin's minimum. Counts at these thresholds are exact
and bound the error from ignoring the order within bins. If a bound exceeds the tolerance, the
exact curve is used instead, so the stated error limits hold for any score distribution.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    collect_set,
    count_if,
    desc,
    explode,
    floor,
    greatest,
    least,
    lit,
    when,
)

from claimsift.functions.basic import record, divide_or_zero, sum_or_zero
from claimsift.functions.metrics import F1_EPSILON
from claimsift.operators import curves
from claimsift.operators.ordering import running_total_columns
from claimsift.operators.skew import lookup
from claimsift.schema import LABEL, PROBABILITY
from claimsift.sources.scratch import inline_if_small, materialize

N_BINS = 8_192
ALL_PERIODS = "all"

_BACKTEST_BINS = 256
_COUNT_COLUMNS = ("n_fraud", "n_clean")


def approx_best_f1_threshold(
    scored: DataFrame,
    label: str = LABEL,
    score: str = PROBABILITY,
    max_error: float = 0.005,
) -> DataFrame:
    """Return a threshold whose F1 is within ``max_error`` of the best, with its exact counts."""
    best = F.max(
        record(f1=_f1(col("fp")), at=col("threshold"), tp=col("tp"), fp=col("fp"))
    )
    confusion = curves.confusion_from_counts(best["tp"], best["fp"])
    agg_exprs = [
        confusion.total.alias("n_claims"),
        confusion.support.alias("n_fraud"),
        coalesce(best["at"], lit(1.0)).alias("threshold"),
        confusion.tp.alias("tp"),
        confusion.fp.alias("fp"),
        confusion.f1.alias("f1_value"),
    ]
    error_bound = (F.max(_f1_upper_bound()) - best["f1"]).alias("doubt")
    estimate = inline_if_small(
        _binned_curve(_build_histogram(scored, label, score)).agg(
            *agg_exprs, error_bound
        )
    )
    if (estimate.first().doubt or 0) <= max_error:
        return estimate.drop("doubt")
    return curves.score_curve(scored, label, score).agg(*agg_exprs)


def approx_ranking_metrics(
    scored: DataFrame,
    period: str,
    label: str = LABEL,
    score: str = PROBABILITY,
    max_roc_error: float = 0.005,
    max_precision_error: float = 0.01,
) -> DataFrame:
    """Estimate ROC AUC and average precision per value of the ``period`` column and for ``all``."""
    with_overall = scored.withColumn(period, explode(array(period, lit(ALL_PERIODS))))
    agg_exprs = [
        F.sum(col("n_fraud") + col("n_clean")).alias("n_claims"),
        F.sum("n_fraud").alias("n_fraud"),
        curves.roc_area().alias("approx_roc_auc"),
        curves.average_precision().alias("approx_average_precision"),
    ]
    needs_exact = (_roc_auc_error_bound() > max_roc_error) | (
        _average_precision_error_bound() > max_precision_error
    )
    binned = _binned_curve(
        _build_histogram(with_overall, label, score, [period]), [period]
    )
    estimates = inline_if_small(
        binned.groupBy(period).agg(*agg_exprs, needs_exact.alias("in_doubt"))
    )

    within_tolerance = estimates.filter(~col("in_doubt")).drop("in_doubt")
    fallback_periods = estimates.filter("in_doubt").select(period)
    if fallback_periods.isEmpty():
        return within_tolerance
    fallback_scores = lookup(with_overall, fallback_periods, [period], "left_semi")
    exact_curve = curves.score_curve(fallback_scores, label, score, [period])
    return within_tolerance.union(exact_curve.groupBy(period).agg(*agg_exprs))


def threshold_backtest(
    scored: DataFrame, period: str, label: str = LABEL, score: str = PROBABILITY
) -> DataFrame:
    """For each period, tune the threshold on all prior periods and evaluate it on that period.

    ``period`` names a string column of calendar periods, such as ``2024-03``. Periods with no prior
    fraud are omitted. The thresholds are exact: binning only prunes candidates that cannot be
    optimal.
    """
    counts = materialize(curves.count_by_score(scored, label, score, [period]))
    thresholds = (
        curves.accumulate_counts(_prior_period_counts(counts, period), [period])
        .groupBy(period)
        .agg(curves.best_f1_point().alias("best"))
        .filter(col("best.tp") > 0)
        .select(period, col("best.threshold").alias("tuned"))
    )
    is_flagged = col("threshold") >= col("tuned")
    confusion = curves.confusion_from_counts(
        *(F.sum(when(is_flagged, col(n))) for n in _COUNT_COLUMNS)
    )
    grouped = lookup(counts, inline_if_small(thresholds), [period], "inner").groupBy(
        period, "tuned"
    )
    return grouped.agg(confusion.tp, confusion.fp, confusion.fn, confusion.f1).toDF(
        period, "threshold", "tp", "fp", "fn", "fraud_f1"
    )


def _prior_period_counts(counts: DataFrame, period: str) -> DataFrame:
    """Sum prior-period counts: by score in bins that may contain the optimum, otherwise by bin."""
    counts = counts.withColumn("bin", _score_bin("threshold", _BACKTEST_BINS))
    curve = _binned_curve(_prior_period_histograms(counts, period), [period])

    # The F1 used for tuning differs from the standard F1 by at most F1_EPSILON.
    f1_cutoff = F.max(_f1(col("fp"))).over(Window.partitionBy(period)) - F1_EPSILON
    is_candidate = (
        _has_multiple_scores() & (col("n_fraud") > 0) & (_f1_upper_bound() >= f1_cutoff)
    )
    bins = inline_if_small(curve.withColumn("promising", is_candidate))

    candidate_bins = (
        bins.filter("promising")
        .groupBy("bin")
        .agg(collect_list(period).alias("wanted_by"))
    )
    score_counts = (
        lookup(counts, candidate_bins, ["bin"], "inner")
        .withColumn(period, _explode_later_periods(period, col("wanted_by")))
        .groupBy(period, "threshold")
        .agg(*(F.sum(name).alias(name) for name in _COUNT_COLUMNS))
    )
    return score_counts.union(
        bins.filter(~col("promising")).select(*score_counts.columns)
    )


def _prior_period_histograms(counts: DataFrame, period: str) -> DataFrame:
    """For each period, build the combined histogram of all prior periods."""
    agg_exprs = [
        F.min("threshold").alias("threshold"),
        F.max("highest").alias("highest"),
        *(F.sum(name).alias(name) for name in _COUNT_COLUMNS),
    ]
    score_counts = counts.withColumn("highest", col("threshold"))
    period_bins = inline_if_small(score_counts.groupBy(period, "bin").agg(*agg_exprs))
    periods = lit(period_bins.agg(collect_set(period)).first()[0]).cast("array<string>")
    prior_bins = period_bins.withColumn(period, _explode_later_periods(period, periods))
    return prior_bins.groupBy(period, "bin").agg(*agg_exprs)


def _explode_later_periods(period: str, periods: Column) -> Column:
    """Explode the elements of ``periods`` that are later than the row's period."""
    return explode(F.filter(periods, lambda other: other > col(period)))


def _score_bin(score: str, n_bins: int) -> Column:
    """Clamp the score to [0, 1] and assign it to one of ``n_bins + 1`` bins."""
    return floor(least(greatest(score, lit(0.0)), lit(1.0)) * n_bins)


def _build_histogram(
    scored: DataFrame, label: str, score: str, by: Sequence[str] = ()
) -> DataFrame:
    return scored.groupBy(*by, _score_bin(score, N_BINS).alias("bin")).agg(
        F.min(score).alias("threshold"),
        F.max(score).alias("highest"),
        count_if(col(label) == 1).alias("n_fraud"),
        count_if(col(label) == 0).alias("n_clean"),
    )


def _binned_curve(histogram: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Build the curve over the bins. Bins per group are bounded, so a plain window is safe."""
    sums = {"tp": "n_fraud", "fp": "n_clean"}
    return histogram.withColumns(running_total_columns(by, [desc("threshold")], sums))


def _has_multiple_scores() -> Column:
    return col("highest") > col("threshold")


def _f1(fp: Column) -> Column:
    return divide_or_zero(2 * col("tp"), col("tp") + fp + col("tp_total"))


def _fp_lower_bound() -> Column:
    """Return the false positive count if a bin's fraud claims all rank above its clean claims."""
    return col("fp") - when(_has_multiple_scores(), col("n_clean")).otherwise(0)


def _f1_upper_bound() -> Column:
    """Return an upper bound on the F1 of any threshold within the bin."""
    return _f1(_fp_lower_bound())


def _roc_auc_error_bound() -> Column:
    """Return an aggregate bounding the ROC AUC error from treating same-bin pairs as ties."""
    max_pair_error = sum_or_zero(
        when(_has_multiple_scores(), col("n_fraud") / 2 * col("n_clean"))
    )
    return divide_or_zero(
        max_pair_error, F.sum("n_fraud").cast("double") * F.sum("n_clean")
    )


def _average_precision_error_bound() -> Column:
    """Return an aggregate bounding the absolute error of the average precision."""
    tp, n_fraud = col("tp"), col("n_fraud")
    min_tp = tp - when(_has_multiple_scores(), n_fraud - 1).otherwise(0)
    max_precision = divide_or_zero(tp, tp + _fp_lower_bound())
    min_precision = divide_or_zero(min_tp, min_tp + col("fp"))
    max_underestimate = F.sum(n_fraud * (max_precision - curves.precision()))
    max_overestimate = F.sum(n_fraud * (curves.precision() - min_precision))
    return divide_or_zero(greatest(max_underestimate, max_overestimate), F.sum(n_fraud))
