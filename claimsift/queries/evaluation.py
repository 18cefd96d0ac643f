"""Evaluate external risk scores against audit verdicts and tune the decision threshold."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, try_divide

from claimsift.functions.basic import year_month, sum_or_zero
from claimsift.operators import binned, curves, evaluation, review
from claimsift.plans import assessment
from claimsift.queries.inputs import load_scored_audits
from claimsift.sources.outputs import OutputFolder
from claimsift.sources.scratch import materialize
from claimsift.sources.tables import AUDITS, SCORES

_COLUMNS = {"label": "verdict", "score": "score"}


def evaluation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the full evaluation and return its metrics at the default and tuned thresholds."""
    scored_df = load_scored_audits(spark, data_dir)
    output = OutputFolder.temporary(spark)
    return assessment.store_evaluation(scored_df, output, **_COLUMNS).summary


def review_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return top-ten lists of predicted fraud, false negatives and false positives."""
    review_df = load_scored_audits(spark, data_dir).select(
        *review.REVIEW_FIELDS, "verdict", "score"
    )
    scored_df = materialize(review_df)
    threshold = curves.tune_threshold(curves.score_curve(scored_df, **_COLUMNS))
    output = OutputFolder.temporary(spark)
    return assessment.store_review_lists(scored_df, threshold, output, **_COLUMNS)


def attach_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add predictions at the default and tuned thresholds to all scored claims, decided or not."""
    amount_columns = ("billed_amount", "allowed_amount", "paid_amount")
    claims = AUDITS.read(spark, data_dir).select(
        "claim_id", "provider_id", *amount_columns, "reason_code", "outcome", "verdict"
    )
    scored_df = evaluation.attach_scores(claims, SCORES.read(spark, data_dir)).drop(
        "scored_at"
    )
    threshold = curves.tune_threshold(_build_score_curve(spark, data_dir))
    return review.attach_predictions(scored_df, threshold, "score")


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count claims by verdict and prediction at the default threshold."""
    counts = evaluation.confusion_counts(
        load_scored_audits(spark, data_dir), **_COLUMNS
    )
    return evaluation.confusion_matrix(counts, "verdict")


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-class and averaged precision, recall and F1 at the default threshold."""
    counts = evaluation.confusion_counts(
        load_scored_audits(spark, data_dir), **_COLUMNS
    )
    return evaluation.classification_report(counts).drop("n_correct")


def evaluate_at_best_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the classification report and correct prediction counts at the best-F1 threshold."""
    optimal_df = curves.summarize_curve(_build_score_curve(spark, data_dir)).filter(
        col("setting") == "optimal"
    )
    report = evaluation.classification_report(optimal_df, keep=["threshold"])
    return report.select("report_row", *report.drop("report_row").columns)


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact ROC AUC and the number of claims in each class."""
    return _build_score_curve(spark, data_dir).agg(
        sum_or_zero("n_fraud").alias("n_fraud"),
        sum_or_zero("n_clean").alias("n_not_fraud"),
        curves.roc_area().alias("roc_auc"),
    )


def average_precision(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact average precision and the fraud rate, its random-classifier baseline."""
    n_claims = sum_or_zero(col("n_fraud") + col("n_clean"))
    return _build_score_curve(spark, data_dir).agg(
        curves.average_precision().alias("average_precision"),
        n_claims.alias("n_claims"),
        try_divide(F.sum("n_fraud"), n_claims).alias("fraud_share"),
    )


def precision_recall_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return precision and recall at every candidate threshold."""
    return curves.precision_recall_curve(_build_score_curve(spark, data_dir))


def best_f1_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the threshold that maximizes F1 for the fraud class."""
    return curves.best_f1_threshold(_build_score_curve(spark, data_dir))


def recall_at_min_precision(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the threshold that maximizes recall at each of six minimum precision levels."""
    return curves.recall_at_min_precision(_build_score_curve(spark, data_dir))


def threshold_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each month using the threshold tuned on all previous months."""
    scored_df = load_scored_audits(spark, data_dir).withColumn(
        "scored_month", year_month("scored_at")
    )
    return binned.threshold_backtest(scored_df, "scored_month", **_COLUMNS)


def threshold_workload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare investigator workload with losses from missed fraud at each threshold."""
    return evaluation.threshold_workload(
        load_scored_audits(spark, data_dir), **_COLUMNS
    )


def metrics_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute F1 and ROC AUC per plan, procedure and provider to find underperforming segments."""
    return evaluation.metrics_by_segment(
        load_scored_audits(spark, data_dir), **_COLUMNS
    )


def approx_ranking_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate ROC AUC within 0.005 and average precision within 0.01, per month and overall."""
    scored_df = load_scored_audits(spark, data_dir).withColumn(
        "scored_period", year_month("scored_at")
    )
    return binned.approx_ranking_metrics(scored_df, "scored_period", **_COLUMNS)


def approx_best_f1_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find a threshold whose F1 is within 0.005 of the optimum, without sorting the scores."""
    return binned.approx_best_f1_threshold(
        load_scored_audits(spark, data_dir), **_COLUMNS
    )


def _build_score_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    return curves.score_curve(load_scored_audits(spark, data_dir), **_COLUMNS)
