"""Metrics and thresholds against hand-computed values, and error bounds of approximate metrics."""

import random

import numpy as np
import pytest

from claimsift.operators import binned, curves, evaluation
from claimsift.queries import profiles
from claimsift.schema import CLAIM_SCHEMA
from claimsift.sources.tables import CLAIMS
from tests.helpers import collect_by_key, claim, make_df, pairwise_roc_auc

LABELS = [1, 0, 1, 1, 0, 1, 0, 0, 0, 1]
SCORES = [0.9, 0.8, 0.7, 0.5, 0.5, 0.4, 0.3, 0.2, 0.2, 0.1]


def scored(spark, labels=LABELS, scores=SCORES):
    rows = [
        claim(f"s{i}", is_fraud=label, fraud_probability=score)
        for i, (label, score) in enumerate(zip(labels, scores))
    ]
    return make_df(
        spark, rows, f"{CLAIM_SCHEMA}, is_fraud int, fraud_probability double"
    )


def test_tune_threshold_picks_lowest_threshold_on_tie(spark):
    curve = curves.score_curve(scored(spark, [1, 0, 0, 1], [0.9, 0.8, 0.7, 0.6]))
    assert curves.tune_threshold(curve) == 0.6


def test_backtest_uses_threshold_tuned_on_prior_months(spark):
    cases_by_month = {
        "2024-01": [(0, 0.3)],
        "2024-02": [(1, 0.8), (0, 0.5)],
        "2024-03": [(1, 0.9), (0, 0.8), (1, 0.4), (1, 0.4)],
        "2024-05": [(1, 0.4), (0, 0.39), (1, 0.1)],
    }
    rows = [(month, *case) for month, cases in cases_by_month.items() for case in cases]
    scores_df = make_df(
        spark, rows, "month string, is_fraud int, fraud_probability double"
    )
    assert sorted(binned.threshold_backtest(scores_df, "month").collect()) == [
        ("2024-03", 0.8, 1, 1, 2, 2 / 5),
        ("2024-05", 0.4, 1, 0, 1, 2 / 3),
    ]


def test_workload_thresholds_are_inclusive(spark):
    scores = [percent / 100 for percent in range(101)]
    scores += [float(np.nextafter(score, -1)) for score in scores]
    workload_df = evaluation.threshold_workload(
        scored(spark, [1] * len(scores), scores)
    )
    assert collect_by_key(workload_df, "threshold_pct", "n_flagged") == {
        percent: sum(score >= percent / 100 for score in scores)
        for percent in range(101)
    }


def generate_scores(width):
    """Generate labels and scores in [0, width) that separate the classes reasonably well."""
    rng = random.Random(4)
    labels = np.array([int(rng.random() < 0.2) for _ in range(900)])
    scores = np.array([(0.7 * rng.random() + 0.3 * label) * width for label in labels])
    return labels, scores


def make_scores_df(spark, labels, scores):
    rows = [
        (f"m{i % 2}", *pair)
        for i, pair in enumerate(zip(labels.tolist(), scores.tolist()))
    ]
    return make_df(spark, rows, "month string, is_fraud int, fraud_probability double")


@pytest.mark.parametrize("width", [1, 1e-3, 1e-9])
def test_approx_metrics_stay_within_error_bounds_for_narrow_score_ranges(spark, width):
    labels, scores = generate_scores(width)
    scores_df = make_scores_df(spark, labels, scores)

    estimates = binned.approx_ranking_metrics(scores_df, "month")
    estimates = collect_by_key(
        estimates, "month", "approx_roc_auc", "approx_average_precision"
    )
    for month, month_slice in {
        "m0": np.s_[::2],
        "m1": np.s_[1::2],
        "all": np.s_[:],
    }.items():
        y_true, y_score = labels[month_slice], scores[month_slice]
        avg_precision = np.mean(
            [y_true[y_score >= score].mean() for score in y_score[y_true == 1]]
        )
        assert estimates[month][0] == pytest.approx(
            pairwise_roc_auc(y_true, y_score), abs=0.005
        )
        assert estimates[month][1] == pytest.approx(avg_precision, abs=0.01)

    def f1(threshold):
        return (
            2
            * labels[scores >= threshold].sum()
            / ((scores >= threshold).sum() + labels.sum())
        )

    best_row = binned.approx_best_f1_threshold(scores_df).first()
    assert best_row.f1_value == pytest.approx(f1(best_row.threshold))
    assert best_row.f1_value >= max(map(f1, scores)) - 0.005


def test_approx_ratio_quantiles_stay_within_rank_error(spark, medium_data):
    claims_pdf = CLAIMS.read(spark, medium_data).toPandas()
    ratios = (claims_pdf.billed_amount / (claims_pdf.allowed_amount + 1e-6)).dropna()
    ratios_by_code = dict(list(ratios.groupby(claims_pdf.procedure_code)))
    rows = profiles.approx_ratio_quantiles(spark, medium_data).collect()
    assert len(rows) == 4 * len(ratios_by_code)
    for row in rows:
        values = np.sort(ratios_by_code[row.procedure_code])
        ranks = np.flatnonzero(values == row.approx_ratio) + 1
        assert row.n_values == len(values)
        assert (
            min(abs(ranks - len(values) * row.quantile_pct / 100))
            <= 0.002 * len(values) + 1
        )
