"""Experiments on labelled claims that inform the production model's configuration."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, exp, greatest, lit, log1p, posexplode, when

from claimsift.functions.basic import flag
from claimsift.functions.metrics import ConfusionMatrix
from claimsift.operators import curves
from claimsift.operators.boosting import DEFAULT_PARAMS, fit_models, train_classifier
from claimsift.operators.encoding import FeatureLayout, Scaler
from claimsift.operators.growing import BoostingParams, Examples, Fit
from claimsift.operators.oversampling import FeatureSpace, oversample
from claimsift.operators.splitting import (
    N_FOLDS,
    ROW_NO,
    ClassSizes,
    stratified_folds,
    stratified_split,
)
from claimsift.sources.scratch import create_local_df


def holdout_scores(
    df: DataFrame,
    layout: FeatureLayout,
    label: str,
    params: BoostingParams = DEFAULT_PARAMS,
) -> DataFrame:
    """Fit on the training set and score both training and test rows, identified by ``subset``."""
    split = stratified_split(df, label)
    return train_classifier(split.train, layout, label, params).score(split.rows)


def out_of_fold_scores(
    df: DataFrame,
    layout: FeatureLayout,
    label: str,
    params: BoostingParams = DEFAULT_PARAMS,
    n_folds: int = N_FOLDS,
) -> DataFrame:
    """Score the rows of each ``fold`` with a model that was trained on the other folds."""
    with_folds = stratified_folds(df, label, n_folds=n_folds)
    examples = Examples.of(with_folds, layout, label, col("fold"), n_folds)
    folds = range(n_folds)

    def build_fit_config(held_out: int) -> Fit:
        train_sizes = [examples.sizes[fold] for fold in folds if fold != held_out]
        weights = ClassSizes(*map(sum, zip(*train_sizes))).balancing_weights
        return Fit(params, [(0, 0) if fold == held_out else weights for fold in folds])

    models = fit_models(examples, [build_fit_config(fold) for fold in folds])
    return _union_by_name(
        [models[fold].score(with_folds.filter(col("fold") == fold)) for fold in folds]
    )


def learning_curve(
    df: DataFrame, layout: FeatureLayout, label: str, params: BoostingParams
) -> DataFrame:
    """Compute weighted training and test log loss, and test F1, after each boosting round.

    ``is_best`` marks the smallest number of trees that achieves the lowest test loss.
    """
    split = stratified_split(df, label)
    model = train_classifier(split.train, layout, label, params)
    staged_log_odds = posexplode(model.staged_log_odds(split.rows)).alias(
        "tree", "log_odds"
    )
    staged_scores = split.rows.select("subset", label, staged_log_odds)

    neg_margin = col("log_odds") * (1 - 2 * col(label))
    loss = greatest(neg_margin, lit(0.0)) + log1p(exp(-F.abs(neg_margin)))
    is_train = col("subset") == "train"
    is_test = col("subset") == "test"
    weights = [
        when(mask, split.train_sizes.weights(label)) for mask in (is_train, is_test)
    ]
    test_confusion = ConfusionMatrix.counting(
        when(is_test, col(label)), flag(col("log_odds") > 0)
    )
    stage_metrics = sorted(
        staged_scores.groupBy(col("tree") + 1)
        .agg(
            *(F.sum(weight * loss) / F.sum(weight) for weight in weights),
            test_confusion.f1
        )
        .toDF("n_trees", "train_loss", "test_loss", "test_f1")
        .collect()
    )
    best = min(stage_metrics, key=lambda stage: stage.test_loss)
    return create_local_df(
        df.sparkSession,
        [(*stage, int(stage is best)) for stage in stage_metrics],
        "n_trees int, train_loss double, test_loss double, test_f1 double, is_best int",
    )


def compare_imbalance_handling(
    df: DataFrame,
    layout: FeatureLayout,
    label: str,
    params: BoostingParams = DEFAULT_PARAMS,
) -> DataFrame:
    """Compare class weighting, oversampling, both and neither on the same test set."""
    split = stratified_split(df, label)
    scaler = Scaler.fit(split.train, layout.numeric)
    feature_space = FeatureSpace(layout.numeric, list(layout.indicators), scaler)
    resampled = oversample(split.train, label, ROW_NO, feature_space, minority=1)
    examples = Examples.of(resampled, layout, label, col("is_synthetic"), n_groups=2)
    unweighted = (1.0, 1.0)
    balanced = split.train_sizes.balancing_weights
    excluded = (0, 0)
    # Class weights for each variant, as (real rows, synthetic rows).
    variants = {
        "none": (unweighted, excluded),
        "weight": (balanced, excluded),
        "oversample": (unweighted, unweighted),
        "both": (balanced, balanced),
    }
    fit_configs = [Fit(params, weights) for weights in variants.values()]
    models = dict(zip(variants, fit_models(examples, fit_configs)))

    def evaluate_variant(name: str) -> DataFrame:
        (_, pos_weight), synthetic_weights = variants[name]
        n_train = sum(examples.sizes[0]) + any(synthetic_weights) * sum(
            examples.sizes[1]
        )
        confusion = curves.default_confusion()
        return curves.score_curve(models[name].score(split.test), label).agg(
            lit(name).alias("variant_name"),
            lit(n_train).cast("bigint").alias("n_train"),
            confusion.total.alias("n_test"),
            lit(pos_weight).alias("pos_weight"),
            confusion.precision.alias("fraud_precision"),
            confusion.recall.alias("fraud_recall"),
            confusion.f1.alias("fraud_f1"),
            curves.roc_area().alias("roc_auc"),
        )

    return _union_by_name([evaluate_variant(name) for name in variants])


def _union_by_name(dfs: list[DataFrame]) -> DataFrame:
    return reduce(lambda acc, df: acc.unionByName(df), dfs)
