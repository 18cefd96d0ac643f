"""Walk-forward backtest: evaluate each half-year with a model trained on all earlier verdicts."""

from concurrent.futures import ThreadPoolExecutor
from dataclasses import asdict
from datetime import date
from functools import cache, partial, reduce

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, make_date, month, when, year

from claimsift.operators import curves
from claimsift.operators.boosting import DEFAULT_PARAMS, FraudModel, train_classifier
from claimsift.operators.encoding import (
    NON_FEATURE_COLUMNS,
    FeatureEncoder,
    sanitize_column_names,
)
from claimsift.operators.evaluation import filter_decided_claims
from claimsift.operators.features import (
    BILLED_DEVIATION,
    billed_deviation,
    engineer_features,
)
from claimsift.operators.growing import BoostingParams
from claimsift.operators.history import USUAL_BILL
from claimsift.operators.skew import lookup
from claimsift.plans.preparation import id_columns
from claimsift.schema import PROBABILITY, SERVICE_DATE
from claimsift.sources.files import Location
from claimsift.sources.outputs import OutputFolder, fingerprint
from claimsift.sources.scratch import materialize, scratch_scope

MAX_CONCURRENT_VERSIONS = 5


def retrain_and_backtest(
    audits: DataFrame, output: OutputFolder, params: BoostingParams = DEFAULT_PARAMS
) -> DataFrame:
    """Score each half-year's decided claims with a model trained on those before ``period_start``.

    Each model is saved under ``versions`` with the billing means, category levels and scaler used
    in training. ``measures`` holds the confusion counts, F1 and ROC AUC per period. Periods whose
    training data does not contain both classes are omitted, and reruns skip completed periods.
    """
    output.pin(audits=fingerprint(audits), **asdict(params))
    features_df = output.table(
        "features",
        lambda: engineer_features(sanitize_column_names(filter_decided_claims(audits))),
    )
    class_counts = features_df.groupBy(_period_start(), "verdict").count().collect()

    jobs = []
    for start in sorted({period for period, _, _ in class_counts}):
        train_counts = [
            (verdict, n) for period, verdict, n in class_counts if period < start
        ]
        if len(dict(train_counts)) == 2:
            folder = output / f"versions/{start}"
            n_train = sum(n for _, n in train_counts)
            job = partial(_train_and_score, features_df, start, n_train, folder, params)
            jobs.append(inheritable_thread_target(output.spark)(job))
    with ThreadPoolExecutor(MAX_CONCURRENT_VERSIONS) as pool:
        period_dfs = list(pool.map(lambda job: job(), jobs))

    empty_df = features_df.limit(0).withColumns(
        {PROBABILITY: lit(0.0), "predicted": lit(0)}
    )
    scored_df = reduce(
        DataFrame.union, period_dfs, _select_result_columns(empty_df, n_train=0)
    )
    output.table("measures", lambda: _compute_period_metrics(scored_df))
    return scored_df


@scratch_scope()
def _train_and_score(
    rows: DataFrame,
    start: date,
    n_train: int,
    folder: OutputFolder,
    params: BoostingParams,
) -> DataFrame:
    is_train = col(SERVICE_DATE) < start
    means_df = folder.table(
        "usual_bills", lambda: USUAL_BILL.summary(rows.filter(is_train))
    )
    enriched_df = lookup(rows, means_df, USUAL_BILL.keys).withColumn(
        BILLED_DEVIATION, billed_deviation()
    )

    @cache
    def get_train_df() -> DataFrame:
        """Return the training set, materialized so the billing means are joined only once.

        It is reused to fit the scaler, the category levels and the trees.
        """
        feature_columns = enriched_df.drop(*NON_FEATURE_COLUMNS).columns
        train_df = enriched_df.filter(is_train)
        return materialize(
            train_df.select(*id_columns(rows), "verdict", *feature_columns)
        )

    encoder_path = folder.stage(
        "encoder", lambda path: FeatureEncoder.fit(get_train_df(), "verdict").save(path)
    )
    encoder = FeatureEncoder.load(encoder_path)

    def train_model(path: Location) -> None:
        encoded_df = encoder.transform(get_train_df())
        model = train_classifier(encoded_df, encoder.layout(), "verdict", params)
        model.save(path, n_train=n_train)

    def score_period() -> DataFrame:
        model = FraudModel.load(folder.stage("model", train_model))
        test_df = enriched_df.filter(_period_start() == start)
        scored_df = model.score(
            encoder.transform(test_df.withColumn("_raw", billed_deviation()))
        )
        return _select_result_columns(
            scored_df.withColumn(BILLED_DEVIATION, col("_raw")), n_train
        )

    return folder.table("scores", score_period)


def _period_start() -> Column:
    first_month = when(month(SERVICE_DATE) < 7, 1).otherwise(7)
    return make_date(year(SERVICE_DATE), first_month, lit(1))


def _select_result_columns(scored_df: DataFrame, n_train: int) -> DataFrame:
    period_columns = _period_start().alias("period_start"), lit(n_train).cast(
        "bigint"
    ).alias("n_train")
    return scored_df.select(
        "claim_id",
        *period_columns,
        "verdict",
        BILLED_DEVIATION,
        PROBABILITY,
        "predicted",
    )


def _compute_period_metrics(scored_df: DataFrame) -> DataFrame:
    confusion = curves.default_confusion()
    curve = curves.score_curve(scored_df, "verdict", by=["period_start"])
    return curve.groupBy("period_start").agg(
        *confusion.as_columns(),
        confusion.f1.alias("fraud_f1"),
        curves.roc_area().alias("roc_auc"),
    )
