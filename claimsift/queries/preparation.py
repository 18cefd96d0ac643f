"""Encode, scale, split and rebalance claims for training."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from claimsift.operators import encoding, oversampling, splitting
from claimsift.operators.encoding import FeatureEncoder, Scaler
from claimsift.operators.features import ENGINEERED_FEATURES
from claimsift.plans import preparation
from claimsift.queries.inputs import load_complete_audits, load_decided_audits
from claimsift.schema import LABEL, NUMERIC_FIELDS, TEXT_FIELDS
from claimsift.sources.outputs import OutputFolder
from claimsift.sources.tables import CLAIMS, FEED


def feature_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the feature matrix and fitted state; return labels, scaled values and indicators."""
    claims = CLAIMS.read_as_stored(spark, data_dir)
    matrix = preparation.build_feature_matrix(claims, OutputFolder.temporary(spark))
    numeric_columns = (*NUMERIC_FIELDS, *ENGINEERED_FEATURES)
    return matrix.rows.select("claim_id", LABEL, *numeric_columns, "indicators")


def prepare_training_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the training and test sets and return the class balance at each stage."""
    output = OutputFolder.temporary(spark)
    matrix = preparation.build_feature_matrix(
        CLAIMS.read_as_stored(spark, data_dir), output
    )
    return preparation.prepare_training_set(matrix, output).class_balance()


def model_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each claim column's role in the model and the number of features it produces."""
    return encoding.describe_columns(CLAIMS.read_as_stored(spark, data_dir))


def one_hot_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sorted levels of each categorical feature, with indicator names and indices."""
    return encoding.fit_levels(CLAIMS.read(spark, data_dir), TEXT_FIELDS).drop(
        "level_no"
    )


def one_hot_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-hot encode claims in long format, with one row per claim and active indicator."""
    claims = CLAIMS.read(spark, data_dir)
    return encoding.encode_indicators_long(
        claims, encoding.fit_levels(claims, TEXT_FIELDS), TEXT_FIELDS
    )


def standardize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardize the numeric claim columns to zero mean and unit variance."""
    numeric_df = CLAIMS.read(spark, data_dir).select("claim_id", *NUMERIC_FIELDS)
    return Scaler.fit(numeric_df, NUMERIC_FIELDS).transform(numeric_df)


def transform_new_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scale and encode feed messages using a saved encoder fitted on the stored claims."""
    fitted_encoder = FeatureEncoder.fit(CLAIMS.read(spark, data_dir))
    encoder = FeatureEncoder.load(
        OutputFolder.temporary(spark).stage("encoder", fitted_encoder.save)
    )
    messages = FEED.read(spark, data_dir).select(
        "message_id", *NUMERIC_FIELDS, *TEXT_FIELDS
    )
    encoded = encoder.transform(messages.distinct())
    return encoded.select("message_id", *NUMERIC_FIELDS, "indicators", "n_unseen")


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split audited claims 70/30 into ``train`` and ``test``, stratified by verdict."""
    labels = load_decided_audits(spark, data_dir).select("claim_id", "verdict")
    return splitting.stratified_split(labels, "verdict").rows.drop(splitting.ROW_NO)


def stratified_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign audited claims to three folds, stratified by verdict."""
    labels = load_decided_audits(spark, data_dir).select("claim_id", "verdict")
    return splitting.stratified_folds(labels, "verdict")


def minority_neighbors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each minority-class claim's five exact nearest neighbors within that class."""
    return _find_minority_neighbors(load_complete_audits(spark, data_dir), exact=True)


def approx_minority_neighbors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find five approximate nearest neighbors within the minority class, at fixed cost per claim."""
    return _find_minority_neighbors(load_complete_audits(spark, data_dir), exact=False)


def smote(spark: SparkSession, data_dir: str) -> DataFrame:
    """Oversample audited claims with SMOTE, write the result and return the synthetic rows."""
    claims = load_complete_audits(spark, data_dir)
    resampled = OutputFolder.temporary(spark).table(
        "resampled",
        lambda: oversampling.oversample(
            claims, "verdict", "claim_id", _fit_feature_space(claims)
        ),
    )
    synthetic = resampled.filter(col("is_synthetic") == 1)
    lineage_columns = (
        "synthetic_no",
        "verdict",
        "base_id",
        "neighbor_id",
        "step_share",
    )
    return synthetic.select(
        *lineage_columns, *(col(name).cast("double") for name in NUMERIC_FIELDS)
    )


def _fit_feature_space(claims: DataFrame) -> oversampling.FeatureSpace:
    return oversampling.FeatureSpace(
        NUMERIC_FIELDS, scaler=Scaler.fit(claims, NUMERIC_FIELDS)
    )


def _find_minority_neighbors(claims: DataFrame, exact: bool) -> DataFrame:
    minority = claims.filter(
        col("verdict") == splitting.ClassSizes.of(claims, "verdict").minority
    )
    return oversampling.class_neighbors(
        minority, "claim_id", _fit_feature_space(claims), exact=exact
    )
