"""Feature engineering, scaling and encoding, checked against hand-computed values."""

import math
from datetime import date
from statistics import fmean

import pytest
from pyspark.sql.functions import col, lit

from claimsift.errors import InvalidDataError
from claimsift.operators import encoding
from claimsift.operators.encoding import FeatureEncoder, Scaler, infer_column_roles
from claimsift.operators.features import BILLED_DEVIATION, engineer_features
from claimsift.operators.history import (
    PAIR_COUNT,
    PATIENT_GAP,
    PROVIDER_COUNT,
    add_history_counts,
)
from claimsift.operators.validation import parse_service_times
from claimsift.sources.tables import CLAIMS, FEED
from tests.helpers import (
    assert_same_rows,
    collect_by_key,
    claim,
    make_claims_df,
    make_df,
    session_settings,
)

# provider, patient, service date, and the expected pair count, provider count and gap in days.
HISTORY = {
    "h01": ("north", "A", date(2023, 1, 1), (0, 0, 0)),
    "h02": ("north", "A", date(2023, 1, 31), (1, 1, 30)),
    "h03": ("north", "A", date(2023, 1, 31), (1, 1, 0)),
    "h04": ("north", "B", date(2023, 1, 31), (0, 1, 0)),
    "h05": ("north", "B", date(2023, 2, 1), (1, 3, 1)),
    "h06": ("south", "A", date(2023, 3, 1), (0, 0, 29)),
    "h07": ("north", "A", date(2024, 1, 1), (3, 0, 306)),
    "h08": ("north", "A", date(2024, 1, 2), (3, 1, 1)),
    "h09": (None, None, date(2024, 1, 2), (0, 0, 0)),
    "h10": (None, None, date(2024, 1, 3), (0, 0, 0)),
}


@pytest.fixture
def history(spark):
    rows = [
        claim(claim_id, provider_id=provider, patient_id=patient, date_of_service=day)
        for claim_id, (provider, patient, day, _) in HISTORY.items()
    ]
    return make_claims_df(spark, rows)


def test_history_features_at_window_boundaries(history, either_scale):
    feature_cols = (PAIR_COUNT.name, PROVIDER_COUNT.name, PATIENT_GAP.name)
    assert collect_by_key(engineer_features(history), "claim_id", *feature_cols) == {
        claim_id: case[-1] for claim_id, case in HISTORY.items()
    }


def test_history_features_use_second_precision_timestamps(spark, either_scale):
    expected = {
        "2023-01-01 10:00:00": (0, 0, 0),
        "2023-01-01 10:00:01": (1, 1, 0),
        "2023-01-31 10:00:00": (2, 2, 29),
        "2023-01-31 10:00:01": (3, 2, 0),
        "2023-02-01": (4, 2, 0),
        "2024-01-01 10:00:01": (4, 0, 334),
    }
    raw_df = make_claims_df(spark, map(claim, expected))
    raw_df = raw_df.withColumn("date_of_service", col("claim_id"))
    features_df = engineer_features(
        parse_service_times(raw_df, ["yyyy-MM-dd HH:mm:ss"])
    )
    feature_cols = PAIR_COUNT.name, PROVIDER_COUNT.name, PATIENT_GAP.name
    assert collect_by_key(features_df, "claim_id", *feature_cols) == expected
    with pytest.raises(InvalidDataError, match="fits no format"):
        parse_service_times(raw_df, [])


def test_service_times_are_validated_in_single_pass(spark):
    ids_df = spark.range(0, 9, numPartitions=9).selectExpr("string(9 - id) AS claim_id")
    with pytest.raises(InvalidDataError, match="Claim 1: the service date 'soon'"):
        parse_service_times(ids_df.withColumn("date_of_service", lit("soon")), [])


def compute_expected_features(target, claims):
    """Compute the target claim's history features from the current claims in plain Python."""

    def match_on(*keys):
        return [
            c
            for c in claims
            if all(target[k] is not None and c[k] == target[k] for k in keys)
        ]

    def days_since(other):
        return (target.date_of_service - other.date_of_service).days

    prior_claims = [
        c
        for c in match_on("patient_id")
        if (-days_since(c), c.claim_id) < (0, target.claim_id)
    ]
    amounts = [c.billed_amount for c in match_on("provider_id", "procedure_code")]
    amounts = [amount for amount in amounts if amount is not None]
    return (
        sum(
            1 <= days_since(other) <= 365
            for other in match_on("patient_id", "provider_id")
        ),
        sum(1 <= days_since(other) <= 30 for other in match_on("provider_id")),
        min(map(days_since, prior_claims), default=0),
        (
            target.billed_amount - fmean(amounts)
            if amounts and target.billed_amount is not None
            else None
        ),
    )


def test_history_counts_exclude_other_incoming_claims(spark, history):
    dates = {"early": date(2023, 2, 10), "later": date(2023, 3, 3)}
    incoming_df = make_claims_df(
        spark, [claim(claim_id, date_of_service=day) for claim_id, day in dates.items()]
    )
    enriched_df = add_history_counts(incoming_df, history)
    assert collect_by_key(
        enriched_df, "claim_id", PAIR_COUNT.name, PROVIDER_COUNT.name
    ) == {
        "early": (3, 4),
        "later": (3, 1),
    }


def test_subset_features_match_full_table_features(spark, awkward_data, either_scale):
    claims_df = CLAIMS.read(spark, awkward_data)
    in_subset = col("claim_id").endswith("7")
    assert_same_rows(
        engineer_features(
            claims_df.filter(in_subset), others=claims_df.filter(~in_subset)
        ),
        engineer_features(claims_df).filter(in_subset),
    )


def test_amount_features_with_zeros_and_nulls(spark):
    rows = [
        claim(
            "denied",
            billed_amount=100,
            allowed_amount=0,
            paid_amount=0,
            outcome="Denied",
        ),
        claim(
            "cover",
            billed_amount=200,
            paid_amount=-1e-6,
            reason_code="Pre-existing cond",
        ),
        claim("no bill", billed_amount=None, allowed_amount=None),
    ]
    feature_cols = (
        "billed_amt_if_zero_paid_denial",
        "billed_amt_if_patient_elig_preexist",
        "billed_to_allowed_ratio",
        "allowed_to_paid_ratio",
        BILLED_DEVIATION,
    )
    assert collect_by_key(
        engineer_features(make_claims_df(spark, rows)), "claim_id", *feature_cols
    ) == {
        "denied": pytest.approx((100, 0, 1e8, 0, -50)),
        "cover": pytest.approx((0, 200, 2.5, None, 50)),
        "no bill": (None,) * 5,
    }


def test_scaler_uses_population_stddev_and_handles_constant_columns(spark):
    rows = [
        (1, 1, 0.1, None),
        (2, 2, 0.1, None),
        (3, 3, 0.1, None),
        (4, None, math.nan, None),
    ]
    df = make_df(spark, rows, "id int, x int, constant double, empty double")
    scaled_df = Scaler.fit(df, ["x", "constant", "empty"]).transform(df)
    assert collect_by_key(scaled_df, "id", "x", "constant", "empty") == {
        1: (pytest.approx(-1.224745), 0, None),
        2: (0, 0, None),
        3: (pytest.approx(1.224745), 0, None),
        4: (None, None, None),
    }


def test_column_roles_include_unknown_columns_and_exclude_label_leakage(spark):
    extra_cols = {
        "is_fraud": lit(1),
        "rule_2": lit(1),
        "stay": lit(2),
        "region": lit("x"),
    }
    roles = infer_column_roles(make_claims_df(spark, []).withColumns(extra_cols))
    text_cols = [name for name, role in roles.items() if role == "text"]
    assert text_cols == ["procedure_code", "plan_type", "diagnosis_code", "region"]
    assert roles["is_fraud"] == "label"
    assert (roles["stay"], roles["rule_2"], roles["outcome"]) == (
        "numeric",
        "excluded",
        "excluded",
    )


def test_reloaded_encoder_sets_no_indicator_for_first_null_or_unseen_levels(
    spark, output
):
    schema = "claim_id string, g string, x double"
    fitted = FeatureEncoder.fit(
        make_df(spark, [("1", "b", 1), ("2", "a", 1), ("3", "c", 1)], schema)
    )
    encoder = FeatureEncoder.load(output.stage("encoder", fitted.save))
    assert encoder.layout().feature_names == ["x", "g_b", "g_c"]
    assert collect_by_key(
        encoder.feature_names(), "feature_index", "feature_name"
    ) == dict(enumerate(["x", "g_b", "g_c"]))

    new_df = make_df(
        spark, [(str(value), value, 3) for value in ("a", "c", "new", None)], schema
    )
    assert collect_by_key(
        encoder.transform(new_df), "claim_id", "indicators", "g_level", "n_unseen", "x"
    ) == {
        "a": ("", 0, 0, 2),
        "c": ("g_c", 2, 0, 2),
        "new": ("", 0, 1, 2),
        "None": ("", 0, 0, 2),
    }


def test_encoder_rejects_high_cardinality_column(spark):
    indicator_limit = session_settings(spark, {encoding.MAX_INDICATORS_CONFIG_KEY: "5"})
    encoder = FeatureEncoder.fit(
        spark.range(9).select(col("id").cast("string").alias("invoice"))
    )
    with indicator_limit, pytest.raises(InvalidDataError, match="invoice"):
        encoder.layout()
