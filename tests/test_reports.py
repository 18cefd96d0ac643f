"""Test the reports against hand-calculated results on a small synthetic claims dataset."""

from datetime import date, datetime

import pytest

from claimsift.queries import reports
from claimsift.sources.tables import AUDITS, CLAIMS, FEED
from tests.helpers import collect_by_key, claim, make_df, make_message

# P0 is the most expensive of ten procedures. North bills it three times and south once, so the
# cutoff is 2.9 and only north is suspicious.
STORED_CLAIMS = [
    claim("n1", billed_amount=100),
    claim("n2", billed_amount=130, date_of_service=date(2024, 1, 31), paid_amount=None),
    claim("n3", billed_amount=220, date_of_service=date(2024, 2, 1)),
    claim("s0", provider_id="south", billed_amount=150, paid_amount=0),
    *(
        claim(
            f"s{i}", provider_id="south", procedure_code=f"P{i}", billed_amount=10 * i
        )
        for i in range(1, 8)
    ),
    claim(
        "x8",
        provider_id=None,
        procedure_code="P8",
        reason_code="Duplicate claim",
        units=3,
    ),
    claim(
        "s9",
        provider_id="south",
        procedure_code="P9",
        billed_amount=None,
        date_of_service=date(2024, 4, 1),
        units=None,
    ),
]
VERDICTS = {"n1": 0, "n2": None, "n3": 1, "s0": 1, "s1": 1}


@pytest.fixture(scope="module")
def report(spark, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("reports")
    messages = [
        make_message(1, 1, "a", patient_age=41),
        *[make_message(2, 2, "b", patient_age=47)] * 2,
    ]
    tables = {
        CLAIMS: STORED_CLAIMS,
        AUDITS: [
            row | {"verdict": VERDICTS.get(row["claim_id"], 0)} for row in STORED_CLAIMS
        ],
        FEED: [
            *messages,
            make_message(3, 1, "c", patient_age=None)
            | {"received_at": datetime(2026, 2, 1)},
        ],
    }
    for table, rows in tables.items():
        make_df(spark, rows, table.schema).write.parquet(
            f"{data_dir}/{table.name}.parquet"
        )
    return lambda query: query(spark, str(data_dir))


def test_rule_overlap(report):
    assert sorted(report(reports.rule_overlap).collect()) == [
        (0, 0, 0, 0, 8, 1, 280),
        (0, 0, 0, 1, 1, 1, 150),
        (0, 0, 1, 0, 2, 1, 230),
        (0, 1, 1, 0, 1, 1, 220),
        (1, 0, 0, 0, 1, 0, 100),
    ]


def test_provider_risk_summary(report):
    assert sorted(report(reports.provider_risk_summary).collect()) == [
        ("north", 3, 0, 1, 3, 0, 3, 140),
        ("south", 9, 0, 0, 0, 1, 1, 0),
    ]


def test_monthly_fraud_rate(report):
    assert sorted(report(reports.monthly_fraud_rate).collect()) == [
        ("2024-01", 11, 4, 400 / 11, None),
        ("2024-02", 1, 1, 100, 400 / 11),
        ("2024-04", 1, 0, 0, None),
    ]


def test_provider_rule_sensitivity(report):
    # The second most expensive procedure has no provider, so including it changes no counts.
    cutoffs = {90: 2.8, 95: 2.9, 99: 2.98}
    expected = [(5, percentile, 0, None, 0, 0) for percentile in cutoffs]
    expected += [
        (10 * n_codes, percentile, n_codes, pytest.approx(cutoff), 1, 3)
        for n_codes in (1, 2)
        for percentile, cutoff in cutoffs.items()
    ]
    assert sorted(report(reports.provider_rule_sensitivity).collect()) == expected


def test_rule_verdict_agreement(report):
    assert sorted(report(reports.rules_against_verdicts).collect()) == [
        ("any", 2, 2, 1, 1 / 2, 2 / 3),
        ("rule_1", 0, 1, 3, 0, 0),
        ("rule_2", 1, 0, 2, 1, 1 / 3),
        ("rule_3", 1, 1, 2, 1 / 2, 1 / 3),
        ("rule_4", 1, 0, 2, 1, 1 / 3),
    ]


def test_feature_means_by_label(report):
    stats_df = report(reports.feature_means_by_label).filter(
        "feature_name = 'provider_claims_30d'"
    )
    assert sorted(stats_df.drop("feature_name").collect()) == [
        (0, 8, 0, 0, 0, 0, 0),
        (1, 5, 0, 0.4, pytest.approx(0.24**0.5), 0, 1),
    ]


def test_provider_volume_peaks(report):
    assert sorted(report(reports.provider_volume_peaks).collect()) == [
        ("north", 3, 1, date(2024, 1, 31), 1),
        ("south", 2, 0, date(2024, 1, 1), 0),
    ]


def test_billing_outliers(report):
    assert report(reports.billing_outliers).collect() == [
        ("P0", 1, "n3", "north", 220, 150, 70)
    ]


def test_new_claim_shift(report):
    age_df = report(reports.new_claim_shift).filter("column_name = 'patient_age'")
    assert collect_by_key(
        age_df.drop("column_name"), *age_df.drop("column_name").columns
    ) == {
        "2026-01": (2, 0, 4, 3),
        "2026-02": (1, 1, None, None),
    }
