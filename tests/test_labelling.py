"""Boundary cases for the four fraud labelling rules."""

import pytest

from claimsift.functions.rules import RuleSettings
from claimsift.operators import labelling
from tests.helpers import collect_by_key, claim, make_claims_df, make_df

# billed, allowed, paid, reason code, and the expected flags for rules 1, 2 and 4.
BOUNDARY_CASES = [
    (100, 80, 80, "Duplicate claim", (1, 0, 0)),
    (100, 80, 80, "Incorrect billing code", (0, 0, 0)),
    (100, 80, 80, "duplicate claim", (0, 0, 0)),
    (200, 100, 90, "Other", (0, 0, 0)),
    (201, 100, 90, "Other", (0, 1, 0)),
    (50, 40, 0, "Other", (0, 0, 0)),
    (51, 40, 0, None, (0, 0, 1)),
    (300, 200, 0, "Patient eligibility", (0, 0, 0)),
    (300, 200, 0, "Pre-existing cond", (0, 0, 1)),
    (300, 200, 0, "Authorization not", (0, 0, 0)),
    (10, 0, 0, "Incorrect billing", (1, 1, 0)),
    (-10, -10, -10, None, (0, 1, 0)),
    (None, 80, 0, "Other", (0, 0, 0)),
    (300, None, None, "", (0, 0, 0)),
]


def test_row_level_rules_at_boundary_values(spark):
    rows = [
        claim(str(i), billed_amount=billed, allowed_amount=allowed, paid_amount=paid)
        | {"reason_code": reason}
        for i, (billed, allowed, paid, reason, _) in enumerate(BOUNDARY_CASES)
    ]
    labelled_df = labelling.label_claims(make_claims_df(spark, rows))
    assert collect_by_key(
        labelled_df, "claim_id", "rule_1", "rule_2", "rule_4", "is_fraud"
    ) == {str(i): (*case[-1], max(case[-1])) for i, case in enumerate(BOUNDARY_CASES)}


def make_priced_claims(n_codes):
    return [
        claim(f"c{n}", procedure_code=f"P{n:02}", billed_amount=n)
        for n in range(n_codes)
    ]


@pytest.mark.parametrize(
    "rows, chosen",
    [
        (make_priced_claims(9), []),
        (make_priced_claims(19), ["P18"]),
        (make_priced_claims(20), ["P19", "P18"]),
        (
            make_priced_claims(9) + [claim("x", procedure_code=None, billed_amount=99)],
            ["P08"],
        ),
        (
            make_priced_claims(9)
            + [claim("x", procedure_code="A", billed_amount=None)],
            ["P08"],
        ),
        (
            make_priced_claims(9) + [claim("x", procedure_code="A", billed_amount=8)],
            ["A"],
        ),
    ],
    ids=["too few", "rounded down", "two", "null counts", "no mean", "tie"],
)
def test_high_cost_procedures_returns_top_decile(spark, rows, chosen):
    high_cost_df = labelling.high_cost_procedures(make_claims_df(spark, rows))
    assert collect_by_key(high_cost_df, "cost_rank", "procedure_code") == dict(
        enumerate(chosen, start=1)
    )


@pytest.mark.parametrize(
    "counts, cutoff, flagged",
    [
        ([1, 1, 2, 3, 10], 8.6, [10]),
        ([1, 5, 5], 5, []),
        ([4], 4, []),
        (range(1, 22), 20, [21]),
    ],
)
def test_flags_providers_strictly_above_interpolated_cutoff(
    spark, counts, cutoff, flagged
):
    counts_df = make_df(spark, enumerate(counts), "provider_id int, n_high_cost bigint")
    rows = labelling.flag_suspicious_providers(counts_df).collect()
    assert rows[0].cutoff == pytest.approx(cutoff)
    assert [row.n_high_cost for row in rows if row.is_suspicious] == flagged


def test_all_claims_of_a_suspicious_provider_are_flagged(spark, either_scale):
    high_cost = {"procedure_code": "dear", "billed_amount": 150}
    providers = ["busy"] * 5 + ["calm"] + [None] * 9
    rows = [
        claim(f"d{i}", provider_id=provider, **high_cost)
        for i, provider in enumerate(providers)
    ]
    rows.append(claim("cheap", provider_id="busy"))
    labelled_df = labelling.label_claims(
        make_claims_df(spark, rows), RuleSettings(high_cost_share=0.5)
    )
    assert collect_by_key(labelled_df, "claim_id", "rule_3") == {
        row["claim_id"]: int(row["provider_id"] == "busy") for row in rows
    }


def test_class_distribution_includes_both_classes_for_empty_input(spark):
    distribution_df = labelling.class_distribution(
        labelling.label_claims(make_claims_df(spark, []))
    )
    assert collect_by_key(distribution_df, "is_fraud", "n_rows", "pct") == {
        0: (0, None),
        1: (0, None),
    }
