"""Nearest-neighbor search checked against brute force, and the SMOTE oversampling built on it."""

import math

import numpy as np
import pytest
from claimsift.queries import preparation
from claimsift.queries.inputs import load_complete_audits
from claimsift.schema import NUMERIC_FIELDS
from claimsift.sources.tables import AUDITS
from tests.helpers import assert_same_rows, pairwise_distances, make_df


def generate_edge_case_points(n, n_levels):
    """Generate points with heavy tails, many ties, a constant axis, an outlier and 1/3 duplicates."""
    rng = np.random.default_rng(n)
    axes = [
        rng.lognormal(0, 2, n),
        rng.integers(0, 4, n),
        rng.normal(size=n),
        np.full(n, 0.1),
    ]
    points = np.column_stack([*axes, *(rng.integers(0, 6, n) for _ in range(n_levels))])
    points[: n // 3] = points[0]
    points[n // 3 : n // 2, [0, 2]] = 1
    points[-1, 0] = 1e7
    return points


def make_points_df(spark, points):
    return make_df(
        spark, enumerate(points.tolist()), "id int, coordinates array<double>"
    )


@pytest.fixture(scope="module")
def audited(spark, medium_data):
    """Return the non-fraud count, the fraud claims indexed by ID, and their pairwise distances."""
    claims_pdf = (
        load_complete_audits(spark, medium_data).toPandas().set_index("claim_id")
    )
    features_pdf = claims_pdf[list(NUMERIC_FIELDS)]
    fraud_pdf = features_pdf[claims_pdf.verdict == 1]
    distances = pairwise_distances((fraud_pdf / features_pdf.std(ddof=0)).to_numpy())
    np.fill_diagonal(distances, np.inf)
    return len(claims_pdf) - len(fraud_pdf), fraud_pdf, distances


@pytest.mark.parametrize(
    "query, least_share",
    [
        (preparation.minority_neighbors, 1.0),
        (preparation.approx_minority_neighbors, 0.95),
    ],
)
def test_minority_neighbors_meet_recall_target(
    spark, medium_data, audited, query, least_share
):
    _, fraud_pdf, distances = audited
    pairs_pdf = query(spark, medium_data).toPandas()
    claim_idx, neighbor_idx = (
        fraud_pdf.index.get_indexer(ids)
        for ids in (pairs_pdf.claim_id, pairs_pdf.neighbor_id)
    )
    assert (
        len(set(zip(claim_idx, neighbor_idx))) == len(pairs_pdf) == 5 * len(fraud_pdf)
    )
    assert pairs_pdf.distance.to_numpy() == pytest.approx(
        distances[claim_idx, neighbor_idx]
    )
    assert (
        np.mean(pairs_pdf.distance <= np.sort(distances)[claim_idx, 4] + 1e-9)
        >= least_share
    )


def test_smote_interpolates_between_nearest_neighbors(
    spark, medium_data, audited, tmp_path
):
    n_non_fraud, fraud_pdf, distances = audited
    smote_df = preparation.smote(spark, medium_data)
    smote_pdf = smote_df.toPandas()
    assert sorted(smote_pdf.synthetic_no) == list(
        range(1, math.floor(0.7 * n_non_fraud - len(fraud_pdf)) + 1)
    )

    base_idx, neighbor_idx = (
        fraud_pdf.index.get_indexer(ids)
        for ids in (smote_pdf.base_id, smote_pdf.neighbor_id)
    )
    assert np.all(
        distances[base_idx, neighbor_idx] <= np.sort(distances)[base_idx, 4] + 1e-9
    )
    start = fraud_pdf.to_numpy()[base_idx]
    end = fraud_pdf.to_numpy()[neighbor_idx]
    interpolated = start + smote_pdf.step_share.to_numpy()[:, None] * (end - start)
    assert smote_pdf[list(NUMERIC_FIELDS)].to_numpy() == pytest.approx(interpolated)

    assert len(set(base_idx)) > 0.98 * len(fraud_pdf)
    bin_fractions = np.histogram(smote_pdf.step_share, 4, (0, 1))[0] / len(smote_pdf)
    assert bin_fractions == pytest.approx(0.25, abs=0.03)

    repartitioned_df = AUDITS.read(spark, medium_data).repartition(7)
    repartitioned_df.write.parquet(f"{tmp_path}/{AUDITS.name}.parquet")
    assert_same_rows(preparation.smote(spark, str(tmp_path)), smote_df)
