"""Upserting corrections into the claim store and incrementally refreshing derived tables."""

from datetime import date

import pytest
from pyspark.sql.functions import col
from claimsift.operators.labelling import label_claims
from claimsift.plans.maintenance import ClaimStore
from claimsift.queries import updates_sql
from claimsift.sources.tables import CLAIMS, FEED
from tests.helpers import (
    assert_same_rows,
    collect_by_key,
    claim,
    make_claims_df,
    make_feed_df,
    make_message,
    run_sql,
    stop,
)


def test_reassigned_claim_is_removed_from_old_daily_and_rolling_counts(spark, output):
    dates = {"a": date(2024, 1, 1), "b": date(2024, 1, 20)}
    store = ClaimStore(output)
    store.load(
        make_claims_df(
            spark,
            [claim(claim_id, date_of_service=day) for claim_id, day in dates.items()],
        )
    )
    store.merge(make_feed_df(spark, [make_message(1, 1, "a", provider_id="south")]))
    store.refresh_provider_days()
    assert sorted(map(tuple, store.provider_days.read().collect())) == [
        ("north", dates["b"], 1, 0),
        ("south", dates["a"], 1, 0),
    ]


def test_unchanged_claims_are_relabelled_when_provider_crosses_cutoff(spark, output):
    high_cost = {"procedure_code": "dear", "billed_amount": 150}
    rows = [
        claim(f"p{i}", provider_id="other", procedure_code=f"P{i}") for i in range(9)
    ]
    rows += [
        claim("n1", **high_cost),
        claim("n2", **high_cost),
        claim("s1", provider_id="south", **high_cost),
    ]
    store = ClaimStore(output)
    store.load(make_claims_df(spark, rows))
    south_fields = {"provider_id": "south", **high_cost}
    messages = [
        make_message(1, 1, "n2", **south_fields),
        make_message(2, 1, "x", **south_fields),
    ]
    version = store.merge(make_feed_df(spark, messages))
    store.refresh_labels()
    assert collect_by_key(
        store.flipped_labels(version), "claim_id", "new_is_fraud", "in_feed"
    ) == {
        "n1": (0, 0),
        "s1": (1, 0),
    }
    assert collect_by_key(store.labels.read(), "claim_id", "is_fraud")["x"] == 1


def test_out_of_order_incremental_merges_match_full_rebuild(
    spark, awkward_data, output
):
    feed_df = FEED.read(spark, awkward_data)
    ClaimStore(output).load(CLAIMS.read(spark, awkward_data))
    for batch_id in (2, 0, 1):
        store = ClaimStore(output)
        store.merge(feed_df.filter(col("message_id") % 3 == batch_id))
        if batch_id != 0:
            store.refresh_provider_days()
            store.refresh_labels()

    claims_df = store.claims.read()
    assert_same_rows(
        claims_df.drop("received_at"), run_sql(updates_sql.UPSERT_CLAIMS, awkward_data)
    )
    expected_history = run_sql(updates_sql.REFRESH_PROVIDER_HISTORY, awkward_data)
    assert_same_rows(store.provider_days.read(), expected_history)
    label_cols = ("claim_id", "is_fraud")
    assert_same_rows(
        store.labels.read().select(*label_cols),
        label_claims(claims_df).select(*label_cols),
    )
