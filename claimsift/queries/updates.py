"""Upsert the feed into the stored claims and refresh the derived tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from claimsift.functions.rules import RULE_FIELDS
from claimsift.operators.revisions import PROVIDER_DAY
from claimsift.plans.maintenance import ClaimStore
from claimsift.schema import CLAIM_FIELDS
from claimsift.sources.outputs import OutputFolder
from claimsift.sources.tables import CLAIMS, FEED


def upsert_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the feed and return each claim's current row, marked kept, updated or inserted."""
    store = _build_claim_store(spark, data_dir, CLAIM_FIELDS)
    store.merge(FEED.read(spark, data_dir))
    return store.claims.read().select(*CLAIM_FIELDS, "message_id", "change_kind")


def relabel_after_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the feed, refresh the stored labels and return claims whose label changed."""
    store = _build_claim_store(spark, data_dir, ["claim_id", *RULE_FIELDS])
    store.refresh_labels()
    version = store.merge(FEED.read(spark, data_dir))
    store.refresh_labels()
    return store.flipped_labels(version)


def refresh_provider_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the feed and return the refreshed daily and 30-day claim counts per provider."""
    store = _build_claim_store(spark, data_dir, ["claim_id", *PROVIDER_DAY])
    store.refresh_provider_days()
    store.merge(FEED.read(spark, data_dir))
    store.refresh_provider_days()
    return store.provider_days.read()


def _build_claim_store(
    spark: SparkSession, data_dir: str, fields: Sequence[str]
) -> ClaimStore:
    store = ClaimStore(OutputFolder.temporary(spark))
    store.load(CLAIMS.read(spark, data_dir).select(*fields))
    return store
