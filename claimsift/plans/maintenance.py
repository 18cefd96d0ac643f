"""Incrementally maintain the claims table, its labels and the daily counts per provider."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from claimsift.functions.rules import DEFAULT_RULES, RuleSettings
from claimsift.operators import labelling, revisions
from claimsift.operators.skew import lookup
from claimsift.schema import LABEL
from claimsift.sources.outputs import OutputFolder
from claimsift.sources.scratch import materialize, scratch_scope
from claimsift.sources.versioned import VersionedTable


class ClaimStore:
    """A versioned table with one current row per claim, plus two derived tables.

    Version N of a derived table depends only on version N of the claims, so refreshes are
    idempotent and can be interrupted, retried or deferred without double counting.
    """

    def __init__(self, folder: OutputFolder, rules: RuleSettings = DEFAULT_RULES):
        self.folder = folder
        self.rules = rules
        self.claims = VersionedTable(folder / "claims", ["claim_id"])
        self.labels = VersionedTable(folder / "labels", ["claim_id"])
        self.provider_days = VersionedTable(
            folder / "provider_days", revisions.PROVIDER_DAY
        )

    def load(self, claims: DataFrame) -> None:
        """Commit ``claims`` as version 0, unless the store is already initialized.

        The store keeps the input columns, which need only cover the derived tables in use.
        """
        self.claims.commit(0, lambda: revisions.initial_claim_rows(claims))

    def merge(self, messages: DataFrame, version: int | None = None) -> int:
        """Upsert each claim's latest message as the given or next version; return that version."""
        version = self.claims.versions()[-1] + 1 if version is None else version
        read_existing = partial(self.claims.rows_for, messages, version - 1)
        self.claims.commit(
            version, lambda: revisions.changed_claim_rows(read_existing(), messages)
        )
        return version

    def refresh_labels(self) -> None:
        """Refresh labels to the latest claims version, writing only new or changed labels."""
        self._follow(self.labels, self._label_changes)

    def refresh_provider_days(self) -> None:
        """Refresh each provider's daily and 30-day counts to the latest claims version."""
        self._follow(self.provider_days, self._provider_day_changes)

    def flipped_labels(self, version: int) -> DataFrame:
        """Return the claims whose label changed in ``version``.

        ``in_feed`` indicates whether that version included a message for the claim.
        """
        flipped_df = self.labels.changes(version).filter(
            col("old_is_fraud").isNotNull()
        )
        return flipped_df.select(
            "claim_id", "old_is_fraud", col(LABEL).alias("new_is_fraud"), "in_feed"
        )

    @scratch_scope()
    def _follow(
        self, table: VersionedTable, compute_changes: Callable[[int], DataFrame]
    ) -> None:
        last_committed_version = max(table.versions(), default=-1)
        for version in self.claims.versions():
            if version > last_committed_version:
                table.commit(version, partial(compute_changes, version))

    def _suspicious_providers(self, version: int) -> DataFrame:
        return self.folder.table(
            f"suspicious_providers/version={version}",
            lambda: labelling.suspicious_providers(
                self.claims.read(version), self.rules
            ),
        )

    def _label_changes(self, version: int) -> DataFrame:
        providers = self._suspicious_providers(version)
        changed_df = self.claims.changes(version)
        if version == 0:
            labelled_df = labelling.label_claims(changed_df, self.rules, providers)
            defaults = {"in_feed": lit(0), "old_is_fraud": lit(None).cast("int")}
            return labelled_df.select("claim_id", LABEL).withColumns(defaults)

        # An unchanged claim's label can only flip if its provider entered or left the suspicious list.
        by_provider = providers.union(self._suspicious_providers(version - 1)).groupBy(
            "provider_id"
        )
        flipped_providers = by_provider.count().filter(col("count") == 1)
        filter_by_provider = partial(
            lookup, table=flipped_providers, keys=["provider_id"], how="left_semi"
        )
        unchanged_df = self.claims.read(version - 1, filter_by_provider).join(
            changed_df, "claim_id", "left_anti"
        )
        affected_df = changed_df.withColumn("in_feed", lit(1)).unionByName(
            unchanged_df.withColumn("in_feed", lit(0))
        )
        labelled_df = labelling.label_claims(affected_df, self.rules, providers)
        new_labels = materialize(labelled_df.select("claim_id", LABEL, "in_feed"))

        existing_df = self.labels.rows_for(new_labels, version - 1)
        old_labels = existing_df.select("claim_id", col(LABEL).alias("old_is_fraud"))
        joined_df = new_labels.join(old_labels, "claim_id", "left")
        return joined_df.filter(~col(LABEL).eqNullSafe(col("old_is_fraud")))

    def _provider_day_changes(self, version: int) -> DataFrame:
        added_df = self.claims.changes(version)
        if version == 0:
            return revisions.initial_provider_days(added_df)
        replaced_df = self.claims.rows_for(added_df, version - 1)
        removed_df = materialize(replaced_df.select(*revisions.PROVIDER_DAY))
        affected_providers = added_df.select("provider_id").union(
            removed_df.select("provider_id")
        )
        existing_df = self.provider_days.rows_for(affected_providers, version - 1)
        return revisions.changed_provider_days(existing_df, added_df, removed_df)
