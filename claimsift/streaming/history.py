"""Streaming jobs that update the history features, no matter how late a claim arrives."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, struct

from claimsift.operators import revisions
from claimsift.operators.features import BILLED_DEVIATION, billed_deviation
from claimsift.operators.history import (
    PAIR_COUNT,
    PATIENT_GAP,
    USUAL_BILL,
    add_group_features,
)
from claimsift.operators.skew import lookup
from claimsift.schema import SERVICE_DATE
from claimsift.sources.outputs import OutputFolder
from claimsift.sources.scratch import materialize
from claimsift.sources.versioned import VersionedTable
from claimsift.streaming.job import StreamJob
from claimsift.streaming.repeats import without_repeats


class ProviderVolumes(StreamJob):
    """Maintains each provider's daily and 30-day counts. A late claim updates subsequent days."""

    def __init__(self, output: OutputFolder):
        super().__init__(output)
        self.table = VersionedTable(output / "provider_days", revisions.PROVIDER_DAY)

    def prepare(self, stream: DataFrame) -> DataFrame:
        return stream.select(*revisions.PROVIDER_DAY)

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        self.table.commit(batch_id, lambda: self._changes(batch))

    def result(self) -> DataFrame:
        return self.table.read()

    def _changes(self, batch: DataFrame) -> DataFrame:
        if not self.table.versions():
            return revisions.initial_provider_days(batch)
        return revisions.changed_provider_days(self.table.rows_for(batch), batch)


class PatientHistory(StreamJob):
    """Maintains each claim's patient features. A late claim updates the patient's later claims."""

    _FEATURES = (PATIENT_GAP, PAIR_COUNT)

    def __init__(self, output: OutputFolder):
        super().__init__(output)
        self.table = VersionedTable(
            output / "patient_history", ["claim_id"], "patient_id"
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        return stream.select("claim_id", *PAIR_COUNT.keys, SERVICE_DATE)

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        self.table.commit(batch_id, lambda: self._changes(batch))

    def result(self) -> DataFrame:
        return self.table.read().select("claim_id", PATIENT_GAP.name, PAIR_COUNT.name)

    def _changes(self, batch: DataFrame) -> DataFrame:
        incoming = materialize(revisions.each_claim_once(batch))
        if not self.table.versions():
            return add_group_features(incoming, self._FEATURES)

        # A duplicate has the same patient as its original, so these rows suffice to detect it.
        # One with a null patient goes undetected, but only upserts an identical row.
        existing = materialize(self.table.rows_for(batch))
        features = struct(PATIENT_GAP.name, PAIR_COUNT.name)
        combined = existing.select(
            *batch.columns, features.alias("before")
        ).unionByName(
            incoming.join(existing, "claim_id", "left_anti"), allowMissingColumns=True
        )
        recomputed = add_group_features(combined, self._FEATURES)
        return recomputed.filter(~features.eqNullSafe(col("before"))).drop("before")


class BilledDeviations(StreamJob):
    """Appends each message's deviation from the provider's mean billed amount for the procedure.

    The means are computed from the stored claims once, on the first run.
    """

    keeps_state = True

    def __init__(self, output: OutputFolder, claims: DataFrame):
        super().__init__(output)
        self.means = output.table("usual_bills", lambda: USUAL_BILL.summary(claims))

    def prepare(self, stream: DataFrame) -> DataFrame:
        bills = stream.select(
            "message_id", "claim_id", *USUAL_BILL.keys, USUAL_BILL.value
        )
        return without_repeats(bills, "message_id")

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        deviations = lookup(batch, self.means, USUAL_BILL.keys).select(
            "message_id",
            "claim_id",
            USUAL_BILL.name,
            billed_deviation().alias(BILLED_DEVIATION),
        )
        self.append("deviations", batch_id, lambda: deviations)

    def result(self) -> DataFrame:
        return self.appended("deviations")
