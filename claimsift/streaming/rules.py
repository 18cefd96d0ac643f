"""Streaming jobs that apply the labelling rules to the message feed."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from claimsift.functions.rules import DEFAULT_RULES, RULE_FIELDS, RuleSettings
from claimsift.operators import labelling
from claimsift.schema import LABEL, RULE_FLAGS
from claimsift.sources.outputs import OutputFolder
from claimsift.sources.versioned import VersionedTable
from claimsift.streaming.job import StreamJob
from claimsift.streaming.repeats import without_repeats


class RuleAlerts(StreamJob):
    """Appends one alert for each message that violates a rule. Corrections do not retract alerts.

    The suspicious providers are computed from the stored claims once, on the first run.
    """

    keeps_state = True

    def __init__(
        self,
        output: OutputFolder,
        claims: DataFrame,
        rules: RuleSettings = DEFAULT_RULES,
    ):
        super().__init__(output)
        self.rules = rules
        self.providers = output.table(
            "suspicious_providers",
            lambda: labelling.suspicious_providers(claims, rules),
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        return without_repeats(
            stream.select("message_id", "claim_id", *RULE_FIELDS), "message_id"
        )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        labelled = labelling.label_claims(batch, self.rules, self.providers)
        alerts = labelled.filter(col(LABEL) == 1).select(
            "message_id", "claim_id", *RULE_FLAGS
        )
        self.append("alerts", batch_id, lambda: alerts)

    def result(self) -> DataFrame:
        return self.appended("alerts")


class SuspiciousProviders(StreamJob):
    """Counts each provider's distinct high-cost claims in the feed and flags outliers.

    The high-cost procedures are computed from the stored claims once, on the first run.
    """

    keeps_state = True

    def __init__(
        self,
        output: OutputFolder,
        claims: DataFrame,
        rules: RuleSettings = DEFAULT_RULES,
    ):
        super().__init__(output)
        self.rules = rules
        self.table = VersionedTable(output / "providers", ["provider_id"])
        self.procedures = output.table(
            "high_cost_procedures",
            lambda: labelling.high_cost_procedures(claims, rules),
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        high_cost_claims = stream.join(self.procedures, "procedure_code", "left_semi")
        dedup_keys = ("provider_id", "claim_id")
        return without_repeats(
            high_cost_claims.select(*dedup_keys).dropna(), *dedup_keys
        )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        self.table.commit(batch_id, lambda: self._changes(batch))

    def result(self) -> DataFrame:
        return self.table.read()

    def _changes(self, batch: DataFrame) -> DataFrame:
        """Return the providers that have new claims or whose flag changed with the threshold."""
        # The sentinel -1 never equals a flag, so providers with new claims are always written.
        counts = batch.select(
            "provider_id", lit(1).alias("n_high_cost"), lit(-1).alias("standing_mark")
        )
        if self.table.versions():
            counts = counts.union(self.table.read())
        totals = counts.groupBy("provider_id").agg(
            F.sum("n_high_cost").alias("n_high_cost"),
            F.min("standing_mark").alias("standing_mark"),
        )
        flagged = labelling.flag_suspicious_providers(totals, self.rules)
        changed = flagged.filter(col("is_suspicious") != col("standing_mark"))
        return changed.select("provider_id", "n_high_cost", "is_suspicious")
