"""Streaming jobs that ingest claims from incoming CSV files and from the message feed."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, max_by, struct

from claimsift.functions.csv_fields import DEFAULT_FORMAT, CsvFormat
from claimsift.operators.revisions import recency
from claimsift.plans.ingest import IngestOutput, get_known_columns
from claimsift.schema import CLAIM_FIELDS
from claimsift.sources.deliveries import add_line_numbers
from claimsift.sources.files import Location
from claimsift.sources.outputs import OutputFolder
from claimsift.sources.versioned import VersionedTable
from claimsift.streaming.job import StreamJob
from claimsift.streaming.repeats import without_repeats

# Lines read from files get IDs per micro-batch, offset by the batch ID times this value.
_LINE_IDS_PER_BATCH = 10**11


class CsvIngest(StreamJob):
    """Appends the lines of complete files to the claims or the quarantine, with counts per file."""

    def __init__(self, output: OutputFolder, csv_format: CsvFormat = DEFAULT_FORMAT):
        super().__init__(output)
        self.csv_format = csv_format
        self.columns = get_known_columns(csv_format)

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        def write_batch(staging: Location) -> None:
            lines = add_line_numbers(batch, batch_id * _LINE_IDS_PER_BATCH)
            IngestOutput(staging, self.columns).write(lines, self.csv_format)

        ingested = IngestOutput(
            self.output.stage(f"lines/batch={batch_id}", write_batch)
        )
        self.append("tallies", batch_id, lambda: _count_lines_by_file(batch, ingested))

    def result(self) -> DataFrame:
        """Return ``n_accepted`` and ``n_rejected`` for each file."""
        return self.appended("tallies")

    def lines(self) -> IngestOutput:
        """Return the claims and quarantined lines of all files ingested so far."""
        return IngestOutput(self.output.location / "lines", self.columns)


def _count_lines_by_file(batch: DataFrame, ingested: IngestOutput) -> DataFrame:
    def with_counts(df: DataFrame, accepted: int, rejected: int) -> DataFrame:
        counts = {"n_accepted": lit(accepted), "n_rejected": lit(rejected)}
        return df.select("file_name").withColumns(counts)

    # Union the batch with zero counts so that files without data lines are still reported.
    lines = with_counts(ingested.claims(), 1, 0).union(
        with_counts(ingested.quarantine(), 0, 1)
    )
    by_file = lines.union(with_counts(batch, 0, 0)).groupBy("file_name")
    return by_file.agg(
        *(F.sum(name).alias(name) for name in ("n_accepted", "n_rejected"))
    )


class CurrentClaims(StreamJob):
    """Upserts each claim's latest version from the feed, along with its version count."""

    keeps_state = True

    def __init__(self, output: OutputFolder):
        super().__init__(output)
        self.table = VersionedTable(output / "current_claims", ["claim_id"])

    def prepare(self, stream: DataFrame) -> DataFrame:
        return without_repeats(stream, "message_id")

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        self.table.commit(batch_id, lambda: self._merge(batch))

    def result(self) -> DataFrame:
        return self.table.read().select(*CLAIM_FIELDS, "message_id", "n_versions")

    def _merge(self, batch: DataFrame) -> DataFrame:
        versions = batch.withColumn("n_versions", lit(1))
        if self.table.versions():
            versions = versions.unionByName(self.table.rows_for(batch))
        merged = versions.groupBy("claim_id").agg(
            max_by(struct(*batch.columns), recency()).alias("latest"),
            F.sum("n_versions").alias("n_versions"),
        )
        return merged.select("latest.*", "n_versions")
