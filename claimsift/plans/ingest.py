"""Ingest delivered CSV files into a typed claims table and a quarantine table."""

from dataclasses import asdict, dataclass, replace
from functools import cache, reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, when

from claimsift.functions.csv_fields import DEFAULT_FORMAT, CsvFormat
from claimsift.operators.validation import (
    LINE_FIELDS,
    Columns,
    discover_columns,
    validate_lines,
)
from claimsift.schema import (
    CLAIM_COLUMNS,
    LINE_SCHEMA,
    SERVICE_TIME_COLUMN,
    ClaimColumn,
)
from claimsift.sources.deliveries import read_deliveries
from claimsift.sources.files import Location
from claimsift.sources.outputs import OutputFolder
from claimsift.sources.scratch import scratch_scope


@dataclass(frozen=True)
class IngestOutput:
    """Ingested data lines, partitioned into ``table=claims`` and ``table=quarantine``.

    Both partitions are written in one pass and committed with one rename, so an interrupted job
    cannot leave them inconsistent. ``table=headers`` holds the header lines. Each folder in
    ``recoveries`` has the same layout and comes from reprocessing the previous quarantine: its
    claims are appended, and its quarantine supersedes the previous one.
    """

    location: Location
    columns: Columns = CLAIM_COLUMNS
    recoveries: tuple[Location, ...] = ()

    def write(self, lines: DataFrame, csv_format: CsvFormat = DEFAULT_FORMAT) -> None:
        is_valid = col("reject_reason").isNull()
        routed_df = validate_lines(lines, self.columns, csv_format).withColumns(
            {
                "line_text": when(~is_valid, col("line_text")),
                "table": when(is_valid, "claims").otherwise("quarantine"),
            }
        )
        headers = lines.filter(col("line_no") == 1).withColumn("table", lit("headers"))
        routed_df = routed_df.unionByName(headers, allowMissingColumns=True)
        routed_df.write.partitionBy("table").parquet(self.location.path)

    def claims(self) -> DataFrame:
        """Return valid rows with ``line_id``, ``file_name``, ``line_no`` and the claim columns."""
        names = [column.name for column in self.columns]
        dfs = (
            self._read("claims", location)
            for location in (self.location, *self.recoveries)
        )
        return reduce(DataFrame.union, dfs).select(
            "line_id", "file_name", "line_no", *names
        )

    def quarantine(self) -> DataFrame:
        """Return the raw rejected lines with their ``reject_reason``."""
        latest_location = (self.location, *self.recoveries)[-1]
        return self._read("quarantine", latest_location).select(
            *LINE_FIELDS, "reject_reason"
        )

    def headers(self) -> DataFrame:
        return self._read("headers", self.location).select(*LINE_FIELDS)

    def _read(self, table: str, location: Location) -> DataFrame:
        columns_ddl = ", ".join(
            f"`{column.name}` {column.data_type}" for column in self.columns
        )
        schema = f"{LINE_SCHEMA}, {columns_ddl}, reject_reason string, `table` string"
        df = location.spark.read.schema(schema).parquet(location.path)
        return df.filter(col("table") == table)


def get_known_columns(csv_format: CsvFormat) -> Columns:
    """Return the claim columns, plus the service time if ``keep_time_of_day`` is set."""
    return (
        (*CLAIM_COLUMNS, SERVICE_TIME_COLUMN)
        if csv_format.keep_time_of_day
        else CLAIM_COLUMNS
    )


@scratch_scope()
def ingest_claims(
    input_path: str,
    output: OutputFolder,
    keep_extra_columns: bool = False,
    csv_format: CsvFormat = DEFAULT_FORMAT,
) -> IngestOutput:
    """Validate the delivery at ``input_path`` and write its lines to ``output``.

    With ``keep_extra_columns``, columns outside the claim schema are kept with inferred types
    and become model features.
    """
    source = Location(output.spark, input_path).require("the delivered claims")
    settings = {"extras": keep_extra_columns, **asdict(csv_format)}
    output.pin(input=source.path, input_bytes=source.n_bytes(), **settings)
    get_lines = cache(lambda: read_deliveries(output.spark, input_path))
    known_columns = get_known_columns(csv_format)
    column_specs = output.record(
        "columns",
        lambda: (
            discover_columns(get_lines(), known_columns, csv_format)
            if keep_extra_columns
            else known_columns
        ),
    )
    columns = [ClaimColumn(*spec) for spec in column_specs]
    output.stage(
        "lines",
        lambda staging: IngestOutput(staging, columns).write(get_lines(), csv_format),
    )
    return get_ingest_output(output)


def get_ingest_output(output: OutputFolder) -> IngestOutput:
    """Return the claims and quarantine written by :func:`ingest_claims`, after all recoveries."""
    root = output.location
    initial_load = (root / "lines").require("the loaded lines")
    columns = [ClaimColumn(*spec) for spec in (root / "columns.json").read_json()]
    n_recoveries = sum(name.isdigit() for name in (root / "recoveries").names())
    return IngestOutput(
        initial_load,
        columns,
        tuple(root / f"recoveries/{n}" for n in range(n_recoveries)),
    )


@scratch_scope()
def recover_quarantine(output: OutputFolder, csv_format: CsvFormat) -> IngestOutput:
    """Revalidate quarantined lines with a more lenient format and load those that now pass.

    Each line is recovered at most once. Rerunning with the latest recovery's format is a no-op.
    """
    ingested = get_ingest_output(output)
    format_spec = [list(csv_format.missing_tokens), list(csv_format.date_formats)]
    if (
        ingested.recoveries
        and (ingested.recoveries[-1] / "_format.json").read_json() == format_spec
    ):
        return ingested

    def reprocess_quarantine(staging: Location) -> None:
        lines = ingested.headers().union(ingested.quarantine().drop("reject_reason"))
        replace(ingested, location=staging).write(lines, csv_format)
        (staging / "_format.json").write_json(format_spec)

    output.stage(f"recoveries/{len(ingested.recoveries)}", reprocess_quarantine)
    return get_ingest_output(output)
