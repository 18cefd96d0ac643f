"""Batch and streaming readers for the Parquet tables in a data folder."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

from claimsift import schema
from claimsift.sources.files import Location

# Limits the micro-batch size, so that a large backlog is processed in restartable increments.
MAX_BYTES_PER_BATCH = 16 * 2**30


def file_stream_reader(
    spark: SparkSession, max_bytes_per_batch: int | None = MAX_BYTES_PER_BATCH
) -> DataStreamReader:
    """Return a stream reader that accepts files of any age.

    By default, Spark skips files that are more than a week older than the newest one.
    """
    reader = spark.readStream.option("maxFileAge", "36500d")
    if max_bytes_per_batch:
        reader = reader.option("maxBytesPerTrigger", max_bytes_per_batch)
    return reader


@dataclass(frozen=True)
class Table:
    """A table stored as ``<name>.parquet``, which may be one file or a folder of files."""

    name: str
    schema: str
    max_bytes_per_batch: int | None = MAX_BYTES_PER_BATCH

    def locate(self, spark: SparkSession, data_dir: str) -> Location:
        location = Location(spark, f"{data_dir}/{self.name}.parquet")
        return location.require(f"the table {self.name}")

    def read(self, spark: SparkSession, data_dir: str) -> DataFrame:
        """Read the table with its declared schema."""
        return spark.read.schema(self.schema).parquet(self.locate(spark, data_dir).path)

    def read_as_stored(self, spark: SparkSession, data_dir: str) -> DataFrame:
        """Read the table with the schema inferred from its files, including undeclared columns."""
        return spark.read.parquet(self.locate(spark, data_dir).path)

    def stream(
        self, spark: SparkSession, data_dir: str, as_stored: bool = False
    ) -> DataFrame:
        """Read the table as a stream that also picks up files added later.

        With ``as_stored``, infer the schema from the existing files, including undeclared columns.
        """
        self.locate(spark, data_dir)
        read_schema = (
            self.read_as_stored(spark, data_dir).schema if as_stored else self.schema
        )
        reader = file_stream_reader(spark, self.max_bytes_per_batch).schema(read_schema)
        # A plain path must be a folder, whereas a glob pattern can also match a single file.
        return reader.parquet(f"{data_dir}/{{{self.name}.parquet}}")


CLAIMS = Table("claims", schema.CLAIM_SCHEMA)
FEED = Table("claim_feed", schema.FEED_SCHEMA)
AUDITS = Table("audited_claims", schema.AUDIT_SCHEMA)
SCORES = Table("screening_scores", schema.SCORE_SCHEMA)

# The lines of one CSV file may span several Parquet files, which must be in the same micro-batch.
CSV_LINES = Table("claim_csv", schema.LINE_SCHEMA, max_bytes_per_batch=None)
