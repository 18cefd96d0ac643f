"""A job's output folder, where completed stages also serve as restart checkpoints."""

from __future__ import annotations

import json
from collections.abc import Callable
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, isnull, lit, to_json, xxhash64

from claimsift.errors import OutputConflictError
from claimsift.sources.files import Location
from claimsift.sources.scratch import create_scratch_folder


class OutputFolder:
    """A folder of named stages that are built once, published atomically and never overwritten.

    Stages are passed as callables, so a rerun skips those that already exist.
    """

    def __init__(self, spark: SparkSession, path: object):
        self.spark = spark
        self.location = Location(spark, path)

    @classmethod
    def temporary(cls, spark: SparkSession) -> OutputFolder:
        """Create a temporary folder for results that need not outlive the application."""
        return cls(spark, create_scratch_folder(spark))

    def __truediv__(self, name: str) -> OutputFolder:
        return OutputFolder(self.spark, self.location / name)

    def stage(self, name: str, write_fn: Callable[[Location], None]) -> Location:
        """Write the stage with ``write_fn`` unless it exists, and return its location."""
        target = self.location / name
        if not target.exists():
            target.publish(write_fn)
        return target

    def table(self, name: str, build_fn: Callable[[], DataFrame]) -> DataFrame:
        """Write the stage as a Parquet table unless it exists, and read it back."""
        target = self.location / name
        if target.exists():
            return self.read(name)
        df = build_fn()
        target.publish(lambda staging: df.write.parquet(staging.path))
        return self.spark.read.schema(df.schema).parquet(target.path)

    def record(self, name: str, build_fn: Callable[[], Any]) -> Any:
        """Write the stage as a small JSON document unless it exists, and read it back."""
        return self.stage(
            f"{name}.json", lambda staging: staging.write_json(build_fn())
        ).read_json()

    def read(self, name: str) -> DataFrame:
        """Read a previously built table."""
        return self.spark.read.parquet(
            (self.location / name).require(f"the table {name}").path
        )

    def pin(self, **run: Any) -> None:
        """Record the run's inputs and settings, and raise if they differ from those stored."""
        requested = json.loads(json.dumps(run))
        stored = self.record("run", lambda: requested)
        changed = sorted(
            key
            for key in {*requested, *stored}
            if requested.get(key) != stored.get(key)
        )
        if changed:
            raise OutputConflictError(
                f"'{self.location}' holds a run that differs in: {', '.join(changed)}. "
                "Choose a new output folder."
            )


def fingerprint(df: DataFrame) -> str:
    """Return a string of the row count and a row-order-independent checksum, for ``pin``."""
    columns_hash = xxhash64(lit(json.dumps(df.columns)))
    df = df.toDF(*(f"c{i}" for i in range(len(df.columns))))
    # xxhash64 skips nulls and rejects maps, so add null flags and serialize nested values to JSON.
    values = [
        to_json(name) if "<" in data_type else name for name, data_type in df.dtypes
    ]
    row_hash = xxhash64(columns_hash, *values, *map(isnull, df.columns)).cast(
        "decimal(20, 0)"
    )
    return "{} rows, checksum {}".format(*df.agg(count("*"), F.sum(row_hash)).first())
