"""Base class for streaming jobs, with checkpointing and exactly-once micro-batch writes."""

from abc import ABC, abstractmethod
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from claimsift.sources.outputs import OutputFolder
from claimsift.sources.scratch import materialize, scratch_scope

# Late data is never dropped, so no watermark evicts state. RocksDB keeps that state on disk.
_STATE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


class StreamJob(ABC):
    """A streaming job that incrementally updates the tables in one output folder.

    On restart, Spark replays the unfinished micro-batch with the same batch ID. Writes are
    idempotent: each is published atomically under that ID and skipped if it already exists, so
    a job restarted on the same folder neither loses nor duplicates rows.
    """

    # Whether ``prepare`` uses a stateful streaming operator.
    keeps_state: ClassVar[bool] = False

    def __init__(self, output: OutputFolder):
        self.output = output

    def prepare(self, stream: DataFrame) -> DataFrame:
        """Apply the job's streaming transformations, including any stateful operators."""
        return stream

    @abstractmethod
    def apply(self, batch: DataFrame, batch_id: int) -> None:
        """Write the changes from one micro-batch of the prepared stream."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the current contents of the job's main table."""

    def start(self, stream: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Start the query, triggering every ``interval``, or with ``availableNow`` if omitted."""
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        writer = (
            self.prepare(stream)
            .writeStream.foreachBatch(self._run_batch)
            .trigger(**trigger)
        )
        with _session_defaults(stream.sparkSession, _STATE_DEFAULTS):
            return writer.start(
                checkpointLocation=(self.output.location / "checkpoint").path
            )

    def catch_up(self, stream: DataFrame) -> DataFrame:
        """Process all available data and return the result."""
        self.start(stream).awaitTermination()
        return self.result()

    def append(
        self, table: str, batch_id: int, build_fn: Callable[[], DataFrame]
    ) -> None:
        """Write a micro-batch's rows to an append-only table."""
        self.output.table(f"{table}/batch={batch_id}", build_fn)

    def appended(self, table: str) -> DataFrame:
        return self.output.read(table).drop("batch")

    def _run_batch(self, batch: DataFrame, batch_id: int) -> None:
        with scratch_scope():
            # Spark commits state as the batch is read, so a stateful batch must be consumed fully
            # and exactly once, even if all of its writes are skipped.
            self.apply(materialize(batch) if self.keeps_state else batch, batch_id)


@contextmanager
def _session_defaults(
    spark: SparkSession, defaults: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply defaults for unset session settings. A query copies them on start."""
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, defaults[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
