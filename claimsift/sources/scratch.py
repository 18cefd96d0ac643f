"""Store intermediate results in the shared folder so that they survive executor loss."""

import re
import tempfile
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from claimsift.errors import ClaimsiftError
from claimsift.sources.files import Location, TemporaryFolder

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

# Session setting: the maximum number of rows to collect and inline into a query plan.
INLINE_ROWS_SETTING = "spark.claimsift.maxInlineRows"
DEFAULT_INLINE_ROWS = 10_000

_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_scoped_folders: ContextVar[list[TemporaryFolder]] = ContextVar("scoped_folders")


def get_shared_folder(spark: SparkSession) -> Location:
    """Return the folder shared by all executors, as configured by ``spark.checkpoint.dir``.

    It also becomes the checkpoint directory if none is set. Only a local session may omit the
    setting, in which case it uses a temporary folder that is deleted on application exit.
    """
    sc = spark.sparkContext
    path = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if not path:
        if not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise ClaimsiftError(
                f"Set {SHARED_FOLDER_SETTING} to a folder that every executor can reach."
            )
        path = TemporaryFolder(Location(spark, tempfile.gettempdir())).path
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(path)
    return Location(spark, path)


def create_scratch_folder(spark: SparkSession) -> Location:
    """Create a subfolder of the shared folder, deleted on scratch scope or application exit."""
    folder = TemporaryFolder(get_shared_folder(spark))
    _scoped_folders.get([]).append(folder)
    return folder


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete the scratch folders created in a block or decorated function when it exits.

    Results that outlive the scope must not depend on those folders.
    """
    folders: list[TemporaryFolder] = []
    token = _scoped_folders.set(folders)
    try:
        yield
    finally:
        _scoped_folders.reset(token)
        for folder in folders:
            folder.remove()


@contextmanager
def releasing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Clean up the shuffle files of each query in the block as soon as that query finishes.

    Otherwise a long chain of materialized steps accumulates them until the next garbage collection.
    """
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_SETTING)
    spark.conf.set(_SHUFFLE_CLEANUP_SETTING, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_SETTING, previous_value)


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly write ``df`` to a scratch Parquet table and read it back.

    This truncates the lineage like a checkpoint. It also enables column pruning downstream and
    gives the planner accurate size statistics.
    """
    path = (create_scratch_folder(df.sparkSession) / "rows").path
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def inline_if_small(df: DataFrame) -> DataFrame:
    """Collect a typically small DataFrame, such as a code list, and inline it into the query plan.

    If it exceeds the session's inline row limit, it is returned unchanged.
    """
    limit = int(df.sparkSession.conf.get(INLINE_ROWS_SETTING, str(DEFAULT_INLINE_ROWS)))
    arrow_table = df.limit(limit + 1).toArrow()
    if arrow_table.num_rows > limit:
        return df
    return df.sparkSession.createDataFrame(arrow_table, df.schema)


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame inlined in the query plan, so reading it needs no Python worker."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )
