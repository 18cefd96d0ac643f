"""Session setup for running this library's Python code on executors."""

import gc
import io
import threading
import zipfile
from collections.abc import Iterator
from functools import cache
from importlib import resources
from importlib.resources.abc import Traversable

from pyspark.sql import SparkSession

from claimsift.sources.files import TemporaryFolder
from claimsift.sources.scratch import get_shared_folder

_ARCHIVE_NAME = "claimsift-code.zip"
_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 8 * 2**20

# Prevents two threads from both uploading the archive, as Spark rejects duplicate file names.
_upload_lock = threading.Lock()


def prepare_workers(spark: SparkSession) -> None:
    """Ship the package to the executors once, so that it need not be installed there.

    Also limit the Arrow batch size unless the session already sets it. Batches are held off-heap
    twice: once in the executor and once in its Python worker.
    """
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, str(_BATCH_BYTES))
    with _upload_lock:
        if not any(
            path.endswith(_ARCHIVE_NAME) for path in spark.sparkContext.listFiles
        ):
            target = TemporaryFolder(get_shared_folder(spark)) / _ARCHIVE_NAME
            target.write_bytes(_build_source_archive())
            spark.sparkContext.addPyFile(target.uri())


@cache
def settle_worker() -> None:
    """Exclude existing objects from garbage collection, once per Python worker.

    Call this from tasks that are short and numerous. A worker runs garbage collection after every
    task, and scanning all imported modules takes longer than such a task.
    """
    gc.freeze()


def _build_source_archive() -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for name, source in _iter_source_files(
            resources.files(__package__), __package__
        ):
            archive.writestr(name, source)
    return buffer.getvalue()


def _iter_source_files(folder: Traversable, prefix: str) -> Iterator[tuple[str, bytes]]:
    for entry in folder.iterdir():
        if entry.is_dir():
            yield from _iter_source_files(entry, f"{prefix}/{entry.name}")
        elif entry.name.endswith(".py"):
            yield f"{prefix}/{entry.name}", entry.read_bytes()
