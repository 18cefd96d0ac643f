"""Read delivered CSV files as numbered records: line_id, file_name, line_no and line_text.

A delivery is either a directory tree of CSV files or, if its path ends in ``.parquet``, a table
that already has these columns. Every file is read regardless of its extension, and is identified
by its path relative to the delivery folder.
"""

import re
from collections.abc import Iterator
from contextlib import contextmanager

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    lit,
    monotonically_increasing_id,
    regexp_extract,
    replace,
    url_decode,
)

from claimsift.errors import InvalidDataError, MissingInputError
from claimsift.operators.ordering import running_totals
from claimsift.operators.skew import lookup
from claimsift.schema import LINE_SCHEMA
from claimsift.sources.files import Location
from claimsift.sources.records import merge_multiline_records
from claimsift.sources.scratch import inline_if_small, materialize
from claimsift.sources.tables import file_stream_reader

_BLOCK_KEYS = ["file_name", "block_start"]


def read_deliveries(spark: SparkSession, path: str) -> DataFrame:
    """Read all lines of the delivery at ``path``, including headers and empty lines."""
    location = Location(spark, path).require("the delivered claims")
    if location.path.endswith(".parquet"):
        return spark.read.schema(LINE_SCHEMA).parquet(location.path)
    text_df = spark.read.text(location.path, recursiveFileLookup=True)
    if len(text_df.inputFiles()) < location.n_files():
        _check_no_hidden_files(location)
    with _translate_read_errors():
        if text_df.isEmpty():
            raise MissingInputError(
                f"Cannot find the delivered claims: no CSV lines in '{path}'."
            )
        return add_line_numbers(_with_file_metadata(text_df, location))


def _check_no_hidden_files(folder: Location) -> None:
    """Reject hidden files, which Spark silently skips. Empty markers like ``_SUCCESS`` are fine."""
    hidden = [
        path for path, size in folder.files() if size and re.search(r"(^|/)[._]", path)
    ]
    if hidden:
        raise InvalidDataError(
            f"Cannot read {hidden} in '{folder}', as names that start with '.' or '_' are hidden. "
            "Rename these files, or take them out of the folder."
        )


@contextmanager
def _translate_read_errors() -> Iterator[None]:
    try:
        yield
    except Py4JJavaError as error:
        match = re.search(r"FAILED_READ_FILE.*?reading file (\S+)\.", str(error))
        if not match:
            raise
        raise InvalidDataError(f"Cannot read the delivered file {match[1]}.") from error


def stream_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the lines of CSV files landing in ``folder``. A file never spans micro-batches.

    Files whose names start with ``.`` or ``_`` are uploads in progress, and are read once renamed.
    """
    location = Location(spark, folder).require("the landing folder")
    text_df = file_stream_reader(spark).text(location.path, recursiveFileLookup=True)
    return _with_file_metadata(text_df, location)


def add_line_numbers(text_df: DataFrame, id_offset: int = 0) -> DataFrame:
    """Add line IDs and numbers unless already present. The rows must still be in read order.

    A large file may be split into blocks read by separate tasks. A line's number is its position
    in its block plus the line count of the preceding blocks, which avoids sorting the text. IDs
    are consecutive across files in file name order, starting at ``id_offset + 1``. A multiline
    record is merged into one row with the ID and number of its first line.
    """
    if "line_no" in text_df.columns:
        return text_df
    text_df = materialize(text_df.withColumn("place", monotonically_increasing_id()))
    blocks = text_df.groupBy(*_BLOCK_KEYS).agg(
        F.min("place").alias("first"), count("*").alias("size")
    )
    blocks = inline_if_small(blocks)
    file_totals = running_totals(
        blocks, ["block_start"], {"file_end": "size"}, by=["file_name"]
    )
    delivery_totals = running_totals(blocks, _BLOCK_KEYS, {"delivery_end": "size"})
    last_position = col("first") + col("size") - 1
    offsets = file_totals.join(
        delivery_totals.select(*_BLOCK_KEYS, "delivery_end"), _BLOCK_KEYS
    ).select(
        *_BLOCK_KEYS,
        (col("delivery_end") - last_position + id_offset).alias("id_shift"),
        (col("file_end") - last_position).alias("no_shift"),
    )
    lines = lookup(text_df, offsets, _BLOCK_KEYS).select(
        (col("place") + col("id_shift")).alias("line_id"),
        "file_name",
        (col("place") + col("no_shift")).cast("int").alias("line_no"),
        "line_text",
    )
    return merge_multiline_records(lines)


def _with_file_metadata(text_df: DataFrame, folder: Location) -> DataFrame:
    # Spark reports paths as URIs, where a plus sign is literal and must not decode to a space.
    root_depth = len(re.split("/+", folder.uri()))
    relative_path = regexp_extract(
        "_metadata.file_path", rf"^(?:[^/]*/+){{0,{root_depth}}}(.*)", 1
    )
    file_name = url_decode(replace(relative_path, lit("+"), lit("%2B")))
    return text_df.select(
        file_name.alias("file_name"),
        col("_metadata.file_block_start").alias("block_start"),
        col("value").alias("line_text"),
    )
