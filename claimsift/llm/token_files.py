"""Store token ids as Parquet files that support selective reads during training.

A token folder contains ``documents``, with one row per document sorted by id, and a small
``manifest.json``. Tokens are in a separate list column, so column pruning skips them when only
document ids and lengths are read. Row groups and pages are small and have page indexes, so a
filter on the document id or the token stream position reads only the relevant pages.
"""

from collections.abc import Iterator
from dataclasses import asdict, dataclass
from hashlib import sha256
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    asc_nulls_last,
    broadcast,
    col,
    spark_partition_id,
    xxhash64,
)

from claimsift.errors import OutputConflictError
from claimsift.llm.frames import PIECE_BYTES, Columns, map_batches, split_batches
from claimsift.llm.tokenizing import shared_encoder
from claimsift.sources.files import Location
from claimsift.sources.scratch import create_local_df

DICTIONARY, DELTA = "dictionary", "delta"


@dataclass(frozen=True)
class TokenFileLayout:
    """Parquet sizing and token encoding options. Non-token columns are always delta encoded."""

    encoding: str = DICTIONARY
    row_group_bytes: int = 16 * 2**20
    page_bytes: int = 256 * 2**10
    page_rows: int = 128
    compression: str = "zstd"

    def writer_options(self) -> dict[str, object]:
        if self.encoding not in (DICTIONARY, DELTA):
            raise ValueError(
                f"The encoding is '{DICTIONARY}' or '{DELTA}', not '{self.encoding}'."
            )
        return {
            "compression": self.compression,
            "parquet.writer.version": "PARQUET_2_0",
            "parquet.enable.dictionary": False,
            "parquet.enable.dictionary#ids.list.element": self.encoding == DICTIONARY,
            # Fits a million distinct ids; beyond that the writer falls back to delta encoding.
            "parquet.dictionary.page.size": 4 * 2**20,
            "parquet.block.size": self.row_group_bytes,
            "parquet.page.size": self.page_bytes,
            "parquet.page.row.count.limit": self.page_rows,
            "parquet.page.size.row.check.min": 1,
            "parquet.page.size.row.check.max": self.page_rows,
        }


def write_tokens(
    docs: DataFrame,
    path: str,
    tokenizer_file: str,
    eos_token_id: int,
    layout: TokenFileLayout = TokenFileLayout(),
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> None:
    """Tokenize each text, append ``eos_token_id``, and write a token folder at ``path``.

    ``tokenizer_file`` is read on the driver and broadcast to the executors. The folder is published
    atomically, and an existing folder is never overwritten.

    A null or empty text yields only the EOS token, and each text is one row regardless of length.
    Null ids sort last. Rows with the same id, including duplicate rows, are all written, ordered by
    a hash of the text. Other columns are dropped. Empty input produces a folder with no rows.
    """
    spark = docs.sparkSession
    target = Location(spark, path)
    options = layout.writer_options()
    if target.exists():
        raise OutputConflictError(
            f"'{target}' exists already. Choose a new output folder."
        )
    tokenizer_json = spark.sparkContext.broadcast(
        Path(tokenizer_file).read_text("utf-8")
    )

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        # Python workers are reused, and Arrow's pool retains memory freed by earlier tasks.
        pa.default_memory_pool().release_unused()
        tokens_written = 0
        for chunk in split_batches(batches, "text", 2 * PIECE_BYTES):
            ids, offsets = shared_encoder(tokenizer_json.value).encode(chunk["text"])
            ids = np.insert(ids, offsets[1:], eos_token_id)
            offsets = offsets + np.arange(len(offsets))
            yield {
                "doc_id": chunk["doc_id"],
                "shard": chunk["shard"],
                "offset": tokens_written + offsets[:-1],
                "n_tokens": np.diff(offsets),
                "ids": pa.ListArray.from_arrays(offsets, ids),
            }
            tokens_written += offsets[-1]

    texts = docs.select(id_column, text_column, spark_partition_id())
    sort_keys = [asc_nulls_last("doc_id"), xxhash64("text")]
    # The input partition id is the last range key, so heavily duplicated rows can span shards.
    sorted_df = texts.toDF("doc_id", "text", "shard").repartitionByRange(
        *sort_keys, "shard"
    )
    sorted_df = sorted_df.sortWithinPartitions(*sort_keys).withColumn(
        "shard", spark_partition_id()
    )
    id_type = sorted_df.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {id_type}, shard int, offset long, n_tokens long, ids array<int>"

    def write_dataset(folder: Location) -> None:
        data_path = (folder / "documents").path
        map_batches(sorted_df, tokenize_batches, schema).write.options(
            **options
        ).parquet(data_path)
        shard_sizes = (
            spark.read.schema(schema)
            .parquet(data_path)
            .groupBy("shard")
            .sum("n_tokens")
        )
        manifest = {
            "tokenizer_sha256": sha256(tokenizer_json.value.encode()).hexdigest(),
            "end_id": eos_token_id,
            "layout": asdict(layout),
            "tokens_by_shard": sorted(shard_sizes.collect()),
        }
        (folder / "manifest.json").write_json(manifest)

    target.publish(write_dataset)


def read_tokens(
    spark: SparkSession, path: str, start_range: tuple[int, int] | None = None
) -> DataFrame:
    """Read a token folder as ``doc_id``, ``start``, ``n_tokens`` and ``ids``, without a shuffle.

    ``start`` is the total token count of all preceding documents. ``start_range`` filters to
    documents whose ``start`` is in that half-open range, skipping the other Parquet pages.
    """
    folder = Location(spark, path).require("the token folder")
    shard_sizes = dict((folder / "manifest.json").read_json()["tokens_by_shard"])
    shard_starts = list(zip(shard_sizes, accumulate(shard_sizes.values(), initial=0)))
    df = spark.read.parquet((folder / "documents").path)

    for bound, is_lower_bound in zip(start_range or (), (True, False)):
        shard, start = max(
            (entry for entry in shard_starts if entry[1] <= bound), default=(-1, 0)
        )
        in_shard_tail = (col("shard") == shard) & (col("offset") >= bound - start)
        at_or_after_bound = (col("shard") > shard) | in_shard_tail
        df = df.filter(at_or_after_bound if is_lower_bound else ~at_or_after_bound)

    # Small enough to broadcast: one row per file.
    shard_starts_df = broadcast(
        create_local_df(spark, shard_starts, "shard int, shard_start long")
    )
    start = (col("shard_start") + col("offset")).alias("start")
    return df.join(shard_starts_df, "shard").select("doc_id", start, "n_tokens", "ids")
