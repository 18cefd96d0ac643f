"""Remove long duplicate word sequences using fixed-size blocks as anchors.

Each text is split into blocks of half a window, so every window contains a full block, and any
duplicate of the window contains that block's words at some position. The blocks are indexed, every
position of every text probes the index, and the hits are extended to exact matches.

The index grows with the corpus, so it is never broadcast. It is partitioned into shards and the
corpus into chunks. A chunk sends each shard one list of four-byte probes and receives the hits.
"""

import math
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, octet_length, pmod, xxhash64

from claimsift.llm import arrays, repeats
from claimsift.llm.frames import (
    PIECE_BYTES,
    Columns,
    annotate,
    join_results,
    split_batches,
    with_row_keys,
)
from claimsift.llm.text import SPACE, Words, to_binary_array, to_flat_bytes
from claimsift.sources.scratch import releasing_shuffles
from claimsift.workers import prepare_workers

# Upper bounds on the average text size per chunk, and the average text size probed per shard.
CHUNK_BYTES = 16 * 2**20
SHARD_BYTES = 32 * 2**20
_GROUPS_PER_CORE = 32

_NO_HIT = np.uint64(2**64 - 1)


def remove_repeated_words(
    docs: DataFrame,
    window: int = 35,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Remove every sequence of ``window`` words that occurs more than once in the corpus.

    Duplicates are detected on the original input and all occurrences are removed, including those
    within a single text. Adds or overwrites ``n_words``, ``n_removed``, ``removed_spans`` (maximal,
    half-open, zero-based word ranges) and ``kept_text`` (the remaining words joined by one space).

    Null texts are treated as empty, and texts shorter than the window keep all their words. Texts
    are never truncated, and matches never cross document boundaries. Duplicate rows match each
    other, and null or duplicate ids have no effect. Empty input produces empty output.
    """
    if window < 1:
        raise ValueError("A window has at least one word.")
    spark = docs.sparkSession
    prepare_workers(spark)
    keyed, key = with_row_keys(docs, id_column, text_column)
    texts = keyed.select(col(key).alias("key"), col(text_column).alias("text"))
    n_bytes = texts.agg(F.sum(octet_length("text"))).first()[0] or 1
    cores = spark.sparkContext.defaultParallelism
    min_groups = min(math.ceil(n_bytes / PIECE_BYTES), _GROUPS_PER_CORE * cores)
    n_chunks = max(min_groups, math.ceil(n_bytes / CHUNK_BYTES))
    anchors = _Anchors(
        window, n_shards=max(min_groups, math.ceil(n_bytes / SHARD_BYTES))
    )

    # Both passes over the chunks reuse the same shuffle output.
    chunks = texts.withColumn("chunk", pmod(xxhash64("key"), lit(n_chunks))).groupBy(
        "chunk"
    )
    probes = chunks.applyInArrow(
        lambda chunk: anchors.send_probes(chunk),
        "chunk long, shard long, probes binary",
    )
    hits = probes.groupBy("shard").applyInArrow(
        _answer_probes, "asker long, seeds binary"
    )
    contexts = chunks.cogroup(hits.groupBy("asker")).applyInArrow(
        lambda chunk, chunk_hits: anchors.extend_hits(chunk, chunk_hits),
        repeats.CONTEXT_SCHEMA,
    )
    with releasing_shuffles(spark):
        runs = repeats.find_repeated_windows(contexts, anchors.cut_windows)

    schema = f"n_words long, n_removed long, removed_spans {repeats.SPANS_TYPE}, kept_text string"
    input_columns = [text_column, "removed_spans"]
    return annotate(
        join_results(keyed, key, runs),
        input_columns,
        partial(_remove_repeated_words, window),
        schema,
    )


@dataclass(frozen=True)
class _Anchors:
    """Seed-and-extend operations applied to each chunk of texts.

    A block-sized word sequence is identified by its *seed*: the shard id in the upper 32 bits and
    a fingerprint in the lower 32. The lowest bit is reserved, and is set in a probe if the
    sequence is not block-aligned.
    """

    window: int
    n_shards: int

    @property
    def block(self) -> int:
        return (self.window + 1) // 2

    def seeds(self, words: Words, first_words: np.ndarray) -> np.ndarray:
        spans = words.starts[first_words], words.starts[first_words + self.block]
        hashes = arrays.mix64(arrays.rolling_hashes(words.data, *spans))
        return (hashes >> 32) * self.n_shards >> 32 << 32 | hashes & 0xFFFFFFFE

    def send_probes(self, chunk: pa.Table) -> pa.Table:
        probe_batches = []
        for batch in split_batches(chunk.to_batches(), "text"):
            words = Words.between_white_space(batch["text"])
            first_words, text_ids = words.windows(self.block)
            is_unaligned = (first_words - words.offsets[text_ids]) % self.block > 0
            probe_batches.append(self.seeds(words, first_words) | is_unaligned)
        probes = np.sort(np.concatenate(probe_batches))
        # Keep at most two probes per seed, aligned blocks first; two suffice to detect a duplicate.
        probes = np.concatenate([probes[:2], probes[2:][probes[2:] ^ probes[:-2] > 1]])
        offsets = arrays.run_offsets(probes >> 32)
        probe_lists = to_binary_array(probes.astype("<u4").view(np.uint8), 4 * offsets)
        return pa.table(
            {
                "chunk": pa.repeat(chunk["chunk"][0], len(probe_lists)),
                "shard": (probes[offsets[:-1]] >> 32).view(np.int64),
                "probes": probe_lists.cast(pa.binary()),
            }
        )

    def extend_hits(self, chunk: pa.Table, chunk_hits: pa.Table) -> pa.Table:
        hit_seeds = pa.array(
            to_flat_bytes(chunk_hits["seeds"].combine_chunks())[0].view("<u8")
        )
        batches = split_batches(chunk.to_batches(), "text", 4 * PIECE_BYTES)
        return pa.concat_tables(self._contexts(batch, hit_seeds) for batch in batches)

    def _contexts(self, batch: pa.RecordBatch, hit_seeds: pa.Array) -> pa.Table:
        """Extend each hit over the windows in which it is the minimizer (the smallest hit)."""
        words = Words.between_white_space(batch["text"])
        first_words, _ = words.windows(self.block)
        seeds = self.seeds(words, first_words)
        hits = np.full(words.offsets[-1], _NO_HIT)
        hits[first_words] = np.where(pc.is_in(seeds, hit_seeds), seeds, _NO_HIT)

        first_words, text_ids = words.windows(self.window)
        minimizers = arrays.sliding_argmin(hits << 32, self.window - self.block + 1)[
            first_words
        ]
        boundaries = arrays.run_offsets(minimizers)
        is_hit = hits[minimizers[boundaries[:-1]]] != _NO_HIT
        run_first = boundaries[:-1][is_hit]
        run_last = boundaries[1:][is_hit] - 1
        spans = (
            words.starts[first_words[run_first]],
            words.starts[first_words[run_last] + self.window],
        )
        return pa.table(
            {
                "seed": hits[minimizers[run_first]].view(np.int64),
                "key": batch["key"].take(text_ids[run_first]),
                "start": (
                    first_words[run_first] - words.offsets[text_ids[run_first]]
                ).astype(np.int32),
                "content": arrays.spans_to_binary_views(words.data, *spans).cast(
                    pa.binary()
                ),
            }
        )

    def cut_windows(
        self, data: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        starts = np.concatenate([[0], np.flatnonzero(data == SPACE) + 1])
        words = Words(data, starts, np.searchsorted(starts, offsets))
        first_words, _ = words.windows(self.window)
        return (
            words.counts - self.window + 1,
            starts[first_words],
            starts[first_words + self.window],
        )


def _answer_probes(shard: pa.Table) -> pa.Table:
    """Index the shard's blocks and return each chunk's seeds that match a duplicated block."""
    data, offsets = to_flat_bytes(shard["probes"].combine_chunks())
    probes = data.view("<u4")
    fingerprints = probes & 0xFFFFFFFE
    block_ids = pc.index_in(fingerprints, pa.array(probes[probes & 1 == 0]))
    matched_probes = np.flatnonzero(block_ids.is_valid())
    block_ids = block_ids.drop_null().to_numpy()
    hits = matched_probes[np.bincount(block_ids)[block_ids] > 1]
    seeds = fingerprints[hits].astype("<u8") | shard["shard"][0].as_py() << 32
    hit_offsets = np.searchsorted(hits, offsets // 4)
    seed_lists = to_binary_array(seeds.view(np.uint8), 8 * hit_offsets).cast(
        pa.binary()
    )
    return pa.table({"asker": shard["chunk"], "seeds": seed_lists}).filter(
        np.diff(hit_offsets) > 0
    )


def _remove_repeated_words(window: int, texts: pa.Array, runs: pa.ListArray) -> Columns:
    words = Words.between_white_space(texts)
    removal = repeats.cover(runs, words.offsets, window)
    sizes = np.diff(words.starts)
    data = words.data[np.repeat(removal.is_kept, sizes)]
    untrimmed = to_binary_array(
        data, arrays.sizes_to_offsets(sizes * removal.is_kept)[words.offsets]
    )
    return {
        "n_words": words.counts,
        "n_removed": removal.n_removed,
        "removed_spans": removal.spans,
        "kept_text": pc.ascii_rtrim(untrimmed.view(pa.large_string()), " "),
    }
