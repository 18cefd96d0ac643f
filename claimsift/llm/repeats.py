"""Resolve seed matches into exact duplicate spans, for both byte- and word-level deduplication.

A seed's *context* is the span of text covered by the windows that selected that seed. Identical
windows select the same seed, so sorting contexts by seed co-locates them without generating pairs.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    col,
    collect_list,
    count,
    isnull,
    lit,
    shiftleft,
    when,
    xxhash64,
)

from claimsift.functions.basic import flag
from claimsift.llm import arrays
from claimsift.llm.frames import Columns, map_batches, split_batches
from claimsift.llm.text import to_flat_bytes
from claimsift.sources.scratch import materialize

# ``start`` is the position of the context's first window in the document identified by ``key``.
CONTEXT_SCHEMA = "seed long, key long, start int, content binary"
SPANS_TYPE = "array<struct<start: long, end: long>>"

# Takes the byte buffer and offsets of the contexts. Returns the number of windows per context,
# and the start and end byte offsets of all windows in order.
WindowExtractor = Callable[
    [np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray, np.ndarray]
]


def find_repeated_windows(
    contexts: DataFrame, extract_windows: WindowExtractor
) -> DataFrame:
    """Return the runs of duplicate windows for each ``key`` that has any.

    ``removed_spans`` holds each run as a packed integer, with the first position in the upper 32
    bits and the last position in the next 31.

    Range partitioning spreads a hot seed over many batches, so the first and last seed of a batch
    may continue in another. Their distinct windows are therefore compared again by 128-bit digest.
    Such a window is treated as a duplicate unless its digest proves unique, so occurrences of a
    frequent window are only counted and never shuffled to a single partition.
    """
    sort_keys = ["seed", xxhash64("content")]
    ordered = contexts.repartitionByRange(
        *sort_keys, "key", "start"
    ).sortWithinPartitions(*sort_keys)
    schema = "key long, first int, last int, digest binary"
    candidates = materialize(
        map_batches(ordered, partial(_compare_windows, extract_windows), schema)
    )

    by_digest = candidates.filter("digest IS NOT NULL").groupBy("digest")
    location_aggs = (F.min(name).alias(name) for name in ("key", "first", "last"))
    unique = by_digest.agg(*location_aggs, (count("*") == 1).alias("is_unique")).filter(
        "is_unique"
    )
    flagged = candidates.withColumn("is_unique", lit(False)).unionByName(unique)
    # Pack runs into longs: array_except is linear for numeric arrays but quadratic for structs.
    is_confirmed = flag(isnull("digest"))
    run = (
        shiftleft(col("first").cast("long"), 32)
        + 2 * col("last").cast("long")
        + is_confirmed
    )
    is_unique = col("is_unique")
    candidate_runs, unique_runs = (
        collect_list(when(cond, run)) for cond in (~is_unique, is_unique)
    )
    return flagged.groupBy("key").agg(
        array_except(candidate_runs, unique_runs).alias("removed_spans")
    )


def _compare_windows(
    extract_windows: WindowExtractor, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    for batch in split_batches(batches, "content"):
        seeds, keys, positions = (
            batch[name].to_numpy() for name in ("seed", "key", "start")
        )
        # Identical contexts are adjacent, so only extract windows from the first copy.
        copy_offsets = arrays.run_offsets(
            seeds, batch["content"].dictionary_encode().indices.to_numpy()
        )
        distinct_rows = copy_offsets[:-1]
        n_copies = np.diff(copy_offsets)
        data, offsets = to_flat_bytes(batch["content"].take(distinct_rows))
        n_windows, starts, ends = extract_windows(data, offsets)
        context_ids = arrays.sizes_to_segment_ids(n_windows)
        seed_groups = arrays.sizes_to_segment_ids(
            np.diff(arrays.run_offsets(seeds[distinct_rows]))
        )[context_ids]
        first_occurrences = arrays.find_first_occurrences(
            data, starts, ends, seed_groups
        )
        window_pos = arrays.concat_ranges(positions[distinct_rows], n_windows)

        has_copies = np.repeat(n_copies > 1, n_copies)
        last_positions = positions + np.repeat(n_windows, n_copies) - 1
        yield _build_run_columns(
            keys[has_copies], positions[has_copies], last_positions[has_copies]
        )

        is_repeated = (np.bincount(first_occurrences)[first_occurrences] > 1) & (
            n_copies == 1
        )[context_ids]
        boundaries = arrays.run_offsets(context_ids, is_repeated)
        is_repeated_run = is_repeated[boundaries[:-1]]
        run_first = boundaries[:-1][is_repeated_run]
        run_last = boundaries[1:][is_repeated_run] - 1
        yield _build_run_columns(
            keys[distinct_rows[context_ids[run_first]]],
            window_pos[run_first],
            window_pos[run_last],
        )

        at_batch_boundary = (seed_groups == 0) | (seed_groups == seed_groups[-1])
        unresolved = np.flatnonzero(
            at_batch_boundary & (first_occurrences == np.arange(len(first_occurrences)))
        )
        digests = arrays.map_spans(
            xxhash.xxh3_128_digest, data, starts[unresolved], ends[unresolved]
        )
        yield _build_run_columns(
            keys[distinct_rows[context_ids[unresolved]]],
            window_pos[unresolved],
            window_pos[unresolved],
            digests,
        )


def _build_run_columns(
    keys: np.ndarray,
    first_positions: np.ndarray,
    last_positions: np.ndarray,
    digests: list[bytes] | None = None,
) -> Columns:
    return {
        "key": keys,
        "first": first_positions,
        "last": last_positions,
        "digest": digests or pa.nulls(len(keys)),
    }


@dataclass(frozen=True)
class Removal:
    """Keep mask, removal counts and removed spans for a batch, in window units (bytes or words)."""

    is_kept: np.ndarray
    n_removed: np.ndarray
    spans: pa.Array


def cover(runs: pa.ListArray, offsets: np.ndarray, window: int) -> Removal:
    """Merge the runs from :func:`find_repeated_windows` into the maximal spans they cover."""
    first_positions, last_positions = np.divmod(runs.flatten().to_numpy() >> 1, 2**31)
    text_prefixes = (
        arrays.sizes_to_segment_ids(runs.value_lengths().fill_null(0).to_numpy()) << 32
    )
    starts, ends = arrays.merge_spans(
        text_prefixes + first_positions, text_prefixes + last_positions + window
    )
    text_ids, starts, sizes = starts >> 32, starts & 0xFFFFFFFF, ends - starts
    is_kept = np.ones(offsets[-1], bool)
    is_kept[arrays.concat_ranges(offsets[text_ids] + starts, sizes)] = False
    span_offsets = np.searchsorted(text_ids, np.arange(len(offsets)))
    spans = pa.StructArray.from_arrays([starts, starts + sizes], ["start", "end"])
    n_removed = np.diff(arrays.sizes_to_offsets(sizes)[span_offsets])
    return Removal(is_kept, n_removed, pa.ListArray.from_arrays(span_offsets, spans))
