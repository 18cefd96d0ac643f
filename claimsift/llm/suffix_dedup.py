"""Remove long duplicate substrings, found by prefix doubling on a sparse suffix array.

Ranking a suffix at every byte would shuffle many times the corpus size in each doubling round.
Instead, suffixes start only at minimizers (Schleimer, Wilkerson and Aiken, 2003), which are
content-defined and therefore the same in every copy of a string. The *phrases* between minimizers
form the alphabet. Spark sorts the suffixes by their ranks at offsets of 0 and 1, 2, 4, ... phrases
and reranks them (Manber and Myers, 1993). A suffix leaves the iteration once its rank is unique or
its ranked prefix reaches the length threshold.

That threshold, the *core*, is the length that any two copies of a window are guaranteed to share
starting at their first minimizer, so there are no false negatives. The bytes on both sides of
matching cores are then compared to find the exact boundaries of each duplicate.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    collect_list,
    least,
    lit,
    monotonically_increasing_id,
    octet_length,
    struct,
)

from claimsift.llm import arrays, repeats
from claimsift.llm.frames import (
    Columns,
    annotate,
    join_results,
    map_batches,
    split_batches,
    with_row_keys,
)
from claimsift.llm.text import to_binary_array, to_flat_bytes
from claimsift.sources.outputs import OutputFolder
from claimsift.sources.scratch import materialize, releasing_shuffles, scratch_scope

# A suffix starts at phrase index ``phrase`` of document ``key``; its core spans ``reach`` phrases.
# It is the first minimizer of ``n_windows`` consecutive windows. The first of those begins at byte
# offset ``start``, which is ``lead`` bytes before the minimizer.
_SUFFIX_SCHEMA = (
    "key long, phrase int, reach int, start int, lead int, n_windows int, rank long"
)

# Placeholder for the core within a context. Its first byte never occurs in valid UTF-8.
_CORE_NAME = np.dtype([("marker", "u1"), ("level", "u1"), ("rank", "<i8")])
_MARKER = 0xFF


def remove_repeated_bytes(
    docs: DataFrame,
    min_bytes: int = 400,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Remove every substring of at least ``min_bytes`` UTF-8 bytes that occurs more than once.

    All occurrences are removed, including overlapping ones within a text, and matching always uses
    the original input. Adds or overwrites ``n_bytes``, ``n_removed``, ``removed_spans`` (maximal,
    half-open, zero-based) and ``kept_bytes``, which is binary because a span may end inside a
    character. A phrase's initial rank is its 64-bit hash, so a false positive requires both a hash
    collision and identical bytes on both sides of the core.

    Null texts are treated as empty, and texts shorter than ``min_bytes`` are unchanged. Texts are
    never truncated, and matches never cross document boundaries. Duplicate rows count as separate
    occurrences, and null or duplicate ids do not affect the result. Empty input gives empty output.
    """
    if min_bytes < 2:
        raise ValueError("A repeat has at least two bytes.")
    parser = _PhraseParser(min_bytes)
    keyed_docs, key_column = with_row_keys(docs, id_column, text_column)
    texts = keyed_docs.select(
        col(key_column).alias("key"), col(text_column).alias("text")
    )
    texts = texts.filter(octet_length("text") >= min_bytes)

    with releasing_shuffles(docs.sparkSession):
        temp_folder = OutputFolder.temporary(docs.sparkSession)
        with scratch_scope():
            suffixes = materialize(map_batches(texts, parser.suffixes, _SUFFIX_SCHEMA))
            tied_suffixes = temp_folder.table(
                "tied", lambda: _find_tied_suffixes(suffixes)
            )
        candidates = texts.join(tied_suffixes.hint("shuffle_hash"), "key")
        contexts = map_batches(candidates, parser.contexts, repeats.CONTEXT_SCHEMA)
        runs = repeats.find_repeated_windows(contexts, parser.cut_windows)

    schema = f"n_bytes long, n_removed long, removed_spans {repeats.SPANS_TYPE}, kept_bytes binary"
    input_columns = [text_column, "removed_spans"]
    return annotate(
        join_results(keyed_docs, key_column, runs),
        input_columns,
        partial(_remove_repeated_bytes, min_bytes),
        schema,
    )


def _find_tied_suffixes(suffixes: DataFrame) -> DataFrame:
    """Return, per document, the suffixes whose rank is still tied once it covers the core."""
    ranked = _rerank(suffixes, ["rank"])
    completed_by_level = []
    while True:
        level = len(completed_by_level)
        prefix_length = 2**level
        completed = ranked.filter(
            (col("reach") <= prefix_length) & (col("n_windows") > 0)
        )
        completed_by_level.append(completed.withColumn("level", lit(level)))
        pending = ranked.filter(col("reach") > prefix_length)
        if pending.isEmpty():
            break
        # The last step overlaps the ranked prefix so that it ends exactly at the end of the core.
        offset = least(lit(prefix_length), col("reach") - prefix_length)
        lookups = pending.withColumns(
            {"offset": offset, "ahead": col("phrase") + offset}
        )
        next_ranks = ranked.select(
            "key", col("phrase").alias("ahead"), col("rank").alias("next")
        )
        rank_pairs = lookups.join(
            next_ranks.hint("shuffle_hash"), ["key", "ahead"]
        ).drop("ahead")
        ranked = _rerank(rank_pairs, ["rank", "next", "offset"])
    suffix_struct = struct("start", "lead", "n_windows", "level", "rank")
    by_document = reduce(DataFrame.union, completed_by_level).groupBy("key")
    return by_document.agg(collect_list(suffix_struct).alias("suffixes"))


def _rerank(suffixes: DataFrame, sort_columns: Sequence[str]) -> DataFrame:
    """Sort the suffixes, drop the unique ones, and rank each run of ties by its first row id.

    The suffix position is the last range partitioning key, which spreads a skewed run over many
    tasks. A run at a batch boundary may therefore continue in another batch. Such runs are always
    kept and get a negative rank hashed from the sort key, so tasks agree without coordination.
    """
    sorted_df = suffixes.repartitionByRange(
        *sort_columns, "key", "phrase"
    ).sortWithinPartitions(*sort_columns)
    indexed_df = sorted_df.withColumn("place", monotonically_increasing_id())

    def rank_ties(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            sort_keys = np.stack(
                [batch[name].to_numpy() for name in sort_columns], dtype="<i8"
            )
            run_offsets = arrays.run_offsets(*sort_keys)
            run_starts = run_offsets[:-1]
            run_lengths = np.diff(run_offsets)
            ranks = batch["place"].to_numpy()[run_starts]
            is_tied = run_lengths > 1
            for run in (0, -1):
                digest = xxhash.xxh3_64_intdigest(
                    sort_keys[:, run_starts[run]].tobytes()
                )
                ranks[run], is_tied[run] = ~(digest >> 1), True
            tied_rows = batch.filter(np.repeat(is_tied, run_lengths))
            columns = dict(zip(tied_rows.column_names, tied_rows.columns))
            yield columns | {"rank": np.repeat(ranks[is_tied], run_lengths[is_tied])}

    return materialize(map_batches(indexed_df, rank_ties, _SUFFIX_SCHEMA))


@dataclass(frozen=True)
class _PhraseParser:
    """Splits texts into phrases and contexts for a given window size."""

    window: int

    @property
    def gram(self) -> int:
        """The size in bytes of each hashed k-gram. A phrase includes the next minimizer's k-gram."""
        return max(1, self.window // 25)

    @property
    def gap(self) -> int:
        """The number of consecutive positions from which each minimizer is selected."""
        return max(1, self.window // 3)

    @property
    def core(self) -> int:
        """The minimum number of bytes covered by the complete phrases in a window."""
        return self.window - 2 * (self.gap - 1)

    def suffixes(self, batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for chunk in split_batches(batches, "text"):
            data, offsets = to_flat_bytes(chunk["text"])
            hashes = arrays.rolling_hashes(
                data, slice(-self.gram), slice(self.gram, None)
            )
            minimizers = arrays.sliding_argmin(hashes, self.gap)
            run_offsets = arrays.run_offsets(minimizers)
            starts = minimizers[run_offsets[:-1]]
            text_indices = np.searchsorted(offsets, starts, "right") - 1
            text_starts = offsets[text_indices]
            text_ends = offsets[text_indices + 1]

            core_end_indices = np.searchsorted(starts, starts + self.core - self.gram)
            last_in_text = np.searchsorted(starts, text_ends - self.gram, "right") - 1
            n_core_phrases = np.minimum(core_end_indices, last_in_text) - np.arange(
                len(starts)
            )
            first_windows = np.maximum(run_offsets[:-1], text_starts)
            window_ends = np.minimum(run_offsets[1:], text_ends - self.window + 1)
            columns = {
                "key": chunk["key"].to_numpy()[text_indices],
                "phrase": np.arange(len(starts)) - np.searchsorted(starts, text_starts),
                "reach": n_core_phrases,
                "start": first_windows - text_starts,
                "lead": starts - first_windows,
                "n_windows": np.maximum(window_ends - first_windows, 0),
            }
            valid_indices = np.flatnonzero(n_core_phrases > 0)
            phrase_spans = starts[valid_indices], starts[valid_indices + 1] + self.gram
            ranks = np.array(
                arrays.map_spans(xxhash.xxh3_64_intdigest, data, *phrase_spans),
                np.uint64,
            )
            valid_columns = {
                name: values[valid_indices] for name, values in columns.items()
            }
            yield valid_columns | {"rank": ranks.view(np.int64)}

    def contexts(self, batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        """Yield the bytes of each tied suffix's windows, with the core replaced by its rank."""
        for chunk in split_batches(batches, "text"):
            data, offsets = to_flat_bytes(chunk["text"])
            text_indices = arrays.sizes_to_segment_ids(
                chunk["suffixes"].value_lengths().to_numpy()
            )
            fields = chunk["suffixes"].flatten().flatten()
            starts, core_offsets, n_windows, levels, ranks = (
                field.to_numpy() for field in fields
            )
            core_ids = np.empty(len(ranks), _CORE_NAME)
            core_ids["marker"], core_ids["level"], core_ids["rank"] = (
                _MARKER,
                levels,
                ranks,
            )
            context_starts = offsets[text_indices] + starts
            core_starts = context_starts + core_offsets
            context_ends = context_starts + n_windows - 1 + self.window
            parts = (
                arrays.spans_to_binary_views(data, context_starts, core_starts),
                to_binary_array(
                    core_ids.view(np.uint8),
                    np.arange(len(core_ids) + 1) * core_ids.itemsize,
                ),
                arrays.spans_to_binary_views(
                    data, core_starts + self.core, context_ends
                ),
            )
            content = pc.binary_join_element_wise(
                *(part.cast(pa.binary()) for part in parts), b""
            )
            seeds = arrays.mix64(ranks.view(np.uint64)).view(np.int64) ^ levels
            keys = chunk["key"].take(text_indices)
            yield {"seed": seeds, "key": keys, "start": starts, "content": content}

    def cut_windows(
        self, data: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        width = self.window - self.core + _CORE_NAME.itemsize
        counts = np.diff(offsets) - width + 1
        starts = arrays.concat_ranges(offsets[:-1], counts)
        return counts, starts, starts + width


def _remove_repeated_bytes(
    window_size: int, texts: pa.Array, runs: pa.ListArray
) -> Columns:
    data, offsets = to_flat_bytes(texts)
    removal = repeats.cover(runs, offsets, window_size)
    output_offsets = offsets - arrays.sizes_to_offsets(removal.n_removed)
    return {
        "n_bytes": np.diff(offsets),
        "n_removed": removal.n_removed,
        "removed_spans": removal.spans,
        "kept_bytes": to_binary_array(data[removal.is_kept], output_offsets),
    }
