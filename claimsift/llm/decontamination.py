"""Detect documents that contain an exact or near-duplicate copy of a benchmark item.

The benchmark is indexed and broadcast in size-limited blocks, so the search itself does not shuffle
the corpus. Each item-length window of each text goes through three stages:

1. Prefilter: drop windows that share too few bigrams with the items of that length.
2. Candidate lookup: embed and hash the rest (see ``edit_sketch``) to find items with equal keys.
3. Verification: compute the exact edit distance between the item and the text around the window.
"""

import math
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    explode,
    floor,
    greatest,
    lit,
    octet_length,
    size,
    sort_array,
)

from claimsift.functions.draws import SEED
from claimsift.llm import arrays
from claimsift.llm.edit_sketch import PADDING, find_closest_passage, tune_sketch
from claimsift.llm.frames import (
    PIECE_BYTES,
    Columns,
    annotate,
    join_results,
    with_row_keys,
)
from claimsift.llm.text import Words
from claimsift.operators.ordering import running_totals
from claimsift.sources.scratch import materialize

# Minimum size counted per item: even a short item's keys use about as much space as this much text.
_MIN_ITEM_BYTES = 256
_MAX_EMBEDDED_WORDS = 2**21
_SLOTS_PER_PAIR = 8


@dataclass(frozen=True)
class MatchSettings:
    """Settings for fuzzy matching against benchmark items.

    A passage matches if its word-level edit distance is at most ``max_edit_share`` of the item's
    length. Exact copies are always found; those at the limit are found with probability ``recall``.
    """

    max_edit_share: float = 0.2
    recall: float = 0.99
    seed: int = SEED

    def __post_init__(self) -> None:
        if not (0 <= self.max_edit_share < 1 and 0 < self.recall < 1):
            raise ValueError("The share of edits and the recall lie between 0 and 1.")


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    settings: MatchSettings = MatchSettings(),
    *,
    max_block_bytes: int = 4 * 2**20,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Add ``contaminated`` and ``matches`` columns, overwriting them if they exist.

    ``benchmark`` has an integer ``item_id`` and a ``text`` column. Words are case-insensitive
    alphanumeric sequences. ``matches`` has one entry per matching item: its ``item_id``, the
    word-level edit ``distance`` and the passage's ``end`` offset in words (earliest on ties). A
    benchmark larger than ``max_block_bytes`` requires one pass over the corpus per block.

    Null texts and texts with no words never match, on either side. Texts are never truncated.
    Duplicate documents are all flagged, duplicate items count once, and null IDs do not affect
    matching. An empty corpus gives an empty result, and an empty benchmark flags nothing.
    """
    item_bytes = greatest(octet_length("text"), lit(_MIN_ITEM_BYTES))
    items = (
        benchmark.select(col("item_id").cast("long"), "text")
        .dropna(subset="text")
        .distinct()
    )
    items = items.withColumn("size", item_bytes)
    n_blocks = math.ceil((items.agg(F.sum("size")).first()[0] or 1) / max_block_bytes)

    if n_blocks == 1:
        annotated = _search_index(docs, text_column, _broadcast_index(items, settings))
    else:
        items = running_totals(items, ["item_id", "text"], {"so_far": "size"})
        block_id = floor((col("so_far") - 1) / max_block_bytes)
        keyed_docs, key = with_row_keys(docs, id_column, text_column)
        texts = keyed_docs.select(key, text_column).toDF("key", "text")
        block_matches = []
        for block in range(n_blocks):
            index = _broadcast_index(items.filter(block_id == block), settings)
            matches = _search_index(texts, "text", index).select(
                "key", explode("matches").alias("one")
            )
            block_matches.append(materialize(matches))
            index.destroy()
        by_key = reduce(DataFrame.union, block_matches).groupBy("key")
        annotated = join_results(
            keyed_docs, key, by_key.agg(collect_list("one").alias("matches"))
        )
    matches = sort_array(coalesce("matches", array()))
    return annotated.withColumns(
        {"contaminated": size(matches) > 0, "matches": matches}
    )


def _broadcast_index(items: DataFrame, settings: MatchSettings) -> Broadcast:
    block = items.toArrow().sort_by([("item_id", "ascending"), ("text", "ascending")])
    index = _BenchmarkIndex(
        block["item_id"].to_pylist(), block["text"].combine_chunks(), settings
    )
    return items.sparkSession.sparkContext.broadcast(index)


def _search_index(docs: DataFrame, text_column: str, index: Broadcast) -> DataFrame:
    schema = "matches array<struct<item_id: long, distance: int, end: int>>"
    return annotate(
        docs,
        [text_column],
        lambda texts: index.value.search(texts),
        schema,
        2 * PIECE_BYTES,
    )


class _HashedTexts:
    """Word and bigram hashes for a batch of texts."""

    def __init__(self, texts: pa.Array):
        words = Words.folded(texts)
        hashes = arrays.rolling_hashes(words.data, words.starts[:-1], words.starts[1:])
        self.words = arrays.mix64(hashes) | 1
        self.pairs = arrays.mix64(self.words[:-1]) + self.words[1:]
        self.offsets = words.offsets
        self.counts = words.counts
        self.owners = arrays.sizes_to_segment_ids(words.counts)

    def windows(self, starts: np.ndarray, length: int) -> np.ndarray:
        """Return one row of word hashes per start offset, padded past the end of its text."""
        positions = starts[:, None] + np.arange(length)
        in_bounds = positions < self.offsets[self.owners[starts] + 1, None]
        return np.where(
            in_bounds, self.words.take(positions, mode="clip"), np.uint64(PADDING)
        )


class _LengthBucket:
    """Benchmark items with the same word count, indexed by a sorted array of hash keys."""

    def __init__(
        self, item_indices: np.ndarray, items: np.ndarray, settings: MatchSettings
    ):
        self.numbers = item_indices
        self.items = items
        self.length = items.shape[1]
        self.max_edits = math.floor(settings.max_edit_share * self.length + 1e-9)
        self.sketch = tune_sketch(items, self.max_edits, settings.recall, settings.seed)
        keys = np.vstack(
            [self._keys(items[batch]) for batch in self._batches(len(items))]
        )
        rows, columns = np.nonzero(keys != PADDING)
        order = np.argsort(keys[rows, columns])
        self.keys = keys[rows, columns][order]
        self.rows = rows[order].astype(np.int32)

    def _keys(self, sequences: np.ndarray) -> np.ndarray:
        """Compute the lookup keys for each sequence.

        If no sketch reaches the target recall, a constant key pairs every window with every item.
        """
        if self.sketch is None:
            return np.ones((len(sequences), 1), np.uint64)
        # An extra key over all words guarantees that exact copies are found.
        return np.column_stack([self.sketch.keys(sequences), sequences.sum(axis=1) | 1])

    def _batches(self, n_sequences: int) -> Iterator[slice]:
        sequence_cost = (
            self.sketch.coins.size if self.sketch else self.length * len(self.items)
        )
        return arrays.bounded_slices(
            np.full(n_sequences, sequence_cost), _MAX_EMBEDDED_WORDS
        )

    def possible_starts(
        self, texts: _HashedTexts, bigram_hits: np.ndarray
    ) -> np.ndarray:
        """Return the start offsets of windows with enough bigram hits to match.

        An edit breaks at most two bigrams, so this filter has no false negatives.
        """
        min_hits = self.length - 1 - 2 * self.max_edits
        if min_hits < 1:
            return np.arange(len(texts.words))
        last_hits = bigram_hits[min_hits - 1 :]
        candidates = np.flatnonzero(
            last_hits - bigram_hits[: len(last_hits)] <= self.length - 2
        )
        first_hits = bigram_hits[candidates]
        last_hits = last_hits[candidates]
        min_starts = np.maximum(
            last_hits - (self.length - 2), texts.offsets[texts.owners[last_hits + 1]]
        )
        return np.unique(
            arrays.concat_ranges(min_starts, np.maximum(first_hits + 1 - min_starts, 0))
        )

    def matches(
        self, texts: _HashedTexts, starts: np.ndarray
    ) -> Iterator[tuple[int, ...]]:
        """Find the closest passages around windows that share a key with an item.

        Yields (text index, item index, distance, end) for each passage within the edit limit.
        """
        candidates = defaultdict(list)
        for batch in self._batches(len(starts)):
            keys = self._keys(texts.windows(starts[batch], self.length))
            slots = np.searchsorted(self.keys[:-1], keys)
            windows, columns = np.nonzero(self.keys[slots] == keys)
            first_slots = slots[windows, columns]
            counts = (
                np.searchsorted(self.keys, keys[windows, columns], "right")
                - first_slots
            )
            rows = self.rows[arrays.concat_ranges(first_slots, counts)]
            for pair in np.unique(
                np.repeat(starts[batch][windows], counts) << 32 | rows
            ).tolist():
                start, row = divmod(pair, 2**32)
                candidates[texts.owners[start], row].append(start)

        for (text_idx, row), offsets in candidates.items():
            words = texts.words[texts.offsets[text_idx] : texts.offsets[text_idx + 1]]
            offsets = np.array(offsets) - texts.offsets[text_idx]
            spans = (
                np.maximum(offsets - self.length, 0),
                offsets + 2 * self.length + self.max_edits,
            )
            for span_start, span_end in zip(*arrays.merge_spans(*spans)):
                span_words = words[span_start:span_end].tolist()
                distance, match_end = find_closest_passage(
                    self.items[row].tolist(), span_words
                )
                if distance <= self.max_edits:
                    yield text_idx, self.numbers[row], distance, span_start + match_end


class _BenchmarkIndex:
    """Search index for one benchmark block: a bucket per item length, plus a bigram prefilter."""

    def __init__(
        self, item_ids: list[int | None], texts: pa.Array, settings: MatchSettings
    ):
        items = _HashedTexts(texts)
        self.item_ids, self.shelves = item_ids, []
        for length in np.unique(items.counts[items.counts > 0]).tolist():
            item_indices = np.flatnonzero(items.counts == length)
            sequences = items.windows(items.offsets[item_indices], length)
            self.shelves.append(_LengthBucket(item_indices, sequences, settings))

        # Each slot is a bitmask of lengths. Bigram or length collisions only add false positives.
        self.slot_bits = (_SLOTS_PER_PAIR * len(items.words) + 1).bit_length()
        self.lengths_by_slot = np.zeros(2**self.slot_bits, np.uint64)
        same_item = items.owners[:-1] == items.owners[1:]
        bits = np.uint64(1) << (items.counts[items.owners[1:][same_item]] % 64).astype(
            np.uint64
        )
        np.bitwise_or.at(
            self.lengths_by_slot, self._slots(items.pairs[same_item]), bits
        )

    def _slots(self, bigram_hashes: np.ndarray) -> np.ndarray:
        return (bigram_hashes >> 64 - self.slot_bits).view(np.int64)

    def search(self, batch: pa.Array) -> Columns:
        texts = _HashedTexts(batch)
        length_masks = self.lengths_by_slot.take(self._slots(texts.pairs))
        hits = np.flatnonzero(length_masks)
        length_masks, matches = length_masks[hits], []
        for bucket in self.shelves:
            starts = bucket.possible_starts(
                texts, hits[length_masks & 1 << bucket.length % 64 != 0]
            )
            if len(starts):
                matches.extend(bucket.matches(texts, starts))

        best_matches = [{} for _ in range(len(batch))]
        for text_idx, item_idx, distance, end in sorted(matches):
            best_matches[text_idx].setdefault(
                item_idx, (self.item_ids[item_idx], distance, end)
            )
        fields = [
            ("item_id", pa.int64()),
            ("distance", pa.int32()),
            ("end", pa.int32()),
        ]
        match_lists = [list(text_matches.values()) for text_matches in best_matches]
        return {"matches": pa.array(match_lists, pa.list_(pa.struct(fields)))}
