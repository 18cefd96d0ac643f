"""Cluster near-duplicates with SimHash (Charikar, 2002) and an inverted index on (position, byte).

Fingerprints within Hamming distance ``d`` share at least ``8 - d`` of their eight bytes. Scanning
the posting lists counts the bytes each pair shares, and the Hamming distance is only computed for
pairs that reach that minimum.

A single posting list holds 1/256 of the corpus, so Spark first intersects the lists: it replicates
each fingerprint to one *shard* per combination of positions that could hold the first few bytes it
shares with a near-duplicate, and splits oversized shards on additional bytes. Counting continues
within each shard. No pair is missed, and each task emits only a spanning forest of its edges.
"""

from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, coalesce, col, explode, lit, sequence

from claimsift.llm import arrays
from claimsift.llm.components import find_connected_components
from claimsift.llm.frames import (
    Columns,
    annotate,
    join_results,
    map_batches,
    with_row_keys,
)
from claimsift.llm.text import Words
from claimsift.operators.skew import lookup
from claimsift.sources.scratch import materialize, releasing_shuffles

SHINGLE_SEED = 42

_N_BYTES = 8
_FIRST_SHARED_BYTES = 4
_SHARD_COLUMNS = ["mask", "shared"]
_MAX_TALLY_ENTRIES = 2**20
_BITS_OF_BYTE = (np.arange(256)[:, None] >> np.arange(8) & 1).astype(np.float64)


def find_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 2,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Add or overwrite ``fingerprint``, ``component_id`` and ``is_representative``.

    Documents are linked if their fingerprints are within Hamming distance ``max_distance``. Each
    connected component is identified by its smallest id, with nulls ordered last. Exactly one row
    with that id is marked as the representative, even if rows are duplicated.

    Null, empty and blank texts get fingerprint 0, which is matched like any other. Texts are never
    truncated. Empty input produces empty output.
    """
    keyed, key = with_row_keys(docs, id_column, text_column)
    texts = keyed.select(key, id_column, text_column).toDF("key", "id", "text")
    with releasing_shuffles(docs.sparkSession):
        fingerprinted = materialize(add_fingerprints(texts, shingle_words).drop("text"))
        node_aggs = F.min("key").alias("node"), F.min("id").alias("component_id")
        nodes = materialize(fingerprinted.groupBy("fingerprint").agg(*node_aggs))
        roots = find_connected_components(link_fingerprints(nodes, max_distance))
        root_ids = nodes.select(
            col("node").alias("parent"), col("component_id").alias("root_id")
        )
        components = nodes.join(
            lookup(roots, root_ids, ["parent"]), "node", "left"
        ).select(
            "fingerprint",
            coalesce("parent", "node").alias("root"),
            coalesce("root_id", "component_id").alias("component_id"),
        )
        clustered = lookup(fingerprinted, components, ["fingerprint"])
    is_representative = (col("key") == col("root")).alias("is_representative")
    return join_results(
        keyed,
        key,
        clustered.select("key", "fingerprint", "component_id", is_representative),
    )


def add_fingerprints(
    docs: DataFrame, shingle_words: int = 3, *, text_column: str = "text"
) -> DataFrame:
    """Add each text's 64-bit SimHash as ``fingerprint``.

    A bit is set if it is set in more than half of the XXH64 word shingle hashes, including
    duplicates, so ties give 0. ASCII letters are lowercased, and a text with fewer than
    ``shingle_words`` words forms a single shingle.
    """
    if shingle_words < 1:
        raise ValueError("A shingle has at least one word.")
    return annotate(
        docs,
        [text_column],
        partial(_compute_fingerprints, shingle_words),
        "fingerprint long",
    )


def _compute_fingerprints(shingle_words: int, texts: pa.Array) -> Columns:
    words = Words.between_white_space(pc.ascii_lower(texts))
    widths = np.clip(words.counts, 1, shingle_words)
    n_shingles = words.counts - widths + 1
    first_words = arrays.concat_ranges(words.offsets[:-1], n_shingles)
    text_ids = arrays.sizes_to_segment_ids(n_shingles)
    spans = words.starts[first_words], words.starts[first_words + widths[text_ids]] - 1
    hashes = arrays.map_spans(
        lambda shingle: xxhash.xxh64_intdigest(shingle, SHINGLE_SEED),
        words.data,
        *spans,
    )
    bit_counts = [
        np.bincount(text_ids << 8 | byte, minlength=256 * len(texts)).reshape(-1, 256)
        @ _BITS_OF_BYTE
        for byte in np.array(hashes, "<u8").view(np.uint8).reshape(-1, _N_BYTES).T
    ]
    bits = 2 * np.hstack(bit_counts) > n_shingles[:, None]
    return {"fingerprint": np.packbits(bits, bitorder="little").view("<i8")}


def link_fingerprints(
    nodes: DataFrame, max_distance: int, max_shard_rows: int = 1024
) -> DataFrame:
    """Return ``node`` edges with the same connectivity as all pairs within ``max_distance``.

    ``fingerprint`` values must be distinct. Shards larger than ``max_shard_rows`` are split until
    their members share the required minimum of bytes, which bounds them at ``256 ** max_distance``
    rows.
    """
    if not 0 <= max_distance < _N_BYTES:
        raise ValueError(
            "A shared byte is only certain up to a distance of seven bits."
        )
    min_shared = _N_BYTES - max_distance
    initial_columns = lit(0).cast("long").alias("mask"), lit(-1).alias("position")
    postings = nodes.select("node", "fingerprint", *initial_columns)
    edges = []

    for n_shared in range(1, min_shared + 1):
        postings = _expand_by_next_byte(
            postings, last_position=n_shared - 1 + max_distance
        )
        find_edges = partial(_link_in_shards, min_shared - n_shared, max_distance)
        if n_shared < _FIRST_SHARED_BYTES or n_shared == min_shared:
            continue
        sizes = postings.groupBy(*_SHARD_COLUMNS).count()
        oversized = materialize(
            sizes.filter(col("count") > max_shard_rows).select(*_SHARD_COLUMNS)
        )
        if oversized.isEmpty():
            break
        edges.append(
            find_edges(lookup(postings, oversized, _SHARD_COLUMNS, "left_anti"))
        )
        postings = materialize(lookup(postings, oversized, _SHARD_COLUMNS, "left_semi"))
    return reduce(DataFrame.union, edges, find_edges(postings))


def _expand_by_next_byte(postings: DataFrame, last_position: int) -> DataFrame:
    """Explode each posting into one row per possible position of its next shared byte."""
    positions = sequence(col("position") + 1, lit(last_position))
    byte_mask = call_function("shiftleft", lit(0xFF).cast("long"), 8 * col("position"))
    return (
        postings.withColumn("position", explode(positions))
        .withColumn("mask", col("mask").bitwiseOR(byte_mask))
        .withColumn("shared", col("fingerprint").bitwiseAND(col("mask")))
    )


def _link_in_shards(
    n_missing: int, max_distance: int, postings: DataFrame
) -> DataFrame:
    def emit_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in _align_batches_to_shards(batches):
            sizes = np.diff(_shard_offsets(batch))
            members = batch.filter(np.repeat(sizes > 1, sizes))
            fingerprints = members["fingerprint"].to_numpy().view(np.uint64)
            # If no more bytes need to match, take pairs from the last shared byte's posting list.
            start_positions = members["position"].to_numpy() + (n_missing > 0)
            shard_ids = arrays.sizes_to_segment_ids(sizes[sizes > 1])
            parents = np.arange(len(members))
            for left, right in _count_filter(
                fingerprints, shard_ids, start_positions, max(n_missing, 1)
            ):
                is_match = (
                    np.bitwise_count(fingerprints[left] ^ fingerprints[right])
                    <= max_distance
                )
                _union_trees(parents, left[is_match], right[is_match])
            nodes = members["node"].to_numpy()
            non_roots = np.flatnonzero(parents != np.arange(len(parents)))
            yield {"one": nodes[non_roots], "other": nodes[parents[non_roots]]}

    ordered = postings.repartition(*_SHARD_COLUMNS).sortWithinPartitions(
        *reversed(_SHARD_COLUMNS)
    )
    return map_batches(ordered, emit_edges, "one long, other long")


def _shard_offsets(batch: pa.RecordBatch) -> np.ndarray:
    return arrays.run_offsets(*(batch[name].to_numpy() for name in _SHARD_COLUMNS))


def _align_batches_to_shards(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Carry each batch's last shard over to the next batch so that no shard is split."""
    carryover = []
    for batch in batches:
        combined = pa.concat_batches([*carryover, batch])
        last_shard_start = int(_shard_offsets(combined)[-2])
        carryover = [combined[last_shard_start:]]
        yield combined[:last_shard_start]
    yield from carryover


def _count_filter(
    fingerprints: np.ndarray,
    shard_ids: np.ndarray,
    start_positions: np.ndarray,
    min_shared: int,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield same-shard pairs sharing at least ``min_shared`` bytes from ``start_positions`` on."""
    index = []
    for position in range(_N_BYTES):
        posting_keys = shard_ids << 8 | (fingerprints >> 8 * position & 0xFF).view(
            np.int64
        )
        postings = np.argsort(posting_keys, kind="stable")
        candidate_starts = np.argsort(postings) + 1
        n_candidates = (
            np.searchsorted(posting_keys[postings], posting_keys, "right")
            - candidate_starts
        )
        index.append(
            (postings, candidate_starts, n_candidates * (position >= start_positions))
        )

    for rows in arrays.bounded_slices(
        sum(counts for *_, counts in index), _MAX_TALLY_ENTRIES
    ):
        candidate_pairs = [
            arrays.sizes_to_segment_ids(counts[rows]) + rows.start << 32
            | postings[arrays.concat_ranges(candidate_starts[rows], counts[rows])]
            for postings, candidate_starts, counts in index
        ]
        pairs, n_shared = np.unique(np.concatenate(candidate_pairs), return_counts=True)
        yield np.divmod(pairs[n_shared >= min_shared], 2**32)


def _union_trees(parents: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Union each pair's trees in place. Requires and preserves full path compression."""
    while (is_disjoint := parents[left] != parents[right]).any():
        left = parents[left[is_disjoint]]
        right = parents[right[is_disjoint]]
        np.minimum.at(parents, np.maximum(left, right), np.minimum(left, right))
        while (parents[parents] != parents).any():
            parents[:] = parents[parents]
