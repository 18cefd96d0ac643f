"""Word vectors by random indexing (Kanerva, Kristofersson and Holst, 2000), pooled per text.

Each term has a sparse random index vector, and its word vector is the sum of its neighbours' index
vectors across the corpus. This takes one pass and no training. The terms are the most frequent
words plus word *shapes*, which encode the character classes of the first, middle and last byte and
the binned length. Out-of-vocabulary words fall back to their shape, so every word has a vector.
"""

import string
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, desc

from claimsift.functions.draws import SEED
from claimsift.llm import arrays
from claimsift.llm.frames import Columns, map_batches, split_batches
from claimsift.llm.quality_rules import in_repeated_window
from claimsift.llm.text import Words

# Character classes for bytes. All remaining bytes (symbols) form one additional class.
_BYTE_KINDS = (
    string.ascii_lowercase.encode(),
    string.ascii_uppercase.encode(),
    string.digits.encode(),
    b".,;:",
    bytes(range(0x80, 0x100)),
)
_KIND_OF_BYTE = sum(
    class_id * np.isin(np.arange(256), list(charset))
    for class_id, charset in enumerate(_BYTE_KINDS, 1)
)
_LENGTH_BIN_EDGES = (2, 5, 16)
_N_SHAPES = (len(_BYTE_KINDS) + 1) ** 3 * (len(_LENGTH_BIN_EDGES) + 1)
_SHAPE_BITS = _N_SHAPES.bit_length()

# The nonzero values of an index vector.
_SIGNS = (1, 1, -1, -1)


def _word_codes(words: Words) -> np.ndarray:
    """Return a hash of each word, with its shape id packed into the low bits."""
    starts = words.starts[:-1]
    ends = words.starts[1:] - 1
    shapes = sum(
        (ends - starts >= bin_edge).astype(np.int64) for bin_edge in _LENGTH_BIN_EDGES
    )
    for positions in (starts, (starts + ends - 1) // 2, ends - 1):
        shapes = shapes * (len(_BYTE_KINDS) + 1) + _KIND_OF_BYTE.take(
            words.data[positions]
        )
    hashes = arrays.mix64(arrays.rolling_hashes(words.data, starts, ends))
    return hashes.view(np.int64) << _SHAPE_BITS | shapes


def _shape_ids(codes: np.ndarray) -> np.ndarray:
    return codes & 2**_SHAPE_BITS - 1


def _term_ids(words: Words, vocabulary: np.ndarray) -> np.ndarray:
    """Return the term id of each word. Shape ids come first, followed by vocabulary ids."""
    codes = _word_codes(words)
    vocab_indices = pc.index_in(codes, pa.array(vocabulary)).fill_null(-1).to_numpy()
    return np.where(vocab_indices < 0, _shape_ids(codes), _N_SHAPES + vocab_indices)


@dataclass(frozen=True)
class WordVectors:
    """Hash codes of the most frequent words, and an embedding matrix with one row per term."""

    vocabulary: np.ndarray
    vectors: np.ndarray

    @property
    def n_features(self) -> int:
        return 2 * self.vectors.shape[1] + 2

    def pool(self, texts: pa.Array) -> np.ndarray:
        """Return one feature vector per text, all zeros for a text without words.

        Mean pooling alone cannot capture repetition. The features are therefore the mean word
        vector, the contribution of repeated phrases to it, their word fraction, and the log length.
        """
        words = Words.between_white_space(texts)
        text_term_keys = arrays.sizes_to_segment_ids(words.counts) << 32 | _term_ids(
            words, self.vocabulary
        )
        is_repeated = in_repeated_window(words)
        sums = (
            self._sums(text_term_keys, len(texts)),
            self._sums(text_term_keys[is_repeated], len(texts)),
            arrays.count_per_segment(is_repeated, words.offsets),
        )
        means = np.column_stack(sums) / np.maximum(words.counts, 1)[:, None]
        return np.column_stack([means, np.log1p(words.counts)])

    def _sums(self, text_term_keys: np.ndarray, n_texts: int) -> np.ndarray:
        text_term_keys, counts = np.unique(text_term_keys, return_counts=True)
        weighted = self.vectors.take(text_term_keys & 0xFFFFFFFF, axis=0)
        weighted *= counts.astype(np.float32)[:, None]
        offsets = np.searchsorted(text_term_keys >> 32, np.arange(1, n_texts))
        return np.stack([rows.sum(axis=0) for rows in np.split(weighted, offsets)])


def fit_word_vectors(
    docs: DataFrame,
    *,
    vocabulary_size: int = 2048,
    dimensions: int = 64,
    seed: int = SEED,
    text_column: str = "text",
) -> WordVectors:
    """Fit word vectors on all texts. ``vocabulary_size`` and ``dimensions`` bound the model size."""
    texts = docs.select(col(text_column).alias("text"))
    word_counts = (
        map_batches(texts, _count_words, "code long, n long").groupBy("code").sum("n")
    )
    top_words = (
        word_counts.orderBy(desc("sum(n)"), "code").limit(vocabulary_size).collect()
    )
    vocabulary = np.array([row["code"] for row in top_words], np.int64)

    n_terms = _N_SHAPES + len(vocabulary)
    permutations = (
        np.random.default_rng(seed).random((dimensions, n_terms)).argsort(axis=0)
    )
    nonzero_dims = permutations[: len(_SIGNS)]
    index_vectors = np.zeros((n_terms, dimensions))
    index_vectors[np.arange(n_terms), nonzero_dims] = np.array(_SIGNS)[:, None]

    # Most words have similar contexts, so add each term's shape vector to help distinguish them.
    shapes = np.concatenate([np.arange(_N_SHAPES), _shape_ids(vocabulary)])
    context_vectors = _sum_neighbours(texts, vocabulary, nonzero_dims, dimensions)
    vectors = _normalize_rows(context_vectors) + _normalize_rows(index_vectors[shapes])
    return WordVectors(vocabulary, vectors.astype(np.float32))


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    for batch in batches:
        word_chunks = (
            Words.between_white_space(chunk["text"])
            for chunk in split_batches([batch], "text")
        )
        codes, counts = np.unique(
            np.concatenate([*map(_word_codes, word_chunks)]), return_counts=True
        )
        yield {"code": codes, "n": counts}


def _sum_neighbours(
    texts: DataFrame, vocabulary: np.ndarray, nonzero_dims: np.ndarray, dimensions: int
) -> np.ndarray:
    """Sum the index vectors of each term's neighbours, rotating those of left neighbours.

    The sums are integers, so the result is deterministic regardless of aggregation order.
    """
    n_terms = nonzero_dims.shape[1]
    rotated_dims = (nonzero_dims + 1) % dimensions

    def compute_partial_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        sums = np.zeros((n_terms, dimensions), np.int64)
        for chunk in split_batches(batches, "text"):
            words = Words.between_white_space(chunk["text"])
            terms, (bigram_starts, _) = _term_ids(words, vocabulary), words.windows(2)
            left = terms[bigram_starts]
            right = terms[bigram_starts + 1]
            for targets, neighbours, dim_indices in (
                (left, right, nonzero_dims),
                (right, left, rotated_dims),
            ):
                row_offsets = targets * dimensions
                for sign, columns in zip(_SIGNS, dim_indices):
                    np.add.at(
                        sums.ravel(), row_offsets + columns.take(neighbours), sign
                    )
        nonzero_terms = np.flatnonzero(sums.any(axis=1))
        partial_sums = pa.FixedSizeListArray.from_arrays(
            sums[nonzero_terms].ravel(), dimensions
        )
        yield {"term": nonzero_terms, "sums": partial_sums}

    vector_sum = array(*(F.sum(col("sums")[dim]) for dim in range(dimensions)))
    by_term = map_batches(
        texts, compute_partial_sums, "term int, sums array<long>"
    ).groupBy("term")
    context_vectors = np.zeros((n_terms, dimensions))
    for term, sums in by_term.agg(vector_sum.alias("sums")).collect():
        context_vectors[term] = sums
    return context_vectors


def _normalize_rows(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-12)
