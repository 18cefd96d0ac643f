"""Convert text batches to flat arrays of bytes, words or code points. Nulls are treated as empty."""

from __future__ import annotations

import unicodedata
from collections.abc import Callable, Iterable
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa

from claimsift.llm.arrays import sizes_to_offsets, sizes_to_segment_ids, concat_ranges

# A word is a run of any characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"
SPACE = 0x20


def to_flat_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes of all texts and the offsets of each text."""
    values = texts.cast(pa.large_binary()).fill_null(b"")
    _, offset_buffer, data_buffer = values.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64, len(values) + 1, 8 * values.offset)
    data = np.frombuffer(data_buffer or b"", np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from bytes and offsets; the inverse of :func:`to_flat_bytes`."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


@dataclass(frozen=True)
class Words:
    """A batch of texts split into words.

    ``data`` holds the bytes or code points, with one space after each word. ``starts`` holds the
    word offsets into ``data``, and ``offsets`` holds the text boundaries as word indices.
    """

    data: np.ndarray
    starts: np.ndarray
    offsets: np.ndarray

    @classmethod
    def between_white_space(cls, texts: pa.Array) -> Words:
        """Split on ASCII whitespace, returning the ``WORD_PATTERN`` matches as raw bytes."""
        data, offsets = to_flat_bytes(texts)
        return cls._of_runs(
            data, offsets, (data != SPACE) & ((data < 0x09) | (data > 0x0D))
        )

    @classmethod
    def folded(
        cls, texts: pa.Array, is_word_char: Callable = np.strings.isalnum
    ) -> Words:
        """Extract alphanumeric runs as code points, after NFC normalization and case folding."""
        normalized = (
            unicodedata.normalize("NFC", text).casefold() for text in to_strings(texts)
        )
        code_points, offsets = to_code_points(normalized)
        return cls._of_runs(
            code_points, offsets, character_class(is_word_char).take(code_points)
        )

    @classmethod
    def _of_runs(
        cls, symbols: np.ndarray, offsets: np.ndarray, in_word: np.ndarray
    ) -> Words:
        # Insert a separator after each text so that words do not merge across text boundaries.
        symbols = np.insert(symbols, offsets[1:], 0)
        in_word = np.insert(in_word, offsets[1:], 0)
        boundaries = np.flatnonzero(np.diff(in_word, prepend=False))
        starts, ends = boundaries[::2], boundaries[1::2]
        symbols[ends], in_word[ends] = SPACE, True
        text_offsets = np.searchsorted(starts, offsets + np.arange(len(offsets)))
        return cls(symbols[in_word], sizes_to_offsets(ends - starts + 1), text_offsets)

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    def windows(self, n_words: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the first word index and text index of each ``n_words`` window within a text."""
        counts = np.maximum(self.counts - n_words + 1, 0)
        return concat_ranges(self.offsets[:-1], counts), sizes_to_segment_ids(counts)


def to_strings(texts: pa.Array) -> list[str]:
    """Decode texts to Python strings, using the replacement character for invalid UTF-8."""
    values = texts.cast(pa.large_binary()).to_pylist()
    return [(value or b"").decode(errors="replace") for value in values]


def to_code_points(texts: Iterable[str]) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated code points of all texts and the offsets of each text."""
    encoded = [text.encode("utf-32-le") for text in texts]
    sizes = np.array([len(text) // 4 for text in encoded], np.int64)
    return np.frombuffer(b"".join(encoded), "<u4"), sizes_to_offsets(sizes)


@cache
def character_class(predicate: Callable) -> np.ndarray:
    """Build a lookup table by applying a ``numpy.strings`` predicate to every code point."""
    return predicate(np.arange(0x110000, dtype=np.uint32).view("U1"))
