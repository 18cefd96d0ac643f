"""Encode batches of texts with a tokenizer of the ``tokenizers`` library."""

import json
import os
from collections.abc import Callable, Sequence
from functools import lru_cache
from itertools import batched
from string import ascii_letters, punctuation, whitespace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer, pre_tokenizers

from claimsift.llm.arrays import (
    mix64,
    sizes_to_offsets,
    concat_ranges,
    spans_to_binary_views,
)
from claimsift.llm.text import to_flat_bytes, to_strings

_WORDS_PER_CALL = 200
_ID_LISTS = pa.list_(pa.int32())

# A rare word of one token, which shows where each of several words ends in their joint encoding.
_SEPARATOR = b" \x01 "

# The marks that end a word when they follow a letter. Special tokens are spelled with the others.
_PUNCTUATION = "".join(mark for mark in punctuation if mark not in "<|>")

# The UTF-8 of words that hold only ASCII letters and the small letters of Latin-1.
_PLAIN_WORD = r"^([A-Za-z]|\xC3[\x9F-\xB6\xB8-\xBF])+$"

# Steps of a tokenizer's definition that treat each word by itself and drop the white space.
_LOWERCASE = {"type": "Lowercase"}
_WORD_NORMALIZERS = (
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    _LOWERCASE,
)
_WORD_SPLITTERS = [
    {
        "type": "Split",
        "pattern": {
            "Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
        },
        "behavior": "Removed",
        "invert": True,
    },
    {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "trim_offsets": True,
        "use_regex": False,
    },
]

# A word's key is its bytes, zeros, and last its length. These masks keep that many bytes.
_KEY_BYTES = 16
_KEY_MASKS = (
    (0xFF * np.tri(_KEY_BYTES + 1, _KEY_BYTES, -1, np.uint8)).view("<u8").T.copy()
)


def supports_per_word_encoding(definition: dict) -> bool:
    """Whether a text's ids are certain to be those of its words in turn, whatever their case."""
    normalizer = definition["normalizer"] or {}
    splitter = definition["pre_tokenizer"] or {}
    steps = normalizer.get("normalizers", [normalizer])
    added = definition["added_tokens"]
    return (
        _LOWERCASE in steps
        and all(step in _WORD_NORMALIZERS for step in steps)
        and splitter.get("pretokenizers") == _WORD_SPLITTERS
        and all(
            set(token["content"]).isdisjoint(whitespace + _PUNCTUATION)
            for token in added
        )
        and not any(
            token["content"].isalpha() or token["single_word"] for token in added
        )
        and definition["model"].get("end_of_word_suffix") == "</w>"
        and not definition["model"].get("dropout")
    )


class WordCache:
    """The ids of recent words, in a table of fixed size where each word has one possible slot.

    A word's key is the word itself, so a hit is exact. Words too long for a key are not kept.
    A worker holds its cache beside whatever it runs later, so the cache stays small: table and
    pool are allocated once, and emptied in place when the pool holds more than ``max_ids``.
    """

    def __init__(self, slot_bits: int = 20, max_ids: int = 2**22):
        self._slot_bits = slot_bits
        self._max_ids = max_ids
        # Each slot holds the two halves of a key, and the first and the number of its pooled ids.
        self._slots = np.zeros(2**slot_bits, "<u8, <u8, <i4, <i4")
        self._pool = np.empty(max_ids + max_ids // 4, np.int32)
        self._n_pooled = 0

    def look_up(
        self,
        data: np.ndarray,
        starts: np.ndarray,
        ends: np.ndarray,
        encode: Callable[[pa.Array], pa.ListArray],
    ) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all spans of bytes, and how many each has. ``encode`` gets new words once."""
        if self._n_pooled > self._max_ids:
            self._slots.view(np.uint8).fill(0)
            self._n_pooled = 0
        low, high = self._keys(data, starts, ends)
        slots = (mix64(mix64(high) + low) >> 64 - self._slot_bits).view(np.int64)
        entries = self._slots.take(slots)
        lows, highs, firsts, counts = (entries[name] for name in entries.dtype.names)
        fits = ends - starts < _KEY_BYTES
        missed = np.flatnonzero((lows != low) | (highs != high) | ~fits)

        new = (
            spans_to_binary_views(data, starts[missed], ends[missed])
            .cast(pa.binary())
            .dictionary_encode()
        )
        offsets = self._add_to_pool(encode(new.dictionary))
        numbers = new.indices.to_numpy()
        lows[missed], highs[missed] = low[missed], high[missed]
        firsts[missed], counts[missed] = offsets[numbers], np.diff(offsets)[numbers]
        kept = missed[fits[missed]]
        self._slots[slots[kept]] = entries[kept]
        return self._pool.take(concat_ranges(firsts, counts)), counts

    def _add_to_pool(self, lists: pa.ListArray) -> np.ndarray:
        offsets = self._n_pooled + lists.offsets.to_numpy()
        self._n_pooled = int(offsets[-1])
        if self._n_pooled > len(self._pool):
            self._pool = np.pad(self._pool, (0, self._n_pooled - len(self._pool)))
        self._pool[offsets[0] : offsets[-1]] = lists.values
        return offsets

    @staticmethod
    def _keys(
        data: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        padded = np.concatenate([data, np.zeros(_KEY_BYTES, np.uint8)])
        from_each_byte = np.ndarray(len(data) + 1, f"V{_KEY_BYTES}", padded, strides=1)
        low, high = from_each_byte[starts].view("<u8").reshape(-1, 2).T
        sizes = np.minimum(ends - starts, _KEY_BYTES)
        low_mask, high_mask = (masks.take(sizes) for masks in _KEY_MASKS)
        return low & low_mask, high & high_mask | sizes.view(np.uint64) << 56


class TokenEncoder:
    """Gives the library's ids for whole texts, without special tokens, padding or truncation.

    Where the tokenizer allows it, each distinct word is encoded once and remembered, which is
    several times faster and gives the same ids.
    """

    def __init__(self, definition: str, cache: WordCache | None = None):
        # A task has one core, so the library's own threads would only compete for it.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._by_word = supports_per_word_encoding(json.loads(definition))
        self._cache = cache or WordCache()
        self._separator_ids = _encode_text(self._tokenizer, _SEPARATOR.decode())

        # Plain words in lower case need neither normalizing nor splitting, the two costly steps.
        self._bare = Tokenizer(self._tokenizer.model)
        as_bytes = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
        self._bare.pre_tokenizer = pre_tokenizers.Sequence(
            [pre_tokenizers.WhitespaceSplit(), as_bytes]
        )
        vocabulary = self._tokenizer.get_vocab()
        self._ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
        self._ends_word[[*vocabulary.values()]] = [
            token.endswith("</w>") for token in vocabulary
        ]

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts, and the offsets of the texts among them."""
        if not self._by_word:
            lists = self._encode_each(to_strings(texts))
            return lists.values.to_numpy(), lists.offsets.to_numpy()
        data, offsets = to_flat_bytes(texts)
        starts, ends = _word_spans(data, offsets)
        ids, counts = self._cache.look_up(data, starts, ends, self._encode_words)
        return ids, sizes_to_offsets(counts)[np.searchsorted(starts, offsets)]

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        is_plain = pc.match_substring_regex(words, _PLAIN_WORD).to_numpy(
            zero_copy_only=False
        )
        spelled = words.to_numpy(zero_copy_only=False)
        runs = [
            *map(
                self._encode_separated,
                batched(spelled[~is_plain].tolist(), _WORDS_PER_CALL),
            ),
            *map(
                self._encode_plain, batched(spelled[is_plain].tolist(), _WORDS_PER_CALL)
            ),
        ]
        places = is_plain.argsort(kind="stable").argsort(kind="stable")
        return pa.chunked_array(runs, _ID_LISTS).combine_chunks().take(places)

    def _encode_plain(self, words: Sequence[bytes]) -> pa.ListArray:
        ids = np.array(
            _encode_text(self._bare, b" ".join(words).lower().decode()), np.int32
        )
        ends = np.flatnonzero(self._ends_word.take(ids)) + 1
        if len(ends) != len(words):
            return self._encode_each(to_strings(pa.array(words)))
        return pa.ListArray.from_arrays(np.append(0, ends), ids)

    def _encode_separated(self, words: Sequence[bytes]) -> pa.ListArray:
        joined = _SEPARATOR.join([b"", *words, b""]).decode(errors="replace")
        ids = np.array(_encode_text(self._tokenizer, joined), np.int32)
        edges = np.flatnonzero(np.isin(ids, self._separator_ids, kind="sort"))
        if len(edges) != len(words) + 1:
            return self._encode_each(to_strings(pa.array(words)))
        return pa.ListArray.from_arrays(
            edges - np.arange(len(edges)), np.delete(ids, edges)
        )

    def _encode_each(self, texts: Sequence[str]) -> pa.ListArray:
        return pa.array(
            [_encode_text(self._tokenizer, text) for text in texts], _ID_LISTS
        )


@lru_cache(maxsize=1)
def shared_encoder(definition: str) -> TokenEncoder:
    """One encoder per Python worker, so that its words are remembered from task to task."""
    return TokenEncoder(definition)


def _encode_text(tokenizer: Tokenizer, text: str) -> list[int]:
    return tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids


def _word_spans(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where the words start and end: at white space, between texts, and before closing marks."""
    content = data.tobytes()
    is_space, is_letter, is_mark = (
        np.frombuffer(
            content.translate(bytes(chr(code) in kind for code in range(256))), bool
        )
        for kind in (whitespace, ascii_letters, _PUNCTUATION)
    )
    is_edge = np.zeros(len(data) + 1, bool)
    is_edge[1:-1] = is_space[:-1] | is_space[1:] | is_letter[:-1] & is_mark[1:]
    is_edge[offsets] = True
    return (
        np.flatnonzero(is_edge[:-1] & ~is_space),
        np.flatnonzero(is_edge[1:] & ~is_space) + 1,
    )
