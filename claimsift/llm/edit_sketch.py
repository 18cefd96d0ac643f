"""Locality-sensitive hashing (LSH) for the edit distance between word sequences.

The CGK embedding (Chakraborty, Goldenberg and Koucký, 2016) is a random walk that emits the current
word at each step and advances based on a random bit for that step and word. Walks over similar
sequences realign after each edit, so their embeddings are close in Hamming distance. Sampling a
few coordinates (Indyk and Motwani, 1998) then gives LSH keys that are likely to collide.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from claimsift.llm.arrays import mix64

PADDING = 0

_KEYS_PER_WALK = 8
_WALKS_AT_ONCE = 4
_MAX_WALKS = 64
_COORDINATES_PER_KEY = (3, 2, 1)


@dataclass(frozen=True)
class Sketch:
    """CGK random walks for sequences of a fixed length.

    ``coins`` holds the hash multipliers, indexed by (step, walk). ``samples`` holds the steps
    sampled for each LSH key, indexed by (coordinate, walk, key).
    """

    coins: np.ndarray
    samples: np.ndarray

    def embed(self, sequences: np.ndarray) -> np.ndarray:
        """Return the CGK embedding of word hash sequences, indexed by (step, walk, sequence)."""
        n_sequences, length = sequences.shape
        padded = np.pad(sequences, ((0, 0), (0, 1)), constant_values=PADDING).ravel()
        positions = np.tile(
            np.arange(n_sequences) * (length + 1), (self.coins.shape[1], 1)
        )
        embedding = np.empty((len(self.coins), *positions.shape), np.uint64)
        for words, multipliers in zip(embedding, self.coins[:, :, None]):
            words[:] = padded[positions]
            # Padding always hashes to 0, so a walk stops advancing at the end of its sequence.
            positions += (words * multipliers >> 63).view(np.int64)
        return embedding

    def keys(self, sequences: np.ndarray) -> np.ndarray:
        """Return each sequence's LSH keys. A key that samples only padding equals ``PADDING``."""
        embedding = self.embed(sequences)
        _, n_walks, n_keys = self.samples.shape
        walks = np.arange(n_walks)[:, None]
        keys = np.zeros((n_walks, n_keys, len(sequences)), np.uint64)
        for steps in self.samples:
            keys = mix64(keys) + embedding[steps, walks]
        salts = 2 * np.arange(n_walks * n_keys, dtype=np.uint64) + 1
        return keys.reshape(len(salts), len(sequences)).T * salts

    def only(self, walks: slice) -> "Sketch":
        return Sketch(self.coins[:, walks], self.samples[:, walks])


def tune_sketch(
    items: np.ndarray, max_edits: int, recall: float, seed: int
) -> Sketch | None:
    """Return the most selective sketch that reaches ``recall`` on the equal-length ``items``.

    Recall is measured on copies with ``max_edits`` edits at random positions. Walks are added until
    the target is met with a margin, and keys are shortened if that takes too many walks. Returns
    ``None`` if no sketch meets the target.
    """
    length = items.shape[1]
    rng = np.random.default_rng([seed, length])
    n_trials = int(np.ceil(4 / (1 - recall)))
    originals = items[rng.integers(len(items), size=n_trials)]
    edited = _apply_random_edits(originals, max_edits, rng)
    # A walk advances every other step on average, so further steps would mostly emit padding.
    n_steps = 2 * length
    for n_coordinates in _COORDINATES_PER_KEY:
        sketch = Sketch(
            rng.integers(2**64, size=(n_steps, _MAX_WALKS), dtype=np.uint64) | 1,
            rng.integers(n_steps, size=(n_coordinates, _MAX_WALKS, _KEYS_PER_WALK)),
        )
        missed = np.arange(n_trials)
        for end in range(_WALKS_AT_ONCE, _MAX_WALKS + 1, _WALKS_AT_ONCE):
            new_walks = sketch.only(slice(end - _WALKS_AT_ONCE, end))
            expected, actual = np.split(
                new_walks.keys(np.vstack([originals[missed], edited[missed]])), 2
            )
            missed = missed[~((expected == actual) & (expected != PADDING)).any(axis=1)]
            if len(missed) <= 1:
                return sketch.only(slice(end))
    return None


def _apply_random_edits(
    sequences: np.ndarray, n_edits: int, rng: np.random.Generator
) -> np.ndarray:
    """Randomly delete, substitute or insert words, then truncate or pad to the original length."""
    n_sequences, length = sequences.shape
    is_edited = rng.random(sequences.shape).argsort(axis=1) < n_edits
    n_emitted = np.where(is_edited, rng.integers(3, size=sequences.shape), 1)
    rows, positions = np.nonzero(~is_edited | (n_emitted == 2))
    edited = rng.integers(1, 2**64, (n_sequences, length + n_edits), np.uint64)
    edited[rows, n_emitted.cumsum(axis=1)[rows, positions] - 1] = sequences[
        rows, positions
    ]
    return edited[:, :length]


def find_closest_passage(
    pattern: Sequence[int], text: Sequence[int]
) -> tuple[int, int]:
    """Return the edit distance and end offset of the first best match of ``pattern`` in ``text``.

    Uses the bit-parallel algorithm of Myers (1999). Two bit vectors encode the positive and
    negative vertical deltas in the current column of the distance matrix.
    """
    match_masks: dict[int, int] = {}
    for position, word in enumerate(pattern):
        match_masks[word] = match_masks.get(word, 0) | 1 << position
    full_mask = (1 << len(pattern)) - 1
    last_row = len(pattern) - 1
    vert_pos = full_mask
    vert_neg = 0
    distance = len(pattern)
    best = (len(pattern), 0)
    for end, word in enumerate(text, 1):
        match_or_neg = match_masks.get(word, 0) | vert_neg
        diag_zero = ((match_or_neg & vert_pos) + vert_pos ^ vert_pos) | match_or_neg
        horiz_pos = vert_neg | ~(diag_zero | vert_pos)
        horiz_neg = vert_pos & diag_zero
        distance += (horiz_pos >> last_row & 1) - (horiz_neg >> last_row & 1)
        vert_neg = horiz_pos << 1 & diag_zero & full_mask
        vert_pos = (horiz_neg << 1 | ~(diag_zero | horiz_pos << 1)) & full_mask
        if distance < best[0]:
            best = distance, end
    return best
