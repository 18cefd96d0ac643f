"""Index arithmetic and hashing over the flat arrays that store a batch of texts."""

from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

# The increment and the two multipliers of the SplitMix64 generator.
_GOLDEN_RATIO_64 = 0x9E3779B97F4A7C15
_MIX_MULTIPLIERS = (0xBF58476D1CE4E5B9, 0x94D049BB133111EB)

# Arrow inlines values of up to this many bytes in the 16-byte view.
_INLINE_BYTES = 12


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offsets of consecutive segments, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def sizes_to_segment_ids(sizes: np.ndarray) -> np.ndarray:
    """Return each element's segment index, given the sizes of consecutive segments."""
    return np.repeat(np.arange(len(sizes)), sizes)


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + size)`` for each start and size."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def count_per_segment(mask: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Count the true values of ``mask`` between consecutive offsets."""
    return np.diff(np.searchsorted(np.flatnonzero(mask), offsets))


def run_offsets(*columns: np.ndarray) -> np.ndarray:
    """Return the offsets of runs of consecutive rows that are equal in all columns."""
    is_boundary = np.zeros(len(columns[0]) + 1, bool)
    is_boundary[[0, -1]] = True
    for column in columns:
        is_boundary[1:-1] |= column[1:] != column[:-1]
    return np.flatnonzero(is_boundary)


def merge_spans(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent half-open spans and return them in sorted order."""
    starts, ends = np.sort(starts), np.sort(ends)
    is_gap = np.ones(len(starts) + 1, bool)
    is_gap[1:-1] = starts[1:] > ends[:-1]
    return starts[is_gap[:-1]], ends[is_gap[1:]]


def bounded_slices(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield slices with a total size of at most ``limit``. Oversized items get their own slice."""
    offsets, start = sizes_to_offsets(sizes), 0
    while start < len(sizes):
        end = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1,
        )
        yield slice(start, end)
        start = end


def sliding_argmin(values: np.ndarray, window_size: int) -> np.ndarray:
    """Return the index of the first minimum in each window, comparing only the upper 32 bits."""
    minima = values >> 32 << 32 | np.arange(len(values), dtype=np.uint64)
    current_size = 1
    while current_size < window_size:
        step = min(current_size, window_size - current_size)
        minima = np.minimum(minima[:-step], minima[step:])
        current_size += step
    return (minima & 0xFFFFFFFF).view(np.int64)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection on unsigned 64-bit integers."""
    values = (values ^ values >> 30) * _MIX_MULTIPLIERS[0]
    values = (values ^ values >> 27) * _MIX_MULTIPLIERS[1]
    return values ^ values >> 31


def rolling_hashes(
    symbols: np.ndarray, starts: np.ndarray | slice, ends: np.ndarray | slice
) -> np.ndarray:
    """Compute a 64-bit polynomial hash of each span from prefix sums, in constant time per span."""
    powers, inverse_powers = _hash_power_tables(max(len(symbols).bit_length(), 20))
    prefix_sums = np.zeros(len(symbols) + 1, np.uint64)
    prefix_sums[1:] = symbols
    prefix_sums[1:] += 1
    prefix_sums[1:] *= powers[1 : len(prefix_sums)]
    np.cumsum(prefix_sums, out=prefix_sums)
    return (prefix_sums[ends] - prefix_sums[starts]) * inverse_powers[
        : len(prefix_sums)
    ][starts]


@lru_cache(maxsize=2)
def _hash_power_tables(bits: int) -> tuple[np.ndarray, ...]:
    is_nonzero = np.arange(2**bits) > 0
    bases = (np.uint64(_GOLDEN_RATIO_64), np.uint64(pow(_GOLDEN_RATIO_64, -1, 2**64)))
    return tuple(np.cumprod(np.where(is_nonzero, base, np.uint64(1))) for base in bases)


def map_spans[T](
    func: Callable[[bytes], T], data: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> list[T]:
    """Apply a function, such as a library hash function, to each byte span."""
    content = data.tobytes()
    return [
        func(content[start:end]) for start, end in zip(starts.tolist(), ends.tolist())
    ]


def spans_to_binary_views(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> pa.Array:
    """Return possibly overlapping byte spans as Arrow binary views, without copying each span."""
    sizes = ends - starts
    padded = np.concatenate([data, np.zeros(_INLINE_BYTES, np.uint8)])
    prefixes = sliding_window_view(padded, _INLINE_BYTES)[starts]
    prefixes *= np.tri(_INLINE_BYTES + 1, _INLINE_BYTES, -1, np.uint8).take(
        sizes, 0, mode="clip"
    )
    views = np.column_stack([sizes.astype(np.int32), prefixes.view(np.int32)])
    out_of_line = np.flatnonzero(sizes > _INLINE_BYTES)
    views[out_of_line, 2], views[out_of_line, 3] = 0, starts[out_of_line]
    buffers = [None, pa.py_buffer(views.ravel()), pa.py_buffer(padded)]
    return pa.Array.from_buffers(pa.binary_view(), len(sizes), buffers)


def find_first_occurrences(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray, group_ids: np.ndarray
) -> np.ndarray:
    """For each byte span, return the index of the first identical span in its group.

    Group IDs start at 0. Hashes only select candidates, which are then compared byte by byte.
    """
    first_indices = np.arange(len(starts))
    index_bits = len(starts).bit_length()
    hashes = mix64(rolling_hashes(data, starts, ends) + group_ids.astype(np.uint64))
    sorted_keys = np.sort(hashes << index_bits | first_indices.view(np.uint64))
    counts = np.diff(run_offsets(sorted_keys >> index_bits))
    candidates = (
        sorted_keys[np.repeat(counts > 1, counts)] & 2**index_bits - 1
    ).view(np.int64)
    encoded = spans_to_binary_views(
        data, starts[candidates], ends[candidates]
    ).dictionary_encode()
    dedup_keys = (
        encoded.indices.to_numpy().astype(np.int64) << 32 | group_ids[candidates]
    )
    _, unique_indices, inverse = np.unique(
        dedup_keys, return_index=True, return_inverse=True
    )
    first_indices[candidates] = candidates[unique_indices][inverse]
    return first_indices
