"""Brute-force reference implementations of the text operators."""

import re
from collections import Counter
from itertools import combinations, groupby

import xxhash


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def find_repeated_positions(sequences, width):
    """Return a mask per sequence of the positions covered by a window occurring more than once."""
    windows = [[s[i : i + width] for i in range(len(s) - width + 1)] for s in sequences]
    counts = Counter(
        window for sequence_windows in windows for window in sequence_windows
    )
    masks = [[False] * len(sequence) for sequence in sequences]
    for mask, sequence_windows in zip(masks, windows):
        for start, window in enumerate(sequence_windows):
            if counts[window] > 1:
                mask[start : start + width] = [True] * width
    return masks


def flags_to_spans(flags):
    runs = (
        list(run) for flag, run in groupby(range(len(flags)), flags.__getitem__) if flag
    )
    return [(run[0], run[-1] + 1) for run in runs]


def text_counts(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": len(re.findall(r"[#*$%&|<>]", text or "")),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": sum(find_repeated_positions([tuple(words)], 3)[0]),
    }


def simhash(text, width=3):
    words = (text or "").encode().lower().split()
    starts = range(max(len(words) - width + 1, 1) if words else 0)
    hashes = [
        xxhash.xxh64_intdigest(b" ".join(words[i : i + width]), 42) for i in starts
    ]
    bit_counts = [sum(value >> bit & 1 for value in hashes) for bit in range(64)]
    return sum(1 << bit for bit in range(64) if 2 * bit_counts[bit] > len(hashes))


def connected_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def fingerprint_components(fingerprints, max_distance):
    pairs = combinations(fingerprints.items(), 2)
    edges = [(a, b) for (a, x), (b, y) in pairs if (x ^ y).bit_count() <= max_distance]
    return connected_components(fingerprints, edges)


def closest_passage(item, text):
    column = list(range(len(item) + 1))
    best = (len(item), 0)
    for end, word in enumerate(text, 1):
        next_column = [0]
        for i, item_word in enumerate(item):
            next_column.append(
                min(
                    column[i] + (word != item_word),
                    column[i + 1] + 1,
                    next_column[-1] + 1,
                )
            )
        column = next_column
        best = min(best, (next_column[-1], end))
    return best
