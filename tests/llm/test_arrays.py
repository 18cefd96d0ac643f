"""Test the array helpers against pure Python reference implementations."""

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from claimsift.llm import arrays
from claimsift.llm.text import Words
from tests.llm import brute_force

deterministic_settings = settings(deadline=None, database=None, derandomize=True)
spans = st.lists(
    st.tuples(st.integers(0, 30), st.integers(1, 20), st.integers(0, 1)), min_size=1
)


@deterministic_settings
@given(st.lists(st.none() | st.text("ab é漢\t\n\x0b\x1c\xa0"), min_size=2))
def test_word_splitting_matches_regex(texts):
    words = Words.between_white_space(pa.array(texts, pa.string())[1:])
    decoded = arrays.map_spans(
        bytes.decode, words.data, words.starts[:-1], words.starts[1:] - 1
    )
    words_by_text = [
        decoded[start:end] for start, end in zip(words.offsets, words.offsets[1:])
    ]
    assert words_by_text == [brute_force.split_words(text) for text in texts[1:]]


@deterministic_settings
@given(st.lists(st.integers(0, 5), min_size=9), st.integers(1, 9))
def test_sliding_argmin_returns_first_minimum_per_window(values, width):
    expected = [
        i + np.argmin(values[i : i + width]) for i in range(len(values) - width + 1)
    ]
    assert (
        arrays.sliding_argmin(np.array(values, np.uint64) << 32, width).tolist()
        == expected
    )


@deterministic_settings
@given(spans)
def test_merge_spans_preserves_coverage(input_spans):
    starts, sizes, _ = np.array(input_spans).T
    covered = [
        any(start <= i < start + size for start, size, _ in input_spans)
        for i in range(50)
    ]
    assert [
        *zip(*arrays.merge_spans(starts, starts + sizes))
    ] == brute_force.flags_to_spans(covered)


@deterministic_settings
@given(st.text("ab", min_size=50, max_size=50), spans)
def test_duplicate_spans_map_to_first_occurrence_in_group(text, input_spans):
    starts, sizes, groups = np.array(input_spans).T
    keys = [(text[start : start + size], group) for start, size, group in input_spans]
    actual = arrays.find_first_occurrences(
        np.frombuffer(text.encode(), "u1"), starts, starts + sizes, groups
    )
    assert actual.tolist() == [keys.index(key) for key in keys]


def test_find_first_occurrences_handles_hash_collisions():
    # A Thue-Morse word and its complement collide under every polynomial hash modulo 2 ** 64.
    word = np.bitwise_count(np.arange(2048)) % 2
    data = np.concatenate([word, 1 - word]).astype("u1")
    starts = np.array([0, 2048])
    assert len(set(arrays.rolling_hashes(data, starts, starts + 2048))) == 1
    assert arrays.find_first_occurrences(
        data, starts, starts + 2048, np.zeros(2, int)
    ).tolist() == [0, 1]
