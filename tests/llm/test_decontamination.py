"""Test benchmark decontamination against brute-force edit distances for all item-text pairs."""

import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from claimsift.llm.decontamination import find_contamination
from claimsift.llm.edit_sketch import find_closest_passage, tune_sketch
from tests.helpers import collect_by_key, make_df
from tests.llm import brute_force
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    generate_words,
    make_edge_case_documents,
    collect_and_check_passthrough,
)

BENCHMARK_ITEMS = [
    generate_words(length, seed=i) for i, length in enumerate([4, 12, 20, 20, 35, 70])
]


def benchmark(spark, texts):
    return documents(spark, texts).withColumnRenamed("doc_id", "item_id")


def apply_random_edits(words, n_edits, rng):
    words = list(words)
    for _ in range(n_edits):
        pos = rng.randrange(len(words))
        words[pos : pos + 1] = rng.choice([[], ["other"], ["added", words[pos]]])
    return words


@settings(deadline=None, database=None, derandomize=True)
@given(st.lists(st.integers(0, 3), min_size=1), st.lists(st.integers(0, 3)))
def test_bit_parallel_edit_distance_matches_dynamic_programming(item, text):
    assert find_closest_passage(item, text) == brute_force.closest_passage(item, text)


def test_embedding_separates_near_duplicates_from_unrelated_items():
    items = np.random.default_rng(0).integers(1, 2**64, (2, 40), np.uint64)
    shifted = np.append(np.delete(items[0], 3), np.uint64(7))
    sketch = tune_sketch(items, max_edits=8, recall=0.99, seed=1)
    original, unrelated, edited = sketch.embed(np.vstack([items, shifted])).T
    assert np.mean(items[0] != shifted) > 0.9 > 0.4 > np.mean(original != edited)
    assert np.mean(original != unrelated) > 0.9


@pytest.mark.parametrize(
    "max_block_bytes", [2**20, 900], ids=["one block", "several blocks"]
)
def test_finds_edited_items_with_exact_edit_distance(spark, max_block_bytes):
    rng, texts = random.Random(1), []
    for doc_id in range(240):
        item = BENCHMARK_ITEMS[doc_id % len(BENCHMARK_ITEMS)]
        prefix, suffix = (
            generate_words(rng.choice([0, 3, 30]), rng.random()) for _ in range(2)
        )
        texts.append(
            prefix
            + apply_random_edits(item, rng.randint(0, len(item) // 3), rng)
            + suffix
        )
    expected = {
        (doc_id, item_id, *closest)
        for doc_id, text in enumerate(texts)
        for item_id, item in enumerate(BENCHMARK_ITEMS)
        if (closest := brute_force.closest_passage(item, text))[0] <= len(item) // 5
    }
    docs = documents(spark, map(" ".join, texts))
    items = benchmark(spark, map(" ".join, BENCHMARK_ITEMS))
    rows = find_contamination(docs, items, max_block_bytes=max_block_bytes).collect()
    actual = {(row.doc_id, *match) for row in rows for match in row.matches}
    assert actual <= expected and len(actual) >= 0.99 * len(expected) > 100
    assert all(distance > 0 for _, _, distance, _ in expected - actual)


def test_searches_edge_case_rows_in_full_ignoring_case_and_punctuation(spark):
    item = " ".join(BENCHMARK_ITEMS[2])
    clean_text = generate_text(200_000, seed=9)
    reformatted = ",\n".join(BENCHMARK_ITEMS[2]).upper()
    halves = [" ".join(BENCHMARK_ITEMS[2][:10]), " ".join(BENCHMARK_ITEMS[2][10:])]
    contaminated = [f"{clean_text} {item}", reformatted, reformatted]
    docs = make_edge_case_documents(
        spark, [*EDGE_CASE_TEXTS, clean_text, *halves, *contaminated]
    )
    item_rows = [
        (7, item),
        (7, item),
        (8, None),
        (9, "?!"),
        (None, " ".join(BENCHMARK_ITEMS[4])),
    ]
    result_df = find_contamination(
        docs, make_df(spark, item_rows, "item_id long, text string")
    )
    *clean_rows, long_row, reformatted_row, duplicate_row = (
        collect_and_check_passthrough(result_df, "matches")
    )
    assert {(row.contaminated, len(row.matches)) for row in clean_rows} == {(False, 0)}
    assert long_row.contaminated and long_row.matches == [(7, 0, 200_020)]
    assert reformatted_row.matches == duplicate_row.matches == [(7, 0, 20)]


def test_short_items_require_exact_match(spark):
    docs = documents(spark, ["one", "a b", "b a", "someone"])
    result_df = find_contamination(docs, benchmark(spark, ["one", "a b"]))
    assert collect_by_key(result_df, "doc_id", "contaminated") == {
        0: True,
        1: True,
        2: False,
        3: False,
    }


def test_handles_empty_documents_or_benchmark(spark):
    assert (
        find_contamination(documents(spark, []), benchmark(spark, ["a"])).collect()
        == []
    )
    result_df = find_contamination(documents(spark, ["a"]), benchmark(spark, []))
    assert not result_df.first().contaminated
