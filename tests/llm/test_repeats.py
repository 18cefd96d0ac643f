"""Byte- and word-level substring deduplication, checked against brute-force window counts."""

import random
from itertools import compress

import pytest

from claimsift.llm import substring_dedup
from claimsift.llm.substring_dedup import remove_repeated_words
from claimsift.llm.suffix_dedup import remove_repeated_bytes
from tests.llm import brute_force
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    generate_words,
    make_edge_case_documents,
    collect_and_check_passthrough,
)


def generate_sequences_with_repeats(alphabet, window, seed):
    """Generate periodic sequences and sequences sharing substrings near the window length."""
    rng = random.Random(seed)
    common = rng.choices(alphabet, k=6 * window)
    sequences = [alphabet[:1] * size for size in (window - 1, window)]
    sequences += [alphabet[1:2] * (window + 1), alphabet[:3] * window]
    for size in (window - 1, window, window + 1, 2 * window):
        shared = rng.choices(alphabet, k=size)
        sequences += [shared + alphabet[:1] + common[:9], shared + alphabet[1:2]]
        sequences.append(common[:7] + shared)
    for _ in range(12):
        start, size = rng.randrange(4 * window), rng.randrange(window // 2, 2 * window)
        prefix, suffix = (
            rng.choices(alphabet, k=rng.randrange(window)) for _ in range(2)
        )
        sequences.append(prefix + common[start : start + size] + suffix)
    return sequences


def assert_bytes_removed(rows, window):
    texts = [(row.text or "").encode() for row in rows]
    for row, text, removed in zip(
        rows, texts, brute_force.find_repeated_positions(texts, window)
    ):
        assert row.removed_spans == brute_force.flags_to_spans(removed)
        assert (row.n_bytes, row.n_removed) == (len(text), sum(removed))
        assert row.kept_bytes == bytes(compress(text, (not flag for flag in removed)))


def assert_words_removed(rows, window):
    texts = [tuple(brute_force.split_words(row.text)) for row in rows]
    for row, words, removed in zip(
        rows, texts, brute_force.find_repeated_positions(texts, window)
    ):
        assert row.removed_spans == brute_force.flags_to_spans(removed)
        assert (row.n_words, row.n_removed) == (len(words), sum(removed))
        assert row.kept_text == " ".join(
            compress(words, (not flag for flag in removed))
        )


@pytest.mark.parametrize(
    "alphabet, window", [("abc", 9), ("abcdefgh é漢", 60), ("abcdef ", 400)]
)
def test_repeated_bytes_are_found_across_batches_and_partitions(
    spark, in_tiny_pieces, alphabet, window
):
    texts = [
        "".join(letters)
        for letters in generate_sequences_with_repeats(
            list(alphabet), window, seed=window
        )
    ]
    assert_bytes_removed(
        remove_repeated_bytes(documents(spark, texts), window).collect(), window
    )


@pytest.mark.parametrize("n_words, window", [(500, 1), (3, 8), (30, 35)])
def test_repeated_words_are_found_across_chunks_and_shards(
    spark, in_tiny_pieces, monkeypatch, n_words, window
):
    monkeypatch.setattr(substring_dedup, "CHUNK_BYTES", 500)
    monkeypatch.setattr(substring_dedup, "SHARD_BYTES", 900)
    rng = random.Random(0)
    sequences = generate_sequences_with_repeats(
        generate_words(n_words, 1), window, seed=window
    )
    texts = [
        "".join(word + rng.choice([" ", "\n", " \t"]) for word in seq)
        for seq in sequences
    ]
    assert_words_removed(
        remove_repeated_words(documents(spark, texts), window).collect(), window
    )


@pytest.fixture(scope="module")
def untidy(spark):
    long_text, duplicate, split_text = (
        generate_text(n, seed=n) for n in (90_000, 70, 60)
    )
    halves = [
        split_text[: len(split_text) // 2],
        split_text[len(split_text) // 2 :],
        split_text,
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        f"{long_text} {long_text[5000:6000]}",
        *[duplicate] * 40,
        *halves,
        long_text[-500:],
    ]
    return make_edge_case_documents(spark, texts)


def test_removes_repeated_bytes_from_edge_case_rows(untidy):
    rows = collect_and_check_passthrough(remove_repeated_bytes(untidy), "removed_spans")
    assert len(rows) == untidy.count()
    assert_bytes_removed(rows, 400)


def test_removes_repeated_words_from_edge_case_rows(untidy):
    rows = collect_and_check_passthrough(
        remove_repeated_words(untidy), "removed_spans", "n_words"
    )
    assert len(rows) == untidy.count()
    assert_words_removed(rows, 35)


@pytest.mark.parametrize("remove", [remove_repeated_bytes, remove_repeated_words])
@pytest.mark.parametrize("texts", [[], [None, ""]], ids=["no rows", "no text"])
def test_removes_nothing_from_empty_input(spark, remove, texts):
    assert [row.n_removed for row in remove(documents(spark, texts)).collect()] == [
        0
    ] * len(texts)
