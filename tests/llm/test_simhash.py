"""SimHash clustering, checked against a brute-force pairwise comparison of fingerprints."""

import random

import pytest

from claimsift.llm.components import find_connected_components
from claimsift.llm.simhash import find_near_duplicates, link_fingerprints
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


def generate_near_duplicate_fingerprints(n, seed):
    """Flip a few bits of earlier fingerprints to create chains, dense clusters and near misses."""
    rng = random.Random(seed)
    fingerprints = [0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(20))]
    while len(fingerprints) < n:
        flip_mask = sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 4)))
        fingerprints.append(rng.choice([0, rng.choice(fingerprints)]) ^ flip_mask)
    return dict(enumerate(dict.fromkeys(fingerprints)))


@pytest.mark.parametrize(
    "max_distance, max_shard_rows", [(2, 1000), (2, 3), (3, 20), (5, 1000)]
)
def test_shard_splitting_preserves_connected_components(
    spark, in_tiny_pieces, max_distance, max_shard_rows
):
    fingerprints = generate_near_duplicate_fingerprints(150, seed=max_distance)
    signed_rows = [
        (node, value - (value >> 63 << 64)) for node, value in fingerprints.items()
    ]
    nodes_df = make_df(spark, signed_rows, "node long, fingerprint long")
    edges = link_fingerprints(nodes_df, max_distance, max_shard_rows).collect()
    expected = brute_force.fingerprint_components(fingerprints, max_distance)
    assert brute_force.connected_components(fingerprints, edges) == expected


def test_connected_components_handle_long_chains_and_large_stars(spark):
    chain = random.Random(1).sample(range(40), 40)
    edges = [
        *zip(chain, chain[1:]),
        *((199, leaf) for leaf in range(100, 150)),
        (7, 7),
        (300, 300),
    ]
    expected = brute_force.connected_components(
        {node for edge in edges for node in edge}, edges
    )
    roots_df = find_connected_components(
        make_df(spark, edges * 2, "one long, other long")
    )
    assert collect_by_key(roots_df, "node", "parent") == {
        a: b for a, b in expected.items() if a != b
    }


def test_near_duplicates_get_min_doc_id_of_their_component(spark):
    words, texts = generate_words(1200, seed=1), []
    for step in range(40):
        words[29 * step] = "changed"
        texts.append(" ".join(words))
    texts += [*EDGE_CASE_TEXTS, "Two  Words", "two\nwords", "a b c d"]
    texts += [generate_text(50, seed) for seed in range(9)]
    fingerprints = dict(enumerate(map(brute_force.simhash, texts)))
    components = brute_force.fingerprint_components(fingerprints, 2)
    assert len(set(components.values())) < len(set(fingerprints.values()))

    rows = find_near_duplicates(documents(spark, texts)).collect()
    assert {row.doc_id: row.fingerprint % 2**64 for row in rows} == fingerprints
    assert {row.doc_id: row.component_id for row in rows} == components
    assert {row.doc_id for row in rows if row.is_representative} == set(
        components.values()
    )


def test_edge_case_rows_have_one_representative_per_component(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(100_000, seed=1),
        "twice",
        "twice",
        "other",
        "TWICE",
        "twice",
    ]
    rows = collect_and_check_passthrough(
        find_near_duplicates(make_edge_case_documents(spark, texts)), "fingerprint"
    )
    assert [row.fingerprint % 2**64 for row in rows] == [
        *map(brute_force.simhash, texts)
    ]
    for fingerprint in {row.fingerprint for row in rows}:
        group = [row for row in rows if row.fingerprint == fingerprint]
        min_doc_id = min(
            (row.doc_id for row in group if row.doc_id is not None), default=None
        )
        assert {row.component_id for row in group} == {min_doc_id}
        assert [row.doc_id for row in group if row.is_representative] == [min_doc_id]


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicates(documents(spark, [])).collect() == []
