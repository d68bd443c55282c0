"""Test SimHash near-deduplication against a brute-force all-pairs comparison."""

import random
from itertools import combinations

import numpy as np
import pytest
import xxhash
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    corpus,
    split_lowercase_words,
    generate_text,
    with_conflicting_columns,
)
from waitscope.llm import simhash
from waitscope.llm.components import find_component_roots, spanning_forest
from waitscope.sources.tables import create_literal_table

BIGINTS = st.integers(-(2**63), 2**63 - 1)


def to_signed_int64(bits: int) -> int:
    return (bits + 2**63) % 2**64 - 2**63


def reference_fingerprint(text: str | None) -> int:
    words = split_lowercase_words(text)
    shingles = [
        " ".join(words[i : i + 4]) for i in range(max(len(words) - 3, bool(words)))
    ]
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    hashes = np.array(hashes, np.uint64)
    return to_signed_int64(
        sum(1 << b for b in range(64) if 2 * (hashes >> b & 1).sum() > len(hashes))
    )


def find_near_pairs(fingerprints, max_distance: int) -> list[tuple[int, int]]:
    return [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if ((a ^ b) % 2**64).bit_count() <= max_distance
    ]


def reference_component_roots(edges) -> dict[int, int]:
    components = {}
    for a, b in edges:
        merged = components.get(a, {a}) | components.get(b, {b})
        components |= dict.fromkeys(merged, merged)
    return {
        node: min(component)
        for node, component in components.items()
        if node != min(component)
    }


def test_near_duplicate_groups_match_brute_force(spark):
    rng = random.Random(2)
    originals = [generate_text(rng, 300) for _ in range(10)]
    edited = [
        f"{text} {generate_text(rng, extra)}"
        for text in originals
        for extra in (0, 1, 3, 8, 20)
    ]
    texts = [*edited, *originals, *EDGE_CASE_TEXTS]
    fingerprints = [reference_fingerprint(text) for text in texts]
    roots = reference_component_roots(find_near_pairs(set(fingerprints), 4))
    groups = [roots.get(fingerprint, fingerprint) for fingerprint in fingerprints]
    assert len(roots) > 10

    docs = with_conflicting_columns(corpus(spark, [*enumerate(texts), (1, texts[1])]))
    expected = [
        (n, fingerprints[n], groups.index(groups[n])) for n in [*range(len(texts)), 1]
    ]
    assert sorted(simhash.find_near_duplicate_groups(docs).collect()) == sorted(
        expected
    )
    deduplicated_df = simhash.drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert {row.doc_id for row in deduplicated_df.collect()} == {
        component for *_, component in expected
    }


@pytest.mark.parametrize(
    ("distance", "reach", "tile_side"),
    [(4, None, 1024), (4, 1, 3), (4, 2, 50), (3, 0, 5), (6, 1, 9)],
)
def test_components_are_independent_of_grid_and_tile_size(
    spark, distance, reach, tile_side
):
    rng = random.Random(distance)

    def flip_random_bits(fingerprint: int, num_bits: int) -> int:
        return to_signed_int64(
            fingerprint ^ sum(1 << bit for bit in rng.sample(range(64), num_bits))
        )

    centers = [0, -1, *(to_signed_int64(rng.getrandbits(64)) for _ in range(300))]
    fingerprints = {
        *centers,
        *(
            flip_random_bits(center, distance + n % 2)
            for n, center in enumerate(centers)
        ),
    }
    fingerprints |= {
        flip_random_bits(centers[5], rng.randint(1, 5)) for _ in range(200)
    }
    fingerprints_df = create_literal_table(
        spark, {"fingerprint": "bigint"}, [[value] for value in fingerprints]
    )
    edges = simhash.find_near_duplicate_edges(
        fingerprints_df, distance, reach, tile_side
    ).collect()
    assert reference_component_roots(edges) == reference_component_roots(
        find_near_pairs(fingerprints, distance)
    )


def test_dense_cluster_produces_far_fewer_edges_than_pairs(spark):
    rows = [[1 << a | 1 << b] for a, b in combinations(range(40), 2)]
    fingerprints_df = create_literal_table(spark, {"fingerprint": "bigint"}, rows)
    assert simhash.find_near_duplicate_edges(fingerprints_df, 4).count() <= 8 * len(
        rows
    )


@given(BIGINTS, BIGINTS)
def test_manhattan_distance_is_lower_bound_on_hamming_distance(a, b):
    fingerprints = np.array([a, b])
    counts = simhash._segment_popcounts(fingerprints)
    unary = simhash._unary_encode_counts(fingerprints)
    manhattan = np.abs(counts[0] - counts[1]).sum()
    assert simhash._hamming_distance(unary[:1], unary[1:]) == manhattan
    assert manhattan <= ((a ^ b) % 2**64).bit_count()


@given(st.lists(st.tuples(st.integers(-20, 20), st.integers(-20, 20))))
def test_spanning_forest_preserves_connected_components(edges):
    forest = spanning_forest(np.array(edges, np.int64).reshape(-1, 2).T)
    assert dict(forest.T.tolist()) == reference_component_roots(edges)


def test_connected_components_of_long_chain_and_large_star(spark):
    chain = random.Random(3).sample(range(100), 100)
    edges = [(max(pair), min(pair)) for pair in zip(chain, chain[1:])]
    edges += [(1000, leaf) for leaf in range(500, 900)]
    edges_df = create_literal_table(
        spark, {"node": "bigint", "parent": "bigint"}, edges
    )
    assert dict(find_component_roots(edges_df).collect()) == reference_component_roots(
        edges
    )


def test_component_id_is_null_only_when_all_doc_ids_are_null(spark):
    docs = corpus(spark, [(None, "the same"), (4, "The  same"), (None, "another")])
    actual = (
        simhash.find_near_duplicate_groups(docs)
        .select("doc_id", "component_id")
        .collect()
    )
    assert set(actual) == {(None, 4), (4, 4), (None, None)}


def test_empty_corpus_returns_no_rows(spark):
    assert simhash.find_near_duplicate_groups(corpus(spark, [])).isEmpty()
