"""Test the Merkle manifest against pure-Python reference trees."""

import hashlib
import random

import pytest
from pyspark.sql.functions import col

from tests.building import to_sorted_tuples
from tests.comparing import get_final_plan
from tests.llm.corpus import EDGE_CASE_TEXTS, with_conflicting_columns
from waitscope.llm import manifest
from waitscope.sources.tables import create_literal_table

COLUMNS = dict(zip(manifest.FIELDS, ["bigint", "string", "string", "bigint", "string"]))


def digest(*texts: str) -> str:
    return hashlib.sha256("".join(texts).encode()).hexdigest()


def plain_leaf(row: tuple) -> str:
    return digest(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row))


def reference_merkle_tree(
    nodes: list[str], fan_out: int
) -> tuple[str, list[list[tuple[str, str]]]]:
    """Return the root hash and each leaf's proof: its left and right siblings at every level."""
    proofs, positions = [[] for _ in nodes], range(len(nodes))
    while len(nodes) > 1:
        groups = [nodes[i : i + fan_out] for i in range(0, len(nodes), fan_out)]
        for proof, position in zip(proofs, positions):
            group, offset = groups[position // fan_out], position % fan_out
            proof.append(("".join(group[:offset]), "".join(group[offset + 1 :])))
        nodes, positions = [digest(*group) for group in groups], [
            position // fan_out for position in positions
        ]
    return nodes[0], proofs


def reference_entries(rows: list[tuple], fan_out: int = 3) -> list[tuple]:
    """Return the expected (row, leaf, subroot, root, proof) tuple for each row."""
    sources = sorted(
        {row[1] for row in rows}, key=lambda s: (s is not None, (s or "").encode())
    )
    sorted_rows = sorted(
        rows, key=lambda row: (row[0] is not None, row[0], plain_leaf(row))
    )
    groups = [[row for row in sorted_rows if row[1] == source] for source in sources]
    trees = [
        reference_merkle_tree([*map(plain_leaf, group)], fan_out) for group in groups
    ]
    root, subroot_proofs = reference_merkle_tree(
        [subroot for subroot, _ in trees], fan_out
    )
    return [
        (row, plain_leaf(row), subroot, root, proof + subroot_proof)
        for group, (subroot, proofs), subroot_proof in zip(
            groups, trees, subroot_proofs
        )
        for row, proof in zip(group, proofs)
    ]


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    rng = random.Random(11)
    names = [None, "", "-", "a", "B", "é", "\uffff", "🙂", "=", "web", "hot"]
    sizes = [2, 1, 3, 4, 9, 10, 27, 28, 1, 13, 250]
    sources = [name for name, size in zip(names, sizes) for _ in range(size)]
    texts = [*EDGE_CASE_TEXTS, *(f"line\n{i}" for i in range(len(sources)))]
    doc_ids = rng.sample(range(-400, 4000), len(sources))
    base_rows = [
        (doc_id, source, rng.choice(["en", "", None]), rng.choice([0, -5, None]), text)
        for doc_id, source, text in zip(doc_ids, sources, texts)
    ]
    return [
        *base_rows,
        base_rows[-1],
        (*base_rows[-2][:4], "other text"),
        (None, "hot", None, None, None),
    ]


@pytest.fixture(scope="module")
def built(spark, rows) -> manifest.Manifest:
    return manifest.build_manifest(create_literal_table(spark, COLUMNS, rows))


@pytest.mark.parametrize(("fan_out", "tile_rows"), [(3, 9), (4, 20)])
def test_entries_match_reference_across_multiple_tiers(spark, rows, fan_out, tile_rows):
    docs = with_conflicting_columns(
        create_literal_table(spark, COLUMNS, rows)
    ).repartition(3)
    entries_df = manifest.build_manifest(
        docs, fan_out=fan_out, tile_rows=tile_rows
    ).entries()
    expected = [(*row[:2], *rest) for row, *rest in reference_entries(rows, fan_out)]
    actual = [
        (*entry[:5], [*map(tuple, entry.proof)]) for entry in entries_df.collect()
    ]
    assert sorted(actual, key=repr) == sorted(expected, key=repr)


def test_root_subroots_and_proof_digests_match_reference(rows, built):
    expected = reference_entries(rows)
    assert built.root() == expected[0][3]
    assert set(to_sorted_tuples(built.subroots())) == {
        (row[1], sum(other[1] == row[1] for other in rows), subroot)
        for row, _, subroot, *_ in expected
    }
    actual_df = built.entries().select("leaf", manifest.proof_digest(col("proof")))
    assert to_sorted_tuples(actual_df) == sorted(
        (e[1], digest(*map("".join, e[4]))) for e in expected
    )


def test_verification_detects_altered_missing_and_added_documents(spark, rows, built):
    altered = (*rows[20][:4], "forged")
    missing = rows[21]
    added = (5000, "web", "en", 1, "new")
    tampered_df = create_literal_table(
        spark, COLUMNS, [*rows[:20], altered, added, *rows[22:]]
    )
    results = built.verify(tampered_df).collect()
    [proof] = [entry[4] for entry in reference_entries(rows) if entry[0] == rows[20]]
    tampered_root = plain_leaf(altered)
    for left_siblings, right_siblings in proof:
        tampered_root = digest(left_siblings, tampered_root, right_siblings)
    failures = {row.doc_id: row.folded_root for row in results if not row.verified}
    assert failures == {altered[0]: tampered_root, missing[0]: None} and len(
        results
    ) == len(rows)
    assert to_sorted_tuples(built.unlisted(tampered_df), "doc_id") == [
        (altered[0],),
        (5000,),
    ]


def test_all_levels_of_a_tile_share_one_shuffle(built):
    plan = get_final_plan(built.entries())
    assert "lag(" in plan and "lead(" in plan and "collect_list" not in plan
    assert plan.count("Exchange hashpartitioning") == 2


def test_single_leaf_is_root_and_empty_input_has_no_root(spark):
    row = (1, None, None, None, None)
    [entry] = (
        manifest.build_manifest(create_literal_table(spark, COLUMNS, [row]))
        .entries()
        .collect()
    )
    assert entry[2:] == (*[digest("1:1----")] * 3, [])
    empty_manifest = manifest.build_manifest(create_literal_table(spark, COLUMNS))
    assert empty_manifest.root() is None and empty_manifest.entries().collect() == []
