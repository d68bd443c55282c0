"""Test exact deduplication against handwritten cases and a pure-Python reference."""

import hashlib
import random
import re
from collections import Counter, defaultdict

import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.corpus import LONG_TEXT, corpus, with_conflicting_columns
from waitscope.llm import exact_dedup
from waitscope.sources.tables import create_literal_table

ROWS = [
    (5, "a b"),
    (3, "a \t\n b"),
    (9, "a\x0bb"),
    (4, "a b "),
    (6, "A b"),
    (7, "a\u00a0b"),
    (2, None),
    (1, ""),
    (8, LONG_TEXT),
    (8, LONG_TEXT),
    (None, "a b"),
    (None, "alone"),
]


@pytest.mark.parametrize("counters", [1, 3, 4096])
def test_duplicate_groups_are_independent_of_heavy_hitters(spark, counters):
    groups_df = exact_dedup.find_duplicate_groups(
        with_conflicting_columns(corpus(spark, ROWS)), counters
    )
    rows = groups_df.collect()
    assert Counter(row[:4] for row in rows) == {
        (3, 3, 4, True): 1,
        (5, 3, 4, False): 1,
        (9, 3, 4, False): 1,
        (None, 3, 4, False): 1,
        (4, 4, 1, True): 1,
        (6, 6, 1, True): 1,
        (7, 7, 1, True): 1,
        (1, 1, 2, True): 1,
        (2, 1, 2, False): 1,
        (8, 8, 2, True): 2,
        (None, None, 1, True): 1,
    }
    assert {r.text_sha256 for r in rows if r.keep_id == 3} == {
        hashlib.sha256(b"a b").hexdigest()
    }


@pytest.mark.parametrize("counters", [1, 4096])
def test_keeps_exactly_one_unmodified_row_per_text(spark, counters):
    docs = with_conflicting_columns(corpus(spark, ROWS))
    deduplicated_df = exact_dedup.drop_exact_duplicates(docs, counters)
    assert deduplicated_df.columns == docs.columns
    rows = deduplicated_df.collect()
    assert Counter(row.doc_id for row in rows) == Counter([1, 3, 4, 6, 7, 8, None])
    assert set(rows) <= set(docs.collect())


def test_returns_only_verified_heavy_hitters(spark):
    digests = (
        [b"third"] * 300
        + [b"ninth"] * 100
        + [b"few"] * 60
        + [b"%d" % n for n in range(440)]
    )
    random.Random(1).shuffle(digests)
    digests_df = create_literal_table(
        spark, {"doc_id": "bigint", "digest": "binary"}, enumerate(digests)
    )
    assert sorted(
        exact_dedup.find_heavy_hitters(digests_df.repartition(7), 9).collect()
    ) == [
        (b"ninth", digests.index(b"ninth"), 100),
        (b"third", digests.index(b"third"), 300),
    ]


@given(
    st.lists(st.lists(st.binary(max_size=1), min_size=1), max_size=6), st.integers(1, 5)
)
def test_misra_gries_undercount_is_within_error_bound(batches, counters):
    record_batches = (pa.record_batch({"digest": batch}) for batch in batches)
    [summary] = exact_dedup._misra_gries(record_batches, counters)
    estimated_counts = dict(zip(*summary.to_pydict().values()))
    exact_counts = Counter(digest for batch in batches for digest in batch)
    assert len(estimated_counts) <= counters
    for digest, count in exact_counts.items():
        assert (
            0
            <= count - estimated_counts.get(digest, 0)
            <= exact_counts.total() / (counters + 1)
        )


def test_empty_input_returns_no_rows(spark):
    assert exact_dedup.find_duplicate_groups(corpus(spark, [])).isEmpty()


def test_random_duplicates_match_reference_grouping(spark):
    rng, groups = random.Random(6), defaultdict(list)
    fragments = ["a", "a", "B", " ", "\t\n", "\x0b", "\u00a0"]
    rows = [
        (doc_id, "".join(rng.choices(fragments, k=rng.randrange(6))))
        for doc_id in range(1500, 0, -1)
    ]
    for doc_id, text in rows:
        groups[re.sub(r"[\x20\x09-\x0D]+", " ", text)].append(doc_id)
    expected = [
        (
            doc_id,
            min(ids),
            len(ids),
            doc_id == min(ids),
            hashlib.sha256(text.encode()).hexdigest(),
        )
        for text, ids in groups.items()
        for doc_id in ids
    ]
    actual_df = exact_dedup.find_duplicate_groups(
        corpus(spark, rows).repartition(3), counters=20
    )
    assert sorted(actual_df.collect()) == sorted(expected)
