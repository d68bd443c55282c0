"""Test source mixing against hand-computed targets and a reference van der Corput sequence."""

import random
import re
from collections import Counter, defaultdict
from operator import itemgetter

import pytest
from pyspark.sql.functions import create_map, lit

from tests.comparing import get_final_plan
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    corpus,
    split_lowercase_words,
    with_conflicting_columns,
)
from waitscope.llm import mixing
from waitscope.sources.tables import create_literal_table

WEIGHTS = {"small": 3.0, "large": 1.0, None: 2.0, "blank": 1.0, "unwanted": 0.0}


def make_mix_plan(docs, weights=WEIGHTS, volume=1.5, block_words=16) -> mixing.MixPlan:
    columns = {"source": "string", "weight": "double"}
    weights_df = create_literal_table(docs.sparkSession, columns, weights.items())
    return mixing.plan_mix(
        mixing.compute_document_sizes(docs), weights_df, volume, 2, block_words
    )


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    """Return shuffled document rows from sources of 210, 4200, 1470, 0 and 120 words."""
    sources = ["small"] + ["large"] * 20 + [None] * 7
    doc_specs = [(size, source) for source in sources for size in range(1, 21)]
    doc_specs += [(0, "blank"), (0, "large"), (100, "unwanted"), (20, "unlisted")]
    random.Random(14).shuffle(doc_specs)
    return [
        (doc_id, "word " * size, source)
        for doc_id, (size, source) in enumerate(doc_specs)
    ]


def test_sources_meet_targets_and_excess_is_redistributed(spark, rows):
    # 0.7 of 6000 words is 4200. The small source is capped at 420, and the rest is split 1:2.
    usage = make_mix_plan(corpus(spark, rows), volume=0.7).usage().collect()
    expected = {
        "small": 420,
        "large": 1260,
        None: 2520,
        "blank": 0,
        "unwanted": 0,
        "unlisted": 0,
    }
    assert {row.source: row.target for row in usage} == pytest.approx(expected)
    assert {
        s: sum(row.taken for row in usage if row.source == s) for s in expected
    } == expected
    assert len(usage) == len(rows)
    epoch_bounds = {"small": (2, 2), "large": (0, 1), None: (1, 2)}
    for row in usage:
        min_epochs, max_epochs = epoch_bounds.get(row.source, (0, 0))
        assert min_epochs * row.size <= row.taken <= max_epochs * row.size


def test_blocks_are_full_and_independent_of_partitioning_and_bucketing(
    spark, rows, monkeypatch
):
    spans = sorted(make_mix_plan(corpus(spark, rows)).spans.collect())
    blocks = defaultdict(list)
    for span in spans:
        assert span.position == sum(previous.n_words for previous in blocks[span.slot])
        assert span.first_word + span.n_words <= span.size
        blocks[span.slot].append(span)
    assert list(blocks) == list(range(len(blocks)))
    assert all(len({span.source for span in block}) == 1 for block in blocks.values())
    assert (
        sum(sum(span.n_words for span in block) != 16 for block in blocks.values()) <= 3
    )

    monkeypatch.setattr(mixing, "_BUCKET_DOCUMENTS", 3)
    assert (
        sorted(make_mix_plan(corpus(spark, rows[::-1]).repartition(5)).spans.collect())
        == spans
    )


def test_schedule_matches_van_der_corput_sequence_and_stays_balanced(spark):
    blocks = {"a": 1500, "b": 7, "c": 0, "d": 993}
    columns = {"source": "string", "blocks": "bigint", "first_point": "bigint"}
    targets = create_literal_table(
        spark, columns, zip(blocks, blocks.values(), (0, 1500, 1507, 1507))
    )
    source_by_point = [source for source, count in blocks.items() for _ in range(count)]
    points = (int(f"{n:012b}"[::-1], 2) for n in range(4096))
    expected, scheduled_counts = [], Counter()
    for slot, source in enumerate(
        source_by_point[point] for point in points if point < 2500
    ):
        expected.append((slot, source, scheduled_counts[source]))
        scheduled_counts[source] += 1
        assert abs(scheduled_counts[source] - (slot + 1) * blocks[source] / 2500) < 4
    assert sorted(mixing.schedule_slots(targets, 2500).collect()) == expected


def test_schedule_is_never_broadcast(spark, rows):
    joins = re.findall(
        r"(\w+Join) .*block#", get_final_plan(make_mix_plan(corpus(spark, rows)).spans)
    )
    assert joins == ["SortMergeJoin"]


def test_returns_full_documents_in_mix_order(spark, rows):
    docs = with_conflicting_columns(corpus(spark, rows))
    mix = make_mix_plan(docs)
    mixed_df = mix.documents(docs)
    assert mixed_df.columns == docs.columns
    ordered_ids = [
        span.doc_id for span in sorted(mix.spans.collect()) if span.first_word == 0
    ]
    assert [row[:3] for row in mixed_df.collect()] == [
        rows[doc_id] for doc_id in ordered_ids
    ]


def test_edge_case_and_duplicate_rows_when_volume_exceeds_all_caps(spark):
    rows = [*enumerate(EDGE_CASE_TEXTS), (3, "one"), (None, "no id")]
    docs = corpus(spark, rows)
    mix = make_mix_plan(docs, volume=5, block_words=2048)
    expected_usage = Counter(
        (doc_id, 2 * len(split_lowercase_words(text))) for doc_id, text in rows
    )
    assert (
        Counter((row.doc_id, row.taken) for row in mix.usage().collect())
        == expected_usage
    )
    copy_counts = Counter(row.doc_id for row in mix.documents(docs).collect())
    assert copy_counts == Counter(
        2 * [doc_id for doc_id, text in rows if split_lowercase_words(text)]
    )


def test_duplicate_rows_are_reported_and_capped_individually(spark):
    usage = (
        make_mix_plan(corpus(spark, [(1, "a b c d")] * 5).repartition(3))
        .usage()
        .collect()
    )
    assert {row[:4] for row in usage} == {(1, 4, 20, 30.0)}
    assert sorted(row.taken for row in usage) == [4, 4, 6, 8, 8]


def test_same_size_texts_with_duplicate_or_null_ids_stay_distinct(spark):
    rows = [(None, "a b"), (None, "c d"), (1, "e f"), (1, "g h"), *[(2, "i j")] * 3000]
    docs = corpus(spark, rows)
    mixed_df = make_mix_plan(docs, volume=2).documents(docs)
    assert Counter(row[:2] for row in mixed_df.collect()) == Counter(2 * rows)


def test_preserves_rows_that_differ_only_in_extra_columns(spark):
    columns = {"doc_id": "bigint", "text": "string", "source": "string"}
    rows = [
        (1, "a b", "web", *rest) for rest in [("en", None), ("fr", None), (None, "en")]
    ]
    docs = create_literal_table(
        spark, columns | {"lang": "string", "dialect": "string"}, [*rows, rows[0]]
    )
    docs = docs.withColumn("tags", create_map(lit("lang"), "lang"))
    mixed_df = make_mix_plan(docs, {"web": 1.0}, volume=2).documents(
        docs.withColumn("later", lit(1))
    )
    assert Counter(row[:5] for row in mixed_df.collect()) == Counter(
        2 * [*rows, rows[0]]
    )


def test_sampled_word_counts_match_sequential_scan_of_shuffled_epochs(spark, rows):
    docs = corpus(spark, rows)
    hash_exprs = [
        f"xxhash64({mixing.SEED}, {epoch}L, doc_id, xxhash64(text))" for epoch in (0, 1)
    ]
    hashed_rows = docs.selectExpr("doc_id", *hash_exprs).collect()
    remaining = Counter({"small": 420, "large": 1260, None: 2520})
    expected = Counter()
    for epoch in (0, 1):
        for doc_id, *_ in sorted(hashed_rows, key=itemgetter(1 + epoch)):
            _, text, source = rows[doc_id]
            word_count = min(len(text.split()), remaining[source])
            expected[doc_id] += word_count
            remaining[source] -= word_count
    assert {
        row.doc_id: row.taken
        for row in make_mix_plan(docs, volume=0.7).usage().collect()
    } == expected


def test_empty_corpus_returns_no_rows(spark):
    assert make_mix_plan(corpus(spark, [])).usage().isEmpty()
