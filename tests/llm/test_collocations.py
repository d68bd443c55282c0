"""Test phrase counts and scores against a pure-Python reference, and the trie against a Counter."""

import random
import re
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.building import to_sorted_tuples
from tests.llm.corpus import EDGE_CASE_TEXTS, generate_text, with_conflicting_columns
from waitscope.llm import arrays, collocations
from waitscope.llm.collocations import PhraseCounts, top_collocations, count_phrases
from waitscope.llm.hat_trie import Counts, HatTrie, merge_runs
from waitscope.sources.tables import create_literal_table


def documents(spark, rows):
    return create_literal_table(spark, {"lang": "string", "text": "string"}, rows)


def reference_counts(rows, min_count: int, max_words: int = 5) -> tuple[dict, Counter]:
    counts, totals = Counter(), Counter()
    for lang, text in rows:
        lang = "und" if lang is None else lang
        for segment in re.split(
            r"[.,;:!?\x0A-\x0D]", (text or "").encode().lower().decode()
        ):
            words = re.findall(r"[^\x20\x09]+", segment)
            totals[lang] += len(words)
            for size in range(1, max_words + 1):
                counts.update(
                    (lang, *words[i : i + size]) for i in range(len(words) - size + 1)
                )
    return {key: count for key, count in counts.items() if count >= min_count}, totals


def reference_ranking(
    counts: dict, totals: Counter, limit: int, percent: int
) -> list[tuple]:
    subsumed = {
        (lang, *words[start:end])
        for (lang, *words), count in counts.items()
        for end in range(1, len(words) + 1)
        for start in range(end)
        if end - start < len(words)
        and 100 * count >= percent * counts[lang, *words[start:end]]
    }
    ranked = []
    for lang, total_words in totals.items():
        scored = []
        for phrase_lang, *words in counts.keys() - subsumed:
            if phrase_lang == lang and len(words) > 1:
                phrase_count, splits = counts[lang, *words], range(1, len(words))
                split_counts = [
                    (counts[lang, *words[:k]], counts[lang, *words[k:]]) for k in splits
                ]
                scores = [
                    1000 * phrase_count * total_words // (left * right)
                    for left, right in split_counts
                ]
                min_score = min(scores)
                scored.append(
                    (
                        " ".join(words),
                        phrase_count,
                        *split_counts[scores.index(min_score)],
                        total_words,
                        min_score,
                    )
                )
        scored.sort(key=lambda row: (-row[-1], -row[1], row[0].encode()))
        ranked += [(lang, rank, *row) for rank, row in enumerate(scored[:limit], 1)]
    return sorted(ranked)


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    rng = random.Random(5)
    phrases = [
        "New York CITY hall of fame",
        "ha ha ha ha ha ha ha",
        "é 🙂\t\uffff z",
        "Ünï code; no",
    ]
    texts = [
        f"{generate_text(rng, 50, 60)} {rng.choice(phrases)}\n{generate_text(rng, 20, 60)}"
        for _ in range(150)
    ]
    texts += [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS[:-1] * 15]
    return [(rng.choice(["en", "en", "", "und", None]), text) for text in texts]


@pytest.fixture(scope="module")
def counted(spark, rows) -> PhraseCounts:
    return count_phrases(with_conflicting_columns(documents(spark, rows)), min_count=4)


def counts_to_dict(counts: PhraseCounts) -> dict:
    return {(lang, *words): count for lang, words, count in counts.phrases.collect()}


def test_counts_match_reference(rows, counted):
    counts, totals = reference_counts(rows, 4)
    assert counts_to_dict(counted) == counts and counted.phrases.count() == len(counts)
    assert dict(counted.totals.collect()) == totals


@pytest.mark.parametrize(("limit", "percent"), [(100_000, 100), (25, 60)])
def test_ranking_matches_reference(rows, counted, limit, percent):
    actual_df = top_collocations(
        collocations.score_collocations(counted, percent), limit
    )
    assert to_sorted_tuples(actual_df) == reference_ranking(
        *reference_counts(rows, 4), limit, percent
    )


def test_counts_unchanged_with_saturated_filters_forced_spills_and_no_broadcast(
    spark, rows, monkeypatch
):
    overrides = {
        "FILTER_CELLS": 1,
        "TRIE_BYTES": 0,
        "BLOCK_BYTES": 4000,
        "PARTITION_WORDS": 700,
    }
    for name, value in overrides.items():
        monkeypatch.setattr(collocations, name, value)
    monkeypatch.setattr("waitscope.plans.joins.MEASURED_MAX_BYTES", -1)
    actual = count_phrases(
        documents(spark, rows).repartition(3), min_count=2, max_words=3
    )
    assert counts_to_dict(actual) == reference_counts(rows, 2, 3)[0]


def test_scores_are_exact_when_products_exceed_64_bits(spark):
    phrase_count = 10**13 + 7
    left = 3 * 10**13 + 1
    right = 7 * 10**13 + 3
    total_words = 9 * 10**15 + 11
    columns = {"lang": "string", "words": "array<string>", "count": "bigint"}
    phrases = [
        ("en", ["a"], left),
        ("en", ["b"], right),
        ("en", ["a", "b"], phrase_count),
    ]
    totals = create_literal_table(
        spark, {"lang": "string", "n": "bigint"}, [("en", total_words)]
    )
    scored_df = collocations.score_collocations(
        PhraseCounts(create_literal_table(spark, columns, phrases), totals)
    )
    assert to_sorted_tuples(scored_df) == [
        (
            "en",
            "a b",
            phrase_count,
            left,
            right,
            total_words,
            1000 * phrase_count * total_words // (left * right),
        )
    ]


@pytest.mark.parametrize("texts", [[], [None, "", " .,\n"]])
def test_corpus_without_words_returns_no_phrases(spark, texts):
    counts = count_phrases(
        documents(spark, [(None, text) for text in texts]), 1, max_words=3
    )
    assert top_collocations(collocations.score_collocations(counts), 5).collect() == []


@settings(deadline=None)
@given(st.data(), st.integers(1, 4), st.sampled_from([0, 4000, 10**9]))
def test_trie_spills_sorted_runs_that_merge_to_exact_counts(data, width, budget):
    word_ids = st.sampled_from([0, 0, 0, 1, 2, 255, 256, 2**62]) | st.integers(0, 40)
    phrases = st.lists(st.tuples(*[word_ids] * width), min_size=20, max_size=80)
    batches = data.draw(st.lists(phrases, min_size=1, max_size=4))
    trie = HatTrie(width, budget, slots=8)
    runs = [run for batch in batches for run in trie.add(np.array(batch).T)] + [
        *trie.spill()
    ]
    for run in runs:
        keys = [*map(tuple, run.keys.T)]
        assert keys == sorted(set(keys))
    merged = merge_runs(runs)
    expected = Counter(phrase for batch in batches for phrase in batch)
    assert [*zip(map(tuple, merged.keys.T), merged.counts)] == sorted(expected.items())


def test_frequent_prefix_bursts_into_subtree_and_spills_as_single_run():
    trie = HatTrie(2, budget=10**9, slots=16)
    assert not [*trie.add(np.array([[7] * 100, range(100, 0, -1)]))]
    [run] = trie.spill()
    assert run.keys[1].tolist() == list(range(1, 101))


def test_phrases_with_skewed_first_word_are_spread_across_partitions():
    word_id = 1000 << 6 | 16
    run = Counts(np.array([[word_id] * 2**16, range(2**16)]), np.ones(2**16, np.int64))
    chunks = collocations._split_run_by_partition(run, stretch=1024)["run"].to_pylist()
    sizes = [len(arrays.decompress_ints(chunk)) // 3 for chunk in chunks]
    assert sum(sizes) == 2**16 and max(sizes) < 1200
