"""Test language model scores against a Counter-based reference model and on held-out text."""

import math
import random
from collections import Counter

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import expr, lit

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    index_by_id,
    corpus,
    split_lowercase_words,
    with_conflicting_columns,
)
from waitscope.llm import language_model, ngram_counts
from waitscope.llm.batches import flatten_bytes, list_offsets
from waitscope.llm.language_model import document_role, fit_weights, score_documents

IS_TRAINING = "doc_id % 5 <> 1"


def generate_markov_text(rng: random.Random, num_words: int) -> str:
    """Generate text from a Markov chain in which each word has two likely successors."""
    word_ids = [rng.randrange(60)]
    while len(word_ids) < num_words:
        successor_id = (word_ids[-1] * 7 + rng.randrange(2)) % 60
        word_ids.append(successor_id if rng.random() < 0.8 else rng.randrange(200))
    return " ".join(f"W{word_id}" for word_id in word_ids)


def ngrams(text: str | None, order: int) -> list[tuple]:
    tokens = (
        ["start of text"] * (order - 1) + split_lowercase_words(text) + ["end of text"]
    )
    return [tuple(tokens[i : i + order]) for i in range(len(tokens) - order + 1)]


class ReferenceModel:
    def __init__(self, texts: list[str | None], order: int):
        self.order = order
        self.counts = Counter(
            g[n:] for t in texts for g in ngrams(t, order) for n in range(order)
        )
        self.contexts = Counter(ngram[:-1] for ngram in self.counts.elements())
        self.vocabulary = sum(len(ngram) == 1 for ngram in self.counts)

    def probability(self, ngram: tuple, weights: np.ndarray) -> float:
        interpolated = 1 / (self.vocabulary + 1)
        for n in range(self.order):
            suffix = ngram[-n - 1 :]
            if context_count := self.contexts[suffix[:-1]]:
                weight = weights[n][context_count.bit_length()]
                interpolated = (
                    weight * self.counts[suffix] / context_count
                    + (1 - weight) * interpolated
                )
        return interpolated

    def score(self, text: str | None, weights: np.ndarray) -> float:
        return sum(
            math.log10(self.probability(g, weights)) for g in ngrams(text, self.order)
        )


@pytest.fixture(scope="module")
def texts() -> list[str]:
    rng = random.Random(9)
    return [generate_markov_text(rng, rng.randint(1, 90)) for _ in range(400)]


def train_weights(docs, order: int) -> np.ndarray:
    counts = ngram_counts.count_ngrams(docs, document_role(expr(IS_TRAINING)), order)
    return fit_weights(counts, order)


@pytest.mark.parametrize("order", [1, 3, 4])
def test_scores_match_reference_model(spark, texts, monkeypatch, order):
    monkeypatch.setattr(ngram_counts, "SHARD_TOKENS", 30_000)
    monkeypatch.setattr(ngram_counts, "BLOCK_TEXT_BYTES", 10_000)
    rows = [*enumerate([*EDGE_CASE_TEXTS, *texts]), (10, texts[1])]
    docs = with_conflicting_columns(corpus(spark, rows)).repartition(3)
    weights = train_weights(docs, order)
    model = ReferenceModel([text for doc_id, text in rows if doc_id % 5 != 1], order)
    scored = score_documents(docs, expr(IS_TRAINING), order).collect()
    assert sorted(row.doc_id for row in scored) == sorted(doc_id for doc_id, _ in rows)
    total_tokens = model.contexts[()]
    for row in scored:
        text = rows[row.doc_id][1]
        counts = [model.counts[ngram] for ngram in ngrams(text, 1)]
        base_score = sum(
            math.log10((c + 0.5) / (total_tokens + 0.5 * (model.vocabulary + 1)))
            for c in counts
        )
        assert row[1:4] == (len(counts), sum(map(bool, counts)), total_tokens)
        assert row[4:] == pytest.approx(
            (base_score, model.score(text, weights)), rel=1e-9
        )


def test_weights_maximize_held_out_likelihood_and_probabilities_sum_to_one(
    spark, texts
):
    docs = corpus(spark, enumerate(texts))
    roles = docs.select("text", document_role(expr(IS_TRAINING))).collect()
    model = ReferenceModel(
        [text for text, role in roles if role == ngram_counts.RETAINED], 2
    )
    weights = train_weights(docs, 2)

    def log_likelihood(candidate_weights: np.ndarray) -> float:
        return sum(
            model.score(text, candidate_weights)
            for text, role in roles
            if role == ngram_counts.DELETED
        )

    for power in (0.6, 1.6):
        assert log_likelihood(weights) > log_likelihood(
            np.stack([weights[0], weights[1] ** power])
        )
    words = [ngram[0] for ngram in model.counts if len(ngram) == 1] + ["never seen"]
    for context in ("w7", "start of text", "never seen"):
        assert sum(
            model.probability((context, w), weights) for w in words
        ) == pytest.approx(1)


def test_held_out_text_scores_above_unigram_baseline_and_reordered_text(spark, texts):
    words = generate_markov_text(random.Random(10), 200).split()
    rows = [*enumerate(texts), (1001, " ".join(words)), (1006, " ".join(sorted(words)))]
    scored = index_by_id(score_documents(corpus(spark, rows), expr(IS_TRAINING)))
    assert scored[1001].base_score == pytest.approx(scored[1006].base_score)
    assert scored[1006].score < scored[1001].base_score < scored[1001].score


def test_expectation_maximization_finds_known_optimum():
    # 2 log(1 + 3w) + log(1 - w) is maximized at w = 5/9.
    histogram = np.array([1, 1]), np.array([4.0, 0.0]), np.array([2e9, 1e9])
    assert language_model.maximize_likelihood(*histogram)[1:3] == pytest.approx(
        [5 / 9, 0.5]
    )


@given(st.lists(st.lists(st.integers(0, 300) | st.integers(0, 2**53)), min_size=1))
def test_varint_encoding_round_trips_per_segment(segments):
    offsets = list_offsets(np.array([len(segment) for segment in segments]))
    encoded = ngram_counts._encode_varints(
        np.array(sum(segments, []), np.int64), offsets
    )
    for index, segment in enumerate(segments):
        assert (
            ngram_counts._decode_varints(
                flatten_bytes(encoded.slice(index, 1))[0]
            ).tolist()
            == segment
        )


def test_all_tokens_are_unknown_without_training_documents(spark):
    [row] = score_documents(
        corpus(spark, [(None, "two words")]), expr(IS_TRAINING)
    ).collect()
    assert row == (None, 3, 0, 0, 0.0, 0.0)


def test_empty_input_returns_no_rows(spark):
    assert score_documents(corpus(spark, []), lit(True)).isEmpty()
