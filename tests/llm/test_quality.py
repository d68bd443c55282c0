"""Test the quality classifier on held-out documents and against the closed-form posterior."""

import random

import numpy as np
import pytest

from tests.comparing import get_final_plan
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    index_by_id,
    corpus,
    generate_text,
    with_conflicting_columns,
)
from waitscope.llm import quality
from waitscope.sources.tables import create_literal_table

# Synthetic corruptions used to generate low-quality test documents.
TEXT_CORRUPTIONS = (
    lambda text: text.upper().replace(" ", "!! "),
    lambda text: text.replace(" ", " | "),
    lambda text: " ".join([text.split()[0]] * len(text.split())),
    lambda text: text.replace(" ", "$$$ "),
)


def make_labels_df(spark, rows):
    return create_literal_table(spark, {"doc_id": "bigint", "quality": "int"}, rows)


@pytest.fixture(scope="module")
def texts() -> list[str]:
    """Generate 600 texts, corrupting every fifth one."""
    rng = random.Random(12)
    clean_texts = [generate_text(rng, rng.randint(15, 400)) for _ in range(600)]
    return [
        text if n % 5 else rng.choice(TEXT_CORRUPTIONS)(text)
        for n, text in enumerate(clean_texts)
    ]


def test_drops_unlabelled_low_quality_documents_and_keeps_clean_ones(spark, texts):
    docs = with_conflicting_columns(corpus(spark, enumerate(texts)))
    statistics = quality.compute_document_statistics(docs)
    model = quality.fit(
        statistics, make_labels_df(spark, [(n, int(n % 5 > 0)) for n in range(300)])
    )
    filtered_df = quality.drop_low_quality(docs, model)
    assert filtered_df.columns == docs.columns
    assert sorted(index_by_id(filtered_df)) == [n for n in range(600) if n % 5]
    accepted_df = quality.score_documents(statistics, model).filter("predicted = 1")
    assert index_by_id(filtered_df).keys() == index_by_id(accepted_df).keys()


def test_rows_with_duplicate_ids_are_classified_independently_without_shuffle(
    spark, texts
):
    statistics = quality.compute_document_statistics(corpus(spark, enumerate(texts)))
    model = quality.fit(
        statistics, make_labels_df(spark, [(n, int(n % 5 > 0)) for n in range(300)])
    )
    clean_rows = [(7, texts[1]), (7, texts[1]), (None, texts[2])]
    low_quality_rows = [(7, texts[0]), (None, texts[5]), (8, None), (9, "")]
    filtered_df = quality.drop_low_quality(
        corpus(spark, [*low_quality_rows, *clean_rows]), model
    )
    assert [row[:2] for row in filtered_df.collect()] == clean_rows
    assert "Exchange" not in get_final_plan(filtered_df)
    assert quality.drop_low_quality(corpus(spark, []), model).isEmpty()


def test_model_is_unchanged_when_labels_exceed_broadcast_threshold(
    spark, texts, monkeypatch
):
    docs = corpus(spark, enumerate(texts))
    labels = make_labels_df(spark, [(n, n % 2) for n in [*range(100), 3]])

    def fit_and_score() -> tuple[int, list[float]]:
        candidates_df = quality.select_training_candidates(docs, labels)
        model = quality.fit(quality.compute_document_statistics(candidates_df), labels)
        scored_df = quality.score_documents(
            quality.compute_document_statistics(docs), model
        )
        return candidates_df.count(), [row.score for row in scored_df.collect()]

    candidate_count, scores = fit_and_score()
    monkeypatch.setattr("waitscope.plans.joins.MEASURED_MAX_BYTES", 0)
    assert candidate_count == 100
    assert fit_and_score() == (600, pytest.approx(scores))


def test_scores_match_posterior_of_two_regularized_gaussians(spark, texts):
    statistics = quality.compute_document_statistics(corpus(spark, enumerate(texts)))
    features = np.array([row.statistics for row in statistics.collect()])
    is_good = np.random.default_rng(0).random(600) < np.where(
        np.arange(600) % 5, 0.7, 0.4
    )
    labels = list(enumerate(map(int, is_good)))
    model = quality.fit(
        statistics, make_labels_df(spark, [*labels, labels[0], (1, None), (2, 7)])
    )

    class_samples = [features[~is_good], features[is_good]]
    pooled_cov = (
        sum(len(samples) * np.cov(samples.T, bias=True) for samples in class_samples)
        / 600
    )
    densities = []
    for samples in class_samples:
        blended_cov = (1 - quality.DEFAULT_POOLING) * np.cov(
            samples.T, bias=True
        ) + quality.DEFAULT_POOLING * pooled_cov
        ridge = quality.DEFAULT_SHRINKAGE * np.diag(features.var(axis=0) + 1e-4)
        shrunk_cov = (1 - quality.DEFAULT_SHRINKAGE) * blended_cov + ridge
        centered = features - samples.mean(axis=0)
        mahalanobis = np.einsum(
            "ij,jk,ik->i", centered, np.linalg.inv(shrunk_cov), centered
        )
        densities.append(
            (len(samples) + 1)
            * np.exp(-mahalanobis / 2)
            / np.linalg.det(shrunk_cov) ** 0.5
        )
    scored_rows = quality.score_documents(statistics, model).collect()
    assert [row.score for row in scored_rows] == pytest.approx(
        densities[1] / sum(densities)
    )
    assert all(row.predicted == (row.score >= 0.3) for row in scored_rows)


def test_cross_validation_matches_refitting_with_each_fold_held_out(spark, texts):
    statistics = quality.compute_document_statistics(corpus(spark, enumerate(texts)))
    labels = make_labels_df(
        spark, [(n, int(n % 5 > 0 and n % 7 > 0)) for n in range(600)]
    )
    squared_errors = []
    for fold in (0, 1):
        in_fold = f"pmod(xxhash64(doc_id), 2) = {fold}"
        model = quality.fit(statistics, labels.filter(f"NOT {in_fold}"), 0.2, 0.3)
        held_out_df = quality.score_documents(statistics, model).join(
            labels.filter(in_fold), "doc_id"
        )
        squared_errors += [
            (row.score - row.quality) ** 2 for row in held_out_df.collect()
        ]
    param_grid = [(0.2, 0.3), (1, 1)]
    result, other_result = sorted(
        quality.cross_validate(statistics, labels, param_grid, folds=2).collect()
    )
    assert result.loss == pytest.approx(np.mean(squared_errors)) != other_result.loss
    assert quality.cross_validate(
        statistics, make_labels_df(spark, []), param_grid
    ).isEmpty()


def test_statistics_match_hand_computed_values(spark):
    # The 30-byte text has 8 words totalling 22 bytes; padding adds 12 words and 72 bytes.
    text = "Go go 42!\n\nGo go 42!\nWell, yes"
    ratios = [3 / 94, 4 / 94, 2 / 94, 1 / 94, (7 + 4.2) / 20, 4 / 20, 2 / 20, 9 / 31]
    [row] = quality.compute_document_statistics(corpus(spark, [(1, text)])).collect()
    assert row.statistics == pytest.approx(
        [np.log(9), np.log(94 / 20), *np.sqrt(ratios)]
    )


def test_scores_edge_case_texts_with_one_training_example_per_class(spark, texts):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (100, texts[0]),
        (101, texts[1]),
        (None, texts[1]),
    ]
    statistics = quality.compute_document_statistics(corpus(spark, rows))
    model = quality.fit(
        statistics, make_labels_df(spark, [(100, 0), (101, 1), (0, 1), (None, 0)])
    )
    scores = {
        doc_id: row.score
        for doc_id, row in index_by_id(
            quality.score_documents(statistics, model)
        ).items()
    }
    assert all(0 <= score <= 1 for score in scores.values())
    assert scores[0] == scores[1] == scores[2] == 0
    assert scores[100] < 0.3 < scores[101] == scores[None]


@pytest.mark.parametrize(("labels", "score"), [([], 0.5), ([(1, 1), (2, 1)], 0.8)])
def test_scores_are_constant_when_a_class_is_missing(spark, caplog, labels, score):
    statistics = quality.compute_document_statistics(
        corpus(spark, [(1, "a"), (2, "b c"), (2, "b c")])
    )
    scored_df = quality.score_documents(
        statistics, quality.fit(statistics, make_labels_df(spark, labels))
    )
    assert [row.score for row in scored_df.collect()] == pytest.approx([score] * 3)
    assert "same score" in caplog.text


def test_empty_corpus_returns_no_rows(spark):
    statistics = quality.compute_document_statistics(corpus(spark, []))
    assert quality.score_documents(
        statistics, quality.fit(statistics, make_labels_df(spark, []))
    ).isEmpty()
