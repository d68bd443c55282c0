"""A quality classifier: regularized quadratic discriminant analysis of document statistics.

Each class is a Gaussian over language-independent features. Its covariance is shrunk towards the
pooled covariance and towards the diagonal (Friedman, 1989), and factorized once. The score is the
posterior probability of good quality, from the difference of the two Mahalanobis log-densities.

Fitting is a single aggregation of counts, sums and products over all labelled rows, and filtering
is map-only, so texts are never shuffled. A score depends only on the document's text.

Null texts and texts without words score 0 and are excluded from training. Labels other than 0 and
1, including nulls, are ignored. Duplicate labels are deduplicated, but duplicate documents each
count. If either class has no examples, every text with words scores the smoothed fraction of good
examples, which is 0.5 for an empty training set. Long texts are never truncated. Empty input gives
empty output.
"""

import logging
import operator
import string
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, broadcast, col, expr, lit, pmod, xxhash64

from waitscope.llm.batches import to_list_array, python_values, split_text_batches
from waitscope.llm.columns import doc_id, text_or_empty
from waitscope.plans.joins import is_broadcastable
from waitscope.plans.resources import materialize

DEFAULT_THRESHOLD = 0.3
# The best of nine hyperparameter settings according to `cross_validate`, using training labels only.
DEFAULT_POOLING = 0.9
DEFAULT_SHRINKAGE = 0.03

STATISTIC_NAMES = (
    "words",
    "word_length",
    "capitals",
    "digits",
    "symbols",
    "sentence_marks",
    "short_words",
    "commonest_word",
    "stuttered_words",
    "repeated_lines",
)

# The ASCII characters counted by the four character ratios, in the order of `STATISTIC_NAMES`.
_CHARACTER_CLASSES = (
    string.ascii_uppercase,
    string.digits,
    "!#$%&*+<=>@\\^_`{|}~",
    ".,;:?",
)
_CHARACTER_CLASS_MASKS = np.array(
    [[chr(b) in chars for b in range(256)] for chars in _CHARACTER_CLASSES], float
)
# Smooth the features with a pseudo-count of typical words, so that very short texts are not outliers.
_PRIOR_WORDS = 12
_PRIOR_WORD_BYTES = 6
_PRIOR_SHORT_SHARE = 0.35

_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class _Gaussian:
    mean: np.ndarray
    inverse_cholesky: np.ndarray

    def log_density(self, features: np.ndarray) -> np.ndarray:
        """Return the log-density of each row, up to a constant shared by all classes."""
        whitened = (features - self.mean) @ self.inverse_cholesky.T
        return (
            np.log(np.diag(self.inverse_cholesky)).sum() - (whitened**2).sum(axis=1) / 2
        )


@dataclass(frozen=True)
class QualityModel:
    """The prior log-odds of good quality, and the (bad, good) Gaussians if both classes had examples."""

    log_odds: float
    classes: tuple[_Gaussian, _Gaussian] | None

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        """Return the probability of good quality for each row of features."""
        log_odds = np.full(len(features), self.log_odds)
        if self.classes:
            bad, good = self.classes
            log_odds += good.log_density(features) - bad.log_density(features)
        return np.where(features[:, 0] > 0, np.exp(-np.logaddexp(0, -log_odds)), 0.0)


def compute_document_statistics(docs: DataFrame) -> DataFrame:
    """Return `doc_id` and `statistics`, the log sizes and square-rooted ratios of each full text.

    Materialize the result if both `fit` and `score_documents` will read it.
    """

    def featurize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_text_batches(batches):
            statistics = to_list_array(
                _compute_feature_matrix(batch).ravel(),
                np.full(len(batch), len(STATISTIC_NAMES)),
            )
            yield pa.record_batch({"doc_id": batch["doc_id"], "statistics": statistics})

    texts = docs.select(doc_id(), text_or_empty())
    return texts.mapInArrow(
        featurize_partition, "doc_id bigint, statistics array<double>"
    )


def select_training_candidates(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Return `doc_id` and `text` of the documents to featurize for `fit`.

    Keep only labelled documents if their ids can be broadcast. Otherwise keep all documents, since
    featurizing a text is cheaper than shuffling it. The fitted model is the same either way.
    """
    texts = docs.select(doc_id(), "text")
    labelled_ids = materialize(labels.select(doc_id()))
    return (
        texts.join(broadcast(labelled_ids), "doc_id", "left_semi")
        if is_broadcastable(labelled_ids)
        else texts
    )


def fit(
    statistics: DataFrame,
    labels: DataFrame,
    pooling: float = DEFAULT_POOLING,
    shrinkage: float = DEFAULT_SHRINKAGE,
) -> QualityModel:
    """Fit the classifier on all documents labelled 0 or 1 in `labels` (`doc_id`, `quality`)."""
    [moments] = _compute_moments(
        _build_training_examples(statistics, labels, folds=1), folds=1
    )
    return _fit_discriminant(moments, pooling, shrinkage)


def cross_validate(
    statistics: DataFrame,
    labels: DataFrame,
    param_grid: Sequence[tuple[float, float]],
    folds: int = 4,
) -> DataFrame:
    """Return the cross-validation `loss` of each (`pooling`, `shrinkage`) pair in `param_grid`.

    The loss is the mean squared error when each fold is scored by a model fitted on the other
    folds. Moments are additive across folds, so two passes are enough for a grid of any size.
    """
    examples = materialize(_build_training_examples(statistics, labels, folds))
    moments = _compute_moments(examples, folds)
    train_moments_by_fold = moments.sum(axis=0) - moments
    models = [
        [_fit_discriminant(train_moments, *params) for params in param_grid]
        for train_moments in train_moments_by_fold
    ]

    def evaluate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            features = (
                batch["statistics"]
                .flatten()
                .to_numpy()
                .reshape(-1, len(STATISTIC_NAMES))
            )
            squared_errors = np.zeros(len(param_grid))
            for fold, fold_models in enumerate(models):
                is_held_out = batch["fold"].to_numpy() == fold
                scores = np.array(
                    [
                        model.probabilities(features[is_held_out])
                        for model in fold_models
                    ]
                )
                squared_errors += np.square(
                    scores - batch["quality"].to_numpy()[is_held_out]
                ).sum(axis=1)
            columns = [
                *np.array(param_grid, float).T,
                squared_errors,
                np.full(len(param_grid), len(batch)),
            ]
            yield pa.record_batch(columns, ["pooling", "shrinkage", "error", "n"])

    batch_errors = examples.mapInArrow(
        evaluate_partition, "pooling double, shrinkage double, error double, n bigint"
    )
    return batch_errors.groupBy("pooling", "shrinkage").agg(
        expr("sum(error) / sum(n) AS loss")
    )


def score_documents(
    statistics: DataFrame, model: QualityModel, threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Return `doc_id`, `score` in [0, 1], and `predicted`: 1 if `score >= threshold`, else 0."""

    def score_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            features = (
                batch["statistics"]
                .flatten()
                .to_numpy()
                .reshape(-1, len(STATISTIC_NAMES))
            )
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "score": model.probabilities(features)}
            )

    scored = statistics.mapInArrow(score_partition, "doc_id bigint, score double")
    return scored.withColumn("predicted", (col("score") >= threshold).cast("int"))


def drop_low_quality(
    docs: DataFrame, model: QualityModel, threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Keep documents that score at least `threshold`. Each row is scored on its own text."""

    @arrow_udf("boolean")
    def meets_threshold(texts: pa.Array) -> pa.Array:
        features = np.concatenate(
            [
                *map(
                    _compute_feature_matrix,
                    split_text_batches([pa.record_batch({"text": texts})]),
                )
            ]
        )
        return pa.array(model.probabilities(features) >= threshold)

    return docs.filter(meets_threshold(text_or_empty()))


def _build_training_examples(
    statistics: DataFrame, labels: DataFrame, folds: int
) -> DataFrame:
    valid_labels = (
        labels.filter("quality IN (0, 1)").select(doc_id(), "quality").distinct()
    )
    labelled = statistics.filter("statistics[0] > 0").join(valid_labels, "doc_id")
    return labelled.withColumn("fold", pmod(xxhash64("doc_id"), lit(folds)))


def _compute_moments(examples: DataFrame, folds: int) -> np.ndarray:
    """Sum the outer products of the vector (1, statistics) for each fold and class."""
    terms = ["1D", *(f"statistics[{index}]" for index in range(len(STATISTIC_NAMES)))]
    products = [
        f"sum({terms[i]} * {terms[j]})" for i, j in zip(*np.triu_indices(len(terms)))
    ]
    totals = examples.groupBy("fold", "quality").agg(
        expr(f"array({', '.join(products)})")
    )
    moments = np.zeros((folds, 2, len(terms), len(terms)))
    for fold, label, sums in totals.collect():
        matrix = moments[fold, int(label)]
        matrix[np.triu_indices(len(terms))] = sums
        matrix += np.triu(matrix, 1).T
    return moments


def _compute_feature_matrix(batch: pa.RecordBatch) -> np.ndarray:
    return np.stack(
        [
            _extract_text_features(text)
            for text in python_values(batch["text"].cast(pa.binary()))
        ]
    )


def _extract_text_features(text: bytes) -> np.ndarray:
    words = text.lower().split()
    lines = [line for line in text.splitlines() if line.strip()]
    word_lengths = np.fromiter(map(len, words), np.int64, len(words))
    smoothed_word_count = len(words) + _PRIOR_WORDS
    smoothed_byte_count = word_lengths.sum() + _PRIOR_WORDS * _PRIOR_WORD_BYTES
    char_class_counts = _CHARACTER_CLASS_MASKS @ np.bincount(
        np.frombuffer(text, np.uint8), minlength=256
    )
    ratios = [
        *(char_class_counts / smoothed_byte_count),
        (np.count_nonzero(word_lengths <= 3) + _PRIOR_WORDS * _PRIOR_SHORT_SHARE)
        / smoothed_word_count,
        max(Counter(words).values(), default=0) / smoothed_word_count,
        sum(map(operator.eq, words, words[1:])) / smoothed_word_count,
        (sum(map(len, lines)) - sum(map(len, set(lines)))) / (len(text) + 1),
    ]
    return np.concatenate(
        [
            np.log([1 + len(words), smoothed_byte_count / smoothed_word_count]),
            np.sqrt(ratios),
        ]
    )


def _fit_discriminant(
    moments: np.ndarray, pooling: float, shrinkage: float
) -> QualityModel:
    """Fit a model from each class's summed outer products of (1, statistics)."""
    counts = moments[:, 0, 0]
    log_odds = float(np.log((counts[1] + 1) / (counts[0] + 1)))
    if not counts.all():
        _log.warning(
            "%d bad and %d good examples: every text gets the same score", *counts
        )
        return QualityModel(log_odds, None)
    means, covariances = zip(*map(_mean_and_covariance, moments))
    pooled_covariance = np.average(covariances, axis=0, weights=counts)
    # The variance over both classes sets each feature's scale; the epsilon handles constant features.
    diagonal = np.diag(np.diag(_mean_and_covariance(moments.sum(axis=0))[1]) + 1e-4)
    classes = []
    for mean, covariance in zip(means, covariances, strict=True):
        blended_covariance = (1 - pooling) * covariance + pooling * pooled_covariance
        cholesky_factor = np.linalg.cholesky(
            (1 - shrinkage) * blended_covariance + shrinkage * diagonal
        )
        classes.append(_Gaussian(mean, np.linalg.inv(cholesky_factor)))
    return QualityModel(log_odds, tuple(classes))


def _mean_and_covariance(moments: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    mean = moments[0, 1:] / moments[0, 0]
    return mean, moments[1:, 1:] / moments[0, 0] - np.outer(mean, mean)
