"""Score documents with an n-gram language model smoothed by deleted interpolation.

Following Jelinek and Mercer, each order interpolates its maximum-likelihood estimate with the next
lower-order model, down to a uniform distribution over the vocabulary plus one unknown word:

    P_n(w | h) = weight_n(h) * count(h, w) / count(h) + (1 - weight_n(h)) * P_n-1(w | h')

Contexts are bucketed by the bit length of their count, with one weight per bucket. Unseen contexts
have weight 0. To fit the weights, a tenth of the training documents is held out ("deleted") from
the counts. Expectation-maximization (EM) then finds the weights that maximize the held-out
likelihood under the retained counts, starting from the lowest order. Scoring uses the counts of all
training documents, without pruning.

A null text is treated as empty and contains only the end token. Duplicate rows are each counted and
scored. With no training documents, every token is unknown and has probability 1; with no held-out
documents, the weights are 0.5. A very long text is scored whole, within a single block. Empty input
produces empty output.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    greatest,
    length,
    lit,
    log2,
    pmod,
    rint,
    when,
    xxhash64,
)

from waitscope.llm.columns import text_or_empty
from waitscope.llm.ngram_counts import (
    DELETED,
    RETAINED,
    SCORED,
    CountedBlock,
    CountedCorpus,
    CorpusTotals,
    count_ngrams,
)
from waitscope.plans.resources import stored

ORDER = 3
HOLDOUT_ONE_IN = 10

_NUM_BUCKETS = 64
# The E-step needs only the ratio of a token's two estimates. Quantizing it to this many steps per
# doubling reduces the held-out counts of any corpus to a histogram with fewer than 300,000 bins.
_RATIO_STEPS = 32
_EM_TOLERANCE, _EM_STEPS = 1e-7, 1000
_SCORES_SCHEMA = (
    "doc_id bigint, n_tokens bigint, n_known bigint, train_tokens bigint, "
    "base_score double, score double"
)


def score_documents(
    docs: DataFrame, is_training: Column, order: int = ORDER
) -> DataFrame:
    """Train on the documents where `is_training` is true, then score all documents.

    `score` is the text's log10 probability, and `base_score` is its log10 probability under a
    unigram model with add-half smoothing. `n_known` is how many of its `n_tokens` occur in the
    training data, which has `train_tokens` tokens in total.
    """
    corpus = count_ngrams(docs, document_role(is_training), order)
    score_fn = partial(
        _score_block, weights=fit_weights(corpus, order), totals=corpus.totals
    )
    return corpus.map_all(score_fn, _SCORES_SCHEMA)


def document_role(is_training: Column) -> Column:
    """Assign each document the role `DELETED` (held out), `RETAINED` or `SCORED`.

    The split hashes the text, so exact duplicates of a held-out document cannot leak into the
    retained counts.
    """
    is_held_out = pmod(xxhash64(text_or_empty()), lit(HOLDOUT_ONE_IN)) == 0
    return (
        when(is_training & is_held_out, DELETED)
        .when(is_training, RETAINED)
        .otherwise(SCORED)
    )


def fit_weights(corpus: CountedCorpus, order: int) -> np.ndarray:
    """Fit the interpolation weights, indexed by n-gram order and context-count bucket."""
    names = [f"{prefix}_{n}" for prefix in ("count", "context") for n in range(order)]
    schema = ", ".join(f"{name} bigint" for name in [*names, "tokens"])
    events = stored(
        corpus.map_deleted(partial(_count_events, names=names), schema),
        "held-out-counts",
    )
    weights = np.zeros((order, _NUM_BUCKETS))
    lower_order_prob = lit(1 / (corpus.retained_totals.vocabulary + 1))
    for n in range(order):
        context_count = F.col(f"context_{n}")
        estimate = F.col(f"count_{n}") / greatest(context_count, lit(1))
        bucket = when(context_count > 0, length(F.bin(context_count))).otherwise(0)
        ratio_step = rint(log2(estimate / lower_order_prob) * _RATIO_STEPS)
        histogram = (
            events.groupBy(bucket.alias("bucket"), ratio_step.alias("step"))
            .agg(F.sum("tokens").alias("tokens"))
            .selectExpr(
                "bucket",
                f"coalesce(pow(2, step / {_RATIO_STEPS}), 0) AS ratio",
                "tokens",
            )
            .toArrow()
            .sort_by([("bucket", "ascending"), ("ratio", "ascending")])
        )
        weights[n, 1:] = maximize_likelihood(
            *(col.to_numpy() for col in histogram.columns)
        )[1:]
        weight = lit(weights[n])[bucket]
        lower_order_prob = weight * estimate + (1 - weight) * lower_order_prob
    return weights


def maximize_likelihood(
    buckets: np.ndarray, ratios: np.ndarray, counts: np.ndarray
) -> np.ndarray:
    """Fit each bucket's weight with EM, given the token count for each ratio of the two estimates.

    A pseudocount of one for each mixture component keeps every weight strictly between 0 and 1.
    """
    weights = np.full(_NUM_BUCKETS, 0.5)
    bucket_sizes = np.bincount(buckets, counts, _NUM_BUCKETS)
    for _ in range(_EM_STEPS):
        weighted = weights[buckets] * ratios
        expected_counts = np.bincount(
            buckets, counts * weighted / (weighted + 1 - weights[buckets]), _NUM_BUCKETS
        )
        prev_weights = weights
        weights = (expected_counts + 1) / (bucket_sizes + 2)
        if np.abs(weights - prev_weights).max() < _EM_TOLERANCE:
            break
    return weights


def _count_events(block: CountedBlock, names: list[str]) -> pa.Table:
    """Count a block's tokens for each combination of n-gram and context counts."""
    tokens = pa.table([*block.counts, *block.contexts], names)
    grouped = tokens.group_by(names, use_threads=False).aggregate([([], "count_all")])
    return grouped.rename_columns({"count_all": "tokens"})


def _score_block(
    block: CountedBlock, weights: np.ndarray, totals: CorpusTotals
) -> pa.Table:
    unigram_counts = block.counts[0]
    probs = np.full(len(unigram_counts), 1 / (totals.vocabulary + 1))
    for counts, contexts, bucket_weights in zip(
        block.counts, block.contexts, weights, strict=True
    ):
        _, buckets = np.frexp(contexts)
        probs += bucket_weights[buckets] * (counts / np.maximum(contexts, 1) - probs)
    base_probs = (unigram_counts + 0.5) / (
        totals.tokens + 0.5 * (totals.vocabulary + 1)
    )
    return pa.table(
        {
            "doc_id": block.doc_ids,
            "n_tokens": np.diff(block.starts, append=len(unigram_counts)),
            "n_known": np.add.reduceat(
                unigram_counts > 0, block.starts, dtype=np.int64
            ),
            "train_tokens": np.full(len(block.starts), totals.tokens),
            "base_score": np.add.reduceat(np.log10(base_probs), block.starts),
            "score": np.add.reduceat(np.log10(probs), block.starts),
        }
    )
