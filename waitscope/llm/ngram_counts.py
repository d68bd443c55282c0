"""Compute corpus-wide n-gram counts for every token without exploding to one row per token.

Documents are packed into blocks of token ids. For each n-gram order, a block sends its distinct
n-grams and their local counts to shards partitioned by hash range. Each shard sums the counts and
responds to each block with the totals, in request order. N-grams are pre-aggregated per block, so
frequent ones do not create hot keys, and no count table is ever broadcast. Each request from a
block to a shard is a single row. Rows are sliced from whole arrays, so with very many shards the
worst case is an ordinary shuffle with one row per n-gram.

N-grams are identified by 64-bit hashes. With 10^13 distinct n-grams, about one in two million
collides with another and shares its count.

Each block has one role. `RETAINED` and `DELETED` blocks contribute to the counts, while `SCORED`
blocks only look them up. `DELETED` blocks also receive counts over the retained blocks alone.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial, reduce
from itertools import count, islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit
from pyspark.sql.pandas.types import from_arrow_schema

from waitscope.llm.batches import (
    to_binary_array,
    flatten_bytes,
    list_offsets,
    python_values,
    split_text_batches,
)
from waitscope.llm.columns import doc_id, text_or_empty
from waitscope.plans.resources import SHUFFLE_CLEANUP_CONFIG, configured, stored

RETAINED, DELETED, SCORED = range(3)

BLOCK_TEXT_BYTES = 5 * 1024 * 1024
SHARD_TOKENS = 800_000

# Words are never empty and never contain spaces, so these sentinels cannot collide with one.
_END_WORD, _START_WORD = b"", b" "
_BLOCKS = pa.schema(
    {
        "block": pa.int64(),
        "role": pa.int32(),
        "n_docs": pa.int64(),
        "n_tokens": pa.int64(),
        "doc_ids": pa.list_(pa.int64()),
        "word_hashes": pa.binary(),
        "tokens": pa.binary(),
    }
)
_QUESTIONS = pa.schema(
    {
        "shard": pa.int64(),
        "block": pa.int64(),
        "role": pa.int32(),
        "hashes": pa.binary(),
        "counts": pa.binary(),
    }
)
_ANSWERS = pa.schema(
    {
        "shard": pa.int64(),
        "block": pa.int64(),
        "role": pa.int32(),
        "counts": pa.binary(),
        "retained_counts": pa.binary(),
        "distinct": pa.int64(),
        "retained_distinct": pa.int64(),
    }
)


class CorpusTotals(NamedTuple):
    """Document count, token count and vocabulary size of the counted documents."""

    documents: int
    tokens: int
    vocabulary: int


class CountedBlock(NamedTuple):
    """A block of documents with n-gram and context counts for each order and token."""

    doc_ids: pa.Array
    starts: np.ndarray
    counts: list[np.ndarray]
    contexts: list[np.ndarray]


@dataclass(frozen=True)
class CountedCorpus:
    """Persisted token blocks and their shard responses. `totals` covers all counted documents."""

    blocks: DataFrame
    answers: DataFrame
    totals: CorpusTotals
    retained_totals: CorpusTotals

    def map_all(
        self, func: Callable[[CountedBlock], pa.Table], schema: str
    ) -> DataFrame:
        """Apply `func` to every block, using counts from all counted documents."""
        return self._map(lit(True), "counts", self.totals, func, schema)

    def map_deleted(
        self, func: Callable[[CountedBlock], pa.Table], schema: str
    ) -> DataFrame:
        """Apply `func` to the deleted blocks, using counts from the retained blocks only."""
        is_deleted = col("role") == DELETED
        return self._map(
            is_deleted, "retained_counts", self.retained_totals, func, schema
        )

    def _map(
        self,
        condition: Column,
        counts: str,
        totals: CorpusTotals,
        func: Callable,
        schema: str,
    ) -> DataFrame:
        responses = self.answers.where(condition).selectExpr(
            "block", "n", "shard", f"{counts} counts"
        )
        cogrouped = (
            self.blocks.where(condition)
            .groupBy("block")
            .cogroup(responses.groupBy("block"))
        )
        return cogrouped.applyInArrow(
            lambda left, right: func(_build_counted_block(left, right, totals)), schema
        )


def count_ngrams(docs: DataFrame, role: Column, order: int) -> CountedCorpus:
    """Count n-grams up to `order`. Tokens are lowercased words plus one end token per document."""
    spark = docs.sparkSession
    texts = docs.select(doc_id(), text_or_empty(), role.alias("role"))
    blocks = stored(
        texts.mapInArrow(_pack_blocks, from_arrow_schema(_BLOCKS)), "token-blocks"
    )
    role_sizes = (
        blocks.groupBy("role").agg(F.sum("n_docs"), F.sum("n_tokens")).collect()
    )
    shards = (
        sum(row[2] for row in role_sizes) // SHARD_TOKENS
        + spark.sparkContext.defaultParallelism
    )

    def count_order(n: int) -> DataFrame:
        build_requests = partial(_build_count_requests, n=n, shards=shards)
        requests = blocks.mapInArrow(
            build_requests, from_arrow_schema(_QUESTIONS)
        ).groupBy("shard")
        with configured(spark, SHUFFLE_CLEANUP_CONFIG):
            responses = stored(
                requests.applyInArrow(
                    _aggregate_shard_counts, from_arrow_schema(_ANSWERS)
                ),
                "counts",
            )
        return responses.withColumn("n", lit(n))

    def compute_totals(roles: set[int], vocab_size: int | None) -> CorpusTotals:
        rows = [row for row in role_sizes if row.role in roles]
        return CorpusTotals(
            sum(r[1] for r in rows), sum(r[2] for r in rows), vocab_size or 0
        )

    responses_by_order = [count_order(n) for n in range(1, order + 1)]
    total_vocab_size, retained_vocab_size = (
        responses_by_order[0].agg(F.sum("distinct"), F.sum("retained_distinct")).first()
    )
    return CountedCorpus(
        blocks,
        reduce(DataFrame.unionByName, responses_by_order),
        compute_totals({RETAINED, DELETED}, total_vocab_size),
        compute_totals({RETAINED}, retained_vocab_size),
    )


def _encode_varints(values: np.ndarray, bounds: np.ndarray) -> pa.BinaryArray:
    """Encode non-negative integers as LEB128 varints, one binary value per slice of `bounds`."""
    values = values.astype(np.int64)
    offsets = list_offsets((np.maximum(np.frexp(values)[1], 1) + 6) // 7)
    data = np.empty(offsets[-1], np.uint8)
    positions = offsets[:-1]
    while len(values):
        has_more = values > 0x7F
        data[positions] = values & 0x7F | has_more << 7
        values = values[has_more] >> 7
        positions = positions[has_more] + 1
    return to_binary_array(data, offsets[bounds])


def _decode_varints(data: np.ndarray) -> np.ndarray:
    """Decode a buffer of concatenated LEB128 varints."""
    positions = np.flatnonzero(data <= 0x7F)
    values = data[positions].astype(np.int64)
    pending = np.arange(len(positions))
    while len(positions):
        has_lower_bits = data[positions - 1] > 0x7F
        positions = positions[has_lower_bits] - 1
        pending = pending[has_lower_bits]
        values[pending] = values[pending] << 7 | data[positions] & 0x7F
    return values


def _pack_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    block_ids = count(TaskContext.get().partitionId() << 32)
    buffers = {role: [] for role in (RETAINED, DELETED, SCORED)}
    for batch in split_text_batches(batches):
        for role, parts in buffers.items():
            if len(part := batch.filter(pc.equal(batch["role"], role))):
                parts.append(part)
            if sum(part.nbytes for part in parts) >= BLOCK_TEXT_BYTES:
                yield _build_block(next(block_ids), role, pa.concat_batches(parts))
                parts.clear()
    for role, parts in buffers.items():
        if parts:
            yield _build_block(next(block_ids), role, pa.concat_batches(parts))


def _build_block(block_id: int, role: int, docs: pa.RecordBatch) -> pa.RecordBatch:
    """Tokenize `docs` into one row. Id 0 ends a document; words get ids by first occurrence."""
    word_lists = pc.ascii_split_whitespace(pc.ascii_lower(docs["text"]))
    is_word = pc.not_equal(word_lists.flatten(), "")
    words = word_lists.flatten().filter(is_word).cast(pa.binary()).dictionary_encode()
    doc_indices = word_lists.value_parent_indices().filter(is_word).to_numpy()
    doc_ends = np.cumsum(np.bincount(doc_indices, minlength=len(docs)))
    tokens = np.insert(words.indices.to_numpy() + 1, doc_ends, 0)
    hashes = map(
        xxhash.xxh3_64_intdigest, [_END_WORD, *python_values(words.dictionary)]
    )
    row = {
        "block": block_id,
        "role": role,
        "n_docs": len(docs),
        "n_tokens": len(tokens),
        "doc_ids": docs["doc_id"].to_pylist(),
        "word_hashes": np.fromiter(hashes, "<u8").tobytes(),
        "tokens": _encode_varints(tokens, np.array([0, len(tokens)]))[0].as_py(),
    }
    return pa.RecordBatch.from_pylist([row], _BLOCKS)


def _hash_ngrams(block: dict) -> tuple[np.ndarray, Iterator[np.ndarray]]:
    """Return document start offsets and an iterator of per-token n-gram hashes for n = 1, 2, ..."""
    tokens = _decode_varints(np.frombuffer(block["tokens"], np.uint8))
    starts = np.concatenate([[0], np.flatnonzero(tokens == 0)[:-1] + 1])
    word_hashes = np.frombuffer(block["word_hashes"], "<u8")[tokens]

    def iter_hashes() -> Iterator[np.ndarray]:
        hashes = word_hashes
        while True:
            yield hashes
            contexts = np.roll(hashes, 1)
            contexts[starts] = xxhash.xxh3_64_intdigest(_START_WORD)
            hashes = _splitmix64(contexts) + word_hashes

    return starts, iter_hashes()


def _splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def _build_count_requests(
    batches: Iterator[pa.RecordBatch], n: int, shards: int
) -> Iterator[pa.RecordBatch]:
    """Split each block's distinct n-gram hashes and local counts into one request per shard.

    Shards are partitioned by hash range, so their responses align with the block's sorted hashes.
    """
    for batch in batches:
        for row_index in range(len(batch)):
            [block] = batch.slice(row_index, 1).to_pylist()
            _, hashes_by_order = _hash_ngrams(block)
            hashes, counts = np.unique(
                next(islice(hashes_by_order, n - 1, None)), return_counts=True
            )
            shard_ids, shard_starts = np.unique(
                (hashes >> 32) * shards >> 32, return_index=True
            )
            bounds = np.append(shard_starts, len(hashes))
            requests = {
                "shard": shard_ids,
                "block": np.full(len(shard_ids), block["block"]),
                "role": np.full(len(shard_ids), block["role"]),
                "hashes": to_binary_array(hashes, bounds * hashes.itemsize),
                "counts": _encode_varints(counts * (block["role"] != SCORED), bounds),
            }
            yield pa.record_batch(requests, _QUESTIONS)


def _aggregate_shard_counts(asked: pa.Table) -> pa.Table:
    """Sum one shard's n-gram counts and return a response row for each request.

    Only the first row carries the shard's distinct counts.
    """
    hashes, hash_bytes = flatten_bytes(asked["hashes"].combine_chunks())
    _, ngram_ids = np.unique(hashes.view("<u8"), return_inverse=True)
    counts = _decode_varints(flatten_bytes(asked["counts"].combine_chunks())[0])
    lengths = hash_bytes // 8
    roles = asked["role"].to_numpy()
    ngram_roles = np.repeat(roles, lengths)
    totals = np.bincount(ngram_ids, counts)
    retained_totals = np.bincount(ngram_ids, counts * (ngram_roles == RETAINED))
    deleted_bounds = list_offsets(lengths * (roles == DELETED))
    is_first = np.arange(len(asked)) == 0
    responses = {
        **{name: asked[name] for name in ("shard", "block", "role")},
        "counts": _encode_varints(totals[ngram_ids], list_offsets(lengths)),
        "retained_counts": _encode_varints(
            retained_totals[ngram_ids[ngram_roles == DELETED]], deleted_bounds
        ),
        "distinct": is_first * np.count_nonzero(totals),
        "retained_distinct": is_first * np.count_nonzero(retained_totals),
    }
    return pa.table(responses, _ANSWERS)


def _build_counted_block(
    block_table: pa.Table, answers: pa.Table, totals: CorpusTotals
) -> CountedBlock:
    """Expand a block's shard responses into per-token n-gram and context counts.

    A token's context is the (n-1)-gram ending at the previous token, or the start of the document.
    """
    [block] = block_table.to_pylist()
    starts, hashes_by_order = _hash_ngrams(block)
    counts = []
    contexts = [np.full(block["n_tokens"], totals.tokens)]
    for n, hashes in zip(range(1, pc.max(answers["n"]).as_py() + 1), hashes_by_order):
        sorted_responses = answers.filter(pc.equal(answers["n"], n)).sort_by("shard")
        _, ngram_ids = np.unique(hashes, return_inverse=True)
        counts.append(
            _decode_varints(
                flatten_bytes(sorted_responses["counts"].combine_chunks())[0]
            )[ngram_ids]
        )
    for lower_order_counts in counts[:-1]:
        contexts.append(np.roll(lower_order_counts, 1))
        contexts[-1][starts] = totals.documents
    return CountedBlock(
        pa.array(block["doc_ids"], pa.int64()), starts, counts, contexts
    )
