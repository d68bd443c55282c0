"""Build the shingle sets of a corpus, each sorted by ascending global shingle frequency.

Distinct texts are hash-partitioned into blocks. Each block sends its distinct shingle keys and
their local counts to the shards that own those keys. Each shard sums the counts and responds to
every block in request order. Pre-aggregating per block keeps common shingles from becoming hot
keys, and no frequency table is broadcast. Keys are truncated hashes: a collision overestimates
the frequency of both shingles, which affects only their sort order.

A shingle that occurs in only one text cannot match, so it only counts towards the set size. The
rest are encoded as *tokens*: the bit length of the shingle's frequency, followed by 57 bits of its
hash. For two 20,000-word texts, the probability of a hash collision is about one in 200 million.
"""

from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    count,
    expr,
    lit,
    monotonically_increasing_id,
    octet_length,
    pmod,
    sha2,
    unhex,
    xxhash64,
)

from waitscope.llm.arrays import (
    BREAK_TOKEN_ID,
    find_run_boundaries,
    dictionary_encode_words,
    compress_ints,
    hash_sequences,
    decompress_ints,
)
from waitscope.llm.batches import to_list_array, list_offsets, python_values
from waitscope.llm.columns import doc_id, text_or_empty
from waitscope.plans.resources import stored

BLOCK_BYTES = 4 * 1024 * 1024
SHARD_BYTES = 8 * 1024 * 1024
# A text is deduplicated before the shuffle if its duplicates exceed 1 / HEAVY_HITTER_TEXTS of all
# bytes. At most this many texts can qualify, which bounds the broadcast size.
HEAVY_HITTER_TEXTS = 100_000

_WHITESPACE_BYTES = b" \t\n\x0b\x0c\r"
_HASH_BITS = 57
# Per-row overhead added to the text size, so that short texts do not produce oversized blocks.
_ROW_BYTES = 64


class ShingleSets(NamedTuple):
    """Stored tables that share the text `digest` as their join key.

    `members` has every input row's `doc_id`. `texts` has each distinct text's `first_id` and
    number of `copies`. `sets` has its unique `set_id`, its `size` in shingles and its `tokens`.
    """

    members: DataFrame
    texts: DataFrame
    sets: DataFrame


class _ShardLayout(NamedTuple):
    shingle_words: int
    key_bits: int
    shards: int


def build_shingle_sets(
    docs: DataFrame, shingle_words: int, min_shared_percent: int
) -> ShingleSets:
    """Build a shingle set per distinct text. Sets below `min_shared_percent` shared shingles get no tokens."""
    row_bytes = (octet_length(text_or_empty()) + lit(_ROW_BYTES).cast("bigint")).alias(
        "weight"
    )
    members = stored(docs.select(doc_id(), _text_digest(), row_bytes), "digests")
    texts = stored(
        members.groupBy("digest", "weight").agg(
            F.min("doc_id").alias("first_id"), count("*").alias("copies")
        ),
        "texts",
    )
    totals = texts.selectExpr("sum(weight)", "sum(weight * copies)").first()
    distinct_bytes, total_bytes = (total or 0 for total in totals)
    parallelism = docs.sparkSession.sparkContext.defaultParallelism
    # At about six bytes per word, only one in a few hundred possible keys is in use.
    key_bits = min(_HASH_BITS, distinct_bytes.bit_length() + 5)
    layout = _ShardLayout(
        shingle_words, key_bits, distinct_bytes // SHARD_BYTES + parallelism
    )

    heavy_hitters = texts.filter(
        expr("weight * (copies - 1)") > total_bytes // HEAVY_HITTER_TEXTS
    )
    block_id = pmod(
        xxhash64("digest"), lit(distinct_bytes // BLOCK_BYTES + parallelism)
    )
    blocks = (
        docs.select(doc_id(), _text_digest(), text_or_empty())
        .join(broadcast(heavy_hitters), "digest", "left")
        .filter("copies IS NULL OR doc_id <=> first_id")
        .select(block_id.alias("block"), "digest", "text")
        .repartition("block")
        .dropDuplicates(["block", "digest"])
        .groupBy("block")
    )
    # Both passes over the blocks reuse the same shuffle output.
    requests = blocks.applyInArrow(
        lambda block: _build_frequency_requests(block, layout),
        "shard bigint, block bigint, keys binary, counts binary",
    )
    responses = requests.groupBy("shard").applyInArrow(
        lambda shard_requests: _aggregate_shard_frequencies(shard_requests),
        "shard bigint, block bigint, totals binary",
    )
    sets = blocks.cogroup(responses.groupBy("block")).applyInArrow(
        lambda block, block_responses: _build_ordered_sets(
            block, block_responses, layout, min_shared_percent
        ),
        "digest binary, size bigint, tokens array<bigint>",
    )
    sets_with_ids = sets.withColumn("set_id", monotonically_increasing_id())
    return ShingleSets(
        members.drop("weight"), texts.drop("weight"), stored(sets_with_ids, "sets")
    )


def _text_digest() -> Column:
    return unhex(sha2(text_or_empty(), 256)).alias("digest")


def _hash_shingles(
    block: pa.Table, shingle_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct shingle hashes as one flat array, plus the per-text offsets."""
    texts = python_values(block["text"].cast(pa.binary()))
    # Break tokens after each text pad short texts and stop shingles from spanning two texts.
    words, tokens = dictionary_encode_words(texts, _WHITESPACE_BYTES, gap=shingle_words)
    word_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, python_values(words)), np.uint64
    )
    token_hashes = word_hashes[tokens]
    num_windows = len(tokens) - shingle_words + 1
    hashes = hash_sequences(
        token_hashes[offset : offset + num_windows] for offset in range(shingle_words)
    )
    hashes = (hashes >> np.uint64(64 - _HASH_BITS)).view(np.int64)
    sets = []
    for prev_end, end in pairwise(
        np.flatnonzero(tokens == BREAK_TOKEN_ID)[::shingle_words].tolist()
    ):
        start = prev_end + shingle_words
        text_hashes = np.sort(
            hashes[start : max(end - shingle_words + 1, min(start + 1, end))]
        )
        sets.append(text_hashes[find_run_boundaries(text_hashes)[:-1]])
    return np.concatenate(sets), list_offsets(
        [len(text_hashes) for text_hashes in sets]
    )


def _count_distinct_keys(
    hashes: np.ndarray, layout: _ShardLayout
) -> tuple[np.ndarray, np.ndarray]:
    keys = np.sort(hashes >> (_HASH_BITS - layout.key_bits))
    bounds = find_run_boundaries(keys)
    return keys[bounds[:-1]], np.diff(bounds)


def _build_frequency_requests(block: pa.Table, layout: _ShardLayout) -> pa.Table:
    """Build one request per shard with the block's delta-encoded keys and their counts."""
    keys, counts = _count_distinct_keys(
        _hash_shingles(block, layout.shingle_words)[0], layout
    )
    shard_ids = keys // ((1 << layout.key_bits) // layout.shards + 1)
    bounds = find_run_boundaries(shard_ids)
    spans = [slice(*span) for span in pairwise(bounds)]
    return pa.table(
        {
            "shard": shard_ids[bounds[:-1]],
            "block": pa.repeat(block["block"][0], len(spans)),
            "keys": pa.array(
                [compress_ints(np.diff(keys[span], prepend=0)) for span in spans],
                pa.binary(),
            ),
            "counts": pa.array(
                [compress_ints(counts[span].astype(np.int32)) for span in spans],
                pa.binary(),
            ),
        }
    )


def _aggregate_shard_frequencies(requests: pa.Table) -> pa.Table:
    """Return the bit length of each requested key's corpus-wide count."""
    requested_keys = [
        np.cumsum(decompress_ints(deltas)) for deltas in python_values(requests["keys"])
    ]
    counts = np.concatenate(
        [decompress_ints(blob, np.int32) for blob in python_values(requests["counts"])]
    )
    _, key_indices = np.unique(np.concatenate(requested_keys), return_inverse=True)
    magnitudes = np.frexp(np.bincount(key_indices, counts))[1].astype(np.uint8)[
        key_indices
    ]
    spans = pairwise(list_offsets([len(keys) for keys in requested_keys]))
    totals = pa.array(
        [compress_ints(magnitudes[start:end]) for start, end in spans], pa.binary()
    )
    return requests.select(["shard", "block"]).append_column("totals", totals)


def _build_ordered_sets(
    block: pa.Table, responses: pa.Table, layout: _ShardLayout, min_shared_percent: int
) -> pa.Table:
    hashes, offsets = _hash_shingles(block, layout.shingle_words)
    keys, _ = _count_distinct_keys(hashes, layout)
    shard_magnitudes = (
        decompress_ints(blob, np.uint8)
        for blob in python_values(responses.sort_by("shard")["totals"])
    )
    magnitudes = np.concatenate([np.zeros(0, np.uint8), *shard_magnitudes])
    # Append a sentinel larger than every key so that searchsorted always returns a valid index.
    shared_keys = np.append(keys[magnitudes > 1], 1 << layout.key_bits)
    shared_magnitudes = np.append(magnitudes[magnitudes > 1].astype(np.int64), 0)
    shingle_keys = hashes >> (_HASH_BITS - layout.key_bits)
    positions = shared_keys.searchsorted(shingle_keys)
    is_shared = shared_keys[positions] == shingle_keys

    sizes = np.diff(offsets)
    shared_counts = np.diff(list_offsets(is_shared)[offsets])
    shared_counts[100 * shared_counts < min_shared_percent * sizes] = 0
    token_indices = np.flatnonzero(is_shared & np.repeat(shared_counts > 0, sizes))
    tokens = (
        shared_magnitudes[positions[token_indices]] << _HASH_BITS
        | hashes[token_indices]
    )
    for start, end in pairwise(list_offsets(shared_counts[shared_counts > 0])):
        tokens[start:end].sort()
    return pa.table(
        {
            "digest": block["digest"],
            "size": sizes,
            "tokens": to_list_array(tokens, shared_counts),
        }
    )
