"""Mine collocations: phrases whose words co-occur far more often than expected by chance.

Texts are ASCII-lowercased, split into segments at `.,;:!?` and line breaks, and tokenized on
spaces and tabs. Phrases never cross a segment boundary. All counts are exact and per language.

The texts are read once and stored as blocks of word ids. Phrases are then counted in one pass per
length. Each task counts in a HAT-trie (`hat_trie`) and spills whole subtrees as sorted runs, which
are shuffled by prefix and merged. A phrase can only be frequent if its subphrases are, so a Bloom
filter of the shorter frequent phrases prunes most other candidates before they reach the trie.
The filter size is capped. A saturated filter lets more candidates through but never drops a
frequent phrase.

Phrases are range-partitioned by first word. Each word gets a key range as wide as its count, and
each partition covers an equal-width range (`stretch`). To limit skew, phrases are hashed across
their first word's range, so those starting with a very frequent word span many partitions and no
partition gets more than about twice `PARTITION_WORDS` distinct phrases.

Null text is treated as empty and a null language as 'und'. Rows are not deduplicated, and other
columns are ignored. A very long text is never split across blocks and needs about ten times its
size in task memory. Ties are broken by count, then by phrase. Empty input produces empty output.
"""

from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial, reduce
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_sort,
    bit_or,
    broadcast,
    coalesce,
    col,
    collect_list,
    desc,
    expr,
    floor,
    lit,
    log2,
    monotonically_increasing_id,
    pmod,
    row_number,
    shiftleft,
    sort_array,
    struct,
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
from waitscope.llm.batches import to_list_array, python_values, split_text_batches
from waitscope.llm.columns import text_or_empty
from waitscope.llm.hat_trie import Counts, HatTrie, merge_runs
from waitscope.plans.joins import broadcast_if_small, lookup_join
from waitscope.plans.resources import (
    SHUFFLE_CLEANUP_CONFIG,
    configured,
    get_shuffle_partitions,
    stored,
)

MIN_COUNT = 100
MAX_WORDS = 5
UNKNOWN_LANGUAGE = "und"

BLOCK_BYTES = 6 * 1024 * 1024
TRIE_BYTES = 96 * 1024 * 1024
PARTITION_WORDS = 500_000
# Maximum Bloom filter size in 64-bit cells (16 MB).
FILTER_CELLS = 1 << 21

_SPACES = b" \t"
_PIECE_ENDS = b".,;:!?\n\x0b\x0c\r"
# A word id packs the start of the word's key range with this many low bits for log2 of its count.
_MAGNITUDE_BITS = 6
_BUCKETS = 4096
_PHRASES_AT_ONCE = 400_000


@dataclass(frozen=True)
class PhraseCounts:
    """Phrase counts and word totals for a corpus.

    `phrases` has the `lang`, `words` and `count` of every frequent phrase, including single words.
    `totals` has one row per `lang` with its total word count `n`.
    """

    phrases: DataFrame
    totals: DataFrame


def count_phrases(
    docs: DataFrame, min_count: int = MIN_COUNT, max_words: int = MAX_WORDS
) -> PhraseCounts:
    """Count phrases of up to `max_words` words occurring at least `min_count` times in a `lang`."""
    spark = docs.sparkSession
    texts = docs.select(
        coalesce("lang", lit(UNKNOWN_LANGUAGE)).alias("lang"), text_or_empty()
    )
    packed = texts.mapInArrow(
        partial(_pack_blocks, block_bytes=BLOCK_BYTES),
        "lang string, n bigint, words array<string>, counts array<bigint>, tokens binary",
    )
    with configured(spark, SHUFFLE_CLEANUP_CONFIG):
        blocks = stored(
            packed.withColumn("block", monotonically_increasing_id()), "word-blocks"
        )
        vocabulary = _build_vocabulary(blocks, min_count)
        id_blocks = stored(_with_word_ids(blocks, vocabulary), "id-blocks")
        [total_words] = blocks.agg(F.sum("n")).first()
        stretch = min(
            PARTITION_WORDS,
            (total_words or 0) // (2 * get_shuffle_partitions(spark)) + 1,
        )
        ngram_dfs, bloom_filters = [], []
        while len(ngram_dfs) < max_words - 1:
            if ngram_dfs:
                bloom_filters.append(_build_bloom_filter(ngram_dfs[-1]))
            ngram_dfs.append(
                stored(
                    _count_frequent_phrases(
                        id_blocks, [*bloom_filters], stretch, min_count
                    ),
                    "phrases",
                )
            )
    unigrams = vocabulary.select(array("word_id").alias("ids"), "count")
    all_phrases = reduce(
        DataFrame.union, (df.select("ids", "count") for df in ngram_dfs), unigrams
    )
    totals = blocks.groupBy("lang").agg(F.sum("n").alias("n"))
    return PhraseCounts(
        stored(_resolve_phrase_words(all_phrases, vocabulary), "phrases"), totals
    )


def score_collocations(
    counts: PhraseCounts, subsumption_percent: int = 100
) -> DataFrame:
    """Score multi-word phrases, returning `lang`, `phrase`, `a`, `l`, `r`, `n` and `score`.

    Splitting a phrase with count `a` into two parts with counts `l` and `r` scores exactly
    floor(1000 * a * n / (l * r)). The lowest-scoring split is used, with ties going to the first.
    A phrase is dropped if a longer phrase containing it occurs at least `subsumption_percent`
    percent as often.
    """
    phrases = counts.phrases.selectExpr(
        "lang", "concat_ws(' ', words) AS phrase", "count", "words"
    )
    # Extending a phrase never increases its count, so checking one-word extensions is enough.
    extension_counts = (
        phrases.filter("size(words) > 2")
        .selectExpr("*", "explode(array(size(words) - 1, 1 - size(words))) AS k")
        .groupBy("lang", expr("substring_index(phrase, ' ', k) AS phrase"))
        .agg(F.max("count").alias("longer"))
    )
    splits = (
        lookup_join(
            phrases.filter("size(words) > 1"), extension_counts, ["lang", "phrase"]
        )
        .filter(f"longer IS NULL OR 100 * longer < {subsumption_percent} * count")
        .selectExpr("*", "explode(sequence(1, size(words) - 1)) AS k")
        .selectExpr(
            *("lang", "phrase", "count AS a", "k"),
            "substring_index(phrase, ' ', k) AS l_part",
            "substring_index(phrase, ' ', k - size(words)) AS r_part",
        )
    )
    for side in "lr":
        part_counts = phrases.selectExpr(
            "lang", f"phrase AS {side}_part", f"count AS {side}"
        )
        splits = lookup_join(splits, part_counts, ["lang", f"{side}_part"], "inner")
    to_decimal = "CAST({} AS decimal(19, 0))".format
    return (
        lookup_join(splits, broadcast_if_small(counts.totals), ["lang"], "inner")
        .withColumn(
            "score", expr(f"({to_decimal('a')} * n * 1000) DIV ({to_decimal('l')} * r)")
        )
        .groupBy("lang", "phrase", "a", "n")
        .agg(F.min(struct("score", "k", "l", "r")).alias("cut"))
        .select("lang", "phrase", "a", "cut.l", "cut.r", "n", "cut.score")
    )


def top_collocations(scored: DataFrame, limit: int) -> DataFrame:
    """Return the top `limit` rows of `score_collocations` per language, with a 1-based `rank`.

    Rows are first ranked within hash buckets, so no single task sorts an entire language.
    """
    sort_keys = (desc("score"), desc("a"), "phrase")
    bucket_window = Window.partitionBy("lang", pmod(F.hash("phrase"), lit(_BUCKETS)))
    ranked = scored
    for window in (bucket_window, Window.partitionBy("lang")):
        rank = row_number().over(window.orderBy(*sort_keys))
        ranked = ranked.withColumn("rank", rank).filter(col("rank") <= limit)
    return ranked.select(
        "lang", col("rank").cast("bigint"), *scored.drop("lang").columns
    )


def _pack_blocks(
    batches: Iterator[pa.RecordBatch], block_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Buffer texts by language, flushing the largest buffer as a block when over a size limit."""
    buffers = defaultdict(list)
    buffer_sizes = defaultdict(int)
    total_bytes = 0
    for batch in split_text_batches(batches):
        texts = python_values(batch["text"].cast(pa.binary()))
        for lang, text in zip(python_values(batch["lang"]), texts, strict=True):
            buffers[lang].append(text)
            buffer_sizes[lang] += len(text) + 1
            total_bytes += len(text) + 1
            if buffer_sizes[lang] > block_bytes or total_bytes > 4 * block_bytes:
                largest_lang = max(buffer_sizes, key=buffer_sizes.get)
                total_bytes -= buffer_sizes.pop(largest_lang)
                yield _encode_block(largest_lang, buffers.pop(largest_lang))
    for lang, texts in buffers.items():
        yield _encode_block(lang, texts)


def _encode_block(lang: str, texts: list[bytes]) -> pa.RecordBatch:
    """Dictionary-encode texts as a block whose `tokens` are 1-based indices into its `words`."""
    words, tokens = dictionary_encode_words(texts, _SPACES, _PIECE_ENDS)
    counts = np.bincount(tokens)[BREAK_TOKEN_ID + 1 :]
    lengths = [len(words) - 1]
    return pa.record_batch(
        {
            "lang": [lang],
            "n": [counts.sum()],
            "words": to_list_array(
                words[BREAK_TOKEN_ID + 1 :].view(pa.string()), lengths
            ),
            "counts": to_list_array(counts, lengths),
            "tokens": [compress_ints(tokens)],
        }
    )


def _build_vocabulary(blocks: DataFrame, min_count: int) -> DataFrame:
    """Return the `lang`, `word`, `count` and `word_id` of each frequent word."""
    frequent_words = stored(
        blocks.selectExpr("lang", "inline(arrays_zip(words, counts)) AS (word, count)")
        .groupBy("lang", "word")
        .agg(F.sum("count").alias("count"))
        .filter(col("count") >= min_count)
        .withColumn("bucket", pmod(xxhash64("word"), lit(_BUCKETS))),
        "vocabulary",
    )
    # One row per bucket, which bounds the size of the global window and the broadcast.
    buckets = frequent_words.groupBy("bucket").agg(F.sum("count").alias("length"))
    bucket_ends = buckets.select(
        "bucket", F.sum("length").over(Window.orderBy("bucket")).alias("end")
    )
    offset_from_end = F.sum("count").over(
        Window.partitionBy("bucket").orderBy("lang", "word")
    )
    word_id = shiftleft(col("end") - offset_from_end, _MAGNITUDE_BITS) + floor(
        log2("count")
    )
    joined = frequent_words.join(broadcast(bucket_ends), "bucket")
    return broadcast_if_small(
        joined.select("lang", "word", "count", word_id.alias("word_id"))
    )


def _with_word_ids(blocks: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Return each block's `tokens` and `word_ids`, in dictionary order with -1 for rare words."""
    words = blocks.selectExpr("block", "lang", "posexplode(words) AS (place, word)")
    entry = struct("place", coalesce("word_id", lit(-1)).alias("word_id"))
    id_mappings = (
        lookup_join(words, vocabulary, ["lang", "word"])
        .groupBy("block")
        .agg(sort_array(collect_list(entry))["word_id"].alias("word_ids"))
    )
    return blocks.join(id_mappings.hint("merge"), "block").select("tokens", "word_ids")


def _count_frequent_phrases(
    id_blocks: DataFrame,
    bloom_filters: Sequence[Broadcast],
    stretch: int,
    min_count: int,
) -> DataFrame:
    """Count the frequent phrases of `len(bloom_filters) + 2` words."""
    phrase_length = len(bloom_filters) + 2
    memory_budget = TRIE_BYTES

    def count_and_spill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trie = HatTrie(phrase_length, memory_budget)
        split_run = partial(_split_run_by_partition, stretch=stretch)
        for batch in batches:
            for block in zip(*batch.columns, strict=True):
                keys = _generate_candidates(
                    _decode_word_ids(*block), [bloom.value for bloom in bloom_filters]
                )
                for start in range(0, keys.shape[1], _PHRASES_AT_ONCE):
                    yield from map(
                        split_run, trie.add(keys[:, start : start + _PHRASES_AT_ONCE])
                    )
        yield from map(split_run, trie.spill())

    def merge_and_filter(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            row for batch in batches for row in zip(*map(python_values, batch.columns))
        )
        for _, runs in groupby(rows, itemgetter(0)):
            totals = _merge_partition_runs(
                (
                    decompress_ints(run).reshape(phrase_length + 1, -1)
                    for _, run in runs
                ),
                stretch,
            )
            keys, counts = totals.at(np.flatnonzero(totals.counts >= min_count))
            ids = to_list_array(keys.T.ravel(), np.full(len(counts), phrase_length))
            cell_hashes, bitmasks = _bloom_hashes(keys)
            yield pa.record_batch(
                {"ids": ids, "count": counts, "cell": cell_hashes, "bits": bitmasks}
            )

    num_partitions = get_shuffle_partitions(id_blocks.sparkSession)
    return (
        id_blocks.mapInArrow(count_and_spill, "part bigint, run binary")
        .repartitionById(num_partitions, (col("part") % num_partitions).cast("int"))
        .sortWithinPartitions("part")
        .mapInArrow(
            merge_and_filter,
            "ids array<bigint>, count bigint, cell bigint, bits bigint",
        )
    )


def _decode_word_ids(tokens: pa.Scalar, word_ids: pa.ListScalar) -> np.ndarray:
    """Decode a block's tokens to word ids, with -1 for breaks and rare words."""
    return np.append(-1, word_ids.values.to_numpy())[
        decompress_ints(tokens.as_py(), np.int32)
    ]


def _generate_candidates(
    ids: np.ndarray, bloom_filters: Sequence[np.ndarray]
) -> np.ndarray:
    """Return the phrases of `len(bloom_filters) + 2` words whose subphrases may all be frequent."""
    starts = np.flatnonzero(ids >= 0)
    for phrase_length, cells in enumerate([*bloom_filters, None], 2):
        starts = starts[:-1][np.diff(starts) == 1]
        keys = np.stack([ids[starts + offset] for offset in range(phrase_length)])
        if cells is not None:
            cell_hashes, bitmasks = _bloom_hashes(keys)
            starts = starts[
                cells[cell_hashes & (len(cells) - 1)] & bitmasks == bitmasks
            ]
    return keys


def _split_run_by_partition(run: Counts, stretch: int) -> pa.RecordBatch:
    """Split a sorted run by partition, hashing each phrase into its first word's key range."""
    range_start, magnitude = np.divmod(run.keys[0], 1 << _MAGNITUDE_BITS)
    offset = hash_sequences(run.keys[1:]).view(np.int64) & ((1 << magnitude) - 1)
    partition_ids = (range_start + offset) // stretch
    order = np.argsort(partition_ids, kind="stable")
    table = np.vstack(run.at(order))
    boundaries = find_run_boundaries(partition_ids[order])
    runs = [compress_ints(table[:, start:end]) for start, end in pairwise(boundaries)]
    return pa.record_batch({"part": partition_ids[order[boundaries[:-1]]], "run": runs})


def _merge_partition_runs(tables: Iterator[np.ndarray], stretch: int) -> Counts:
    """Merge a partition's runs, compacting periodically to bound memory use."""
    runs, num_unmerged = [], 0
    for table in tables:
        runs.append(Counts(table[:-1], table[-1]))
        num_unmerged += table.shape[1]
        if num_unmerged > 2 * stretch or len(runs) > _BUCKETS:
            runs, num_unmerged = [merge_runs(runs)], 0
    return merge_runs(runs)


def _bloom_hashes(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each phrase's Bloom filter cell hash and the mask of its three bits in that cell."""
    hashes = hash_sequences(keys).view(np.int64)
    return hashes >> 18, 1 << (hashes & 63) | 1 << (hashes >> 6 & 63) | 1 << (
        hashes >> 12 & 63
    )


def _build_bloom_filter(phrases: DataFrame) -> Broadcast:
    """Build and broadcast a Bloom filter; the driver collects at most `FILTER_CELLS` cells."""
    cells = np.zeros(
        min(FILTER_CELLS, 1 << (phrases.count() // 4).bit_length()), np.int64
    )
    cell_index = col("cell").bitwiseAND(len(cells) - 1)
    indices, bitmasks = (
        phrases.groupBy(cell_index).agg(bit_or("bits")).toArrow().columns
    )
    cells[indices.to_numpy()] = bitmasks.to_numpy()
    return phrases.sparkSession.sparkContext.broadcast(cells)


def _resolve_phrase_words(phrases: DataFrame, vocabulary: DataFrame) -> DataFrame:
    exploded = phrases.selectExpr("ids", "count", "posexplode(ids) AS (place, word_id)")
    return (
        lookup_join(exploded, vocabulary.drop("count"), ["word_id"], "inner")
        .groupBy("lang", "ids", "count")
        .agg(array_sort(collect_list(struct("place", "word")))["word"].alias("words"))
        .select("lang", "words", "count")
    )
