"""Exact deduplication with separate handling of heavy hitters to avoid skew.

Texts are duplicates if they match after collapsing each run of ASCII whitespace to one space. A
Misra-Gries summary finds candidate heavy-hitter digests, and an exact count verifies them. The id
to keep for each heavy hitter is broadcast, so its duplicates are resolved map-side. Only the other
digests are shuffled, and none of them accounts for more than 1 / (counters + 1) of the rows.

Null text is treated as empty. Every row is counted, so repeated rows are duplicates of each other.
The smallest `doc_id` in each group is kept, and a null id only if there is no other. Texts are
hashed in full regardless of length. Empty input produces empty output.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    broadcast,
    col,
    count,
    expr,
    lower,
    regexp_replace,
    row_number,
    sha2,
    unhex,
)

from waitscope.llm.columns import wrap_in_struct, doc_id, text_or_empty
from waitscope.plans.resources import materialize

# Size of the Misra-Gries summary, which is also the maximum number of rows broadcast.
DEFAULT_NUM_COUNTERS = 4096


def find_duplicate_groups(
    docs: DataFrame, counters: int = DEFAULT_NUM_COUNTERS
) -> DataFrame:
    """Return `doc_id`, `keep_id`, `group_size`, `kept` and `text_sha256` for each input row.

    `kept` is true for rows whose `doc_id` equals `keep_id`.
    """
    digests = materialize(docs.select(doc_id(), _text_digest()))
    heavy_hitters = broadcast(find_heavy_hitters(digests, counters))
    digest_window = Window.partitionBy("digest")
    unskewed_rows = digests.join(heavy_hitters, "digest", "left_anti").withColumns(
        {
            "keep_id": F.min("doc_id").over(digest_window),
            "group_size": count("*").over(digest_window),
        }
    )
    return unskewed_rows.unionByName(digests.join(heavy_hitters, "digest")).select(
        "doc_id",
        "keep_id",
        "group_size",
        expr("doc_id <=> keep_id AS kept"),
        lower(F.hex("digest")).alias("text_sha256"),
    )


def drop_exact_duplicates(
    docs: DataFrame, counters: int = DEFAULT_NUM_COUNTERS
) -> DataFrame:
    """Keep exactly one row per normalized text, preserving all input columns."""
    heavy_hitters = find_heavy_hitters(
        materialize(docs.select(doc_id(), _text_digest())), counters
    )
    dedup_window = Window.partitionBy("digest").orderBy(
        asc_nulls_last("doc_id"), "row.text"
    )
    return (
        wrap_in_struct(docs, doc_id(), _text_digest())
        .join(broadcast(heavy_hitters), "digest", "left")
        .filter("group_size IS NULL OR doc_id <=> keep_id")
        .withColumn("place", row_number().over(dedup_window))
        .filter("place = 1")
        .select("row.*")
    )


def find_heavy_hitters(digests: DataFrame, counters: int) -> DataFrame:
    """Find the duplicate groups that contain more than 1 / (counters + 1) of all rows.

    Returns `digest`, `keep_id` and `group_size`. A summary undercounts a digest by at most
    1 / (counters + 1) of the weight it has discarded. A digest above that share of the rows is
    therefore also above that share of the summaries' total weight, which holds for at most
    `counters` digests.
    """
    summaries = materialize(
        digests.select("digest").mapInArrow(
            lambda batches: _misra_gries(batches, counters),
            "digest binary, weight bigint",
        )
    )
    candidates = (
        summaries.groupBy("digest")
        .agg(F.sum("weight").alias("weight"))
        .filter(
            col("weight") * (counters + 1) > summaries.agg(F.sum("weight")).scalar()
        )
    )
    return materialize(
        digests.join(broadcast(candidates), "digest", "left_semi")
        .groupBy("digest")
        .agg(F.min("doc_id").alias("keep_id"), count("*").alias("group_size"))
        .filter(col("group_size") > max(1, digests.count() // (counters + 1)))
    )


def _text_digest() -> Column:
    # The pattern skips single spaces, which avoids nearly all replacements.
    normalized = regexp_replace(
        text_or_empty(), r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]", " "
    )
    return unhex(sha2(normalized, 256)).alias("digest")


def _misra_gries(
    batches: Iterator[pa.RecordBatch], counters: int
) -> Iterator[pa.RecordBatch]:
    """Add each batch to the summary, decrementing weights until at most `counters` are positive."""
    digests = pa.array([], pa.binary())
    weights = np.zeros(0, np.int64)
    for batch in batches:
        encoded = pa.concat_arrays([digests, batch["digest"]]).dictionary_encode()
        combined_weights = np.concatenate([weights, np.ones(len(batch), np.int64)])
        weights = np.bincount(encoded.indices.to_numpy(), combined_weights).astype(
            np.int64
        )
        if len(weights) > counters:
            weights -= np.partition(weights, -counters - 1)[-counters - 1]
        digests = encoded.dictionary.filter(weights > 0)
        weights = weights[weights > 0]
    yield pa.record_batch({"digest": digests, "weight": weights})
