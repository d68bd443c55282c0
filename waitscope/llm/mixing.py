"""Mix sources to target weights, interleaved by a low-discrepancy schedule.

Each source's documents are reshuffled for every epoch, concatenated, and split into blocks of a
fixed word count until the source reaches its target. The schedule maps the van der Corput sequence
onto the sources' cumulative block counts, which assigns every slot of the mix to a source, and
ranks the slots within each source. Joining rank to block number assigns blocks to slots. Every
source meets its target to the nearest word, and every prefix of the mix approximates the overall
weights.

Planning never shuffles document text. Offsets within a source come from running sums over two
levels of hash buckets, and ranks from a closed-form expression, so large sources are distributed
across all tasks. The only unpartitioned windows process one row per source. The result is
deterministic and independent of input partitioning.

Null text has size 0, and documents without words are never sampled. A null source is treated like
any other, and sources without a positive weight are not sampled. Every row is counted and keeps
its own columns, even if its id is duplicated or null. Long documents span as many blocks as
needed. Empty input produces empty output.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    count,
    explode,
    expr,
    floor,
    isnull,
    least,
    length,
    lit,
    monotonically_increasing_id,
    shiftright,
    try_divide,
    when,
    xxhash64,
)

from waitscope.llm.columns import wrap_in_struct, doc_id, text_or_empty, word_count
from waitscope.plans.joins import broadcast_if_small, lookup_join
from waitscope.plans.resources import materialize, stored

BLOCK_WORDS = 2048
SEED = 17

_DOCUMENT = ("doc_id", "source", "checksum")
_ROW = ("row_id", *_DOCUMENT, "size")
_BUCKET_DOCUMENTS = 64
_POINTS_PER_ROW = 1024


@dataclass(frozen=True)
class MixPlan:
    """The sampling plan for a data mix.

    `sizes` is the output of `compute_document_sizes`, and `targets` holds each source's
    `source_size` and `target`. `row_spans` is `spans` plus the `row_id` of each span's input row.
    """

    sizes: DataFrame
    targets: DataFrame
    row_spans: DataFrame

    @property
    def spans(self) -> DataFrame:
        """The document spans that make up the mix.

        Each row places `n_words` words of a document, starting at `first_word`, at `position` in
        the block assigned to `slot`. `epoch` is the pass over the source that produced the span.
        """
        return self.row_spans.drop("row_id")

    def usage(self) -> DataFrame:
        """Return each input row with its source's size and target, and its total words `taken`."""
        all_rows = self.sizes.selectExpr(*_ROW, "0L AS taken")
        sampled = self.row_spans.selectExpr(*_ROW, "n_words AS taken")
        totals = (
            all_rows.unionByName(sampled)
            .groupBy(*_ROW)
            .agg(F.sum("taken").alias("taken"))
        )
        return lookup_join(totals, broadcast_if_small(self.targets), ["source"]).select(
            "doc_id", "size", "source_size", "target", "taken", "source"
        )

    def documents(self, docs: DataFrame) -> DataFrame:
        """Return the rows of `docs` in mix order, once for each epoch that samples them.

        Text is not truncated, so a source may exceed its target by less than one document. `docs`
        must contain the columns used to compute the sizes, and may contain others.
        """
        first_spans = self.spans.filter("first_word = 0").select(
            *_DOCUMENT, "slot", "position"
        )
        other_cols = self.sizes.schema["checksum"].metadata["others"]
        keyed = wrap_in_struct(docs, *_document_key(other_cols))
        # Deduplicate on the join key, or each identical row would match the spans of all of them.
        if not self.sizes.groupBy(*_DOCUMENT).count().filter("count > 1").isEmpty():
            keyed = keyed.dropDuplicates(list(_DOCUMENT))
        joined = lookup_join(keyed, broadcast_if_small(first_spans), _DOCUMENT, "inner")
        return joined.orderBy("slot", "position").select("row.*")


def get_texts_with_position(mixed: DataFrame) -> DataFrame:
    """Return `doc_id`, `text` and zero-based `mix_position` for saved `MixPlan.documents` output.

    Spark does not preserve file order on read, so the mix order is recovered from the Parquet file
    names and row indexes. Input without file metadata is first written out in its current order.
    """
    try:
        metadata = mixed.metadataColumn("_metadata")
        location_cols = (
            metadata.file_name.alias("file"),
            metadata.row_index.alias("row"),
        )
        indexed = mixed.select(doc_id(), text_or_empty(), *location_cols)
    except AnalysisException:
        return get_texts_with_position(
            stored(mixed.select(doc_id(), text_or_empty()), "mixed")
        )
    # The window has one row per file. Part numbers can exceed five digits, so sort by length first.
    start = _exclusive_running_sum(
        "rows", Window.orderBy(length("file"), "file")
    ).alias("start")
    file_offsets = (
        indexed.groupBy("file").agg(expr("max(row) + 1 AS rows")).select("file", start)
    )
    return lookup_join(indexed, broadcast_if_small(file_offsets), ["file"]).selectExpr(
        "doc_id", "text", "start + row AS mix_position"
    )


def compute_document_sizes(docs: DataFrame) -> DataFrame:
    """Persist each row's `doc_id`, `source`, `checksum`, `size` in words and unique `row_id`."""
    other_cols = [
        name for name in docs.columns if name not in ("doc_id", "source", "text")
    ]
    sizes = docs.select(
        *_document_key(other_cols), word_count(text_or_empty()).alias("size")
    )
    return stored(sizes.withColumn("row_id", monotonically_increasing_id()), "sizes")


def plan_mix(
    sizes: DataFrame,
    weights: DataFrame,
    volume: float,
    max_epochs: float,
    block_words: int = BLOCK_WORDS,
    seed: int = SEED,
) -> MixPlan:
    """Allocate `volume` times the total word count to sources by `weights` (`source`, `weight`).

    Each source is capped at `max_epochs` times its size. Any shortfall is redistributed among the
    other sources in proportion to their weights.
    """
    targets = materialize(
        _compute_source_targets(sizes, weights, volume, max_epochs, block_words)
    )
    total_blocks, max_documents = targets.agg(
        F.sum("blocks"), F.max("documents")
    ).first()
    bucket_bits = max(1, ((max_documents or 0) // _BUCKET_DOCUMENTS).bit_length())
    block_spans = _split_into_blocks(
        _build_shuffled_streams(sizes, targets, bucket_bits, seed), block_words
    )
    # Force a sort-merge join: Spark estimates the schedule is as small as `targets` and would
    # otherwise broadcast it.
    schedule = schedule_slots(targets, total_blocks or 0).hint("merge")
    spans = lookup_join(block_spans, schedule, ["source", "block"], "inner")
    columns = ["slot", "position", *_ROW, "epoch", "first_word", "n_words"]
    return MixPlan(sizes, targets, spans.select(*columns))


def schedule_slots(targets: DataFrame, slots: int) -> DataFrame:
    """Return each zero-based `slot` with its `source` and, as `block`, its rank in that source.

    Scaled by a power of two, the van der Corput sequence is the integers in bit-reversed order.
    Each source is assigned `blocks` points starting at `first_point`, and points beyond the last
    source are skipped. A point's slot is therefore the number of assigned points that precede it,
    and its rank is the number of those that belong to the same source.
    """
    end = "first_point + blocks"
    points = (
        targets.filter("blocks > 0")
        .selectExpr(
            "*", f"explode(sequence(first_point, {end} - 1, {_POINTS_PER_ROW})) AS run"
        )
        .repartition(
            int(targets.sparkSession.conf.get("spark.sql.shuffle.partitions")), "run"
        )
        .selectExpr(
            "*",
            f"explode(sequence(run, least(run + {_POINTS_PER_ROW}, {end}) - 1)) point",
        )
    )
    bits = max(1, (slots - 1).bit_length())
    rank = _count_preceding_points(end, bits) - _count_preceding_points(
        "first_point", bits
    )
    slot = _count_preceding_points(f"{slots}L", bits)
    return points.select(slot.alias("slot"), "source", rank.alias("block"))


def _document_key(others: Sequence[str]) -> list[Column]:
    """Return the columns that identify a document.

    The checksum covers the text and the `others` columns, whose names are stored in its metadata.
    """
    values = [col(f"`{name.replace('`', '``')}`").cast("string") for name in others]
    # xxhash64 skips nulls, so include null flags to record which columns are null.
    checksum = xxhash64(text_or_empty(), *values, *map(isnull, values))
    return [
        doc_id(),
        col("source"),
        checksum.alias("checksum", metadata={"others": others}),
    ]


def _count_preceding_points(bound: str, bits: int) -> Column:
    """Count the integers below `bound` that precede `point` in bit-reversed order.

    Each set bit of the point contributes the integers that share its lower bits and have that bit
    clear, which form an arithmetic progression.
    """
    terms = (
        f"getbit(point, {k}) * shiftright({bound} - point % {2**k}L + {2 ** (k + 1) - 1}L, {k + 1})"
        for k in range(bits)
    )
    return expr(" + ".join(terms))


def _exclusive_running_sum(column: str, window: WindowSpec) -> Column:
    preceding_rows = window.rowsBetween(Window.unboundedPreceding, -1)
    return coalesce(F.sum(column).over(preceding_rows), lit(0))


def _compute_source_targets(
    sizes: DataFrame,
    weights: DataFrame,
    volume: float,
    max_epochs: float,
    block_words: int,
) -> DataFrame:
    """Compute targets by water-filling: weight times a common level, capped at each ceiling.

    Sources saturate in order of ceiling divided by weight. Each source's candidate level assumes
    that all earlier sources are saturated. Candidates increase while that assumption holds and
    decrease afterwards, so the common level is their maximum.
    """
    source_stats = sizes.groupBy("source").agg(
        F.sum("size").alias("source_size"), count("*").alias("documents")
    )
    positive_weights = weights.filter("weight > 0").groupBy("source")
    weighted = lookup_join(
        source_stats,
        positive_weights.agg(expr("double(max(weight)) AS weight")),
        ["source"],
    )
    global_window = Window.partitionBy()
    saturation_order = Window.orderBy(
        asc_nulls_last(col("ceiling") / col("weight")), "source"
    )
    remaining_words = F.sum("source_size").over(
        global_window
    ) * volume - _exclusive_running_sum("ceiling", saturation_order)
    remaining_weight = F.sum("weight").over(global_window) - _exclusive_running_sum(
        "weight", saturation_order
    )
    allocation = coalesce(col("weight") * F.max("level").over(global_window), lit(0.0))
    return (
        weighted.withColumn("ceiling", col("source_size") * float(max_epochs))
        .withColumn(
            "level",
            when(col("weight") > 0, try_divide(remaining_words, remaining_weight)),
        )
        .withColumn("target", least("ceiling", allocation))
        .withColumn("quota", least(floor(col("target") + 0.5), floor("ceiling")))
        .withColumn("blocks", expr(f"(quota + {block_words - 1}) DIV {block_words}"))
        .withColumn(
            "first_point", _exclusive_running_sum("blocks", Window.orderBy("source"))
        )
        .select(
            "source",
            "source_size",
            "documents",
            "target",
            "quota",
            "blocks",
            "first_point",
        )
    )


def _build_shuffled_streams(
    sizes: DataFrame, targets: DataFrame, bucket_bits: int, seed: int
) -> DataFrame:
    """Return one row per document and epoch, with its `start` word offset in the source's stream.

    `bucket` is a prefix of the shuffle hash, so the number of buckets does not affect the order.
    `shelf` is a coarser bucket made of the first half of that prefix, which limits each window
    partition to about the square root of a source's bucket count.
    """
    quotas = targets.filter("quota > 0").select("source", "source_size", "quota")
    bucketed = (
        lookup_join(
            sizes.filter("size > 0"), broadcast_if_small(quotas), ["source"], "inner"
        )
        .withColumn("epoch", explode(expr("sequence(0L, (quota - 1) DIV source_size)")))
        .withColumn("draw", xxhash64(lit(seed), "epoch", "doc_id", "checksum"))
        .withColumn("bucket", shiftright("draw", 64 - bucket_bits))
        .withColumn("shelf", shiftright("bucket", bucket_bits // 2))
    )
    epoch_keys = ["source", "epoch"]
    shelf_keys = [*epoch_keys, "shelf"]
    bucket_keys = [*epoch_keys, "shelf", "bucket"]
    offsets = lookup_join(
        _with_start_offsets(bucketed, shelf_keys, "bucket"),
        _with_start_offsets(bucketed, epoch_keys, "shelf"),
        shelf_keys,
        "inner",
    )
    bucket_window = Window.partitionBy(*bucket_keys).orderBy(
        "draw", "doc_id", "checksum", "row_id"
    )
    offset_in_bucket = _exclusive_running_sum("size", bucket_window)
    joined = lookup_join(
        bucketed.withColumn("in_bucket", offset_in_bucket),
        offsets,
        bucket_keys,
        "inner",
    )
    start = "epoch * source_size + shelf_start + bucket_start + in_bucket AS start"
    return joined.selectExpr("*", start).filter("start < quota")


def _with_start_offsets(
    df: DataFrame, partition_cols: Sequence[str], part: str
) -> DataFrame:
    """Return each `part` per partition with `<part>_start`, the word count of preceding parts."""
    start = _exclusive_running_sum(
        "words", Window.partitionBy(*partition_cols).orderBy(part)
    )
    totals = df.groupBy(*partition_cols, part).agg(F.sum("size").alias("words"))
    return totals.select(*partition_cols, part, start.alias(f"{part}_start"))


def _split_into_blocks(streams: DataFrame, block_words: int) -> DataFrame:
    """Return one row per block that a document overlaps. A source's last block may be partial."""
    return (
        streams.selectExpr(
            "*", "least(start + size, quota) AS stop", f"{block_words}L AS width"
        )
        .selectExpr(
            "*", "explode(sequence(start DIV width, (stop - 1) DIV width)) AS block"
        )
        .selectExpr(
            *_ROW,
            "epoch",
            "block",
            "greatest(start - block * width, 0) AS position",
            "greatest(block * width - start, 0) AS first_word",
            "least(stop, (block + 1) * width) - greatest(start, block * width) AS n_words",
        )
    )
