"""SimHash near-duplicate detection using a grid range join on segment popcounts.

A 64-bit fingerprint is embedded as the popcounts of its 32 two-bit segments. Flipping a bit
changes one count by one, so the Manhattan distance between two embeddings is a lower bound on the
Hamming distance between their fingerprints.

A single 32-dimensional grid would give each cell too many neighbours, so the axes are split
across several grids of unit cells. Two points within distance d are within d // num_grids of each
other on at least one grid, so each point is joined with its own cell and the neighbouring cells
within that radius. Candidate pairs are filtered by full Manhattan distance and then verified by
Hamming distance. There are no false negatives.

Fingerprints are deduplicated before the join, skewed cells are split into tiles, and each task
emits only a spanning forest of the edges it finds.

A null text, or one without words, has fingerprint zero and is matched like any other. Duplicate
input rows each produce an output row. A component id is null only if all of its document ids are
null. Very long texts are hashed in full, in bounded batches. Empty input produces empty output.
"""

from collections.abc import Iterator
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    collect_list,
    count,
    expr,
    lit,
    pmod,
    xxhash64,
)

from waitscope.llm.batches import (
    list_offsets,
    python_values,
    slice_by_weight,
    split_text_batches,
)
from waitscope.llm.columns import wrap_in_struct, doc_id, text_or_empty
from waitscope.llm.components import find_component_roots, spanning_forest
from waitscope.plans.joins import broadcast_if_small, lookup_join
from waitscope.plans.resources import stored

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
HASH_SEED = 42

# Approximate maximum number of fingerprints on each side of a tile.
TILE_SIZE = 1024

_NUM_SEGMENTS = 32
_LOW_BITS_MASK = 0x5555_5555_5555_5555
# Probability that two random segments have the same popcount.
_EQUAL_COUNT_PROBABILITY = 3 / 8
_SHINGLE_BATCH_SIZE = 65_536
_PAIR_BATCH_SIZE = 500_000


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return `doc_id`, `fingerprint` and `component_id` for each input row.

    `component_id` is the smallest id reachable via edges of Hamming distance <= `max_distance`.
    """
    doc_fingerprints = stored(fingerprints(docs, shingle_words), "fingerprints")
    distinct = stored(
        doc_fingerprints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")),
        "fingerprints",
    )
    roots = find_component_roots(
        find_near_duplicate_edges(distinct.select("fingerprint"), max_distance)
    )
    with_roots = lookup_join(
        distinct, roots.withColumnRenamed("node", "fingerprint"), ["fingerprint"]
    )
    with_roots = with_roots.withColumn("root", coalesce("root", "fingerprint"))
    component_ids = with_roots.groupBy("root").agg(
        F.min("first_id").alias("component_id")
    )
    labelled = lookup_join(
        doc_fingerprints,
        lookup_join(with_roots, component_ids, ["root"]),
        ["fingerprint"],
    )
    return labelled.select("doc_id", "fingerprint", "component_id")


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep the lowest-id document of each group. Rows sharing an id are kept or dropped together."""
    duplicate_ids = (
        find_near_duplicate_groups(docs, shingle_words, max_distance)
        .groupBy("doc_id")
        .agg(expr("bool_or(doc_id <=> component_id) AS stays"))
        .filter("NOT stays")
        .select("doc_id")
    )
    deduplicated = lookup_join(
        wrap_in_struct(docs, doc_id()),
        broadcast_if_small(duplicate_ids),
        ["doc_id"],
        "left_anti",
    )
    return deduplicated.select("row.*")


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """Return `doc_id` and `fingerprint`, the bitwise strict majority of the word shingles' XXH64.

    Only ASCII letters are lower-cased, and every occurrence of a shingle counts. A text with
    fewer than `shingle_words` words is treated as a single shingle.
    """

    def fingerprint_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_text_batches(batches):
            texts = python_values(batch["text"].cast(pa.binary()))
            simhashes = b"".join(
                _compute_simhash(text, shingle_words) for text in texts
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "fingerprint": np.frombuffer(simhashes, "<i8"),
                }
            )

    return docs.select(doc_id(), text_or_empty()).mapInArrow(
        fingerprint_batches, "doc_id bigint, fingerprint bigint"
    )


def find_near_duplicate_edges(
    points: DataFrame,
    max_distance: int,
    radius: int | None = None,
    tile_size: int = TILE_SIZE,
) -> DataFrame:
    """Return edges (`node`, `parent`) with the same connectivity as all near-duplicate pairs.

    `points` holds distinct fingerprints. `radius` is the search radius on each grid and affects
    only the cost: a larger radius means fewer, finer grids, so more cell probes and fewer
    candidate pairs. It defaults to 1, or to 2 once an average cell would fill a tile.
    """
    if radius is None:
        axes_per_grid = _NUM_SEGMENTS / _min_grid_count(max_distance, 1)
        radius = (
            1
            if points.count() * _EQUAL_COUNT_PROBABILITY**axes_per_grid <= tile_size
            else 2
        )
    num_grids = _min_grid_count(max_distance, radius)
    if not 0 < num_grids <= _NUM_SEGMENTS:
        raise ValueError(
            f"No grids can cover a distance of {max_distance} at reach {radius}"
        )
    num_partitions = int(points.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    points = points.repartition(num_partitions, "fingerprint")
    build_side = _chunk_cells(
        _assign_grid_cells(points, num_grids, 0), "residents", tile_size
    )
    probe_side = _chunk_cells(
        _assign_grid_cells(points, num_grids, max_distance // num_grids),
        "visitors",
        tile_size,
    )
    return (
        build_side.join(probe_side.hint("merge"), "cell")
        .repartition(num_partitions, "cell", "residents_strip", "visitors_strip")
        .select("residents", "visitors")
        .mapInArrow(
            lambda tiles: _build_spanning_forests(tiles, max_distance),
            "node bigint, parent bigint",
        )
    )


def _compute_simhash(text: bytes, shingle_words: int) -> bytes:
    words = text.lower().split()
    starts = range(min(shingle_words, len(words)))
    shingles = map(b" ".join, zip(*(islice(words, start, None) for start in starts)))
    hashes = map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED))
    bit_counts = np.zeros(64, np.int64)
    num_shingles = 0
    while len(batch := np.fromiter(islice(hashes, _SHINGLE_BATCH_SIZE), "<u8")):
        bit_counts += (
            np.unpackbits(batch.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.int32)
        )
        num_shingles += len(batch)
    return np.packbits(2 * bit_counts > num_shingles).tobytes()


def _min_grid_count(max_distance: int, radius: int) -> int:
    """Return the fewest grids that put any near-duplicate pair within `radius` on some grid."""
    return max_distance // (radius + 1) + 1


def _segment_popcounts(simhashes: np.ndarray) -> np.ndarray:
    """Embed each fingerprint as a row of segment popcounts."""
    bits = np.unpackbits(simhashes.view(np.uint8)).reshape(-1, _NUM_SEGMENTS, 2)
    return bits.sum(axis=2, dtype=np.int64)


def _unary_encode_counts(simhashes: np.ndarray) -> np.ndarray:
    """Unary-encode the segment popcounts in 64 bits, so Hamming equals Manhattan distance."""
    low = simhashes & _LOW_BITS_MASK
    high = (simhashes >> 1) & _LOW_BITS_MASK
    return low | high | (low & high) << 1


def _hamming_distance(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return np.bitwise_count((left ^ right).view(np.uint64))


def _neighbour_offsets(num_axes: int, radius: int) -> list[tuple[int, ...]]:
    """Return every integer vector with an L1 norm of at most `radius`."""
    if not num_axes:
        return [()]
    deltas = range(-radius, radius + 1)
    return [
        (delta, *rest)
        for delta in deltas
        for rest in _neighbour_offsets(num_axes - 1, radius - abs(delta))
    ]


def _assign_grid_cells(points: DataFrame, num_grids: int, radius: int) -> DataFrame:
    """Emit one row per fingerprint and `cell` within `radius` of it, on every grid.

    Only one of two opposite offsets is used, since a pair need only be found in one direction.
    """
    grid_offsets = [
        (grid, axes, np.array(offset))
        for grid, axes in enumerate(np.array_split(np.arange(_NUM_SEGMENTS), num_grids))
        for offset in _neighbour_offsets(len(axes), radius)
        if offset >= (0,) * len(axes)
    ]

    def assign_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            simhashes = batch["fingerprint"].to_numpy()
            counts = _segment_popcounts(simhashes)
            for grid, axes, offset in grid_offsets:
                coords = counts[:, axes] + offset
                in_bounds = ((coords >= 0) & (coords <= 2)).all(axis=1)
                cells = (
                    coords[in_bounds] @ 3 ** np.arange(len(axes))
                ) * num_grids + grid
                yield pa.record_batch(
                    {"cell": cells, "fingerprint": simhashes[in_bounds]}
                )

    return points.mapInArrow(assign_cells, "cell bigint, fingerprint bigint")


def _chunk_cells(assignments: DataFrame, output_col: str, tile_size: int) -> DataFrame:
    """Collect each cell's fingerprints into lists of about `tile_size`, salting skewed cells."""
    num_chunks = ceil(count("*") / tile_size).alias("strips")
    skewed_cells = broadcast_if_small(
        assignments.groupBy("cell").agg(num_chunks).filter("strips > 1")
    )
    salt = pmod(xxhash64("fingerprint"), coalesce("strips", lit(1)))
    return (
        assignments.join(skewed_cells, "cell", "left")
        .groupBy("cell", salt.alias(f"{output_col}_strip"))
        .agg(collect_list("fingerprint").alias(output_col))
    )


def _build_spanning_forests(
    batches: Iterator[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    forest = np.zeros((2, 0), np.int64)
    for tiles in batches:
        for edges in _find_near_pairs(tiles, max_distance):
            forest = spanning_forest(np.concatenate([forest, edges], axis=1))
            if forest.shape[1] > _PAIR_BATCH_SIZE // 10:
                yield pa.record_batch(list(forest), ["node", "parent"])
                forest = forest[:, :0]
    yield pa.record_batch(list(forest), ["node", "parent"])


def _find_near_pairs(tiles: pa.RecordBatch, max_distance: int) -> Iterator[np.ndarray]:
    """Cross join the two sides of each tile, filtering by Manhattan and then Hamming distance."""
    build_side, probe_side = (side.flatten().to_numpy() for side in tiles.columns)
    build_counts = _unary_encode_counts(build_side)
    probe_counts = _unary_encode_counts(probe_side)
    build_sizes = tiles["residents"].value_lengths().to_numpy()
    tile_idx = tiles["visitors"].value_parent_indices().to_numpy()
    build_starts = list_offsets(build_sizes)[tile_idx]
    num_candidates = build_sizes[tile_idx]
    for chunk in slice_by_weight(num_candidates, _PAIR_BATCH_SIZE):
        pair_starts = list_offsets(num_candidates[chunk])
        probe_idx = np.repeat(np.arange(chunk.start, chunk.stop), num_candidates[chunk])
        build_idx = np.arange(len(probe_idx)) + np.repeat(
            build_starts[chunk] - pair_starts[:-1], num_candidates[chunk]
        )
        in_range = (
            _hamming_distance(probe_counts[probe_idx], build_counts[build_idx])
            <= max_distance
        )
        pairs = np.stack(
            [probe_side[probe_idx[in_range]], build_side[build_idx[in_range]]]
        )
        distance = _hamming_distance(*pairs)
        yield pairs[:, (distance > 0) & (distance <= max_distance)]
