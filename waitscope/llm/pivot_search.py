"""Exact top-k inner product search using a pivot table.

The table stores each vector's distance to every pivot. By the triangle inequality, the largest
difference between two vectors' pivot distances is a lower bound on their distance d. Since
2<q, x> = |q|^2 + |x|^2 - d^2, this gives an upper bound on their score. A query evaluates
candidates in descending order of that bound and stops once it falls below the k-th best score.

The same bound prunes cells before the shuffle. Vectors with the same nearest pivot form a cell,
which is hash-partitioned into blocks of bounded size. A query first probes one block of the cell
with the highest upper bound, and the k-th score there becomes its minimum score (`floor`). It is
then routed only to cells whose range of pivot distances allows that score. Each task searches one
block for a bounded batch of queries (`strip`). Pruning depends on the data: it skips nearly all
work for clustered vectors and little for uniform noise.

Rows with a null id, a null vector, or a null or non-finite component are dropped. Finite vectors
of any magnitude are scored exactly; the search fails only if a returned score overflows a bigint.
Duplicate ids are resolved by keeping the lexicographically smallest vector. Shorter vectors are
zero-padded. Ties are broken by the smaller id. Empty input gives empty output.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    desc,
    explode,
    expr,
    floor,
    forall,
    format_string,
    lit,
    pmod,
    posexplode,
    raise_error,
    row_number,
    sequence,
    struct,
    transform,
    when,
    xxhash64,
)

from waitscope.llm.batches import to_list_array
from waitscope.llm.columns import bounded_sample
from waitscope.plans.resources import stored

DEFAULT_PIVOT_COUNT = 24
# Pivots are selected from a sample of this size. They affect performance, never the result.
PIVOT_SAMPLE_SIZE = 1024
CANDIDATE_BLOCK_SIZE = 8192
QUERY_BLOCK_SIZE = 2048

_RESULT_SCHEMA = "query_id bigint, vec_id bigint, score bigint"
# Tolerance for rounding distances to single precision, relative to the largest distance.
_ROUNDING_TOLERANCE = 1e-6
# Larger scores are clamped to this value, which preserves their order relative to in-range scores.
_OVERFLOW_SCORE = 2**63 - 1
_NO_LOWER_BOUND = -_OVERFLOW_SCORE
_TILE_KEYS = ("cell", "block", "strip")


def quantize(embeddings: DataFrame, scale: int) -> DataFrame:
    """Return `vec_id` and `vector`, each component of `embedding` times `scale`, rounded down."""
    scaled = transform("embedding", lambda component: component.cast("double") * scale)
    # A null component yields null, and NaN compares greater than infinity, so both are filtered out.
    is_finite = forall("embedding", lambda component: F.abs(component) < float("inf"))
    # Doubles from 2^53 up are already integers, and may overflow the bigint that `floor` returns.
    floored = transform(
        scaled, lambda x: when(F.abs(x) < 2.0**53, floor(x)).otherwise(x)
    )
    return (
        embeddings.filter(col("vec_id").isNotNull() & is_finite)
        .groupBy(col("vec_id").cast("bigint").alias("vec_id"))
        .agg(F.min(floored).alias("vector"))
    )


def build_pivot_table(
    vectors: DataFrame, pivot_count: int = DEFAULT_PIVOT_COUNT
) -> DataFrame:
    """Materialize each `vec_id` and integer `vector` with its pivot `distances` and `cell`."""
    vectors = stored(vectors, "vectors")
    sample = bounded_sample(vectors, "vec_id", PIVOT_SAMPLE_SIZE)
    pivots = _select_farthest_first_pivots(
        _to_padded_matrix(sample["vector"].combine_chunks()), pivot_count
    )

    @arrow_udf("array<float>")
    def compute_pivot_distances(vector_lists: pa.Array) -> pa.Array:
        points = _to_padded_matrix(vector_lists, pivots.shape[1])
        padded_pivots = np.pad(pivots, ((0, 0), (0, points.shape[1] - pivots.shape[1])))
        distances = np.stack(
            [np.linalg.norm(points - pivot, axis=1) for pivot in padded_pivots], axis=1
        )
        return to_list_array(
            distances.astype(np.float32).ravel(), np.full(len(points), len(pivots))
        )

    pivot_table = vectors.select(
        "vec_id", "vector", compute_pivot_distances("vector").alias("distances")
    )
    cell = expr("int(array_position(distances, array_min(distances))) - 1")
    return stored(pivot_table.withColumn("cell", cell), "pivot-table")


def top_k(
    pivot_table: DataFrame,
    is_query: Column,
    k: int,
    candidate_block_size: int = CANDIDATE_BLOCK_SIZE,
    query_block_size: int = QUERY_BLOCK_SIZE,
) -> DataFrame:
    """For each row matching `is_query`, return the `k` other rows with the highest inner product.

    The output columns are `query_id`, `rank` (1-based), `vec_id` and `score`.
    """
    cells = Cells.of(pivot_table, candidate_block_size)
    candidates = pivot_table.withColumn("block", cells.own_block())
    initial_probes = _plan_initial_probes(pivot_table.filter(is_query), cells, k)
    initial_hits = stored(
        _search_cells(initial_probes, candidates, cells, k, query_block_size),
        "first-neighbours",
    )
    remaining_hits = _search_cells(
        _plan_remaining_probes(initial_probes, initial_hits, cells, k),
        candidates,
        cells,
        k,
        query_block_size,
    )
    all_hits = initial_hits.unionByName(remaining_hits)
    rank_window = Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    rank = row_number().over(rank_window).alias("rank")
    top_hits = all_hits.select("query_id", rank, "vec_id", "score").filter(
        col("rank") <= k
    )
    overflow_error = raise_error(
        format_string("Score of %d and %d overflows", "query_id", "vec_id")
    )
    score = when(F.abs("score") < _OVERFLOW_SCORE, col("score")).otherwise(
        overflow_error
    )
    return top_hits.withColumn("score", score)


@dataclass(frozen=True)
class Cells:
    """Per-cell statistics: row count, block count, and min and max distance to each pivot."""

    sizes: np.ndarray
    blocks: list[int]
    least: np.ndarray
    greatest: np.ndarray

    @classmethod
    def of(cls, pivot_table: DataFrame, candidate_block_size: int) -> "Cells":
        """Aggregate a pivot table into cell statistics, collecting one row per (cell, pivot) pair."""
        distance_stats = (
            pivot_table.select(
                "cell", posexplode("distances").alias("pivot", "distance")
            )
            .groupBy("cell", "pivot")
            .agg(F.count("*"), F.min("distance"), F.max("distance"))
            .collect()
        )
        pivot_count = 1 + max((row["pivot"] for row in distance_stats), default=0)
        sizes, (min_dist, max_dist) = np.zeros(pivot_count, np.int64), np.zeros(
            (2, pivot_count, pivot_count)
        )
        for cell, pivot, *aggregates in distance_stats:
            sizes[cell], min_dist[cell, pivot], max_dist[cell, pivot] = aggregates
        return cls(
            sizes, (sizes // candidate_block_size + 1).tolist(), min_dist, max_dist
        )

    def block_count(self) -> Column:
        """Return the number of blocks in a row's `cell`."""
        return lit(self.blocks)[col("cell")]

    def own_block(self) -> Column:
        """Return the block that a row's id hashes to within its `cell`."""
        return pmod(xxhash64("vec_id"), self.block_count()).cast("int")

    def ceilings(self, distances: pa.ListArray) -> np.ndarray:
        """Return an upper bound on the score for each query and cell, or -inf for an empty cell."""
        query_distances = _to_padded_matrix(distances, len(self.sizes))
        upper_bounds = np.full(query_distances.shape, -np.inf)
        for cell in np.flatnonzero(self.sizes):
            gaps = np.maximum(
                self.least[cell] - query_distances,
                query_distances - self.greatest[cell],
            )
            # The first pivot is the origin, so the distance to it is the norm.
            squared_norms = query_distances[:, 0] ** 2 + self.greatest[cell, 0] ** 2
            upper_bounds[:, cell] = _score_upper_bounds(
                squared_norms, gaps.max(axis=1), query_distances.max(axis=1)
            )
        return upper_bounds


def _plan_initial_probes(queries: DataFrame, cells: Cells, k: int) -> DataFrame:
    """Assign each query the `cell` and `block` to probe first, with an unbounded `floor`."""

    @arrow_udf("int")
    def select_best_cell(distances: pa.Array) -> pa.Array:
        # A cell needs k rows besides the query to establish a minimum score.
        has_enough_rows = cells.sizes >= min(k + 1, cells.sizes.max())
        upper_bounds = np.where(has_enough_rows, cells.ceilings(distances), -np.inf)
        return pa.array(upper_bounds.argmax(axis=1), pa.int32())

    routed = queries.withColumns(
        {"cell": select_best_cell("distances"), "floor": lit(_NO_LOWER_BOUND)}
    )
    return stored(routed.withColumn("block", cells.own_block()), "first-visits")


def _plan_remaining_probes(
    initial_probes: DataFrame, initial_hits: DataFrame, cells: Cells, k: int
) -> DataFrame:
    """Return one row per query and unsearched `cell` and `block` that may score at least its `floor`."""

    @arrow_udf("array<int>")
    def select_candidate_cells(distances: pa.Array, min_scores: pa.Array) -> pa.Array:
        is_candidate = cells.ceilings(distances) >= min_scores.to_numpy()[:, None]
        return to_list_array(
            is_candidate.nonzero()[1].astype(np.int32), is_candidate.sum(axis=1)
        )

    kth_scores = (
        initial_hits.groupBy(col("query_id").alias("vec_id"))
        .agg(F.min("score").alias("last_score"), F.count("*").alias("neighbours"))
        .filter(col("neighbours") == k)
    )
    min_score = coalesce("last_score", "floor")
    routes = initial_probes.join(kth_scores, "vec_id", "left").select(
        "vec_id",
        "vector",
        "distances",
        struct("cell", "block").alias("searched"),
        select_candidate_cells("distances", min_score).alias("cells"),
        min_score.alias("floor"),
    )
    return (
        stored(routes, "routes")
        .withColumn("cell", explode("cells"))
        .withColumn("block", explode(sequence(lit(0), cells.block_count() - 1)))
        .filter("cell <> searched.cell OR block <> searched.block")
    )


def _search_cells(
    probes: DataFrame,
    candidates: DataFrame,
    cells: Cells,
    k: int,
    query_block_size: int,
) -> DataFrame:
    """Return each probe's top `k` hits at or above its `floor`. Unprobed cells are not shuffled."""
    probes_per_cell = dict(probes.groupBy("cell").count().collect())
    probes_per_block = (
        probes_per_cell.get(cell, 0) / num_blocks
        for cell, num_blocks in enumerate(cells.blocks)
    )
    num_strips = lit(
        [math.ceil(count / query_block_size) for count in probes_per_block]
    )[col("cell")]
    num_partitions = int(probes.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def group_by_tile(df: DataFrame, strip: Column, *passthrough_cols: str):
        columns = (
            "vec_id",
            "vector",
            "distances",
            *passthrough_cols,
            "cell",
            "block",
            strip.alias("strip"),
        )
        return (
            df.select(*columns)
            .repartition(num_partitions, *_TILE_KEYS)
            .groupBy(*_TILE_KEYS)
        )

    # Strips and blocks use different hashes of the id, so a block's probes spread over all its strips.
    query_tiles = group_by_tile(probes, pmod(F.hash("vec_id"), num_strips), "floor")
    candidate_tiles = group_by_tile(
        candidates.filter(num_strips > 0), explode(sequence(lit(0), num_strips - 1))
    )
    return query_tiles.cogroup(candidate_tiles).applyInArrow(
        lambda left, right: _search_tile(left, right, k), _RESULT_SCHEMA
    )


def _score_upper_bounds(
    squared_norms: np.ndarray, gaps: np.ndarray, max_pivot_distance: np.ndarray
) -> np.ndarray:
    """Compute each pair's score upper bound from its summed squared norms and pivot distance gap."""
    # Distances that overflow single precision give NaN, which `fmax` maps to the trivial bound of 0.
    min_distance = np.fmax(
        gaps - _ROUNDING_TOLERANCE * (gaps + 2 * max_pivot_distance), 0
    )
    return np.maximum(
        (squared_norms * (1 + _ROUNDING_TOLERANCE) - min_distance**2) / 2,
        _NO_LOWER_BOUND,
    )


@dataclass(frozen=True)
class Block:
    """Pivot table rows as NumPy arrays. `distances` has one row per pivot."""

    ids: np.ndarray
    vectors: np.ndarray
    squared_norms: np.ndarray
    distances: np.ndarray

    def search(
        self,
        queries: "Block",
        query_index: int,
        k: int,
        min_score: int = _NO_LOWER_BOUND,
    ) -> tuple[np.ndarray, np.ndarray, int]:
        """Return a query's top `k` ids and scores at or above `min_score`, and the number evaluated."""
        query_distances = queries.distances[:, query_index]
        gaps = (
            np.abs(self.distances - query_distances[:, None])
            .max(axis=0)
            .astype(np.float64)
        )
        squared_norms = self.squared_norms + queries.squared_norms[query_index]
        upper_bounds = _score_upper_bounds(squared_norms, gaps, query_distances.max())
        order = np.flatnonzero(
            (upper_bounds >= min_score) & (self.ids != queries.ids[query_index])
        )
        order = order[np.argsort(-upper_bounds[order])]

        ids, scores = self.ids[:0], self.ids[:0]
        num_evaluated, batch_size = 0, 8 * k
        while num_evaluated < len(order) and (
            len(ids) < k or upper_bounds[order[num_evaluated]] >= scores[-1]
        ):
            rows = order[num_evaluated : num_evaluated + batch_size]
            batch_scores = _clip_to_int64(
                self.vectors.take(rows, axis=0) @ queries.vectors[query_index]
            )
            meets_threshold = batch_scores >= (
                scores[-1] if len(ids) == k else min_score
            )
            ids = np.concatenate([ids, self.ids[rows[meets_threshold]]])
            scores = np.concatenate([scores, batch_scores[meets_threshold]])
            top_indices = np.lexsort((ids, -scores))[:k]
            ids = ids[top_indices]
            scores = scores[top_indices]
            num_evaluated = num_evaluated + len(rows)
            batch_size = 2 * batch_size
        return ids, scores, num_evaluated


def _search_tile(asked: pa.Table, held: pa.Table, k: int) -> pa.Table:
    hits = [np.zeros((3, 0), np.int64)]
    if asked.num_rows and held.num_rows:
        queries, candidates = _build_blocks(asked, held)
        for query_index, (query_id, min_score) in enumerate(
            zip(queries.ids, asked["floor"].to_numpy())
        ):
            ids, scores, _ = candidates.search(queries, query_index, k, min_score)
            hits.append(np.stack([np.full(len(ids), query_id), ids, scores]))
    return pa.table(list(np.concatenate(hits, axis=1)), ["query_id", "vec_id", "score"])


def _build_blocks(*tables: pa.Table) -> list[Block]:
    """Convert tables to equal-width blocks, using the fastest dtype that keeps inner products exact."""
    vector_columns = [table["vector"].combine_chunks() for table in tables]
    width = max(vectors.value_lengths().to_numpy().max() for vectors in vector_columns)
    matrices = [_to_padded_matrix(vectors, width) for vectors in vector_columns]
    squared_norms_by_table = [
        np.square(matrix, dtype=np.float64).sum(axis=1) for matrix in matrices
    ]
    max_squared_norm = max(map(np.max, squared_norms_by_table))
    blocks = []
    for table, matrix, squared_norms in zip(
        tables, matrices, squared_norms_by_table, strict=True
    ):
        distances = table["distances"].combine_chunks().flatten().to_numpy()
        distances_by_pivot = np.ascontiguousarray(distances.reshape(len(table), -1).T)
        ids = table["vec_id"].to_numpy()
        blocks.append(
            Block(
                ids,
                _to_exact_dtype(matrix, max_squared_norm),
                squared_norms,
                distances_by_pivot,
            )
        )
    return blocks


def _to_exact_dtype(matrix: np.ndarray, max_squared_norm: float) -> np.ndarray:
    if max_squared_norm < 2**62:
        return matrix.astype(np.float32 if max_squared_norm < 2**24 else np.int64)
    return np.frompyfunc(int, 1, 1)(matrix)


def _clip_to_int64(scores: np.ndarray) -> np.ndarray:
    clipped = (
        scores.clip(-_OVERFLOW_SCORE, _OVERFLOW_SCORE)
        if scores.dtype == object
        else scores
    )
    return clipped.astype(np.int64)


def _to_padded_matrix(lists: pa.ListArray, min_width: int = 0) -> np.ndarray:
    lengths = lists.value_lengths().to_numpy()
    matrix = np.zeros((len(lists), lengths.max(initial=min_width)))
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = lists.flatten().to_numpy()
    return matrix


def _select_farthest_first_pivots(sample: np.ndarray, pivot_count: int) -> np.ndarray:
    """Select pivots by farthest-first traversal from the origin, which gives the Cauchy-Schwarz bound."""
    pivots = [np.zeros(sample.shape[1])]
    min_distances = np.linalg.norm(sample, axis=1)
    while len(pivots) < pivot_count and min_distances.any():
        pivots.append(sample[min_distances.argmax()].astype(np.float64))
        min_distances = np.minimum(
            min_distances, np.linalg.norm(sample - pivots[-1], axis=1)
        )
    return np.array(pivots)
