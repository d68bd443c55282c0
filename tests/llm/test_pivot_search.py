"""Test top-k vector search against a brute-force reference."""

import math

import numpy as np
import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, lit
from pyspark.sql.pandas.group_ops import PandasCogroupedOps

from tests.llm.corpus import with_conflicting_columns
from waitscope.llm import pivot_search
from waitscope.sources.tables import create_literal_table


def make_pivot_table(spark, rows):
    embeddings = create_literal_table(
        spark, {"vec_id": "bigint", "embedding": "array<double>"}, rows
    )
    return pivot_search.build_pivot_table(
        pivot_search.quantize(with_conflicting_columns(embeddings), 64)
    )


def brute_force_knn(rows, k: int) -> list[tuple]:
    vectors = {
        vec_id: [math.floor(64 * x) for x in embedding] for vec_id, embedding in rows
    }
    results = []
    for query_id in sorted(vec_id for vec_id in vectors if vec_id % 20 == 0):
        scores = {
            vec_id: math.sumprod(vectors[query_id], v)
            for vec_id, v in vectors.items()
            if vec_id != query_id
        }
        top_ids = sorted(scores, key=lambda vec_id: (-scores[vec_id], vec_id))[:k]
        results += [
            (query_id, rank, vec_id, scores[vec_id])
            for rank, vec_id in enumerate(top_ids, 1)
        ]
    return results


def make_clustered_vectors(count: int) -> np.ndarray:
    rng = np.random.default_rng(8)
    return rng.normal(size=(20, 16))[np.arange(count) % 19] + rng.normal(
        0, 0.05, (count, 16)
    )


VECTOR_DATASETS = {
    "clustered": make_clustered_vectors(900),
    "noise": np.random.default_rng(1).normal(size=(600, 32)),
    "ties": np.random.default_rng(2).integers(-1, 2, (600, 2)) / 64,
    "huge": np.random.default_rng(3).normal(0, 3e6, (300, 3)),
}


@pytest.mark.parametrize("shape", VECTOR_DATASETS)
def test_results_match_brute_force_across_blocks(spark, shape):
    rows = list(enumerate(VECTOR_DATASETS[shape].tolist(), -40))
    neighbors_df = pivot_search.top_k(
        make_pivot_table(spark, rows), col("vec_id") % 20 == 0, 5, 250, 12
    )
    assert sorted(neighbors_df.collect()) == brute_force_knn(rows, 5)


def test_bound_prunes_most_candidates_in_clustered_data(spark):
    rows = make_pivot_table(
        spark, enumerate(make_clustered_vectors(3000).tolist())
    ).toArrow()
    [block] = pivot_search._build_blocks(rows)
    evaluated_counts = [
        block.search(block, query_index, 10)[2] for query_index in range(50)
    ]
    assert np.mean(evaluated_counts) < 0.2 * len(rows)


def test_clustered_vectors_are_pruned_before_shuffle(spark, monkeypatch):
    search_tile = pivot_search._search_tile
    shuffle_counters = []
    apply_in_arrow = PandasCogroupedOps.applyInArrow

    def apply_with_row_count(tiles, _, schema):
        counter = shuffle_counters[-1]

        def search(queries, candidates):
            counter.add(len(queries) + len(candidates))
            return search_tile(queries, candidates, 5)

        return apply_in_arrow(tiles, search, schema)

    monkeypatch.setattr(PandasCogroupedOps, "applyInArrow", apply_with_row_count)
    for count in (1000, 4000):
        rows = list(enumerate(make_clustered_vectors(count).tolist()))
        shuffle_counters.append(spark.sparkContext.accumulator(0))
        neighbors_df = pivot_search.top_k(
            make_pivot_table(spark, rows), col("vec_id") % 20 == 0, 5, 250, 25
        )
        assert sorted(neighbors_df.collect()) == brute_force_knn(rows, 5)
    # Sending every query to every block would shuffle 2,250 and 35,200 rows.
    small_count, large_count = (counter.value for counter in shuffle_counters)
    assert 0 < large_count < 6 * small_count and large_count < 3 * 4000


def test_handles_ragged_duplicate_null_and_non_finite_vectors(spark):
    rows = [
        (0, [1.0, 1.0]),
        (1, [-0.001, 1.0]),
        (2, [1.0]),
        (2, [1.0]),
        (3, []),
        (4, [1.0, 1.0, 9.0]),
        (None, [1.0, 1.0]),
        *zip((20, 40, 60, 80), (None, [None], [math.nan], [-math.inf])),
    ]
    neighbors_df = pivot_search.top_k(
        make_pivot_table(spark, rows), col("vec_id") % 20 == 0, 20
    )
    expected = [(0, 1, 4, 8192), (0, 2, 2, 4096), (0, 3, 1, 4032), (0, 4, 3, 0)]
    assert sorted(neighbors_df.collect()) == expected


def test_large_finite_vectors_raise_only_when_returned_score_overflows(spark):
    rows = [(0, [1e8, 1.0]), (1, [2.0, 3.0]), (2, [0.0, 3.4e7]), (3, [-1e40, 0.0])]
    rows.append((20, [0.5, 0.25]))
    table = make_pivot_table(spark, rows)
    is_query = col("vec_id") % 20 == 0
    assert sorted(pivot_search.top_k(table, is_query, 3).collect()) == brute_force_knn(
        rows, 3
    )
    with pytest.raises(PySparkException, match="and 3 overflows"):
        pivot_search.top_k(table, is_query, 4).collect()


@pytest.mark.parametrize("rows", [[], [(0, [1.0])]])
def test_fewer_than_two_vectors_returns_no_rows(spark, rows):
    assert pivot_search.top_k(make_pivot_table(spark, rows), lit(True), 20).isEmpty()
