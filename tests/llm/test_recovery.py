"""Operators of several jobs give the same rows if blocks and shuffle files vanish in between."""

from concurrent.futures import wait

import pytest
from pyspark.sql import DataFrameWriter

from tests.comparing import assert_same_rows
from tests.test_recovery import simulate_executor_loss
from waitscope.llm import queries

QUERIES = [
    queries.exact_duplicates,
    queries.near_duplicates,
    queries.language_model_scores,
    queries.source_mix,
    queries.phrase_collocations,
    queries.similar_documents,
]


@pytest.mark.parametrize("query", QUERIES, ids=lambda query: query.__name__)
def test_losing_the_executor_after_every_step(
    spark, small_dir, request, monkeypatch, query
):
    def then_lose(step):
        def lossy(*arguments, **options):
            result = step(*arguments, **options)
            simulate_executor_loss(spark)
            return result

        return lossy

    expected = query(spark, small_dir).toArrow()
    wait(request.getfixturevalue("background_queries").values())
    for owner, name in (
        (DataFrameWriter, "parquet"),
        (type(spark.range(0)), "checkpoint"),
    ):
        monkeypatch.setattr(owner, name, then_lose(getattr(owner, name)))
    assert_same_rows(query(spark, small_dir), expected)
