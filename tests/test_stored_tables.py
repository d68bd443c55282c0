"""Tests for cleanup of intermediate tables in checkpointed pipelines."""

from concurrent.futures import ThreadPoolExecutor
from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame

from tests.building import to_sorted_tuples
from waitscope.plans.resources import stored, run_checkpointed_steps


def exists(table: DataFrame) -> bool:
    return Path(urlparse(table.inputFiles()[0]).path).parent.exists()


class DoublingStep:
    """Pipeline step that writes doubled IDs to a table and records its inputs and outputs."""

    def __init__(self):
        self.tables = []

    def __call__(self, df: DataFrame) -> DataFrame:
        self.tables += [df, stored(df.selectExpr("2 * id AS id"), "doubled")]
        return self.tables[-1]


@pytest.fixture
def numbers(spark) -> DataFrame:
    return stored(spark.range(3), "numbers")


def test_retains_only_input_and_final_result(numbers):
    doubling_step = DoublingStep()
    result_df = run_checkpointed_steps(numbers, [("step", doubling_step)] * 3)
    assert to_sorted_tuples(result_df) == [(0,), (8,), (16,)]
    assert [*map(exists, doubling_step.tables)] == [True, *[False] * 5]
    assert run_checkpointed_steps(result_df, []) is result_df
    assert to_sorted_tuples(
        run_checkpointed_steps(result_df, [("step", doubling_step)])
    ) == [(0,), (16,), (32,)]
    assert exists(result_df)


def test_nested_pipeline_result_is_cleaned_up_with_parent_step(numbers):
    nested_results = []

    def union_with_quadrupled(df: DataFrame) -> DataFrame:
        nested_results.append(
            run_checkpointed_steps(df, [("inner", DoublingStep())] * 2)
        )
        return nested_results[-1].union(df)

    result_df = run_checkpointed_steps(
        numbers, [("first", DoublingStep()), ("second", union_with_quadrupled)]
    )
    assert to_sorted_tuples(result_df) == [*zip([0, 0, 2, 4, 8, 16])]
    assert not exists(nested_results[0])


def test_failed_step_retains_its_input(numbers):
    captured_inputs = []

    def failing_step(df: DataFrame) -> DataFrame:
        captured_inputs.append(df)
        return df.filter("isnull(assert_true(id < 0, 'no good'))")

    with pytest.raises(PySparkException, match="no good"):
        run_checkpointed_steps(
            numbers, [("first", DoublingStep()), ("second", failing_step)]
        )
    run_checkpointed_steps(numbers, [("again", DoublingStep())])
    assert to_sorted_tuples(captured_inputs[0]) == [(0,), (2,), (4,)]


def test_retains_tables_written_concurrently_by_other_threads(numbers):
    other_thread_tables = []

    def write_in_other_thread(df: DataFrame) -> DataFrame:
        with ThreadPoolExecutor() as pool:
            other_thread_tables.append(pool.submit(stored, numbers, "other").result())
        return df

    run_checkpointed_steps(numbers, [("step", write_in_other_thread)] * 2)
    assert [*map(exists, other_thread_tables)] == [True, True]
