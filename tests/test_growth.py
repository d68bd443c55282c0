"""Tests that broadcasts, shuffles and tasks stay small as tables grow. All data is synthetic."""

import re
from pathlib import Path
from random import Random

import pytest
from pyspark.sql import DataFrame, DataFrameWriter

from tests.building import (
    BIRCH,
    make_fact,
    make_records,
    make_fact_series,
    make_star,
    to_sorted_tuples,
)
from waitscope.operators import trend_tests, two_sample
from waitscope.plans import matching, resources
from waitscope.queries import loads
from waitscope.sources.tables import create_literal_table
from waitscope.warehouse import upkeep
from waitscope.warehouse.tables import FACTS, TRENDS, Table


def get_initial_plan(df: DataFrame) -> str:
    """Return the physical plan before adaptive query execution applies runtime statistics."""
    return df.select("*")._jdf.queryExecution().executedPlan().toString()


@pytest.fixture
def plans(spark, monkeypatch) -> list[tuple[str, str]]:
    """Capture the target and initial plan of every checkpoint and Parquet write in the test."""
    captured_plans = []
    dataframe_cls = type(spark.range(0))
    original_checkpoint = dataframe_cls.checkpoint
    original_parquet = DataFrameWriter.parquet

    def spy_checkpoint(df):
        captured_plans.append(("checkpoint", get_initial_plan(df)))
        return original_checkpoint(df)

    def spy_parquet(writer, path):
        captured_plans.append((path, get_initial_plan(writer._df)))
        return original_parquet(writer, path)

    monkeypatch.setattr(dataframe_cls, "checkpoint", spy_checkpoint)
    monkeypatch.setattr(DataFrameWriter, "parquet", spy_parquet)
    return captured_plans


@pytest.mark.parametrize(
    "name", ["compare_provinces", "comparison_answers", "mann_whitney"]
)
def test_requests_and_samples_are_never_broadcast(spark, plans, name):
    requests = make_records(
        "comparison_requests", (1, "Alder", "New Birch", "Hip Repair", [2018, 2019])
    )
    facts = make_fact_series([1, 2, 3]) + make_fact_series([4, 6, 8], province_id=BIRCH)
    star = make_star(spark, facts, comparison_requests=requests)
    result_df = getattr(two_sample, name)(star, star.table("comparison_requests"))
    for plan in (get_initial_plan(result_df), *(plan for _, plan in plans)):
        assert not re.search(
            r"BroadcastHashJoin .*(sample|smaller|province_name)", plan
        )
    assert result_df.count() == 1


def get_last_write_plan(plans: list[tuple[str, str]], table: Table) -> str:
    return [plan for target, plan in plans if f"/{table.name}/batch=" in target][-1]


def test_long_search_text_is_not_duplicated_per_substring(spark, monkeypatch):
    text = "".join(Random(4).choices("abcdefgh ", k=1500))
    materialized_sizes = []

    def spy_materialize(df):
        materialized_df = resources.materialize(df)
        materialized_sizes.append(
            sum(len(str(tuple(row))) for row in materialized_df.collect())
        )
        return materialized_df

    monkeypatch.setattr(matching, "materialize", spy_materialize)
    names_df = create_literal_table(
        spark, {"key": "int", "name": "string"}, [(1, "Alder"), (2, text)]
    )
    expected = {"LD": 1, text: 2, f"%{text[:9]}_{text[10:]}%%": 2}
    searches_df = create_literal_table(
        spark, {"search": "string"}, [[s] for s in (*expected, f"{text}a")]
    )
    matches_df = matching.first_substring_match(
        searches_df, "search", names_df, "name", "key"
    )
    assert dict(to_sorted_tuples(matches_df)) == expected
    assert sum(materialized_sizes) < 100 * len(text)


def get_running_count_partitions(df: DataFrame) -> set[int]:
    band_partitioning_pattern = (
        r"hashpartitioning\(province_name#\d+, procedure_name#\d+, band#\w+, (\d+)\)"
    )
    return set(map(int, re.findall(band_partitioning_pattern, get_initial_plan(df))))


@pytest.mark.parametrize("count", [30, 60])
def test_mann_kendall_partitions_scale_with_row_count(spark, configure, count):
    configure({resources.TASK_ROWS_SETTING: 20})
    result_df = trend_tests.mann_kendall(
        make_star(spark, make_fact_series(range(count), 1960)).named("P50")
    )
    assert get_running_count_partitions(result_df) == {count // 5}
    assert to_sorted_tuples(result_df, "data_points", "s_statistic") == [
        (count, count * (count - 1) // 2)
    ]


def test_trend_answers_partitions_scale_with_non_null_wait_count(spark, configure):
    configure({resources.TASK_ROWS_SETTING: 20})
    result_df = trend_tests.trend_answers(
        make_star(spark, make_fact_series([*range(60), None], 1960))
    )
    assert get_running_count_partitions(result_df) == {12}
    assert to_sorted_tuples(result_df, "data_points", "mk_statistic", "slope") == [
        (60, 1770, 1)
    ]


def test_ids_are_range_partitioned_before_distinct_count(spark, configure, worked_dir):
    configure({resources.TASK_ROWS_SETTING: 10})
    totals_df = loads.fact_append(spark, worked_dir)
    first_operator = re.findall(
        r"Aggregate|\bExchange \w+", get_initial_plan(totals_df)
    )[-1]
    assert first_operator == "Exchange rangepartitioning"
    assert (
        to_sorted_tuples(totals_df, "distinct_ids")
        == to_sorted_tuples(totals_df, "fact_count")
        != []
    )


def test_ids_are_packed_before_shuffle_and_distinct_count_is_exact(spark, configure):
    configure({resources.TASK_ROWS_SETTING: 3})
    uuid = "0a1b2c3d-0000-4000-8000-00000000abcd"
    ids = [uuid, uuid, uuid.upper(), f"{uuid}\n", uuid.replace("-", ""), "", None, None]
    facts_df = make_star(
        spark, [make_fact(1, wait_time_id=fact_id) for fact_id in ids]
    ).facts
    stats_df = upkeep.compute_column_statistics(facts_df)
    assert re.search(
        r"Exchange hashpartitioning\(data_year#\d+, packed#", get_initial_plan(stats_df)
    )
    assert (2023, "wait_time_id", 8, 2, 5, None, None) in to_sorted_tuples(stats_df)
