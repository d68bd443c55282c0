"""Tests that warehouse jobs avoid redundant table scans. All data is synthetic."""

import pytest
from pyspark.sql import DataFrame

from tests.building import (
    ALDER,
    BIRCH,
    HIP,
    make_fact,
    make_fact_series,
    make_star,
    to_sorted_tuples,
)
from tests.comparing import assert_same_rows, get_final_plan
from waitscope.operators.scorecards import dashboard_summary
from waitscope.plans import ordering, resources
from waitscope.publishing import reports
from waitscope.queries import inputs
from waitscope.sources.tables import create_literal_table
from waitscope.warehouse import Warehouse, upkeep
from waitscope.warehouse.tables import (
    FACT_STATISTICS,
    FACTS,
    QUALITY_REPORT,
    SUMMARY,
    TRENDS,
)

LONG_SERIES_KEY = (ALDER, HIP, 1)


def append(warehouse: Warehouse, facts: list[dict]) -> None:
    inputs.append_facts(warehouse, make_star(warehouse.spark, facts).facts)


def make_long_and_short_series() -> list[dict]:
    return make_fact_series(range(8), 2010) + make_fact_series(
        [3, 2, 1], province_id=BIRCH
    )


def test_precomputed_hot_groups_are_pushed_down_without_changing_results(
    spark, configure, tmp_path
):
    configure({ordering.HOT_GROUP_ROWS_SETTING: 3})
    records = enumerate([7, None] * 4 + [8, 8, 9])
    create_literal_table(spark, {"id": "int", "grp": "int"}, records).write.parquet(
        str(tmp_path / "rows")
    )
    df = spark.read.parquet(str(tmp_path / "rows"))
    hot_groups = ordering.find_hot_groups(df, ["grp"])
    assert to_sorted_tuples(hot_groups) == [(None,), (7,)]

    lag_args = (df, ["grp"], ["id"], "id", ["earlier"])
    lagged_df = ordering.with_lag_columns(*lag_args, hot_groups=hot_groups)
    plan = get_final_plan(lagged_df)
    assert "EqualTo(grp,7)" in plan and "Aggregate" not in plan
    assert_same_rows(lagged_df, ordering.with_lag_columns(*lag_args))


@pytest.mark.parametrize(
    ("values", "expected"),
    [([], (0, None, 0)), ([None], (0, None, 0)), ([95, None, 60], (2, 77.5, 1))],
)
def test_headline_metrics_do_not_rescan_report(
    spark, tmp_path, monkeypatch, values, expected
):
    facts = [
        make_fact(value, metric="BENCH", province_id=i)
        for i, value in enumerate(values, 1)
    ]
    star = make_star(
        spark, [*facts, *facts, *(row | {"province_id": None} for row in facts)]
    )
    original_collect = type(star.facts).collect

    def collect_in_background_only(df: DataFrame) -> list:
        assert df.sparkSession is not spark
        return original_collect(df)

    monkeypatch.setattr(type(star.facts), "collect", collect_in_background_only)
    [export] = reports.export_reports(star, str(tmp_path), "benchmark").values()
    assert export.headline == dict(
        zip(("row_count", "mean_compliance", "rows_at_goal"), expected)
    )
    assert (export.file_name is None) == (expected[0] == 0)


@pytest.fixture
def scattered(warehouse) -> Warehouse:
    """Return a warehouse with one 2022 file and two 2023 loads with a duplicate and a null fact."""
    duplicate_fact = make_fact(2, region_name="")
    append(warehouse, [make_fact(1, 2022), duplicate_fact])
    append(warehouse, [duplicate_fact, {"data_year": 2023}])
    return warehouse


def test_maintenance_does_not_rescan_facts_for_counts_or_checksums(spark, scattered):
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    class RowCountingWarehouse(Warehouse):
        def read(self, table):
            df = super().read(table)
            return df.mapInArrow(count_rows, df.schema) if table is FACTS else df

    upkeep.maintain(RowCountingWarehouse(spark, scattered.root))
    expected_scans = ("values", "ids", "bounds of the new files", "their rows")
    assert rows_read.value == len(expected_scans) * scattered.read(FACTS).count()


@pytest.mark.parametrize("is_observed_twice", [False, True])
def test_maintenance_preserves_null_keys_and_duplicate_facts(
    scattered, monkeypatch, is_observed_twice
):
    def observe_twice(df, *aggregates):
        return df, lambda: [*df.union(df).agg(*aggregates).first()]

    if is_observed_twice:
        monkeypatch.setattr(upkeep, "observed", observe_twice)
    original_df = scattered.read(FACTS)
    assert upkeep.maintain(scattered)[-1] == upkeep.YearFileCounts(2023, 2, 1)
    assert_same_rows(scattered.read(FACTS), original_df)
    statistics = to_sorted_tuples(scattered.read(FACT_STATISTICS))
    assert (2023, "wait_time_id", 3, 1, 1, None, None) in statistics
    assert (2023, "province_id", 3, 1, 1, ALDER, ALDER) in statistics
    assert (2023, "region_name", 3, 1, 1, None, None) in statistics


def test_maintenance_writes_no_statistics_for_empty_fact_table(warehouse):
    assert upkeep.maintain(warehouse) == []
    assert warehouse.read(FACT_STATISTICS).isEmpty()


def test_id_statistics_partition_count_scales_with_row_count(spark, configure):
    configure({resources.TASK_ROWS_SETTING: 2})
    statistics_df = upkeep.compute_column_statistics(
        make_star(spark, make_fact_series([1, None] * 5)).facts
    )
    assert ", 5), REPARTITION_BY_NUM" in get_final_plan(statistics_df)
