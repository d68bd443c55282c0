"""Tests comparing skew-resistant query plans with their naive equivalents."""

import re
from decimal import Decimal
from random import Random
from unittest.mock import Mock

import numpy as np
import pytest
from py4j.protocol import Py4JJavaError
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, count, expr, lag, rank

from tests.building import to_sorted_tuples
from tests.comparing import assert_same_rows, get_final_plan
from waitscope.plans import histograms, joins, ordering, resources
from waitscope.plans.matching import first_substring_match, match_by_substring
from waitscope.sources.tables import create_literal_table

NO_COALESCE_SETTINGS = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


@pytest.fixture(scope="module")
def skewed(spark):
    """Return 600 rows, about half in one hot group, with a null group, ties and several value bands."""
    rng = Random(1)
    values = [None, 0, 5, 5, 5, -1200, 999.99, 1000, 47000]
    rows = [
        (
            row_id,
            rng.choice(["hot"] * 5 + ["warm", None, f"a{row_id % 40}", f"b{row_id}"]),
            value,
        )
        for row_id in range(600)
        for value in [rng.choice([*values, rng.randrange(300000) / 100])]
    ]
    decimal_rows = [
        (row_id, group, value if value is None else Decimal(str(value)))
        for row_id, group, value in rows
    ]
    return create_literal_table(
        spark, {"id": "int", "grp": "string", "value": "decimal(10,2)"}, decimal_rows
    )


@pytest.mark.parametrize("slices", [1, 7, 250])
def test_lag_columns_match_window_function(configure, skewed, slices):
    configure(
        {ordering.HOT_GROUP_ROWS_SETTING: 20, "spark.sql.shuffle.partitions": slices}
        | NO_COALESCE_SETTINGS
    )
    window = Window.partitionBy("grp").orderBy("value", "id")
    expected_df = skewed.withColumns(
        {"one": lag("id").over(window), "two": lag("id", 2).over(window)}
    )
    actual_df = ordering.with_lag_columns(
        skewed, ["grp"], ["value", "id"], "id", ["one", "two"]
    )
    assert_same_rows(actual_df, expected_df)


@pytest.mark.parametrize("slices", [1, 7, 250])
def test_row_numbers_match_window_function(configure, skewed, slices):
    configure(
        {ordering.HOT_GROUP_ROWS_SETTING: 20, "spark.sql.shuffle.partitions": slices}
        | NO_COALESCE_SETTINGS
    )
    row_number = (
        F.row_number()
        .over(Window.partitionBy("grp").orderBy("value", "id"))
        .cast("bigint")
    )
    actual_df = ordering.with_row_number(skewed, ["grp"], ["value", "id"], "place")
    assert_same_rows(actual_df, skewed.withColumn("place", row_number))


def test_only_hot_groups_are_range_partitioned(configure, skewed):
    def get_plan() -> str:
        return get_final_plan(
            ordering.with_row_number(skewed, ["grp"], ["id"], "place")
        )

    assert "rangepartitioning" not in get_plan()
    configure({ordering.HOT_GROUP_ROWS_SETTING: 100})
    assert "rangepartitioning" in get_plan()


def test_cumulative_value_counts_match_window_functions(skewed):
    window = Window.partitionBy("grp")
    expected_df = skewed.dropna(subset=["value"]).select(
        "grp",
        "value",
        (rank().over(window.orderBy("value")) - 1).alias("below"),
        count("*").over(window).alias("group_size"),
        F.sum("value").over(window).alias("group_total"),
    )
    actual_df = histograms.cumulative_value_counts(skewed, ["grp"], "value")
    assert to_sorted_tuples(actual_df, *expected_df.columns) == to_sorted_tuples(
        expected_df.distinct()
    )


def test_quantiles_match_numpy(skewed):
    probabilities = [0, 0.25, 0.5, 0.9, 1]
    quantiles_df = (
        histograms.cumulative_value_counts(skewed, ["grp"], "value")
        .groupBy("grp")
        .agg(*(histograms.quantile("value", p).cast("double") for p in probabilities))
    )
    rows = skewed.dropna(subset=["value"]).collect()
    for group, *quantiles in quantiles_df.collect():
        values = [float(row.value) for row in rows if row.grp == group]
        assert quantiles == pytest.approx(np.quantile(values, probabilities).tolist())


def test_tiled_join_returns_each_pair_once(configure, skewed):
    configure({joins.TILE_ROWS_SETTING: 16})
    left_df = skewed.filter("id < 200").selectExpr("grp", "id AS left_id")
    right_df = skewed.selectExpr("grp", "id AS right_id")
    assert_same_rows(
        joins.tiled_join(left_df, right_df, ["grp"]),
        joins.lookup_join(left_df, right_df, ["grp"], "inner"),
    )


def test_lookup_join_splits_skewed_partition_between_aggregations_on_join_key(
    spark, configure
):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        }
    )
    df = spark.range(0, 100_000, 1, 8).selectExpr(
        "IF(id % 3 > 0, 0, id) AS key", "hash(id) AS x"
    )
    max_by_key_df = df.groupBy("key").agg(F.max("x").alias("greatest"))
    below_max_ratio_df = (
        joins.lookup_join(df, max_by_key_df, ["key"])
        .groupBy("key")
        .agg(avg(expr("x < greatest").cast("int")))
    )
    assert "skew=true" in get_final_plan(below_max_ratio_df)


@pytest.mark.parametrize("check", [joins.broadcast_catalog, joins.broadcast_if_small])
def test_only_small_tables_are_broadcast(spark, configure, check):
    configure({"spark.sql.autoBroadcastJoinThreshold": -1})

    def get_plan(row_count: int) -> str:
        return get_final_plan(spark.range(5).join(check(spark.range(row_count)), "id"))

    assert "Broadcast" in get_plan(100)
    assert "Broadcast" not in get_plan(2_500_000)


def test_cross_join_rejects_oversized_catalog(spark):
    oversized_df = spark.range(joins.CATALOG_MAX_MEMBERS + 1).toDF("member")
    with pytest.raises(Py4JJavaError, match="A catalog may have at most"):
        joins.cross_join_catalog(spark.range(2), oversized_df).collect()


def test_substring_matching_agrees_with_brute_force(spark):
    rng = Random(2)
    names = {"".join(rng.choices("abÉ \\😀", k=rng.randrange(25))) for _ in range(150)}
    searches = {"".join(rng.choices("Abé%_\\", k=rng.randrange(6))) for _ in range(150)}
    searches |= {name[2:] for name in names} | {
        f"{name[:9]}_{name[10:]}" for name in names
    }

    def like_to_regex(pattern: str) -> str:
        return "".join(
            {"%": ".*", "_": "."}.get(char, re.escape(char)) for char in pattern
        )

    expected = [
        (s, n)
        for s in searches
        for n in names
        if re.search(like_to_regex(s.lower()), n.lower())
    ]
    searches_df = create_literal_table(
        spark, {"search": "string"}, [[s] for s in [None, *searches] * 2]
    )
    names_df = create_literal_table(
        spark, {"name": "string"}, [[name] for name in names]
    )
    assert to_sorted_tuples(
        match_by_substring(searches_df, "search", names_df, "name")
    ) == sorted(expected)

    keyed_df = names_df.withColumn("key", names_df.name)
    min_key_by_search = dict(sorted(expected, reverse=True))
    assert (
        dict(
            to_sorted_tuples(
                first_substring_match(searches_df, "search", keyed_df, "name", "key")
            )
        )
        == min_key_by_search
    )


def test_work_folders_are_unique_paths_under_shared_folder(spark):
    first, second = (resources.new_work_folder(spark, "trial") for _ in range(2))
    assert first != second
    assert first.startswith(resources.get_shared_folder(spark))


def mock_session_without_shared_dir(master: str) -> Mock:
    session = Mock(**{"conf.get.return_value": None, "sparkContext.master": master})
    session.sparkContext.getCheckpointDir.return_value = None
    return session


def test_shared_folder_is_optional_only_in_local_mode():
    local_session = mock_session_without_shared_dir("local[4]")
    folder = resources.get_shared_folder(local_session)
    local_session.sparkContext.setCheckpointDir.assert_called_once_with(folder)
    with pytest.raises(RuntimeError, match=resources.CHECKPOINT_SETTING):
        resources.get_shared_folder(mock_session_without_shared_dir("yarn"))
