"""Tests for data skipping on the sorted fact table and for its bucketed copy."""

import re

import pytest
from pyspark.sql import DataFrame, SparkSession

from tests.building import make_records, make_star, to_sorted_tuples
from tests.comparing import assert_same_rows, count_scanned_rows
from waitscope import Star
from waitscope.operators import detail, searches
from waitscope.plans.ordering import HOT_GROUP_ROWS_SETTING
from waitscope.plans.resources import TASK_ROWS_SETTING
from waitscope.queries import inputs
from waitscope.sources.tables import create_literal_table
from waitscope.warehouse import Warehouse, buckets
from waitscope.warehouse.tables import FACTS

LARGEST = 0


def generate_skewed_facts(spark: SparkSession, start_id: int, count: int) -> DataFrame:
    """Generate unsorted facts for 300 provinces, with a third in one province's sub-regions."""
    return spark.range(start_id, start_id + count).selectExpr(
        "string(id) AS wait_time_id",
        f"IF(id % 3 = 0, {LARGEST}, pmod(xxhash64(id), 300)) AS province_id",
        "1 + pmod(hash(id, 1), 2) AS procedure_id",
        "1 + pmod(hash(id, 2), 4) AS metric_id",
        "IF(id % 3 = 0, 2, 1) AS reporting_level_id",
        "2022 + pmod(hash(id, 3), 2) AS data_year",
        "nullif(pmod(hash(id, 4), 50), 7) AS indicator_result",
        "IF(id % 3 = 0, string(id % 1000), NULL) AS region_name",
    )


def read_stored_star(warehouse: Warehouse) -> Star:
    provinces = make_records(
        "dim_provinces", *((n, str(n), f"Province {n:03d}") for n in range(300))
    )
    return make_star(warehouse.spark, dim_provinces=provinces).with_facts(
        warehouse.read(FACTS)
    )


def test_single_province_search_skips_most_fact_rows(spark, warehouse, configure):
    inputs.append_facts(warehouse, generate_skewed_facts(spark, 0, 150_000))
    inputs.append_facts(warehouse, generate_skewed_facts(spark, 150_000, 1500))
    star = read_stored_star(warehouse)
    searches_df = create_literal_table(
        spark, {"search_text": "string"}, [("ce 123",), ("CE 12_",), (None,)]
    )
    batch_result = (
        searches.batch_search_province_waits(star, searches_df)
        .filter("search_text = 'ce 123'")
        .toArrow()
    )

    configure({"spark.sql.adaptive.enabled": "false"})
    single_search_df = searches.search_province_waits(star, "ce 123")
    assert 0 < count_scanned_rows(single_search_df, "indicator_result") < 151_500 / 10
    # Per year and metric, the scan reads the province's Parquet page and the page where the next metric starts.
    assert (
        0
        < count_scanned_rows(star.named(province="ce 123"), "indicator_result")
        < 151_500 / 7
    )
    assert_same_rows(single_search_df, batch_result)
    expected_df = generate_skewed_facts(spark, 0, 151_500).filter(
        "province_id = 123 AND metric_id = 1"
    )
    assert to_sorted_tuples(single_search_df, "wait_time_id") == to_sorted_tuples(
        expected_df.dropna(thresh=7), "wait_time_id"
    )


@pytest.mark.parametrize("per_core", [1000, 4000])
def test_bucket_count_scales_with_fact_count(spark, warehouse, configure, per_core):
    configure({TASK_ROWS_SETTING: 500})
    fact_count = per_core * spark.sparkContext.defaultParallelism
    inputs.append_facts(warehouse, generate_skewed_facts(spark, 0, fact_count))
    buckets.update_buckets(warehouse)
    star = read_stored_star(warehouse)
    volumes_df = buckets.open_buckets(warehouse, star).attach_volume()
    assert volumes_df.rdd.getNumPartitions() == fact_count // 500
    assert_same_rows(volumes_df, detail.attach_volume(star))
