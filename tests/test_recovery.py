"""Tests that jobs recover from losing an executor's cached blocks and shuffle files."""

from concurrent.futures import wait

import pytest
from pyspark.sql import SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from tests.building import make_sheet_row, make_staged_rows, to_sorted_tuples
from waitscope.plans.joins import broadcast_if_small
from waitscope.plans.resources import materialize, materialize_with_aggregates, observed
from waitscope.warehouse.tables import FACTS


@pytest.fixture(autouse=True)
def idle_session(background_queries):
    wait(background_queries.values())


def simulate_executor_loss(spark: SparkSession) -> None:
    """Drop all cached RDD blocks and unregister the local executor's shuffle outputs."""
    spark_env = spark.sparkContext._jsc.env()
    for rdd_id in spark.sparkContext._jsc.getPersistentRDDs():
        spark_env.blockManager().master().removeRdd(rdd_id, True)
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())


def test_materialized_dataframe_survives_executor_loss(spark):
    df = materialize(
        spark.range(50).repartition(3).selectExpr("id", "current_timestamp()")
    )
    expected = to_sorted_tuples(df)
    simulate_executor_loss(spark)
    assert to_sorted_tuples(df) == expected


def test_metrics_observed_during_write_trigger_no_extra_jobs(spark):
    def count_jobs(job_group: str, action) -> int:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", job_group)
        action(spark.range(10))
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
        spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
        return len(spark.sparkContext.statusTracker().getJobIdsForGroup(job_group))

    assert materialize_with_aggregates(spark.range(10), count("*"), F.sum("id"))[1] == [
        10,
        45,
    ]
    assert (
        count_jobs("measured", broadcast_if_small)
        == count_jobs("plain", materialize)
        > 0
    )


def test_metrics_are_computed_when_observation_times_out(spark, monkeypatch):
    monkeypatch.setattr("waitscope.plans.resources._OBSERVATION_SECONDS", 0)
    _, get_metrics = observed(spark.range(10), F.sum("id"))
    assert get_metrics() == [45]
