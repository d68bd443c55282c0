"""A bucketed copy of the fact table for shuffle-free volume lookups and year-over-year changes.

Facts are bucketed by province and procedure, so a task reads complete series, with every wait time
colocated with its volume. A very large province would skew the bucket sizes, so such provinces are
also salted by reporting area and year. Their wait times stay colocated with their volumes, and
only their series need a shuffle to be regrouped.

The initial write shuffles the facts once. Incremental updates shuffle only the changed facts.
"""

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, lag, when

from waitscope import schemas
from waitscope.domain import (
    COVERED_YEARS,
    P50,
    SERIES_KEY,
    SITE_KEY,
    VALUE_COLUMN,
    VOL,
    YearRange,
)
from waitscope.operators.changes import EARLIER_VALUES, FACT_ORDER, describe_steps
from waitscope.operators.detail import VOLUME_COLUMNS
from waitscope.plans.ordering import with_lag_columns
from waitscope.plans.resources import estimate_task_count
from waitscope.sources.star import Star
from waitscope.warehouse import catalog, tracking
from waitscope.warehouse.store import COMPRESSION, StagedBatches, Warehouse
from waitscope.warehouse.tables import Table

# `spread` is the salt column. It is 0 except in large provinces.
BUCKETED_FACTS = Table(
    "bucketed_facts", schemas.FACTS | {"spread": "int"}, by_year=True
)
BUCKET_KEYS = ("province_id", "procedure_id", "spread")

_LAYOUT_PROPERTY = "bucket_layout"
_MAX_BUCKETS = 100_000


@dataclass(frozen=True)
class BucketedFacts:
    """A `star` backed by the bucketed fact table, with the IDs of its salted `large_provinces`."""

    star: Star
    large_provinces: list[int]

    def attach_volume(self) -> DataFrame:
        """Return the same rows as `detail.attach_volume`, using one scan and a per-bucket sort."""
        is_volume = col("metric_id") == self.star.metric_id(VOL)
        site_year_window = Window.partitionBy(*SITE_KEY, "data_year", "spread")
        volume = F.max(when(is_volume, col(VALUE_COLUMN))).over(site_year_window)
        facts_with_volume = self.star.join_metrics(
            self.star.facts.withColumn("volume_cases", volume)
        )
        return facts_with_volume.filter(col("metric_code") != VOL).select(
            *VOLUME_COLUMNS
        )

    def yearly_changes(
        self,
        procedure: str | None = None,
        province: str | None = None,
        years: YearRange = COVERED_YEARS,
        metric: str = P50,
    ) -> DataFrame:
        """Return the same rows as `changes.yearly_changes`, shuffling only the large provinces."""
        star = self.star.searching_procedures(procedure).searching_provinces(province)
        columns = (*SERIES_KEY, *FACT_ORDER, "metric_name", "spread")
        facts = star.measurements(metric, years=years).select(*columns)
        series_window = Window.partitionBy(*SERIES_KEY, "spread").orderBy(*FACT_ORDER)
        lagged = facts.filter("spread = 0").withColumn(
            EARLIER_VALUES[0], lag(VALUE_COLUMN).over(series_window)
        )
        lagged = star.join_provinces(lagged, national=True).select(
            *lagged.columns, "province_name"
        )
        if self.large_provinces:
            is_large = col("province_id").isin(self.large_provinces)
            salted = facts.filter(is_large)
            salted = with_lag_columns(
                salted, SERIES_KEY, FACT_ORDER, VALUE_COLUMN, EARLIER_VALUES[:1]
            )
            # Broadcast is safe because there are fewer large provinces than buckets. A shuffle
            # join would send each province to a single task.
            province_names = star.provinces.filter(is_large).select(
                "province_id", "province_name"
            )
            lagged = lagged.unionByName(
                salted.join(broadcast(province_names), "province_id")
            )
        return describe_steps(star.join_procedures(lagged))


def update_buckets(warehouse: Warehouse, buckets: int | None = None) -> list[int]:
    """Incrementally refresh the bucketed table from the stored facts and return the years written.

    The bucket count and the large provinces are chosen on the first run. Pass `buckets` to rebuild
    the table with a new layout, e.g. after the fact table has grown significantly.
    """
    layout = None if buckets else warehouse.properties.get(_LAYOUT_PROPERTY)
    changes = tracking.changes_for(warehouse, BUCKETED_FACTS, distrust=layout is None)
    if layout and not changes.years:
        return []
    layout = layout or _choose_layout(changes.facts, buckets)
    warehouse.commit(
        _stage_bucketed_facts(warehouse, changes.facts, **layout),
        properties={**changes.progress, _LAYOUT_PROPERTY: layout},
        emptied_years=changes.rewritten,
    )
    return changes.years


def open_buckets(warehouse: Warehouse, star: Star) -> BucketedFacts:
    """Open the bucketed facts with the dimensions of `star`. Raises `LookupError` if missing or stale."""
    layout = warehouse.properties.get(_LAYOUT_PROPERTY)
    if not layout or tracking.changes_for(warehouse, BUCKETED_FACTS).years:
        raise LookupError(
            "The bucketed facts are absent or behind the facts; update them first"
        )
    # Spark only uses bucketing for tables registered in a catalog.
    database = catalog.unique_database_name(warehouse)
    catalog.create_database(warehouse, database)
    bucket_spec = f"""CLUSTERED BY ({", ".join(BUCKET_KEYS)}) SORTED BY ({", ".join(SERIES_KEY)})
        INTO {layout["buckets"]} BUCKETS"""
    all_batches = warehouse.spark.table(
        catalog.register_external_table(
            warehouse, database, BUCKETED_FACTS, bucket_spec
        )
    )
    facts = all_batches.filter(
        catalog.build_batch_predicate(warehouse.batches(BUCKETED_FACTS))
    ).drop("batch")
    return BucketedFacts(star.with_facts(facts), layout["large_provinces"])


def _choose_layout(facts: DataFrame, buckets: int | None) -> dict:
    """Choose the bucket count and the large provinces to salt.

    A province is large if it exceeds the average bucket size, so there are fewer of them than buckets.
    """
    spark = facts.sparkSession
    parallelism = spark.sparkContext.defaultParallelism
    # A single task sorts an entire bucket, on both write and read.
    buckets = buckets or min(
        _MAX_BUCKETS, max(parallelism, estimate_task_count(spark, facts.count()))
    )
    row_counts = facts.groupBy("province_id").count()
    skewed = row_counts.filter(
        col("count") * buckets > row_counts.agg(F.sum("count")).scalar()
    )
    return {
        "buckets": buckets,
        "large_provinces": [row.province_id for row in skewed.collect()],
    }


def _stage_bucketed_facts(
    warehouse: Warehouse, facts: DataFrame, buckets: int, large_provinces: list[int]
) -> StagedBatches:
    area_year_hash = F.hash("reporting_level_id", "region_name", "data_year").bitwiseOR(
        1
    )
    salt = when(col("province_id").isin(large_provinces), area_year_hash).otherwise(0)
    salted = schemas.conform_to_schema(
        facts.withColumn("spread", salt), BUCKETED_FACTS.columns
    )
    database = catalog.unique_database_name(warehouse)
    batch = warehouse.new_batch()
    catalog.create_database(warehouse, database)
    # Bucketed writes require saveAsTable. The table is external, so dropping it keeps the files.
    temp_table = f"{database}.writing_{uuid.uuid4().hex}"
    writer = salted.repartition(buckets, *BUCKET_KEYS).write.partitionBy("data_year")
    writer.bucketBy(buckets, *BUCKET_KEYS).sortBy(*SERIES_KEY).saveAsTable(
        temp_table,
        "parquet",
        path=warehouse.path(BUCKETED_FACTS, batch),
        compression=COMPRESSION,
    )
    warehouse.spark.sql(f"DROP TABLE {temp_table}")
    return {BUCKETED_FACTS: batch}
