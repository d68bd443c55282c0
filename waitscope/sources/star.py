"""The star schema: the fact table, its dimensions and the joins between them."""

from __future__ import annotations

from collections.abc import Callable
from functools import cache, partial, reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, lit

from waitscope.domain import NATIONAL_NAME, VALUE_COLUMN, YearRange
from waitscope.functions.text import contains
from waitscope.plans.joins import broadcast_catalog, lookup_join
from waitscope.sources.tables import read_table

# Maximum number of ids to push down as an IN filter. Larger selections rely on the join alone.
_PUSHED_IDS = 1000


def build_id_pushdown_filter(ids_df: DataFrame) -> Column:
    """Build a pushdown filter that keeps at least the rows whose id is in single-column `ids_df`.

    The ids are collected eagerly because an IN list, unlike a join, is pushed down to the Parquet
    reader. With too many ids the filter keeps every row, so the caller must still join.
    """
    ids = [member_id for (member_id,) in ids_df.take(_PUSHED_IDS + 1)]
    return col(ids_df.columns[0]).isin(ids) if len(ids) <= _PUSHED_IDS else lit(True)


class Star:
    """The star schema tables that the operators read, each loaded lazily on first use.

    Procedures, metrics, levels and targets are small lookup tables and are broadcast after a size
    check. Provinces grow with the data, so their broadcast is never forced. Every `join_*` method
    is an inner join: facts without a matching dimension row are dropped. A store that can get the
    latest year without scanning the facts passes `find_latest_year`, and a job that knows which
    series are too long for one task passes them as `long_series`.
    """

    def __init__(
        self,
        open_table: Callable[[str], DataFrame],
        national_name: str = NATIONAL_NAME,
        find_latest_year: Callable[[], int | None] | None = None,
        long_series: DataFrame | None = None,
    ):
        self.table = cache(open_table)
        self.national_name = national_name
        self.long_series = long_series
        self._find_latest_year = find_latest_year

    @classmethod
    def from_parquet(
        cls, spark: SparkSession, data_dir: str, national_name: str = NATIONAL_NAME
    ) -> Star:
        """Create a star from the `<name>.parquet` tables in a folder."""
        return cls(partial(read_table, spark, data_dir), national_name)

    @classmethod
    def from_catalog(
        cls, spark: SparkSession, namespace: str, national_name: str = NATIONAL_NAME
    ) -> Star:
        """Create a star from a namespace in any Spark catalog, such as a metastore or JDBC."""
        return cls(lambda name: spark.table(f"{namespace}.{name}"), national_name)

    @property
    def facts(self) -> DataFrame:
        return self.table("fact_wait_times")

    @property
    def provinces(self) -> DataFrame:
        return self.table("dim_provinces")

    @property
    def procedures(self) -> DataFrame:
        return self.table("dim_procedures")

    @property
    def metrics(self) -> DataFrame:
        return self.table("dim_metrics")

    @property
    def levels(self) -> DataFrame:
        return self.table("dim_reporting_levels")

    @property
    def targets(self) -> DataFrame:
        return self.table("wait_targets")

    @property
    def audit(self) -> DataFrame:
        return self.table("audit_data_loads")

    def with_facts(self, facts_df: DataFrame) -> Star:
        """Return a copy with the fact table replaced."""
        return self._replacing({"fact_wait_times": facts_df})

    def with_long_series(self, long_series: DataFrame) -> Star:
        """Return a copy with `long_series` set to the result of `changes.find_long_series`."""
        return Star(self.table, self.national_name, self._find_latest_year, long_series)

    def at_levels(self, *level_names: str) -> Star:
        """Filter the facts to the given reporting levels. All levels are included by default."""
        return self.with_facts(
            self.join_levels(self.facts, *level_names).drop("level_name")
        )

    def of_procedures(self, condition: Column) -> Star:
        """Filter the star to the procedures that match `condition`, and their facts."""
        return self._narrowed("dim_procedures", "procedure_id", condition)

    def of_metrics(self, condition: Column) -> Star:
        """Filter the star to the metrics that match `condition`, and their facts."""
        return self._narrowed("dim_metrics", "metric_id", condition)

    def searching_provinces(self, search_term: str | None) -> Star:
        """Filter to provinces whose name contains `search_term`, if given."""
        if search_term is None:
            return self
        name_matches = contains("province_name", lit(search_term))
        return self._narrowed("dim_provinces", "province_id", name_matches)

    def searching_procedures(self, search_term: str | None) -> Star:
        """Filter to procedures whose name contains `search_term` (case-insensitive), if given."""
        if search_term is None:
            return self
        return self.of_procedures(contains("procedure_name", lit(search_term)))

    def is_national(self) -> Column:
        """Return a predicate for rows whose `province_name` denotes the national total."""
        return col("province_name") == self.national_name

    def latest_year(self) -> Column:
        """Return the latest year in the whole fact table, as a literal or a scalar subquery."""
        if self._find_latest_year:
            return lit(self._find_latest_year()).cast("int")
        return self.facts.agg(F.max("data_year")).scalar()

    def metric_id(self, code: str) -> Column:
        """Return the id for a metric code, as a scalar subquery."""
        return (
            self.metrics.filter(col("metric_code") == code).select("metric_id").scalar()
        )

    def measurements(
        self,
        *metric_codes: str,
        years: YearRange | int | None = None,
        nulls: bool = False,
    ) -> DataFrame:
        """Return the facts joined to the metric dimension.

        All metrics are included if no `metric_codes` are given. `years` is a single year or a
        range. Facts with a null value are excluded unless `nulls` is set.
        """
        facts_df = self.facts if nulls else self.facts.filter(isnotnull(VALUE_COLUMN))
        if years is not None:
            start_year, end_year = (years, years) if isinstance(years, int) else years
            facts_df = facts_df.filter(col("data_year").between(start_year, end_year))
        if metric_codes:
            # Unlike a join, a scalar comparison is pushed down to the Parquet reader.
            metric_filters = (
                col("metric_id") == self.metric_id(code) for code in metric_codes
            )
            facts_df = facts_df.filter(reduce(or_, metric_filters))
        return self.join_metrics(facts_df, *metric_codes)

    def named(
        self,
        *metric_codes: str,
        years: YearRange | int | None = None,
        province: str | None = None,
        procedure: str | None = None,
        national: bool = False,
        nulls: bool = False,
    ) -> DataFrame:
        """Return `measurements` joined to the procedure and province dimensions.

        `province` and `procedure` are case-insensitive substring filters on the names. The
        national total is excluded unless `national` is set.
        """
        star = self.searching_procedures(procedure).searching_provinces(province)
        facts_df = star.join_procedures(
            star.measurements(*metric_codes, years=years, nulls=nulls)
        )
        return star.join_provinces(facts_df, national=national)

    def join_provinces(self, df: DataFrame, *, national: bool = False) -> DataFrame:
        """Add `province_code`, `province_name` and `region`."""
        provinces_df = self.provinces.select(
            "province_id", "province_code", "province_name", "region"
        )
        if not national:
            provinces_df = provinces_df.filter(~self.is_national())
        return lookup_join(df, provinces_df, ["province_id"], "inner")

    def join_procedures(self, df: DataFrame) -> DataFrame:
        """Add `procedure_name`, `procedure_category` and `is_surgery`."""
        procedures_df = broadcast_catalog(self.procedures).select(
            "procedure_id", "procedure_name", "procedure_category", "is_surgery"
        )
        return df.join(procedures_df, "procedure_id")

    def join_metrics(self, df: DataFrame, *codes: str) -> DataFrame:
        """Add `metric_code`, `metric_name`, `metric_type` and `unit_of_measurement`."""
        metrics_df = broadcast_catalog(self.metrics).select(
            "metric_id",
            "metric_code",
            "metric_name",
            "metric_type",
            "unit_of_measurement",
        )
        if codes:
            metrics_df = metrics_df.filter(col("metric_code").isin(*codes))
        return df.join(metrics_df, "metric_id")

    def join_levels(self, df: DataFrame, *names: str) -> DataFrame:
        """Add `level_name`."""
        levels_df = broadcast_catalog(self.levels).selectExpr(
            "level_id AS reporting_level_id", "level_name"
        )
        if names:
            levels_df = levels_df.filter(col("level_name").isin(*names))
        return df.join(levels_df, "reporting_level_id")

    def join_targets(self, df: DataFrame) -> DataFrame:
        """Add `target_days` by joining on `procedure_name`."""
        return df.join(broadcast_catalog(self.targets), "procedure_name")

    def _narrowed(self, dimension_name: str, join_key: str, condition: Column) -> Star:
        dimension_df = self.table(dimension_name).filter(condition)
        facts_df = self.facts.filter(
            build_id_pushdown_filter(dimension_df.select(join_key))
        )
        return self._replacing(
            {dimension_name: dimension_df, "fact_wait_times": facts_df}
        )

    def _replacing(self, overrides: dict[str, DataFrame]) -> Star:
        return Star(
            lambda name: overrides[name] if name in overrides else self.table(name),
            self.national_name,
        )
