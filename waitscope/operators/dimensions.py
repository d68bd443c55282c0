"""Queries that list and search dimension members."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, explode, expr, lit

from waitscope.plans.joins import labelled_union
from waitscope.plans.ordering import with_row_number
from waitscope.plans.resources import materialize
from waitscope.sources.star import Star

# Maps each dimension's display title to its table and member name column.
NAME_COLUMNS = {
    "Provinces": ("dim_provinces", "province_name"),
    "Procedures": ("dim_procedures", "procedure_name"),
    "Metrics": ("dim_metrics", "metric_name"),
    "Reporting Levels": ("dim_reporting_levels", "level_name"),
}


def find_provinces(
    star: Star, pattern: str | None = None, region: str | None = None
) -> DataFrame:
    """Return provinces sorted by name, optionally filtered by ILIKE pattern and region."""
    provinces_df = _filter_equal(star.provinces, region=region)
    if pattern is not None:
        provinces_df = provinces_df.filter(col("province_name").ilike(pattern))
    return provinces_df.orderBy("province_name", "province_id")


def find_provinces_in_same_region(star: Star, province_name: str) -> DataFrame:
    """Return all provinces in the given province's region, including itself, sorted by name."""
    regions_df = _filter_equal(star.provinces, province_name=province_name).select(
        "region"
    )
    same_region_df = star.provinces.join(regions_df, "region", "left_semi")
    return same_region_df.select(*star.provinces.columns).orderBy(
        "province_name", "province_id"
    )


def find_procedures(
    star: Star, category: str | None = None, is_surgery: bool | None = None
) -> DataFrame:
    """Return procedures sorted by name, optionally filtered by category and surgery flag."""
    procedures_df = _filter_equal(
        star.procedures, procedure_category=category, is_surgery=is_surgery
    )
    return procedures_df.orderBy("procedure_name", "procedure_id")


def find_metrics(star: Star, metric_type: str | None = None) -> DataFrame:
    """Return metrics sorted by name, optionally filtered by type."""
    return _filter_equal(star.metrics, metric_type=metric_type).orderBy(
        "metric_name", "metric_id"
    )


def build_pick_lists(lookups: Mapping[str, DataFrame]) -> DataFrame:
    """Union labelled `find_*` results into one table, numbering each list's rows in name order."""
    columns = ("member_id", "member_code", "member_name")
    members_by_lookup = {
        name: df.select(*df.columns[:3]).toDF(*columns) for name, df in lookups.items()
    }
    return _union_with_positions(
        "lookup", members_by_lookup, ["member_name", "member_id"]
    )


def filter_options(star: Star) -> DataFrame:
    """Return the dashboard filter options, with names ascending and years descending."""
    provinces_df = star.provinces.filter(~star.is_national())
    years_df = star.facts.select("data_year").distinct()
    options = {
        "province": provinces_df.selectExpr(
            "province_name AS value", "0 AS _age"
        ).distinct(),
        "procedure": star.procedures.selectExpr(
            "procedure_name AS value", "0 AS _age"
        ).distinct(),
        "year": years_df.selectExpr("string(data_year) AS value", "-data_year AS _age"),
    }
    return _union_with_positions("kind", options, ["_age", "value"]).drop("_age")


def list_dimension_members(star: Star) -> DataFrame:
    """Return the member names of all four dimensions, one row per member."""
    names_by_dimension = {
        title: star.table(table).select(col(name_column).alias("member_name"))
        for title, (table, name_column) in NAME_COLUMNS.items()
    }
    return labelled_union("table_name", names_by_dimension)


def list_members_with_counts(star: Star) -> DataFrame:
    """Return every member with its `position` in name order and its dimension's `record_count`."""
    members_by_dimension = {
        title: star.table(table).select(col(star.table(table).columns[0]), name_column)
        for title, (table, name_column) in NAME_COLUMNS.items()
    }
    members_with_counts = {
        title: df.toDF("member_id", "member_name").withColumn(
            "record_count", df.agg(count("*")).scalar()
        )
        for title, df in members_by_dimension.items()
    }
    return _union_with_positions(
        "table_name", members_with_counts, ["member_name", "member_id"]
    )


def dimension_summary(star: Star) -> DataFrame:
    """Return each dimension's record count and its names as a sorted, comma-separated string.

    The string is a single value, so it must fit in one task's memory. For a province dimension
    with many millions of rows, use `list_members_with_counts` instead.
    """
    # Add a null-name placeholder row per dimension so empty dimensions stay in the result.
    titles = explode(lit([*NAME_COLUMNS])).alias("table_name")
    placeholders_df = star.provinces.sparkSession.range(1).select(titles)
    return (
        list_dimension_members(star)
        .unionByName(placeholders_df, allowMissingColumns=True)
        .groupBy("table_name")
        .agg(
            count("member_name").alias("record_count"),
            expr(
                "listagg(member_name, ', ') WITHIN GROUP (ORDER BY member_name) sample_values"
            ),
        )
    )


def _union_with_positions(
    label_column: str, dfs: Mapping[str, DataFrame], order_by: list[str]
) -> DataFrame:
    return with_row_number(
        materialize(labelled_union(label_column, dfs)),
        [label_column],
        order_by,
        "position",
    )


def _filter_equal(df: DataFrame, **filters: object) -> DataFrame:
    """Apply an equality filter for each column, skipping filters whose value is None."""
    for column, value in filters.items():
        if value is not None:
            df = df.filter(col(column) == value)
    return df
